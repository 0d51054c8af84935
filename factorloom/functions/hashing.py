"""Buckets and pseudo-random values hashed from ids, deterministic across runs and retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from factorloom.functions.vectors import array_of


def pair_bucket(n_buckets: int) -> Column:
    """Bucket each user-item pair by the first 32 bits of the MD5 of `user_id:item_id`.

    MD5 is slower than Spark's own hashes, but any other tool can reproduce the split.
    """
    digest = F.md5(F.concat_ws(":", "user_id", "item_id"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % n_buckets).cast(
        "int"
    )


def hash_uniform(*keys: Column | str) -> Column:
    """Hash `keys` to a uniform pseudo-random number in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + 1) / 2**53


def random_vector(key: str, rank: int, seed: int) -> Column:
    """Generate a deterministic pseudo-random vector per `key`, with components in (0, 1]."""
    hash_exprs = (
        f"shiftrightunsigned(xxhash64({key}, {seed}L, {dim}), 1)" for dim in range(rank)
    )
    return array_of(f"({hash_expr} + 1D) / {2**63}D" for hash_expr in hash_exprs)
