"""Solve for factors at successive time cutoffs, shuffling the ratings only once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorloom.kernels.sweep import ALSSweep
from factorloom.model import ITEM, PAIR_KEYS, USER, Factors, estimate_vector_bytes
from factorloom.operators.alternating import num_item_buckets, sweep_items, sweep_users
from factorloom.operators.joins import lookup
from factorloom.operators.least_squares import PART, pack_cells_by_user, solve_side
from factorloom.operators.training import RatingCounts
from factorloom.settings import FitSettings, max_broadcast_bytes, partitions_for_rows
from factorloom.workspace import scratch_path


class RatingTimeline:
    """Usable ratings with snapshots at ascending, evenly spaced `ts` cutoffs (`moments`).

    On first use, each user's cells are materialized in one row with their vector from `users`. A
    cell's `part` is the index of the first snapshot that includes it. Solving for either user or
    item factors then takes a single scan of those rows.
    """

    def __init__(self, ratings: DataFrame, users: Factors, cutoffs: range) -> None:
        self.ratings = ratings.filter(F.col("ts") < cutoffs.stop)
        self.users = users
        self.moments = cutoffs

    def before(self, cutoff: int) -> RatingSnapshot:
        return RatingSnapshot(self, self.moments.index(cutoff))

    @cached_property
    def census(self) -> RatingCounts:
        return RatingCounts.of(self.ratings)

    @property
    def partitions(self) -> int:
        return partitions_for_rows(self.ratings.sparkSession, self.census.n_rows)

    @cached_property
    def by_user(self) -> DataFrame:
        spark = self.ratings.sparkSession
        start = self.moments.start
        step = self.moments.step
        part = F.expr(f"if(ts < {start}L, 0, (ts - ({start}L)) div {step} + 1)").alias(
            PART
        )
        ratings_with_part = self.ratings.select(*PAIR_KEYS, "rating", part)
        rows = pack_cells_by_user(ratings_with_part, FitSettings(), self.partitions)
        vectors = self.users.keyed("id")
        n_bytes = self.users.n_bytes
        rows = lookup(
            rows, vectors, ["id"], "left", table_bytes=n_bytes, skewed_like=vectors
        )
        # Write to Parquet because, unlike a checkpoint, it is compressed.
        path = scratch_path(spark, "timeline")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class RatingSnapshot:
    """A timeline's ratings before the cutoff at index `number`."""

    timeline: RatingTimeline
    number: int

    def solve_side(self, side: str, fixed: Factors, settings: FitSettings) -> DataFrame:
        """Compute `solve_side` for this snapshot, reusing the materialized rows when possible."""
        timeline = self.timeline
        n_items = self.timeline.census.n_items
        max_bytes = max_broadcast_bytes(timeline.ratings.sparkSession)
        if (
            fixed.size
            and estimate_vector_bytes(n_items, fixed.rank) <= max_bytes
            and not settings.implicit
        ):
            sweep = ALSSweep(
                fixed.rank, settings.penalty, settings.implicit, range(self.number + 1)
            )
            if side == USER and fixed.fits_broadcast:
                return sweep_users(
                    timeline.by_user.drop("features"), sweep, fixed.arrays()
                )
            if side == ITEM and fixed is timeline.users:
                known_users = timeline.by_user.filter(F.isnotnull("features"))
                item_factors = sweep_items(
                    known_users, sweep, num_item_buckets(timeline.partitions, n_items)
                )
                return item_factors.select("id", "n_rows", "features")
        snapshot_ratings = timeline.ratings.filter(
            F.col("ts") < timeline.moments[self.number]
        )
        return solve_side(snapshot_ratings, side, fixed, settings)
