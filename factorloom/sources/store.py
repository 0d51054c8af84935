"""Versioned table storage with atomic commits.

Every write goes to a new folder of plain Parquet tables and is committed by creating an empty
marker file with the version's name:

    <root>/version=0000000002.batch-1.9f3c21aa/table=ratings/part-*.parquet
    <root>/_published/0000000002.batch-1.9f3c21aa

Nothing is overwritten, so a failed job does not affect readers. A retried batch is detected by its
label. Concurrent writers to the same store are not supported.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from factorloom.sources.filesystem import Location
from factorloom.sources.table_set import TableSet

# Number of similarly sized versions that are compacted into one.
FAN_IN = 8


class Version(TableSet):
    """The tables of one commit. A compacted version covers versions `first` through `number`."""

    def __init__(self, store: VersionedStore, name: str, is_new: bool = False) -> None:
        super().__init__(store.spark, f"{store.root}/version={name}", is_new)
        number, self.label, suffix = name.split(".")
        self.number = int(number)
        self.first = int(suffix.partition("-from-")[2] or number)
        self.name = name
        self.store = store

    @property
    def tier(self) -> int:
        return int(math.log(self.number - self.first + 1, FAN_IN))


MergeFunction = Callable[[Version, Sequence[Version]], None]


def concatenate(merged: Version, parts: Sequence[Version]) -> None:
    """Write all rows from `parts` to `merged` and copy the last part's metadata."""
    for table in parts[-1].tables:
        merged.write(table, merged.store.read(table, parts).hint("rebalance"))
    merged.notes.update(parts[-1].notes)


class VersionedStore:
    """Manages the versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._own: list[Version] = []
        self._own_merged: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the published versions not superseded by compaction, oldest first."""
        active: list[Version] = []
        for version in reversed(self._marked()):
            if not active or version.number < active[-1].first:
                active.append(version)
        return active[::-1]

    def find(self, label: str) -> Version | None:
        """Return the latest version with this label, if any."""
        return next((v for v in reversed(self.versions()) if v.label == label), None)

    def latest(self) -> Version:
        return self.require_versions()[-1]

    def require_versions(self) -> list[Version]:
        if not (versions := self.versions()):
            raise FileNotFoundError(f"Nothing has been published in {self.root}")
        return versions

    def read(
        self,
        table: str,
        versions: Sequence[Version] | None = None,
        *,
        with_version: bool = False,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a table across `versions` (all by default), optionally restricted to `folders`.

        `with_version` adds a column with each row's version name.
        """
        versions = versions or self.require_versions()
        schema = versions[-1].schema(table)
        if with_version:
            schema = schema.add("version", "string")
        folders = [v.path(table) for v in versions] if folders is None else folders
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*folders).select(*schema.names)

    @contextmanager
    def publish(self, label: str, replace_from: int | None = None) -> Iterator[Version]:
        """Yield a new version and publish it if the `with` block succeeds.

        If `replace_from` is set, the new version supersedes all versions from that number onward.
        """
        if not re.fullmatch(r"[A-Za-z0-9_-]+", label):
            raise ValueError(
                f"A label takes letters, digits, '_' and '-' only: {label!r}"
            )
        number = max((v.number for v in self._marked()), default=0) + 1
        suffix = uuid.uuid4().hex[:8] + (
            "" if replace_from is None else f"-from-{replace_from}"
        )
        version = Version(self, f"{number:010d}.{label}.{suffix}", is_new=True)
        yield version
        version.save_manifest()
        self._marker(version.name).create()
        self._own.append(version)

    @contextmanager
    def append(
        self, label: str, merge: MergeFunction = concatenate
    ) -> Iterator[Version]:
        """Like `publish`, but for a store that is appended to in batches and read as a whole.

        Tiered compaction runs first, so the version count and write amplification grow only
        logarithmically with the number of batches. Compaction discards labels, but never includes
        the latest batch, which is the only one that can be retried.
        """
        while len(parts := self._youngest_tier()) >= FAN_IN:
            with self.publish("merged", parts[0].first) as merged:
                merge(merged, parts)
            self._withdraw_parts(merged)
        with self.publish(label) as version:
            yield version
        # Retain superseded versions for a few batches, since readers may still be using them.
        while len(self._own_merged) > FAN_IN:
            Location(self.spark, self._own_merged.pop(0).folder).remove()

    def retire_own(self, keep: int) -> None:
        """Delete all but the latest `keep` versions published by this instance.

        This prevents a long-running stream from accumulating superseded results. Versions from
        other runs are never touched.
        """
        while len(self._own) > keep:
            version = self._own.pop(0)
            self._marker(version.name).remove()
            Location(self.spark, version.folder).remove()

    def _youngest_tier(self) -> list[Version]:
        versions = self.versions()
        return list(
            takewhile(lambda v: v.tier <= versions[-1].tier, reversed(versions))
        )[::-1]

    def _withdraw_parts(self, merged: Version) -> None:
        """Remove the commit markers of the versions that `merged` supersedes.

        Markers from other runs are moved to `_merged`, and their data is retained.
        """
        owned_versions = {version.name: version for version in self._own}
        for part in self._marked():
            if not merged.first <= part.number < merged.number:
                continue
            if part.name in owned_versions:
                self._marker(part.name).remove()
                self._own_merged.append(owned_versions.pop(part.name))
            else:
                self._marker(part.name).move_to(self._marker(part.name, "_merged"))
        self._own = list(owned_versions.values())

    def _marked(self) -> list[Version]:
        return [Version(self, name) for name in self._marker("").names()]

    def _marker(self, name: str, folder: str = "_published") -> Location:
        return Location(self.spark, f"{self.root}/{folder}/{name}")
