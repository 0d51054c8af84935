"""Publish results at fixed paths, for consumers that only know a path and a file format.

Each run stages its output in `<folder>.runs/<run>/new`. Once all writes finish, the previous result
is moved to `<folder>.runs/<run>/replaced` and the staged one is moved into place. The folder never
mixes output from two runs, and a failed run leaves it unchanged. Nothing is deleted.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from factorloom.sources.filesystem import Location
from factorloom.sources.table_set import MANIFEST, TableSet

_ENTRIES = "entries"


@contextmanager
def replace_result(spark: SparkSession, folder: str) -> Iterator[TableSet]:
    """Yield a staged result that replaces the one in `folder` if the `with` block succeeds.

    Afterwards the result reads from `folder`, and DataFrames read inside the block are invalid.
    Files not written by a run are left in place; a name conflict with one raises an error.
    Concurrent writers to the same folder are not supported.
    """
    started_at = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    run_path = (
        f"{Location(spark, folder).absolute()}.runs/{started_at}-{uuid.uuid4().hex[:8]}"
    )
    result = TableSet(spark, f"{run_path}/new", is_new=True)
    yield result
    result.notes[_ENTRIES] = Location(spark, result.folder).names()
    result.save_manifest()
    _swap_contents(
        result, TableSet(spark, folder), TableSet(spark, f"{run_path}/replaced")
    )
    result.folder = folder.rstrip("/")


def _swap_contents(staged: TableSet, current: TableSet, backup: TableSet) -> None:
    """Move the current result to `backup` and the staged one into place, rolling back on error.

    The old manifest is moved out last and the new one is moved in first, so after a crash the
    manifest still lists every result entry in the folder.
    """
    outgoing = (
        [*current.notes[_ENTRIES], MANIFEST] if current.entry(MANIFEST).exists() else []
    )
    incoming = [MANIFEST, *staged.notes[_ENTRIES]]
    existing = Location(current.spark, current.folder).names()
    if conflicts := sorted(set(incoming).intersection(existing).difference(outgoing)):
        raise FileExistsError(
            f"{current.folder} holds {', '.join(conflicts)} from another source"
        )

    moves = [
        (current.entry(name), backup.entry(name))
        for name in outgoing
        if name in existing
    ]
    moves += [(staged.entry(name), current.entry(name)) for name in incoming]
    with ExitStack() as rollback:
        for source, target in moves:
            source.move_to(target)
            rollback.callback(target.move_to, source)
        rollback.pop_all()
