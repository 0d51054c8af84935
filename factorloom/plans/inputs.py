"""Restore archived lines to directories of text files for use as job inputs."""

from __future__ import annotations

from factorloom.sources.tables import Tables
from factorloom.sources.text import append_lines
from factorloom.workspace import scratch_path


def rating_files_folder(tables: Tables) -> str:
    return _restore_to_folder(tables, "rating_lines")


def shipped_history_folder(tables: Tables) -> str:
    return _restore_to_folder(tables, "history_lines")


def _restore_to_folder(tables: Tables, table_name: str) -> str:
    output_dir = scratch_path(tables.spark, table_name)
    append_lines(tables.read(table_name), output_dir)
    return output_dir
