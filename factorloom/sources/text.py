"""Read and write folders of text files as DataFrames with `file_name` and `line` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.operators.joins import lookup

_ROW_BYTES = 48


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines from a file, or recursively from the files currently in a folder."""
    return _lines_with_file_name(spark.read.text(folder, recursiveFileLookup=True))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list each file's `file_name`, `n_bytes` and `modified_at` without opening it."""
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file_name",
        "length AS n_bytes",
        "modificationTime AS modified_at",
    )


def read_files(folder: str, files: DataFrame) -> DataFrame:
    """Read all lines from the listed `files`. Files older than all of them are not opened."""
    min_modified_micros, name_bytes = files.selectExpr(
        "unix_micros(min(modified_at))", f"sum(octet_length(file_name) + {_ROW_BYTES})"
    ).first()
    text_df = files.sparkSession.read.text(folder, recursiveFileLookup=True)
    cutoff = F.timestamp_micros(F.lit(min_modified_micros).cast("long"))
    is_recent = F.col("_metadata.file_modification_time") >= cutoff
    lines = _lines_with_file_name(text_df.filter(is_recent))
    file_names = files.select("file_name")
    return lookup(
        lines, file_names, ["file_name"], "left_semi", table_bytes=name_bytes or 0
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines from files that appear in a folder or its subfolders, regardless of file age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return _lines_with_file_name(reader.text(folder, recursiveFileLookup=True))


def append_lines(lines: DataFrame, folder: str) -> None:
    """Append the `line` column to a folder as plain text files, without a header or quotes."""
    lines.select("line").write.mode("append").text(folder)


def restore_files(lines: DataFrame, folder: str) -> None:
    """Append archived lines to a folder, partitioned by sanitized `file_name`.

    Each file becomes a subfolder of part files, so multiple tasks can write a very large one.
    """
    sanitized_name = F.regexp_replace("file_name", "[^A-Za-z0-9._-]", "_")
    output_df = lines.select("line", sanitized_name.alias("source")).hint(
        "rebalance", "source"
    )
    output_df.write.mode("append").partitionBy("source").text(folder)


def _lines_with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line")
