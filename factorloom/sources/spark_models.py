"""Import and export models in Spark's native ML and MLlib formats."""

from __future__ import annotations

import json
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from factorloom.model import SIDES, FactorModel, Factors
from factorloom.operators.ordering import add_row_numbers
from factorloom.sources.filesystem import Location
from factorloom.sources.result_folder import replace_result

_MIN_ID = -(2**31)


@dataclass(frozen=True)
class ModelFormat:
    model_class: str
    folders: tuple[str, str]
    number_type: str


# Storage layout of the user and item vectors for each of Spark's two model classes.
MODEL_FORMATS = {
    "ml": ModelFormat(
        "org.apache.spark.ml.recommendation.ALSModel",
        ("userFactors", "itemFactors"),
        "float",
    ),
    "mllib": ModelFormat(
        "org.apache.spark.mllib.recommendation.MatrixFactorizationModel",
        ("data/user", "data/product"),
        "double",
    ),
}


def read_spark_model(spark: SparkSession, folder: str) -> FactorModel:
    """Load a model saved by `pyspark.ml`, `pyspark.mllib` or their JVM equivalents."""
    for fmt in MODEL_FORMATS.values():
        if Location(spark, f"{folder}/{fmt.folders[0]}").exists():
            users, items = (
                spark.read.parquet(f"{folder}/{subfolder}")
                .withColumnRenamed("id", "model_id")
                .join(read_surrogate_ids(spark, folder, side), "model_id", "left")
                .selectExpr("coalesce(id, model_id) AS id", "features")
                for side, subfolder in zip(SIDES, fmt.folders)
            )
            return FactorModel.of(users, items)
    raise FileNotFoundError(f"{folder} holds no model saved by Spark")


def read_surrogate_ids(spark: SparkSession, folder: str, side: str) -> DataFrame:
    """Read the exported mapping from each `id` wider than 32 bits to its surrogate `model_id`."""
    path = f"{folder}/{side}StandIns"
    paths = [path] if Location(spark, path).exists() else []
    return spark.read.schema("id long, model_id int").parquet(*paths)


def write_spark_model(model: FactorModel, folder: str, library: str = "ml") -> None:
    """Export a model for `ALSModel.load` or `MatrixFactorizationModel.load`.

    Replaces any previous export in `folder`. Both classes require 32-bit ids, so wider ids get a
    surrogate that is unique within their side. The mappings are saved in the folder as the
    `userStandIns` and `itemStandIns` tables.
    """
    spark = model.users.frame.sparkSession
    fmt = MODEL_FORMATS[library]
    with replace_result(spark, folder) as export:
        for side, factors, subfolder in zip(
            SIDES, (model.users, model.items), fmt.folders
        ):
            _assign_surrogate_ids(factors).write.parquet(
                f"{export.folder}/{side}StandIns"
            )
            vectors = factors.frame.join(
                read_surrogate_ids(spark, export.folder, side), "id", "left"
            )
            vectors.selectExpr(
                "int(coalesce(model_id, id)) AS id",
                f"CAST(features AS array<{fmt.number_type}>)",
            ).write.parquet(f"{export.folder}/{subfolder}")
        export.entry("metadata/part-00000").create(
            _build_metadata_json(spark, fmt, model.rank)
        )


def _assign_surrogate_ids(factors: Factors) -> DataFrame:
    """Map the n-th id that overflows 32 bits to the n-th unused 32-bit integer.

    The lowest `factors.size` integers always include enough unused values.
    """
    ids = factors.frame.select("id")
    candidate_ids = ids.sparkSession.range(_MIN_ID, _MIN_ID + factors.size)
    long_ids = add_row_numbers(
        ids.filter("try_cast(id AS int) IS NULL"), ["id"], "turn"
    )
    if long_ids.isEmpty():
        return long_ids.selectExpr("id", "int(NULL) AS model_id")
    unused_ids = add_row_numbers(
        candidate_ids.join(ids, "id", "left_anti"), ["id"], "turn"
    )
    return long_ids.join(
        unused_ids.selectExpr("int(id) AS model_id", "turn"), "turn"
    ).drop("turn")


def _build_metadata_json(spark: SparkSession, fmt: ModelFormat, rank: int) -> str:
    metadata = {
        "class": fmt.model_class,
        "version": "1.0",
        "rank": rank,
        "uid": "factorloom",
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": spark.version,
        "paramMap": {"userCol": "user_id", "itemCol": "item_id"},
        "defaultParamMap": {"coldStartStrategy": "nan"},
    }
    return json.dumps(metadata)
