"""Profile the rating matrix and factor tables using exact aggregates or fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorloom.model import PAIR_KEYS, FactorModel
from factorloom.operators.duplicates import sum_ratings_per_pair
from factorloom.operators.id_index import unpivot_ids
from factorloom.operators.ordering import running_totals

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def matrix_profile(ratings: DataFrame) -> DataFrame:
    """Return one row with the matrix size, density, duplicate pair count and rating statistics."""
    rating_stats = ratings.agg(
        F.count("*").alias("n_rows"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_pop("rating").alias("std_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    shape_stats = sum_ratings_per_pair(ratings).agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.count("*").alias("n_pairs"),
        F.count_if(F.col("n_rows") > 1).alias("n_repeated_pairs"),
    )
    combined = rating_stats.unionByName(shape_stats, allowMissingColumns=True)
    density = F.try_divide(
        "n_pairs", F.col("n_users").cast("double") * F.col("n_items")
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns)).select(
        "n_rows",
        *shape_stats.columns,
        density.alias("density"),
        *rating_stats.columns[1:],
    )


def activity_per_id(ratings: DataFrame) -> DataFrame:
    """Return the rating count, distinct partner count and mean rating for each user and item."""
    return (
        unpivot_ids(
            sum_ratings_per_pair(ratings), "rating", F.col("n_rows").alias("repeats")
        )
        .groupBy("side", "id")
        .agg(
            F.sum("repeats").alias("n_rows"),
            F.count("*").alias("n_partners"),
            (F.sum("rating") / F.sum("repeats")).alias("mean_rating"),
        )
    )


def explode_features(vectors: DataFrame) -> DataFrame:
    """Explode `features` into rows of `dim` and `factor`."""
    return vectors.select("*", F.posexplode("features").alias("dim", "factor")).drop(
        "features"
    )


def summarize_factors(model: FactorModel) -> DataFrame:
    """Compute summary statistics for each latent dimension of the user and item factors."""
    return (
        explode_features(model.stacked())
        .withColumn("factor", F.col("factor").cast("double"))
        .groupBy("side", "dim")
        .agg(
            F.count("*").alias("n_ids"),
            F.avg("factor").alias("mean_factor"),
            F.stddev_pop("factor").alias("std_factor"),
            F.min("factor").alias("min_factor"),
            F.max("factor").alias("max_factor"),
        )
    )


def matrix_growth(ratings: DataFrame) -> DataFrame:
    """Return cumulative row counts and approximate distinct users, items and pairs by batch.

    Each batch is sketched once, and the sketches are merged cumulatively.
    """
    sketch_cols = {
        "est_users": "user_id",
        "est_items": "item_id",
        "est_pairs": F.xxhash64(*PAIR_KEYS),
    }
    batch_sketches = ratings.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(col, _SKETCH_BITS).alias(name)
            for name, col in sketch_cols.items()
        ),
    )
    aggregates = {"n_rows": F.sum, **dict.fromkeys(sketch_cols, F.hll_union_agg)}
    cumulative = running_totals(batch_sketches, "batch_id", aggregates)
    return cumulative.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_cols}
    )


def most_frequent_ids(ratings: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` users and `top_n` items by row count. `est_rows` is exact.

    Map-side aggregation in the JVM is cheaper than any sketch that would have to pass every
    rating to Python.
    """
    counts = (
        unpivot_ids(ratings).groupBy("side", "id").agg(F.count("*").alias("est_rows"))
    )
    frequency_window = Window.partitionBy("side").orderBy(F.desc("est_rows"), "id")
    return (
        counts.withColumn("list_rank", F.row_number().over(frequency_window))
        .filter(F.col("list_rank") <= top_n)
        .join(counts.groupBy("side").agg(F.sum("est_rows").alias("n_total")), "side")
        .select("side", "list_rank", "id", "est_rows", "n_total")
    )
