"""Validate, deduplicate, split, index and profile ratings before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.jobs.dictionaries import (
    DICTIONARY,
    ENCODED,
    StoredDictionary,
    encode_ratings,
    parse_string_id_ratings,
)
from factorloom.jobs.loading import (
    QUARANTINE,
    RATINGS,
    check_ratings,
    prune_ratings,
    read_split,
    split_ratings,
)
from factorloom.jobs.upserts import open_latest_ratings
from factorloom.model import PAIR_KEYS
from factorloom.operators import profiling
from factorloom.operators.duplicates import get_latest_ratings, sum_ratings_per_pair
from factorloom.operators.logs import parse_behavior_ratings
from factorloom.operators.splitting import in_latest_batches, split_by_hash
from factorloom.settings import FitSettings
from factorloom.sources.tables import Tables
from factorloom.workspace import scratch_path

HEAVY_IDS = 20


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid ratings and count the rows in each batch by status."""
    output = check_ratings(
        Tables(spark, data_dir).read("ratings"), scratch_path(spark, "checked")
    )
    valid = output.read(RATINGS).selectExpr("batch_id", "'ok' AS status")
    rejected = output.read(QUARANTINE).selectExpr("batch_id", "reason AS status")
    return (
        valid.union(rejected)
        .groupBy("batch_id", "status")
        .agg(F.count("*").alias("n_rows"))
    )


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest rating for each user-item pair, so that an updated rating counts once."""
    return get_latest_ratings(Tables(spark, data_dir).usable_ratings()).drop("batch_id")


def dedupe_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the behavior scores for each user-item pair."""
    scores = parse_behavior_ratings(Tables(spark, data_dir).read("history_lines"))
    return sum_ratings_per_pair(scores).toDF(*PAIR_KEYS, "rating_sum", "n_lines")


def merge_rating_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest batch into the ratings from earlier batches and report each pair's outcome."""
    tables = Tables(spark, data_dir)
    ratings = tables.usable_ratings()
    is_latest_batch = in_latest_batches(tables.read("ratings"))
    target_table = open_latest_ratings(spark, scratch_path(spark, "current"))
    target_table.upsert(ratings.filter(~is_latest_batch), "earlier-loads")
    target_table.upsert(ratings.filter(is_latest_batch), "newest-load")
    return target_table.read_outcomes()


def prune_thin_ratings(
    spark: SparkSession, data_dir: str, least_partners: int = FitSettings.rank
) -> DataFrame:
    """Prune ids too sparse to determine every factor, write the other ratings and count them by id."""
    ratings = Tables(spark, data_dir).read("ratings")
    dense_ratings = prune_ratings(
        ratings, scratch_path(spark, "pruned"), least_partners
    ).read(RATINGS)
    return profiling.activity_per_id(dense_ratings).select(
        "side", "id", "n_partners", "n_rows"
    )


def random_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write a random 80/20 train/test split of the ratings and read it back."""
    ratings = Tables(spark, data_dir).usable_ratings()
    return read_split(split_ratings(ratings, scratch_path(spark, "split"), seed))


def hash_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split user-item pairs 80/20, deterministically across runs and clusters."""
    return split_by_hash(
        sum_ratings_per_pair(Tables(spark, data_dir).usable_ratings()).drop("rating")
    )


def id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings with ids encoded as dense 32-bit indexes, and return the dictionary."""
    ratings = Tables(spark, data_dir).read("ratings")
    return encode_ratings(ratings, scratch_path(spark, "indexed")).read(DICTIONARY)


def id_index_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the saved model's id dictionary with new ids from the ratings."""
    tables = Tables(spark, data_dir)
    dictionary = StoredDictionary(spark, scratch_path(spark, "dictionary"))
    dictionary.start_from(tables.saved_model())
    dictionary.extend(tables.read("ratings"))
    return dictionary.read()


def encode_text_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode all ids so that history lines with text or out-of-range ids are usable."""
    ratings = parse_string_id_ratings(Tables(spark, data_dir).read("history_lines"))
    encoded = encode_ratings(ratings, scratch_path(spark, "indexed")).read(ENCODED)
    return encoded.select("line_id", "user_idx", "item_idx", "rating")


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating matrix: size, density, duplicate pairs and rating distribution."""
    return profiling.matrix_profile(Tables(spark, data_dir).usable_ratings())


def rating_counts_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct counterpart count and mean rating per user and item."""
    return profiling.activity_per_id(Tables(spark, data_dir).usable_ratings())


def approx_matrix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the growth of the rating matrix across batches using sketches."""
    return profiling.matrix_growth(Tables(spark, data_dir).usable_ratings())


def approx_heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the twenty users and items with the most ratings, which cause data skew in training."""
    return profiling.most_frequent_ids(
        Tables(spark, data_dir).usable_ratings(), HEAVY_IDS
    )
