"""Tests for the partitioning and query plan properties needed to scale to large inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from factorloom.operators.joins import HotKeys, KeySet, lookup
from factorloom.operators.ordering import add_row_numbers, rank_within, running_totals
from factorloom.operators.search import best_matches
from factorloom.plans import all_queries
from factorloom.settings import BROADCAST_BYTES, TASK_ROWS
from factorloom.sources.keyed_table import KeyedTable
from tests.support import (
    TINY_LIMITS,
    factors,
    simulate_executor_loss,
    rows_of,
    session_options,
)

QUERIES = all_queries()


@pytest.fixture
def skewed(spark):
    """Yield 30,000 skewed rows: a third are duplicates with key 0 and a sixth have a null key."""
    conf = {**TINY_LIMITS, TASK_ROWS: "500", "spark.sql.shuffle.partitions": "32"}
    with session_options(spark, conf):
        yield spark.range(30_000, numPartitions=24).selectExpr(
            "int(CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 1000 END) AS key"
        )


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name):
        with session_options(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[name](spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(1200).selectExpr("id % 900 AS key", "id AS value")
    assert rows_of(lookup(skewed, lookup_df, ["key"], how)) == rows_of(
        skewed.join(lookup_df, "key", how)
    )


def test_hot_and_null_keys_are_spread_across_partitions(spark, skewed):
    lookup_df = spark.range(1000).toDF("key")
    assert largest_partition_fraction(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_partition_fraction(lookup(skewed, lookup_df, ["key"], "left")) < 0.12
    assert largest_partition_fraction(HotKeys(skewed, ["key"]).clustered(skewed)) < 0.12


def test_hot_key_in_single_input_partition_is_salted(spark, skewed):
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "id", "if(id < 10000, 0, id) AS key"
    )
    lookup_df = spark.range(20_000).toDF("key")
    joined_df = lookup(df, lookup_df, ["key"])
    assert largest_partition_fraction(joined_df) < 0.12
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key"))
    assert largest_partition_fraction(HotKeys(df, ["key"]).clustered(df)) < 0.12


def test_row_numbering_spreads_ties_across_partitions_in_sorted_order(skewed):
    numbered_df = add_row_numbers(skewed.dropna(), [F.desc("key")], "row_no", start=1)
    keys, row_numbers = zip(*numbered_df.collect())
    assert list(row_numbers) == list(range(1, 25_001))
    assert list(keys) == sorted(keys, reverse=True)
    assert largest_partition_fraction(numbered_df) < 0.12


def test_row_numbers_are_stable_after_executor_loss(spark, skewed):
    numbered_df = add_row_numbers(
        skewed.dropna().withColumn("noise", F.rand()), ["key"], "row_no"
    )
    before = numbered_df.collect()
    simulate_executor_loss(spark)
    assert numbered_df.collect() == before


def test_rank_within_spreads_hot_key_across_partitions(spark, skewed):
    df = spark.range(30_000, numPartitions=24).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN -2 ELSE id % 1000 END AS key",
    )
    order_by = [F.desc(F.col("id") % 11), "id"]
    baseline_df, balanced_df = (
        rank_within(df, "key", order_by, "rank", max_rows) for max_rows in (0, 30_000)
    )
    assert balanced_df.dtypes == baseline_df.dtypes and rows_of(balanced_df) == rows_of(
        baseline_df
    )
    assert largest_partition_fraction(baseline_df.filter("rank > 0")) > 1 / 3
    assert largest_partition_fraction(balanced_df.filter("rank > 0")) < 0.12


def test_running_totals_accumulate_across_range_partitions(skewed):
    counts = skewed.dropna().groupBy("key").count()
    total, expected = 0, []
    for key, count in rows_of(counts):
        total += count
        expected.append((key, total))
    assert rows_of(running_totals(counts, "key", {"count": F.sum})) == expected


def test_sorted_scores_are_collected_in_order(spark, layout, odd_dir):
    row_numbers = [
        row.row_no for row in QUERIES["scores_sorted"](spark, odd_dir).collect()
    ]
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def test_collecting_vectors_over_size_limit_raises(spark):
    with session_options(spark, TINY_LIMITS), pytest.raises(
        ValueError, match="too many"
    ):
        factors(spark, {1: [1.0]}).arrays()


def test_lines_are_split_once_and_never_shuffled(plan_of):
    plan = plan_of("parse_strict_lines")
    assert plan.count("split(") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("rating_counts_per_id")
    assert "IsNotNull(user_id)" in plan and "LessThan(rating,Infinity)" in plan
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint,rating:double>" in plan


def test_scoring_respects_broadcast_limit_and_avoids_python_udfs(plan_of, layout):
    plan = plan_of("errors_by_user_activity")
    assert ("BroadcastHashJoin [user_id" in plan) == (layout == "broadcast")
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name", ["top_unseen_items", "similar_items", "audience_for_item_requests"]
)
def test_ranking_avoids_cross_joins_and_single_partition_shuffles(
    plan_of, layout, name
):
    plan = plan_of(name)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )


def test_exclusion_join_runs_outside_low_parallelism_scoring_stage(spark, capsys):
    candidates = factors(spark, {key: [key] for key in range(300)})
    queries = factors(spark, {0: [1.0], 1: [-1.0]}).frame
    exclusions = spark.range(300).selectExpr("1 - id % 2 AS id", "id AS match_id")
    with session_options(spark, {BROADCAST_BYTES: "1000"}):
        matches = best_matches(queries, candidates, 2, excluded=exclusions)
    matches.explain()
    scoring_stage = (
        capsys.readouterr().out.partition("MapInArrow")[2].partition("Exchange")[0]
    )
    assert scoring_stage and "Join" not in scoring_stage and "Sort" not in scoring_stage
    assert rows_of(matches) == [
        (0, 1, 298, 298),
        (0, 2, 296, 296),
        (1, 1, 1, -1),
        (1, 2, 3, -3),
    ]


def test_keyed_table_deduplicates_with_bounded_partition_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["user_id", "item_id"], newest=["ts"])
    pairs = spark.range(6000).selectExpr("id % 3 AS user_id", "id AS item_id")
    with session_options(
        spark, {TASK_ROWS: "500", "spark.sql.shuffle.partitions": "2"}
    ):
        for ts in (2, 1):
            table.upsert(pairs.withColumn("ts", F.lit(ts)), f"at-{ts}")
        key_filter = KeySet(pairs.filter("user_id = 0"), "user_id")
        cases = (
            (table.read(), 6000),
            (table.read(key_filter), 2000),
            (table.read_outcomes(), 6000),
        )
        for latest_df, n_rows in cases:
            assert rows_of(latest_df.groupBy("ts").count()) == [(2, n_rows)]
            assert largest_partition_fraction(latest_df) * n_rows <= 500
