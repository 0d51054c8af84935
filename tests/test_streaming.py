"""Tests for streaming jobs with out-of-order rows, arbitrary batching and batch replays."""

from __future__ import annotations

import os
import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorloom.model import FactorModel
from factorloom.operators.parsing import RATING_COLUMNS
from factorloom.operators.profiling import explode_features
from factorloom.plans import streams, streams_sql
from factorloom.plans.shared_sql import USABLE_RATINGS
from factorloom.settings import FitSettings
from factorloom.sources.metrics import read_metrics
from factorloom.sources.models import ModelStore
from factorloom.sources.tables import SCHEMAS, Tables
from factorloom.sources.text import stream_lines
from factorloom.sources.topic import stream_archived_messages, from_kafka_records
from factorloom.streaming.fold_in import FoldInStream
from factorloom.streaming.history import HistoryMirror
from factorloom.streaming.ingest import (
    HistoryLoader,
    LatestRatings,
    MessageIngest,
    MessageLog,
)
from factorloom.streaming.monitoring import DailyCounts, ErrorMonitor, TopicHealth
from factorloom.streaming.refit import RefitStream
from factorloom.streaming.serving import RatedItems, RequestServer
from factorloom.streaming.uptake import ListUptake, union_requests_and_messages
from tests import brute_force as brute
from tests.support import (
    assert_close,
    assert_same_rows,
    factors,
    frame,
    rows_of,
    run_sql,
)

FAST_FIT_SETTINGS = FitSettings(rank=2, iterations=1)
NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)


@pytest.fixture
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture
def models(spark, tables, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/model")
    store.publish(tables.saved_model())
    return store


@pytest.fixture
def run_in_disorder(spark, odd_dir, tmp_path):
    """Stream a table's shuffled rows in three batches, each processed twice by a new job."""

    def run(table, job_class, *job_args):
        class ReplayingJob(job_class):
            def process(self, batch, label):
                super().process(batch, label)
                super().process(batch, label)

        rows = pq.read_table(f"{odd_dir}/{table}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        shuffled = np.random.default_rng(0).permutation(len(rows))
        for i, indices in enumerate(np.array_split(shuffled, 3)):
            pq.write_table(rows.take(indices), input_dir / f"{i}.parquet")
            job = ReplayingJob(spark, str(tmp_path / "out"), *job_args)
            job.catch_up(
                spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
            )
        return job

    return run


@pytest.fixture
def send(spark, tmp_path):
    """Append messages, keyed by offset, to an archived topic and return its stream."""

    def append_messages(messages, received_at=NOON):
        rows = [(offset, received_at, value) for offset, value in messages.items()]
        frame(spark, rows, SCHEMAS["topic_messages"]).write.parquet(
            f"{tmp_path}/topic", "append"
        )
        return stream_archived_messages(spark, f"{tmp_path}/topic")

    return append_messages


@pytest.fixture
def history(tmp_path):
    """Create a history directory with two valid ratings and one deliberately malformed line."""
    history_dir = tmp_path / "shipped"
    history_dir.mkdir()
    (history_dir / "first.log").write_text("1,1,3,86400\n1,2,4\nnot a rating\n")
    return history_dir


def test_ingests_each_message_exactly_once(run_in_disorder, odd_dir):
    logged = run_in_disorder("topic_messages", MessageIngest).log.read()
    result = logged.selectExpr(
        "msg_offset", "coalesce(reason, 'ok') AS status", *RATING_COLUMNS
    )
    assert_same_rows(result, run_sql(odd_dir, streams_sql.STREAM_INGEST_MESSAGES))
    assert logged.where("reason = 'nan' AND msg_value = '1,2,NaN,4'").count() == 2


def test_daily_counts(run_in_disorder, odd_dir):
    result = run_in_disorder("topic_messages", DailyCounts).counts.read()
    assert_same_rows(result, run_sql(odd_dir, streams_sql.STREAM_DAILY_COUNTS))


def test_topic_health_counts_late_messages_exactly_once(spark, send, tmp_path):
    class CrashAfterBatch(TopicHealth):
        def process(self, batch, label):
            super().process(batch, label)
            raise InterruptedError("killed")

    evening = NOON + timedelta(hours=6)
    with pytest.raises(Exception, match="killed"):
        CrashAfterBatch(spark, f"{tmp_path}/out").catch_up(
            send({1: "1,1,1", 2: "no rating"})
        )
    job = TopicHealth(spark, f"{tmp_path}/out")
    job.catch_up(send({3: "1,1,1"}, evening))
    send({1: "1,1,1", 2**52: "1,1,1"})
    job.catch_up(send({3: "1,1,1", 4: "1,1,1"}, evening))
    first = int(NOON.timestamp())
    last = int(evening.timestamp())
    assert rows_of(job.counts.read()) == [
        (first, "arity", 1),
        (first, "ok", 2),
        (last, "ok", 2),
    ]


def test_topic_health(run_in_disorder, odd_dir):
    result = run_in_disorder("topic_messages", TopicHealth).counts.read()
    assert_same_rows(result, run_sql(odd_dir, streams_sql.STREAM_TOPIC_HEALTH))


def test_latest_ratings(run_in_disorder, odd_dir):
    result = run_in_disorder("topic_messages", LatestRatings).table.read()
    assert_same_rows(result, run_sql(odd_dir, streams_sql.STREAM_LATEST_RATINGS))


def test_error_monitor(run_in_disorder, odd_dir, models):
    result = run_in_disorder("ratings", ErrorMonitor, models).read()
    assert_same_rows(result, run_sql(odd_dir, streams_sql.STREAM_ERROR_MONITOR))


def test_serves_requests_exactly_once(
    spark, run_in_disorder, odd_dir, tables, models, tmp_path
):
    rated = RatedItems(spark, f"{tmp_path}/rated")
    rated.replay(tables.read("ratings"), -F.col("batch_id"))
    responses = run_in_disorder("user_requests", RequestServer, models, rated).read()
    expected = run_sql(odd_dir, streams_sql.STREAM_SERVE_REQUESTS)
    assert_same_rows(responses.drop("model_label", "model_number"), expected)


def test_server_excludes_items_rated_after_startup(spark, models, tmp_path):
    rated = RatedItems(spark, f"{tmp_path}/rated")
    items = []
    job = RequestServer(spark, f"{tmp_path}/out", models, rated)
    for step in (1, 2):
        job.process(
            frame(spark, [(step, NOON, 5, 1, [])], SCHEMAS["user_requests"]), str(step)
        )
        items.append(rows_of(job.read())[-1][2])
        rated.process(
            frame(spark, [(5, items[-1], 4.0, 1, 1)], SCHEMAS["ratings"]), str(step)
        )
    assert items[0] != items[1]


def test_server_and_monitor_switch_to_model_published_mid_stream(spark, tmp_path):
    models = ModelStore(spark, f"{tmp_path}/model")
    server = RequestServer(spark, f"{tmp_path}/served", models)
    monitor = ErrorMonitor(spark, f"{tmp_path}/judged", models)
    for step in (1, 2):
        model = FactorModel(factors(spark, {5: [1]}), factors(spark, {step: [step]}))
        ModelStore(spark, f"{tmp_path}/model").publish(model, label=f"night-{step}")
        request = (step, NOON, 5, 1, [])
        rating = (5, 2, 2.0, 3600 * step, 1)
        server.process(frame(spark, [request], SCHEMAS["user_requests"]), str(step))
        monitor.process(frame(spark, [rating], SCHEMAS["ratings"]), str(step))
    assert rows_of(server.read()) == [
        (1, 1, 1, 1.0, "night-1", 1),
        (2, 1, 2, 2.0, "night-2", 2),
    ]
    assert rows_of(monitor.read()) == [(3600, 0, 1, None), (7200, 1, 0, 0.0)]


def test_requests_use_model_as_of_request_date(spark, sample_dir):
    def round_to_float32(vectors):
        return {key: x.astype(np.float32).astype(float) for key, x in vectors.items()}

    responses = streams.stream_serve_newest_model(spark, sample_dir).toPandas()
    ratings = run_sql(sample_dir, f"FROM {USABLE_RATINGS}").to_pandas()
    saved = brute.load_saved_vectors(sample_dir, "user")
    query = "SELECT DISTINCT request_id, user_id, requested_at::DATE AS day FROM user_requests"
    for day, requests in run_sql(sample_dir, query).to_pandas().groupby("day"):
        prior_ratings = ratings[ratings.ts < (day - date(1970, 1, 1)).total_seconds()]
        items = round_to_float32(brute.solve(prior_ratings, "item", saved))
        users = round_to_float32(brute.solve(prior_ratings, "user", items))
        request_vectors = {
            key: users[user] for key, user, _ in requests.to_numpy() if user in users
        }
        expected = brute.top_n_matches(request_vectors, items, decimals=6).sort_values(
            ["id", "list_rank"]
        )
        actual = responses[responses.model_day == day].drop(columns="model_day")
        actual = actual.sort_values(["request_id", "list_rank"])
        np.testing.assert_allclose(actual, expected, rtol=0, atol=2e-6)


def test_uptake_is_independent_of_arrival_order(spark, tables, odd_dir, tmp_path):
    events = union_requests_and_messages(
        tables.read("user_requests"), tables.read("topic_messages")
    )
    for batch_id, batch in enumerate(events.randomSplit([1.0, 1.0, 1.0], seed=0)):
        job = ListUptake(spark, str(tmp_path), tables.saved_model(), window_seconds=30)
        for _ in range(2):
            job.process(batch, f"batch-{batch_id}")
    expected = run_sql(
        odd_dir, streams_sql.STREAM_LIST_UPTAKE.replace("24 HOUR", "30 SECOND")
    )
    assert_same_rows(job.outcomes.read(), expected)


def test_fold_in(spark, run_in_disorder, odd_dir, tables):
    vectors = run_in_disorder(
        "ratings", FoldInStream, tables.saved_model()
    ).vectors.read()
    in_order = streams.stream_fold_in(spark, odd_dir).toDF(
        "id", "dim", "n_rows", "factor"
    )
    assert_same_rows(
        explode_features(vectors).select(*in_order.columns), in_order.toArrow()
    )


def test_fold_in_writes_only_users_in_batch(spark, tables, tmp_path):
    job = FoldInStream(spark, str(tmp_path), tables.saved_model())
    job.process(
        frame(spark, [(1, 100, 4.0, 1, 1), (2, 100, 4.0, 1, 1)], SCHEMAS["ratings"]),
        "one",
    )
    job.process(
        frame(spark, [(2, 101, 4.0, 1, 2), (3, 555, 4.0, 1, 2)], SCHEMAS["ratings"]),
        "two",
    )
    job.process(frame(spark, [], SCHEMAS["ratings"]), "empty")
    latest = job.vectors.store.latest()
    assert latest.label == "two" and [
        row[:2] for row in rows_of(latest.read("changes"))
    ] == [(2, 2)]


def test_each_history_file_is_loaded_once(spark, history, tmp_path):
    loader = HistoryLoader(spark, str(tmp_path / "out"))
    loader.catch_up(stream_lines(spark, str(history)))
    (history / "second.log").write_text("1,1,3,86400\n")
    for _ in range(2):
        loader.catch_up(stream_lines(spark, str(history)))
    dated_row = (1, 1, 3.0, 86400, date(1970, 1, 2))
    assert rows_of(loader.read()) == [dated_row, dated_row, (1, 2, 4.0, None, None)]
    assert Path(
        loader.history.latest().path("ratings"), "event_day=1970-01-02"
    ).is_dir()
    [(file_name, line, _)] = rows_of(loader.history.read("quarantine"))
    assert (Path(file_name).name, line) == ("first.log", "not a rating")


def test_mirror_parses_only_new_and_changed_files(
    spark, history, tmp_path, monkeypatch
):
    def refresh(label):
        """Refresh the mirror; return the latest version's label, its user IDs and all user IDs."""
        mirror = HistoryMirror(spark, str(tmp_path / "out"), str(history))
        mirror.refresh(label)
        for table in ("ratings", "quarantine"):
            assert mirror.count(table) == mirror.read(table).count()
        latest = mirror.store.latest()
        parsed = rows_of(latest.read("ratings"))
        current = rows_of(mirror.read())
        return latest.label, [row[0] for row in parsed], [row[0] for row in current]

    monkeypatch.setattr("factorloom.sources.store.FAN_IN", 2)
    assert refresh("start") == refresh("unchanged") == ("start", [1, 1], [1, 1])
    (history / "odd [1] {a,b}* 50%.log").write_text("2,1,5\n")
    os.utime(history / "odd [1] {a,b}* 50%.log", (0, 0))
    (history / "growing.log").touch()
    assert refresh("added") == refresh("added") == ("added", [2], [1, 1, 2])
    (history / "growing.log").write_text("3,1,5\n")
    assert refresh("filled") == ("filled", [3], [1, 1, 2, 3])
    (history / "growing.log").write_text("3,1,5\n4,1,5\n")
    assert refresh("grown") == ("grown", [3, 4], [1, 1, 2, 3, 4])
    (history / "first.log").unlink()
    assert refresh("cleaned") == ("cleaned", [], [2, 3, 4])


def test_refit_starts_with_empty_history_directory(spark, send, tmp_path):
    (tmp_path / "shipped").mkdir()
    job = RefitStream(
        spark, str(tmp_path / "out"), str(tmp_path / "shipped"), FAST_FIT_SETTINGS
    )
    job.catch_up(send({1: "2,1,5,9"}))
    assert [row[:3] for row in rows_of(job.lists.latest().read("recommendations"))] == [
        (2, 1, 1)
    ]


def test_refit_tracks_history_and_skips_batches_without_new_ratings(
    spark, send, history, tmp_path
):
    job = RefitStream(spark, str(tmp_path / "out"), str(history), FAST_FIT_SETTINGS)
    job.catch_up(send({1: "no rating", 2: None}))
    assert not job.models.store.versions() and not job.lists.versions()
    job.catch_up(send({3: "2,1,5,9"}))
    with open(history / "first.log", "a") as log_file:
        log_file.write("3,2,1,9\n")
    job.catch_up(send({3: "2,1,5,9"}))
    job.catch_up(send({4: "4,1,5,9"}))

    assert [version.label for version in job.models.store.versions()] == [
        "batch-1",
        "batch-3",
    ]
    batch_metrics = [read_metrics(version) for version in job.counts.versions()]
    assert [metrics["n_history_lines"] for metrics in batch_metrics] == [3, 3, 4, 4]
    assert [metrics["n_train"] for metrics in batch_metrics] == [2, 3, 4, 5]
    assert {row[0] for row in rows_of(job.lists.latest().read("recommendations"))} == {
        1,
        2,
        3,
        4,
    }


def test_refit_warm_starts_from_previous_model(spark, send, history, tmp_path):
    job = RefitStream(
        spark, f"{tmp_path}/out", str(history), FitSettings(2, 2), warm_iterations=1
    )
    job.catch_up(send({1: "2,1,5,9"}))
    initial_factors = brute.to_vector_dict(job.models.load().users.frame.toPandas()) | {
        3: np.zeros(2)
    }
    job.catch_up(send({2: "3,2,1,9"}))
    expected = brute.solve(job.training_rows().toPandas(), "item", initial_factors)
    assert_close(
        brute.to_vector_dict(job.models.load().items.frame.toPandas()), expected
    )
    assert job.models.settings().iterations == 1


def test_refit_skips_warm_start_when_rank_exceeds_user_count(
    spark, send, history, tmp_path
):
    job = RefitStream(
        spark, f"{tmp_path}/out", str(history), FitSettings(3, 2), warm_iterations=1
    )
    for offset in (1, 2):
        job.catch_up(send({offset: "2,1,5,9"}))
    assert job.models.settings().iterations == 2


def test_refit_stream_deduplicates_messages_across_log_compaction(
    spark, send, history, tmp_path, monkeypatch
):
    monkeypatch.setattr("factorloom.sources.store.FAN_IN", 2)
    job = RefitStream(spark, str(tmp_path / "out"), str(history), FAST_FIT_SETTINGS)
    for messages in (
        {1: "2,1,5,9"},
        {2: "no rating"},
        {1: "2,1,5,9", 2: "no rating", 3: "3,1,5"},
    ):
        job.catch_up(send(messages))
    assert [version.label for version in job.log.store.versions()] == [
        "merged",
        "batch-2",
    ]
    assert [row[0] for row in rows_of(job.log.read())] == [1, 2, 3]
    assert job.models.load().users.frame.count() == 3


def test_refit_batch_replay_is_idempotent(spark, send, history, tmp_path):
    output_dir = str(tmp_path / "out")
    batch_labels = []

    class CrashOnceRefit(RefitStream):
        def process(self, batch, label):
            batch_labels.append(label)
            super().process(batch, label)
            if len(batch_labels) == 1:
                raise InterruptedError("killed")

    stream = send({1: "2,1,5,9"})
    with pytest.raises(Exception, match="killed"):
        CrashOnceRefit(spark, output_dir, str(history), FAST_FIT_SETTINGS).catch_up(
            stream
        )
    job = CrashOnceRefit(spark, output_dir, str(history), FAST_FIT_SETTINGS)
    published = job.models.current().name
    job.catch_up(stream)
    assert batch_labels == ["batch-0"] * 2
    assert [version.name for version in job.models.store.versions()] == [published]
    assert job.training_rows().count() == 3


def test_partially_processed_batch_completes_after_restart(
    spark, send, history, tmp_path, monkeypatch
):
    job = RefitStream(spark, str(tmp_path / "out"), str(history), FAST_FIT_SETTINGS)
    job.catch_up(send({1: "2,1,5,9"}))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="division by zero"
    ):
        patch.setattr("factorloom.streaming.refit.fit", lambda *_, **__: 1 / 0)
        job.catch_up(send({2: "3,1,5,9"}))
    assert job.models.load().users.frame.count() == 2

    restarted = RefitStream(
        spark, str(tmp_path / "out"), str(history), FAST_FIT_SETTINGS
    )
    restarted.catch_up(send({3: "4,1,5,9"}))
    assert restarted.models.load().users.frame.count() == 4
    assert restarted.training_rows().count() == 5


def test_active_query_ingests_messages_as_they_arrive(spark, send, tmp_path):
    job = MessageIngest(spark, str(tmp_path / "out"))
    query = job.start(send({1: "1,1,1"}), every=0.2)
    try:
        query.processAllAvailable()
        send({1: "1,1,1", 2: "1,1,1"})
        query.processAllAvailable()
    finally:
        query.stop()
    assert [row[0] for row in rows_of(job.log.read())] == [1, 2]


def test_trigger_interval_defaults_to_six_seconds(spark, send, tmp_path):
    query = MessageIngest(spark, str(tmp_path / "out")).start(send({}))
    try:
        assert query._jsq.streamingQuery().trigger().intervalMs() == 6000
    finally:
        query.stop()


def test_timed_stop_waits_for_in_flight_batch(spark, send, tmp_path):
    class SlowIngest(MessageIngest):
        def process(self, batch, label):
            time.sleep(4)
            super().process(batch, label)

    job = SlowIngest(spark, str(tmp_path / "out"))
    job.run(send({1: "1,1,1"}), seconds=3)
    assert job.log.read().count() == 1 and not spark.streams.active
    assert (tmp_path / "out" / "_checkpoint" / "commits" / "0").exists()


def test_kafka_records_from_different_partitions_remain_distinct(spark):
    records = frame(
        spark,
        [
            (b"key", b"1,2,3", 0, 7, NOON),
            (None, b"1,2,3", 1, 7, NOON),
            (None, None, 0, 8, NOON),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == frame(spark, [], SCHEMAS["topic_messages"]).dtypes
    assert [row[2] for row in rows_of(messages.distinct())] == ["1,2,3", None, "1,2,3"]


def test_lagging_partition_does_not_force_log_scan_per_batch(
    spark, tmp_path, monkeypatch
):
    def make_messages(*positions):
        rows = [(b"1,2,3", partition, offset, NOON) for partition, offset in positions]
        schema = "value binary, partition int, offset long, timestamp timestamp"
        return from_kafka_records(frame(spark, rows, schema))

    log = MessageLog(spark, str(tmp_path))
    log.append(make_messages((0, 900), (4095, 5)), "first")
    with monkeypatch.context() as patch:
        patch.setattr(log.store, "read", None)
        log.append(make_messages((0, 901), (4095, 6)), "second")
    assert (
        log.append(make_messages((0, 902), (4095, 5)), "third").read("ratings").count()
        == 1
    )
