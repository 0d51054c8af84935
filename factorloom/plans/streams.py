"""Streaming jobs that replay recorded tables, with a mid-stream stop and restart."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.functions.clock import DAY
from factorloom.model import USER
from factorloom.operators.fold_in import refresh_model
from factorloom.operators.parsing import RATING_COLUMNS
from factorloom.operators.profiling import explode_features
from factorloom.operators.recommending import with_top_items
from factorloom.operators.timeline import RatingTimeline
from factorloom.plans.inputs import shipped_history_folder
from factorloom.settings import DEFAULT_TOP_N
from factorloom.sources.metrics import create_small_dataframe
from factorloom.sources.models import ModelStore
from factorloom.sources.replay import StreamReplay
from factorloom.sources.store import VersionedStore
from factorloom.sources.tables import Tables
from factorloom.sources.text import append_lines
from factorloom.streaming.fold_in import FoldInStream
from factorloom.streaming.ingest import LatestRatings, MessageIngest
from factorloom.streaming.monitoring import DailyCounts, ErrorMonitor, TopicHealth
from factorloom.streaming.refit import RECOMMENDATIONS, RefitStream
from factorloom.streaming.serving import RatedItems, RequestServer
from factorloom.streaming.uptake import ListUptake, union_requests_and_messages
from factorloom.workspace import scratch_path

SERVED_DECIMALS = 6


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each message exactly once, as a typed rating or with a quarantine reason."""
    job = MessageIngest(spark, scratch_path(spark, "ingest"))
    job.replay(Tables(spark, data_dir).read("topic_messages"), F.col("msg_offset"))
    status = "coalesce(reason, 'ok') AS status"
    return job.log.read().selectExpr("msg_offset", status, *RATING_COLUMNS)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of total and late-arriving ratings per event date."""
    job = DailyCounts(spark, scratch_path(spark, "daily"))
    job.replay(Tables(spark, data_dir).read("topic_messages"), F.col("msg_offset"))
    return job.counts.read()


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of accepted and rejected messages per arrival hour."""
    job = TopicHealth(spark, scratch_path(spark, "health"))
    job.replay(Tables(spark, data_dir).read("topic_messages"), F.col("msg_offset"))
    return job.counts.read()


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating per user-item pair on the topic, regardless of arrival order."""
    job = LatestRatings(spark, scratch_path(spark, "latest"))
    job.replay(Tables(spark, data_dir).read("topic_messages"), F.col("msg_offset"))
    return job.table.read()


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's hourly RMSE and cold-start counts on incoming ratings."""
    tables = Tables(spark, data_dir)
    job = ErrorMonitor(spark, scratch_path(spark, "monitor"), _init_model_store(tables))
    job.replay(tables.read("ratings"), F.col("batch_id"))
    return job.read()


def stream_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each batch of ratings into the saved model and return the final user factors."""
    tables = Tables(spark, data_dir)
    job = FoldInStream(spark, scratch_path(spark, "fold-in"), tables.saved_model())
    job.replay(tables.read("ratings"), F.col("batch_id"))
    factors = explode_features(job.vectors.read())
    return factors.selectExpr("id AS user_id", "dim", "n_rows AS n_pairs", "factor")


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the top items per request, excluding items the user had rated as of request time."""
    tables = Tables(spark, data_dir)
    rated = RatedItems(spark, scratch_path(spark, "rated"))
    rated.process(tables.read("ratings"), "all-loads")
    job = RequestServer(
        spark, scratch_path(spark, "serving"), _init_model_store(tables), rated
    )
    job.replay(
        tables.read("user_requests").drop("candidates"), F.unix_seconds("requested_at")
    )
    return job.read().select("request_id", "list_rank", "item_id", "score")


def stream_serve_newest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the top 10 items per request, loading a new model daily without a stream restart."""
    tables = Tables(spark, data_dir)
    ratings = tables.usable_ratings()
    users = tables.saved_factors(USER)
    requests = tables.read("user_requests").drop("candidates")
    requests = requests.withColumn("top_n", F.lit(DEFAULT_TOP_N))
    replay = StreamReplay(requests, F.unix_seconds("requested_at"))
    days = list(replay.intervals(DAY))
    day_starts = range(days[0].start, days[-1].start + 1, DAY) if days else range(0)
    timeline = RatingTimeline(ratings, users, day_starts)
    models = ModelStore(spark, scratch_path(spark, "model"))
    job = RequestServer(
        spark, scratch_path(spark, "serving"), models, decimals=SERVED_DECIMALS
    )
    query = job.start(replay.stream, every=0)
    try:
        for day in days:
            model = refresh_model(timeline.before(day.start), users)
            models.publish(
                model, label=datetime.fromtimestamp(day.start, UTC).date().isoformat()
            )
            replay.release(day[-1])
            query.processAllAvailable()
    finally:
        query.stop()
    if not job.store.versions():
        schema = (
            "request_id long, list_rank int, model_day date, item_id long, score double"
        )
        return create_small_dataframe(spark, [], schema)
    model_day = F.col("model_label").cast("date").alias("model_day")
    return job.read().select("request_id", "list_rank", model_day, "item_id", "score")


def stream_list_uptake(
    spark: SparkSession, data_dir: str, window_seconds: int = DAY
) -> DataFrame:
    """Count user actions and hits per served list in the attribution window (default: one day)."""
    tables = Tables(spark, data_dir)
    job = ListUptake(
        spark, scratch_path(spark, "uptake"), tables.saved_model(), window_seconds
    )
    events = union_requests_and_messages(
        tables.read("user_requests"), tables.read("topic_messages")
    )
    job.replay(events, F.col("time"))
    return job.outcomes.read()


def stream_refit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit after each batch and return the latest published factors and top 10 items per user."""
    tables = Tables(spark, data_dir)
    job = RefitStream(
        spark, scratch_path(spark, "refit"), shipped_history_folder(tables)
    )
    job.replay(tables.read("topic_messages"), F.col("msg_offset"))
    if not job.lists.versions():
        schema = "side string, id int, n_rows long, features array<float>, top_items array<int>"
        return create_small_dataframe(spark, [], schema)
    recommendations = job.lists.latest().read(RECOMMENDATIONS)
    return with_top_items(job.models.load(), recommendations, "int")


def stream_refit_daily_lists(
    spark: SparkSession, data_dir: str, seconds: int = DAY
) -> DataFrame:
    """Return daily top-10 lists, fitted on the history to date plus only that day's messages.

    Each epoch-aligned tumbling window of `seconds` with an accepted message triggers a refit.
    `batch_end` is the window end in epoch seconds.
    """
    tables = Tables(spark, data_dir)
    folder = scratch_path(spark, "shipped")
    store = VersionedStore(spark, scratch_path(spark, "lists"))
    job = RefitStream(
        spark, scratch_path(spark, "refit"), folder, remember_messages=False
    )
    pending_lines = history = tables.read("history_lines")
    replay = StreamReplay(tables.read("topic_messages"), F.unix_seconds("received_at"))
    for interval in replay.intervals(seconds):
        is_shipped = F.unix_seconds("shipped_at") < interval.stop
        append_lines(pending_lines.filter(is_shipped), folder)
        pending_lines = history.filter(~is_shipped)
        replay.release(interval[-1])
        job.catch_up(replay.stream)
        if job.lists.versions() and not store.find(
            (snapshot := job.lists.latest()).label
        ):
            batch_end = F.lit(interval.stop).cast("long").alias("batch_end")
            with store.append(snapshot.label) as version:
                version.write(
                    RECOMMENDATIONS,
                    snapshot.read(RECOMMENDATIONS).select(batch_end, "*"),
                )
    if not store.versions():
        schema = (
            "batch_end long, user_id long, list_rank int, item_id long, score double"
        )
        return create_small_dataframe(spark, [], schema)
    return store.read(RECOMMENDATIONS)


def _init_model_store(tables: Tables) -> ModelStore:
    models = ModelStore(tables.spark, scratch_path(tables.spark, "model"))
    models.publish(tables.saved_model(), label="saved")
    return models
