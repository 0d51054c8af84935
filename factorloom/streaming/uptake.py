"""Measure recommendation uptake from streams of requests and user actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.functions.clock import DAY, MICROS_PER_SECOND
from factorloom.model import USER, FactorModel
from factorloom.operators.joins import KeySet
from factorloom.operators.logs import parse_messages
from factorloom.operators.parsing import filter_accepted
from factorloom.operators.recommending import collect_top_items
from factorloom.operators.scoring import with_vector
from factorloom.operators.search import best_matches
from factorloom.operators.uptake import list_outcomes
from factorloom.settings import DEFAULT_TOP_N
from factorloom.sources.keyed_table import KeyedTable
from factorloom.streaming.base import StreamJob
from factorloom.workspace import checkpoint


def union_requests_and_messages(requests: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both streams or tables. Each output row has either a `request_id` or a `msg_offset`."""
    request_events = requests.selectExpr(
        "request_id", "user_id", "unix_micros(requested_at) AS time"
    )
    message_events = messages.selectExpr(
        "msg_offset", "msg_value", "unix_micros(received_at) AS time"
    )
    return request_events.unionByName(message_events, allowMissingColumns=True)


class ListUptake(StreamJob):
    """Maintain the `outcomes` of the recommendation lists a model serves. See `list_outcomes`.

    Consumes the output of `union_requests_and_messages`; events may arrive out of order. Lists and
    actions are keyed by user, and each batch recomputes outcomes only for its own users' lists
    whose attribution windows overlap the batch's time range.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: FactorModel,
        window_seconds: int = DAY,
    ) -> None:
        super().__init__(spark, output)
        self.model = model
        self.window = window_seconds * MICROS_PER_SECOND
        self.lists = KeyedTable(
            spark, f"{self.output}/lists", ["user_id", "request_id"]
        )
        self.actions = KeyedTable(
            spark, f"{self.output}/actions", ["user_id", "msg_offset"]
        )
        self.outcomes = KeyedTable(spark, f"{self.output}/outcomes", ["request_id"])

    def process(self, batch: DataFrame, label: str) -> None:
        if self.outcomes.has(label):
            return
        recommendations, actions = run_concurrently(
            self.spark,
            lambda: self._serve(batch, label),
            lambda: self._record(batch, label),
        )
        events = recommendations.select("user_id", "time").union(
            actions.select("user_id", "time")
        )
        users = KeySet(events, "user_id")
        min_time, max_time = (
            bound or 0 for bound in events.selectExpr("min(time)", "max(time)").first()
        )
        time = F.col("time")
        outcomes = list_outcomes(
            self.lists.read(only=users).filter(
                time.between(min_time - self.window, max_time)
            ),
            self.actions.read(only=users).filter(time > min_time - self.window),
            self.window,
        )
        self.outcomes.upsert(checkpoint(outcomes), label)

    def _serve(self, batch: DataFrame, label: str) -> DataFrame:
        requests = checkpoint(
            batch.select("request_id", "user_id", "time").dropna().distinct()
        )
        matched_df = with_vector(requests, self.model.users, USER, "inner")
        queries = matched_df.selectExpr("request_id AS id", "user_vector AS features")
        ranked_df = best_matches(
            queries, self.model.items, DEFAULT_TOP_N, n_queries=requests.count()
        )
        top_items = collect_top_items(
            ranked_df.toDF("request_id", "list_rank", "item_id", "score"), "request_id"
        )
        recommendations = checkpoint(
            matched_df.join(top_items, "request_id", "left").select(
                *requests.columns, F.coalesce("top_items", F.array()).alias("top_items")
            )
        )
        self.lists.upsert(recommendations, label)
        return recommendations

    def _record(self, batch: DataFrame, label: str) -> DataFrame:
        messages = batch.select("msg_offset", "msg_value", "time").dropna()
        actions = checkpoint(
            filter_accepted(parse_messages(messages))
            .selectExpr("msg_offset", "bigint(user_id) AS user_id", "item_id", "time")
            .distinct()
        )
        self.actions.upsert(actions, label)
        return actions
