"""Serve top-N recommendations for a stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.model import PAIR_KEYS, FactorModel
from factorloom.operators.joins import KeySet
from factorloom.operators.requests import answer_as_of, answer_user_requests
from factorloom.operators.validation import filter_usable
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.models import ModelStore, read_model
from factorloom.sources.store import VersionedStore
from factorloom.streaming.base import StreamJob
from factorloom.streaming.redelivery import drop_redelivered_rows


class RatedItems(StreamJob):
    """Track the first rating time per user and item, so serving avoids a full scan of ratings.

    If a `ratings` stream is given, its pending rows are processed before each lookup.
    """

    def __init__(
        self, spark: SparkSession, output: str, ratings: DataFrame | None = None
    ) -> None:
        super().__init__(spark, output)
        self.ratings = ratings
        self.table = KeyedTable(
            spark, f"{self.output}/pairs", PAIR_KEYS, newest=["earliness"]
        )

    def process(self, batch: DataFrame, label: str) -> None:
        valid_df = filter_usable(batch).filter(F.isnotnull("ts"))
        self.table.upsert(
            valid_df.select(*PAIR_KEYS, F.bitwise_not("ts").alias("earliness")), label
        )

    def of_users(self, requests: DataFrame) -> DataFrame | None:
        """Return the requesting users' rated user-item pairs, each with its earliest `ts`.

        Return None if no batch has been processed yet.
        """
        if self.ratings is not None:
            self.catch_up(self.ratings)
        if not self.table.store.versions():
            return None
        pairs_df = self.table.read(only=KeySet(requests, "user_id"))
        return pairs_df.select(*PAIR_KEYS, F.bitwise_not("earliness").alias("ts"))


class RequestServer(StreamJob):
    """Append one response per request, using the latest model as of the start of the batch.

    Other jobs may publish to `models` at any time. Published models are immutable, so each response
    comes from a single version, identified by `model_label` and `model_number`. With `rated`,
    responses exclude items the user had rated as of the request time. Scores are rounded to
    `decimals` if given.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        models: ModelStore,
        rated: RatedItems | None = None,
        decimals: int | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.models = models
        self.rated = rated
        self.decimals = decimals
        self.store = VersionedStore(spark, f"{self.output}/answers")

    def process(self, batch: DataFrame, label: str) -> None:
        if self.store.find(label):
            return
        requests = batch.select("request_id", "requested_at", "user_id", "top_n")
        model_version = self.models.current()
        lineage_columns = {
            "model_label": F.lit(model_version.label),
            "model_number": F.lit(model_version.number),
        }
        with self.store.append(label) as version:
            deduplicated_df = drop_redelivered_rows(
                requests, "request_id", version, ["requests"]
            )
            stored_df = version.write("requests", deduplicated_df)
            version.write(
                "answers",
                self._answer(stored_df, read_model(model_version)).withColumns(
                    lineage_columns
                ),
            )

    def read(self) -> DataFrame:
        return self.store.read("answers")

    def _answer(self, requests: DataFrame, model: FactorModel) -> DataFrame:
        if (
            self.rated is not None
            and (ratings := self.rated.of_users(requests)) is not None
        ):
            return answer_as_of(requests, ratings, model, self.decimals)
        responses = answer_user_requests(
            requests, model, self.decimals, requests.count()
        )
        return responses.filter(F.col("status") == "ok").drop("status")
