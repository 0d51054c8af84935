"""Refit the full model on every micro-batch of messages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorloom.concurrency import run_concurrently
from factorloom.jobs.loading import QUARANTINE, RATINGS
from factorloom.model import Factors
from factorloom.operators.duplicates import resolve_duplicates
from factorloom.operators.evaluation import squared_error
from factorloom.operators.parsing import RATING_COLUMNS
from factorloom.operators.recommending import recommend_items
from factorloom.operators.scoring import predict
from factorloom.operators.training import fit, refit
from factorloom.settings import DEFAULT_TOP_N, FitSettings
from factorloom.sources.metrics import write_metrics
from factorloom.sources.models import ModelStore
from factorloom.sources.spark_models import write_spark_model
from factorloom.sources.store import VersionedStore
from factorloom.streaming.base import RETAINED_VERSIONS, StreamJob
from factorloom.streaming.history import HistoryMirror
from factorloom.streaming.ingest import MessageLog

RECOMMENDATIONS = "recommendations"


class RefitStream(StreamJob):
    """Train on the history folder and topic messages, then publish the model and recommendations.

    Each step of a batch publishes its own table under `output`: `messages`, `history`, `counts`,
    `model` and `lists`. A retried batch resumes after its last completed step.

    With `remember_messages`, training uses all messages received so far. Otherwise it uses only
    the current batch, plus earlier messages that the log shipper has written to the history folder.
    With `warm_iterations`, fits after the first warm-start from the previous model's user factors
    and run for that many iterations.
    With `export_folder`, each model is also exported in Spark ML format, overwriting the last one.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        history_folder: str,
        settings: FitSettings = FitSettings(),
        *,
        top_n: int = DEFAULT_TOP_N,
        duplicates: str = "keep",
        remember_messages: bool = True,
        warm_iterations: int | None = None,
        export_folder: str | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.settings = settings
        self.top_n = top_n
        self.duplicates = duplicates
        self.remember_messages = remember_messages
        self.warm_iterations = warm_iterations
        self.export_folder = export_folder
        self.log = MessageLog(spark, f"{self.output}/messages")
        self.history = HistoryMirror(spark, f"{self.output}/history", history_folder)
        self.counts = VersionedStore(spark, f"{self.output}/counts")
        self.models = ModelStore(spark, f"{self.output}/model")
        self.lists = VersionedStore(spark, f"{self.output}/lists")

    def process(self, batch: DataFrame, label: str) -> None:
        n_accepted, _ = run_concurrently(
            self.spark,
            lambda: self.log.append(batch, label).read(RATINGS).count(),
            lambda: self._take_in_history(label),
        )
        run_concurrently(
            self.spark,
            lambda: self._record_counts(n_accepted, label),
            lambda: self._refit(label) if n_accepted else None,
        )

    def training_rows(self) -> DataFrame:
        """Return the ratings as of the last batch, with an `origin` of 'history' or 'topic'."""
        history_df = self.history.read().withColumn("origin", F.lit("history"))
        return history_df.unionByName(
            self._topic_rows().withColumn("origin", F.lit("topic"))
        )

    def training_report(self) -> DataFrame:
        """Return each user's training row counts by origin, rating sum and current model MSE."""
        return (
            predict(self.training_rows(), self.models.load(), "drop")
            .groupBy("user_id")
            .agg(
                F.count_if(F.col("origin") == "history").alias("n_history"),
                F.count_if(F.col("origin") == "topic").alias("n_stream"),
                F.sum("rating").alias("rating_sum"),
                F.avg(squared_error()).alias("mse"),
            )
        )

    def _topic_rows(self) -> DataFrame:
        messages = self.log.store if self.remember_messages else self.log.store.latest()
        return messages.read(RATINGS).select(*RATING_COLUMNS)

    def _take_in_history(self, label: str) -> None:
        """Refresh the history snapshot, unless a completed step of this batch already used it."""
        if not (self.counts.find(label) or self.models.store.find(label)):
            self.history.refresh(label)

    def _record_counts(self, n_accepted: int, label: str) -> None:
        if self.counts.find(label):
            return
        n_history = self.history.count()
        counts = {
            "n_accepted": n_accepted,
            "n_history_lines": n_history + self.history.count(QUARANTINE),
            "n_history": n_history,
            "n_train": n_history + self._topic_rows().count(),
        }
        with self.counts.append(label) as version:
            write_metrics(version, counts, label)

    def _refit(self, label: str) -> None:
        if not self.models.store.find(label):
            self._publish_model(label)
            self.models.store.retire_own(RETAINED_VERSIONS)
        if not self.lists.find(label):
            model = self.models.load()
            if self.export_folder is not None:
                write_spark_model(model, self.export_folder)
            with self.lists.publish(label) as version:
                version.write(RECOMMENDATIONS, recommend_items(model, self.top_n))
            self.lists.retire_own(RETAINED_VERSIONS)

    def _publish_model(self, label: str) -> None:
        training_df = resolve_duplicates(
            self.training_rows().drop("origin"), self.duplicates
        )
        settings = self.settings
        initial_factors = self._warm_start()
        if initial_factors is None:
            model = fit(training_df, settings, unique_pairs=self.duplicates != "keep")
        else:
            settings = replace(settings, iterations=self.warm_iterations)
            model = refit(training_df, initial_factors, settings)
        self.models.publish(model, settings, label)

    def _warm_start(self) -> Factors | None:
        """Return the previous model's user factors for a warm start, or None to fit from scratch.

        A fit stays in the subspace spanned by its initial factors, so a model with fewer users or
        items than its rank cannot be used.
        """
        if self.warm_iterations is None or not self.models.store.versions():
            return None
        previous = self.models.load()
        rank = self.settings.rank
        return (
            previous.users
            if previous.rank == rank <= min(previous.users.size, previous.items.size)
            else None
        )
