"""Incrementally update user vectors between refits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factorloom.concurrency import run_concurrently
from factorloom.jobs.upserts import open_latest_ratings, open_user_vectors
from factorloom.model import USER, FactorModel
from factorloom.operators.fold_in import filter_known_items
from factorloom.operators.joins import KeySet
from factorloom.operators.least_squares import solve_side
from factorloom.operators.validation import filter_usable
from factorloom.settings import FitSettings
from factorloom.streaming.base import StreamJob
from factorloom.workspace import checkpoint


class FoldInStream(StreamJob):
    """Recompute vectors for the users in each batch of parsed ratings, with item vectors fixed.

    Only the latest rating per user-item pair is used. Each batch reads only its users' rating
    buckets and writes only their vectors. The vectors are valid only for this model's items, so a
    different model needs a different `output`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        model: FactorModel,
        settings: FitSettings = FitSettings(),
    ) -> None:
        super().__init__(spark, output)
        self.items = model.items
        self.settings = settings
        self.ratings = open_latest_ratings(spark, f"{self.output}/ratings")
        self.vectors = open_user_vectors(model.users, f"{self.output}/user_factors")

    def process(self, batch: DataFrame, label: str) -> None:
        new_ratings = filter_known_items(filter_usable(batch), self.items)
        if self.vectors.has(label) or new_ratings.isEmpty():
            return
        affected_users, _ = run_concurrently(
            self.spark,
            lambda: KeySet(new_ratings, "user_id"),
            lambda: self.ratings.upsert(new_ratings, label),
        )
        user_ratings = self.ratings.read(only=affected_users)
        user_vectors = solve_side(
            user_ratings, USER, self.items, self.settings, unique_pairs=True
        )
        # Checkpoint to avoid computing each vector twice: upsert counts rows before writing them.
        self.vectors.upsert(checkpoint(user_vectors), label)
