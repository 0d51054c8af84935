"""Save, publish and load factor models."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from factorloom.concurrency import map_concurrently
from factorloom.model import FactorModel, Factors
from factorloom.settings import FitSettings
from factorloom.sources.store import VersionedStore, Version
from factorloom.sources.table_set import TableSet


def write_model(
    tables: TableSet, model: FactorModel, settings: FitSettings | None = None
) -> FactorModel:
    """Write both factor tables and their metadata to `tables`, then read the model back."""
    sides = {"user_factors": model.users, "item_factors": model.items}
    map_concurrently(
        tables.spark, lambda name: tables.write(name, sides[name].frame), sides
    )
    tables.notes["rank"] = model.rank
    tables.notes["sizes"] = {name: factors.size for name, factors in sides.items()}
    tables.notes["settings"] = asdict(settings) if settings else None
    return read_model(tables)


def read_model(tables: TableSet) -> FactorModel:
    users, items = (
        Factors(tables.read(name), tables.notes["rank"], tables.notes["sizes"][name])
        for name in ("user_factors", "item_factors")
    )
    return FactorModel(users, items)


class ModelStore:
    """Versioned model storage that tracks the current model.

    The latest version determines which model is current. Switching models is therefore atomic for
    readers, and rolling back does not copy any vectors.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = VersionedStore(spark, root)

    def publish(
        self,
        model: FactorModel,
        settings: FitSettings | None = None,
        label: str = "model",
    ) -> Version:
        """Save a model and make it the current one."""
        with self.store.publish(label) as version:
            write_model(version, model, settings)
        return version

    def stage(self, model: FactorModel, settings: FitSettings | None = None) -> Version:
        """Save a candidate model without changing the current one."""
        current = self.current()
        with self.store.publish("candidate") as version:
            write_model(version, model, settings)
            version.notes["current"] = current.name
        return version

    def promote(self, target: Version) -> None:
        """Make a staged or earlier version the current one."""
        if "user_factors" not in target.tables:
            raise ValueError(f"Version {target.number} holds no model")
        with self.store.publish("promotion") as version:
            version.notes["current"] = target.name

    def current(self) -> Version:
        latest = self.store.latest()
        return (
            Version(self.store, latest.notes["current"])
            if "current" in latest.notes
            else latest
        )

    def load(self) -> FactorModel:
        return read_model(self.current())

    def settings(self) -> FitSettings:
        """Return the current model's fit settings, or the defaults if none were saved."""
        return FitSettings(**(self.current().notes["settings"] or {}))
