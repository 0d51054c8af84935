"""Tests for versioned storage, keyed tables, model persistence and the shared directory."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.mllib.recommendation import ALS as OlderALS
from pyspark.mllib.recommendation import MatrixFactorizationModel
from pyspark.sql import functions as F

from factorloom.model import FactorModel
from factorloom.operators.joins import KeySet
from factorloom.operators.recommending import recommend_items
from factorloom.operators.scoring import predict
from factorloom.settings import TASK_ROWS, FitSettings
from factorloom.sources.filesystem import Location
from factorloom.sources.keyed_table import KeyedTable
from factorloom.sources.models import ModelStore
from factorloom.sources.result_folder import replace_result
from factorloom.sources.spark_models import (
    read_spark_model,
    read_surrogate_ids,
    write_spark_model,
)
from factorloom.sources.store import VersionedStore
from factorloom.workspace import CHECKPOINT_DIR, checkpoint, scratch_path, shared_folder
from tests.support import factors, frame, rows_of, session_options

RATINGS = [
    (user, item, 1.0 + user * item % 5) for user in range(6) for item in range(8)
]


def publish(store, label, values):
    with store.publish(label) as version:
        version.write(
            "numbers", frame(store.spark, [(value,) for value in values], "n int")
        )
    return version


def make_model(spark, *vector):
    return FactorModel(
        factors(spark, {len(vector): vector}), factors(spark, {9: vector})
    )


def test_reads_latest_version_or_union_of_all_versions(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for label, values in (("first", [1, 2]), ("empty", []), ("last", [3])):
        publish(store, label, values)
    reader = VersionedStore(spark, tmp_path.as_uri())
    assert rows_of(reader.latest().read("numbers")) == [(3,)]
    assert rows_of(reader.read("numbers")) == [(1,), (2,), (3,)]
    assert reader.find("empty").number == 2 and reader.find("other") is None


def test_read_before_first_publish_raises(spark, tmp_path):
    root = str(tmp_path)
    for read in (ModelStore(spark, root).load, KeyedTable(spark, root, ["n"]).read):
        with pytest.raises(FileNotFoundError, match="Nothing has been published"):
            read()


def test_publish_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        publish(VersionedStore(spark, str(tmp_path)), "../elsewhere", [1])


def test_routed_rows_keep_only_target_table_columns(spark, tmp_path):
    df = frame(spark, [(1, "one"), (2, "two")], "n int, word string")
    table_columns = {"odd": ["n"], "even": ["word", "n"], "neither": ["word"]}
    with VersionedStore(spark, str(tmp_path)).publish("routed") as version:
        version.write_routed(df, F.expr("if(n = 1, 'odd', 'even')"), table_columns)
    assert [rows_of(version.read(table)) for table in table_columns] == [
        [(1,)],
        [("two", 2)],
        [],
    ]


def test_retention_preserves_data_from_other_runs(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    publish(VersionedStore(spark, str(tmp_path)), "earlier-run", [0])
    store = VersionedStore(spark, str(tmp_path))
    run_versions = [publish(store, "this-run", [value]) for value in (1, 2, 3)]
    store.retire_own(keep=1)
    assert rows_of(store.read("numbers")) == [(0,), (3,)]
    assert [Path(version.folder).exists() for version in run_versions] == [
        False,
        False,
        True,
    ]
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("newest", [(), ("ts",)])
def test_upserts_are_idempotent_and_survive_compaction(
    spark, tmp_path, monkeypatch, newest
):
    monkeypatch.setattr("factorloom.sources.store.FAN_IN", 2)
    table = KeyedTable(spark, str(tmp_path), ["key"], newest)
    expected = {}
    for step, ts in enumerate([5, 3, 9, 9, 1, 2, 4]):
        rows = [(0, ts, step), (step + 1, ts, step)]
        table.upsert(frame(spark, rows, "key int, ts int, step int"), f"step-{step}")
        table.upsert(
            frame(spark, [(0, 99, -1)], "key int, ts int, step int"), f"step-{step}"
        )
        for row in rows:
            if not newest or row[1] >= expected.get(row[0], row)[1]:
                expected[row[0]] = row
        assert rows_of(table.read()) == sorted(expected.values())
    assert [version.label for version in table.store.versions()] == [
        "merged",
        "merged",
        "step-6",
    ]


def test_key_lookup_reads_one_bucket_per_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    with session_options(spark, {TASK_ROWS: "800"}):
        table.upsert(spark.range(1000).withColumn("step", F.lit(1)), "large")
        table.upsert(spark.range(10).withColumn("step", F.lit(2)), "small")
    result = table.read(only=KeySet(spark.range(7, 8), "id"))
    assert rows_of(result) == [(7, 2)]
    assert (len(result.inputFiles()), len(table.read().inputFiles())) == (2, 17)
    assert table.read(only=KeySet(spark.range(0), "id")).isEmpty()


@pytest.mark.parametrize("restarts", [False, True])
def test_compaction_bounds_version_count_and_write_amplification(
    spark, tmp_path, restarts
):
    def merge(merged, parts):
        merged.notes["batches"] = [
            batch for part in parts for batch in part.notes["batches"]
        ]
        rewrite_counts.update(merged.notes["batches"])

    store, rewrite_counts = VersionedStore(spark, str(tmp_path)), Counter()
    for batch in range(100):
        store = VersionedStore(spark, str(tmp_path)) if restarts else store
        with store.append(f"batch-{batch}", merge) as version:
            version.notes["batches"] = [batch]
        assert (
            store.find(f"batch-{batch}")
            and len(list(tmp_path.glob("_published/0*"))) <= 15
        )
    assert [batch for v in store.versions() for batch in v.notes["batches"]] == [
        *range(100)
    ]
    assert max(rewrite_counts.values()) == 2
    n_folders = len(list(tmp_path.glob("version=*")))
    assert n_folders == store.latest().number if restarts else n_folders < 25


def replace_numbers(spark, output_dir, table, values):
    with replace_result(spark, str(output_dir)) as result:
        result.write(table, frame(spark, [(value,) for value in values], "n int"))
        result.write("inverses", result.read(table).selectExpr("1 / n AS inverse"))


def test_replace_result_is_all_or_nothing_without_data_loss(spark, tmp_path):
    output_dir = tmp_path / "out"
    replace_numbers(spark, output_dir, "old", [1])
    (output_dir / "notes.txt").write_text("not ours")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        replace_numbers(spark, output_dir, "old", [0])
    assert rows_of(spark.read.parquet(f"{output_dir}/table=old")) == [(1,)]

    replace_numbers(spark, output_dir, "new", [2])
    names = {path.name for path in output_dir.glob("[a-z]*")}
    assert names == {"notes.txt", "table=new", "table=inverses"}
    assert rows_of(spark.read.parquet(f"{output_dir}/table=inverses")) == [(0.5,)]
    assert rows_of(spark.read.parquet(f"{output_dir}.runs/*/replaced/table=old")) == [
        (1,)
    ]


def test_replace_result_rolls_back_on_failed_move(spark, tmp_path, monkeypatch):
    def failing_move(source, target, original_move=Location.move_to):
        if source.absolute().endswith("new/table=numbers"):
            raise OSError("refused")
        original_move(source, target)

    replace_numbers(spark, tmp_path / "out", "numbers", [1])
    monkeypatch.setattr(Location, "move_to", failing_move)
    with pytest.raises(OSError, match="refused"):
        replace_numbers(spark, tmp_path / "out", "numbers", [2])
    assert rows_of(spark.read.parquet(f"{tmp_path}/out/table=inverses")) == [(1.0,)]


def test_replace_result_does_not_overwrite_unmanaged_paths(spark, tmp_path):
    (tmp_path / "out" / "table=numbers").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="table=numbers"):
        replace_numbers(spark, tmp_path / "out", "numbers", [1])


def test_publish_replaces_model_without_affecting_existing_readers(spark, tmp_path):
    old = make_model(spark, 1.0)
    new = make_model(spark, 0.1, 0.0, -1e-30)
    settings = FitSettings(rank=3, penalty=0.5, seed=4)
    ModelStore(spark, str(tmp_path)).publish(old)
    reader_snapshot = ModelStore(spark, str(tmp_path)).load()
    ModelStore(spark, str(tmp_path)).publish(new, settings)
    models = ModelStore(spark, str(tmp_path))
    assert rows_of(models.load().stacked()) == rows_of(new.stacked())
    assert (models.load().rank, models.settings()) == (3, settings)
    assert rows_of(reader_snapshot.stacked()) == rows_of(old.stacked())


def test_failed_publish_preserves_previous_model(spark, tmp_path):
    models = ModelStore(spark, str(tmp_path))
    old = make_model(spark, 1.0)
    new = make_model(spark, 2.0)
    models.publish(old)
    failing_items = new.items.with_frame(
        new.items.frame.filter(F.isnull(F.raise_error("disk full")))
    )
    with pytest.raises(PySparkException, match="disk full"):
        models.publish(FactorModel(new.users, failing_items))
    assert rows_of(models.load().stacked()) == rows_of(old.stacked())
    models.publish(new)
    assert rows_of(models.load().stacked()) == rows_of(new.stacked())


def test_staged_model_is_served_only_after_promotion_and_can_be_rolled_back(
    spark, tmp_path
):
    models = ModelStore(spark, str(tmp_path))
    first = models.publish(make_model(spark, 1.0))
    second = models.stage(make_model(spark, 1.0, 2.0))
    assert models.load().rank == 1
    models.promote(second)
    assert models.load().rank == 2
    models.promote(first)
    assert models.load().rank == 1


def test_model_rejects_mismatched_vector_lengths(spark):
    with pytest.raises(ValueError, match="length"):
        FactorModel.of(
            factors(spark, {1: [1]}).frame, factors(spark, {1: [1, 2]}).frame
        )


def test_imported_spark_ml_model_gives_same_predictions_and_recommendations(
    spark, tmp_path
):
    ratings = frame(spark, RATINGS, "user_id int, item_id int, rating double")
    als_model = ALS(
        rank=3, maxIter=2, seed=1, userCol="user_id", itemCol="item_id"
    ).fit(ratings)
    als_model.save(str(tmp_path / "model"))
    imported = read_spark_model(spark, str(tmp_path / "model"))
    als_scores = [row[-1] for row in rows_of(als_model.transform(ratings))]
    assert [row[3] for row in rows_of(predict(ratings, imported))] == pytest.approx(
        als_scores, 1e-5
    )
    als_top_scores = [
        rec.rating
        for _, recs in rows_of(als_model.recommendForAllUsers(3))
        for rec in recs
    ]
    assert [row[3] for row in rows_of(recommend_items(imported, 3))] == pytest.approx(
        als_top_scores, 1e-5
    )


def test_imported_mllib_model_gives_same_predictions(spark, tmp_path):
    ratings = spark.sparkContext.parallelize(RATINGS, 2)
    mllib_model = OlderALS.train(ratings, rank=3, iterations=2, seed=1)
    mllib_model.save(spark.sparkContext, str(tmp_path / "model"))
    imported = read_spark_model(spark, str(tmp_path / "model"))
    predicted = predict(
        frame(spark, [(2, 7)], "user_id int, item_id int"), imported
    ).first()
    assert predicted.prediction == pytest.approx(mllib_model.predict(2, 7))


def test_exported_model_loads_in_spark_ml_and_mllib(spark, tmp_path):
    model = make_model(spark, 0.5, 2.0)
    for library in ("ml", "mllib"):
        write_spark_model(model, str(tmp_path / library), library)
    pairs = frame(spark, [(2, 9)], "user_id int, item_id int")
    assert rows_of(ALSModel.load(str(tmp_path / "ml")).transform(pairs)) == [
        (2, 9, 4.25)
    ]
    mllib_model = MatrixFactorizationModel.load(
        spark.sparkContext, str(tmp_path / "mllib")
    )
    assert mllib_model.recommendProducts(2, 10) == [(2, 9, 4.25)]


def test_export_overwrites_previous_and_assigns_surrogates_to_64_bit_ids(
    spark, tmp_path
):
    items = {2**31: [1.0], -(2**40): [2.0], -(2**31): [3.0], 5: [0.0]}
    model = FactorModel(factors(spark, {1: [1]}), factors(spark, items))
    path = f"{tmp_path}/out"
    write_spark_model(make_model(spark, 7.0, 7.0), path)
    write_spark_model(model, path)
    surrogate_ids = dict(read_surrogate_ids(spark, path, "item").collect())
    assert surrogate_ids == {-(2**40): 1 - 2**31, 2**31: 2 - 2**31}
    loaded = dict(ALSModel.load(path).itemFactors.collect())
    assert loaded == {
        surrogate_ids.get(key, key): vector for key, vector in items.items()
    }
    assert rows_of(read_spark_model(spark, path).stacked()) == rows_of(model.stacked())


def test_checkpoints_and_scratch_paths_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_paths = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_paths
        and checkpointed_df.count() == 3
    )
    assert Path(scratch_path(spark, "work")).parent == checkpoint_dir


def test_cluster_requires_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
