"""Tests for batch job outputs and rerun behavior."""

from __future__ import annotations

import math
from pathlib import Path

import pytest

from factorloom.jobs.dictionaries import StoredDictionary, encode_ratings
from factorloom.jobs.fit_export import run_fit_export
from factorloom.jobs.holdout import run_holdout
from factorloom.jobs.loading import BadLineError, export_for_replay, prune_ratings
from factorloom.jobs.nightly import run_nightly
from factorloom.jobs.promotion import run_promotion, run_tuning
from factorloom.jobs.reporting import (
    export_predictions,
    export_scores_and_vectors,
    append_error_metrics,
)
from factorloom.jobs.upserts import (
    open_latest_ratings,
    fold_in_batch,
    open_user_vectors,
)
from factorloom.model import PAIR_KEYS, FactorModel
from factorloom.operators.id_index import IdDictionary
from factorloom.operators.pruning import filter_k_core
from factorloom.operators.scoring import predict
from factorloom.operators.selection import (
    backtest,
    compare_settings,
    out_of_fold_predictions,
)
from factorloom.plans.preparation import prune_thin_ratings
from factorloom.settings import FitSettings
from factorloom.sources.metrics import read_metrics
from factorloom.sources.models import ModelStore, read_model
from factorloom.sources.store import FAN_IN, VersionedStore
from factorloom.sources.tables import SCHEMAS
from tests import brute_force as brute
from tests.support import factors, frame, on_sample_tables, rows_of

FAST_FIT_SETTINGS = FitSettings(rank=2, iterations=2)
RATING_GRID = [
    (user, item, (1 + user) * (1 + item) / 8) for user in range(5) for item in range(8)
]


def make_ratings_df(spark, rows):
    return frame(spark, rows, SCHEMAS["ratings"])


def make_batched_ratings_df(spark):
    return make_ratings_df(
        spark, [(u, i, rating, 0, (u + i) % 4) for u, i, rating in RATING_GRID]
    )


def make_grid_model(spark, scale=1.0):
    users = {user: [scale * (1 + user)] for user in range(5)}
    return FactorModel(
        factors(spark, users), factors(spark, {i: [(1 + i) / 8] for i in range(8)})
    )


@pytest.fixture
def rating_files(tmp_path):
    """Write the rating grid, 40 single-rating users and a deliberately malformed header."""
    folder = tmp_path / "input"
    folder.mkdir()
    (folder / "a.txt").write_text(
        "".join(f"{u}::{i}::{rating}::9\n" for u, i, rating in RATING_GRID)
    )
    single_ratings = "".join(f"{100 + user}::1::3::9\n" for user in range(40))
    (folder / "b.txt").write_text("who::what\n" + single_ratings)
    return str(folder)


@pytest.mark.parametrize("cold_start", ["null", "nan", "drop"])
def test_holdout_counts_cold_start_rows_for_each_strategy(
    spark, rating_files, tmp_path, cold_start
):
    result = run_holdout(
        spark,
        rating_files,
        str(tmp_path / "out"),
        FAST_FIT_SETTINGS,
        cold_start=cold_start,
    )
    metrics = read_metrics(result)
    assert metrics["n_cold"] == result.read("test").filter("user_id >= 100").count() > 0
    assert metrics["n_scored"] + metrics["n_cold"] == 80 - result.read("train").count()
    assert math.isnan(metrics["rmse"]) == (cold_start == "nan")
    assert result.read("predictions").count() == 80 - metrics["n_cold"] * (
        cold_start == "drop"
    )
    [(file_name, line, reason)] = rows_of(result.read("quarantine"))
    assert (Path(file_name).name, line, reason) == ("b.txt", "who::what", "arity")


@pytest.mark.parametrize("run", [run_holdout, run_fit_export])
def test_fail_on_bad_lines_aborts_before_publishing(spark, rating_files, tmp_path, run):
    with pytest.raises(BadLineError, match="b.txt: arity: 'who::what'"):
        run(
            spark,
            rating_files,
            str(tmp_path / "out"),
            FAST_FIT_SETTINGS,
            fail_on_bad_lines=True,
        )
    assert not VersionedStore(spark, str(tmp_path / "out")).versions()


def test_fit_export_overwrites_previous_output(spark, rating_files, tmp_path):
    def read_table(table):
        return rows_of(spark.read.parquet(f"{output_dir}/table={table}"))

    output_dir = str(tmp_path / "out")
    run_fit_export(spark, rating_files, output_dir, FAST_FIT_SETTINGS)
    previous_files = set(tmp_path.glob("out/**/part-*"))
    run_fit_export(
        spark,
        f"{rating_files}/a.txt",
        output_dir,
        FAST_FIT_SETTINGS,
        user_id=3,
        top_n=2,
    )
    assert [row[:3] for row in read_table("predictions")] == RATING_GRID
    assert [(n, len(x)) for _, n, x in read_table("user_factors")] == [(8, 2)] * 5
    assert [row[:3] for row in read_table("recommendations")] == [(3, 1, 7), (3, 2, 6)]
    assert [
        value for _, metric, value in read_table("metrics") if metric == "n_rows"
    ] == [40]
    assert previous_files and previous_files.isdisjoint(tmp_path.glob("out/**/part-*"))


def test_direct_parquet_read_returns_only_latest_predictions(spark, tmp_path):
    for ratings in (
        make_batched_ratings_df(spark),
        make_batched_ratings_df(spark).filter("user_id = 0"),
    ):
        export_predictions(ratings, make_grid_model(spark), f"{tmp_path}/out")
    assert [
        row[:3] for row in rows_of(spark.read.parquet(f"{tmp_path}/out"))
    ] == RATING_GRID[:8]


def test_exports_vectors_only_for_scored_rows(spark, tmp_path):
    ratings = make_ratings_df(
        spark, [(1, 2, 3.0, 0, 1), (1, 2, 3.0, 0, 1), (2, 99, 1.0, 0, 1)]
    )
    result = export_scores_and_vectors(
        ratings, make_grid_model(spark), f"{tmp_path}/out"
    )
    assert rows_of(read_model(result).stacked()) == [
        ("item", 2, [0.375]),
        ("user", 1, [2.0]),
    ]
    assert result.read("predictions").count() == 2


def test_pruning_cascades_until_convergence(spark, layout, tmp_path):
    chain = [(100 + i + offset, i + 7, 1.0) for i in range(3) for offset in (0, 1)]
    rows = [
        (*row, 0, 1)
        for row in [*RATING_GRID, *RATING_GRID[:3], *chain * 3, (103, 0, math.nan)]
    ]
    pruned_df = prune_ratings(make_ratings_df(spark, rows), f"{tmp_path}/out", 2).read(
        "ratings"
    )
    assert [row[:3] for row in rows_of(pruned_df)] == sorted(
        RATING_GRID + RATING_GRID[:3]
    )
    assert (
        filter_k_core(pruned_df, 2).count() == 43
        and filter_k_core(pruned_df, 6).isEmpty()
    )


@on_sample_tables
def test_pruning_matches_brute_force_k_core(spark, data_dir):
    k_core, previous_count = brute.usable_ratings(data_dir), None
    while len(k_core) != previous_count:
        previous_count = len(k_core)
        for key, other_key in (PAIR_KEYS, PAIR_KEYS[::-1]):
            k_core = k_core[k_core.groupby(key)[other_key].transform("nunique") >= 10]
    assert rows_of(prune_thin_ratings(spark, data_dir)) == [
        (key.removesuffix("_id"), *row)
        for key, other_key in (PAIR_KEYS[::-1], PAIR_KEYS)
        for row in k_core.groupby(key)[other_key].agg(["nunique", "size"]).itertuples()
    ]


@pytest.mark.parametrize(("single_file", "n_files"), [(False, 4), (True, 1)])
def test_export_writes_single_file_only_when_requested(
    spark, tmp_path, single_file, n_files
):
    ratings = make_batched_ratings_df(spark).repartition(4)
    version = export_predictions(
        ratings, make_grid_model(spark), str(tmp_path), single_file
    )
    assert len(list(Path(version.path("predictions")).glob("*.parquet"))) == n_files


def test_error_metrics_are_appended_across_runs(spark, tmp_path):
    for scale in (1.0, 2.0):
        append_error_metrics(
            make_batched_ratings_df(spark), make_grid_model(spark, scale), str(tmp_path)
        )
    errors = [
        row[-1] for row in rows_of(VersionedStore(spark, str(tmp_path)).read("metrics"))
    ]
    assert errors == pytest.approx(
        [0, sum(rating for *_, rating in RATING_GRID) / len(RATING_GRID)]
    )


def test_replay_export_writes_plain_text_and_overwrites_previous_output(
    spark, tmp_path
):
    for line in ("1::2::3::4", "5::6::7.0::8"):
        export_for_replay(frame(spark, [(line,)], "line string"), f"{tmp_path}/out")
    assert (
        "".join(part.read_text() for part in tmp_path.glob("out/**/part-*"))
        == "5,6,7.0,8\n"
    )


@pytest.mark.parametrize(
    ("duplicates", "trained"), [("keep", [1.0, 5.0]), ("latest", [1.0]), ("sum", [6.0])]
)
def test_nightly_run(spark, tmp_path, duplicates, trained):
    rows = [
        (2**40, 1, 5.0, 1, 2),
        (2**40, 1, 1.0, 2, 1),
        (7, 2, 3.0, 1, 1),
        (7, None, 3.0, 1, 1),
    ]
    run_nightly(make_batched_ratings_df(spark), str(tmp_path), FitSettings(1, 1))
    run = run_nightly(
        make_ratings_df(spark, rows),
        str(tmp_path),
        FAST_FIT_SETTINGS,
        duplicates=duplicates,
    )
    prediction = predict(make_ratings_df(spark, rows[:1]), run.model).first().prediction
    assert prediction == pytest.approx(sum(trained) / len(trained), rel=0.05)
    assert rows_of(run.result.read("quarantine")) == [(7, None, 3.0, 1, 1, "no_item")]
    recommendations = spark.read.parquet(f"{tmp_path}/results/table=recommendations")
    ranked_items = [row[:3] for row in rows_of(recommendations)]
    assert ranked_items == [(7, 1, 1), (2**40, 1, 2)]
    expected = {
        "model_version": 2,
        "n_rows": 4,
        "n_quarantined": 1,
        "n_train": 1 + len(trained),
    }
    assert (
        expected.items()
        < read_metrics(VersionedStore(spark, f"{tmp_path}/metrics").latest()).items()
    )
    assert ModelStore(spark, f"{tmp_path}/model").settings() == FAST_FIT_SETTINGS


@pytest.mark.parametrize(
    ("scale", "winner", "rank"), [(1.0, "saved", 1), (9.0, "refit", 2)]
)
def test_refit_is_promoted_only_if_better_than_saved_model(
    spark, tmp_path, scale, winner, rank
):
    model_store = ModelStore(spark, f"{tmp_path}/model")
    model_store.publish(make_grid_model(spark, scale))
    decision = run_promotion(
        make_batched_ratings_df(spark), str(tmp_path), FAST_FIT_SETTINGS
    ).first()
    assert (decision.published, model_store.load().rank) == (winner, rank)
    assert model_store.store.find("candidate").notes["rank"] == 2


def test_tuning_saves_best_model_with_its_settings(spark, tmp_path):
    trials = run_tuning(
        make_batched_ratings_df(spark),
        str(tmp_path),
        FAST_FIT_SETTINGS,
        [1],
        [10.0, 0.001],
    )
    assert trials.filter("is_best").first().penalty == "0.001"
    assert ModelStore(spark, f"{tmp_path}/model").settings() == FitSettings(1, 2, 0.001)


def test_short_rank_one_fit_beats_mean_baseline_across_seeds(spark):
    grid = [FitSettings(1, 2, 0.001, seed) for seed in range(8)]
    trials = compare_settings(make_batched_ratings_df(spark), grid)
    assert all(
        trial.measures["test_rmse"] < trial.measures["baseline_rmse"]
        for trial in trials
    )


def test_out_of_fold_predictions_have_no_label_leakage(spark):
    before = out_of_fold_predictions(
        make_batched_ratings_df(spark), FAST_FIT_SETTINGS, folds=2
    )
    perturbed_df = before.selectExpr(
        "user_id", "item_id", "if(fold = 0, 50, rating) AS rating"
    )
    after = out_of_fold_predictions(perturbed_df, FAST_FIT_SETTINGS, folds=2)
    for fold in (0, 1):
        old, new = (
            [row[4] for row in rows_of(df) if row[3] == fold] for df in (before, after)
        )
        assert (old == pytest.approx(new)) == (fold == 0)


def test_backtest_skips_batch_without_training_history(spark):
    assert list(
        backtest(
            make_batched_ratings_df(spark).filter("batch_id < 2"),
            FAST_FIT_SETTINGS,
            loads=3,
        )
    ) == [1]


def test_id_encoding_round_trips(spark, layout, tmp_path):
    rows = [(2**62, -5, 1.0, 0, 1), (3, -5, None, 0, 1), (3, 2**40, 2.0, 0, 1)]
    ratings = make_ratings_df(spark, [*rows, (None, 8, 1.0, 0, 1)])
    version = encode_ratings(ratings, str(tmp_path))
    dictionary = IdDictionary.of(version.read("dictionary"))
    decoded_df = version.read("encoded")
    for side in ("user", "item"):
        decoded_df = dictionary.decode(
            decoded_df.withColumnRenamed(f"{side}_idx", "idx"), side
        )
        decoded_df = decoded_df.withColumnRenamed("id", f"{side}_id")
    assert set(rows_of(decoded_df.select(*ratings.columns))) == set(rows)


def test_dictionary_extend_is_idempotent(spark, tmp_path):
    ratings = make_ratings_df(spark, [(-1, 0, 1.0, 0, 2), (50, 0, 1.0, 0, 1)])
    added_counts = []
    for _ in range(2):
        dictionary = StoredDictionary(spark, str(tmp_path))
        dictionary.start_from(make_grid_model(spark))
        added_counts.append(dictionary.extend(ratings))
    assert added_counts == [2, 0] and len(dictionary.store.versions()) == 2
    assert rows_of(dictionary.read().dropna()) == [
        ("user", -1, 6, 2),
        ("user", 50, 5, 1),
    ]


def test_batch_upsert_is_idempotent(spark, tmp_path):
    table = open_latest_ratings(spark, str(tmp_path))
    table.upsert(
        make_ratings_df(spark, [(1, item, 1.0, 50, 1) for item in (1, 2, 3)]), "load-1"
    )
    batch_df = make_ratings_df(
        spark, [(1, 2, 2.0, 60, 2), (1, 3, 2.0, None, 2), (1, 4, 2.0, 10, 2)]
    )
    for _ in range(2):
        table.upsert(batch_df, "load-2")
        assert rows_of(table.read_outcomes()) == [
            (1, 1, 1.0, 50, 1, "untouched"),
            (1, 2, 2.0, 60, 2, "updated"),
            (1, 3, 1.0, 50, 1, "stale"),
            (1, 4, 2.0, 10, 2, "inserted"),
        ]


def test_fold_in_batch_is_idempotent(spark, tmp_path):
    model = make_grid_model(spark, scale=9.0)
    states = []
    for _ in range(2):
        vectors = open_user_vectors(model.users, str(tmp_path))
        fold_in_batch(vectors, make_batched_ratings_df(spark), 3, model.items)
        states.append((len(vectors.store.versions()), rows_of(vectors.read())))
    assert states[0] == states[1]
    assert [vector[0] for *_, vector in states[0][1]] == pytest.approx(
        [1, 2, 3, 4, 5], rel=0.05
    )


def test_user_vectors_are_not_reinitialized_after_compaction(spark, tmp_path):
    saved_users = make_grid_model(spark).users
    vectors = open_user_vectors(saved_users, str(tmp_path))
    for label in map(str, range(FAN_IN)):
        vectors.upsert(
            frame(spark, [(0, 1, [7.0])], vectors.read().schema.toDDL()), label
        )
    assert not vectors.has("saved-model")
    assert rows_of(open_user_vectors(saved_users, str(tmp_path)).read())[:2] == [
        (0, 1, [7.0]),
        (1, 0, [2.0]),
    ]
