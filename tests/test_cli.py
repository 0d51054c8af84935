"""End-to-end tests for every CLI command, from argument parsing to published output."""

from __future__ import annotations

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.sql.streaming import DataStreamReader

from factorloom.cli import main
from factorloom.plans.recommendation_sql import TOP_UNSEEN_ITEMS
from factorloom.settings import FitSettings
from factorloom.sources.models import ModelStore
from factorloom.sources.tables import Tables
from factorloom.sources.text import append_lines
from tests.support import assert_same_rows, run_sql

FAST_FIT_ARGS = "--rank 2 --iterations 1"
# Maps each command to the path pattern of a table it writes.
COMMANDS = {
    "holdout {files} {out} --train-percent 70 --cold-start nan "
    + FAST_FIT_ARGS: "v*/table=predictions",
    "fit-export {files} {out} --user 1 --single-file "
    + FAST_FIT_ARGS: "table=recommendations",
    "nightly {ratings} {out} --implicit --duplicates sum "
    + FAST_FIT_ARGS: "results/table=recommendations",
    "tune {ratings} {out} --ranks 1 2 --penalties 0.1 --iterations 1": "trials/v*/table=trials",
    "recommend {model} {out}": "table=recommendations",
    "recommend {model} {out} --side item --top-n 2": "table=recommendations",
    "recommend {model} {out} --side item --id 100": "table=recommendations",
    "export-scores {ratings} {out} --model {model}": "table=item_factors",
    "prune {ratings} {out} --least-partners 3": "table=ratings",
    "load-history {history} {out}": "history/v*/table=ratings",
    "query {tables} {out} --name factor_summary": "table=factor_summary",
    "stream-refit {topic} {out} --history {history} --export {out}/ml --once "
    + FAST_FIT_ARGS: "ml/userF*",
    "stream-ingest {topic} {out} --stop-after 5": "messages/v*/table=quarantine",
    "stream-counts {topic} {out} --once": "counts/v*/table=totals",
    "stream-health {topic} {out} --once": "health/v*/table=totals",
    "stream-latest {topic} {out} --once": "ratings/v*/table=changes",
    "stream-monitor {ratings} {out} --model {model} --once": "errors/v*/table=totals",
    "stream-fold-in {ratings} {out} --model {model} --once": "user_factors/*batch*/table=changes",
    "stream-serve {requests} {out} --model {model} --ratings {ratings} --once": (
        "answers/v*/table=answers"
    ),
    "stream-uptake {topic} {out} --model {model} --requests {requests} --once": (
        "outcomes/v*/table=changes"
    ),
}


@pytest.fixture(scope="module")
def inputs(spark, odd_dir, tmp_path_factory):
    tables = Tables(spark, odd_dir)
    input_dir = tmp_path_factory.mktemp("inputs")
    append_lines(tables.read("rating_lines"), f"{input_dir}/files")
    append_lines(tables.read("history_lines"), f"{input_dir}/history")
    ModelStore(spark, f"{input_dir}/model").publish(tables.saved_model())
    return {
        **{name: f"{input_dir}/{name}" for name in ("files", "history", "model")},
        "tables": odd_dir,
        "ratings": f"{odd_dir}/ratings.parquet",
        "topic": f"{odd_dir}/topic_messages.parquet",
        "requests": f"{odd_dir}/user_requests.parquet",
    }


@pytest.fixture
def run(spark, inputs, tmp_path, monkeypatch):
    monkeypatch.setattr("factorloom.cli.open_session", lambda _: spark)
    return lambda command: main(
        [arg.format(out=tmp_path, **inputs) for arg in command.split()]
    )


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_command_publishes_its_output(spark, run, tmp_path, command):
    assert run(command) == 0
    assert not spark.read.parquet(f"{tmp_path}/{COMMANDS[command]}").isEmpty()
    assert not spark.streams.active


def test_recommend_can_exclude_rated_items(spark, run, inputs, tmp_path):
    assert run("recommend {model} {out} --without {ratings}") == 0
    recommendations = spark.read.parquet(f"{tmp_path}/table=recommendations")
    assert_same_rows(recommendations, run_sql(inputs["tables"], TOP_UNSEEN_ITEMS))


def test_promote_fits_candidate_against_imported_model(spark, run, tmp_path):
    ratings = spark.range(20).selectExpr("id AS user", "100 AS item", "-50D AS rating")
    ALS(rank=1, maxIter=1, seed=0).fit(ratings).save(f"{tmp_path}/theirs")
    assert run("import-model {out}/theirs {out}/first") == 0
    assert run("export-model {out}/first {out}/older --library mllib") == 0
    assert run("import-model {out}/older {out}/model") == 0
    assert run("promote {ratings} {out} --seed 3 " + FAST_FIT_ARGS) == 0
    candidate = ModelStore(spark, f"{tmp_path}/model").store.find("candidate")
    assert FitSettings(**candidate.notes["settings"]) == FitSettings(2, 1, 0.1, seed=3)


def test_kafka_options_are_passed_to_reader(run, monkeypatch):
    def fake_load(_, **options):
        captured_options.update(options)
        raise ValueError("There is no broker")

    captured_options = {}
    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    run(
        "stream-ingest ratings {out} --brokers broker.example:9092 --max-offsets-per-trigger 500"
    )
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "ratings",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_export_replay_prints_output_directory(spark, run, capsys):
    assert run("export-replay {files} {out}") == 0
    assert spark.read.csv(capsys.readouterr().out.strip()).columns == [
        "_c0",
        "_c1",
        "_c2",
        "_c3",
    ]


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("holdout {files} {out} --rank 0", "rank must be above 0"),
        ("fit-export {files} {out} --fail-on-bad-lines", "part-"),
        ("holdout {out}/nowhere {out}", "Path does not exist"),
        ("recommend {out} {out}", "Nothing has been published"),
        ("import-model {out} {out}", "holds no model"),
    ],
)
def test_invalid_input_exits_with_error_message(run, capsys, command, complaint):
    assert run(command) == 1
    assert complaint in capsys.readouterr().err
