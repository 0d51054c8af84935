"""Matrix-factorization recommendations on Spark. Each command runs one job."""

from __future__ import annotations

import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from factorloom.functions.clock import DAY
from factorloom.jobs import loading, promotion, reporting
from factorloom.jobs.fit_export import SAMPLE_USER, run_fit_export
from factorloom.jobs.holdout import HOLDOUT_SETTINGS, run_holdout
from factorloom.jobs.nightly import SERVING_SETTINGS, run_nightly
from factorloom.model import ITEM, USER
from factorloom.operators import recommending
from factorloom.operators.duplicates import DUPLICATE_POLICIES
from factorloom.operators.scoring import COLD_START_POLICIES
from factorloom.operators.splitting import TRAIN_PERCENT
from factorloom.operators.validation import filter_usable
from factorloom.plans import all_queries
from factorloom.session import open_session
from factorloom.settings import BATCH_SECONDS, DEFAULT_TOP_N, FitSettings
from factorloom.sources.metrics import METRICS
from factorloom.sources.models import ModelStore
from factorloom.sources.result_folder import replace_result
from factorloom.sources.spark_models import (
    MODEL_FORMATS,
    read_spark_model,
    write_spark_model,
)
from factorloom.sources.table_set import TableSet
from factorloom.sources.tables import SCHEMAS
from factorloom.sources.text import read_lines, stream_lines
from factorloom.sources.topic import stream_archived_messages, stream_kafka_messages
from factorloom.streaming.base import StreamJob
from factorloom.streaming.fold_in import FoldInStream
from factorloom.streaming.ingest import HistoryLoader, LatestRatings, MessageIngest
from factorloom.streaming.monitoring import DailyCounts, ErrorMonitor, TopicHealth
from factorloom.streaming.refit import RefitStream
from factorloom.streaming.serving import RatedItems, RequestServer
from factorloom.streaming.uptake import ListUptake, union_requests_and_messages

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    try:
        args.run(open_session(f"factorloom {args.command}"), args)
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as exc:
        print(f"factorloom {args.command}: {exc}", file=sys.stderr)
        return 1
    return 0


def holdout(spark: SparkSession, args: Namespace) -> None:
    """Split strictly parsed '::' rating files into train and test sets and report test RMSE."""
    result = run_holdout(
        spark,
        args.input,
        args.output,
        _build_fit_settings(args),
        train_percent=args.train_percent,
        cold_start=args.cold_start,
        fail_on_bad_lines=args.fail_on_bad_lines,
    )
    _print_result(result, "item_factors", "user_factors", METRICS)


def fit_export(spark: SparkSession, args: Namespace) -> None:
    """Train on leniently parsed '::' rating files and export predictions, factors and MSE."""
    result = run_fit_export(
        spark,
        args.input,
        args.output,
        _build_fit_settings(args),
        user_id=args.user,
        top_n=args.top_n,
        single_file=args.single_file,
        fail_on_bad_lines=args.fail_on_bad_lines,
    )
    _print_result(result, "recommendations", METRICS)


def nightly(spark: SparkSession, args: Namespace) -> None:
    """Validate a ratings table, publish a new model and recommend unrated items to each user."""
    ratings = _table(spark, "ratings", args.input)
    run = run_nightly(
        ratings,
        args.output,
        _build_fit_settings(args),
        duplicates=args.duplicates,
        top_n=args.top_n,
    )
    _print_result(run.result, "recommendations")


def tune(spark: SparkSession, args: Namespace) -> None:
    """Grid-search rank and penalty on a ratings table; publish the best model by holdout RMSE."""
    settings = FitSettings(iterations=args.iterations, seed=args.seed)
    ratings = _table(spark, "ratings", args.input)
    promotion.run_tuning(
        ratings, args.output, settings, args.ranks, args.penalties
    ).show()


def promote(spark: SparkSession, args: Namespace) -> None:
    """Retrain, and replace the model in OUTPUT/model if RMSE on the latest batch improves."""
    ratings = _table(spark, "ratings", args.input)
    promotion.run_promotion(ratings, args.output, _build_fit_settings(args)).show()


def recommend(spark: SparkSession, args: Namespace) -> None:
    """Publish top-N recommendations from the current model in the model store INPUT."""
    model = ModelStore(spark, args.input).load()
    seen = (
        None
        if args.without is None
        else filter_usable(_table(spark, "ratings", args.without))
    )
    if args.id is not None:
        recommendations = recommending.recommend_for_id(
            model, args.side, args.id, args.top_n
        )
    elif args.side == USER:
        recommendations = recommending.recommend_items(model, args.top_n, seen)
    else:
        recommendations = recommending.recommend_users(model, args.top_n, seen)
    _publish_table(recommendations, args.output, "recommendations")


def export_scores(spark: SparkSession, args: Namespace) -> None:
    """Export a ratings table with model predictions and the corresponding factor vectors."""
    ratings = filter_usable(_table(spark, "ratings", args.input))
    model = ModelStore(spark, args.model).load()
    _print_result(reporting.export_scores_and_vectors(ratings, model, args.output))


def prune(spark: SparkSession, args: Namespace) -> None:
    """Apply k-core filtering to drop users and items with too few interactions."""
    ratings = _table(spark, "ratings", args.input)
    _print_result(loading.prune_ratings(ratings, args.output, args.least_partners))


def import_model(spark: SparkSession, args: Namespace) -> None:
    """Import a saved Spark ML or MLlib model as the current version in a model store."""
    model = read_spark_model(spark, args.input)
    _print_result(ModelStore(spark, args.output).publish(model, label="import"))


def export_model(spark: SparkSession, args: Namespace) -> None:
    """Export the current model from a model store in Spark ML or MLlib format."""
    write_spark_model(ModelStore(spark, args.input).load(), args.output, args.library)


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new comma-delimited files from a directory into a history table."""
    HistoryLoader(spark, args.output).catch_up(stream_lines(spark, args.input))


def export_replay(spark: SparkSession, args: Namespace) -> None:
    """Convert '::' rating files to comma-delimited files that can be replayed into the topic."""
    print(loading.export_for_replay(read_lines(spark, args.input), args.output))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the tables in the directory INPUT and publish the result."""
    _publish_table(all_queries()[args.name](spark, args.input), args.output, args.name)


def stream_refit(spark: SparkSession, args: Namespace) -> None:
    """Retrain after each micro-batch, replace the model and refresh all recommendations."""
    job = RefitStream(
        spark,
        args.output,
        args.history,
        _build_fit_settings(args),
        top_n=args.top_n,
        duplicates=args.duplicates,
        remember_messages=not args.batch_only,
        warm_iterations=args.warm_iterations,
        export_folder=args.export,
    )
    _run_stream(job, _read_messages(spark, args), args)


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse messages into ratings and quarantine tables with exactly-once semantics."""
    _run_stream(MessageIngest(spark, args.output), _read_messages(spark, args), args)


def stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Count the ratings on the topic per day."""
    _run_stream(DailyCounts(spark, args.output), _read_messages(spark, args), args)


def stream_health(spark: SparkSession, args: Namespace) -> None:
    """Count the accepted and rejected messages on the topic per hour."""
    _run_stream(TopicHealth(spark, args.output), _read_messages(spark, args), args)


def stream_latest(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest rating for each user-item pair on the topic."""
    _run_stream(LatestRatings(spark, args.output), _read_messages(spark, args), args)


def stream_monitor(spark: SparkSession, args: Namespace) -> None:
    """Track the current model's hourly error on a streaming ratings table."""
    job = ErrorMonitor(spark, args.output, ModelStore(spark, args.model))
    _run_stream(job, _read_table_stream(spark, "ratings", args.input), args)


def stream_fold_in(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a model's user factors from a streaming ratings table."""
    model_store = ModelStore(spark, args.model)
    job = FoldInStream(spark, args.output, model_store.load(), model_store.settings())
    _run_stream(job, _read_table_stream(spark, "ratings", args.input), args)


def stream_serve(spark: SparkSession, args: Namespace) -> None:
    """Serve a streaming table of user requests, always using the latest published model."""
    rated_items = None
    if args.ratings is not None:
        ratings = _read_table_stream(spark, "ratings", args.ratings)
        rated_items = RatedItems(spark, f"{args.output}/rated", ratings)
    job = RequestServer(spark, args.output, ModelStore(spark, args.model), rated_items)
    _run_stream(job, _read_table_stream(spark, "user_requests", args.input), args)


def stream_uptake(spark: SparkSession, args: Namespace) -> None:
    """Count the recommendations users act on within the attribution window after a request."""
    job = ListUptake(
        spark, args.output, ModelStore(spark, args.model).load(), args.window
    )
    requests = _read_table_stream(spark, "user_requests", args.requests)
    _run_stream(
        job, union_requests_and_messages(requests, _read_messages(spark, args)), args
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="factorloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        handler: Command, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        command.set_defaults(run=handler)
        command.add_argument("input", metavar="INPUT", help="what to read")
        command.add_argument(
            "output", metavar="OUTPUT", help="the folder to publish in"
        )
        for add_options in option_sets:
            add_options(command)
        return command

    command = add(holdout, _make_fit_options(HOLDOUT_SETTINGS), _line_options)
    command.add_argument(
        "--train-percent", type=int, default=TRAIN_PERCENT, help="share to fit"
    )
    command.add_argument(
        "--cold-start",
        choices=COLD_START_POLICIES,
        default="null",
        help="prediction for a held-out rating whose user or item was not fitted",
    )
    command = add(
        fit_export, _make_fit_options(FitSettings()), _line_options, _list_options
    )
    command.add_argument(
        "--user", type=int, default=SAMPLE_USER, help="whom to list items for"
    )
    command.add_argument(
        "--single-file", action="store_true", help="predictions in one file"
    )
    add(
        nightly,
        _make_fit_options(SERVING_SETTINGS),
        _list_options,
        _make_duplicate_options("latest"),
    )
    command = add(
        tune, _make_fit_options(promotion.TUNING_SETTINGS, only=("iterations", "seed"))
    )
    command.add_argument(
        "--ranks", type=int, nargs="+", default=promotion.RANKS, help="to try"
    )
    command.add_argument(
        "--penalties", type=float, nargs="+", default=promotion.PENALTIES, help="to try"
    )
    add(promote, _make_fit_options(SERVING_SETTINGS))
    command = add(recommend, _list_options)
    command.add_argument(
        "--side", choices=(USER, ITEM), default=USER, help="who gets the lists"
    )
    scope_group = command.add_mutually_exclusive_group()
    scope_group.add_argument(
        "--id", type=int, help="list for this one user or item only"
    )
    scope_group.add_argument(
        "--without", metavar="RATINGS", help="leave out the pairs of this table"
    )
    add(export_scores, _model_options)
    add(prune).add_argument(
        "--least-partners", type=int, default=FitSettings.rank, help="per id"
    )
    add(import_model)
    add(export_model).add_argument(
        "--library", choices=MODEL_FORMATS, default="ml", help="reader"
    )
    add(load_history)
    add(export_replay)
    add(query).add_argument(
        "--name",
        required=True,
        choices=sorted(all_queries()),
        metavar="NAME",
        help="%(choices)s",
    )

    command = add(
        stream_refit,
        _topic_options,
        _make_fit_options(FitSettings()),
        _list_options,
        _make_duplicate_options("keep"),
    )
    command.add_argument("--history", required=True, help="the log shipper's folder")
    command.add_argument(
        "--batch-only",
        action="store_true",
        help="fit the history plus the current batch only",
    )
    command.add_argument(
        "--warm-iterations",
        type=int,
        help="go on from the last model, with so many iterations",
    )
    command.add_argument(
        "--export", metavar="FOLDER", help="also keep the model here for Spark ML"
    )
    for handler in (stream_ingest, stream_counts, stream_health, stream_latest):
        add(handler, _topic_options)
    for handler in (stream_monitor, stream_fold_in):
        add(handler, _stream_options, _model_options)
    command = add(stream_serve, _stream_options, _model_options)
    command.add_argument(
        "--ratings", help="growing table of ratings whose items to leave out"
    )
    command = add(stream_uptake, _topic_options, _model_options)
    command.add_argument(
        "--requests", required=True, help="growing table of user requests"
    )
    command.add_argument(
        "--window", type=int, default=DAY, help="seconds in which actions count"
    )
    return parser


_SETTING_HELP = {
    "rank": "numbers per vector",
    "iterations": "alternations between items and users",
    "penalty": "regularization, weighted by each id's ratings",
    "seed": "for the random start and any random split",
    "implicit": "read ratings as strength of interest",
    "confidence": "weight per unit of implicit interest",
}


def _make_fit_options(
    defaults: FitSettings, only: Sequence[str] = tuple(_SETTING_HELP)
) -> Callable[[ArgumentParser], None]:
    def add_options(command: ArgumentParser) -> None:
        for name in only:
            default = getattr(defaults, name)
            kwargs = (
                {"action": "store_true"}
                if default is False
                else {"type": type(default)}
            )
            command.add_argument(
                f"--{name}", default=default, help=_SETTING_HELP[name], **kwargs
            )

    return add_options


def _make_duplicate_options(default: str) -> Callable[[ArgumentParser], None]:
    return lambda command: command.add_argument(
        "--duplicates",
        choices=DUPLICATE_POLICIES,
        default=default,
        help="of one user-item pair",
    )


def _line_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--fail-on-bad-lines",
        action="store_true",
        help="stop instead of quarantining them",
    )


def _list_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--top-n", type=int, default=DEFAULT_TOP_N, help="length of a list"
    )


def _model_options(command: ArgumentParser) -> None:
    command.add_argument("--model", required=True, help="folder of a published model")


def _stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--every", type=float, default=BATCH_SECONDS, help="seconds per batch"
    )
    stop_group = command.add_mutually_exclusive_group()
    stop_group.add_argument(
        "--once", action="store_true", help="stop as soon as caught up"
    )
    stop_group.add_argument(
        "--stop-after", type=float, metavar="SECONDS", help="stop after this long"
    )


def _topic_options(command: ArgumentParser) -> None:
    _stream_options(command)
    command.add_argument(
        "--brokers",
        help="read INPUT as a Kafka topic here, not as a folder of archived messages",
    )
    command.add_argument(
        "--starting-offsets",
        default="earliest",
        help="where in Kafka a new stream begins",
    )
    command.add_argument(
        "--max-offsets-per-trigger", type=int, help="Kafka messages per batch"
    )


def _build_fit_settings(args: Namespace) -> FitSettings:
    return FitSettings(
        **{field.name: getattr(args, field.name) for field in fields(FitSettings)}
    )


def _table(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def _read_table_stream(spark: SparkSession, name: str, path: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[name]).parquet(path)


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.brokers:
        return stream_kafka_messages(
            spark,
            args.brokers,
            args.input,
            args.starting_offsets,
            args.max_offsets_per_trigger,
        )
    return stream_archived_messages(spark, args.input)


def _run_stream(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    if args.once:
        job.catch_up(stream)
    else:
        job.run(stream, args.every, args.stop_after)


def _publish_table(df: DataFrame, output: str, table: str) -> None:
    with replace_result(df.sparkSession, output) as result:
        result.write(table, df)
    _print_result(result, table)


def _print_result(result: TableSet, *tables: str) -> None:
    for table in tables:
        print(table)
        result.read(table).show(truncate=False)
    print(f"Published {result.folder}")
