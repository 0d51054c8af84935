"""Run a ready-made corpus query over a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from factorloom.llm import queries
from factorloom.session import open_session

QUERIES = (
    queries.document_languages,
    queries.document_quality,
    queries.document_likelihoods,
    queries.embedding_neighbors,
    queries.benchmark_copies,
    queries.document_tokens,
    queries.near_duplicate_groups,
    queries.document_shards,
    queries.page_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m factorloom.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(query.__name__, help=summary)
        command.add_argument("tables", help="the folder of tables")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = open_session(f"factorloom {args.query.__name__}")
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
