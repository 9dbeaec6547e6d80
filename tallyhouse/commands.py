"""Reusable `list` and `run` CLI subcommands for any set of queries."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame

from tallyhouse import catalog
from tallyhouse.session import start_session
from tallyhouse.sources.files import publish

Queries = Mapping[str, Callable[..., DataFrame]]


def add_commands(
    parser: argparse.ArgumentParser, queries: Queries
) -> argparse.ArgumentParser:
    """Register both subcommands and return the `run` subparser so callers can add options."""
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and say what it gives")
    run_parser = subparsers.add_parser(
        "run", help="run queries and show their first rows"
    )
    run_parser.add_argument("names", nargs="+", metavar="query", choices=queries)
    run_parser.add_argument(
        "--input", required=True, help="folder of <table>.parquet sources"
    )
    run_parser.add_argument(
        "--output", help="folder to store the results in; without it none are kept"
    )
    run_parser.add_argument(
        "--master", help="Spark master, if the environment does not set one"
    )
    return run_parser


def format_query_list(subjects: Iterable[str]) -> str:
    """Format query names and descriptions, grouped by subject."""
    lines = []
    for subject in subjects:
        queries = catalog.queries(subject).items()
        lines += [
            subject,
            *(f"  {name:<32}{inspect.getdoc(query)}" for name, query in queries),
        ]
    return "\n".join(lines)


def run_queries(queries: Queries, args: argparse.Namespace, **options: object) -> None:
    """Run the selected queries, passing each only the `options` that its signature accepts."""
    spark, options = start_session(args.master), {"output": args.output, **options}
    for name in args.names:
        accepted_keys = (
            inspect.signature(queries[name]).parameters.keys() & options.keys()
        )
        result_df = queries[name](
            spark, args.input, **{key: options[key] for key in accepted_keys}
        )
        # A query that accepts `output` is a job and has already written its own tables.
        if args.output and "output" not in accepted_keys:
            result_df = publish(result_df, args.output, name)
        print(name)
        result_df.show(truncate=40)
