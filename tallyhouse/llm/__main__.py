"""CLI for corpus queries: `python -m tallyhouse.llm list` and `python -m tallyhouse.llm run`."""

import argparse
from collections.abc import Sequence

from tallyhouse import catalog
from tallyhouse.commands import add_commands, format_query_list, run_queries


def main(argv: Sequence[str] | None = None) -> None:
    """List the corpus queries, or run some of them on a folder with a `documents` table."""
    parser = argparse.ArgumentParser(prog="tallyhouse.llm", description=main.__doc__)
    queries = catalog.queries("llm")
    add_commands(parser, queries)
    args = parser.parse_args(argv)
    if args.command == "list":
        print(format_query_list(["llm"]))
    else:
        run_queries(queries, args)


if __name__ == "__main__":
    main()
