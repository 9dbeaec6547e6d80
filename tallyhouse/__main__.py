"""CLI entry point for `python -m tallyhouse list` and `python -m tallyhouse run`."""

import argparse
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from tallyhouse import catalog
from tallyhouse.commands import add_commands, format_query_list, run_queries
from tallyhouse.functions.conditions import Range
from tallyhouse.housing.listings import DEFAULT_MARKET, Market
from tallyhouse.sources.tables import SourceError


def main(argv: Sequence[str] | None = None) -> None:
    """List the queries, or run some of them on a folder of source tables."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(format_query_list(catalog.SUBJECTS))
        return
    market = Market(**{name: getattr(args, name) for name in asdict(DEFAULT_MARKET)})
    try:
        run_queries(catalog.queries(), args, market=market)
    except SourceError as error:
        parser.exit(1, f"tallyhouse: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=main.__doc__)
    run_parser = add_commands(parser, catalog.queries())
    market_group = run_parser.add_argument_group("housing market")
    for name, default in asdict(DEFAULT_MARKET).items():
        option = f"--{name.replace('_', '-')}"
        if name == "sales_periods":
            market_group.add_argument(
                option,
                type=_parse_periods,
                default=default,
                help="such as fast:0:30,slow:30",
            )
        else:
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            market_group.add_argument(
                option, type=parse, default=default, help="default: %(default)s"
            )
    return parser


def _parse_periods(text: str) -> tuple[Range, ...]:
    periods = (period.split(":") for period in text.split(","))
    return tuple(Range(label, *map(float, bounds)) for label, *bounds in periods)


if __name__ == "__main__":
    main()
