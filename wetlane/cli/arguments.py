"""The commands' arguments."""

import json
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from wetlane.analytics.filters import PERIOD_UNITS
from wetlane.catalog import all_queries
from wetlane.cli import commands
from wetlane.extraction.calls import CallPolicy
from wetlane.extraction.lookups import ARCHIVE, POINT
from wetlane.quality.suite import DEFAULT_BOUNDS


def _json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _warehouse_options(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse")
    parser.add_argument(
        "--schema", nargs=2, action="append", default=[], metavar=("LAYER", "NAME")
    )


def _add_credential_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--credentials",
        type=_json_file,
        default={},
        metavar="FILE",
        help="JSON object of secrets",
    )


def _extraction_options(parser: ArgumentParser) -> None:
    parser.add_argument("--weather-folder", required=True)
    parser.add_argument(
        "--ledger", required=True, help="folder of the ledger of settled dates"
    )
    parser.add_argument(
        "--by-join-cell",
        action="store_true",
        help="request and store weather under the join's cells",
    )
    service = parser.add_mutually_exclusive_group(required=True)
    service.add_argument("--service-url", help="address of the hourly weather archive")
    service.add_argument(
        "--recorded",
        metavar="DATA_DIR",
        help="answer offline from this dataset instead",
    )
    _add_call_options(parser)


def _provider_options(parser: ArgumentParser) -> None:
    parser.add_argument("--provider", choices=(POINT, ARCHIVE), required=True)
    parser.add_argument("--service-url", required=True)
    parser.add_argument(
        "--per-stratum",
        type=int,
        default=5,
        help="accidents to draw per state and condition",
    )
    parser.add_argument("--seed", type=int, default=0)
    _add_call_options(parser)


def _add_call_options(parser: ArgumentParser) -> None:
    for name in ("timeout", "pause", "retry_pause"):
        parser.add_argument(
            _to_option_flag(name),
            type=float,
            default=getattr(CallPolicy, name),
            metavar="SECONDS",
        )
    for name in ("max_retries", "lanes"):
        parser.add_argument(
            _to_option_flag(name), type=int, default=getattr(CallPolicy, name)
        )
    _add_credential_options(parser)


def _database_options(parser: ArgumentParser) -> None:
    parser.add_argument("--jdbc-url")
    parser.add_argument("--connections", type=int, default=8)
    parser.add_argument(
        "--ranges",
        nargs=3,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN", "BOUND,BOUND,..."),
        help="read this table in ranges of an indexed column",
    )
    _add_credential_options(parser)


def _converted_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--converted",
        action="store_true",
        help="load the folder's NAME_utf8.csv files instead",
    )


def _updates_option(parser: ArgumentParser) -> None:
    parser.add_argument("--updates", help="Parquet table of late and corrected reports")


def _guard_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--if-empty", action="store_true", help="leave a table that has rows as it is"
    )


def _strict_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop on an unreadable date, time or weather key",
    )


def _bound_options(parser: ArgumentParser) -> None:
    for name, kind in {
        "dates": date.fromisoformat,
        "deaths": int,
        "latitudes": float,
        "town_ratio": float,
    }.items():
        default = getattr(DEFAULT_BOUNDS, name)
        parser.add_argument(
            _to_option_flag(name),
            nargs=2,
            type=kind,
            default=default,
            metavar=("LOW", "HIGH"),
        )


def _filter_options(parser: ArgumentParser) -> None:
    parser.add_argument("--uf", help="state")
    parser.add_argument(
        "--last-n",
        type=int,
        help="keep the N whole units before the one that holds --as-of",
    )
    parser.add_argument("--last-unit", choices=PERIOD_UNITS, default="month")
    for name in ("date_from", "date_to", "as_of"):
        parser.add_argument(
            _to_option_flag(name), type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    parser.set_defaults(as_of=date.today())


def _trigger_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, e.g. "1 minute"; else catch up and stop',
    )


def _stream_options(parser: ArgumentParser) -> None:
    parser.add_argument("job", choices=commands.STREAM_JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("state_folder")


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="as listed by the queries command",
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )


def _to_option_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wetlane", description="Road accidents and the weather they happened in."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    subparsers = parser.add_subparsers(required=True)

    def add(
        command: Callable,
        paths: Sequence[str],
        *options: Callable[[ArgumentParser], None],
    ) -> None:
        own = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        own.set_defaults(command=command)
        for name in paths:
            own.add_argument(name)
        for add_options in options:
            add_options(own)

    folders = ["accident_folder", "converted_folder"]
    whole_job = _warehouse_options, _extraction_options, _strict_option, _bound_options
    add(commands.run, folders, *whole_job)
    add(commands.update, ["accident_folder"], _updates_option, *whole_job)
    add(commands.convert, ["source", "converted_folder"])
    add(
        commands.load_accidents,
        ["accident_folder"],
        _warehouse_options,
        _converted_option,
    )
    add(commands.extract, [], _warehouse_options, _extraction_options)
    add(commands.load_weather, ["weather_folder"], _warehouse_options, _guard_option)
    add(commands.sync, [], _warehouse_options, _database_options)
    add(commands.build, [], _warehouse_options, _strict_option)
    add(commands.audit, [], _warehouse_options)
    add(commands.check, [], _warehouse_options, _bound_options)
    add(commands.dashboard, [], _warehouse_options, _filter_options)
    add(commands.refresh, ["updates"], _warehouse_options)
    add(commands.backfill, ["weather_folder"], _warehouse_options)
    add(commands.try_provider, ["output"], _warehouse_options, _provider_options)
    add(commands.watch, ["accident_folder", "state_folder"], _trigger_option)
    add(commands.stream, [], _stream_options, _trigger_option)
    add(commands.queries, [])
    add(commands.query, [], _query_options)
    return parser
