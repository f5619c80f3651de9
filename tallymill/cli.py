"""Run a job from the command line: ``python -m tallymill JOB --help`` lists its arguments."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill import commands
from tallymill.jobs.corpus import DEFAULT_SHARDS
from tallymill.jobs.packed import DEFAULT_VALUE_COUNT
from tallymill.plans.catalog import get_builtin_queries
from tallymill.runtime import SESSION_SETTINGS
from tallymill.sources.archives import FIRST_DAY
from tallymill.sources.tables import write_table
from tallymill.sources.ticks import TIME_UNITS

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job in the ``spark-submit`` session, or in a local one if there is none."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    spark = SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    command = options.pop("command")
    save_path = options.pop("save", None)
    try:
        result = command(spark, **options)
    except (FileNotFoundError, ValueError) as error:
        parser.error(str(error))
    if isinstance(result, DataFrame):
        (write_table(result, save_path) if save_path else result).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
    elif result:
        print(*result, sep="\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for command in commands.COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
            command,
        )
    return parser


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add a command's positional parameters as CLI arguments, and its keyword-only ones as options."""
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            help=f"folder for the whole table; only {_MAX_DISPLAY_ROWS} rows are shown",
        )
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        spec = _get_argument_specs()[parameter.name]
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            required = "default" not in spec and parameter.default is parameter.empty
            parser.add_argument(flag, required=required, **spec)
        else:
            parser.add_argument(parameter.name, **spec)


def _get_argument_specs() -> dict[str, dict]:
    date_spec = {"type": dt.date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "path": {"help": "file or folder"},
        "paths": {"nargs": "+", "help": "files or folders"},
        "pairs": {"nargs": "+", "help": "names of pairs"},
        "name": {
            "choices": sorted(get_builtin_queries()),
            "metavar": "NAME",
            "help": "one of %(choices)s",
        },
        "output": {"help": "output folder"},
        "interval": {"help": "such as 500ms, 1s, 5m, 1h or 3d"},
        "intervals": {"nargs": "+", "help": "such as 1s 5m 1h"},
        "grace": {
            "default": "10m",
            "help": "how long after its trade a message may come",
        },
        "pause": {"default": "10s", "help": "the longest gap within a burst"},
        "every": {
            "default": None,
            "help": "keep running, with a batch this often, such as '1 minute'",
        },
        "time_unit": {
            "choices": list(TIME_UNITS),
            "default": "us",
            "help": "what the timestamps count",
        },
        "seed": {
            "type": int,
            "default": 0,
            "help": "the same seed gives the same draws",
        },
        "gibibytes": {
            "type": float,
            "default": DEFAULT_VALUE_COUNT / commands.VALUES_PER_GIBIBYTE,
        },
        "location": {"help": "folder or web address of the archives"},
        "run_date": {
            **date_spec,
            "default": dt.datetime.now(dt.UTC).date(),
            "help": "by default today",
        },
        "first_day": {
            **date_spec,
            "default": FIRST_DAY,
            "help": "by default %(default)s",
        },
        "tasks": {"type": int, "default": None, "help": "downloads at once"},
        "shards": {
            "type": int,
            "default": DEFAULT_SHARDS,
            "help": "with more, a revision rewrites less",
        },
        "basic": {
            "action": "store_true",
            "default": False,
            "help": "basic capitals only, and no context",
        },
    }
