"""Command-line interface: ``python -m tallyhouse <command> [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException

from tallyhouse.commands import COMMANDS, REPORTS, STREAMS, UsageError
from tallyhouse.operators.constraints import RefusedDataError
from tallyhouse.plans.runs import DAILY_STEPS
from tallyhouse.session import session_builder
from tallyhouse.sources.inputs import SchemaMismatchError
from tallyhouse.sources.warehouse import ConcurrentWriteError, Warehouse

_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_OPTION = {"action": "store_true"}

# Keyword arguments for argparse's add_argument, keyed by command parameter name.
_OPTIONS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "inputs": {"help": "folder of input tables, each named <table>.parquet"},
    "landing": {"help": "folder of raw CSV increments"},
    "target": {"help": "folder of the tables that other tools read"},
    "run_id": {"help": "name of the run; the same name again resumes it"},
    "run_date": {
        "help": "the day before this one is loaded (default: today)",
        **_DATE_OPTION,
    },
    "day": {"help": "only this day", **_DATE_OPTION},
    "days": {"help": "the days of the increments", "nargs": "+", **_DATE_OPTION},
    "first_day": {"help": "the earliest day to load", **_DATE_OPTION},
    "last_day": {"help": "the latest day to load", **_DATE_OPTION},
    "month": {"help": "only the month of this day", **_DATE_OPTION},
    "strict": {
        "help": "fail, writing nothing, instead of quarantining",
        **_FLAG_OPTION,
    },
    "replace_facts": {
        "help": "drop earlier loads' facts instead of appending",
        **_FLAG_OPTION,
    },
    "stop_after": {"help": "pause after this step", "choices": DAILY_STEPS},
    "hold_back_unusual": {
        "help": "leave out increments that look anomalous",
        **_FLAG_OPTION,
    },
    "any_ids": {"help": "save the sort that numbers the facts by time", **_FLAG_OPTION},
    "null_words": {"help": "CSV fields to read as null, such as NA", "nargs": "+"},
    "job": {"help": "the streaming job", "choices": STREAMS},
    "name": {"help": "one of: %(choices)s", "choices": REPORTS, "metavar": "NAME"},
    "query": {"help": "a Spark SQL query"},
    "files_per_batch": {"help": "take at most this many files at a time", "type": int},
    "force": {"help": "also tables that are hardly fragmented", **_FLAG_OPTION},
}

_EXPECTED_ERRORS = (
    AnalysisException,
    ConcurrentWriteError,
    FileNotFoundError,
    RefusedDataError,
    SchemaMismatchError,
    UsageError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = session_builder(f"tallyhouse {command.__name__}").getOrCreate()
    if "warehouse" in options:
        options["warehouse"] = Warehouse(spark, options["warehouse"])
    else:
        options["spark"] = spark
    try:
        result = command(**options)
    except _EXPECTED_ERRORS as error:
        print(f"tallyhouse: {error}", file=sys.stderr)
        return 1

    if output:
        result.write.parquet(output)
    elif result is not None:
        result.show(truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A retail order warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in signature.parameters.items():
            if name == "spark":
                continue
            required = parameter.default is parameter.empty
            kwargs = {"required": True} if required else {"default": parameter.default}
            subparser.add_argument(
                f"--{_to_kebab_case(name)}", **kwargs, **_OPTIONS[name]
            )
        if signature.return_annotation is not None:
            subparser.add_argument(
                "--output", help="write the result to this new Parquet folder"
            )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
