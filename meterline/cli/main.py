"""Parse command-line arguments and run the selected command in a Spark session."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from types import ModuleType

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline.cli import delivery, forecasts, indexes, live, reports, table
from meterline.cli.options import Command, key_value
from meterline.session import build_session

_PREVIEW_ROWS = 50


def build_parser() -> ArgumentParser:
    modules = (delivery, table, indexes, forecasts, live, reports)
    return command_parser(
        "meterline", "Clean, deliver and forecast taxi trips with Spark.", modules
    )


def command_parser(
    program: str, description: str, modules: Sequence[ModuleType]
) -> ArgumentParser:
    """Build a parser with the Spark session options and every command declared in ``modules``."""
    parser = ArgumentParser(program, description=description)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit has not set one"
    )
    parser.add_argument(
        "--conf", help="Spark setting", type=key_value, action="append", metavar="K=V"
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    for module in modules:
        for handler, options in (
            value for value in vars(module).values() if isinstance(value, Command)
        ):
            doc = inspect.getdoc(handler)
            subparser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=doc.splitlines()[0],
                description=doc,
            )
            subparser.set_defaults(run=handler)
            for name, settings in options:
                subparser.add_argument(name, **settings)
    return parser


def run_command(spark: SparkSession, args: Namespace) -> None:
    result = args.run(spark, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(_PREVIEW_ROWS, truncate=False)
    elif result is not None:
        print(result)


def main(
    argv: Sequence[str] | None = None, parser: ArgumentParser | None = None
) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    spark = build_session(
        f"meterline {args.run.__name__}", args.master, dict(args.conf or [])
    )
    try:
        run_command(spark, args)
    except (PySparkException, FileNotFoundError, ValueError) as error:
        print(f"meterline: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0
