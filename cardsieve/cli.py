"""Screen card payments against a watch list with batch jobs, streaming jobs or built-in queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cardsieve import schemas
from cardsieve.functions.vendors import STANDARD_RULES
from cardsieve.plans.screening_run import run_screening
from cardsieve.plans.watch_list_store import open_watch_list
from cardsieve.queries.catalog import all_queries
from cardsieve.session import build_session
from cardsieve.sources import exports
from cardsieve.sources.database import DatabaseTable
from cardsieve.streaming.base import FileFeed
from cardsieve.streaming.catalog import JOBS

# Help text for streaming job inputs, keyed by parameter name.
_STREAM_INPUTS = {
    "files": "folder in which text files of card,address,state land",
    "transactions": "folder in which Parquet files of the payment feed land",
    "changes": "folder in which Parquet files of watch-list changes land",
    "watch_list": "the watch list: Parquet, or the folder in which another command keeps it",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    _configure_screen_parser(
        commands.add_parser("screen", help="run the batch job on text files")
    )
    _add_stream_subparsers(
        commands.add_parser("stream", help="run a job on files that keep landing")
    )
    _add_query_subparsers(
        commands.add_parser("query", help="run a query on a folder of tables")
    )
    return parser


def _configure_screen_parser(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(run=_run_screen)
    parser.add_argument(
        "transactions", help="text files with lines of card,address,state"
    )
    parser.add_argument(
        "delivery", help="watch-list files: a header, then card,address[,status]"
    )
    parser.add_argument(
        "output", help="folder for reports, exports and quarantined lines"
    )
    parser.add_argument(
        "--rules",
        type=_read_json_file,
        default=STANDARD_RULES,
        help="JSON file that maps vendors to card prefixes, to replace the standard rules",
    )
    _add_database_option(parser)
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    parser.add_argument(
        "--masked-only",
        action="store_true",
        help="leave the clear card number out of the exports",
    )


def _add_stream_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(job))
        subparser.set_defaults(run=_run_stream, job=job)
        for parameter in inspect.signature(job).parameters:
            if parameter in _STREAM_INPUTS:
                subparser.add_argument(parameter, help=_STREAM_INPUTS[parameter])
        subparser.add_argument(
            "output", help="folder for the job's progress and outputs"
        )
        subparser.add_argument(
            "--every",
            help="keep running at an interval such as '5 minutes', and not just catch up",
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="the most files a batch may take"
        )
        _add_result_option(subparser)


def _add_query_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        parameters = inspect.signature(query).parameters
        subparser = subparsers.add_parser(name, **_get_help_kwargs(query))
        subparser.set_defaults(run=_run_query, query=query)
        subparser.add_argument("data_dir", help="folder of the input tables")
        _add_result_option(subparser)
        if "output" in parameters:
            subparser.add_argument(
                "--output", help="where the query keeps what it writes"
            )
        if "strict" in parameters:
            subparser.add_argument(
                "--strict", action="store_true", help="fail on a malformed line"
            )
        if "database" in parameters:
            _add_database_option(subparser)
        if "key" in parameters:
            subparser.add_argument(
                "--key-file",
                dest="key",
                type=_read_key_file,
                required=True,
                help="the secret key",
            )


def _get_help_kwargs(func: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(func)
    return {
        "help": docstring.splitlines()[0].replace("%", "%%"),
        "description": docstring,
    }


def _add_database_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--database",
        type=_read_json_file,
        help="JSON file with the url, name and properties of a table to keep the watch list in",
    )


def _add_result_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--result", help="write the result here as Parquet, and don't show it"
    )


def _run_screen(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = run_screening(
        spark,
        options.transactions,
        options.delivery,
        options.output,
        watch_list=options.database and DatabaseTable(spark, **options.database),
        rules=options.rules,
        strict=options.strict,
        clear_numbers=not options.masked_only,
    )
    print(f"Flagged transactions: {outputs.total().first()['count']}")
    outputs.json_export().drop(schemas.CARD).show(truncate=False)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    make_feed = partial(FileFeed, spark, files_per_batch=options.files_per_batch)
    readers = {
        "files": partial(
            FileFeed.of_text, spark, files_per_batch=options.files_per_batch
        ),
        "transactions": partial(make_feed, schema=schemas.CARD_TRANSACTIONS_SCHEMA),
        "changes": partial(make_feed, schema=schemas.WATCH_LIST_CHANGES_SCHEMA),
        "watch_list": partial(open_watch_list, spark),
    }
    inputs = {
        name: readers[name](path)
        for name, path in vars(options).items()
        if name in readers
    }
    job = options.job(**inputs, folder=options.output)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()
    _write_or_show(job.read(), options.result)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    parameters = inspect.signature(options.query).parameters
    kwargs = {
        name: value for name, value in vars(options).items() if name in parameters
    }
    if kwargs.get("database"):
        kwargs["database"] = DatabaseTable(spark, **options.database)
    _write_or_show(options.query(spark, **kwargs), options.result)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        exports.write_parquet(df, path)
    else:
        df.show(truncate=False)


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _read_key_file(path: str) -> bytes:
    return Path(path).read_bytes().rstrip(b"\r\n")
