"""Command-line interface with one subcommand per job."""

import argparse
import datetime
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from duebook.catalog import get_all_queries
from duebook.errors import DuebookError
from duebook.functions.dates import FEED_DATE_FORMATS, parsed_date
from duebook.plans import (
    fee_jobs,
    publishing,
    refresh_jobs,
    stage_jobs,
    update_jobs,
    warehouse_jobs,
)
from duebook.plans.pipeline import run_pipeline
from duebook.runtime import build_session
from duebook.sources.database import Database
from duebook.sources.tables import Table, store
from duebook.staging.date_notation import DateParser
from duebook.streaming import ledgers, positions, totals
from duebook.streaming.daily_feeds import load_landed_files

# Environment variables that hold the database credentials, keyed by JDBC option.
_CREDENTIAL_ENV_VARS = {"user": "DUEBOOK_DB_USER", "password": "DUEBOOK_DB_PASSWORD"}


def date_formats(text: str) -> tuple[str, ...]:
    """Parse semicolon-separated date formats; raise ``ValueError`` if any is invalid."""
    formats = tuple(text.split(";"))
    parsed_date("value", formats)
    return formats


def date_reader(text: str) -> DateParser:
    """Build a ``DateParser`` from ``infer`` or semicolon-separated date formats."""
    return DateParser() if text == "infer" else DateParser(date_formats(text))


# argparse options for arguments that need more than the default string handling.
_ARGUMENTS = {
    "number": {
        "type": int,
        "help": "the batch's number; later batches have higher ones",
    },
    "schema": {
        "help": "the columns of the raw rows, such as 'source_file string, id string'"
    },
    "--source": {
        "help": "read this table, Parquet or CSV path, not the staging folder's table"
    },
    "--file-format": {"choices": ["parquet", "csv"], "default": "parquet"},
    "--dates": {
        "type": date_reader,
        "help": "'infer' each file's date notation, or give formats such as 'd/M/yyyy;d MMM yy'",
    },
    "--date-formats": {
        "type": date_formats,
        "default": FEED_DATE_FORMATS,
        "help": f"the formats to try in turn (default: '{';'.join(FEED_DATE_FORMATS)}')",
    },
    "--origin": {
        "default": "incoming",
        "help": "the name under which the delivery is stored",
    },
    "--as-of": {
        "type": datetime.date.fromisoformat,
        "default": datetime.datetime.now(datetime.UTC).date(),
        "help": "the date that counts as today (default: today in UTC)",
    },
    "--rows": {"type": int, "default": 20},
    "--output": {
        "help": "store the result as a table in this folder and do not print it"
    },
}


def publish(spark: SparkSession, warehouse_folder: str, url: str) -> None:
    """Publish the warehouse to the database at a JDBC URL and print a summary of its contents."""
    credentials = {
        option: os.environ[env_var]
        for option, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    publishing.publish(spark, warehouse_folder, Database(url, credentials)).show()


def sql(
    spark: SparkSession, warehouse_folder: str, statement: str, output: str | None
) -> None:
    """Run a Spark SQL statement on a stored warehouse, with or without late fees applied."""
    warehouse_jobs.open_to_sql(spark, warehouse_folder)
    _write_or_show(spark.sql(statement), output)


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    as_of: datetime.date,
    output: str | None,
) -> None:
    """Run a query, such as overdue_aging, on the tables in a data folder."""
    queries = get_all_queries()
    if name not in queries:
        raise DuebookError(
            f"there is no query {name}; choose from {', '.join(sorted(queries))}"
        )
    query_kwargs = (
        {"as_of": as_of}
        if "as_of" in inspect.signature(queries[name]).parameters
        else {}
    )
    _write_or_show(queries[name](spark, data_dir, **query_kwargs), output)


def show(spark: SparkSession, table_folder: str, rows: int) -> None:
    """Print the first rows of a stored table, such as a saved report."""
    df = Table(spark, table_folder).read()
    ordered_df = df.orderBy("position") if "position" in df.columns else df
    ordered_df.show(rows, truncate=False)


def unused(spark: SparkSession, table_folder: str) -> None:
    """Print the folders of a stored table that its current version no longer references."""
    for folder in Table(spark, table_folder).unused_folders():
        print(folder)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        store(df, output)
    else:
        df.show(truncate=False)


_STAGE_ARGUMENTS = "staging_folder report_folder --source"

# Maps each command to its job function and the arguments passed after the Spark session.
COMMANDS: dict[str, tuple[Callable, str]] = {
    "pipeline": (
        run_pipeline,
        "raw_folder output_folder --as-of --file-format --dates",
    ),
    "stages": (
        stage_jobs.run_stages,
        "raw_folder staging_folder report_folder --file-format --dates",
    ),
    "ingest": (stage_jobs.ingest, "raw_folder staging_folder --file-format --dates"),
    "clean": (stage_jobs.clean, f"{_STAGE_ARGUMENTS} --file-format --date-formats"),
    "standardize": (
        stage_jobs.standardize,
        f"{_STAGE_ARGUMENTS} --file-format --date-formats",
    ),
    "fix-country": (stage_jobs.fix_country, "staging_folder --source --file-format"),
    "reconcile": (stage_jobs.reconcile, f"{_STAGE_ARGUMENTS} --date-formats"),
    "export": (stage_jobs.export_master, _STAGE_ARGUMENTS),
    "warehouse": (
        warehouse_jobs.load_warehouse,
        "staging_folder warehouse_folder --source",
    ),
    "reports": (warehouse_jobs.save_reports, "warehouse_folder report_folder --as-of"),
    "publish": (publish, "warehouse_folder url"),
    "surrogate-star": (
        warehouse_jobs.load_surrogate_warehouse,
        "staging_folder warehouse_folder --source",
    ),
    "fee-rules": (fee_jobs.load_rules, "sheet_path warehouse_folder"),
    "late-fees": (fee_jobs.apply_late_fees, "warehouse_folder"),
    "priced-star": (
        fee_jobs.load_priced_warehouse,
        "master_path sheet_path warehouse_folder",
    ),
    "start-warehouse": (
        refresh_jobs.start_warehouse,
        "master_path warehouse_folder --as-of",
    ),
    "refresh-warehouse": (
        refresh_jobs.refresh_warehouse,
        "batch_path warehouse_folder --as-of --origin",
    ),
    "load-daily": (load_landed_files, "raw_folder output_folder"),
    "apply-batch": (update_jobs.apply_batch, "batch_path book_folder number"),
    "reload-files": (update_jobs.reload_files, "batch_path book_folder number"),
    "stream-records": (ledgers.append_distinct_records, "inbox output_folder"),
    "stream-gate": (ledgers.gate_raw_rows, "inbox output_folder schema"),
    "stream-charges": (
        update_jobs.stream_charges,
        "inbox output_folder warehouse_folder",
    ),
    "stream-late-totals": (
        update_jobs.stream_late_totals,
        "inbox output_folder book_folder",
    ),
    "stream-weekly-totals": (totals.total_weekly_premiums, "inbox output_folder"),
    "stream-holdings": (positions.track_holdings, "inbox output_folder"),
    "stream-settlements": (positions.match_settlements, "inbox output_folder"),
    "sql": (sql, "warehouse_folder statement --output"),
    "query": (query, "name data_dir --as-of --output"),
    "show": (show, "table_folder --rows"),
    "unused": (unused, "table_folder"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser; the parsed namespace holds the ``job`` and its arguments."""
    parser = argparse.ArgumentParser(
        prog="duebook", description="Premium payment feeds on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, arguments) in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS.get(argument, {}))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("duebook").setLevel(logging.INFO)
    try:
        job(build_session(), **arguments)
    except DuebookError as error:
        print(f"duebook: {error}", file=sys.stderr)
        return 1
    return 0
