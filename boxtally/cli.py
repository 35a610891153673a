"""Run any job or report from the command line: ``python -m boxtally <command> --help``."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from boxtally.arguments import choose
from boxtally.catalog import catalog
from boxtally.plans.loads import load_actions, merge_orders
from boxtally.plans.serving import board, chart, publish_tiles
from boxtally.session import build_session
from boxtally.settings import read_settings
from boxtally.sinks.lease import AlreadyRunning
from boxtally.sinks.tables import read_published
from boxtally.sources import jdbc
from boxtally.sources.extracts import (
    MARKETS_BY_TABLE,
    market_copy_columns,
    extract_path,
)
from boxtally.sources.importing import import_sources
from boxtally.sources.schemas import TABLES
from boxtally.sources.shop import Shop
from boxtally.streaming import counts
from boxtally.streaming.daily_close import close_list_join_days
from boxtally.streaming.jobs import read_table_stream

EXIT_BAD_INPUT = 2
EXIT_ALREADY_RUNNING = 3

# Maps each streaming job to its start function and input tables.
STREAMING_JOBS = {
    "new_subs_eu": (counts.count_new_subs_eu, "eu_subscriptions"),
    "orders": (counts.count_orders, "shop_orders"),
    "cancels_us": (counts.count_cancels_us, "subscription_actions"),
    "list_joins": (counts.count_list_joins, "us_invitations"),
    "distinct_us": (counts.count_distinct_us, "subscription_actions", "us_invitations"),
    "net_cancels": (counts.count_net_cancels, "subscription_actions"),
    "live_subs_eu": (counts.count_live_subs_eu, "subscription_actions"),
    "list_join_close": (close_list_join_days, "us_invitations"),
}

# argparse settings by parameter name. Parameters that are not listed keep their default.
OPTIONS = {
    "source_dir": {"help": "folder of Parquet extracts, or catalog:<database>"},
    "output_dir": {"help": "folder for the tables that the job keeps"},
    "input_dir": {"help": "folder of the files to take in"},
    "path": {"help": "folder of the table, such as out/kpi"},
    "settings_file": {"help": "TOML file that changes business rules per market"},
    "names_file": {"help": "TOML file with the markets' own table and column names"},
    "layout": {"help": "market, summary, targets or change"},
    "force": {
        "action": "store_true",
        "help": "also replace values that have a later reporting time",
    },
    "training_months": {
        "type": int,
        "help": "months of labelled examples to learn from",
    },
    "query": {"help": "SELECT statement for the database"},
    "columns": {
        "help": "names and types of the answer's columns, such as 'id bigint, date timestamp_ntz'"
    },
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "reporting time, such as 2024-01-15T12:00",
    },
    "day": {"type": date.fromisoformat, "help": "business day"},
    "month": {"type": date.fromisoformat, "help": "any day of the month to score"},
    "first_day": {"type": date.fromisoformat, "help": "first day to recompute"},
    "last_day": {"type": date.fromisoformat, "help": "last day to recompute"},
    "markets": {"nargs": "+", "help": "us, es, uk or fr"},
    "tiers": {"nargs": "+", "help": "tick, daily or monthly"},
    "wait": {"type": float, "help": "seconds to wait for a run that is in the way"},
    "segment": {"help": "women or men"},
    "one_per_profile": {"action": "store_true", "help": "count each profile once"},
    "places": {"type": int, "help": "length of each ranking"},
    "months": {"type": int, "help": "months to look ahead"},
    "clusters": {"type": int, "help": "number of customer segments"},
    "history_days": {"type": int, "help": "days that make up the baseline"},
    "threshold": {
        "type": float,
        "help": "spreads from the baseline at which a day is flagged",
    },
    "job": {"choices": list(STREAMING_JOBS)},
    "every": {"help": "keep running at this interval, such as '5 minutes'"},
    "table": {"help": "name of the extract"},
    "market": {
        "help": "the market whose own copy this is, if the table has no market column"
    },
    "database_table": {"help": "the table's name in the database, if it differs"},
    "key": {"help": "indexed whole-number column by which readers share the table"},
    "readers": {"type": int, "help": "parallel database connections"},
    "batch": {"type": int, "help": "number of the batch; 0 is the starting copy"},
}

# A scheduled run must never fall back to the library's fixed default date or a temporary output folder.
REQUIRED_OPTIONS = ("as_of", "day", "month", "output_dir")


def _get_database_from_env() -> jdbc.Database:
    """Read the JDBC settings from the environment, which keeps credentials out of process lists and logs."""
    settings = {
        name: os.environ.get(f"BOXTALLY_JDBC_{name.upper()}")
        for name in ("url", "user", "password")
    }
    url = settings.pop("url")
    if not url:
        raise ValueError("BOXTALLY_JDBC_URL is not set")
    return jdbc.Database(
        url, {name: value for name, value in settings.items() if value}
    )


def extract_table(
    spark: SparkSession,
    table: str,
    key: str,
    output_dir: str,
    market: str | None = None,
    database_table: str | None = None,
    readers: int = 8,
) -> DataFrame:
    """Copy a table from the database set by BOXTALLY_JDBC_URL, BOXTALLY_JDBC_USER and BOXTALLY_JDBC_PASSWORD."""
    choose("table", table, MARKETS_BY_TABLE if market else TABLES)
    if market:
        choose("market", market, MARKETS_BY_TABLE[table])
    columns = market_copy_columns(table) if market else TABLES[table]
    path = extract_path(output_dir, table, market)
    return jdbc.extract_table(
        spark,
        _get_database_from_env(),
        database_table or table,
        columns,
        key,
        path,
        readers,
    )


def extract_query(
    spark: SparkSession, query: str, columns: str, path: str
) -> DataFrame:
    """Save the result of a SELECT query on the JDBC database, for example as input for ``import_sources``."""
    column_types = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(columns)
    }
    return jdbc.extract_query(
        spark, _get_database_from_env(), query, column_types, path
    )


def stream(
    spark: SparkSession,
    job: str,
    input_dir: str,
    source_dir: str,
    output_dir: str,
    every: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Update a KPI incrementally from the Parquet files that arrive in a folder.

    A job with two input tables reads each from a subfolder named after the table.
    """
    start_job, *tables = STREAMING_JOBS[job]
    streams = [
        read_table_stream(
            spark, table, f"{input_dir}/{table}" if tables[1:] else input_dir
        )
        for table in tables
    ]
    return start_job(
        *streams,
        Shop(spark, source_dir, read_settings(spark, settings_file)),
        output_dir,
        every,
    ).finish()


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job or report, deriving the options from its parameters."""
    parser = argparse.ArgumentParser(
        prog="boxtally", description="KPIs of a subscription-box shop, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    ingestion_jobs = [
        extract_table,
        extract_query,
        import_sources,
        load_actions,
        merge_orders,
        stream,
    ]
    for function in [
        *ingestion_jobs,
        board,
        chart,
        publish_tiles,
        read_published,
        *catalog().values(),
    ]:
        description = inspect.getdoc(function).replace("``", "")
        command = commands.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        command.set_defaults(function=function)
        for name, parameter in inspect.signature(function).parameters.items():
            if name in OPTIONS:
                required = (
                    name in REQUIRED_OPTIONS or parameter.default is parameter.empty
                )
                flag = "--" + name.replace("_", "-")
                command.add_argument(
                    flag, required=required, default=argparse.SUPPRESS, **OPTIONS[name]
                )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
        command.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    function = options.pop("function")
    save_path = options.pop("save")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("boxtally").setLevel(logging.INFO)
    spark = build_session()
    try:
        result_df = function(spark, **options)
    except (AlreadyRunning, FileNotFoundError, ValueError) as error:
        print(f"boxtally: {error}", file=sys.stderr)
        return (
            EXIT_ALREADY_RUNNING
            if isinstance(error, AlreadyRunning)
            else EXIT_BAD_INPUT
        )
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if rows_to_show:
        result_df.show(rows_to_show, truncate=False)
    return 0
