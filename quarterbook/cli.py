"""Run a job or a query from the command line, manually or from a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quarterbook.jobs import (
    document_load,
    fact_load,
    marts,
    publish,
    raw_checks,
    raw_load,
)
from quarterbook.jobs.normalize import KEY_REPORT, build_normalized_tables
from quarterbook.jobs.search import SOURCES, search_warehouse
from quarterbook.operators.summaries import count_rows_by_table
from quarterbook.plans import explore
from quarterbook.quarters import resolve_quarter, filter_quarter, get_period_bounds
from quarterbook.queries import all_queries
from quarterbook.schemas import STATEMENT_TABLES
from quarterbook.session import build_session
from quarterbook.sources.archives import read_archive_files
from quarterbook.sources.company_json import read_json_files
from quarterbook.sources.delimited import export_csv, load_tickers, read_tickers
from quarterbook.sources.fact_csv import read_fact_lines
from quarterbook.sources.warehouse import Warehouse
from quarterbook.streaming import ingest

_ARGUMENTS = {
    "source": {"help": "the folder that holds the input files"},
    "warehouse": {"help": "the folder that holds the stored tables"},
    "database": {"help": "the catalog database to create or update"},
    "name": {"help": "a name that the command 'list' shows"},
    "period": {"help": "a calendar quarter, such as 2021Q4"},
    "year": {"type": int, "help": "the year of the delivery"},
    "quarter": {"type": int, "help": "1 to 4"},
    "--year": {
        "type": int,
        "help": "with --quarter, the one delivery quarter to cover",
    },
    "--quarter": {"type": int, "help": "1 to 4"},
    "--tickers": {
        "help": "the ticker list; a load looks for ticker.txt in its source folder"
    },
    "--divisor": {
        "type": int,
        "help": "try the first 1/DIVISOR of the companies in a trial table",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--prefix": {
        "default": "",
        "help": "a glob for what may precede sub.txt and num.txt",
    },
    "--line-breaks": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether quoted fields may span lines, which keeps a file from being split",
    },
    "--company": {"help": "text that the company name must contain"},
    "--view": {
        "choices": ["Raw", "Documents", *explore.STATEMENT_TITLES],
        "default": "Raw",
    },
    "--period": {"help": "only this calendar quarter, such as 2021Q4"},
    "--table": {"choices": SOURCES, "help": "only this table"},
    "--count": {
        "action": "store_true",
        "help": "give only the number of rows and companies",
    },
    "--csv": {
        "help": "write the whole result to this new folder instead of showing its start"
    },
}
_LOAD_ARGUMENTS = ("source", "warehouse", "--year", "--quarter")


def expand(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Extract ZIP archives into one directory per quarter."""
    return raw_load.expand_archives(
        read_archive_files(spark, args.source), args.warehouse
    )


def load_raw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load ZIP archives into the four raw tables."""
    archives = read_archive_files(spark, args.source)
    return raw_load.load_archives(archives, args.warehouse, args.year, args.quarter)


def load_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one extracted quarter, such as SOURCE/2021q4/num.txt, into the four raw tables."""
    year_quarter = (args.year, args.quarter)
    multiline = args.line_breaks is not False
    return raw_load.load_quarter_folder(
        args.source, args.warehouse, *year_quarter, multiline
    )


def load_expanded(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the directories written by 'expand' into the four raw tables, file by file."""
    return raw_load.load_expanded(args.source, args.warehouse, args.year, args.quarter)


def load_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build statement CSV files and fact tables from ZIP archives."""
    archives = read_archive_files(spark, args.source)
    warehouse = args.warehouse
    tickers = load_tickers(spark, args.source, args.tickers)
    facts = fact_load.build_from_archives(
        archives, tickers, warehouse, args.year, args.quarter
    )
    return facts.groupBy("table_name", "quarter").count()


def load_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build company documents, the document table and its tested models from ZIP archives."""
    archives = read_archive_files(spark, args.source)
    docs = document_load.build_from_archives(
        archives, args.warehouse, args.year, args.quarter
    )
    return docs.groupBy("quarter").count()


def load_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the fact tables from statement CSV files, quarantining invalid lines."""
    lines = read_fact_lines(spark, args.source, bool(args.line_breaks))
    return (
        fact_load.load_csv_lines(lines, args.warehouse)
        .groupBy("table_name", "rejected")
        .count()
    )


def export_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Export facts from the raw tables as eight-column CSV files, by quarter and statement."""
    raw = raw_load.read_raw(args.warehouse, "num", "pre", "sub")
    tickers = read_tickers(spark, args.tickers)
    quarter_label = resolve_quarter(args.year, args.quarter)
    fact_load.export_facts(*raw, tickers, args.warehouse, args.year, args.quarter)
    exported = filter_quarter(
        args.warehouse.read(fact_load.FACT_EXPORTS), quarter_label
    )
    return exported.groupBy("table_name", "quarter").count()


def load_exports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the fact partitions of the exported quarters from their CSV files."""
    facts = fact_load.load_exports(args.warehouse, args.year, args.quarter)
    return facts.groupBy("table_name", "quarter").count()


def load_json(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append new company JSON files to the document table."""
    json_files = read_json_files(spark, args.source)
    docs = document_load.load_json_files(json_files, args.warehouse, args.divisor)
    return docs.groupBy("quarter").count()


def watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append typed filings and numeric facts as ZIP archives arrive."""
    archive_stream = read_archive_files(spark, args.source, streaming=True)
    ingest.ingest_archives(
        archive_stream, args.warehouse, args.every
    ).awaitTermination()
    return ingest.publish_load_status(args.warehouse)


def watch_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append typed filings and numeric facts as sub.txt and num.txt land in quarter directories."""
    stream = ingest.ingest_text_folder(
        args.source, args.warehouse, args.every, args.prefix
    )
    stream.awaitTermination()
    return ingest.publish_load_status(args.warehouse, ingest.TEXT_FILE_TARGET)


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run data quality checks on the raw tables; exit with status 1 if any reports an error."""
    raw = raw_load.read_raw(args.warehouse, "num", "pre", "sub")
    return raw_checks.check_raw_tables(*raw, args.warehouse, args.year, args.quarter)


def build_facts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the fact tables from the raw tables."""
    raw = raw_load.read_raw(args.warehouse, "num", "pre", "sub")
    tickers = read_tickers(spark, args.tickers)
    facts = fact_load.build_from_raw(
        *raw, tickers, args.warehouse, args.year, args.quarter
    )
    return facts.groupBy("table_name", "quarter").count()


def build_marts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the three wide statement marts from the raw tables."""
    raw = raw_load.read_raw(args.warehouse, "num", "pre", "sub")
    tables = {
        mart.name: marts.build_mart(mart, *raw, args.warehouse) for mart in marts.MARTS
    }
    return count_rows_by_table(tables)


def normalize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the normalised company, filing, tag and numeric fact tables from the raw tables."""
    sub, num, tags = raw_load.read_raw(args.warehouse, "sub", "num", "tag")
    tags, is_standard = tags.dropna(subset=["tag", "version"]), tags[
        "custom"
    ].eqNullSafe("0")
    standard_and_custom_tags = tags.where(is_standard), tags.where(~is_standard)
    build_normalized_tables(sub, num, *standard_and_custom_tags, args.warehouse)
    return args.warehouse.read(KEY_REPORT)


def merge_quarters(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert new raw quarters into the keyed balance sheet, reprocessing any specified quarter."""
    num, sub = raw_load.read_raw(args.warehouse, "num", "sub")
    reprocess_quarter = resolve_quarter(args.year, args.quarter)
    return marts.merge_new_quarters(num, sub, args.warehouse, again=reprocess_quarter)


def status(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows in each quarter partition of the raw and fact tables."""
    tables = [*raw_load.RAW_TABLES.values(), *fact_load.FACT_TABLES.values()]
    counts = count_rows_by_table(
        {table.name: args.warehouse.read(table) for table in tables}, "quarter"
    )
    return counts.orderBy("quarter", "table_name", ascending=[False, True])


def register(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Register the warehouse tables and their staging views in the Spark catalog."""
    return publish.register_tables(args.warehouse, args.database)


def search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search one period's numeric facts by company name."""
    warehouse = args.warehouse
    filters = (args.period, args.company)
    if args.view == "Documents":
        matches = explore.search_document_numbers(
            document_load.read_document_table(warehouse), *filters
        )
    elif args.view == "Raw":
        matches = explore.search_raw_numbers(
            *raw_load.read_raw(warehouse, "sub", "num"), *filters
        )
    elif warehouse.exists(fact_load.FACTS):
        table = fact_load.FACT_TABLES[
            STATEMENT_TABLES[explore.get_statement_code(args.view)]
        ]
        matches = explore.search_stored_numbers(warehouse.read(table), *filters)
        matches = matches.select(*matches.drop("period", "unit").columns, "period")
    else:
        raw = raw_load.read_raw(warehouse, "num", "pre", "sub")
        matches = explore.search_statement_lines(
            *raw, read_tickers(spark, args.tickers), args.view, *filters
        )
    return explore.count_companies(matches) if args.count else matches


def search_stored(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Search the stored document and fact tables for a company's numeric facts across periods."""
    matches = search_warehouse(args.warehouse, args.company, args.period, args.table)
    return explore.count_companies(matches) if args.count else matches


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return all_queries()[args.name](spark, args.source)


_COMMAND_ARGUMENTS: dict[Callable, Sequence[str]] = {
    expand: ("source", "warehouse"),
    load_raw: _LOAD_ARGUMENTS,
    load_folder: ("source", "warehouse", "year", "quarter", "--line-breaks"),
    load_expanded: _LOAD_ARGUMENTS,
    load_facts: (*_LOAD_ARGUMENTS, "--tickers"),
    load_documents: _LOAD_ARGUMENTS,
    load_csv: ("source", "warehouse", "--line-breaks"),
    export_facts: ("warehouse", "--year", "--quarter", "--tickers"),
    load_exports: ("warehouse", "--year", "--quarter"),
    load_json: ("source", "warehouse", "--divisor"),
    watch: ("source", "warehouse", "--every"),
    watch_files: ("source", "warehouse", "--every", "--prefix"),
    check: ("warehouse", "--year", "--quarter"),
    build_facts: ("warehouse", "--year", "--quarter", "--tickers"),
    build_marts: ("warehouse",),
    normalize: ("warehouse",),
    merge_quarters: ("warehouse", "--year", "--quarter"),
    status: ("warehouse",),
    register: ("warehouse", "database"),
    search: ("warehouse", "period", "--company", "--view", "--tickers", "--count"),
    search_stored: ("warehouse", "--company", "--period", "--table", "--count"),
    query: ("name", "source"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quarterbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arguments in _COMMAND_ARGUMENTS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--csv"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="Describe the ready-made queries.")
    return parser


def _validate_args(args: argparse.Namespace) -> None:
    """Fail fast on invalid arguments, before starting a Spark session."""
    if "year" in args:
        resolve_quarter(args.year, args.quarter)
    if getattr(args, "period", None) is not None:
        get_period_bounds(args.period)
    if "name" in args and args.name not in all_queries():
        raise ValueError(f"there is no query named {args.name!r}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or export its result, and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query_fn in all_queries().items():
            print(f"{name:32}{query_fn.__doc__.splitlines()[0]}")
        return 0
    try:
        _validate_args(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quarterbook").setLevel(logging.INFO)
    spark = build_session(f"quarterbook {args.command}")
    if "warehouse" in args:
        args.warehouse = Warehouse(spark, args.warehouse)
    result = args.run(spark, args)
    if args.csv:
        export_csv(result, args.csv)
    else:
        result.show(50, truncate=60)
    return int(args.run is check and not result.where("status = 'error'").isEmpty())
