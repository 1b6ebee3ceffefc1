"""Lossless readers and writers for TSV and CSV files."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, to_json
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from quarterbook.expressions import named
from quarterbook.functions import company_id, empty_to_null
from quarterbook.operators.columns import empty_strings_to_null
from quarterbook.quarters import format_delivery_quarter
from quarterbook.schemas import TICKERS
from quarterbook.sources import files
from quarterbook.sources.table import Table
from quarterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Escape quotes by doubling, treat backslashes as literals, and preserve whitespace and line breaks.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Multiline files are not splittable across tasks, so cap their size.
    "maxRecordsPerFile": "1000000",
}
TSV_OPTIONS = {**CSV_OPTIONS, "sep": "\t"}
TICKER_FILE = "ticker.txt"
# Without a header, Spark could mistake a line break in the first field for the line separator.
_TICKER_OPTIONS = {**TSV_OPTIONS, "header": "false", "lineSep": "\n"}


def read_tsv(
    spark: SparkSession,
    path: str,
    null_tokens: Sequence[str] = (),
    line_breaks: bool = True,
) -> DataFrame:
    """Read TSV files with a header into string columns with trimmed, lowercase names.

    Only empty fields and ``null_tokens`` become null, since ``NA`` can be a real symbol. Mismatched
    headers raise an error instead of misaligning columns. ``line_breaks`` enables multiline fields,
    which prevents Spark from splitting a large file across tasks.
    """
    if not files.glob(spark, path):
        raise FileNotFoundError(f"There is no file at {path}")
    options = {
        **TSV_OPTIONS,
        "multiLine": line_breaks,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    df = spark.read.options(**options).csv(path)
    df = empty_strings_to_null(
        df.toDF(*(name.strip(" ").lower() for name in df.columns))
    )
    return df.replace(list(null_tokens), None) if null_tokens else df


def read_tickers(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the raw headerless ticker list. The file is optional; if missing, return no rows."""
    if path is None:
        return TICKERS.empty(spark)
    if not files.exists(spark, path):
        log.warning(
            "There is no ticker list at %s, so no fact will have a ticker", path
        )
        return TICKERS.empty(spark)
    df = spark.read.options(**_TICKER_OPTIONS).csv(path, TICKERS.schema)
    return df.withColumn("cik", regexp_replace("cik", r"\r\z", ""))


def load_tickers(
    spark: SparkSession, archive_dir: str, path: str | None = None
) -> DataFrame:
    """Load tickers and normalized company IDs from ``path`` or the ticker file in ``archive_dir``.

    Rows where both fields are blank are dropped.
    """
    raw_df = read_tickers(spark, path or f"{archive_dir}/{TICKER_FILE}")
    tickers = raw_df.select(
        empty_to_null("ticker").alias("ticker"), company_id("cik").alias("cik")
    )
    return tickers.where("trim(ticker) != '' OR cik IS NOT NULL")


def write_tickers(tickers: DataFrame, archive_dir: str) -> None:
    """Write the ticker list to the archive directory as one or more part files."""
    writer = TICKERS.conform(tickers).write.options(**_TICKER_OPTIONS)
    writer.csv(f"{archive_dir}/{TICKER_FILE}")


def write_quarter_partitions(df: DataFrame, root: str, member: str) -> None:
    """Write ``df`` as TSV files, partitioned as ``root/<member>/quarter=<quarter>/``."""
    table = Table(
        member, dict(df.dtypes), ("quarter",), format="csv", options=TSV_OPTIONS
    )
    Warehouse(df.sparkSession, root).replace_partitions(table, df, clustered=True)


def scan_quarter(
    spark: SparkSession,
    root: str,
    member: str,
    year: int,
    quarter: int,
    line_breaks: bool = True,
) -> DataFrame:
    """Read one quarter of a member using its own header, without listing or opening other quarters.

    The input is either an extracted dataset, such as ``root/2021q4/num.txt``, or the output of
    :func:`write_quarter_partitions`. For ``line_breaks``, see :func:`read_tsv`.
    """
    label = format_delivery_quarter(year, quarter)
    for path in (f"{root}/{label}/{member}.txt", f"{root}/{member}/quarter={label}"):
        if files.exists(spark, path):
            df = read_tsv(spark, path, line_breaks=line_breaks)
            return df.withColumn("quarter", lit(label))
    raise FileNotFoundError(f"There are no {member} files for {label} under {root}")


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as UTF-8 CSV with a header and JSON-encoded nested values."""
    json_columns = {
        field.name: to_json(named(field.name), {"ignoreNullFields": "false"})
        for field in df.schema
        if isinstance(field.dataType, (StructType, ArrayType, MapType, VariantType))
    }
    df.withColumns(json_columns).write.options(**CSV_OPTIONS).csv(output_dir)
