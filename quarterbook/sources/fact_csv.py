"""Parse statement CSV files line by line so that malformed records can be quarantined.

Spark's CSV reader pads short lines, accepts unclosed quotes and validates only the columns that a
query uses, so it cannot reliably identify malformed records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    when,
    xxhash64,
)

from quarterbook.expressions import any_of, evaluate_once
from quarterbook.functions import (
    empty_to_null,
    parse_integer,
    parse_iso_date,
    parse_number,
)
from quarterbook.operators.ordering import SortedGroups, row_number, running_max
from quarterbook.schemas import STATEMENT_TABLES
from quarterbook.sources.files import limit_listing_tasks, parse_path_quarter

# Statement file columns, in positional order.
FACT_COLUMNS = {
    "ticker": "string",
    "cik": "string",
    "filing_date": "date",
    "fiscal_year": "int",
    "fiscal_period": "string",
    "tag": "string",
    "value": "double",
    "unit": "string",
}
# Extra columns in files written by the fact job. These files are identified by their header.
ORIGIN_COLUMNS = {"company_name": "string", "archive_id": "bigint"}
_HEADER_WITH_ORIGIN = ",".join([*FACT_COLUMNS, *ORIGIN_COLUMNS])
_COLUMN_PARSERS = {
    "filing_date": parse_iso_date,
    "fiscal_year": parse_integer,
    "value": parse_number,
    "archive_id": lambda name: col(name).try_cast("bigint"),
}

# Matches one field: quoted with inner quotes doubled, or unquoted up to the next comma.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
# Matches one record or one malformed line, plus its line ending. Quoted fields may span lines.
_MULTILINE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,\r\n]*+)'
_RECORD_PATTERN = rf"\G(?!\z)({_MULTILINE_FIELD_PATTERN}(?:,{_MULTILINE_FIELD_PATTERN})*+|[^\r\n]*+)(?:\r\n?|\n|\z)"


def read_fact_lines(
    spark: SparkSession, input_dir: str, line_breaks: bool = False
) -> DataFrame:
    """Read the CSV files under ``input_dir`` as raw lines with per-file line numbers.

    The quarter and table are parsed from the path, e.g. ``2021q4/fact_tables/cash_flow.csv``. With
    ``line_breaks``, quoted fields may span lines: each row is then a whole record, and each file
    is read by a single task.
    """
    limit_listing_tasks(spark)
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv")
    raw_df = reader.text(input_dir, wholetext=line_breaks)
    path = col("_metadata.file_path")
    table_pattern = "|".join(STATEMENT_TABLES.values())
    lines = raw_df.select(
        xxhash64(path).alias("file_id"),
        path.alias("source_path"),
        parse_path_quarter(path).alias("quarter"),
        regexp_extract(path, rf".*[/=]({table_pattern})[./]", 1).alias("table_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").startswith(_HEADER_WITH_ORIGIN).alias("has_origin"),
        col("value").alias("line"),
    )
    line_id = monotonically_increasing_id()
    if line_breaks:
        records = posexplode(regexp_extract_all("line", lit(_RECORD_PATTERN), 1))
        split_df = lines.select(
            *lines.drop("block", "line").columns, records.alias("line_no", "line")
        )
        return split_df.withColumns({"line_id": line_id, "line_no": col("line_no") + 1})
    by_file = SortedGroups.of(
        lines.withColumn("line_id", line_id), "file_id", ["block", "line_id"]
    )
    numbered = by_file.with_columns(
        line_no=row_number(), has_origin=running_max("has_origin")
    )
    return numbered.rows().drop("block")


def _split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, keeping their quotes. Return null if quoting is malformed."""
    fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1
    )
    unquoted_split = when(~line.contains('"'), split(line, ","))
    return unquoted_split.when(
        line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), fields
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def parse_fact_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines and add the typed fact columns and a ``rejected`` flag.

    Empty fields become null. A line is rejected, with all fact columns set to null, if it has
    malformed quoting, the wrong field count, or an unparseable date, year or value. Only lines
    flagged ``has_origin`` have the two extra ``ORIGIN_COLUMNS`` fields.
    """
    names = [*FACT_COLUMNS, *ORIGIN_COLUMNS]
    split_df = lines.where("line_no != 1").withColumn(
        "_fields", evaluate_once(_split_csv_line(col("line")))
    )
    raw_columns = {
        name: empty_to_null(_unquote(get("_fields", position)))
        for position, name in enumerate(names)
    }
    typed_values = struct(
        *(parser(name).alias(name) for name, parser in _COLUMN_PARSERS.items())
    )
    parsed_df = split_df.withColumns(raw_columns).withColumn(
        "_typed", evaluate_once(typed_values)
    )

    has_origin = col("has_origin") if "has_origin" in lines.columns else lit(False)
    expected_field_count = when(has_origin, len(names)).otherwise(len(FACT_COLUMNS))
    is_malformed = ~array_size("_fields").eqNullSafe(expected_field_count)
    has_parse_error = any_of(
        isnotnull(name) & isnull(f"_typed.{name}") for name in _COLUMN_PARSERS
    )
    sources = {
        name: f"_typed.{name}" if name in _COLUMN_PARSERS else name for name in names
    }
    fact_exprs = [
        f"IF(rejected, NULL, {source}) AS {name}" for name, source in sources.items()
    ]
    flagged_df = parsed_df.withColumn("rejected", is_malformed | has_parse_error)
    return flagged_df.selectExpr(*lines.columns, "rejected", *fact_exprs)
