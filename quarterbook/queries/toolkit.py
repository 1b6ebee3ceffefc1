"""Queries that apply the generic DataFrame operators and column functions to filings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from quarterbook.functions import (
    parse_number,
    slugify,
    surrogate_key,
    url_host,
    url_parameter,
    url_path,
)
from quarterbook.operators.columns import empty_strings_to_null, star
from quarterbook.operators.limits import largest_fraction
from quarterbook.operators.reshape import pivot, union_tables, unpivot
from quarterbook.operators.summaries import get_column_values
from quarterbook.plans import dictionary, filings, printed
from quarterbook.schemas import NUMBER_KEY
from quarterbook.sources.inputs import (
    read_with_inferred_schema,
    read_table,
    read_tables,
)


def blank_to_null_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select prefixed filing columns except EIN and postal codes, with empty strings as null.

    The schema is inferred from storage, so new columns pass through without a code change.
    """
    sub = read_with_inferred_schema(spark, data_dir, "raw_sub")
    return empty_strings_to_null(
        sub.select(star(sub, ["EIN", "ZipBA", "zipma"], prefix="sub_"))
    )


def first_tenth_of_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of reported numbers by value, with their rank.

    The limit is 10% of the total row count, rounded down. Ties are broken by filing, tag, date
    and unit, and null or unparseable values sort last.
    """
    tiebreakers = ["adsh", "tag", "ddate", "uom"]
    num = read_table(spark, data_dir, "raw_num")
    numbers = num.select(*tiebreakers, parse_number("value").alias("value"))
    top_decile = largest_fraction(numbers, "value", tiebreakers, divisor=10)
    return top_decile.select("position", *numbers.columns)


def tag_value_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct tags reported in USD by descending frequency.

    ``position`` is a global rank, so it can be used to pick the top tags as pivot columns.
    """
    return get_column_values(
        read_table(spark, data_dir, "raw_num"), "tag", where="uom = 'USD'"
    )


def pivot_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot line counts to one row per filing and one column per statement.

    Statement codes must match exactly. Missing statements have a count of 0.
    """
    pre = read_table(spark, data_dir, "raw_pre")
    statements = ["BS", "IS", "CF", "EQ", "CI"]
    return pivot(pre, "adsh", "stmt", statements, suffix="_lines", slugify_names=True)


def unpivot_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot filings to long format, with one row per attribute.

    Null values are preserved so that a single check can run across all attributes.
    """
    sub = read_with_inferred_schema(spark, data_dir, "raw_sub")
    return unpivot(sub, keep=["adsh", "cik"], remove=["accepted", "quarter"])


def union_tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the standard and custom tags, recording each row's source table.

    The long ``doc`` column is excluded. Standard tags are not part of any quarterly archive, so
    their ``quarter`` is null.
    """
    names = ("standard_tags", "custom_tags")
    tag_tables = {
        name: read_with_inferred_schema(spark, data_dir, name) for name in names
    }
    return union_tables(tag_tables, exclude=["DOC"], column_types={"custom": "int"})


def missing_statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each statement's line numbers.

    Line numbers should be contiguous from 1 to the statement's last line.
    """
    return printed.find_missing_lines(read_table(spark, data_dir, "raw_pre"))


def numbers_with_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reported number with its label and data type from the tag dictionary.

    ``tag_kind`` is ``standard`` or ``custom`` depending on which dictionary matches the tag and
    version, or ``undefined`` if neither does. No rows are dropped or duplicated.
    """
    inputs = read_tables(spark, data_dir, "raw_num", "standard_tags", "custom_tags")
    return dictionary.with_definitions(*inputs)


def number_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a deterministic surrogate key for each reported number by hashing its natural key.

    Other tables can then join on a single column instead of eight nullable ones.
    """
    key = surrogate_key(NUMBER_KEY).alias("number_key")
    return read_table(spark, data_dir, "raw_num").select(key, "adsh", "tag", "value")


def filings_with_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return filings with their company ID, parsed dates and tickers.

    Each filing has one row per company ticker, or one row with a null ``ticker`` if none match.
    """
    sub, tickers = read_tables(spark, data_dir, "raw_sub", "tickers")
    parsed_df = filings.parse_filings(sub, "cik", "period_date", "filed_date")
    enriched_df = filings.with_tickers(parsed_df, tickers)
    return enriched_df.select("adsh", "cik", "ticker", "period_date", "filed_date")


def filing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay from period end to filing date in days, months, quarters and years.

    Counts calendar boundaries crossed, not elapsed units: 31 December to 1 January is 1 in each.
    """
    return filings.compute_filing_delays(read_table(spark, data_dir, "raw_sub"))


def daily_filing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filings, companies and reported numbers per day from 2020 through 2022.

    Days without filings are zero-filled so that charts and moving averages have no gaps.
    """
    sub, num = read_tables(spark, data_dir, "raw_sub", "raw_num")
    return filings.build_filing_calendar(sub, num, date(2020, 1, 1), date(2023, 1, 1))


def address_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each filing's business and mailing addresses.

    Uses the great-circle distance between postal codes, or null if either code is unknown.
    """
    return filings.compute_address_distances(
        *read_tables(spark, data_dir, "raw_sub", "postal_codes")
    )


def label_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugify each distinct statement label into a safe column name.

    ``row_count`` is the label's frequency. Different labels may share a slug.
    """
    grouped_by_label = read_table(spark, data_dir, "raw_pre").groupBy("plabel")
    return grouped_by_label.agg(
        slugify("plabel").alias("slug"), count("*").alias("row_count")
    )


def url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path and ``utm_source`` parameter from each page's URL.

    Parsing uses string splitting, so URLs without a scheme are also supported.
    """
    return read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_parameter("url", "utm_source").alias("utm_source"),
    )
