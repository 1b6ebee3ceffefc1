"""Statement fact tables: numeric values joined to statement lines, filings and tickers.

Joins are scoped to a single delivery, and empty strings are treated as null. Each value fans out
to one row per tag placement and company ticker, and totals include those repeated rows.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    nullifzero,
    struct,
    upper,
)

from quarterbook.expressions import quoted
from quarterbook.functions import empty_to_null, parse_number
from quarterbook.operators.columns import empty_strings_to_null
from quarterbook.operators.joins import Lookup
from quarterbook.operators.rows import filter_numeric
from quarterbook.operators.skew import SALT_COLUMN, salted
from quarterbook.plans.filings import parse_filings, with_tickers
from quarterbook.quarters import quarters_of
from quarterbook.schemas import STATEMENT_TABLES
from quarterbook.session import run_concurrently

# Join keys that identify a filing and a statement line across the raw tables.
FILING_KEY = ["quarter", "adsh"]
LINE_KEY = [*FILING_KEY, "tag"]

# Maps filing attributes to fact columns. Note that filing_date is the period end date.
_FACT_COLUMN_RENAMES = {
    "name": "company_name",
    "period_date": "filing_date",
    "fp": "fiscal_period",
}

# Column renames and declared maximum string lengths for the staging views.
STAGING_COLUMN_RENAMES = {"tag": "financial_tag", "unit": "unit_of_measure"}
MAX_COLUMN_LENGTHS = {
    "ticker": 10,
    "cik": 20,
    "fiscal_period": 2,
    "tag": 100,
    "unit": 10,
}


def placements(
    pre: DataFrame, statements: Collection[str] = STATEMENT_TABLES
) -> DataFrame:
    """Return ``pre`` rows that place a tag on one of ``statements``, with ``stmt`` upper-cased."""
    valid_rows = pre.where("quarter != '' AND adsh != '' AND tag != ''")
    return valid_rows.withColumn("stmt", upper("stmt")).where(
        col("stmt").isin(*statements)
    )


def described_filings(
    sub: DataFrame, tickers: DataFrame | None, delivery: Sequence[str] = ("quarter",)
) -> Lookup:
    """Build the filing attribute lookup for facts, with one row per ``sub`` row and ticker."""
    filings = parse_filings(sub, *delivery, "cik", "fiscal_year", *_FACT_COLUMN_RENAMES)
    enriched = with_tickers(filings, tickers).withColumnsRenamed(_FACT_COLUMN_RENAMES)
    return Lookup.of(empty_strings_to_null(enriched))


def prefilter_by_filings(filings: Lookup, *tables: DataFrame) -> list[DataFrame]:
    """Prefilter each table to ``filings`` without a shuffle. Unmatched rows may remain.

    Scans are pruned to the quarters in which the filings were delivered, including late arrivals.
    """
    quarter_filter = col("quarter").isin(quarters_of(filings.pinned))
    return [filings.narrow(table.where(quarter_filter), FILING_KEY) for table in tables]


def join_facts(
    num: DataFrame,
    lines: DataFrame,
    filings: Lookup,
    line_key: Sequence[str] = LINE_KEY,
    keep_unfiled: bool = True,
) -> DataFrame:
    """Join valid numeric values to their :func:`placements` and :func:`described_filings`."""
    line_key, join_type = list(line_key), "left" if keep_unfiled else "inner"
    filing_key = [name for name in line_key if name in filings.rows.columns]
    numbers = filter_numeric(
        num.select(*line_key, "value", empty_to_null("uom").alias("unit"))
    )
    lines = lines.select(*line_key, "stmt")
    # Lines and numbers have similar row counts, so neither is ever broadcast.
    if filings.is_broadcast:
        # Join filings last to keep their columns out of the shuffle.
        return numbers.join(lines.hint("merge"), line_key).join(
            filings.rows, filing_key, join_type
        )
    # Join filings to the smaller side first, so the numbers are still shuffled only once.
    return numbers.join(
        lines.join(filings.rows, filing_key, join_type).hint("merge"), line_key
    )


def build_statement_facts(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    tickers: DataFrame | None = None,
    delivery: Sequence[str] = ("quarter",),
) -> DataFrame:
    """Build facts for all three statements, keeping values with no matching filing or ticker.

    Skewed line keys are salted to spread their rows across tasks. The ``salt`` column is retained
    so downstream shuffles can avoid the same skew.
    """
    line_key = [*delivery, "adsh", "tag"]
    numbers = num.select(*line_key, "value", "uom")
    lines = placements(pre).select(*line_key, "stmt")
    (numbers, lines), filings = run_concurrently(
        num.sparkSession,
        partial(salted, numbers, lines, line_key),
        partial(described_filings, sub, tickers, delivery),
    )
    return join_facts(numbers, lines, filings, [*line_key, SALT_COLUMN])


def compute_statement_totals(
    num: DataFrame,
    pre: DataFrame,
    filings: DataFrame,
    statements: Collection[str] = STATEMENT_TABLES,
) -> DataFrame:
    """Compute ``fact_count`` and the sum of fact values per ``filings`` row and ``stmt``.

    Both tables are counted by line key in one aggregation and the counts are multiplied, which
    avoids a many-to-many join between numbers and placements.
    """
    numbers = num.select(*LINE_KEY, parse_number("value").alias("value"))
    lines = placements(pre, statements).select(*LINE_KEY, "stmt")
    unioned = numbers.unionByName(lines, allowMissingColumns=True)
    by_line = unioned.groupBy(LINE_KEY).agg(
        count("value").alias("numbers"),
        F.sum("value").alias("total"),
        *(nullifzero(count_if(col("stmt") == code)).alias(code) for code in statements),
    )
    totals = [
        struct(
            lit(code).alias("stmt"),
            F.sum(col("numbers") * col(code)).alias("fact_count"),
            F.sum(col("total") * col(code)).alias("value"),
        )
        for code in statements
    ]
    # Explode the statement totals after the join, so the join can reuse the shuffle.
    by_filing = (
        by_line.where("numbers > 0")
        .groupBy(FILING_KEY)
        .agg(array(*totals).alias("all"))
    )
    joined = by_filing.join(filings, FILING_KEY)
    return joined.select("*", inline("all")).drop("all").where("fact_count > 0")


def build_staging_select_exprs(fact_columns: Iterable[str]) -> list[str]:
    """Build a staging view's select list as SQL strings, so the view can be stored in a catalog."""
    aliases = {name: STAGING_COLUMN_RENAMES.get(name, name) for name in fact_columns}
    too_long = " OR ".join(
        f"length({name}) > {limit}" for name, limit in MAX_COLUMN_LENGTHS.items()
    )
    select_exprs = [
        f"{quoted(name)} AS {quoted(alias)}" for name, alias in aliases.items()
    ]
    return [*select_exprs, f"({too_long}) IS TRUE AS too_long"]


def stage_statement(facts: DataFrame) -> DataFrame:
    """Apply staging column names. Oversized strings are flagged ``too_long``, never truncated."""
    return facts.selectExpr(*build_staging_select_exprs(facts.columns))
