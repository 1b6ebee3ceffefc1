"""Normalised company, filing, tag and number tables with verified primary and foreign keys.

The raw tables contain duplicates and references to missing filings and tags. This job deduplicates
and casts the records, and writes each invalid raw row to a reject table with its ``reason``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when

from quarterbook.functions import company_id, parse_date, parse_integer, parse_number
from quarterbook.operators.joins import Lookup, flag_unmatched, hashed_lookup
from quarterbook.operators.reshape import union_tables
from quarterbook.operators.rows import deduplicate
from quarterbook.operators.skew import SkewProfile
from quarterbook.plans.filings import get_company_filings
from quarterbook.quality import Constraints, ForeignKey, constraint_report
from quarterbook.schemas import RAW_NUM, RAW_SUB, TAG_COLUMNS
from quarterbook.session import run_concurrently
from quarterbook.sources.files import staged
from quarterbook.sources.table import Table, string_columns
from quarterbook.sources.warehouse import Warehouse


def _table(name: str, *string_cols: str, **typed_cols: str) -> Table:
    return Table(
        name, string_columns(*string_cols) | typed_cols, folder=f"normalized/{name}"
    )


TAG_KEY = ("tag", "version")
NUMBER_KEY = ("adsh", *TAG_KEY, "data_date", "qtrs", "uom", "segments", "coreg")

COMPANIES = _table("companies", "cik", "company_name")
FILINGS = _table(
    "filings",
    *("adsh", "cik", "name", "form", "fp"),
    fiscal_year="int",
    period_date="date",
    filed_date="date",
)
TAGS = _table("tags", *TAG_COLUMNS)
NUMBERS = _table(
    "numbers",
    *NUMBER_KEY,
    data_date="date",
    qtrs="int",
    value="double",
    source_rows="bigint",
)
REJECTED_FILINGS = _table("refused_filings", *RAW_SUB.columns, "reason")
REJECTED_NUMBERS = _table("refused_numbers", *RAW_NUM.columns, "reason")
KEY_REPORT = _table(
    "report", "table_name", "constraint_name", failures="bigint", passed="boolean"
)

_CONSTRAINTS = {
    "companies": Constraints(("cik",)),
    "filings": Constraints(
        ("adsh",), (ForeignKey("cik", "companies", "cik", "has_company"),)
    ),
    "tags": Constraints(TAG_KEY),
    "numbers": Constraints(
        NUMBER_KEY,
        (
            ForeignKey("adsh", "filings", "adsh", "has_filing"),
            ForeignKey("tag_key", "tags", "tag_key", "has_tag"),
        ),
    ),
}


class ConstraintViolationError(RuntimeError):
    """Raised when a stored table violates a primary key or foreign key constraint."""


def build_normalized_tables(
    sub: DataFrame,
    num: DataFrame,
    standard_tags: DataFrame,
    custom_tags: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Overwrite the four normalised tables and two reject tables, then run :func:`verify_keys`.

    Company names come from the latest filing, and standard tags take precedence over custom tags.
    Numbers with the same key are merged, keeping the maximum value and a ``source_rows`` count.
    """
    tags = union_tables(
        {"custom": custom_tags, "standard": standard_tags}, source_column="kind"
    )
    missing_cik = sub.where(company_id("cik").isNull()).withColumn(
        "reason", lit("no company id")
    )
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.replace,
            FILINGS,
            get_company_filings(sub, *list(FILINGS.columns)[2:]),
        ),
        partial(warehouse.replace, REJECTED_FILINGS, missing_cik),
        partial(warehouse.replace, TAGS, deduplicate(tags, TAG_KEY, "kind desc")),
    )
    filings = warehouse.read(FILINGS)
    latest = deduplicate(filings, "cik", ["filed_date desc", "adsh desc"])
    with staged(_validate_numbers(num, filings, warehouse.read(TAGS))) as validated:
        numbers = _merge_duplicates(
            validated.where("refused IS NULL"), SkewProfile.of(validated, ["adsh"])
        )
        rejected = validated.where("refused IS NOT NULL").select("refused.*")
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.replace,
                COMPANIES,
                latest.withColumnRenamed("name", "company_name"),
            ),
            partial(warehouse.replace, NUMBERS, numbers),
            partial(warehouse.replace, REJECTED_NUMBERS, rejected),
        )
    verify_keys(warehouse)


def _validate_numbers(num: DataFrame, filings: DataFrame, tags: DataFrame) -> DataFrame:
    """Cast each number; if invalid, put its raw row and first failure reason in ``refused``."""
    flagged = flag_unmatched(
        num, lacks_filing=(filings, ["adsh"]), lacks_tag=(tags, TAG_KEY)
    )
    typed_cols = {"data_date": parse_date("ddate"), "qtrs": parse_integer("qtrs")}
    typed_cols |= {"value": parse_number("value"), "raw": struct(*RAW_NUM.columns)}
    parsed = flagged.withColumns(typed_cols)
    reason = (
        when(col("lacks_filing"), "unknown filing")
        .when(col("lacks_tag"), "unknown tag")
        .when(isnull("value"), "value is no number")
        .when(isnull("data_date"), "ddate is no date")
        .when(isnull("qtrs"), "qtrs is no integer")
    )
    rejected_record = when(reason.isNotNull(), col("raw").withField("reason", reason))
    return parsed.select(*NUMBER_KEY, "value", rejected_record.alias("refused"))


def _merge_duplicates(valid_df: DataFrame, skew: SkewProfile) -> DataFrame:
    """Aggregate numbers to one row per key.

    Repartitioning by filing co-locates its numbers, which improves compression. Hot filings are
    instead partially aggregated and shuffled on the full key to avoid skew.
    """
    colocated = valid_df.where(~skew.is_hot).repartition(skew.partitions, "adsh")
    agg_exprs = F.max("value").alias("value"), count("*").alias("source_rows")
    hot_aggregates = valid_df.where(skew.is_hot).groupBy(*NUMBER_KEY).agg(*agg_exprs)
    return colocated.groupBy(*NUMBER_KEY).agg(*agg_exprs).union(hot_aggregates)


def verify_keys(warehouse: Warehouse) -> None:
    """Write a primary and foreign key report for the stored tables and raise on any violation."""
    tables = {
        table.name: warehouse.read(table)
        for table in (COMPANIES, FILINGS, TAGS, NUMBERS)
    }
    for name in ("tags", "numbers"):
        tables[name] = tables[name].withColumn("tag_key", struct(*TAG_KEY))
    warehouse.replace(KEY_REPORT, constraint_report(tables, _CONSTRAINTS))
    if violations := warehouse.read(KEY_REPORT).where("NOT passed").collect():
        names = sorted(f"{row.table_name}.{row.constraint_name}" for row in violations)
        raise ConstraintViolationError(f"Broken constraints: {', '.join(names)}")


def read_enriched_numbers(warehouse: Warehouse) -> DataFrame:
    """Return all stored numbers joined with their company's ``cik`` and name and the tag label."""
    filers = (
        warehouse.read(FILINGS)
        .select("adsh", "cik")
        .join(warehouse.read(COMPANIES), "cik")
    )
    labels = warehouse.read(TAGS).select(*TAG_KEY, "tlabel")
    numbers = warehouse.read(NUMBERS)
    with_company = numbers.join(hashed_lookup(filers), "adsh")
    enriched = Lookup.of(labels).split_join(with_company, TAG_KEY, usage=numbers)
    return enriched.select(*NUMBERS.columns, "cik", "company_name", "tlabel")
