"""Company name history and entity resolution across filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, count, explode, lit, trim, when

from quarterbook.functions import name_key
from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import lookup
from quarterbook.operators.ordering import (
    SortedGroups,
    group_lead,
    group_size,
    group_lag,
    row_number,
)
from quarterbook.plans.filings import parse_filings
from quarterbook.session import checkpoint


def build_name_history(sub: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of a company's consecutive same-name filings."""
    filings = parse_filings(sub, "cik", "filed_date", "name").withColumn(
        "name", name_key("name")
    )
    ordered = SortedGroups.of(
        checkpoint(filings.dropna().distinct()), "cik", ["filed_date", "adsh"]
    )
    numbered = ordered.with_columns(
        nth=row_number(), filings=group_size(), before=group_lag("name")
    )
    name_changes = numbered.where("NOT name <=> before").with_columns(
        run_no=row_number(),
        valid_to=group_lead("filed_date"),
        next_nth=group_lead("nth"),
    )
    return name_changes.rows().selectExpr(
        "cik",
        "int(run_no) AS run_no",
        "name AS company_name",
        "filed_date AS valid_from",
        "valid_to",
        "coalesce(next_nth, filings + 1) - nth AS filing_count",
    )


def build_identity_groups(sub: DataFrame) -> DataFrame:
    """Return each company with the minimum CIK and the size of its connected component.

    Companies are linked transitively by a shared tax ID (EIN) or a shared current or former
    name.
    """
    filings = parse_filings(sub, "cik", "name", "former", "ein").where(
        "cik IS NOT NULL"
    )
    roots = connected_components(_build_identity_edges(filings))
    groups = roots.groupBy("root").agg(
        F.min("node").alias("least"), count("*").alias("members")
    )
    linked = roots.join(lookup(groups), "root").withColumnRenamed("node", "cik")
    companies = filings.select("cik").distinct().join(linked, "cik", "left")
    return companies.selectExpr(
        "cik", "coalesce(least, cik) AS group_cik", "coalesce(members, 1) AS group_size"
    )


def _build_identity_edges(filings: DataFrame) -> DataFrame:
    """Link each company to the minimum CIK sharing its name or EIN, avoiding all-pairs edges."""
    ein = when(trim("ein").rlike("[^0]"), trim("ein"))
    match_keys = array(
        concat(lit("name:"), name_key("name")),
        concat(lit("name:"), name_key("former")),
        concat(lit("ein:"), ein),
    )
    company_keys = (
        filings.select("cik", explode(match_keys).alias("mark")).dropna().distinct()
    )
    key_stats = company_keys.groupBy("mark").agg(
        F.min("cik").alias("b"), count("*").alias("holders")
    )
    shared_keys = lookup(key_stats.where("holders > 1"))
    return company_keys.join(shared_keys, "mark").selectExpr("cik AS a", "b")
