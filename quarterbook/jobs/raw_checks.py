"""Constraints and post-load data quality checks for the raw tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from quarterbook import quality
from quarterbook.functions import is_number, parse_number
from quarterbook.quality import Check, Constraints, ForeignKey
from quarterbook.quarters import resolve_quarter, filter_quarter
from quarterbook.schemas import STATEMENT_CODES
from quarterbook.sources.warehouse import Warehouse

RAW_CONSTRAINTS = {
    "raw_sub": Constraints(
        primary_key=("adsh",),
        not_null=("adsh", "cik", "fy", "filed"),
        columns=("ADSH", "CIK", "NAME", "FORM", "PERIOD", "FY", "FP", "FILED"),
    ),
    "raw_num": Constraints(
        foreign_keys=(ForeignKey("adsh", parent="raw_sub", parent_column="adsh"),),
        not_null=("adsh", "tag", "value"),
        columns=("ADSH", "TAG", "VERSION", "DDATE", "UOM", "VALUE"),
    ),
}


def check_raw_tables(
    num: DataFrame,
    pre: DataFrame,
    sub: DataFrame,
    warehouse: Warehouse,
    year: int | None = None,
    quarter: int | None = None,
) -> DataFrame:
    """Run the data quality checks on one or all loaded quarters and return the report.

    The report is written to ``quality_report`` and failing rows to ``quality_failures``. Every
    batch has some unparseable values and unknown statement codes, so the former only warn up to a
    threshold and the latter never fail the run. Numbers can arrive later than their filing, so the
    foreign key check uses filings from all quarters.
    """
    has_filing = partial(quality.relationships, column="adsh", to=sub, field="adsh")
    has_valid_stmt = partial(
        quality.accepted_values, column="stmt", values=STATEMENT_CODES
    )
    num, pre, sub = (
        filter_quarter(df, resolve_quarter(year, quarter)) for df in (num, pre, sub)
    )
    checks = [
        Check("sub_adsh_unique", sub, partial(quality.unique, column="adsh")),
        Check("sub_fy_not_null", sub, "fy IS NOT NULL", where="form = '10-K'"),
        Check("num_tag_not_null", num, "tag IS NOT NULL"),
        Check(
            "num_value_numeric",
            num,
            is_number("value"),
            "value IS NOT NULL",
            error_if="> 1000",
        ),
        Check(
            "num_assets_not_negative",
            num,
            parse_number("value") >= 0,
            where="tag = 'Assets'",
        ),
        Check("num_has_filing", num, has_filing),
        Check("pre_stmt_accepted", pre, has_valid_stmt, severity="warn"),
    ]
    return quality.run_suite(checks, warehouse)
