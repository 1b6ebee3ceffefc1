"""Dashboard search that reads only the stored document and fact tables.

A search runs one filtered scan per table, with no joins or shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.jobs.document_load import read_document_table
from quarterbook.jobs.fact_load import FACT_TABLES
from quarterbook.operators.reshape import union_tables
from quarterbook.plans.explore import search_stored_numbers
from quarterbook.sources.warehouse import Warehouse

SOURCES = ("documents", *FACT_TABLES)


def search_warehouse(
    warehouse: Warehouse,
    company: str | None = None,
    period: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Return numbers for companies whose name contains ``company``, from one or all ``SOURCES``.

    Sources that were never loaded return no rows, and incomplete loads are excluded.
    """
    if source not in (None, *SOURCES):
        raise ValueError(f"source must be one of {', '.join(SOURCES)}, not {source!r}")

    def read_source(name: str) -> DataFrame:
        is_fact = name in FACT_TABLES
        return (
            warehouse.read(FACT_TABLES[name])
            if is_fact
            else read_document_table(warehouse)
        )

    names = [source] if source else SOURCES
    results = {
        name: search_stored_numbers(read_source(name), period, company)
        for name in names
    }
    return union_tables(results, source_column="source")
