"""Register warehouse tables in the Spark catalog so dashboards can query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.expressions import quoted
from quarterbook.jobs.document_load import DOCUMENT_TABLE, finished_loads
from quarterbook.jobs.document_models import FILING_TAGS, STAGING_COLUMNS, STAGING_VIEW
from quarterbook.jobs.fact_load import FACT_TABLES, REJECTED_LINES
from quarterbook.jobs.marts import MARTS
from quarterbook.jobs.raw_load import RAW_TABLES
from quarterbook.plans.facts import build_staging_select_exprs
from quarterbook.sources.warehouse import Warehouse

_TABLES = [
    *RAW_TABLES.values(),
    *FACT_TABLES.values(),
    REJECTED_LINES,
    DOCUMENT_TABLE,
    FILING_TAGS,
    *(mart.table for mart in MARTS),
]
# Maps each table name to its staging view's name and select expressions.
_VIEWS = {
    DOCUMENT_TABLE.name: (STAGING_VIEW, STAGING_COLUMNS),
    **{
        name: (f"stg_{name}", build_staging_select_exprs(table.columns))
        for name, table in FACT_TABLES.items()
    },
}


def register_tables(warehouse: Warehouse, database: str) -> DataFrame:
    """Register existing tables and their staging views, and return the database's table names.

    No data is copied. Rerun after each load so the catalog picks up new quarters. In-progress or
    interrupted loads of the document table are excluded.
    """
    spark, schema = warehouse.spark, quoted(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for table in filter(warehouse.exists, _TABLES):
        partitions = finished_loads(warehouse) if table is DOCUMENT_TABLE else None
        warehouse.register(table, database, parts=partitions)
        if table.name in _VIEWS:
            view, columns = _VIEWS[table.name]
            query = f"SELECT {', '.join(columns)} FROM {schema}.{table.name}"
            spark.sql(f"CREATE OR REPLACE VIEW {schema}.{view} AS {query}")
    catalog_tables = spark.sql(f"SHOW TABLES IN {schema}").where("NOT isTemporary")
    return catalog_tables.selectExpr("tableName AS table_name")
