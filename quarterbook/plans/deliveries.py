"""Data quality checks for ZIP deliveries: duplicates, rejected members and header drift."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    concat,
    count,
    inline,
    lit,
    nullif,
    sha2,
    struct,
)

from quarterbook.expressions import translate
from quarterbook.operators.joins import lookup
from quarterbook.schemas import MEMBER_COLUMNS
from quarterbook.session import checkpoint


def find_duplicate_deliveries(archives: DataFrame) -> DataFrame:
    """Return deliveries that are byte-identical to an earlier one, with the first delivery's ID.

    Loads process each delivery independently, so these deliveries produce duplicate rows.
    Only a digest of each file is shuffled. ``copy_count`` includes the first delivery.
    """
    digests = checkpoint(
        archives.withColumn("digest", sha2("content", 256)).drop("content")
    )
    first_archive_id = F.min(struct("landed_at", "archive_id")).getField("archive_id")
    copy_counts = digests.groupBy("digest").agg(
        first_archive_id.alias("first_archive_id"), count("*").alias("copy_count")
    )
    return (
        digests.join(lookup(copy_counts.where("copy_count > 1")), "digest")
        .where("archive_id != first_archive_id")
        .select("archive_id", "file_name", "first_archive_id", "copy_count")
    )


def find_rejected_members(
    report: DataFrame, requirements: Mapping[str, Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Return the members in an inspection ``report`` that a ``load`` rejects, with the ``error``.

    ``requirements`` maps each load to the archive members it reads and their required columns.
    """
    checks = [
        struct(lit(load), lit(member), lit(list(columns)).cast("array<string>"))
        for load, members in requirements.items()
        for member, columns in members.items()
    ]
    exploded = report.select(
        "*", inline(array(*checks)).alias("load", "wanted", "required")
    )
    missing = nullif(array_join(array_except("required", "header"), ", "), lit(""))
    error = coalesce("error", concat(lit("lacks required columns: "), missing))
    rejected = (
        exploded.where("member = wanted")
        .withColumn("error", error)
        .where("error IS NOT NULL")
    )
    return rejected.select("archive_id", "file_name", "load", "member", "error")


def detect_header_drift(report: DataFrame) -> DataFrame:
    """Find headers in an inspection ``report`` that differ from the schema, by quarter and member.

    Loads resolve columns by header name, so drift does not fail them: a renamed column is read as
    null. The result lists the missing and unknown columns and the number of affected rows.
    """
    expected_headers = {
        member: list(columns) for member, columns in MEMBER_COLUMNS.items()
    }
    by_header = report.where("error IS NULL").groupBy("quarter", "member", "header")
    counts = by_header.agg(
        count("*").alias("delivery_count"), F.sum("row_count").alias("row_count")
    )
    comparison = counts.withColumn("declared", translate("member", expected_headers))
    return comparison.where("header != declared").selectExpr(
        "quarter",
        "member",
        "array_join(header, ',') AS header",
        "array_join(array_except(declared, header), ',') AS missing_columns",
        "array_join(array_except(header, declared), ',') AS unknown_columns",
        "array_intersect(header, declared) != array_intersect(declared, header) AS reordered",
        "delivery_count",
        "row_count",
    )
