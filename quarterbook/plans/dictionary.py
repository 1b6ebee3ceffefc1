"""Tag dictionary lookups for fixed standard tags and company-defined custom tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, struct

from quarterbook.functions import parse_number
from quarterbook.operators.joins import Lookup, lookup

_TAG_KEY = ["tag", "version"]


def with_definitions(
    num: DataFrame, standard_tags: DataFrame, custom_tags: DataFrame
) -> DataFrame:
    """Enrich each number with its tag's label, data type and kind (standard, custom or undefined).

    Most numbers, including all hot tags, match the standard dictionary, which does not grow with
    the data. If the custom dictionary is too large to broadcast, only unmatched rows are shuffled.
    """
    numbers = num.select(
        "adsh", "tag", "version", "ddate", parse_number("value").alias("value")
    )
    standard = lookup(_select_tag_definitions(standard_tags, "standard"))
    custom = Lookup.of(_select_tag_definitions(custom_tags, "custom").distinct())
    joined = numbers.join(standard, _TAG_KEY, "left")
    if custom.is_broadcast:
        enriched = joined.join(custom.rows, _TAG_KEY, "left")
    else:
        non_standard = joined.where("standard IS NULL").join(
            custom.rows, _TAG_KEY, "left"
        )
        enriched = non_standard.unionByName(
            joined.where("standard IS NOT NULL"), allowMissingColumns=True
        )
    return enriched.withColumn("entry", coalesce("standard", "custom")).selectExpr(
        *numbers.columns,
        "coalesce(entry.kind, 'undefined') AS tag_kind",
        "entry.tlabel",
        "entry.datatype",
    )


def _select_tag_definitions(tags: DataFrame, kind: str) -> DataFrame:
    definition = struct(lit(kind).alias("kind"), "tlabel", "datatype")
    return tags.select(*_TAG_KEY, definition.alias(kind))
