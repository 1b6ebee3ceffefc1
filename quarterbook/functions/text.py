"""Text normalisation and hash keys."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    md5,
    regexp_replace,
    translate,
    trim,
    when,
)

from quarterbook.expressions import Expression, as_column

# Null sentinel for surrogate keys. Stored keys depend on this exact value.
NULL_MARKER = "_dbt_utils_surrogate_key_null_"

# Patterns and replacements that turn lower-cased text into a slug, applied in order.
_SLUG_RULES = ((r"[ -]+", "_"), (r"[^a-z0-9_]+", ""), (r"^(?=[0-9])", "_"))


def empty_to_null(text: Expression) -> Column:
    """Replace empty strings with null, without trimming whitespace."""
    text = as_column(text)
    return when(text != "", text)


def name_key(name: Expression) -> Column:
    """Normalise a company name for matching: trimmed, ASCII upper-cased, null if blank."""
    trimmed = empty_to_null(trim(as_column(name)))
    return translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)


def slugify(text: Expression) -> Column:
    """Convert text to a safe column name using ``[a-z0-9_]``. Null becomes the empty string."""
    slug = lower(coalesce(as_column(text), lit("")))
    for pattern, replacement in _SLUG_RULES:
        slug = regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(name: str) -> str:
    """Apply the :func:`slugify` rules to a Python string while building the query plan."""
    slug = name.lower()
    for pattern, replacement in _SLUG_RULES:
        slug = re.sub(pattern, replacement, slug)
    return slug


def surrogate_key(fields: Sequence[Expression], nulls_as_empty: bool = False) -> Column:
    """Return the MD5 hash of ``fields``, cast to strings and joined with hyphens.

    Null and the empty string produce different keys, unless ``nulls_as_empty`` is set for
    compatibility with legacy keys that did not distinguish them.
    """
    if not isinstance(fields, (list, tuple)) or not fields:
        raise ValueError("fields must be a non-empty list of columns")
    null_marker = lit("" if nulls_as_empty else NULL_MARKER)
    key_parts = [
        coalesce(as_column(field).cast("string"), null_marker) for field in fields
    ]
    return md5(concat_ws("-", *key_parts))
