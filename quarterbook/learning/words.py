"""Tokenisation helpers for tags and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    zip_with,
)

from quarterbook.expressions import Expression, as_column

_CAMEL_CASE_BOUNDARY = r"(?<=[\p{Ll}\p{N}])(?=\p{Lu})|(?<=\p{Lu})(?=\p{Lu}\p{Ll})"


def split_words(text: Expression) -> Column:
    """Split text or a name like ``NetIncomeLoss`` into lowercase words; null returns ``[]``."""
    spaced = regexp_replace(
        coalesce(as_column(text), lit("")), _CAMEL_CASE_BOUNDARY, " "
    )
    return regexp_extract_all(lower(spaced), lit(r"[\p{L}\p{N}]+"), 0)


def word_bigrams(words: Expression) -> Column:
    """Build bigrams of adjacent words, pairing the last word with the end marker ``$``."""
    words = as_column(words)
    shifted = F.slice(words, 2, size(words))
    return zip_with(
        words,
        shifted,
        lambda left, right: concat_ws(" ", left, coalesce(right, lit("$"))),
    )
