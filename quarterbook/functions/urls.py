"""URL parsing functions.

These use plain string matching, so unlike ``parse_url`` they accept URLs that are malformed or
have no scheme. Values are not URL-decoded and all matching is case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from quarterbook.expressions import Expression, as_column
from quarterbook.functions.text import empty_to_null

# Scheme prefixes to strip before splitting a URL.
_APP_SCHEME = "android-app://"
_WEB_SCHEMES = ("http://", "https://")


def url_host(url: Expression) -> Column:
    """Extract the host, including the port if present."""
    stripped_url = _strip_schemes(url, _APP_SCHEME, *_WEB_SCHEMES)
    return regexp_extract(stripped_url, r"^[^/?]*+", 0)


def url_path(url: Expression) -> Column:
    """Extract the path between the first slash and the query. A bare host is returned as is."""
    stripped_url = _strip_schemes(url, *_WEB_SCHEMES)
    path = regexp_extract(stripped_url, r"/([^?]*+)", 1)
    return when(stripped_url.rlike("[/?]"), path).otherwise(stripped_url)


def url_parameter(url: Expression, name: str) -> Column:
    """Extract the value between the first ``name=`` and the next ``&``; null if absent or empty."""
    after_name = split_part(as_column(url), lit(f"{name}="), lit(2))
    return empty_to_null(substring_index(after_name, "&", 1))


def _strip_schemes(url: Expression, *schemes: str) -> Column:
    stripped_url = as_column(url)
    for scheme in schemes:
        stripped_url = replace(stripped_url, lit(scheme))
    return stripped_url
