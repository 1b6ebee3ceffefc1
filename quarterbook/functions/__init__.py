"""Column functions built from native Spark expressions, so they run entirely in the JVM."""

from quarterbook.functions.arithmetic import (
    clamp,
    finite,
    safe_add,
    safe_divide,
    safe_subtract,
    width_bucket,
)
from quarterbook.functions.dates import add_intervals, intervals_between
from quarterbook.functions.geo import haversine_distance
from quarterbook.functions.parsing import (
    company_id,
    is_number,
    parse_amount,
    parse_date,
    parse_integer,
    parse_iso_date,
    parse_number,
)
from quarterbook.functions.text import empty_to_null, name_key, slugify, surrogate_key
from quarterbook.functions.urls import url_host, url_parameter, url_path

__all__ = [
    "add_intervals",
    "clamp",
    "company_id",
    "empty_to_null",
    "finite",
    "haversine_distance",
    "intervals_between",
    "is_number",
    "name_key",
    "parse_amount",
    "parse_date",
    "parse_integer",
    "parse_iso_date",
    "parse_number",
    "safe_add",
    "safe_divide",
    "safe_subtract",
    "slugify",
    "surrogate_key",
    "url_host",
    "url_parameter",
    "url_path",
    "width_bucket",
]
