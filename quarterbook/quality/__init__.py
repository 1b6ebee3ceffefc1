"""Data quality checks.

Each check returns its violations as a DataFrame, so an empty result means it passed. As in SQL, a
condition that evaluates to null is not a violation unless the check documents otherwise.
"""

from quarterbook.quality.constraints import Constraints, ForeignKey, constraint_report
from quarterbook.quality.rows import (
    accepted_range,
    columns_equal,
    expression_is_true,
    not_empty_string,
    not_null,
)
from quarterbook.quality.sequences import exclusive_ranges, sequential_values

__all__ = [
    "Constraints",
    "ForeignKey",
    "accepted_range",
    "columns_equal",
    "constraint_report",
    "exclusive_ranges",
    "expression_is_true",
    "not_empty_string",
    "not_null",
    "sequential_values",
]
