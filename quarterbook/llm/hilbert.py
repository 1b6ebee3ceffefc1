"""The Hilbert curve index of a grid cell, as a Spark SQL expression.

The curve visits a cube's subcubes in Gray code order, and is rotated and reflected in each so that
its exit from one is adjacent to its entry into the next (Hamilton, "Compact Hilbert indices",
2006). There are few orientations, so each bit level takes one lookup in a small state table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    expr,
    getbit,
    lit,
    sequence,
    shiftright,
)

from quarterbook.expressions import bind

MAX_DIMENSIONS = 5
# The low bits of the accumulator hold the curve's orientation while the index is built.
_STATE_BITS = 8


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of the cell at ``coordinates``, each less than ``2 ** bits``."""
    num_dims = len(coordinates)
    if (
        not 1 <= num_dims <= MAX_DIMENSIONS
        or not 1 <= bits <= (63 - _STATE_BITS) // num_dims
    ):
        raise ValueError(
            f"Expected 1 to {MAX_DIMENSIONS} dimensions with at most 55 bits in all"
        )
    transitions = expr(f"array({', '.join(map(str, _build_state_table(num_dims)))})")

    def encode_point(point: Column) -> Column:
        def encode_level(acc: Column, level: Column) -> Column:
            corner = sum(
                getbit(point[axis], level) * (1 << axis) for axis in range(num_dims)
            )
            state = acc % (1 << _STATE_BITS)
            transition = transitions[(state * (1 << num_dims) + corner).cast("int")]
            return (acc - state) * (1 << num_dims) + transition

        return aggregate(sequence(lit(bits - 1), lit(0)), expr("0L"), encode_level)

    return shiftright(bind(array(*coordinates), encode_point), _STATE_BITS)


def _build_state_table(num_dims: int) -> list[int]:
    """Build the transition table from (orientation, corner) to packed (rank, next orientation)."""
    num_corners = 1 << num_dims
    gray_codes = [rank ^ (rank >> 1) for rank in range(num_corners)]

    def rotate_left(corner: int, shift: int) -> int:
        shift %= num_dims
        return (corner << shift | corner >> (num_dims - shift)) % num_corners

    def get_flipped_axis(rank: int) -> int:
        return (gray_codes[rank] ^ gray_codes[rank + 1]).bit_length() - 1

    transitions = []
    for axis, entry, corner in product(
        range(num_dims), range(num_corners), range(num_corners)
    ):
        rank = gray_codes.index(rotate_left(corner ^ entry, -axis - 1))
        subcube_entry = gray_codes[(rank - 1) & ~1] if rank else 0
        subcube_axis = (
            get_flipped_axis((rank - 1) | 1) if 0 < rank < num_corners - 1 else 0
        )
        state = (axis + subcube_axis + 1) % num_dims * num_corners + (
            entry ^ rotate_left(subcube_entry, axis + 1)
        )
        transitions.append(rank << _STATE_BITS | state)
    return transitions
