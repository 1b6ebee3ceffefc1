"""Small NumPy and Arrow helpers that the text operators call inside their tasks."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Long texts are worked off in passages of about this length, which bounds the arrays made of them.
CHUNK_CHARS = 1 << 18

_WHITE_SPACE = re.compile(r"[ \t-\r]")
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_A = 0xBF58476D1CE4E5B9
_MIX_B = 0x94D049BB133111EB


def iter_strings(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """The texts one by one. Null reads as empty, and bytes that are not UTF-8 as U+FFFD."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").decode(errors="replace")


def make_text_udf(
    function: Callable[[str], Any], returns: str
) -> Callable[[Column], Column]:
    """``function`` as a column function that moves its texts and results in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([function(text) for text in iter_strings(texts)], arrow_type)

    return arrow_udf(apply, returns)


def chunk_text(text: str) -> Iterator[str]:
    """All of ``text`` in at least one piece, cut only at white space."""
    start = 0
    while gap := _WHITE_SPACE.search(text, start + CHUNK_CHARS):
        yield text[start : gap.start()]
        start = gap.start()
    yield text[start:]


def batch_by_bytes(sizes: np.ndarray, batch_bytes: int) -> list[slice]:
    """Consecutive runs of items with near equal bytes, each at most one item over the limit."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    total = max(int(sizes.sum()), 1)
    batch = starts * -(-total // batch_bytes) // total
    return [
        slice(*ends) for ends in pairwise([*run_starts(batch).tolist(), len(sizes)])
    ]


def code_units(text: str) -> np.ndarray:
    """The UTF-16 code units of ``text``."""
    return np.frombuffer(text.encode("utf-16-le"), np.uint16)


def build_code_unit_table(rule: Callable[[str], int]) -> np.ndarray:
    """What ``rule`` gives for each code unit, to be looked up with :func:`code_units`."""
    return np.array([rule(chr(unit)) for unit in range(1 << 16)], np.uint16)


def lower_letter(char: str) -> int:
    """The lower-case unit of a letter, a mark or half a surrogate pair, and 0 for any other."""
    category = unicodedata.category(char)
    return ord(char.lower()[0]) if category[0] in "LM" or category == "Cs" else 0


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each unsigned 64-bit value."""
    values = values + np.uint64(_GOLDEN)
    values = (values ^ (values >> 30)) * np.uint64(_MIX_A)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_B)
    return values ^ (values >> 31)


def run_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the values from each start up to the next. Zeros that end a run do not count."""
    powers = np.cumprod(np.full(len(values), _GOLDEN, np.uint64))
    sums = np.add.reduceat(values * powers, starts)
    # These factors cancel the power at which a run starts, so its place does not matter.
    return mix64(
        sums * powers[::-1][starts] * np.uint64(pow(_GOLDEN, -len(values), 1 << 64))
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def bit_votes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of 64-bit hashes and each bit, how many set it less how many do not."""
    # Eight counters of one byte share a machine word, so at most 255 hashes are added at a time.
    cuts = np.union1d(starts, np.arange(0, len(hashes), 255))
    counters = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    partial = np.add.reduceat(counters, cuts).view(np.uint8)
    ones = np.add.reduceat(partial, np.searchsorted(cuts, starts), dtype=np.int32)
    return 2 * ones - np.diff(starts, append=len(hashes)).astype(np.int32)[:, None]


def majority_bits(votes: np.ndarray) -> np.ndarray:
    """The fingerprints that rows of :func:`bit_votes` elect. A tie gives a 0 bit."""
    return np.packbits(votes > 0).view(np.int64)
