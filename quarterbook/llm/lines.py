"""Line-level signatures, normalization and edit distance.

Lines are compared in *normalized form*: lowercase words separated by single spaces, with every
digit replaced by 0. Punctuation and symbols are treated as whitespace.
"""

from __future__ import annotations

from functools import cache
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from quarterbook.llm.kernels import (
    CHUNK_CHARS,
    bit_votes,
    batch_by_bytes,
    code_units,
    lower_letter,
    run_hashes,
    run_starts,
    mix64,
    build_code_unit_table,
    majority_bits,
)

# A word that repeats within a line is hashed together with this many preceding words.
_CONTEXT_WORDS = 3
# Texts longer than _LONG_CHARS are first compared in segments, split at shared anchor substrings.
_LONG_CHARS, _ANCHOR_CHARS = 4096, 32


def line_signature(line: Column) -> Column:
    """Return a line's ``fingerprint`` (SimHash of words and bigrams) and whole-line ``digest``.

    Lines with the same normalized form have the same signature. Lines with no words return null.
    """
    table = _build_normalization_table()

    def compute_signatures(lines: pa.Array) -> pa.Array:
        lines = lines.cast(pa.large_binary()).fill_null(b"")
        batches = batch_by_bytes(pc.binary_length(lines).to_numpy() + 1, CHUNK_CHARS)
        return pa.concat_arrays(
            [_compute_signatures(lines[batch], table) for batch in batches]
        )

    return arrow_udf(compute_signatures, "fingerprint long, digest long")(line)


def normalize_line(line: Column) -> Column:
    """Return the normalized line, or an empty string if it has no words."""
    table = _build_normalization_table()

    def normalize(lines: pa.Array) -> pa.Array:
        lines = lines.cast(pa.large_binary()).fill_null(b"")
        batches = batch_by_bytes(pc.binary_length(lines).to_numpy() + 1, CHUNK_CHARS)
        return pa.concat_arrays(
            [_normalize_lines(lines[batch], table) for batch in batches]
        )

    return arrow_udf(normalize, "string")(line)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    if len(left) > _LONG_CHARS:
        if _edit_distance_upper_bound(left, right) <= max_edits:
            return True
        # Trimming both texts equally never increases the distance, so prefixes give a lower bound.
        trim = min(len(left), len(right)) * 2 // 3
        if (
            _edit_distance(left[: len(left) - trim], right[: len(right) - trim])
            > max_edits
        ):
            return False
    left, right = _strip_common_affixes(left, right)
    lcs = _lcs_length(left, right)
    if max(len(left), len(right)) - lcs > max_edits:
        return False
    return (
        len(left) + len(right) - 2 * lcs <= max_edits
        or _edit_distance(left, right) <= max_edits
    )


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a lookup table of normalized code units, mapping word separators to 0."""
    return build_code_unit_table(
        lambda char: ord("0") if char.isdecimal() else lower_letter(char)
    )


def _concat_code_units(lines: pa.Array) -> np.ndarray:
    return code_units(
        b"\n".join(lines.to_numpy(zero_copy_only=False)).decode(errors="replace")
    )


def _normalize_lines(lines: pa.Array, table: np.ndarray) -> pa.Array:
    raw_units = _concat_code_units(lines)
    units = table.take(raw_units)
    is_newline = raw_units == ord("\n")
    keep_mask = (units > 0) | is_newline
    keep_mask[1:] |= units[:-1] > 0
    output_units = np.maximum(units, ord(" "))
    output_units[is_newline] = ord("\n")
    normalized = output_units[keep_mask].tobytes().decode("utf-16-le").split("\n")
    return pc.ascii_rtrim(pa.array(normalized, pa.string()), " ")


def _compute_signatures(lines: pa.Array, table: np.ndarray) -> pa.StructArray:
    raw_units = _concat_code_units(lines)
    units = table.take(raw_units)
    boundaries = run_starts(units > 0)
    word_starts = boundaries[units[boundaries] > 0]
    fingerprints, digests = np.zeros((2, len(lines)), np.int64)
    is_empty = np.ones(len(lines), bool)
    if len(word_starts):
        word_hashes = run_hashes(units, word_starts)
        line_ids = np.searchsorted(np.flatnonzero(raw_units == ord("\n")), word_starts)
        line_starts = run_starts(line_ids)
        rows = line_ids[line_starts]
        fingerprints[rows] = majority_bits(
            bit_votes(*_feature_hashes(word_hashes, line_ids))
        )
        digests[rows], is_empty[rows] = (
            run_hashes(word_hashes, line_starts).view(np.int64),
            False,
        )
    names = ["fingerprint", "digest"]
    return pa.StructArray.from_arrays(
        [fingerprints, digests], names, mask=pa.array(is_empty)
    )


def _feature_hashes(
    hashes: np.ndarray, line_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the SimHash features for the given word hashes and each line's offset into them.

    Bigrams distinguish lines with the same words in a different order. Adding context to repeated
    words distinguishes lines with very few distinct words, such as rows of numbers, and prevents
    frequent words from dominating the fingerprint.
    """
    context = np.zeros((_CONTEXT_WORDS, len(hashes)), np.uint64)
    for lag, lagged in enumerate(context, 1):
        lagged[lag:] = (
            hashes[:-lag] * (line_ids[:-lag] == line_ids[lag:]) * (2 * lag + 1)
        )
    # Pack the position into the low bits so that a word's first occurrence in a line sorts first.
    position_bits = len(hashes).bit_length()
    positions = np.arange(len(hashes), dtype=np.uint64)
    sorted_keys = np.sort(
        (hashes + line_ids.astype(np.uint64)) << position_bits | positions
    )
    first_occurrences = sorted_keys[run_starts(sorted_keys >> position_bits)] % (
        1 << position_bits
    )
    unigrams = hashes + context.sum(axis=0)
    unigrams[first_occurrences] = hashes[first_occurrences]
    line_starts = run_starts(line_ids)
    features = np.delete(
        np.stack([hashes - context[0], unigrams], axis=1).ravel(), 2 * line_starts
    )
    return mix64(features), 2 * line_starts - np.arange(len(line_starts))


def _edit_distance_upper_bound(left: str, right: str) -> int:
    """Compute a linear-time upper bound on the edit distance that is tight for near duplicates."""
    anchors = [(0, 0)]
    for left_pos in range(_LONG_CHARS, len(left), _LONG_CHARS):
        expected_pos = anchors[-1][1] + left_pos - anchors[-1][0]
        search_range = expected_pos - _LONG_CHARS // 8, expected_pos + _LONG_CHARS
        if (
            right_pos := right.find(
                left[left_pos : left_pos + _ANCHOR_CHARS], *search_range
            )
        ) >= 0:
            anchors.append((left_pos, right_pos))
    if len(anchors) == 1:
        return max(len(left), len(right))
    edits = 0
    for (left_pos, right_pos), (left_end, right_end) in pairwise(
        [*anchors, (len(left), len(right))]
    ):
        segments = left[left_pos:left_end], right[right_pos:right_end]
        max_length = max(map(len, segments))
        edits += (
            _edit_distance(*segments) if max_length <= 8 * _LONG_CHARS else max_length
        )
    return edits


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    for _ in ("start", "end"):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return left, right


def _places(text: str) -> dict[str, int]:
    char_masks: dict[str, int] = {}
    for position, char in enumerate(text):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    return char_masks


def _lcs_length(left: str, right: str) -> int:
    """Return the longest common subsequence length, which bounds edit distance above and below."""
    char_masks = _places(left)
    mask = (1 << len(left)) - 1
    unmatched = mask
    for char in right:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = (unmatched + matches) | (unmatched - matches)
    return len(left) - (unmatched & mask).bit_count()


def _edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-vector algorithm.

    ``vp``/``vn`` and ``hp``/``hn`` mark the positive/negative vertical and horizontal deltas in the
    distance matrix, and ``d0`` marks the zero diagonal deltas.
    """
    left, right = _strip_common_affixes(left, right)
    char_masks = _places(left)
    mask = (1 << len(left)) - 1
    vp, vn = mask, 0
    for char in right:
        xv = char_masks.get(char, 0) | vn
        d0 = (((xv & vp) + vp) ^ vp) | xv
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp, vn = (hn | ~(d0 | hp)) & mask, hp & d0 & mask
    return len(right) + vp.bit_count() - vn.bit_count()
