"""Vectorized edit distance threshold checks for batches of line pairs.

The edit distance matrix is computed with Myers' bit-vector algorithm ("A fast bit-vector algorithm
for approximate string matching based on dynamic programming", JACM 1999), restricted to the band
reachable within the edit limit. Distances never decrease along the diagonal ending in the result,
so unrelated lines are rejected after about a quarter of their length. All results are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from quarterbook.llm.kernels import batch_by_bytes, run_starts
from quarterbook.llm.lines import is_within_edit_distance

# Matrix rows per machine word, and columns processed between early-exit checks.
_ROWS, _COLUMNS = 64, 24
_BATCH_WORDS, _MIXED_PAIRS = 1 << 15, 512
# Scalar comparison is faster for this many pairs or fewer, and for lines longer than this.
_FEW_PAIRS, _LONG_CHARS = 12, 1 << 14
_SIMILAR, _DIFFERENT, _OPEN = range(3)

# ASCII characters in normalized text have fixed codes starting at 1. Others are ranked by frequency.
_COMMON_CHARS = b" 0abcdefghijklmnopqrstuvwxyz"
_FIXED_CODES = bytes(_COMMON_CHARS.find(byte) + 1 for byte in range(256))
_FREE_CODES = 255 - len(_COMMON_CHARS)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class EncodedLines:
    """Lines encoded as one byte per character. The rarest characters reuse codes on overflow."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        self.texts = texts
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        ends = np.cumsum(self.lengths)
        utf8_bytes = b"".join(
            texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        )
        fixed_codes = np.frombuffer(
            utf8_bytes.translate(_FIXED_CODES, _CONTINUATION_BYTES), np.uint8
        )
        codes = np.pad(fixed_codes, (0, _ROWS))
        is_uncommon = np.pad(fixed_codes == 0, (0, _ROWS))
        code_points = np.frombuffer(
            utf8_bytes.translate(None, _COMMON_CHARS).decode().encode("utf-32-le"),
            "<u4",
        )
        counts = np.bincount(code_points)
        alphabet = np.flatnonzero(counts)
        ranks = np.zeros(len(counts), np.int64)
        ranks[alphabet[np.argsort(-counts[alphabet])]] = np.arange(len(alphabet))
        codes[is_uncommon] = (ranks % _FREE_CODES + len(_COMMON_CHARS) + 1).astype(
            np.uint8
        )[code_points]
        self.windows, self.starts = (
            sliding_window_view(codes, _ROWS),
            ends - self.lengths,
        )
        self.symbols = min(len(alphabet), _FREE_CODES) + len(_COMMON_CHARS) + 1
        self.is_exact = np.ones(len(texts), bool)
        if len(alphabet) > _FREE_CODES:
            overflow_positions = np.flatnonzero(is_uncommon)[
                (ranks >= _FREE_CODES)[code_points]
            ]
            self.is_exact[np.searchsorted(ends, overflow_positions, "right")] = False

    def are_similar(
        self, left: np.ndarray, right: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Return whether ``1 - edit distance / longer length >= min_similarity`` for each pair."""
        lengths = self.lengths
        longer, shorter = np.where(
            lengths[left] >= lengths[right], [left, right], [right, left]
        )
        max_edits = ((1 - min_similarity) * lengths[longer] + 1e-9).astype(np.int64)
        length_diff = lengths[longer] - lengths[shorter]
        statuses = np.where(length_diff > max_edits, _DIFFERENT, _OPEN)
        # Pairs in a batch share one band, so group them by band width and diagonal offset.
        width_bins = (2 * np.log2(max_edits + 8)).astype(np.int64)
        offset_bins = 4 * length_diff // (max_edits + 1)
        order = np.flatnonzero((statuses == _OPEN) & (lengths[longer] <= _LONG_CHARS))
        order = order[
            np.argsort(((4 * width_bins + offset_bins) * len(lengths) + longer)[order])
        ]
        boundaries = run_starts(width_bins[order])[1:]
        # The widest bands are rare, so they benefit more from larger batches than from a tight fit.
        should_split = (len(order) - boundaries > _MIXED_PAIRS) | (
            np.diff(width_bins[order] // 3)[boundaries - 1] > 0
        )
        for pending in np.split(order, boundaries[should_split]):
            while len(pending) > _FEW_PAIRS:
                batches = batch_by_bytes(max_edits[pending] // _ROWS + 2, _BATCH_WORDS)
                for indices in (pending[batch] for batch in batches):
                    # With multiple batches, unresolved pairs are regrouped and retried in a full batch.
                    max_pending = (
                        _FEW_PAIRS if len(batches) == 1 else len(indices) // 16
                    )
                    statuses[indices] = self._judge(
                        longer[indices],
                        shorter[indices],
                        max_edits[indices],
                        max_pending,
                    )
                pending = pending[statuses[pending] == _OPEN]
        statuses[
            (statuses == _SIMILAR) & ~(self.is_exact[left] & self.is_exact[right])
        ] = _OPEN
        is_similar = statuses == _SIMILAR
        for pair in np.flatnonzero(statuses == _OPEN):
            texts = (self.texts[side[pair]].as_py() for side in (left, right))
            is_similar[pair] = is_within_edit_distance(*texts, int(max_edits[pair]))
        return is_similar

    def _judge(
        self,
        longer: np.ndarray,
        shorter: np.ndarray,
        max_edits: np.ndarray,
        max_pending: int,
    ) -> np.ndarray:
        """Classify pairs until at most ``max_pending`` remain. Matrix rows index the longer line."""
        statuses = np.full(len(longer), _OPEN)
        pending = np.arange(len(longer))
        length_diff = self.lengths[longer] - self.lengths[shorter]
        margin = (max_edits - length_diff) // 2
        band = _Band(len(pending))
        while len(pending) > max_pending:
            top = max(band.column - margin[pending].max(), 0)
            bottom = (
                band.column + _COLUMNS + (length_diff[pending] + margin[pending]).max()
            )
            band.drop_above(top)
            while band.bottom < bottom:
                band.extend(*self._places(longer[pending], band.bottom))
            band.advance(self._window(shorter[pending], band.column, _COLUMNS).T)
            remaining_edits = max_edits[pending] - band.distances(
                band.column + length_diff[pending]
            )
            statuses[
                pending[remaining_edits >= self.lengths[shorter[pending]] - band.column]
            ] = _SIMILAR
            statuses[pending[remaining_edits < 0]] = _DIFFERENT
            if not (is_pending := statuses[pending] == _OPEN).all():
                pending = pending[is_pending]
                band.keep(np.flatnonzero(is_pending))
        return statuses

    def _window(self, lines: np.ndarray, offset: int, width: int) -> np.ndarray:
        """Return ``width`` codes per line from ``offset``. Zero padding does not affect distances."""
        lengths = self.lengths[lines]
        codes = self.windows[self.starts[lines] + np.minimum(offset, lengths), :width]
        short_lines = np.flatnonzero(lengths < offset + width)
        codes[short_lines] *= (
            np.arange(offset, offset + width) < lengths[short_lines, None]
        )
        return codes

    def _places(self, lines: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-code match bitmask tables for one word of rows, and each line's table offset."""
        starts = run_starts(lines)
        table_offsets = np.arange(len(starts)) * self.symbols
        slots = table_offsets[:, None] + self._window(lines[starts], offset, _ROWS)
        match_masks = np.zeros(len(starts) * self.symbols, np.uint64)
        bits = np.uint64(1) << np.arange(_ROWS, dtype=np.uint64)
        np.add.at(match_masks, slots.ravel(), np.tile(bits, len(starts)))
        return match_masks, np.repeat(table_offsets, np.diff(starts, append=len(lines)))


class _Band:
    """Rows ``top`` to ``bottom`` of the current column in each pair's edit distance matrix.

    ``rises`` and ``falls`` are the positive and negative vertical delta bit vectors (VP and VN).
    """

    def __init__(self, num_pairs: int) -> None:
        self.column = self.top = self.bottom = 0
        self.at_top = np.zeros(num_pairs, np.int64)
        self.rises, self.falls = np.zeros((2, 0, num_pairs), np.uint64)
        self.places = np.zeros(0, np.uint64)
        self.tables = np.zeros((0, num_pairs), np.int64)

    def distances(self, rows: np.ndarray | int) -> np.ndarray:
        """Return each pair's edit distance at the given row of the current column."""
        word_ends = np.arange(self.top, self.bottom, _ROWS)[:, None] + _ROWS
        shifts = np.clip(word_ends - rows, 0, _ROWS).astype(np.uint64)
        increments, decrements = (
            np.bitwise_count(deltas << shifts) for deltas in (self.rises, self.falls)
        )
        return (
            self.at_top
            + increments.sum(axis=0, dtype=np.int64)
            - decrements.sum(axis=0, dtype=np.int64)
        )

    def keep(self, pair_indices: np.ndarray) -> None:
        """Retain only the pairs at the given indices."""
        self.at_top, self.rises, self.falls, self.tables = (
            array.take(pair_indices, axis=-1)
            for array in (self.at_top, self.rises, self.falls, self.tables)
        )

    def drop_above(self, row: int) -> None:
        """Drop the words that end at or above ``row``."""
        if num_words := (row - self.top) // _ROWS:
            self.at_top = self.distances(self.top + num_words * _ROWS)
            self.top += num_words * _ROWS
            self.rises, self.falls = self.rises[num_words:], self.falls[num_words:]
            min_offset = self.tables[num_words:].min(initial=len(self.places))
            self.places, self.tables = (
                self.places[min_offset:],
                self.tables[num_words:] - min_offset,
            )

    def extend(self, match_masks: np.ndarray, table_offsets: np.ndarray) -> None:
        """Append one word of rows, each initialized with a vertical delta of +1."""
        zeros = np.zeros(len(table_offsets), np.uint64)
        self.rises, self.falls = np.vstack([self.rises, ~zeros]), np.vstack(
            [self.falls, zeros]
        )
        self.tables = np.vstack([self.tables, table_offsets + len(self.places)])
        self.places = np.append(self.places, match_masks)
        self.bottom += _ROWS

    def advance(self, column_codes: np.ndarray) -> None:
        """Advance by the given columns. Each word lags one column behind the source of its carry."""
        num_words, num_pairs = self.tables.shape
        width = len(column_codes)
        reversed_codes = column_codes[::-1].copy()
        msb_shift = np.uint64(_ROWS - 1)
        carries = np.zeros((2, 2, num_words + 1, num_pairs), np.uint64)
        for step in range(width + num_words - 1):
            low = max(step - width + 1, 0)
            high = min(step + 1, num_words)
            vp = self.rises[low:high]
            vn = self.falls[low:high]
            carry_in = carries[step % 2]
            carry_out = carries[1 - step % 2]
            codes = reversed_codes[width - 1 - step + low : width - 1 - step + high]
            matches = self.places.take(self.tables[low:high] + codes, mode="clip")
            matches |= vn
            matches |= carry_in[0, low:high]
            diagonal_zero = matches & vp
            diagonal_zero += vp
            diagonal_zero ^= vp
            diagonal_zero |= matches
            # ``not_hp`` marks non-positive horizontal deltas, and ``vp`` is reused for negative ones.
            not_hp = np.bitwise_or(diagonal_zero, vp, out=matches)
            not_hp ^= vn
            vp &= diagonal_zero
            for i, deltas in enumerate((vp, not_hp)):
                np.right_shift(deltas, msb_shift, out=carry_out[i, low + 1 : high + 1])
                deltas += deltas
                deltas |= carry_in[i, low:high]
            np.bitwise_and(diagonal_zero, not_hp, out=vn)
            not_hp ^= vn
            vp |= not_hp
            vn ^= diagonal_zero
        self.column += width
        self.at_top += width
