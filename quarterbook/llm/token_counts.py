"""Token counting by batch encoding in an Arrow UDF that returns only the counts.

Texts are split at *safe boundaries*, which no token can span, so the token counts of the pieces sum
to that of the whole text. Pieces are encoded in batches of roughly equal byte size, so a long text
needs no more tokenizer memory than a short one. Each task caches counts to avoid re-encoding
repeated pieces.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from itertools import product
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit

from quarterbook.expressions import named
from quarterbook.llm.kernels import batch_by_bytes

TokenLengthsFn = Callable[[list[str]], list[int]]

_MAX_FILE_BYTES = 64 << 20
_SPLIT_BYTES = 4 << 20
# Limits for the per-task token count cache: number of entries, and bytes per cached piece.
_KNOWN_PIECES, _KNOWN_PIECE_BYTES = 1 << 20, 64


class Boundary(NamedTuple):
    """A rule that splits text before any of ``separators`` that follows a visible character."""

    separators: bytes
    # 1 for tokenizers that add a prefix space to their input, otherwise 0.
    dropped_bytes: int


# Ordered from the finest split to no split at all, which is safe for every tokenizer.
_BOUNDARIES = [
    Boundary(b" \n", 0),
    Boundary(b" ", 0),
    Boundary(b" ", 1),
    Boundary(b"", 0),
]
# Combinations of these words and separators test whether a tokenizer merges across a boundary.
_PROBE_WORDS = ["of", "the", "It's", "12", "end.", "(", "é", "漢字"]
_PROBE_SEPARATORS = [" ", "  ", "\n", "\n\n", " \n ", "\t "]


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_col: str = "text",
    batch_bytes: int = 1 << 16,
) -> DataFrame:
    """Add ``n_tokens``, each text's token count under the tokenizer at ``tokenizer_path``.

    A ``.json`` file is loaded with ``tokenizers`` and a ``.model`` file with ``sentencepiece``. The
    file is only needed on the driver. No special tokens are added, and padding and truncation are
    disabled. Special token strings in the text get the tokenizer library's default handling.

    A null or empty text has 0 tokens. A span of text without a safe boundary is encoded as one
    piece. Rows are counted independently, so null ids, duplicates and empty tables pass through.
    """
    path = Path(tokenizer_path)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"Expected a .json or .model tokenizer file, not {path.name}")
    if path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path.name} is larger than {_MAX_FILE_BYTES} bytes")
    suffix = path.suffix
    model_bc = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    boundary = find_safe_boundary(load_tokenizer(suffix, model_bc.value))

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(
            load_tokenizer(suffix, model_bc.value), boundary, batch_bytes
        )
        for texts in batches:
            chunks = batch_by_bytes(pc.binary_length(texts).to_numpy(), _SPLIT_BYTES)
            yield pa.array(
                np.concatenate([counter.count(texts[chunk]) for chunk in chunks])
            )

    text = coalesce(named(text_col), lit(""))
    return docs.withColumn("n_tokens", arrow_udf(count_tokens, "long")(text))


def load_tokenizer(suffix: str, model_bytes: bytes) -> TokenLengthsFn:
    """Load a tokenizer from a file's suffix and bytes, and return a token counting function."""
    if suffix == ".model":
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model_bytes)
        return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
    from tokenizers import Tokenizer

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(model_bytes)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    encode = tokenizer.encode_batch_fast
    return lambda texts: list(map(len, encode(texts, add_special_tokens=False)))


def find_safe_boundary(count_fn: TokenLengthsFn) -> Boundary:
    """Return the finest split rule that preserves the token count of every probe text."""
    probes = product(_PROBE_WORDS, _PROBE_SEPARATORS, _PROBE_WORDS)
    texts = [left + separator + right + separator for left, separator, right in probes]
    expected = count_fn(texts)
    return next(
        boundary
        for boundary in _BOUNDARIES
        if PieceCounter(count_fn, boundary, _SPLIT_BYTES)
        .count(pa.array(texts))
        .tolist()
        == expected
    )


class PieceCounter:
    """Counts tokens by splitting texts into pieces and caching the per-piece counts."""

    def __init__(self, count_fn: TokenLengthsFn, boundary: Boundary, batch_bytes: int):
        self.lengths = count_fn
        self.boundary = boundary
        self.batch_bytes = batch_bytes
        self.known: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. ``texts`` must not contain nulls."""
        pieces, offsets = _split_texts(
            texts.cast(pa.large_binary()), self.boundary.separators
        )
        encoded = pieces.dictionary_encode()
        prefix_len = self.boundary.dropped_bytes
        unique = [
            piece[prefix_len:]
            for piece in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        counts = self._measure(unique)[encoded.indices.to_numpy()]
        if prefix_len:
            first_piece_indices = offsets[offsets < len(pieces)]
            counts[first_piece_indices] = self._measure(
                pieces.take(first_piece_indices).to_pylist()
            )
        return np.diff(np.append(0, np.cumsum(counts))[offsets])

    def _measure(self, pieces: Sequence[bytes]) -> np.ndarray:
        if len(self.known) > _KNOWN_PIECES:
            self.known.clear()
        counts = np.array([self.known.get(piece, -1) for piece in pieces], np.int64)
        miss_indices = np.flatnonzero(counts < 0)
        misses = [pieces[index] for index in miss_indices.tolist()]
        for batch in batch_by_bytes(
            np.fromiter(map(len, misses), np.int64), self.batch_bytes
        ):
            batch_counts = self.lengths(
                [piece.decode(errors="replace") for piece in misses[batch]]
            )
            counts[miss_indices[batch]] = batch_counts
            new_entries = zip(misses[batch], batch_counts)
            self.known.update(
                entry for entry in new_entries if len(entry[0]) <= _KNOWN_PIECE_BYTES
            )
        return counts


def _split_texts(
    texts: pa.LargeBinaryArray, separators: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split texts without copying, returning the pieces and each text's offset into them."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.zeros(len(data) + 1, bool)
    for separator in separators:
        is_boundary[:-1] |= data == separator
    # The preceding character must be visible. In UTF-8, non-ASCII whitespace and the SentencePiece
    # space marker have a lead byte of C2 or E1 to E3.
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(piece_offsets) - 1, buffers)
    return pieces, np.searchsorted(piece_offsets, offsets)
