"""Tests that token counts match what the tokenizer libraries return for the unsplit text."""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarterbook.llm import queries
from quarterbook.llm.kernels import batch_by_bytes
from quarterbook.llm.token_counts import (
    PieceCounter,
    load_tokenizer,
    find_safe_boundary,
    with_token_counts,
)
from tests import samples
from tests.llm import corpus
from tests.support import assert_rows_equal

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
FRAGMENTS = [*" \n\t\r  　\u0085▁́.'sΣ1漢𝄞\x00", "  ", "word", "<|endoftext|>", "<s>"]


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def whole_length(name: str):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=str(get_tokenizer_path(name)))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@cache
def counter(name: str) -> PieceCounter:
    count_tokens = load_tokenizer(
        get_tokenizer_path(name).suffix, get_tokenizer_path(name).read_bytes()
    )
    return PieceCounter(count_tokens, find_safe_boundary(count_tokens), batch_bytes=16)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_piece_counts_sum_to_full_text_count(name, texts):
    assert counter(name).boundary.separators
    counts = counter(name).count(pa.array(["skipped", *texts])[1:])
    assert counts.tolist() == list(map(whole_length(name), texts))


def test_no_safe_boundary_when_tokens_span_words():
    assert not find_safe_boundary(
        lambda texts: [len(text) // 7 for text in texts]
    ).separators


def test_batches_are_balanced_by_bytes():
    sizes = np.array([900, *[10] * 300, 50, 50])
    batches = [sizes[batch] for batch in batch_by_bytes(sizes, 1500)]
    assert np.array_equal(np.concatenate(batches), sizes)
    assert [batch.sum() for batch in batches] == [1340, 1330, 1330]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_rows(spark, name):
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    ).coalesce(2)
    rows = corpus.collect_and_check_passthrough(
        with_token_counts(docs_df, str(get_tokenizer_path(name)))
    )
    assert_rows_equal(
        [(row["doc_id"], row["n_tokens"]) for row in rows],
        [(doc_id, whole_length(name)(text)) for doc_id, text in corpus.EDGE_CASE_ROWS],
    )


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    empty_df = corpus.documents(spark, [])
    assert (
        with_token_counts(
            empty_df, str(get_tokenizer_path(TOKENIZER_FILES[0]))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="tokenizer file"):
        with_token_counts(empty_df, "vocabulary.txt")


def test_token_counts_query_matches_reference(spark, data_dir):
    count_tokens = whole_length(queries.TOKENIZER_FILE)
    counts = [
        (row, count_tokens(row["text"]))
        for row in samples.read_rows(data_dir, "documents")
    ]
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 2048) for row, n in counts
    ]
    assert_rows_equal(queries.token_counts(spark, data_dir), expected)
