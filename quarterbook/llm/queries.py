"""Predefined corpus queries, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Each query applies one operator to a full table and returns row-level results.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad

from quarterbook.llm.decontamination import with_overlaps
from quarterbook.llm.html_extraction import with_main_text
from quarterbook.llm.language_id import fit_language_model, with_language
from quarterbook.llm.line_dedup import drop_repeated_lines
from quarterbook.llm.mixing import Source, mix_sources
from quarterbook.llm.neighbours import nearest_neighbours
from quarterbook.llm.quality_classifier import fit_quality_model, with_quality
from quarterbook.llm.sharding import stored_size, with_shards, write_shards
from quarterbook.llm.simhash_dedup import near_duplicate_groups
from quarterbook.llm.token_counts import with_token_counts
from quarterbook.llm.training import is_held_out
from quarterbook.operators.joins import Lookup
from quarterbook.session import make_scratch_path
from quarterbook.sources.files import ensure_parallelism
from quarterbook.sources.inputs import read_with_inferred_schema

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIX_SHARE, MIX_EPOCHS = 1.5, 2
SHARDS = 24
NEIGHBOURS = 20


def repeating_weights(sources: list[Source]) -> dict[Source, int]:
    """Assign weights to the sources in order, cycling through 5, 2 and 1."""
    return dict(zip(sources, cycle([5, 2, 1])))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_token_counts(_read_documents(spark, data_dir), path).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduped = drop_repeated_lines(_read_documents(spark, data_dir))
    return deduped.selectExpr(
        "doc_id", "text", "bigint(size(removed_lines)) AS n_removed"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split's labels."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_with_inferred_schema(spark, data_dir, "labels").where(
        ~is_held_out("doc_id")
    )
    label_lookup = Lookup.of(labels.select("doc_id", "quality").distinct())
    scored = with_quality(
        docs, fit_quality_model(label_lookup.inner_join(docs, ["doc_id"]))
    )
    return scored.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(
        ensure_parallelism(
            read_with_inferred_schema(spark, data_dir, "pages"), "page_id"
        )
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", is_held_out("doc_id")
    )
    scored = with_language(docs, fit_language_model(docs.where("NOT held_out")))
    return scored.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a weighted mix 1.5 times the corpus size."""
    docs = _read_documents(spark, data_dir)
    mix = mix_sources(
        docs, repeating_weights, total_share=MIX_SHARE, max_epochs=MIX_EPOCHS
    )
    return mix.usage()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, and count the overlaps and their tokens."""
    benchmark = read_with_inferred_schema(spark, data_dir, "benchmark")
    return with_overlaps(_read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "size(overlaps) > 0 AS contaminated",
        "size(overlaps) AS n_overlaps",
        "aggregate(overlaps, 0L, (total, one) -> total + one.end - one.start) AS overlap_tokens",
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row-balanced shards clustered by source, language and size, and return their rows."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    docs_with_size = docs.withColumn("size", stored_size(col("text")))
    sharded = with_shards(
        docs_with_size, ["source", "lang", "size"], SHARDS, balance="rows"
    )
    return write_shards(sharded, make_scratch_path(spark, "shards")).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_with_inferred_schema(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, NEIGHBOURS)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_with_inferred_schema(spark, data_dir, "documents"), "doc_id"
    )
