"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All but the last preserve the columns of ``docs``. Every
stage accepts nulls, empty and long texts, duplicate rows, extra columns and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from quarterbook.llm.decontamination import drop_contaminated
from quarterbook.llm.language_id import fit_language_model, with_language
from quarterbook.llm.mixing import mix_sources
from quarterbook.llm.queries import MIX_EPOCHS, MIX_SHARE, SHARDS, repeating_weights
from quarterbook.llm.sharding import with_shards
from quarterbook.llm.simhash_dedup import drop_near_duplicates
from quarterbook.llm.training import is_held_out
from quarterbook.session import make_scratch_path
from quarterbook.sources.inputs import read_with_inferred_schema


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages.

    Documents without a ``lang`` label are still scored. If none is labelled, all are rejected.
    """
    model = fit_language_model(docs.where(~is_held_out("doc_id")))
    scored = with_language(docs.select("text", struct("*").alias("document")), model)
    return scored.where("NOT rejected").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per near-duplicate cluster, keeping the smallest document id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap an item in the ``benchmark`` table. Empty documents are kept."""
    return drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count.

    A document appears once per epoch that samples it; documents with no words are dropped. If
    only some of its blocks are sampled, ``text`` and ``n_chars`` cover just those blocks.
    """
    mix = mix_sources(
        docs, repeating_weights, total_share=MIX_SHARE, max_epochs=MIX_EPOCHS
    )
    return mix.documents().withColumn("n_chars", length("text").cast("long"))


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign ``shard`` and ``slot`` in space-filling curve order, balancing shards by bytes."""
    return with_shards(docs, ["source", "lang", "n_chars"], SHARDS, balance="bytes")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
