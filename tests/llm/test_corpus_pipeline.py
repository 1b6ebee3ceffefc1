"""End-to-end tests that run each corpus pipeline stage on the previous stage's output."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import generate_text
from tests.support import create_df

BENCHMARK_ITEM = generate_text("benchmark item", 25)


def write_inputs(docs, input_dir) -> str:
    docs.write.parquet(f"{input_dir}/documents.parquet")
    benchmark = create_df(
        docs.sparkSession, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
    )
    benchmark.write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, tmp_path):
    languages = ["aa", "bb"] * 20
    clean_rows = [
        (n, generate_text(n, 900, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(languages)
    ]
    bad_rows = [
        (100, "αβγ δεζ ηθι " * 40, None, "s0"),
        (101, clean_rows[0][1], "aa", "s0"),
        (102, clean_rows[2][1].upper() + " ka", "aa", "s1"),
        (103, f"{generate_text('host', 200)} {BENCHMARK_ITEM}", "aa", "s2"),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, clean_rows + bad_rows + corpus.EDGE_CASE_ROWS)
    )
    base_dir = write_inputs(docs, tmp_path)
    input_dtypes = docs.dtypes
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, base_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
        outputs[name] = corpus.collect_and_check_passthrough(docs)

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(
            n
            for row in outputs[stage_name]
            if (n := row["doc_id"]) is not None and n >= 0
        )

    def count_words(stage_name: str) -> int:
        return sum(len(row["text"].encode().split()) for row in outputs[stage_name])

    assert get_doc_ids("language_id") == [*range(40), 101, 102, 103]
    assert get_doc_ids("simhash_near_dedup") == [*range(40), 103]
    assert get_doc_ids("decontamination") == list(range(40))
    assert abs(count_words("mixing") - 1.5 * count_words("decontamination")) <= 2
    assert set(Counter(get_doc_ids("mixing")).values()) == {1, 2}
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["mixing"])
    assert get_doc_ids("sharding") == get_doc_ids("mixing")
    assert len({(row["shard"], row["slot"]) for row in outputs["sharding"]}) == len(
        outputs["mixing"]
    )


def test_handles_empty_corpus(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_inputs(corpus.documents(spark, []), tmp_path)
    )
    assert result.collect() == [] and result.columns[-2:] == ["shard", "slot"]
