"""Tests that line deduplication limits shuffling of unmatched lines and cleans up search shuffles."""

from __future__ import annotations

import random
from pathlib import Path
from string import ascii_lowercase

from quarterbook.llm.line_candidates import find_initial_pairs
from quarterbook.llm.line_dedup import drop_repeated_lines
from tests.llm import corpus
from tests.support import assert_rows_equal, create_df, count_shuffled_rows


def generate_random_lines(count: int) -> list[str]:
    rng = random.Random(11)
    return ["".join(rng.choices(ascii_lowercase, k=200)) for _ in range(count)]


def test_singleton_anchors_are_excluded_from_join(spark):
    lines = generate_random_lines(500)
    rows = list(enumerate([*lines, f"{lines[0]} more"]))
    pairs = find_initial_pairs(
        create_df(spark, "digest bigint, text string", rows), 0.8
    )
    assert count_shuffled_rows(pairs) < len(rows)
    assert_rows_equal(pairs, [(0, 500)])


def test_remaining_shuffle_files_are_smaller_than_input_text(spark):
    def list_shuffle_files() -> set[Path]:
        manager = spark._jsc.sc().env().blockManager().diskBlockManager()
        local_dirs = (Path(local_dir.getPath()) for local_dir in manager.localDirs())
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    lines = generate_random_lines(2000)
    existing_files = list_shuffle_files()
    deduped = drop_repeated_lines(corpus.documents(spark, enumerate(lines)))
    assert deduped.where("size(removed_lines) = 0").count() == len(lines)
    assert sum(
        file.stat().st_size for file in list_shuffle_files() - existing_files
    ) < sum(map(len, lines))
