"""Test documents and helpers. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": "ka lo mi tu ran se vi no pal ku".split(),
    "bb": "sch ber ung öt ei zwe ächt gri heim dor".split(),
    "cc": "жи ло ста пре ко вет ны да чу ря".split(),
}
# Names that collide with the operators' intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = """row_key finding record row key size fingerprint leader line place group label draw
    tokens seed window segment position start stream block length digest a.b `q`""".split()


def words(seed: Hashable, count: int, lang: str = "aa") -> list[str]:
    """Generate ``count`` synthetic words in one of the languages in ``SYLLABLES``."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5))) for _ in range(count)
    ]


def generate_text(seed: Hashable, count: int, lang: str = "aa") -> str:
    """Return the output of :func:`words` as a single space-separated line."""
    return " ".join(words(seed, count, lang))


LONG_TEXT = generate_text("long", 45_000)
# Covers nulls, empty and long texts, a duplicate row, a duplicate ID and a duplicate text.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "12 34 ?!"),
    (-5, LONG_TEXT),
    (-6, "İ ẞ 𝄞 漢字 x\x00y"),
    (-7, generate_text("twice", 30)),
    (-7, generate_text("twice", 30)),
    (-7, generate_text("same id", 30)),
    (None, generate_text("twice", 30)),
    (None, generate_text("no id", 30)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from tuples, padding missing trailing columns with nulls."""
    return create_df(
        spark, DOCUMENT_SCHEMA, [row + (None,) * (5 - len(row)) for row in rows]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as a literal value."""
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(df: DataFrame) -> list[dict]:
    """Assert that the conflicting columns are unchanged and return the rows without them."""
    rows = df.toArrow().to_pylist()
    assert all(row.pop(name) == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def components_from_predicate(nodes: Sequence, has_edge: Callable[..., bool]) -> dict:
    """Map each node to its connected component, evaluating ``has_edge`` on all pairs."""
    return components_from_edges(
        nodes, (pair for pair in combinations(nodes, 2) if has_edge(*pair))
    )


def components_from_edges(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to its connected component in the graph defined by ``edges``."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def hamming_distance(left: int, right: int) -> int:
    """Count the bits that differ between two 64-bit integers."""
    return ((left ^ right) % 2**64).bit_count()
