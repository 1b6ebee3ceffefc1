"""Shared training utilities for the text classifiers: feature counts and bounded sampling.

*Examples* are rows with a ``text`` and a zero-based integer ``label``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    floor,
    log2,
    octet_length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from quarterbook.expressions import Expression, as_column
from quarterbook.llm.kernels import iter_strings
from quarterbook.operators.joins import lookup

# Log-scale sampling buckets per doubling of the hash value, giving about 1,000 buckets in total.
_STEPS_PER_DOUBLING = 16
_BATCH_ROWS = 1 << 16


def is_held_out(doc_id: Expression) -> Column:
    """Return whether a document is in the one-third test split. Null ids are never held out."""
    remainder = crc32(as_column(doc_id).cast("string").cast("binary")) % 3
    return remainder.eqNullSafe(1)


def feature_frequencies(
    examples: DataFrame,
    feature_fn: Callable[[str], np.ndarray],
    num_labels: int,
    num_features: int,
) -> np.ndarray:
    """Return document frequencies over all examples as a ``(num_labels, num_features)`` matrix.

    ``feature_fn`` returns a text's distinct feature indices. Counts are pre-aggregated per task.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((num_labels, num_features), np.int32)
        for batch in batches:
            for label, text in zip(
                batch["label"].to_pylist(), iter_strings(batch["text"])
            ):
                counts[label][feature_fn(text)] += 1
        cells = np.flatnonzero(counts)
        yield from pa.table({"cell": cells, "texts": counts.flat[cells]}).to_batches(
            _BATCH_ROWS
        )

    subtotals = examples.select("label", "text").mapInArrow(
        count_features, "cell long, texts int"
    )
    totals = subtotals.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    frequencies = np.zeros((num_labels, num_features), np.int64)
    frequencies.flat[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies


def bounded_sample(examples: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated texts, up to ``max_texts`` and ``max_bytes`` per label.

    Texts with the smallest hashes (returned as ``draw``) are selected, so the sample is
    deterministic. The limits are exceeded only if a label would otherwise have no texts.
    """
    hashed = examples.select("label", "text", shiftrightunsigned(xxhash64("text"), 1))
    hashed = hashed.toDF("label", "text", "draw")
    bucket = floor(log2(col("draw") + 1.0) * _STEPS_PER_DOUBLING)
    deduped = hashed.select(
        "label", "draw", octet_length("text").alias("size")
    ).distinct()
    buckets = deduped.groupBy("label", bucket).agg(count("*"), F.sum("size"))
    window = Window.partitionBy("label").orderBy("step")
    cum_texts, cum_bytes = (F.sum(name).over(window) for name in ("texts", "size"))
    fits = (cum_texts <= max_texts) & (cum_bytes <= max_bytes) | (
        row_number().over(window) == 1
    )
    selected = (
        buckets.toDF("label", "step", "texts", "size")
        .withColumn("fits", fits)
        .where("fits")
    )
    cutoffs = lookup(selected.groupBy("label").agg(F.max("step").alias("last_step")))
    sample = hashed.join(cutoffs, "label").where(bucket <= col("last_step"))
    return sample.drop("last_step").dropDuplicates(["label", "draw"])
