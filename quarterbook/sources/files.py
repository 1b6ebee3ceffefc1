"""File utilities built on the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.streaming import DataStreamReader

from quarterbook.expressions import Expression, as_column
from quarterbook.functions import empty_to_null
from quarterbook.session import make_scratch_path

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_TASK_BYTES = 128 << 20
# Cap the micro-batch size so that little work is lost if a stream stops during a backlog.
_BATCH_BYTES = 256 << 30
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a Hadoop glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path matching a Hadoop glob pattern, or ``None`` if there is no match."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = filesystem.globStatus(hadoop_path)
    return matches[0].getPath().toString() if matches else None


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of ``df``, including empty files that a scan skips."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("path")


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and working directory that Spark would use."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the :func:`to_absolute_path` path as a percent-encoded URI for use outside Spark."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def limit_listing_tasks(spark: SparkSession) -> None:
    """Limit file listing parallelism to a few tasks per core, unless it is already configured.

    By default Spark launches one task per directory or file, up to 10,000 per listing, and each
    task's result is several times larger than the file metadata it returns to the driver. Streams
    list files again for every micro-batch, so the setting must remain in effect.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, max(2 * spark.sparkContext.defaultParallelism, 16)
        )


def stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its age.

    By default Spark skips files more than a week older than the latest one it has seen, and
    late-arriving files often keep their original timestamp when moved into place.
    """
    limit_listing_tasks(spark)
    reader = spark.readStream.schema(schema)
    return reader.options(maxFileAge="36500d", maxBytesPerTrigger=_BATCH_BYTES)


def ensure_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition input that is expensive to parse if its scan would leave cores idle.

    Rows are range-partitioned by ``keys``. This applies only to inputs with fewer files than cores
    and at most ``_TASK_BYTES`` per core, so large tables are never shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or _estimate_size_bytes(df) > cores * _TASK_BYTES:
        return df
    return (
        df.repartitionByRange(cores, *keys) if 0 < len(df.inputFiles()) < cores else df
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def parse_path_quarter(path: Expression) -> Column:
    """Parse the delivery quarter from the innermost ``2021q4`` or ``quarter=2021q4`` directory."""
    return empty_to_null(regexp_extract(as_column(path), r".*[/=]([0-9]{4}q[1-4])/", 1))


def staged(df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Stage ``df`` as Parquet so that several writes can each read only the columns they need.

    Each call creates its own directory in the shared scratch location and deletes it on exit.
    """
    return staged_in_turn([df], compression=None)


@contextmanager
def staged_in_turn(
    parts: list[DataFrame], compression: str | None = "zstd"
) -> Iterator[DataFrame]:
    """Stage ``parts`` sequentially and yield their union. See :func:`staged`."""
    spark = parts[0].sparkSession
    staging_dir = make_scratch_path(spark, "staged")
    try:
        for index, part in enumerate(parts):
            part.write.parquet(
                staging_dir, "append" if index else "error", compression=compression
            )
        yield spark.read.schema(parts[0].schema).parquet(staging_dir)
    finally:
        filesystem, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
        filesystem.delete(hadoop_path, True)
