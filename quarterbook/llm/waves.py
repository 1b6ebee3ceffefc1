"""Limit the disk usage of a large shuffle by processing its keys in batches, called *waves*."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from quarterbook.session import get_min_shuffle_batch_bytes


@dataclass(frozen=True)
class WavePartitioner:
    """Hash-partitions rows into waves of about ``wave_bytes``. The split never affects results."""

    text_bytes: int
    wave_bytes: int

    @classmethod
    def of(cls, lines: DataFrame) -> WavePartitioner:
        """Size waves at half the total ``size`` of ``lines``, so disk use scales with the input."""
        total = lines.agg(F.sum("size")).first()[0] or 0
        return cls(
            total, max(total // 2 + 1, get_min_shuffle_batch_bytes(lines.sparkSession))
        )

    def count(self, size_bytes: int) -> int:
        """Return the number of waves needed for ``size_bytes`` of data."""
        return max(-(-size_bytes // self.wave_bytes), 1)

    def split(self, df: DataFrame, key_col: str, size_bytes: int) -> list[DataFrame]:
        """Split ``df`` into waves, keeping rows with the same ``key_col`` value in one wave."""
        n_waves = self.count(size_bytes)
        return [
            df.where(_wave_id(col(key_col), n_waves) == wave) for wave in range(n_waves)
        ]

    def split_array(self, df: DataFrame, keys: str, size_bytes: int) -> list[DataFrame]:
        """Return ``df`` once per wave, with the array column ``keys`` filtered to that wave."""
        n_waves = self.count(size_bytes)

        def filter_to_wave(wave: int) -> DataFrame:
            return df.withColumn(
                keys, F.filter(keys, lambda key: _wave_id(key, n_waves) == wave)
            )

        return list(map(filter_to_wave, range(n_waves)))


def _wave_id(key: Column, n_waves: int) -> Column:
    return pmod(xxhash64(key), lit(n_waves))
