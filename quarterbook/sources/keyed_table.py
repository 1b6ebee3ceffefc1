"""Upserts into a keyed Parquet table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from quarterbook.operators.joins import semi_join
from quarterbook.operators.rows import deduplicate
from quarterbook.sources.table import Table
from quarterbook.sources.warehouse import Warehouse


class KeyedTable:
    """A merge-on-read table with one current row per key. Key columns must not be null.

    An upsert writes only the changed rows as a numbered commit, so its cost does not grow with
    the table. A commit becomes visible once complete; an interrupted write is ignored and is
    overwritten on retry. Reads take each key from its latest commit. To keep reads cheap, the
    table is compacted into a snapshot every ``compact_every`` commits.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        key: Sequence[str],
        compact_every: int = 16,
    ):
        self._warehouse = warehouse
        self._key = list(key)
        self._compact_every = compact_every
        versioned = replace(
            table.with_columns(commit_no="bigint"), partition_by=("commit_no",)
        )
        self._changes = replace(versioned, folder=f"{table.location}/changes")
        self._snapshots = replace(versioned, folder=f"{table.location}/snapshots")

    def last_commit(self) -> int:
        """Return the latest completed commit number, or -1 if there is none."""
        snapshot, deltas = self._current_parts()
        return max([*snapshot, *deltas], default=-1)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally filtered to those in ``keys``."""
        snapshot, deltas = self._current_parts()
        read = self._warehouse.read
        df = read(self._snapshots, snapshot).unionByName(read(self._changes, deltas))
        if keys is not None and (snapshot or deltas):
            df = semi_join(df, keys, self._key)
        if len(snapshot) + len(deltas) > 1:
            df = deduplicate(df, self._key, "commit_no desc")
        return df.drop("commit_no")

    def upsert(self, df: DataFrame, commit_no: int | None = None) -> None:
        """Insert or replace the rows of ``df``, which must be unique by key.

        Streams pass their batch ID as ``commit_no`` so that replayed batches are skipped.
        """
        last_commit_no = self.last_commit()
        commit_no = last_commit_no + 1 if commit_no is None else commit_no
        if commit_no <= last_commit_no:
            return
        self._warehouse.replace(self._changes.part(commit_no), df)
        if len(self._current_parts()[1]) >= self._compact_every:
            self._warehouse.replace(self._snapshots.part(commit_no), self.read())

    def _current_parts(self) -> tuple[list[int], list[int]]:
        """Return the commit numbers of the latest snapshot, if any, and of the deltas after it."""
        snapshot = self._warehouse.finished_parts(self._snapshots)[-1:]
        commits = self._warehouse.finished_parts(self._changes)
        return snapshot, [
            commit for commit in commits if commit > max(snapshot, default=-1)
        ]
