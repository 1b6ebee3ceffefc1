"""Start streaming queries with checkpoints stored in the warehouse."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quarterbook.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume the stream ``name``, using ``availableNow`` if no interval is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{warehouse.root}/checkpoints/{name}"
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_path).start()
    )
