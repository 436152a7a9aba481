"""Write a stream to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from lintel.sources.warehouse import Warehouse


def process_available_batches(
    stream: DataFrame,
    name: str,
    warehouse: Warehouse,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``write_batch`` with each available micro-batch and its batch name, blocking until all are processed.

    The checkpoint is stored in the warehouse under ``name``. On restart, Spark replays the unfinished batch with
    the same rows and batch name. Tables commit each named batch only once, so the replay is idempotent.
    """
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"{name}-{batch_id}")
    )
    writer = writer.option(
        "checkpointLocation", warehouse.path(f"progress/{name}")
    ).trigger(availableNow=True)
    writer.start().awaitTermination()
