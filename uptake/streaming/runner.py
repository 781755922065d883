"""Helpers for running streaming queries with a ``foreachBatch`` sink."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from uptake.execution import run_concurrently
from uptake.sources.stored_tables import AppendTable


def start_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``write_batch``.

    Batches can be replayed with the same ID, so ``write_batch`` must be idempotent.

    With a trigger interval such as ``every="1 minute"``, the query keeps running. Otherwise, it
    processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.trigger(**trigger).foreachBatch(write_batch)
    return writer.start(checkpointLocation=checkpoint_path)


def append_concurrently(
    outputs: Mapping[AppendTable, DataFrame], batch_id: int
) -> None:
    """Append the outputs of one micro-batch to their tables concurrently."""
    spark = next(iter(outputs.values())).sparkSession
    run_concurrently(
        spark, [partial(table.append, df, batch_id) for table, df in outputs.items()]
    )
