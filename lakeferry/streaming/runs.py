"""Helpers for running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lakeferry.streaming.ledger import make_load_id


def for_each_load(
    writer: DataStreamWriter,
    handler: Callable[[DataFrame, str], None],
    checkpoint_location: str,
) -> DataStreamWriter:
    """Pass each micro-batch to `handler` with a load id that stays the same if a restart replays the batch."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, make_load_id(query_id, batch_id))

    return writer.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_location
    )


def catch_up(writer: DataStreamWriter) -> str:
    """Process all new data since the checkpoint, then stop. Return the query id, used as the source in its load ids."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query.id
