"""Helper for running ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def run_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch, checkpointing to ``checkpoint_path``.

    By default, process all available data and block until done. With a trigger interval such as
    ``every="5 minutes"``, return immediately and leave the query running.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )
    if not every:
        query.awaitTermination()
    return query
