"""Run streaming queries until all available input is processed."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tripstrata.filesystem import read_text, require_location
from tripstrata.session import balanced_scans, state_store_count
from tripstrata.sinks.batches import claim_table

BatchHandler = Callable[[DataFrame, int], object]


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available input not yet committed to `checkpoint`, and raise if a batch fails."""
    query = (
        writer.option("checkpointLocation", require_location(checkpoint))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    owned: str | None = None,
) -> None:
    """Call `run_available_now` with a `foreachBatch` sink. The last batch may be replayed after a restart.

    `owned` is a directory whose contents are only valid with this checkpoint. It is tagged with the
    streaming query ID, and a run with a different checkpoint raises before modifying any files.
    """
    with balanced_scans(stream_df.sparkSession):
        sink = (
            handler
            if owned is None
            else _with_ownership_check(handler, owned, checkpoint)
        )
        run_available_now(stream_df.writeStream.foreachBatch(sink), checkpoint)


def run_streaming_aggregation(
    agg_df: DataFrame,
    write_updates: Callable[[DataFrame], object],
    checkpoint: str,
    owned: str,
    state_stores: int | None,
) -> None:
    """Run a streaming aggregation in update mode, passing each batch's updated groups to `write_updates`."""
    sink = _with_ownership_check(
        lambda batch_df, _: write_updates(batch_df), owned, checkpoint
    )
    with state_store_count(agg_df.sparkSession, state_stores):
        run_available_now(
            agg_df.writeStream.outputMode("update").foreachBatch(sink), checkpoint
        )


def _with_ownership_check(
    handler: BatchHandler, owned: str, checkpoint: str
) -> BatchHandler:
    def wrapper(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            read_text(batch_df.sparkSession, f"{checkpoint}/metadata")
        )["id"]
        claim_table(batch_df.sparkSession, owned, query_id, may_adopt=batch_id > 0)
        handler(batch_df, batch_id)

    return wrapper
