"""Shared startup logic for all streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelcast.sources.workspace import cached, scratch_scope

BatchWriter = Callable[[DataFrame, int], None]

# Streams accept arbitrarily late data, so their deduplication state must be able to spill to disk.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    write_batch: BatchWriter,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that passes each non-empty micro-batch to ``write_batch``.

    With a trigger ``interval`` such as '1 minute', the query runs until stopped; without one, it
    processes the available data and terminates. The checkpoint is stored in ``output`` next to the
    tables, so a restart resumes from it. The last batch may be replayed, so writers must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Counting also commits the state of every partition, even if the writer skips the batch.
        with cached(batch_df), scratch_scope(batch_df.sparkSession):
            if batch_df.count():
                write_batch(batch_df, batch_id)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{output}/_progress"
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )

    # A query copies the session config when it starts, so the defaults can be unset right afterwards.
    conf = stream.sparkSession.conf
    unset_keys = [key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None]
    try:
        for key in unset_keys:
            conf.set(key, _STATE_STORE_DEFAULTS[key])
        return writer.foreachBatch(process_batch).start()
    finally:
        for key in unset_keys:
            conf.unset(key)
