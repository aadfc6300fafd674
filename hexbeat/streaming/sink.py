"""Exactly-once streaming sink that writes to a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hexbeat.storage.store import Commit, Store

BatchHandler = Callable[[DataFrame, Store, Commit], None]

# Keys of the metadata values that a stream persists in its store.
LAST_BATCH_KEY = "last_stream_batch"
LATEST_DATE_KEY = "latest_date"

# Number of batches between compactions, which keep folders and superseded rows from accumulating indefinitely.
COMPACTION_BATCHES = 500


def start_store_sink(
    stream: DataFrame,
    store_dir: str,
    handler: BatchHandler,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler`` on every micro-batch, in a single commit that also records the batch ID.

    After a restart, Spark replays the unfinished batch. If it was already committed it is skipped; otherwise none
    of its writes were visible. The stream's checkpoint is kept inside the store, so the two stay in sync.
    With an ``interval`` such as ``"1 minute"`` the query keeps running; without, it stops once it has caught up.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, store_dir)
        if batch_id <= store.note(LAST_BATCH_KEY, -1):
            # Stateful operators only update their state if their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            handler(batch, store, commit)
            commit.note(LAST_BATCH_KEY, batch_id)
        if (batch_id + 1) % COMPACTION_BATCHES == 0:
            store.compact()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(apply_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", f"{store_dir}/_stream").start()


@contextmanager
def state_partitions(stream: DataFrame, at_most: int) -> Iterator[None]:
    """Cap the shuffle partitions of a stream started in the block. Each partition writes a state file per batch."""
    conf = stream.sparkSession.conf
    conf_key = "spark.sql.shuffle.partitions"
    original_value = conf.get(conf_key)
    conf.set(conf_key, min(int(original_value), at_most))
    try:
        yield
    finally:
        conf.set(conf_key, original_value)


def advance_latest_date(
    store: Store, commit: Commit, batch_date: date | None
) -> tuple[date | None, date | None]:
    """Advance the stream's latest date to ``batch_date`` if that is later. Return the previous and current values."""
    stored = store.note(LATEST_DATE_KEY)
    previous = stored and date.fromisoformat(stored)
    current = max(filter(None, (previous, batch_date)), default=None)
    commit.note(LATEST_DATE_KEY, current and current.isoformat())
    return previous, current
