"""Write a stream to the warehouse with exactly-once semantics."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame

from tallyhouse.plans.maintenance import compact_tables
from tallyhouse.session import settings
from tallyhouse.sources.scratch import short_lived_scratch
from tallyhouse.sources.warehouse import Transaction, Warehouse

# There is no watermark, so state is unbounded and belongs on disk rather than on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming query copies the session config on startup, so queries must start one at a time.
_stream_start_lock = Lock()


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    apply_batch: Callable[[Transaction, DataFrame], object],
) -> None:
    """Process all data that has arrived since the stream ``name`` last ran, then stop.

    Spark may replay the last batch when recovering from a checkpoint. The batch ID is committed
    atomically with its writes, so replays of committed batches are skipped. Tables that have
    accumulated many writes are compacted between batches.
    """
    job = f"stream {name}"
    checkpoint = warehouse.root / f"_streams/{name}"
    if warehouse.snapshot().progress(job) is not None and not checkpoint.exists():
        # Batch IDs would restart from 0, so new batches would be skipped as replays.
        raise FileNotFoundError(
            f"the {job} has run before, but {checkpoint} is missing"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(warehouse.spark), warehouse.transaction() as tx:
            if batch_id > tx.progress(job, default=-1):
                apply_batch(tx, batch_df)
                tx.record(job, batch_id)
            else:
                # Stateful operators commit their state only when their output is consumed.
                batch_df.write.format("noop").mode("append").save()
        compact_tables(warehouse, tx.changed_tables())

    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint.uri)
        .trigger(availableNow=True)
        .foreachBatch(commit_batch)
    )
    with _stream_start_lock, settings(stream_df.sparkSession, _ROCKSDB_STATE_CONF):
        query = writer.start()
    query.awaitTermination()
