"""Helpers for starting streaming queries that can be stopped and resumed at any point.

No job sets a watermark, because archive records arrive months late and must not be dropped.
State in stateful jobs therefore never expires and is stored off-heap in RocksDB. Every
``start_*`` function processes the available files and then stops, unless it is given a trigger
``interval`` such as ``'5 minutes'`` at which to poll for new files.
"""

from collections.abc import Callable, Iterator
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from releasewake.sources.keyed_table import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would require a read before every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
_SETTINGS_LOCK = Lock()


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Deduplicate a stream, regardless of how far apart the duplicates arrive.

    Unlike in batch jobs, Spark does no map-side deduplication before the shuffle. Doing it here
    prevents a heavily duplicated row from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query, defaulting unset state store settings for this query only."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def start_upsert_stream(
    table: KeyedTable,
    updates: DataFrame,
    interval: str | None = None,
    apply_batch: Callable[[DataFrame, int], object] | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of ``updates`` into a table, or pass it to ``apply_batch`` if given.

    The batch id is the table version, so replaying a batch after a restart is idempotent. The
    checkpoint is stored in the table's directory because neither is valid without the other.
    """
    writer = updates.writeStream.outputMode("update").foreachBatch(
        apply_batch or table.upsert
    )
    return start(updates.sparkSession, writer, f"{table.path}/_checkpoint", interval)
