"""Starts streaming queries with checkpoints and idempotent sinks that tolerate batch replay."""

import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mastwatch.schemas import Columns
from mastwatch.session import run_concurrently
from mastwatch.sinks.table import TransactionId, Table

BatchTransform = Callable[[DataFrame], DataFrame]
BatchWriter = Callable[[DataFrame, TransactionId], None]

FAST_TRIGGER_INTERVAL = "50 milliseconds"

_LOG = logging.getLogger(__name__)
_START_LOCK = threading.Lock()
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Keep state on disk, since processing a backlog opens every window at once. Merge sessions before
# the shuffle, so that a high-volume subscriber doesn't overload one task. Use concurrent writers
# for a batch's few date partitions to avoid sorting each task's rows by date.
_DEFAULT_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# Opt-in settings that greatly reduce per-batch overhead. Use them only when checkpoints are on a
# file system with atomic renames and its own checksums.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class Runner:
    """Configures and starts streaming queries. Reusing a query name resumes from its checkpoint.

    ``checkpoints`` is the shared directory for progress and state. ``every`` is the trigger interval
    (such as ``"30 seconds"``); if set, queries run until stopped, otherwise they process the
    available data and terminate. ``after_batch`` is called with the query name and batch ID once
    the batch has been written to its tables.
    """

    checkpoints: str
    every: str | None = None
    after_batch: Callable[[str, int], None] | None = None

    def append_files(self, stream: DataFrame, name: str, path: str) -> StreamingQuery:
        """Append a stream to a Parquet directory exactly once. The output can be read as a stream."""
        writer = stream.writeStream.format("parquet").option("path", path)
        return self._start(stream.sparkSession, writer, name)

    def append_tables(
        self,
        stream: DataFrame,
        name: str,
        transforms: Mapping[Table, BatchTransform],
        *extra_writers: BatchWriter,
    ) -> StreamingQuery:
        """Compute each batch once, apply each table's transform and append the result exactly once.

        ``extra_writers`` run concurrently on the same batch and must be idempotent.
        """

        def make_table_writer(table: Table) -> BatchWriter:
            return lambda batch_df, txn_id: table.append(
                transforms[table](batch_df), txn_id
            )

        def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
            table_writers = [
                make_table_writer(table)
                for table in transforms
                if not table.version().has(txn_id)
            ]
            writers = [*table_writers, *extra_writers]
            try:
                if len(writers) > 1:
                    batch_df.persist()
                if not table_writers:
                    _drain(batch_df)
                run_concurrently(
                    batch_df.sparkSession,
                    lambda writer: writer(batch_df, txn_id),
                    writers,
                )
            finally:
                batch_df.unpersist()

        return self.for_each_batch(stream, name, write_batch)

    def for_each_batch(
        self, stream: DataFrame, name: str, write_batch: BatchWriter
    ) -> StreamingQuery:
        """Call ``write_batch`` on each batch, with a transaction ID that is stable across replays.

        The transaction ID includes the query ID stored in the checkpoint. A query with a new
        checkpoint restarts its batch IDs from 0, but is not mistaken for a replay.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch_df, TransactionId(f"{name} {query_id}", batch_id))
            if self.after_batch:
                self.after_batch(name, batch_id)

        return self._start(
            stream.sparkSession, stream.writeStream.foreachBatch(process_batch), name
        )

    def with_memory(
        self,
        stream: DataFrame,
        name: str,
        columns: Columns,
        update_state: Callable[[DataFrame, DataFrame, TransactionId], DataFrame],
    ) -> StreamingQuery:
        """Run stateful DataFrame logic backed by a state table.

        The full state is rewritten in every batch, so keep it to a few rows per tower.

        ``update_state`` takes a batch and the previous state, writes its results under the
        transaction ID and returns the new state. State is committed last, so an interrupted batch
        replays from the same state. Unlike per-key Python state, this allows partial aggregation
        before the shuffle.
        """
        state_table = Table(
            stream.sparkSession, f"{self.checkpoints}/{name}/memory", columns
        )

        def write_batch(batch_df: DataFrame, txn_id: TransactionId) -> None:
            snapshot = state_table.version()
            if snapshot.has(txn_id):
                _drain(batch_df)
            else:
                new_state = update_state(
                    batch_df, state_table.scan(snapshot.folders), txn_id
                )
                state_table.replace(snapshot.folders, new_state, txn_id)
                state_table.purge()

        return self.for_each_batch(stream, name, write_batch)

    def _start(
        self, spark: SparkSession, writer: DataStreamWriter, name: str
    ) -> StreamingQuery:
        checkpoint_dir = f"{self.checkpoints}/{name}"
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.queryName(checkpoint_dir).option(
            "checkpointLocation", checkpoint_dir
        )
        with _streaming_settings(spark):
            return writer.outputMode("append").trigger(**trigger).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if dropped_count := count_dropped_late_rows(query):
            _LOG.warning(
                "%s dropped %d rows that came after their window",
                query.name,
                dropped_count,
            )


def process_arrivals(arrivals: Iterable[object], *queries: StreamingQuery) -> None:
    """Process one arrival at a time through the running queries, in order, then stop them."""
    try:
        for _ in arrivals:
            for query in queries:
                # The first call may return on a source poll that started before the data arrived.
                query.processAllAvailable()
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()


def count_dropped_late_rows(query: StreamingQuery) -> int:
    """Count rows dropped by the watermark in recent batches. Events of one group count as one row."""
    return sum(
        operator.numRowsDroppedByWatermark
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )


def _drain(batch_df: DataFrame) -> None:
    """Consume an already written batch, since Spark commits state only when its rows are read."""
    batch_df.write.format("noop").mode("overwrite").save()


@contextmanager
def _streaming_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, so a starting query inherits them."""
    with _START_LOCK:
        settings = {
            key: spark.conf.get(key, default)
            for key, default in _DEFAULT_SETTINGS.items()
        }
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
