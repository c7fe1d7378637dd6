"""Shared helpers for the streaming jobs: the order line source and query startup."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.filesystem import join_path
from starmart.schema import BRONZE_TYPES, to_ddl
from starmart.session import temporary_settings, filter_unset_settings
from starmart.sources.landing import file_stream_reader
from starmart.sources.table import numbered_label

# Keep state off the JVM heap and checkpoint only each micro-batch's changes.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def stream_lines(
    spark: SparkSession, bronze_path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream order lines from an append-only Parquet directory, such as the streaming ingest's bronze table."""
    return file_stream_reader(spark, to_ddl(BRONZE_TYPES), max_files_per_batch).parquet(
        str(bronze_path)
    )


def configure_state_store(
    spark: SparkSession, partitions: int | None = None, on_disk: bool = True
) -> AbstractContextManager:
    """Return a context manager in which new queries use ``partitions`` state partitions (default: one per core).

    Every partition writes files in every micro-batch, so the session's shuffle partition count for batch jobs is
    usually too high. A query's partition count is fixed when it first starts.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(
            partitions or spark.sparkContext.defaultParallelism
        )
    }
    return temporary_settings(
        spark,
        settings
        | (filter_unset_settings(spark, ROCKSDB_STATE_SETTINGS) if on_disk else {}),
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


@dataclass(frozen=True)
class Checkpoint:
    """A job's checkpoint location and trigger. The path must be on storage shared by all executors.

    With an ``interval`` such as ``"1 minute"``, the job keeps running. Otherwise it processes the available data and
    stops.
    """

    path: str
    interval: str | None = None

    def child(self, name: str) -> "Checkpoint":
        return replace(self, path=join_path(self.path, name))

    def to_parquet(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Start appending to a directory with Spark's file sink, whose readers see each micro-batch exactly once."""
        return self._writer(stream).format("parquet").start(str(path))

    def for_each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and a label for idempotent writes.

        A label repeats only when its batch is replayed. It includes the query ID that Spark stores in the checkpoint,
        because batch IDs restart with each new checkpoint.
        """

        def write_with_label(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "the id of the streaming query is unknown; PYSPARK_PIN_THREAD must not be false"
                )
            write_batch(batch_df, numbered_label(query_id, batch_id))

        return (
            self._writer(stream)
            .outputMode(output_mode)
            .foreachBatch(write_with_label)
            .start()
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", str(self.path)).trigger(
            **trigger
        )
