"""Shared streaming utilities: file sources, exactly-once sinks and a handle for running jobs.

A job stores its tables and checkpoints in one output directory and resumes when restarted with the
same directory. Spark replays the in-flight micro-batch. Table versions are derived from batch IDs,
so an already committed batch is detected and not applied twice.

No job uses a watermark, because late rows must never be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.session import unless_configured
from tillroll.sources.filesystem import StoragePath
from tillroll.sources.tables import small_table
from tillroll.sources.versioned import VersionedTable

# Split a large backlog into micro-batches so that an interruption loses at most one batch of work.
FILES_PER_BATCH = 10_000

# Keep unbounded state on disk in RocksDB, with changelog checkpointing.
_STATE_STORE = "spark.sql.streaming.stateStore"
_LARGE_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}

# Commits one batch to a table as the given version.
BatchWriter = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class StreamJob:
    """Handle for a job's running queries. `result` reads the current snapshot of its main table."""

    queries: list[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for all queries to finish and return the result. If one fails, stop all and raise."""
        try:
            running = list(self.queries)
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that arrive at `path`, with the declared schema of `table`."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    source = StoragePath(spark, path)
    if source.is_file():
        # The file source accepts a directory or a glob pattern, but not a single file path.
        parent_dir, separator, file_name = source.as_pattern().rpartition("/")
        path = parent_dir + separator + "{" + file_name + "}"
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def upsert_aggregate(
    agg_df: DataFrame, keys: list[str], output: str, trigger_interval: str | None = None
) -> StreamJob:
    """Upsert the updated rows of a streaming aggregation into `<output>/table`."""
    table = VersionedTable(agg_df.sparkSession, f"{output}/table", keys)
    query = commit_batches(agg_df, table, table.upsert, output, trigger_interval)
    return StreamJob([query], lambda: read_or_empty(table, agg_df.schema.toDDL()))


def commit_batches(
    agg_df: DataFrame,
    table: VersionedTable,
    write_batch: BatchWriter,
    output: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch to `table` exactly once using `write_batch`.

    Each batch is committed as version `batch_id + 1`. Version 0 is reserved for the initial state.
    """
    if (
        table.version()
        and not StoragePath(table.spark, f"{output}/checkpoint").exists()
    ):
        raise RuntimeError(
            f"{output} has results but no checkpoint; start in a new folder"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        committed = table.version() or 0
        if committed == version - 1:
            write_batch(batch_df, version)
        elif committed == version:
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            raise RuntimeError(
                f"batch {batch_id} does not follow version {committed} of {output}"
            )

    writer = agg_df.writeStream.outputMode("update").foreachBatch(commit_batch)
    with unless_configured(agg_df.sparkSession, _LARGE_STATE_SETTINGS):
        return _start(writer, output, trigger_interval)


def append_rows(
    df: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamJob:
    """Append a stateless stream to the Parquet directory `<output>/table`.

    Spark's file sink records each batch's files in a metadata log, and readers see only those files.
    """
    spark, path = df.sparkSession, f"{output}/table"
    query = _start(
        df.writeStream.format("parquet").option("path", path), output, trigger_interval
    )
    return StreamJob([query], lambda: spark.read.schema(df.schema).parquet(path))


def read_or_empty(table: VersionedTable, ddl: str) -> DataFrame:
    """Read the table, or return an empty DataFrame if no batch has been committed yet."""
    return table.read() if table.exists() else small_table(table.spark, [], ddl)


def _start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start the query with a processing-time trigger, or `availableNow` if `interval` is unset."""
    configured_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return configured_writer.option(
        "checkpointLocation", f"{output}/checkpoint"
    ).start()
