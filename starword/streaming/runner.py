"""Streaming file sources, and helpers for starting and awaiting streaming queries."""

import posixpath
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from starword.runtime.filesystem import exists, is_file, join_path
from starword.runtime.session import STATE_STORE_DEFAULTS, with_defaults
from starword.sources.stored_tables import AppendTable, KeyedTable

BatchHandler = Callable[[str, DataFrame], None]

# A backlog is processed in micro-batches of this many files, each committed separately.
FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamingResult:
    """Running streaming queries and a function that reads the result they maintain."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Wait for the queries to terminate and return the result. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the queries. Restarting them on the same output resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files at a path."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_to_stream_path(spark, path))
    )


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream each ``line`` from existing and newly arriving text files at a path."""
    return (
        _create_stream_reader(spark, files_per_batch)
        .text(_to_stream_path(spark, path))
        .toDF("line")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream, emitting each row in the micro-batch where it first appears.

    Stateful deduplication shuffles all copies of a row to one task, so duplicates within each
    Arrow batch are dropped before the shuffle to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    # The state store compares keys as bytes, so add zero to normalize -0.0 to 0.0.
    normalized_doubles = {
        name: col(name) + 0.0 for name, dtype in stream.dtypes if dtype == "double"
    }
    return (
        stream.withColumns(normalized_doubles)
        .mapInArrow(deduplicate_batches, stream.schema)
        .dropDuplicates()
    )


def start_table_updates(
    stream: DataFrame,
    table: AppendTable | KeyedTable,
    batch_handler: BatchHandler,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its step name.

    Spark replays an interrupted micro-batch, and the step name makes the table write idempotent.
    ``every`` is a trigger interval such as ``1 minute``; without one, the query processes the
    available files and terminates.
    """
    checkpoint = _get_checkpoint_path(table.path)
    if table.has_applied("batch-0") and not exists(table.spark, checkpoint):
        # Batch IDs would restart from 0, and new rows would be skipped as already applied.
        raise FileNotFoundError(
            f"{table.path} cannot be continued without {checkpoint}"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        step = f"batch-{batch_id}"
        if table.has_applied(step):
            # Force evaluation, because Spark commits its state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            batch_handler(step, batch_df)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    with with_defaults(stream.sparkSession, STATE_STORE_DEFAULTS):
        return _start_query(writer, table.path, every)


def append_to_parquet(
    stream: DataFrame, path: str, every: str | None
) -> StreamingQuery:
    """Start appending a stream to a Parquet table. The sink's log ensures exactly-once writes."""
    return _start_query(
        stream.writeStream.format("parquet").option("path", path), path, every
    )


def _start_query(
    writer: DataStreamWriter, table_path: str, every: str | None
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=_get_checkpoint_path(table_path)
    )


def _get_checkpoint_path(table_path: str) -> str:
    return f"{table_path}_checkpoint"


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )


def _to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since file streams require a directory or a glob."""
    if not is_file(spark, path):
        return path
    folder, name = posixpath.split(path)
    return join_path(folder or ".", f"{{{name}}}")
