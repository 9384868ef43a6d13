"""Streaming sources and exactly-once micro-batch writes to a table store."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.operators.execution import new_scratch_path
from podium.plans.variants import Variant
from podium.schema import DELIVERY_SCHEMA
from podium.sources.folders import Folder
from podium.sources.store import TableStore
from podium.sources.tables import table_path

# Spark ignores incoming files older than this, relative to the newest file it has seen.
MAX_FILE_AGE = "36500d"

FILES_PER_BATCH = 10_000

_REPLAY_BATCHES = 3
_REPLAY_ROWS_PER_FILE = 1_000_000


def read_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream delivery rows from the Parquet files that arrive in a directory."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    return reader.schema(DELIVERY_SCHEMA).parquet(folder)


def compute_files_per_batch(spark: SparkSession, folder: str) -> int:
    """Return a per-trigger file limit that splits a directory's backlog into several batches."""
    return min(
        max(Folder(spark, folder).count() // _REPLAY_BATCHES, 1), FILES_PER_BATCH
    )


def replay(
    spark: SparkSession, source: str, variant: Variant, target: str
) -> DataFrame:
    """Replay an entire stored delivery as a stream of several micro-batches, for backfills.

    Spark never splits a file across batches, so each new delivery file, identified by path, is
    first split into a fixed staging directory under the target, and that directory is streamed.
    Files may be added to a delivery between runs, but must not change once ingested.
    """
    staging_dir = f"{target}/replay/{variant.delivery}"
    rows_per_batch = math.ceil(variant.read(spark, source).count() / _REPLAY_BATCHES)
    # Use a glob pattern so that the path can be either a single file or a directory.
    source_df = read_folder_stream(spark, table_path(source, f"{{{variant.delivery}}}"))
    source_df.writeStream.trigger(availableNow=True).start(
        staging_dir,
        "parquet",
        checkpointLocation=f"{target}/_progress/replay_{variant.delivery}",
        maxRecordsPerFile=min(rows_per_batch, _REPLAY_ROWS_PER_FILE),
    ).awaitTermination()
    return read_folder_stream(
        spark, staging_dir, compute_files_per_batch(spark, staging_dir)
    )


def apply_batches(
    stream_df: DataFrame,
    target: str,
    job_name: str,
    process_batch: Callable[[DataFrame, TableStore], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and commits its writes.

    The batch ID is committed with the data, so a batch that Spark replays after a restart is
    detected and skipped. With an `interval` such as '1 minute', the query runs until stopped.
    Otherwise it processes the available data and terminates.
    """
    spark = stream_df.sparkSession
    batch_id_key = f"stream:{job_name}"

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, target)
        if batch_id > store.marks.get(batch_id_key, -1):
            process_batch(batch, store)
            store.marks[batch_id_key] = batch_id
            store.publish()
        else:
            # Stateful operators commit their state only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch_once)
    )
    return writer.start(checkpointLocation=f"{target}/_progress/{job_name}")


def backfill(
    spark: SparkSession,
    source: str,
    target: str | None,
    variant: Variant,
    start_query: Callable[[DataFrame, str], StreamingQuery],
    table: str,
) -> DataFrame:
    """Run a streaming job to completion over a stored delivery and return its output table."""
    target = target or new_scratch_path(spark, table)
    start_query(replay(spark, source, variant, target), target).awaitTermination()
    return TableStore(spark, target).read(table)
