"""Extract deliveries archived in a table of `file_id`, `file_name` and binary `content`."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podium.operators.execution import new_scratch_path
from podium.sources.folders import Folder, TaskFolder
from podium.sources.tables import read_table

ARCHIVE_SCHEMA = "file_id bigint, file_name string, content binary"

# Expressions that build the file name used by `unpack` and parse the file ID back out of it.
UNPACKED_NAME_EXPR = (
    "format_string('%019d_%s', file_id, "
    "right(regexp_replace(file_name, '[^A-Za-z0-9._-]', '-'), 200))"
)
FILE_ID_EXPR = "CAST(substring_index(file_name, '_', 1) AS BIGINT) AS file_id"


def unpack(archive_df: DataFrame, output_path: str) -> None:
    """Write each row as a file in a shared folder, from the executors.

    Source file names are neither unique nor safe as paths, so each output name combines the
    file ID with a sanitized name. Writes are idempotent across task retries.
    """
    output_folder = Folder(archive_df.sparkSession, output_path)
    output_folder.create()
    task_folder = TaskFolder(output_folder.address)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns):
                task_folder.put(name.as_py(), content.as_py())
            yield batch.select(["name"])

    files_df = archive_df.selectExpr(f"{UNPACKED_NAME_EXPR} AS name", "content")
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()


def unpack_to_scratch(spark: SparkSession, source: str, table: str) -> str:
    """Extract an archive table under `source` into a scratch folder and return the folder's path."""
    scratch_path = new_scratch_path(spark, table)
    unpack(read_table(spark, source, table, ARCHIVE_SCHEMA), scratch_path)
    return scratch_path
