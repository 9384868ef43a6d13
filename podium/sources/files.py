"""Validate and read a folder of input files in any supported format.

Each file is accepted or rejected as a whole, and column order can differ between files. Spark's
built-in readers support neither, so files are divided into splits, Spark distributes the splits
across tasks, and a `FileFormat` decodes each split into Arrow batches.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from podium.operators.execution import reliable_checkpoint, stage_to_parquet
from podium.operators.joins import broadcast_if_small
from podium.operators.totals import aggregate
from podium.schema import DELIVERY_COLUMNS, FILE_COLUMNS
from podium.sources.folders import Folder, TaskFolder
from podium.sources.tables import literal_table

# Row ID = split number * ROWS_PER_SPLIT + position within the split. IDs therefore preserve
# row order within a file and are deterministic across task retries.
ROWS_PER_SPLIT = 1 << 31

_MIN_TASK_BYTES = 16 << 20
_MAX_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 128 << 10
_ESTIMATED_COMPRESSION_RATIO = 4

_LISTING_SCHEMA = pa.schema({"file_name": pa.string(), "size": pa.int64()})

# For each split, a task emits its records followed by one status row.
_DECODED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "row_id": pa.int64(),
        **dict.fromkeys(DELIVERY_COLUMNS, pa.string()),
        "status": pa.string(),
        "detail": pa.string(),
        "row_count": pa.int64(),
    }
)


class RejectedFileError(Exception):
    """Raised by a `FileFormat` for a file that must not be loaded."""

    def __init__(self, status: str, detail: str | None = None):
        super().__init__(status, detail)
        self.status, self.detail = status, detail


class FileDelivery(NamedTuple):
    """Per-file validation statuses (`files`) and accepted files' records as strings (`rows`)."""

    files: DataFrame
    rows: DataFrame

    def without(self, reasons_df: DataFrame, status: str) -> "FileDelivery":
        """Return a copy that also rejects the files in `reasons_df` (file name, reason)."""
        reasons_df = stage_to_parquet(
            reasons_df.toDF("file_name", "reason"), "refusals"
        )
        files_df = self.files.join(reasons_df, "file_name", "left").selectExpr(
            "file_name",
            f"nvl2(reason, '{status}', status) AS status",
            "coalesce(reason, detail) AS detail",
            "nvl2(reason, NULL, row_count) AS row_count",
        )
        rejected_df = broadcast_if_small(reasons_df.select("file_name"))
        return FileDelivery(
            files_df,
            self.rows.join(rejected_df, "file_name", "anti")[self.rows.columns],
        )


class FileFormat(ABC):
    """Base class for input formats. Subclasses implement decoding and may enable file splitting."""

    piece_bytes: int = 2**62

    @abstractmethod
    def decode(self, stream: BinaryIO, split: dict) -> Iterator[Sequence[pa.Array]]:
        """Yield the required columns of a split in batches, or raise `RejectedFileError`."""

    def prepare_split(self, splits_df: DataFrame, folder: TaskFolder) -> DataFrame:
        """Add any cross-split state needed for decoding. Called only if a file was split."""
        return splits_df

    def cell(self, column: str) -> str:
        """Return the SQL expression that normalizes a decoded column's values."""
        return column

    def is_compressed(self) -> str:
        """Return a SQL predicate that matches compressed, non-splittable files in a listing."""
        return "false"


def check_files(spark: SparkSession, path: str, file_format: FileFormat) -> DataFrame:
    """Validate each file, returning `file_name`, `status`, rejection `detail` and `row_count`."""
    return _get_file_statuses(
        _decode_files(*list_files(spark, path), file_format, keep_rows=False)
    )


def read_files(spark: SparkSession, path: str, file_format: FileFormat) -> FileDelivery:
    """Read all files at or below a path, decoding each only once."""
    return read_listed_files(*list_files(spark, path), file_format)


def read_listed_files(
    folder: TaskFolder, listing_df: DataFrame, file_format: FileFormat
) -> FileDelivery:
    """Read the files in `listing_df` (`file_name`, `size`), decoding each only once."""
    decoded_df = stage_to_parquet(
        _decode_files(folder, listing_df, file_format, keep_rows=True), "decoded"
    )
    files_df = stage_to_parquet(_get_file_statuses(decoded_df), "verdicts")
    rejected_df = files_df.where("status != 'ok'").select("file_name")
    rows_df = decoded_df.where("row_id IS NOT NULL").join(
        rejected_df, "file_name", "anti"
    )
    column_exprs = (f"{file_format.cell(name)} AS {name}" for name in DELIVERY_COLUMNS)
    return FileDelivery(
        files_df, rows_df.selectExpr("row_id", *column_exprs, "file_name")
    )


def list_files(spark: SparkSession, path: str) -> tuple[TaskFolder, DataFrame]:
    """Return the base folder and the relative `file_name` and `size` of files at or below a path.

    Tasks traverse the tree breadth-first. Unlike Spark's own listings, this includes empty files.
    """
    root = Folder(spark, path)
    if root.is_file():
        parent, _, name = root.address.rpartition("/")
        listing_rows = [(name, root.size())]
        return TaskFolder(parent), literal_table(
            spark, listing_rows, from_arrow_schema(_LISTING_SCHEMA)
        )
    if not root.exists():
        raise FileNotFoundError(f"No such file or folder: {path}")
    folder = TaskFolder(root.address)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subfolder in batch["file_name"].to_pylist():
                entries = pa.array(
                    folder.entries(subfolder), pa.struct(_LISTING_SCHEMA)
                )
                yield pa.RecordBatch.from_struct_array(entries)

    subfolders_df = literal_table(spark, [("",)], "file_name string")
    level_dfs = []
    while True:
        level_dfs.append(
            reliable_checkpoint(
                subfolders_df.mapInArrow(
                    list_entries, from_arrow_schema(_LISTING_SCHEMA)
                )
            )
        )
        subfolders_df = level_dfs[-1].where("size IS NULL")
        if subfolders_df.isEmpty():
            return folder, reduce(DataFrame.union, level_dfs).where("size IS NOT NULL")
        subfolders_df = subfolders_df.repartition(
            spark.sparkContext.defaultParallelism, "file_name"
        )


def require_columns(column_names: Sequence[str | None]) -> None:
    """Raise `RejectedFileError` listing all missing required columns, if there are any."""
    if missing_columns := [name for name in FILE_COLUMNS if name not in column_names]:
        raise RejectedFileError("missing_columns", ",".join(missing_columns))


def _pieces(
    folder: TaskFolder, listing_df: DataFrame, file_format: FileFormat
) -> DataFrame:
    """Distribute file splits across tasks, numbered globally (`piece`) and per file (`index`)."""
    is_compressed = file_format.is_compressed()
    last_index_expr = f"IF({is_compressed}, 0, int(greatest(size - 1, 0) DIV {file_format.piece_bytes}))"
    splits_df = listing_df.selectExpr(
        "*", f"explode(sequence(0, {last_index_expr})) AS index"
    ).selectExpr(
        "*",
        "spark_partition_id() AS lane",
        f"monotonically_increasing_id() % {2**33} AS piece",
    )
    splits_df = reliable_checkpoint(splits_df)
    size_expr = f"IF({is_compressed}, {_ESTIMATED_COMPRESSION_RATIO} * size, least(size, {file_format.piece_bytes}))"
    cost_expr = f"sum({size_expr} + {_OPEN_COST_BYTES}) AS work"
    partition_stats = aggregate(
        splits_df, ["lane"], "count(*) AS pieces", cost_expr, "max(index) AS cuts"
    ).collect()
    split_counts = [0] * (1 + max((stats.lane for stats in partition_stats), default=0))
    for stats in partition_stats:
        split_counts[stats.lane] = stats.pieces
    partition_offsets = F.lit(list(accumulate(split_counts, initial=0)))
    splits_df = splits_df.withColumn(
        "piece", F.col("piece") + partition_offsets[F.col("lane")]
    ).drop("lane")

    estimated_bytes = sum(stats.work for stats in partition_stats) + _OPEN_COST_BYTES
    bytes_per_core = (
        estimated_bytes / listing_df.sparkSession.sparkContext.defaultParallelism
    )
    num_tasks = math.ceil(
        estimated_bytes / min(max(bytes_per_core, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
    )
    if any(stats.cuts for stats in partition_stats):
        splits_df = file_format.prepare_split(splits_df.repartition(num_tasks), folder)
    return splits_df.repartition(num_tasks)


def _decode_files(
    folder: TaskFolder, listing_df: DataFrame, file_format: FileFormat, keep_rows: bool
) -> DataFrame:
    def decode_split(stream: BinaryIO, split: dict) -> Iterator[pa.RecordBatch]:
        file_name = split["file_name"]
        row_count = 0
        status = "ok"
        detail = None
        try:
            for columns in file_format.decode(stream, split):
                length = len(columns[0])
                if keep_rows:
                    row_ids = (
                        split["piece"] * ROWS_PER_SPLIT
                        + row_count
                        + np.arange(1, length + 1)
                    )
                    yield _build_record_batch(
                        file_name,
                        length,
                        row_id=row_ids,
                        **dict(zip(DELIVERY_COLUMNS, columns)),
                    )
                row_count += length
        except RejectedFileError as error:
            status, detail = error.status, error.detail
        yield _build_record_batch(
            file_name, 1, status=[status], detail=[detail], row_count=[row_count]
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                with folder.open(split["file_name"]) as stream:
                    yield from decode_split(stream, split)

    splits_df = _pieces(folder, listing_df, file_format)
    return splits_df.mapInArrow(decode_partition, from_arrow_schema(_DECODED_SCHEMA))


def _build_record_batch(
    file_name: str, length: int, **column_values: Sequence
) -> pa.RecordBatch:
    column_values["file_name"] = pa.repeat(file_name, length)
    columns = [
        column_values.get(field.name, pa.nulls(length, field.type))
        for field in _DECODED_SCHEMA
    ]
    return pa.record_batch(columns, schema=_DECODED_SCHEMA)


def _get_file_statuses(decoded_df: DataFrame) -> DataFrame:
    """Aggregate split statuses per file. Splits share a header, so only readability can differ."""
    severity_expr = "CAST(status = 'unreadable' AS INT)"
    return aggregate(
        decoded_df.where("status IS NOT NULL"),
        ["file_name"],
        f"max_by(status, {severity_expr}) AS status",
        f"max_by(detail, {severity_expr}) AS detail",
        "IF(every(status = 'ok'), sum(row_count), NULL) AS row_count",
    )
