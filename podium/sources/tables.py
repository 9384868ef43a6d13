"""Helpers for reading named Parquet tables and building small DataFrames from literals."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    """Return the path `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table. Passing `schema` avoids a schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Build a DataFrame from local rows that Spark can read without starting Python workers."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = [pa.array(values) for values in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, names=struct_type.names), struct_type
    )
