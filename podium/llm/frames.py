"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from podium.llm.arrays import slice_by_size
from podium.operators.execution import stage_to_parquet
from podium.operators.joins import lookup_join
from podium.session import temporary_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(named(name).cast("string"))


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    slice_size: int = 1 << 20,
) -> DataFrame:
    """Apply `compute` to a string or array column and add or replace the columns in `schema_ddl`.

    `compute` returns one array per field. Each call receives about `slice_size` bytes or array
    elements, regardless of Spark's batch size. The other columns never leave the JVM.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            for start, end in slice_by_size(
                length_fn(batch).fill_null(0).to_numpy(), slice_size
            ):
                results = zip(compute(batch[start:end]), arrow_fields, strict=True)
                arrays = [as_arrow(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)
        # The Python worker is reused across tasks, so don't retain this task's peak allocation.
        pa.default_memory_pool().release_unused()

    # Wrap the UDF in a generator so it is evaluated once, even if a later filter uses its output.
    passthrough_cols = map(named, df.drop(*schema.names).columns)
    return df.select(*passthrough_cols, F.inline(F.array(compute_batches(source))))


def as_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array | pa.ChunkedArray:
    if isinstance(values, pa.Array | pa.ChunkedArray):
        return values.cast(options=pc.CastOptions(data_type, allow_invalid_utf8=True))
    return pa.array(values, data_type)


def salt_groups(
    df: DataFrame, keys: Sequence[str], hash_column: str, row_weight: Column
) -> DataFrame:
    """Salt each group by size, adding its bucket count (`slices`) and each row's salt (`slice`).

    `row_weight` is the fraction of a bucket that a row fills. Rows are assigned to buckets by
    hashing `hash_column` with the group keys.
    """
    counts_df = df.groupBy(*keys).agg(
        F.ceil(F.sum(row_weight.cast("decimal(20,9)"))).alias("slices")
    )
    joined_df = lookup_join(
        df, counts_df.withColumn("slices", F.col("slices").cast("int")), keys
    )
    return joined_df.withColumn(
        "slice", F.pmod(F.xxhash64(hash_column, *keys), "slices").cast("int")
    )


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in `count_column`, then drop that column."""
    replica_index = F.explode(F.sequence(F.lit(1), named(count_column)))
    return df.withColumn(count_column, replica_index).drop(count_column)


def materialize(df: DataFrame) -> DataFrame:
    """Stage `df` to shared storage and read it back, cleaning up the upstream shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage_to_parquet(df, "corpus")


def unpack_struct(struct_column: str, field_names: Sequence[str]) -> list[Column]:
    """Extract input columns that were nested in a struct to avoid clashing with internal ones."""
    return [F.col(struct_column).getField(name).alias(name) for name in field_names]
