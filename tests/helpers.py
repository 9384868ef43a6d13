"""Helpers for comparing Spark results with expected rows and DuckDB reference queries."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from podium.reports.duckdb_sql import SCORES_SQL

# Low thresholds, so that a few thousand rows with the same key trigger AQE skew join handling.
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def query_rows(folder: str, query: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use the `flat`, `scored` and `scores` CTEs."""
    return collect_rows(run_sql(folder, f"WITH {SCORES_SQL} {query}"))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats to nine significant digits."""
    actual_rows = sorted(collect_rows(result), key=_order)
    expected_rows = sorted(expected, key=_order)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that the column names, types and rows match DuckDB's result for the SQL."""
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_rows(expected))


def get_reference_sql(query, sql_module) -> str:
    """Return the module's `<QUERY_NAME>_SQL` constant for a query function."""
    return getattr(sql_module, f"{query.__name__.upper()}_SQL")


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def track_shuffled_rows(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Yield a function that counts the shuffle records written by jobs in the `with` block."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


def track_scanned_rows(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Yield a function that counts the input records read by jobs in the `with` block."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


@contextmanager
def _track_stage_metric(
    spark: SparkSession, metric: Callable
) -> Iterator[Callable[[], int]]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_metric_total() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        return sum(
            metric(status_store.lastStageAttempt(stage_id)) for stage_id in stage_ids
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_metric_total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _order(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    float_values = [value for value in row if isinstance(value, float)]
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact_values,
        [f"{number + 0:.6e}" for number in float_values],
        [value is None for value in row],
    )
