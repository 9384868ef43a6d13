"""Validate delivered files before a load, reporting which would be rejected and why."""

from pyspark.sql import DataFrame, SparkSession

from podium.sources.archive import FILE_ID_EXPR, unpack_to_scratch
from podium.sources.csv_files import PLAIN_CSV
from podium.sources.files import check_files
from podium.sources.rds_files import RdsFormat


def check_csv_files(spark: SparkSession, source: str) -> DataFrame:
    """Return each archived CSV file's status: 'empty', 'unreadable', 'missing_columns' or 'ok'."""
    return _report_by_file_id(
        check_files(spark, unpack_to_scratch(spark, source, "csv_files"), PLAIN_CSV)
    )


def check_rds_files(spark: SparkSession, source: str) -> DataFrame:
    """Return each archived RDS file's status: as for CSV, or 'no_frame' if not a data frame."""
    return _report_by_file_id(
        check_files(spark, unpack_to_scratch(spark, source, "rds_files"), RdsFormat())
    )


def _report_by_file_id(file_status_df: DataFrame) -> DataFrame:
    missing_columns_expr = (
        "IF(status = 'missing_columns', detail, NULL) AS missing_columns"
    )
    return file_status_df.selectExpr(
        FILE_ID_EXPR, "status", missing_columns_expr, "row_count"
    )
