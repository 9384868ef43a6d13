"""Publish a warehouse as Spark catalog tables, bucketed for frequent queries."""

import uuid
from functools import partial

from pyspark.sql import SparkSession

from podium.operators.execution import run_concurrently
from podium.schema import TABLES
from podium.warehouse import Warehouse

# Join keys between the two large tables.
_BUCKET_KEYS = {"speech": "score_id", "speech_score": "id"}


def publish_to_catalog(
    spark: SparkSession,
    warehouse: Warehouse,
    database: str,
    output_dir: str,
    num_buckets: int,
) -> Warehouse:
    """Copy the five tables to `output_dir` and register them in `database`, creating it if needed.

    Speeches and scores are bucketed on their join key. This costs one shuffle now and removes the
    largest shuffle from every later report. Each bucket is read by one task, so this suits
    warehouses where each speech has its own score row, as all loads guarantee. Republishing
    points the tables at new copies one at a time and leaves the previous files in place.
    """
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    location = f"{output_dir}/{uuid.uuid4().hex}"

    def publish_table(name: str) -> None:
        df = warehouse.table(name)
        writer = df.write
        if bucket_key := _BUCKET_KEYS.get(name):
            # Rebalance by bucket first, or every task would write a file for every bucket.
            df = df.selectExpr(
                "*", f"pmod(hash({bucket_key}), {num_buckets}) AS bucket"
            )
            writer = (
                df.hint("rebalance", "bucket")
                .drop("bucket")
                .write.bucketBy(num_buckets, bucket_key)
            )
        writer.saveAsTable(
            f"{database}.{name}", "parquet", "overwrite", path=f"{location}/{name}"
        )

    run_concurrently(spark, *(partial(publish_table, name) for name in TABLES))
    return open_catalog(spark, database)


def open_catalog(spark: SparkSession, database: str) -> Warehouse:
    """Return a warehouse backed by the tables in a catalog database."""
    return Warehouse(lambda name: spark.table(f"{database}.{name}"))
