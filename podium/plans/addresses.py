"""Reload a warehouse while keeping its catalog table names stable for dashboards and other tools."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from podium.operators.execution import run_concurrently
from podium.plans.load import load_table
from podium.plans.variants import AS_IS
from podium.sources.tables import literal_table
from podium.warehouse import copy_warehouse

# Foreign key joins from the speech table to each table.
_JOIN_CLAUSES = {
    "party": "JOIN {0}.politician p ON p.id = s.speaker JOIN {0}.party t ON t.id = p.party",
    "date_dim": "JOIN {0}.date_dim t ON t.id = s.speech_date",
    "politician": "JOIN {0}.politician t ON t.id = s.speaker",
    "speech_score": "JOIN {0}.speech_score t ON t.id = s.score_id",
    "speech": "",
}
_STAGES_SCHEMA = "stage string, table_name string, address string, row_count long, linked_speeches long"


def reload_at_fixed_address(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the stored warehouse to a catalog database, then replace it with the as-is load.

    Queries each of the five tables by its catalog name before and after the reload, and returns
    its row count and the number of speeches that join to it.
    """
    database = database or f"warehouse_{uuid.uuid4().hex[:12]}"

    def get_table_stats(stage: str, table: str) -> tuple:
        qualified_name = f"{database}.{table}"
        joined_df = spark.sql(
            f"SELECT s.id FROM {database}.speech s {_JOIN_CLAUSES[table].format(database)}"
        )
        return (
            stage,
            table,
            qualified_name,
            spark.table(qualified_name).count(),
            joined_df.count(),
        )

    target = copy_warehouse(spark, source, target, database=database)
    stats_before = run_concurrently(
        spark, *(partial(get_table_stats, "before", table) for table in _JOIN_CLAUSES)
    )
    load_table(spark, source, target, AS_IS)
    stats_after = run_concurrently(
        spark, *(partial(get_table_stats, "after", table) for table in _JOIN_CLAUSES)
    )
    return literal_table(spark, stats_before + stats_after, _STAGES_SCHEMA)
