"""SQL access to a warehouse, for analysts and dashboards."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from podium.schema import TABLES
from podium.warehouse import Warehouse, WarehouseSource, open_warehouse

# Example query that joins all five tables: mean joy minus the mean of the other emotions.
PARTY_MOOD_SQL = """
SELECT party.name AS party_name,
       date_dim.year,
       count(*) AS speech_count,
       avg(joy) - (avg(anger) + avg(disgust) + avg(fear) + avg(sadness)) / 4 AS mood
FROM speech
JOIN speech_score ON speech_score.id = speech.score_id
JOIN date_dim ON date_dim.id = speech.speech_date
JOIN politician ON politician.id = speech.speaker
JOIN party ON party.id = politician.party
GROUP BY party.name, date_dim.year
"""


def register_views(warehouse: Warehouse, prefix: str = "") -> None:
    """Register the five tables as temp views. A prefix avoids name collisions across warehouses."""
    for name in TABLES:
        warehouse.table(name).createOrReplaceTempView(prefix + name)


def ad_hoc_questions(
    spark: SparkSession,
    source: WarehouseSource,
    query: str = PARTY_MOOD_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query against the five tables, binding `parameters` to its `:name` markers."""
    register_views(open_warehouse(spark, source))
    return spark.sql(query, args=dict(parameters or {}))
