"""Nearest-neighbour search and clustering of speakers by their five mean emotion scores."""

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from podium.functions.scores import expand_per_emotion
from podium.operators.execution import reliable_checkpoint
from podium.operators.joins import lookup_join
from podium.operators.neighbours import nearest_neighbours
from podium.operators.totals import AVERAGE_TEMPLATE, aggregate
from podium.reports.leaderboards import aggregate_by_speaker
from podium.schema import EMOTIONS, SPEAKER_KEYS
from podium.warehouse import WarehouseSource, open_warehouse

_VECTOR = f"array({', '.join(EMOTIONS)})"


def similar_speakers(
    spark: SparkSession, source: WarehouseSource, k: int = 5
) -> DataFrame:
    """Return each speaker's k nearest neighbours by Euclidean distance between mean scores."""
    profiles = _build_speaker_profiles(spark, source)
    pairs = nearest_neighbours(
        profiles.selectExpr("id", f"{_VECTOR} AS vector"), len(EMOTIONS), k
    )
    names = profiles.select("id", *SPEAKER_KEYS)
    neighbours = names.toDF("neighbour", "neighbour_name", "neighbour_party")
    joined = pairs.join(names, "id").join(neighbours, "neighbour")
    return joined.select(
        *SPEAKER_KEYS, "place", "neighbour_name", "neighbour_party", "distance"
    )


def speaker_clusters(
    spark: SparkSession, source: WarehouseSource, iterations: int = 10
) -> DataFrame:
    """Group speakers into up to five clusters by running k-means on their mean emotion scores.

    Each speaker starts in the cluster of their dominant emotion, so no random seed is needed.
    Ties go to the lowest cluster number, and empty clusters are dropped permanently.
    """
    profiles = _build_speaker_profiles(spark, source)
    initial_cluster_expr = (
        f"int(array_position({_VECTOR}, array_max({_VECTOR}))) AS cluster"
    )
    assignments = profiles.selectExpr("*", "0D AS distance", initial_cluster_expr)
    centroids = []
    for _ in range(iterations):
        new_centroids = sorted(
            aggregate(
                assignments, ["cluster"], *expand_per_emotion("avg({e}) AS {e}")
            ).collect()
        )
        if new_centroids == centroids:
            break
        assignments = _assign_nearest_centroid(profiles, new_centroids)
        centroids = new_centroids
    cluster_sizes = aggregate(assignments, ["cluster"], "count(*) AS cluster_size")
    return lookup_join(
        assignments.select(*SPEAKER_KEYS, "cluster", "distance"),
        cluster_sizes,
        ["cluster"],
    )


def _build_speaker_profiles(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    totals = aggregate_by_speaker(open_warehouse(spark, source))
    mean_exprs = expand_per_emotion(AVERAGE_TEMPLATE + " AS {e}")
    return reliable_checkpoint(
        totals.selectExpr(
            "monotonically_increasing_id() AS id", *SPEAKER_KEYS, *mean_exprs
        )
    )


def _assign_nearest_centroid(profiles: DataFrame, centroids: list[Row]) -> DataFrame:
    """Assign each speaker to the nearest centroid.

    Centroids are passed as a single literal so that every iteration reuses the compiled plan.
    """
    fields_ddl = ", ".join(expand_per_emotion("{e} double"))
    centroids_json = F.lit(json.dumps([centroid.asDict() for centroid in centroids]))
    centroids_col = F.from_json(
        centroids_json, f"array<struct<cluster int, {fields_ddl}>>"
    )
    squared_distance = " + ".join(expand_per_emotion("pow({e} - centre.{e}, 2)"))
    distances_expr = f"transform(centres, centre -> struct(sqrt({squared_distance}), centre.cluster))"
    return profiles.withColumn("centres", centroids_col).selectExpr(
        *profiles.columns,
        f"inline(array(array_min({distances_expr}))) AS (distance, cluster)",
    )
