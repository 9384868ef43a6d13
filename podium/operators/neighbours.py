"""Exact k-nearest-neighbour search for every point in a set of low-dimensional vectors.

Points are partitioned into equal-count cells, one dimension at a time, so dense regions and
duplicate points are spread over many cells. Each point searches its own cell first, then only
the cells whose bounding box is closer than its current k-th neighbour.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from podium.operators.execution import reliable_checkpoint
from podium.operators.joins import lookup_join
from podium.operators.ordering import running_total
from podium.operators.ranking import top_k
from podium.operators.totals import aggregate

_NEIGHBOURS_SCHEMA = "id bigint, place int, neighbour bigint, distance double"
_QUERY_BATCH_SIZE = 256


def nearest_neighbours(
    points_df: DataFrame, dimensions: int, k: int, cell_size: int = 2048
) -> DataFrame:
    """Find the k nearest neighbours of each point, given a unique `id` and a `vector`.

    Returns `id`, `place` (the neighbour's rank), `neighbour` and `distance`.
    """
    num_cells = math.ceil(points_df.count() / cell_size)
    depth = min(dimensions, math.ceil(math.log(max(num_cells, 1), 4)))
    fanout = math.ceil(num_cells ** (1 / depth)) if depth else 1
    indexed_df = _assign_cells(points_df, depth, fanout)

    same_cell_df = indexed_df.groupBy("cell").applyInPandas(
        lambda pdf: _search(pdf, pdf, k), _NEIGHBOURS_SCHEMA
    )
    if not depth:
        return same_cell_df

    same_cell_df = reliable_checkpoint(same_cell_df)
    radii_df = same_cell_df.where(f"place = {k}").selectExpr("id", "distance AS radius")
    probes_df = _find_candidate_cells(
        indexed_df.join(radii_df, "id", "left"), indexed_df, depth, fanout
    )
    # Both sides derive from `indexed_df`, so re-alias the columns to avoid an ambiguous cogroup.
    cogrouped = (
        probes_df.toDF(*probes_df.columns)
        .groupBy("cell")
        .cogroup(indexed_df.groupBy("cell"))
    )
    cross_cell_df = cogrouped.applyInPandas(
        lambda queries, candidates: _search(queries, candidates, k), _NEIGHBOURS_SCHEMA
    )
    nearest_df = top_k(
        same_cell_df.union(cross_cell_df).drop("place"),
        ["id"],
        ["distance", "neighbour"],
        k,
    )
    return nearest_df.select(*same_cell_df.columns)


def _assign_cells(points_df: DataFrame, depth: int, fanout: int) -> DataFrame:
    """Add `cell`, whose base-`fanout` digits are the point's bucket in each split dimension."""
    indexed_df = points_df.selectExpr("id", "vector", "0L AS cell")
    for dimension in range(depth):
        projected_df = indexed_df.selectExpr("*", f"vector[{dimension}] AS position")
        indexed_df = running_total(
            projected_df, ["cell"], ["position", "id"], "1"
        ).selectExpr(
            "id", "vector", f"cell * {fanout} + earlier * {fanout} DIV total AS cell"
        )
    return reliable_checkpoint(indexed_df) if depth else indexed_df


def _find_candidate_cells(
    queries_df: DataFrame, indexed_df: DataFrame, depth: int, fanout: int
) -> DataFrame:
    """Traverse the cell tree level by level, pruning cells that cannot contain a closer point."""
    corner_template = "array({})".format(
        ", ".join(f"{{0}}(vector[{axis}])" for axis in range(depth))
    )
    squared_distance = " + ".join(
        f"pow(greatest(box.low[{axis}] - vector[{axis}], vector[{axis}] - box.high[{axis}], 0), 2)"
        for axis in range(depth)
    )
    query_cols = ("id", "vector", "radius", "cell")
    probes_df = queries_df.selectExpr(
        *query_cols, f"cell DIV {fanout**depth} AS region"
    )
    for level in reversed(range(depth)):
        boxes_df = aggregate(
            indexed_df.selectExpr(f"cell DIV {fanout**level} AS part", "vector"),
            ["part"],
            f"{corner_template.format('min')} AS low",
            f"{corner_template.format('max')} AS high",
        )
        # A region has at most `fanout` children, which bounds the size of the collected list.
        regions_df = aggregate(
            boxes_df.selectExpr(f"part DIV {fanout} AS region", "struct(*) AS box"),
            ["region"],
            "collect_list(box) AS boxes",
        )
        children_in_radius = f"filter(boxes, box -> radius IS NULL OR sqrt({squared_distance}) < radius).part"
        joined_df = lookup_join(probes_df, regions_df, ["region"])
        probes_df = joined_df.selectExpr(
            *query_cols, f"explode({children_in_radius}) AS region"
        )
    return probes_df.where("region != cell").selectExpr(
        "id", "vector", "region AS cell"
    )


def _search(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Find each query's k nearest neighbours within one cell, excluding self-matches."""
    if queries.empty:
        return pd.DataFrame()
    candidate_ids = candidates["id"].to_numpy()
    candidate_coords = np.stack(candidates["vector"], axis=1)
    k = min(k, len(candidates))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.iloc[start : start + _QUERY_BATCH_SIZE]
        query_ids, query_coords = batch["id"].to_numpy(), np.stack(
            batch["vector"].to_numpy(), axis=1
        )
        squared_distances = sum(
            (q[:, None] - c) ** 2 for q, c in zip(query_coords, candidate_coords)
        )
        squared_distances[query_ids[:, None] == candidate_ids] = np.nan
        nearest_indices = np.argpartition(squared_distances, range(k), axis=1)[:, :k]
        results.append(
            pd.DataFrame(
                {
                    "id": query_ids.repeat(k),
                    "place": np.tile(
                        np.arange(1, k + 1, dtype=np.int32), len(query_ids)
                    ),
                    "neighbour": candidate_ids[nearest_indices].ravel(),
                    "distance": np.sqrt(
                        np.take_along_axis(squared_distances, nearest_indices, axis=1)
                    ).ravel(),
                }
            )
        )
    pairs = pd.concat(results, ignore_index=True)
    return pairs[pairs["id"] != pairs["neighbour"]]
