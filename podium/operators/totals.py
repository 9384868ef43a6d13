"""Additive counts and score sums that can be rolled up to a coarser grain.

Means are not additive, so reports carry `speech_count` and `sum_<emotion>` through their joins
and divide at the end. Spark partially aggregates these before the shuffle, so a skewed group
with a third of all speeches costs no more than any other.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.scores import expand_per_emotion

MERGE_TOTALS_EXPRS = (
    "sum(speech_count) AS speech_count",
    *expand_per_emotion("sum(sum_{e}) AS sum_{e}"),
)
AVERAGE_TEMPLATE = "sum_{e} / speech_count"
AVERAGE_EXPRS = tuple(expand_per_emotion(AVERAGE_TEMPLATE + " AS average_{e}"))


def aggregate(df: DataFrame, group_cols: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by `group_cols` and evaluate the given SQL aggregate expressions."""
    return df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def aggregate_scores(
    speeches_df: DataFrame, group_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Compute the speech count, emotion score sums and any additional aggregates per group."""
    sum_exprs = expand_per_emotion("sum({e}) AS sum_{e}")
    return aggregate(
        speeches_df, group_cols, "count(*) AS speech_count", *sum_exprs, *agg_exprs
    )


def merge_totals(
    totals_df: DataFrame, group_cols: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Roll up finer-grained totals to `group_cols` and compute any additional aggregates."""
    return aggregate(totals_df, group_cols, *MERGE_TOTALS_EXPRS, *agg_exprs)


def compute_content_digest(*dfs: DataFrame) -> str:
    """Return a short content hash of the DataFrames, independent of row order and file layout."""
    row_hash = "CAST(xxhash64(to_json(struct(*))) AS DECIMAL(28))"
    checksums = [
        tuple(df.selectExpr("count(*)", f"sum({row_hash})").first()) for df in dfs
    ]
    return hashlib.sha256(repr(checksums).encode()).hexdigest()[:16]
