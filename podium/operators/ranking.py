"""Top-k selection and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from podium.operators.joins import lookup_join
from podium.operators.ordering import running_total
from podium.operators.totals import aggregate


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_exprs: Sequence[str], k: int
) -> DataFrame:
    """Return the first k rows of each group, with their row number in `place`.

    For k up to `spark.sql.optimizer.windowGroupLimitThreshold` (1,000), Spark limits each group
    to k rows per task before the shuffle, so no task receives an entire group.
    """
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_exprs)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS place").filter(
        f"place <= {k}"
    )


def with_rank_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add per-group counts of lower (`below`), equal (`level`) and higher (`above`) values.

    Any ranking function can be derived from these counts. `df` is read twice and joined on
    `value_col`, so checkpoint it first if that column is a floating-point aggregate.
    """
    value_counts_df = aggregate(df, [*group_cols, value_col], "count(*) AS level")
    rank_counts_df = running_total(
        value_counts_df, group_cols, [value_col], "level"
    ).selectExpr(
        *group_cols,
        value_col,
        "earlier AS below",
        "level",
        "total - earlier - level AS above",
    )
    return lookup_join(df, rank_counts_df, [*group_cols, value_col])
