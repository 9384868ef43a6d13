"""Order-dependent operations on groups that are too large for one window partition.

A plain window processes an entire group in one task. These operators split each group into
blocks, apply the window within each block and combine the results using one summary row per block.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.execution import reliable_checkpoint
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate

_ID_BUCKETS = 1024
_BLOCK_BITS = (14, 16, 16)
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_surrogate_ids(
    df: DataFrame, key_cols: Sequence[str], above: int = 0
) -> DataFrame:
    """Add a unique surrogate `id` greater than `above` to rows with distinct keys.

    Keys are hashed into buckets that are numbered independently and then interleaved. Ids have
    small gaps, but need no global sort and are deterministic for a given set of keys.
    """
    key_sql = ", ".join(key_cols)
    bucket_expr = f"pmod(xxhash64({key_sql}), {_ID_BUCKETS})"
    index_expr = (
        f"row_number() OVER (PARTITION BY {bucket_expr} ORDER BY {key_sql}) - 1"
    )
    return df.selectExpr(
        f"{above}L + 1 + ({index_expr}) * {_ID_BUCKETS}L + {bucket_expr} AS id", "*"
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_expr: str,
) -> DataFrame:
    """Add the cumulative weight of the group's preceding rows (`earlier`) and its `total` weight."""
    blocks_df = _assign_range_blocks(df, [*group_cols, *order_cols])
    group_window, block_window = _build_window_specs(group_cols, order_cols)
    block_totals_df = aggregate(
        blocks_df, [*group_cols, "_block"], f"sum({weight_expr}) AS _weight"
    )
    offsets_df = block_totals_df.selectExpr(
        *group_cols,
        "_block",
        f"coalesce(sum(_weight) OVER ({group_window} {_PRECEDING_ROWS_FRAME}), 0) AS _offset",
        f"sum(_weight) OVER (PARTITION BY {', '.join(group_cols)}) AS total",
    )
    return lookup_join(blocks_df, offsets_df, [*group_cols, "_block"]).selectExpr(
        *df.columns,
        f"_offset + coalesce(sum({weight_expr}) OVER ({block_window} {_PRECEDING_ROWS_FRAME}), 0) AS earlier",
        "total",
    )


def with_leave_one_out_sums(
    df: DataFrame, group_cols: Sequence[str], member_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add `others_<col>`, the sum of each value column over the group's other members.

    Sums the members before and after each row. Subtracting the row from the group total instead
    would lose precision when one value is much larger than the rest.
    """

    def sum_others_sql(
        partition_cols: Sequence[str], order_col: str, value_col: str
    ) -> str:
        window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col}"
        sum_exprs = (
            f"sum({value_col}) OVER ({window} {direction} {_PRECEDING_ROWS_FRAME})"
            for direction in ("ASC", "DESC")
        )
        return " + ".join(f"coalesce({expr}, 0)" for expr in sum_exprs)

    block_keys = [*group_cols, "_block"]
    blocks_df = df.selectExpr(
        "*", f"pmod(xxhash64({member_col}), {_ID_BUCKETS}) AS _block"
    )
    totals_df = aggregate(
        blocks_df, block_keys, *(f"sum({col}) AS {col}" for col in value_cols)
    )
    other_blocks_df = totals_df.selectExpr(
        *block_keys,
        *(
            f"{sum_others_sql(group_cols, '_block', col)} AS _{col}"
            for col in value_cols
        ),
    )
    others_exprs = (
        f"_{col} + {sum_others_sql(block_keys, member_col, col)} AS others_{col}"
        for col in value_cols
    )
    return lookup_join(blocks_df, other_blocks_df, block_keys).selectExpr(
        *df.columns, *others_exprs
    )


def with_runs(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Number each group's runs of consecutive rows with the same non-null label (gaps and islands).

    Adds `run`, starting at 1; the group's `run_count`; and `previous_label`, which is set on
    the first row of every run except the first.
    """
    group_window, block_window = _build_window_specs(group_cols, order_cols)
    blocks_df = _assign_range_blocks(df, [*group_cols, *order_cols]).selectExpr(
        "*",
        f"lag({label_col}) OVER ({block_window}) AS _previous",
        f"lead({label_col}) OVER ({block_window}) AS _next",
    )
    block_summary_df = aggregate(
        blocks_df,
        [*group_cols, "_block"],
        f"max({label_col}) FILTER (WHERE _previous IS NULL) AS _first",
        f"max({label_col}) FILTER (WHERE _next IS NULL) AS _last",
        f"count_if({label_col} != _previous) AS _changes",
    )
    runs_started = "_changes + IF(_first <=> _carried, 0, 1)"
    offsets_df = block_summary_df.selectExpr(
        "*", f"lag(_last) OVER ({group_window}) AS _carried"
    ).selectExpr(
        *group_cols,
        "_block",
        "_carried",
        f"coalesce(sum({runs_started}) OVER ({group_window} {_PRECEDING_ROWS_FRAME}), 0) AS _offset",
        f"sum({runs_started}) OVER (PARTITION BY {', '.join(group_cols)}) AS run_count",
    )
    previous_label = "coalesce(_previous, _carried)"
    return lookup_join(blocks_df, offsets_df, [*group_cols, "_block"]).selectExpr(
        *df.columns,
        f"_offset + count_if(NOT {label_col} <=> {previous_label}) OVER ({block_window}) AS run",
        "run_count",
        f"nullif({previous_label}, {label_col}) AS previous_label",
    )


def consecutive_pairs(
    df: DataFrame, group_col: str, position_col: str, value_col: str
) -> DataFrame:
    """Return the `earlier` and `later` values of each pair of consecutive rows in a group.

    `position_col` holds unique 64-bit integers. Rows are paired within blocks of adjacent
    positions, then block boundaries are paired within progressively wider blocks. This limits
    every window partition to 2**18 rows, regardless of how the positions are distributed.
    """
    spans_df = df.selectExpr(
        group_col,
        f"{position_col} AS _at",
        f"{value_col} AS _head",
        f"{value_col} AS _tail",
    )
    window = f"OVER (PARTITION BY {group_col}, _block ORDER BY _at)"
    pair_dfs = []
    for block_expr in (*(f"shiftright(_at, {bits})" for bits in _BLOCK_BITS), "0"):
        windowed_df = spans_df.selectExpr("*", f"{block_expr} AS _block").selectExpr(
            "*",
            f"lag(_tail) {window} AS earlier",
            f"first(_head) {window} AS _block_head",
            f"lag(_at) {window} IS NULL AS _opens",
            f"lead(_at) {window} IS NULL AS _closes",
        )
        pair_dfs.append(
            windowed_df.filter("NOT _opens").selectExpr("earlier", "_head AS later")
        )
        spans_df = windowed_df.filter("_closes").selectExpr(
            group_col, "_block AS _at", "_block_head AS _head", "_tail"
        )
    return reduce(DataFrame.union, pair_dfs)


def _assign_range_blocks(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition `df` and add the partition id as `_block`, checkpointed to keep it stable."""
    partitioned_df = df.repartitionByRange(*order_cols)
    return reliable_checkpoint(
        partitioned_df.withColumn("_block", F.spark_partition_id())
    )


def _build_window_specs(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> tuple[str, str]:
    """Return two window specs: one across a group's blocks and one within a single block."""
    group_sql = ", ".join(group_cols)
    return (
        f"PARTITION BY {group_sql} ORDER BY _block",
        f"PARTITION BY {group_sql}, _block ORDER BY {', '.join(order_cols)}",
    )
