"""Exact quantiles and Kolmogorov-Smirnov (KS) distances, without sorting a group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from podium.operators.execution import stage_to_parquet
from podium.operators.joins import lookup_join
from podium.operators.ordering import running_total
from podium.operators.totals import aggregate

# Order-preserving logarithmic bins, 128 per power of two, so each bin holds fewer than
# 100,000 distinct 32-bit floats.
_BIN_EXPR = (
    "IF({0} = 0, 0, int(sign({0})) * floor((least(log2(abs({0})), 1024) + 1100) * 128))"
)
_NAN_BIN = 1 << 30


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return each group's `row_count` and one column per named quantile, linearly interpolated.

    The first pass builds a fine-grained histogram to find the few bins containing a target
    position. The second pass counts and sorts the distinct values of only those bins.
    """
    positions = {
        name: f"({probability}D * (row_count - 1))"
        for name, probability in quantiles.items()
    }
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    binned_df = df.selectExpr(
        *group_cols, value_col, f"{_BIN_EXPR.format(value_col)} AS band"
    )

    histogram_df = aggregate(
        binned_df, [*group_cols, "band"], "count(*) AS band_size"
    ).selectExpr(
        "*",
        f"sum(band_size) OVER ({partition_by} ORDER BY band) - band_size AS band_start",
        f"sum(band_size) OVER ({partition_by}) AS row_count",
    )
    contains_quantile = " OR ".join(
        f"(ceil{position} >= band_start AND floor{position} < band_start + band_size)"
        for position in positions.values()
    )
    candidates_df = lookup_join(
        binned_df,
        stage_to_parquet(histogram_df.filter(contains_quantile), "bands"),
        [*group_cols, "band"],
    )
    value_counts_df = aggregate(
        candidates_df, candidates_df.columns, "count(*) AS copies"
    ).selectExpr(
        "*",
        f"band_start + sum(copies) OVER ({partition_by}, band ORDER BY {value_col}) AS stop",
    )

    def value_at_sql(index: str) -> str:
        return f"max(double({value_col})) FILTER (WHERE {index} BETWEEN stop - copies AND stop - 1)"

    def quantile_sql(name: str, position: str) -> str:
        lower = value_at_sql(f"floor{position}")
        upper = value_at_sql(f"ceil{position}")
        interpolated = f"{lower} + ({position} - floor{position}) * ({upper} - {lower})"
        return f"IF({lower} = {upper}, {lower}, {interpolated}) AS {name}"

    agg_exprs = (quantile_sql(name, position) for name, position in positions.items())
    return aggregate(value_counts_df, [*group_cols, "row_count"], *agg_exprs)


def ks_distances(
    df: DataFrame, group_cols: Sequence[str], value_col: str, sample_flag_col: str
) -> DataFrame:
    """Compute the two-sample KS `distance` per group: the largest gap between the empirical CDFs.

    `sample_flag_col` is true for the first sample. Groups missing either sample are omitted.
    The first pass builds a fine-grained histogram of both samples, which gives the distance at
    each bin's upper edge and an upper bound within the bin. The second pass sorts the values of
    only those bins that may contain the maximum.
    """
    partition_by = f"PARTITION BY {', '.join(group_cols)}"
    bin_expr = (
        f"IF(isnan({value_col}), {_NAN_BIN}, {_BIN_EXPR.format(value_col)}) AS band"
    )
    binned_df = df.filter(f"{value_col} IS NOT NULL").selectExpr(
        *group_cols, value_col, sample_flag_col, bin_expr
    )
    count_exprs = (
        f"count_if({sample_flag_col}) AS a",
        f"count_if(NOT {sample_flag_col}) AS b",
    )

    def cdf_diff_sql(count_a: str, count_b: str) -> str:
        return f"(try_divide(before_a + {count_a}, all_a) - try_divide(before_b + {count_b}, all_b))"

    histogram_df = aggregate(binned_df, [*group_cols, "band"], *count_exprs).selectExpr(
        "*",
        *(
            f"sum({n}) OVER ({partition_by} ORDER BY band) - {n} AS before_{n}"
            for n in "ab"
        ),
        *(f"sum({n}) OVER ({partition_by}) AS all_{n}" for n in "ab"),
    )
    histogram_df = histogram_df.selectExpr(
        "*", f"max(abs({cdf_diff_sql('a', 'b')})) OVER ({partition_by}) AS reached"
    )
    candidate_bins_df = histogram_df.filter(
        f"greatest({cdf_diff_sql('a', '0')}, -{cdf_diff_sql('0', 'b')}) >= reached"
    )
    candidates_df = lookup_join(
        binned_df,
        stage_to_parquet(candidate_bins_df.drop("a", "b", "reached"), "bands"),
        [*group_cols, "band"],
    )
    value_counts_df = aggregate(
        candidates_df, candidates_df.drop(sample_flag_col).columns, *count_exprs
    )
    cumulative_counts = (
        f"sum({n}) OVER ({partition_by}, band ORDER BY {value_col})" for n in "ab"
    )
    gaps_df = value_counts_df.selectExpr(
        *group_cols, f"abs({cdf_diff_sql(*cumulative_counts)}) AS gap"
    )
    return aggregate(gaps_df, group_cols, "max(gap) AS distance")


def ks_distances_from_baseline(
    samples_df: DataFrame,
    baseline_df: DataFrame,
    sample_col: str,
    group_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Compute each sample's KS `distance` from a shared baseline per group, along with both sizes.

    A sample's empirical CDF increases only at its own values, so the maximum occurs at or just
    below one of them. The baseline is ranked once, in blocks, and joined to each sample's distinct
    values. The cost therefore grows with the sum of the two table sizes, not their product.
    Null values are ignored, and the distance is null for groups without a baseline.
    """
    join_keys = [*group_cols, value_col]
    is_not_null = f"{value_col} IS NOT NULL"
    sample_counts_df = aggregate(
        samples_df.filter(is_not_null), [sample_col, *join_keys], "count(*) AS copies"
    )
    sample_counts_df = running_total(
        sample_counts_df, [sample_col, *group_cols], [value_col], "copies"
    )
    weighted_df = baseline_df.filter(is_not_null).selectExpr(*join_keys, "1L AS equal")
    ranks_df = aggregate(
        weighted_df.union(sample_counts_df.selectExpr(*join_keys, "0L")),
        join_keys,
        "sum(equal) AS equal",
    )
    ranks_df = running_total(ranks_df, group_cols, [value_col], "equal")
    ranks_df = ranks_df.withColumnsRenamed(
        {"earlier": "below", "total": "baseline_size"}
    )
    gap_template = "abs((earlier + {}) / total - try_divide(below + {}, baseline_size))"
    return aggregate(
        lookup_join(sample_counts_df, ranks_df, join_keys),
        [sample_col, *group_cols],
        f"max(greatest({gap_template.format(0, 0)}, {gap_template.format('copies', 'equal')})) AS distance",
        "max(total) AS sample_size",
        "max(baseline_size) AS baseline_size",
    )
