"""Exact sums of 32-bit floats that support retracting values without rounding error.

Adding 1e30 to a double and subtracting it again loses the original value. Here values are binned
by magnitude into bands and stored as integer multiples of the band's unit. The per-band totals
are independent of order and history, so an incremental sum matches a recomputed one bit for bit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from podium.operators.totals import aggregate

# Each band spans 16 powers of two. Its unit is 24 bits below its lower bound, so scaled values
# are integers under 2**41. The full float range takes 18 bands.
_BAND = "IF(value = 0, 0, int(floor(log2(abs(value)) / 16)))"
_UNIT = "pow(2, 16 * {} - 24)"

# Non-finite values are counted in a separate band and make the sum NaN until they are retracted.
_NON_FINITE_BAND = 99


def exact_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    weight_expr: str,
) -> DataFrame:
    """Compute the weighted `exact_sums` of `value_cols` per group. A weight of -1 retracts a row.

    Groups whose terms all cancel out are omitted.
    """
    stack_args = ", ".join(f"'{name}', double(float({name}))" for name in value_cols)
    stack_expr = f"stack({len(value_cols)}, {stack_args}) AS (measure, value)"
    is_finite = "abs(value) < double('inf')"
    binned_df = df.selectExpr(
        *group_cols, f"{weight_expr} AS weight", stack_expr
    ).selectExpr("*", f"IF({is_finite}, {_BAND}, {_NON_FINITE_BAND}) AS band")
    units_expr = f"weight * IF({is_finite}, bigint(value / {_UNIT.format('band')}), 1)"
    return _aggregate_terms(
        binned_df.selectExpr("*", f"CAST({units_expr} AS DECIMAL(38)) AS units"),
        group_cols,
    )


def merge_exact_sums(sums_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge the `exact_sums` of all rows in each group."""
    return _aggregate_terms(
        sums_df.selectExpr(*group_cols, "inline(exact_sums)"), group_cols
    )


def exact_total_sql(value_col: str) -> str:
    """Return a SQL expression for the sum of `value_col`, rounded to a double."""
    terms_expr = f"filter(exact_sums, t -> t.measure = '{value_col}')"
    term_value = f"IF(t.band = {_NON_FINITE_BAND}, double('nan'), double(t.units) * {_UNIT.format('t.band')})"
    return f"aggregate({terms_expr}, 0D, (total, t) -> total + {term_value})"


def _aggregate_terms(terms_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    totals_df = aggregate(
        terms_df, [*group_cols, "measure", "band"], "sum(units) AS units"
    ).filter("units != 0")
    collect_expr = (
        "sort_array(collect_list(struct(measure, band, units))) AS exact_sums"
    )
    return aggregate(totals_df, group_cols, collect_expr)
