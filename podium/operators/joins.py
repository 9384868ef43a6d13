"""Join helpers for derived tables whose size and distribution are unknown at planning time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.execution import stage_to_parquet

_TILES_PER_TASK = 16
_MAX_BROADCAST_BYTES = 128 << 20


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe, skew-tolerant join on keys with the same name on both sides.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. In a plain join, a table that was just grouped by the join keys skips its shuffle,
    which pins a hot key to one task. A null-safe join repartitions both sides, and adds no cost
    when the lookup table is small enough to broadcast.
    """
    aliases = {key: f"_their_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = _MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if a table of strings and numbers is estimated to fit in `max_bytes`.

    Intended for joins that would otherwise shuffle all the text, which justifies a higher limit
    than Spark's own threshold. A larger table is returned unchanged and uses a shuffle join.
    """
    string_lengths = [
        f"nvl(octet_length({name}), 0)"
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = " + ".join([f"{32 + 8 * len(df.columns)}L", *string_lengths])
    (total_bytes,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return F.broadcast(df) if total_bytes <= max_bytes else df


def tiled_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], tile: int = 1024
) -> DataFrame:
    """Perform a salted inner join for keys that may be hot on both sides, causing a large fan-out.

    Adaptive query execution detects skew by input size and would leave such a key in one task.
    Its pairs are split into tiles of about `tile` rows per side, and tasks scale with the tile count.
    """
    key_dfs = (
        df.select(*join_keys, F.lit(n).alias("side"))
        for n, df in enumerate((left_df, right_df))
    )
    salt_counts = (
        F.ceil(F.count_if(F.col("side") == n) / tile).alias(f"_cuts{n}") for n in (0, 1)
    )
    hot_keys_df = (
        DataFrame.union(*key_dfs)
        .groupBy(*join_keys)
        .agg(*salt_counts)
        .filter("_cuts0 * _cuts1 > 1")
    )
    hot_keys_df = stage_to_parquet(hot_keys_df, "hot-keys")
    (num_tiles,) = hot_keys_df.selectExpr("coalesce(sum(_cuts0 * _cuts1), 0)").first()
    num_partitions = max(
        left_df.sparkSession.sparkContext.defaultParallelism,
        num_tiles // _TILES_PER_TASK,
    )
    salted_keys = [*join_keys, "_cut0", "_cut1"]

    def add_salt(df: DataFrame, side: int, other_side: int) -> DataFrame:
        joined_df = lookup_join(df, hot_keys_df, join_keys, "left").fillna(
            1, ["_cuts0", "_cuts1"]
        )
        return joined_df.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), f"_cuts{side}").alias(f"_cut{side}"),
            F.expr(f"explode(sequence(0, _cuts{other_side} - 1)) AS _cut{other_side}"),
        ).repartition(num_partitions, *salted_keys)

    return (
        add_salt(left_df, 0, 1)
        .join(add_salt(right_df, 1, 0), salted_keys)
        .drop("_cut0", "_cut1")
    )
