"""Incrementally join the two dictionaries' results for each speech as both deliveries arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.functions.scores import dominant_emotion
from podium.operators.execution import run_concurrently, new_scratch_path
from podium.operators.joins import tiled_join
from podium.plans.variants import VARIANTS
from podium.sources.store import TableStore, collect_partition_values
from podium.streaming.runner import apply_batches, replay

PAIRS = "pairs"

_SEEN_ROWS_TABLE = "paired_rows"
_MONTH_INDEX_EXPR = "12 * year({0}) + month({0})"


def keep_pairs(
    scored_df: DataFrame,
    counted_df: DataFrame,
    target: str,
    interval: str | None = None,
    tolerance_days: int = 7,
) -> StreamingQuery:
    """Join a speech's scored and counted rows received within `tolerance_days` of each other.

    Matches are appended to `pairs`. A stream-stream join would have to drop late rows or keep
    unbounded state. Instead, a few bytes per row are stored in a table partitioned by arrival
    month, and each batch reads only the partitions that overlap its join window.
    """
    arrivals_df = _prepare_arrivals(scored_df, is_scored=True).union(
        _prepare_arrivals(counted_df, is_scored=False)
    )
    margin = f"INTERVAL {tolerance_days} DAYS"
    first_month, last_month = (
        _MONTH_INDEX_EXPR.format(f"received_at {sign} {margin}") for sign in "-+"
    )
    months_expr = f"explode(sequence({first_month}, {last_month}))"

    def append_pairs(batch: DataFrame, store: TableStore) -> None:
        history_df = store.read(
            _SEEN_ROWS_TABLE, batch.schema, collect_partition_values(batch, months_expr)
        )
        run_concurrently(
            store.spark,
            lambda: store.append(
                PAIRS, _find_new_pairs(batch, history_df, tolerance_days)
            ),
            lambda: store.append(
                _SEEN_ROWS_TABLE, batch, _MONTH_INDEX_EXPR.format("received_at")
            ),
        )

    return apply_batches(arrivals_df, target, PAIRS, append_pairs, interval)


def stream_pair_dictionaries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return both dictionaries' dominant emotions for a speech's rows received within a week."""
    target = target or new_scratch_path(spark, PAIRS)
    scored_df, counted_df = (
        replay(spark, source, variant, target) for variant in VARIANTS
    )
    keep_pairs(scored_df, counted_df, target).awaitTermination()
    return TableStore(spark, target).read(PAIRS)


def _prepare_arrivals(df: DataFrame, is_scored: bool) -> DataFrame:
    return df.filter("speech_ref IS NOT NULL AND received_at IS NOT NULL").selectExpr(
        "speech_ref",
        f"{is_scored} AS is_scored",
        "received_at",
        "row_id",
        f"{dominant_emotion()} AS emotion",
    )


def _find_new_pairs(
    batch: DataFrame, history_df: DataFrame, tolerance_days: int
) -> DataFrame:
    """Return each pair that includes a row from this batch, exactly once.

    The join key includes a time bucket, so a speech that is redelivered for years is spread across
    many tasks, and its rows are compared only with those in the same or adjacent buckets.
    Skewed keys with many rows in a single bucket are split further.
    """
    bucket_expr = f"floor(unix_date(date(received_at)) / {max(tolerance_days, 1)})"
    probe_df = batch.selectExpr(
        "speech_ref",
        "NOT is_scored AS is_scored",
        f"explode(sequence({bucket_expr} - 1, {bucket_expr} + 1)) AS period",
        "struct(received_at, row_id, emotion) AS seeker",
    )
    # Match rows within the same batch from the scored side only, to avoid duplicate pairs.
    candidates_df = history_df.union(batch.filter("NOT is_scored")).selectExpr(
        "speech_ref",
        "is_scored",
        f"{bucket_expr} AS period",
        "struct(received_at, row_id, emotion) AS partner",
    )
    within_tolerance = f"abs(seeker.received_at - partner.received_at) <= INTERVAL {tolerance_days} DAYS"
    matches_df = tiled_join(
        probe_df, candidates_df, ["speech_ref", "is_scored", "period"]
    ).filter(within_tolerance)
    return matches_df.selectExpr(
        "speech_ref",
        "IF(is_scored, partner, seeker).row_id AS scored_row_id",
        "IF(is_scored, seeker, partner).row_id AS counted_row_id",
        "IF(is_scored, partner, seeker).emotion AS scored_emotion",
        "IF(is_scored, seeker, partner).emotion AS counted_emotion",
    )
