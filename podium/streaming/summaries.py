"""Streaming aggregations with one state row per speaker, per party and month, or per day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.operators.execution import reliable_checkpoint
from podium.operators.totals import AVERAGE_EXPRS, aggregate, aggregate_scores
from podium.plans.corrected_summary import CORRECTED_SUMMARY
from podium.plans.corrections import write_versions
from podium.plans.screening import clean, validate_delivery
from podium.plans.variants import AS_IS, PROPORTIONAL, Variant
from podium.reports.leaderboards import build_leaderboards
from podium.schema import SPEAKER_KEYS
from podium.session import temporary_settings
from podium.sources.store import TableStore, collect_partition_values
from podium.streaming.runner import apply_batches, backfill

LEADERBOARDS = "leaderboards"
MONTHLY_SHARES = "monthly_shares"
ARRIVALS = "arrivals"

_YEAR_PART = "year(month_start)"

# A query has one state store per shuffle partition, fixed when it first starts, and checkpoints
# all of them after every batch. State bounded by calendar days or months needs only a few.
_STATE_PARTITIONS = "spark.sql.shuffle.partitions"
_CALENDAR_STATE = {_STATE_PARTITIONS: 4}


def keep_leaderboards(
    rows: DataFrame,
    target: str,
    variant: Variant = AS_IS,
    interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Publish the eleven speaker leaderboards to the `leaderboards` table after every batch.

    Per-speaker totals are held in `state_partitions` state stores, one per core by default.
    """

    def write_leaderboards(totals_df: DataFrame, store: TableStore) -> None:
        store.replace(LEADERBOARDS, build_leaderboards(totals_df))

    totals_df = aggregate_scores(clean(rows, variant), SPEAKER_KEYS)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    with temporary_settings(
        rows.sparkSession, {_STATE_PARTITIONS: state_partitions or num_cores}
    ):
        return apply_batches(
            totals_df, target, LEADERBOARDS, write_leaderboards, interval, "complete"
        )


def keep_monthly_shares(
    rows: DataFrame,
    target: str,
    variant: Variant = PROPORTIONAL,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the monthly aggregates changed by each batch into the `monthly_shares` table."""
    key_cols = ["party_name", "month_start"]

    def upsert(updates_df: DataFrame, store: TableStore) -> None:
        updates_df = reliable_checkpoint(updates_df)
        years = collect_partition_values(updates_df, _YEAR_PART)
        unchanged_df = store.read(MONTHLY_SHARES, updates_df.schema, years).join(
            updates_df, key_cols, "anti"
        )
        store.replace_parts(
            MONTHLY_SHARES, unchanged_df.union(updates_df), _YEAR_PART, years
        )

    speeches_df = clean(rows, variant).selectExpr(
        "*", "trunc(speech_day, 'month') AS month_start"
    )
    monthly_df = aggregate_scores(speeches_df, key_cols).selectExpr(
        *key_cols, "speech_count", *AVERAGE_EXPRS
    )
    with temporary_settings(rows.sparkSession, _CALENDAR_STATE):
        return apply_batches(
            monthly_df, target, MONTHLY_SHARES, upsert, interval, "update"
        )


def keep_corrected_summary(
    rows: DataFrame,
    target: str,
    variant: Variant | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each party's monthly counts and means over the current version of every speech.

    A correction retracts the superseded version's contribution, even if it moves the speech to
    another party or month. Each batch commits the versions and `corrected_summary` together.
    Versions are stored in the same table that `upsert` uses, so batch jobs can also apply
    corrections to the target.
    """
    process_batch = partial(write_versions, variant=variant, summarize=True)
    return apply_batches(rows, target, CORRECTED_SUMMARY, process_batch, interval)


def keep_arrival_report(
    rows: DataFrame,
    target: str,
    variant: Variant = AS_IS,
    interval: str | None = None,
    late_after_days: int = 7,
) -> StreamingQuery:
    """Publish read, accepted, skipped and late row counts per arrival day to `arrivals`."""

    def write_report(report_df: DataFrame, store: TableStore) -> None:
        store.replace(ARRIVALS, report_df)

    delays_df = validate_delivery(rows, variant).selectExpr(
        "date(received_at) AS arrival_day",
        "reject_reason",
        "IF(reject_reason IS NULL, datediff(date(received_at), speech_day), NULL) AS delay",
    )
    report_df = aggregate(
        delays_df,
        ["arrival_day"],
        "count(*) AS rows_read",
        "count_if(reject_reason IS NULL) AS rows_accepted",
        "count(reject_reason) AS rows_skipped",
        f"count_if(delay > {late_after_days}) AS late_rows",
        "max(delay) AS max_delay_days",
    )
    with temporary_settings(rows.sparkSession, _CALENDAR_STATE):
        return apply_batches(
            report_df, target, ARRIVALS, write_report, interval, "complete"
        )


def stream_leaderboards(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay all scored speeches and return the eleven leaderboards."""
    return backfill(spark, source, target, AS_IS, keep_leaderboards, LEADERBOARDS)


def stream_monthly_shares(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay all word counts and return mean emotion shares by party and speech month."""
    return backfill(
        spark, source, target, PROPORTIONAL, keep_monthly_shares, MONTHLY_SHARES
    )


def stream_corrected_summary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay all scored speech versions and return each party's monthly counts and means."""
    start_query = partial(keep_corrected_summary, variant=AS_IS)
    return backfill(spark, source, target, AS_IS, start_query, CORRECTED_SUMMARY).drop(
        "exact_sums"
    )


def stream_arrival_monitor(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replay all scored speeches and return the load report per arrival day."""
    return backfill(spark, source, target, AS_IS, keep_arrival_report, ARRIVALS)
