"""Monthly speech counts and mean scores per party, maintained incrementally from row changes."""

from pyspark.sql import DataFrame

from podium.functions.scores import expand_per_emotion
from podium.operators.exact_sums import exact_sums, merge_exact_sums, exact_total_sql
from podium.operators.execution import stage_to_parquet
from podium.schema import EMOTIONS
from podium.sources.store import TableStore, collect_partition_values

CORRECTED_SUMMARY = "corrected_summary"

# Columns of a speech version that are needed to update the summary.
SUMMED_COLUMNS = ("party_name", "speech_day", *EMOTIONS)

_GROUP_KEYS = ["party_name", "month_start"]
_YEAR_PARTITION = "year(month_start)"


def update_summary(store: TableStore, changes: DataFrame) -> None:
    """Apply inserts (`weight` 1) and retractions (`weight` -1) to the summary without publishing.

    Each group stores its `exact_sums`, so unchanged speeches are not read. Groups with no
    remaining speeches are dropped. Only year partitions with a changed group are rewritten.
    """
    speeches = changes.selectExpr(
        "*", "trunc(speech_day, 'month') AS month_start", "1 AS speeches"
    )
    deltas = stage_to_parquet(
        exact_sums(speeches, _GROUP_KEYS, ["speeches", *EMOTIONS], "weight"), "deltas"
    )
    years = collect_partition_values(deltas, _YEAR_PARTITION)
    existing = store.read(CORRECTED_SUMMARY, _with_means(deltas).schema, years)
    previous_sums = existing.join(deltas, _GROUP_KEYS, "semi").select(deltas.columns)
    updated_groups = _with_means(
        merge_exact_sums(previous_sums.union(deltas), _GROUP_KEYS)
    )
    summary = existing.join(deltas, _GROUP_KEYS, "anti").union(updated_groups)
    store.replace_parts(CORRECTED_SUMMARY, summary, _YEAR_PARTITION, years)


def read_summary(store: TableStore) -> DataFrame:
    """Return `speech_count` and the five mean emotion scores per `party_name` and `month_start`."""
    return store.read(CORRECTED_SUMMARY).drop("exact_sums")


def _with_means(sums: DataFrame) -> DataFrame:
    count_expr = f"bigint({exact_total_sql('speeches')}) AS speech_count"
    mean_exprs = expand_per_emotion(
        exact_total_sql("{e}") + " / speech_count AS average_{e}"
    )
    return sums.selectExpr("*", count_expr).selectExpr(
        *_GROUP_KEYS, "speech_count", *mean_exprs, "exact_sums"
    )
