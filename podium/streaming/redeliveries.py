"""Deduplicate redelivered speech versions, no matter how far apart the duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.functions.scores import expand_per_emotion
from podium.functions.text import fingerprint
from podium.plans.corrections import SPEECH_REF_PARTITION
from podium.plans.variants import AS_IS
from podium.schema import EMOTIONS
from podium.sources.store import TableStore, collect_partition_values
from podium.streaming.runner import apply_batches, backfill

VERSIONS = "versions"

# JSON distinguishes null, NaN and the empty string, and adding 0 normalizes -0 to 0. Rows
# without a `speech_ref` include their `row_id`, so they are not treated as duplicates.
_CONTENT_EXPR = (
    "to_json(struct(date, speaker_name, speaker_party_name, text, "
    f"{', '.join(expand_per_emotion('{e} + 0 AS {e}'))}, nvl2(speech_ref, NULL, row_id) AS row_id))"
)


def keep_versions(
    rows: DataFrame, target: str, interval: str | None = None
) -> StreamingQuery:
    """Append the first occurrence of each speech version, as delivered, to the `versions` table.

    The table itself serves as the deduplication state. Unlike streaming `dropDuplicates`, this
    avoids an unbounded state store and removes duplicates map-side, before the shuffle.
    """
    dedup_keys = ["speech_ref", "fingerprint"]

    def append_new_versions(batch: DataFrame, store: TableStore) -> None:
        partitions = collect_partition_values(batch, SPEECH_REF_PARTITION)
        versions_df = batch.selectExpr(
            "speech_ref",
            f"{fingerprint(_CONTENT_EXPR)} AS fingerprint",
            "date AS date_text",
            "speaker_name",
            "speaker_party_name AS party_name",
            "text",
            *EMOTIONS,
        )
        existing_df = store.read(VERSIONS, versions_df.schema, partitions)
        new_df = versions_df.dropDuplicates(dedup_keys).join(
            existing_df, dedup_keys, "anti"
        )
        store.append(VERSIONS, new_df, SPEECH_REF_PARTITION)

    return apply_batches(rows, target, VERSIONS, append_new_versions, interval)


def stream_drop_redeliveries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Return the distinct versions of the scored speeches. A score correction is a new version."""
    return backfill(spark, source, target, AS_IS, keep_versions, VERSIONS).drop(
        "fingerprint"
    )
