"""Upsert redelivered and corrected speeches, tracking the current version of each.

Each batch appends new versions to `speech_versions` and the keys of the versions they supersede
to `replaced_versions`. Stored text is not read or rewritten until `drop_replaced_versions` runs.
The same changes are applied to `corrected_summary`, if the store has one.
"""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from podium.operators.execution import (
    run_concurrently,
    new_scratch_path,
    stage_to_parquet,
)
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.plans.corrected_summary import (
    CORRECTED_SUMMARY,
    SUMMED_COLUMNS,
    update_summary,
)
from podium.plans.screening import clean
from podium.plans.variants import AS_IS, Variant, register_variant
from podium.sources.store import TableStore, collect_partition_values
from podium.warehouse import SPEECH_COLUMNS

SPEECH_VERSIONS = "speech_versions"
REPLACED_VERSIONS = "replaced_versions"

# Sources assign `speech_ref` chronologically, so a batch touches few ranges of about a million
# refs. Mapping the ranges to 4,096 partitions caps the directory count for any distribution.
SPEECH_REF_PARTITION = "pmod(shiftright(coalesce(speech_ref, -1), 20), 4096)"

_KEY = ["speech_ref", "version"]
_VERSION_EXPR = (
    f"struct(received_at, row_id, xxhash64({', '.join(SPEECH_COLUMNS)}) AS content)"
)
_LATEST_VERSION_EXPR = f"max(struct(version, {', '.join(SUMMED_COLUMNS)}))"


def upsert(
    batch: DataFrame,
    store: TableStore,
    variant: Variant | None = None,
    summarize: bool = False,
) -> None:
    """Upsert and publish a batch, writing only new or updated speeches.

    The current version has the latest `received_at`, then the highest `row_id`. A content hash
    breaks any remaining ties, so upserts are idempotent and independent of batch order.
    `summarize` initializes the monthly summary, which every later batch then updates.
    """
    store.refresh()
    write_versions(batch, store, variant, summarize)
    store.publish()


def write_versions(
    batch: DataFrame,
    store: TableStore,
    variant: Variant | None = None,
    summarize: bool = False,
) -> None:
    """Write a batch as described in `upsert`, without publishing."""
    incoming = clean(batch, register_variant(store, variant)).filter(
        "speech_ref IS NOT NULL"
    )
    incoming = incoming.selectExpr(
        "speech_ref", f"{_VERSION_EXPR} AS version", *SPEECH_COLUMNS
    )
    latest = stage_to_parquet(
        aggregate(incoming, ["speech_ref"], f"{_LATEST_VERSION_EXPR} AS new"), "newest"
    )
    existing = store.read(
        SPEECH_VERSIONS,
        incoming.schema,
        collect_partition_values(latest, SPEECH_REF_PARTITION),
    )
    current = aggregate(
        existing.join(latest, "speech_ref", "semi"),
        ["speech_ref"],
        f"{_LATEST_VERSION_EXPR} held",
    )
    upserts = latest.join(current, "speech_ref", "left")
    upserts = stage_to_parquet(
        upserts.filter("held IS NULL OR new.version > held.version"), "winners"
    )
    inserted = upserts.selectExpr("speech_ref", "new.*", "1 AS weight")
    replaced = upserts.filter("held IS NOT NULL").selectExpr(
        "speech_ref", "held.*", "-1 AS weight"
    )
    new_versions = lookup_join(
        incoming, inserted.select(_KEY), _KEY, "semi"
    ).dropDuplicates(["speech_ref"])
    writes = [
        partial(store.append, SPEECH_VERSIONS, new_versions, SPEECH_REF_PARTITION),
        partial(store.append, REPLACED_VERSIONS, replaced.select(_KEY)),
    ]
    if summarize or CORRECTED_SUMMARY in store.tables:
        changes = inserted.union(replaced).select(*SUMMED_COLUMNS, "weight")
        if CORRECTED_SUMMARY not in store.tables and SPEECH_VERSIONS in store.tables:
            changes = changes.union(
                read_current_speeches(store).selectExpr(*SUMMED_COLUMNS, "1")
            )
        writes.append(partial(update_summary, store, changes))
    run_concurrently(store.spark, *writes)


def read_current_speeches(store: TableStore) -> DataFrame:
    """Return the current version of every upserted speech."""
    current = store.read(SPEECH_VERSIONS).join(
        store.read(REPLACED_VERSIONS), _KEY, "anti"
    )
    return current.select(
        "speech_ref", "version.received_at", "version.row_id", *SPEECH_COLUMNS
    )


def drop_replaced_versions(store: TableStore) -> None:
    """Remove replaced versions by rewriting the affected partitions, without publishing."""
    replaced = store.read(REPLACED_VERSIONS)
    partitions = collect_partition_values(replaced, SPEECH_REF_PARTITION)
    current = store.read(SPEECH_VERSIONS, parts=partitions).join(replaced, _KEY, "anti")
    store.replace_parts(SPEECH_VERSIONS, current, SPEECH_REF_PARTITION, partitions)
    store.replace(REPLACED_VERSIONS, replaced.limit(0))


def upsert_corrections(
    spark: SparkSession, source: str, target: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Upsert all scored speeches in consecutive batches and return each speech's latest version."""
    store = TableStore(spark, target or new_scratch_path(spark, "corrections"))
    delivery = AS_IS.read(spark, source)
    min_id, max_id = delivery.selectExpr("min(row_id)", "max(row_id)").fillna(0).first()
    bounds = [
        min_id + (max_id - min_id + 1) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, stop in pairwise(bounds):
        upsert(delivery.filter(f"row_id BETWEEN {start} AND {stop - 1}"), store, AS_IS)
    return read_current_speeches(store).drop("received_at")
