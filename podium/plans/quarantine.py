"""Recovery of quarantined speeches that were rejected only because their party was missing."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.execution import new_scratch_path, stage_to_parquet
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.plans.dimensions import DimensionLoader
from podium.plans.enforcement import enforce_constraints
from podium.plans.intake import (
    DeliveryIngestor,
    get_quarantine_table_name,
    get_quarantine_tables,
)
from podium.plans.load import load_table, read_stored_speeches
from podium.plans.screening import validate_delivery
from podium.plans.variants import (
    AS_IS,
    PROPORTIONAL,
    Variant,
    register_variant,
    get_stored_variant,
)
from podium.sources.store import TableStore
from podium.warehouse import SPEECH_COLUMNS, Warehouse

RECOVERED_ROWS = "recovered_rows"

_RECOVERED_SCHEMA = (
    "delivery string, row_id bigint, donor_row_id bigint, speech_id bigint"
)
_SPEAKER_DAY_KEYS = ["speaker_name", "speech_day"]


def recover_parties(store: TableStore, variant: Variant | None = None) -> None:
    """Load each quarantined row that lacks only a party, if one can be imputed from a donor.

    The donor is the same speaker's speech that is nearest by date, with ties broken by lowest id.
    Recovered speeches are never donors. The `recovered_rows` table records each donor. It is
    published atomically with the speeches and quarantine, so the job is safe to interrupt or rerun.

    The quarantines of the full load, all appends and the inbox are replayed, each with its original
    validation settings. `variant` is required only if the warehouse has not recorded its own.
    """
    store.refresh()
    register_variant(store, variant)
    candidates = _read_recovery_candidates(store)
    lookup_keys = reduce(
        DataFrame.union, (df.select(_SPEAKER_DAY_KEYS) for df in candidates.values())
    )
    donors = stage_to_parquet(
        _find_nearest_donors(lookup_keys.dropna(), store).dropna(), "donors"
    )
    recoverable = [
        name
        for name in candidates
        if not candidates[name].join(donors, _SPEAKER_DAY_KEYS).isEmpty()
    ]
    if not recoverable:
        return
    last_id = DimensionLoader(store).last_speech_id()
    for name in recoverable:
        df = stage_to_parquet(
            lookup_join(candidates[name], donors, _SPEAKER_DAY_KEYS, "left"), "replayed"
        )
        last_id = _load_recovered_rows(store, name, df.drop("speech_day"), last_id)
    enforce_constraints(store, "recovery")
    store.publish()


def recovered_rows(store: TableStore) -> DataFrame:
    """Read each recovered row's `delivery` and `row_id`, with its donor's and its own speech id."""
    return store.read(RECOVERED_ROWS, _RECOVERED_SCHEMA)


def replay_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load the scored speeches if the target is empty, then replay its quarantine.

    Each rejected row is either 'recovered', and returned with its donor and the stored speech, or
    stays quarantined with the outcome 'no_donor' or 'other_fault'.
    """
    return _replay(spark, source, target, AS_IS)


def replay_proportional_quarantine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Like `replay_quarantine`, but recover word counts as shares, and only within the calendar."""
    return _replay(spark, source, target, PROPORTIONAL)


def _replay(
    spark: SparkSession, source: str, target: str | None, variant: Variant
) -> DataFrame:
    store = TableStore(spark, target or new_scratch_path(spark, "warehouse"))
    if not store.tables:
        load_table(spark, source, store.root, variant)
    recover_parties(store)
    speeches = recovered_rows(store).join(
        read_stored_speeches(spark, store.root), "speech_id"
    )
    recovered = speeches.selectExpr(
        "row_id", "'recovered' AS outcome", "donor_row_id", *SPEECH_COLUMNS
    )
    outcome_expr = "nvl2(speech_day, 'no_donor', 'other_fault') AS outcome"
    unrecovered = (
        df.selectExpr("row_id", outcome_expr)
        for df in _read_recovery_candidates(store).values()
    )
    return recovered.unionByName(
        reduce(DataFrame.union, unrecovered), allowMissingColumns=True
    )


def _read_recovery_candidates(store: TableStore) -> dict[str, DataFrame]:
    """Read each delivery's quarantine, with `speech_day` set on the rows that lack only a party."""
    if not (tables := get_quarantine_tables(store)):
        raise LookupError(f"{store.root} has no quarantine")
    return {
        name: _with_day_if_recoverable(
            store.read(table), get_stored_variant(store, name)
        )
        for name, table in tables.items()
    }


def _load_recovered_rows(
    store: TableStore, delivery: str, df: DataFrame, last_id: int
) -> int:
    """Load the rows of one quarantine that have a `donor`, and return the last id assigned."""
    imputed_df = df.filter("donor IS NOT NULL").withColumn(
        "speaker_party_name", df.donor.party_name
    )
    # Restore the delivery's column names, which may use different casing.
    delivery_df = imputed_df.toDF(*df.columns).drop("donor", "reject_reason")
    ingestor = DeliveryIngestor(delivery_df, get_stored_variant(store, delivery))
    offset = last_id + 1 - ingestor.tally.first_row_id
    store.replace(
        get_quarantine_table_name(delivery), df.filter("donor IS NULL").drop("donor")
    )
    ingestor.write(store, DimensionLoader(store, scan_speeches=False), offset, delivery)
    id_exprs = (
        "bigint(row_id) row_id",
        "donor.speech_id donor_row_id",
        f"row_id + {offset}L speech_id",
    )
    store.append(
        RECOVERED_ROWS,
        imputed_df.select(F.lit(delivery).alias("delivery"), *map(F.expr, id_exprs)),
    )
    return ingestor.tally.last_row_id + offset


def _with_day_if_recoverable(quarantine: DataFrame, variant: Variant) -> DataFrame:
    """Add `speech_day` to the rows that a load would accept if they had any party."""
    candidates = quarantine.selectExpr("* EXCEPT (reject_reason)", "struct(*) AS kept")
    validated_df = validate_delivery(
        candidates.fillna("", "speaker_party_name"), variant
    )
    is_recoverable = "reject_reason IS NULL AND kept.speaker_party_name IS NULL"
    return validated_df.selectExpr(
        "kept.*", f"IF({is_recoverable}, speech_day, NULL) AS speech_day"
    )


def _find_nearest_donors(lookup_keys: DataFrame, store: TableStore) -> DataFrame:
    """Find the `donor` for each given speaker and day. Windows run over daily aggregates, not speeches."""
    warehouse = Warehouse.in_store(store)
    speeches = warehouse.speeches().join(recovered_rows(store), "speech_id", "anti")
    donor_pool = warehouse.with_speaker(warehouse.with_day(speeches)).filter(
        "party_name IS NOT NULL"
    )
    donor_pool = donor_pool.selectExpr(
        *_SPEAKER_DAY_KEYS, "struct(speech_id, party_name, speech_day) AS offer"
    )
    combined_df = donor_pool.unionByName(lookup_keys, allowMissingColumns=True)
    per_day = aggregate(
        combined_df,
        _SPEAKER_DAY_KEYS,
        "min(offer) AS offer",
        "any(offer IS NULL) AS wanted",
    )
    nearest = (
        "last(offer, true) OVER (PARTITION BY speaker_name ORDER BY speech_day {})"
    )
    neighbors = per_day.selectExpr(
        "*", f"array({nearest.format('ASC')}, {nearest.format('DESC')}) sides"
    )
    sort_key = "struct(abs(datediff(o.speech_day, speech_day)) AS gap, o AS offer)"
    donor_expr = (
        f"array_min(transform(array_compact(sides), o -> {sort_key})).offer AS donor"
    )
    return neighbors.filter("wanted").selectExpr(*_SPEAKER_DAY_KEYS, donor_expr)
