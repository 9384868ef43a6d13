"""Build and incrementally load the party, politician and date dimensions.

Dimensions are derived from all delivered rows, including rejected speeches. Names are
matched exactly, and the ids of existing rows never change.
"""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession

from podium.functions.dates import parse_speech_date
from podium.operators.execution import reliable_checkpoint
from podium.operators.joins import lookup_join
from podium.operators.ordering import with_surrogate_ids
from podium.operators.totals import aggregate
from podium.plans.variants import (
    AS_IS,
    FIXED_CALENDAR,
    PROPORTIONAL,
    DateRange,
    union_variants,
)
from podium.schema import DATE_DIM, PARTY, POLITICIAN, TABLES, Table
from podium.sources.store import TableStore
from podium.warehouse import Warehouse, copy_warehouse, open_warehouse

NAME_PAIR = ("speaker_name", "speaker_party_name")

# High-water mark that prevents the ids of deleted speeches from being reused.
LAST_RETIRED_ID = "last_retired_id"

_EPOCH = date(1970, 1, 1)


def calendar(
    spark: SparkSession, start_date: date, end_date: date, id_offset: int = 0
) -> DataFrame:
    """Generate one row per day in the inclusive date range, with ids from `id_offset` + 1."""
    days = spark.range((end_date - start_date).days + 1, numPartitions=1).selectExpr(
        f"id + {id_offset}L + 1 AS id", f"date_add(DATE'{start_date}', int(id)) AS date"
    )
    return days.selectExpr(
        "*", "day(date) AS day", "month(date) AS month", "year(date) AS year"
    )


def get_delivery_date_range(delivery: DataFrame) -> DateRange | None:
    """Return the earliest and latest dates in a delivery, or None if no date can be parsed."""
    min_date, max_date = (
        _parse_dates(delivery).selectExpr("min(date)", "max(date)").first()
    )
    return min_date and (min_date, max_date)


def get_party_names(df: DataFrame) -> DataFrame:
    return (
        df.selectExpr("speaker_party_name AS name")
        .filter("name IS NOT NULL")
        .distinct()
    )


def get_name_pairs(df: DataFrame) -> DataFrame:
    pairs = df.selectExpr("speaker_name AS name", "speaker_party_name AS party_name")
    return pairs.filter("name IS NOT NULL AND party_name IS NOT NULL").distinct()


class DimensionLoader:
    """Adds a delivery's new parties, politicians and dates to a store, without publishing.

    New ids are greater than all existing ids and all foreign keys referencing the table, so an
    orphaned foreign key cannot accidentally match a new row. Finding the speeches' foreign keys
    requires a scan; pass `scan_speeches=False` to skip it when they are all known to resolve.
    """

    def __init__(self, store: TableStore, scan_speeches: bool = True):
        self._store = store
        tables_to_scan = (
            TABLES if scan_speeches else ("party", "politician", "date_dim")
        )
        self._stored = {
            name: store.read(name) for name in tables_to_scan if name in store.tables
        }
        self._extents = _extents(self._stored)

    def last_id(self, table_name: str) -> int:
        """Return the highest id in use for the table before this delivery, floored at 0."""
        return (
            max(self._extents[table_name].highest, 0)
            if table_name in self._extents
            else 0
        )

    def last_speech_id(self) -> int:
        """Return the highest id used by a speech or score row, including retired ids."""
        last_retired_id = self._store.marks.get(LAST_RETIRED_ID, 0)
        return max(
            self.last_id("speech"), self.last_id("speech_score"), last_retired_id
        )

    def add_parties(self, df: DataFrame) -> None:
        self._add_unseen(PARTY, get_party_names(df))

    def add_politicians(self, df: DataFrame) -> None:
        """Insert new (speaker, party) pairs, adding any missing parties first."""
        self.add_parties(df)
        parties = self._store.read("party").toDF("party", "party_name")
        pairs = get_name_pairs(df).join(parties, "party_name")
        self._add_unseen(POLITICIAN, pairs.drop("party_name"))

    def add_days(self, date_range: DateRange | None) -> None:
        """Extend the date dimension to cover `date_range` and its existing dates without gaps."""
        bounds = list(date_range or ())
        existing_day_count = 0
        if extent := self._extents.get("days"):
            bounds += [
                _EPOCH + timedelta(extent.lowest),
                _EPOCH + timedelta(extent.highest),
            ]
            existing_day_count = extent.row_count
        if bounds and existing_day_count <= (max(bounds) - min(bounds)).days:
            all_days = calendar(
                self._store.spark, min(bounds), max(bounds), self.last_id("date_dim")
            )
            self._store.append(
                "date_dim", self._unseen(DATE_DIM, all_days).select(*DATE_DIM.columns)
            )

    def with_keys(self, speeches: DataFrame) -> DataFrame:
        """Add the `speaker` and `speech_date` foreign keys, which are null for unmatched rows."""
        warehouse = Warehouse.in_store(self._store)
        days = warehouse.table("date_dim").selectExpr(
            "id AS speech_date", "date AS speech_day"
        )
        parties = warehouse.table("party").toDF("party", "party_name")
        speakers = warehouse.table("politician").toDF(
            "speaker", "speaker_name", "party"
        )
        join_keys = ["speaker_name", "party"]
        if "politician" in self._stored:
            # Parquet does not enforce uniqueness, so deduplicate speakers to avoid join fan-out.
            speakers = aggregate(speakers, join_keys, "min(speaker) AS speaker")
        with_date_key = speeches.join(days, "speech_day", "left")
        return lookup_join(
            with_date_key.join(parties, "party_name", "left"),
            speakers,
            join_keys,
            "left",
        )

    def _add_unseen(self, table: Table, natural_keys: DataFrame) -> None:
        new_rows = with_surrogate_ids(
            self._unseen(table, natural_keys), table.unique, self.last_id(table.name)
        )
        self._store.append(table.name, new_rows)

    def _unseen(self, table: Table, df: DataFrame) -> DataFrame:
        existing = self._stored.get(table.name)
        return df if existing is None else df.join(existing, list(table.unique), "anti")


def _extents(tables: Mapping[str, DataFrame]) -> dict[str, Row]:
    """Compute each table's used id range and the calendar's date range (`days`) in one job."""
    scans = []
    for name, df in tables.items():
        exprs = {
            name: "id",
            **{parent: key for key, parent in TABLES[name].parents.items()},
        }
        if name == "date_dim":
            exprs["days"] = "bigint(unix_date(date))"
        stack_args = ", ".join(f"'{label}', {expr}" for label, expr in exprs.items())
        scans.append(
            df.selectExpr(f"stack({len(exprs)}, {stack_args}) AS (label, value)")
        )
    if not scans:
        return {}
    extents = aggregate(
        reduce(DataFrame.union, scans).filter("value IS NOT NULL"),
        ["label"],
        "min(value) AS lowest",
        "max(value) AS highest",
        "count(*) AS row_count",
    )
    return {row.label: row for row in extents.collect()}


def party_dim(spark: SparkSession, source: str) -> DataFrame:
    """Build each variant's party dimension from its delivery."""
    return union_variants(lambda variant: _build_parties(variant.read(spark, source)))


def politician_dim(spark: SparkSession, source: str) -> DataFrame:
    """Build each variant's politician dimension: one row per speaker and party, with `party_id`."""

    def build_politicians(delivery: DataFrame) -> DataFrame:
        pairs = delivery.select(*NAME_PAIR).distinct()
        parties = _build_parties(pairs).toDF("party_id", "party_name")
        joined = get_name_pairs(pairs).join(parties, "party_name")
        return with_surrogate_ids(
            joined.select("name", "party_id", "party_name"), ["name", "party_id"]
        )

    return union_variants(
        lambda variant: build_politicians(variant.read(spark, source))
    )


def calendar_from_data(spark: SparkSession, source: str) -> DataFrame:
    """Build the as-is calendar over the delivery's date range, falling back to the fixed range."""
    return calendar(
        spark, *(get_delivery_date_range(AS_IS.read(spark, source)) or FIXED_CALENDAR)
    )


def calendar_fixed(
    spark: SparkSession, source: str, date_range: DateRange = FIXED_CALENDAR
) -> DataFrame:
    """Build the proportional variant's calendar, with the number of delivered rows per day."""
    counts = aggregate(
        _parse_dates(PROPORTIONAL.read(spark, source)), ["date"], "count(*) AS rows"
    )
    days_with_counts = calendar(spark, *date_range).join(counts, "date", "left")
    return days_with_counts.selectExpr(
        *DATE_DIM.columns, "coalesce(rows, 0) AS delivered_rows"
    )


def merge_parties(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the scored delivery's new parties into `target` or a copy of the stored table."""
    store = TableStore(spark, target or copy_warehouse(spark, source, tables=["party"]))
    DimensionLoader(store).add_parties(AS_IS.read(spark, source))
    store.publish()
    return _with_stored_id(store, source, "party")


def merge_politicians(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the scored delivery's new speakers into `target` or a copy of the stored tables."""
    target = target or copy_warehouse(spark, source, tables=["party", "politician"])
    store = TableStore(spark, target)
    pairs = reliable_checkpoint(AS_IS.read(spark, source).select(*NAME_PAIR).distinct())
    DimensionLoader(store).add_politicians(pairs)
    store.publish()
    parties = store.read("party").toDF("party", "party_name")
    merged = _with_stored_id(store, source, "politician").join(parties, "party", "left")
    return merged.selectExpr(
        "id", "name", "party_name", "stored_id", "stored_id IS NULL AS is_new"
    )


def merge_calendar(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the scored delivery's date range into `target` or a copy of the stored calendar."""
    store = TableStore(
        spark, target or copy_warehouse(spark, source, tables=["date_dim"])
    )
    DimensionLoader(store).add_days(get_delivery_date_range(AS_IS.read(spark, source)))
    store.publish()
    return _with_stored_id(store, source, "date_dim")


def _parse_dates(delivery: DataFrame) -> DataFrame:
    return delivery.selectExpr(f"{parse_speech_date('date')} AS date")


def _build_parties(df: DataFrame) -> DataFrame:
    return with_surrogate_ids(get_party_names(df), PARTY.unique)


def _with_stored_id(store: TableStore, source: str, table_name: str) -> DataFrame:
    stored_ids = (
        open_warehouse(store.spark, source)
        .table(table_name)
        .selectExpr("id", "id AS stored_id")
    )
    return store.read(table_name).join(stored_ids, "id", "left")
