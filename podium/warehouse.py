"""The five-table warehouse and the base joins shared by all reports.

party <-- politician <-- speech --> date_dim
                           +------> speech_score
"""

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from podium.operators.execution import run_concurrently, new_scratch_path
from podium.schema import EMOTIONS, SPEECH, TABLES
from podium.sources.store import TableStore, is_store
from podium.sources.tables import read_table

# Human-readable columns of a speech, with all foreign keys resolved.
SPEECH_COLUMNS = ("speech_day", "speaker_name", "party_name", "text", *EMOTIONS)

# Score columns denormalized into `speech` to avoid a join, and the store metadata flag indicating
# that they are null for speeches without a score row.
DENORMALIZED_SCORE_COLUMNS = dict.fromkeys(EMOTIONS, "float")
HAS_UNSCORED_SPEECHES = "some_unscored"

# Store metadata key that records how a warehouse's scores were loaded.
VARIANT = "variant"


class Warehouse:
    """The five warehouse tables, loaded lazily by name through `read`.

    The joins use no broadcast hints. Each dimension is joined separately, so Spark can use its
    actual size to choose between a broadcast join and a shuffle join that splits skewed keys.

    `read_scored` returns `speech` with its five denormalized score columns, if the loads stored
    them. This lets reports skip the only join between two large tables.
    """

    def __init__(
        self,
        read: Callable[[str], DataFrame],
        read_scored: Callable[[str], DataFrame | None] = lambda how: None,
    ):
        self.table = cache(read)
        self._scored = cache(read_scored)

    @classmethod
    def in_store(
        cls, store: TableStore, speech_folders: list[str] | None = None
    ) -> "Warehouse":
        """Open a store's five tables, optionally limiting speeches to the given folders."""

        def scan_speeches(schema: str) -> DataFrame:
            folders = (
                store.folders("speech") if speech_folders is None else speech_folders
            )
            return store.scan("speech", folders, schema)

        def read(name: str) -> DataFrame:
            schema = TABLES[name].schema
            return (
                scan_speeches(schema) if name == "speech" else store.read(name, schema)
            )

        def read_scored(how: str) -> DataFrame | None:
            if not has_denormalized_scores(store):
                return None
            df = scan_speeches(
                ", ".join(
                    [SPEECH.schema, *map(" ".join, DENORMALIZED_SCORE_COLUMNS.items())]
                )
            )
            drop_unscored = how == "inner" and HAS_UNSCORED_SPEECHES in store.marks
            return df.filter(f"{EMOTIONS[0]} IS NOT NULL") if drop_unscored else df

        return cls(read, read_scored)

    def narrowed(self, speech_filter: Callable[[DataFrame], DataFrame]) -> "Warehouse":
        """Return a view of this warehouse with `speech_filter` applied to its speeches."""

        def apply_filter(df: DataFrame | None) -> DataFrame | None:
            return None if df is None else speech_filter(df).select(df.columns)

        return Warehouse(
            lambda name: (
                apply_filter(self.table(name)) if name == "speech" else self.table(name)
            ),
            lambda how: apply_filter(self._scored(how)),
        )

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a view with the given tables overridden, e.g. with a single year's speeches."""
        return Warehouse(
            lambda name: tables[name] if name in tables else self.table(name),
            lambda how: (
                None
                if tables.keys() & {"speech", "speech_score"}
                else self._scored(how)
            ),
        )

    def speeches(self) -> DataFrame:
        return self.table("speech").withColumnRenamed("id", "speech_id")

    def scored_speeches(self, how: str = "inner") -> DataFrame:
        if (scored_df := self._scored(how)) is not None:
            return scored_df.withColumnRenamed("id", "speech_id")
        return self.with_scores(self.speeches(), how)

    def with_scores(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join on `score_id` to add the five score columns."""
        scores_df = self.table("speech_score").withColumnRenamed("id", "score_id")
        return df.join(scores_df, "score_id", how)

    def with_day(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join on `speech_date` to add `speech_day`, `year` and `month`."""
        dates_df = self.table("date_dim").selectExpr(
            "id AS speech_date", "date AS speech_day", "year", "month"
        )
        return df.join(dates_df, "speech_date", how)

    def with_speaker(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join on `speaker` to add `speaker_name` and `party_name` (null if there is no party)."""
        politicians_df = self.table("politician").selectExpr(
            "id AS speaker", "name AS speaker_name", "party"
        )
        parties_df = self.table("party").selectExpr("id AS party", "name AS party_name")
        return df.join(politicians_df, "speaker", how).join(parties_df, "party", "left")

    def with_known_speaker(self, df: DataFrame) -> DataFrame:
        """Keep the rows whose `speaker` exists in the politician table."""
        return df.join(
            self.table("politician").selectExpr("id AS speaker"), "speaker", "semi"
        )

    def flat_speeches(self) -> DataFrame:
        """Return all speeches left-joined to every dimension. Unmatched keys yield nulls."""
        return self.with_speaker(
            self.with_day(self.scored_speeches("left"), "left"), "left"
        )


WarehouseSource = str | Warehouse


def has_denormalized_scores(store: TableStore) -> bool:
    return DENORMALIZED_SCORE_COLUMNS.keys() <= store.extras("speech").keys()


def open_warehouse(spark: SparkSession, source: WarehouseSource) -> Warehouse:
    """Open a table store written by a load, or a folder of `<name>.parquet` tables."""
    if isinstance(source, Warehouse):
        return source
    if is_store(spark, source):
        return Warehouse.in_store(TableStore(spark, source))
    return Warehouse(lambda name: read_table(spark, source, name, TABLES[name].schema))


def copy_warehouse(
    spark: SparkSession,
    source: WarehouseSource,
    target: str | None = None,
    tables: Sequence[str] = tuple(TABLES),
    database: str | None = None,
) -> str:
    """Publish a writable copy of the tables and return its path (a scratch folder by default)."""
    warehouse = open_warehouse(spark, source)
    store = TableStore(spark, target or new_scratch_path(spark, "warehouse"), database)
    if set(tables) == set(TABLES):
        store.start_afresh()
    if isinstance(source, str) and (
        variant := TableStore(spark, source).marks.get(VARIANT)
    ):
        store.marks[VARIANT] = variant
    run_concurrently(
        spark, *(partial(store.replace, name, warehouse.table(name)) for name in tables)
    )
    store.publish()
    return store.root
