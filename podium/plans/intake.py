"""Ingestion of deliveries into the warehouse, shared by full loads, appends and streams.

A delivery is parsed twice: first without its text to collect names and dates, then in full to
write it. A single write outputs both the speeches and the rejected rows, and observes their counts.
"""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql import functions as F

from podium.operators.execution import run_concurrently, stage_to_parquet
from podium.operators.totals import aggregate
from podium.plans.dimensions import NAME_PAIR, DimensionLoader
from podium.plans.periods import record_folder_date_range
from podium.plans.screening import (
    RAW_COLUMNS_EXPR,
    validate_delivery,
    build_score_exprs,
)
from podium.plans.variants import DateRange, Variant
from podium.schema import EMOTIONS, SPEECH, SPEECH_SCORE
from podium.sources.store import TableStore
from podium.warehouse import DENORMALIZED_SCORE_COLUMNS

REJECTED_ROWS = "rejected_rows"
SPEECH_FILES = "speech_files"
SPEECH_FILES_SCHEMA = "speech_id bigint, delivery string, file_name string"

# Names of the deliveries that are not appends.
FULL_LOAD, INBOX = "load", "inbox"

# Profile metric -> (per-speaker aggregate, rollup across speakers).
_PROFILE_AGGREGATES = {
    "rows_seen": ("count(*)", "coalesce(sum({}), 0)"),
    "unreadable_dates": ("count(date) - count(speech_day)", "coalesce(sum({}), 0)"),
    "first_day": ("min(speech_day)", "string(min({}))"),
    "last_day": ("max(speech_day)", "string(max({}))"),
    "first_row_id": ("min(row_id)", "coalesce(min({}), 1)"),
    "last_row_id": ("max(row_id)", "coalesce(max({}), 0)"),
}

# Observed in the write's final stage, where Spark counts a retried task only once.
_OBSERVED_METRICS = (
    "count(*) AS rows_read",
    "count(rejected) AS rows_skipped",
    "count_if(score_total = 0) AS zero_sum_rows",
    "count_if(rejected IS NULL AND (speaker IS NULL OR speech_date IS NULL)) AS unresolved",
)


class WriteMetrics(NamedTuple):
    """Row counts for a written delivery. `zero_sum_rows` includes skipped rows."""

    rows_read: int
    rows_skipped: int
    zero_sum_rows: int

    @property
    def speeches_inserted(self) -> int:
        return self.rows_read - self.rows_skipped


class DeliveryChangedError(RuntimeError):
    """Raised when a delivery's rows change between profiling and writing."""


def get_quarantine_table_name(delivery: str) -> str:
    """Return the name of a delivery's quarantine table, which keeps that delivery's schema."""
    return REJECTED_ROWS if delivery == FULL_LOAD else f"{REJECTED_ROWS}_{delivery}"


def get_quarantine_tables(store: TableStore) -> dict[str, str]:
    """Return the quarantine table of every ingested delivery, keyed by delivery name."""
    names = [
        FULL_LOAD,
        *(table.removeprefix(f"{REJECTED_ROWS}_") for table in store.tables),
    ]
    return {
        name: get_quarantine_table_name(name)
        for name in names
        if get_quarantine_table_name(name) in store.tables
    }


class DeliveryIngestor:
    """Ingests one delivery. The constructor validates and profiles it without writing any table.

    A single scan, which skips the text, aggregates the delivery to one row per speaker. The
    profile (`tally`) is observed in the same pass, and all three dimensions derive from those rows.
    """

    def __init__(self, delivery: DataFrame, variant: Variant):
        self.variant = variant
        self.screened = validate_delivery(delivery, variant)
        speaker_exprs = (
            f"{expr} AS {name}" for name, (expr, _) in _PROFILE_AGGREGATES.items()
        )
        rollup_exprs = (
            f"{template.format(name)} AS {name}"
            for name, (_, template) in _PROFILE_AGGREGATES.items()
        )
        speakers = aggregate(self.screened, NAME_PAIR, *speaker_exprs)
        observation = Observation()
        self._speakers = stage_to_parquet(
            speakers.observe(observation, *map(F.expr, rollup_exprs)), "speakers"
        )
        self.tally = Row(**observation.get)

    @property
    def spoken_days(self) -> DateRange | None:
        """The earliest and latest parsed speech dates, or None if there are none."""
        bounds = self.tally.first_day, self.tally.last_day
        return tuple(map(date.fromisoformat, bounds)) if all(bounds) else None

    @property
    def days(self) -> DateRange | None:
        """The range that the date dimension must cover for this delivery."""
        return self.variant.calendar or self.spoken_days

    def write(
        self,
        store: TableStore,
        dimensions: DimensionLoader,
        id_offset: int = 0,
        name: str = FULL_LOAD,
        default_days: DateRange | None = None,
    ) -> WriteMetrics:
        """Append the delivery to the store's tables under `name`, without publishing them.

        A speech and its score row both get the id `row_id + id_offset`, so the two tables stay
        consistent across task retries without a join. Scores are first written denormalized with
        their speeches, where reports can read them, and then copied to their own table. The same
        applies to rejected rows, and to each speech's `file_name` if the delivery has one.
        """
        run_concurrently(
            store.spark,
            lambda: dimensions.add_politicians(self._speakers),
            lambda: dimensions.add_days(self.days or default_days),
        )
        observation = Observation()
        has_file_name = "file_name" in self.screened.columns
        keyed = dimensions.with_keys(self._routed(id_offset, has_file_name))
        output_df = keyed.observe(observation, *map(F.expr, _OBSERVED_METRICS)).select(
            *SPEECH.columns, *EMOTIONS, *["file_name"] * has_file_name, "rejected"
        )
        folders = store.write(
            "speech", output_df.selectExpr("*", "rejected IS NULL AS kept"), "kept"
        )
        metrics = observation.get
        if metrics.pop("unresolved") or metrics["rows_read"] != self.tally.rows_seen:
            raise DeliveryChangedError(
                "The delivery changed while it was being loaded; run again"
            )

        accepted_folders = [
            folder for folder in folders if folder.endswith("kept=true")
        ]
        store.adopt(
            "speech", accepted_folders, SPEECH.schema, DENORMALIZED_SCORE_COLUMNS
        )
        for folder in accepted_folders:
            record_folder_date_range(store, folder, self.spoken_days)
        speeches = store.scan("speech", accepted_folders, output_df.schema)
        rejected_df = store.scan(
            "speech",
            [f for f in folders if f not in accepted_folders],
            output_df.schema,
        )
        derived_tables = {
            "speech_score": speeches.select(*SPEECH_SCORE.columns),
            get_quarantine_table_name(name): rejected_df.select("rejected.*"),
        }
        if has_file_name:
            lineage_df = speeches.select("id", F.lit(name), "file_name")
            derived_tables[SPEECH_FILES] = lineage_df.toDF(
                "speech_id", "delivery", "file_name"
            )
        run_concurrently(
            store.spark,
            *(partial(store.append, *table) for table in derived_tables.items()),
        )
        return WriteMetrics(**metrics)

    def _routed(self, id_offset: int, has_file_name: bool) -> DataFrame:
        """Project every row to speech columns. Rejected rows keep their raw values in `rejected`."""
        return self.screened.selectExpr(
            *(f"row_id + {id_offset}L AS {key}" for key in ("id", "score_id")),
            "speaker_name",
            "speaker_party_name AS party_name",
            "speech_day",
            "IF(reject_reason IS NULL, string(text), NULL) AS text",
            *build_score_exprs(self.variant),
            "score_total",
            *["string(file_name) AS file_name"] * has_file_name,
            f"IF(reject_reason IS NULL, NULL, struct({RAW_COLUMNS_EXPR})) AS rejected",
        )
