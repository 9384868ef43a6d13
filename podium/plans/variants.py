"""The two load variants, defined as configurations of a single load pipeline."""

from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from podium.functions.dates import parse_date_prefix
from podium.schema import DELIVERY_SCHEMA
from podium.sources.store import TableStore
from podium.sources.tables import read_table
from podium.warehouse import VARIANT

DateRange = tuple[date, date]

# Date range accepted by the proportional load. Also the calendar for a delivery with no dates.
FIXED_CALENDAR: DateRange = (date(2000, 1, 1), date(2025, 12, 31))


@dataclass(frozen=True)
class Variant:
    """Configuration for loading the output of one scoring dictionary.

    Attributes:
        name: Label for the variant's warehouse and its rows in reports.
        delivery: Name of the source table.
        shares: Normalize each score by the speech's total instead of storing the raw value.
        calendar: Inclusive date range to accept. If unset, the calendar is derived from the data.
        missing_as_nan: Use NaN instead of 0 as the share for a missing count.
        date_pattern: Pattern for parsing dates that do not start with yyyy-MM-dd.
        date_formats: Candidates for inferring each file's date format, instead of a fixed pattern.
        refuse_ambiguous: Reject a file whose dates match two candidate formats equally well.
    """

    name: str
    delivery: str
    shares: bool = False
    calendar: DateRange | None = None
    missing_as_nan: bool = False
    date_pattern: str | None = None
    date_formats: tuple[str, ...] = ()
    refuse_ambiguous: bool = False

    def __post_init__(self):
        if self.calendar and self.calendar[0] > self.calendar[1]:
            raise ValueError("The calendar's first day is after its last")
        if len({parse_date_prefix("date", fmt) for fmt in self.date_formats}) < len(
            self.date_formats
        ):
            raise ValueError("A date format is listed twice")

    def read(self, spark: SparkSession, source: str) -> DataFrame:
        """Read this variant's delivery from the source directory."""
        return read_table(spark, source, self.delivery, DELIVERY_SCHEMA)


AS_IS = Variant("as_is", "scored_speeches")
PROPORTIONAL = Variant(
    "proportional", "counted_speeches", shares=True, calendar=FIXED_CALENDAR
)
VARIANTS = (AS_IS, PROPORTIONAL)


class VariantMismatchError(ValueError):
    """Raised on an attempt to add scores to a warehouse loaded with an incompatible variant."""


def get_stored_variant(
    store: TableStore, delivery: str | None = None
) -> Variant | None:
    """Return the variant recorded for the delivery, falling back to the warehouse's, or None."""
    if not (
        config := store.marks.get(f"{VARIANT}:{delivery}") or store.marks.get(VARIANT)
    ):
        return None
    calendar = config["calendar"] and tuple(map(date.fromisoformat, config["calendar"]))
    return Variant(
        **config | {"calendar": calendar, "date_formats": tuple(config["date_formats"])}
    )


def register_variant(
    store: TableStore, variant: Variant | None, delivery: str | None = None
) -> Variant:
    """Record and return the variant for an append, defaulting to the store's, then to `AS_IS`.

    The first variant is recorded permanently, and any with a different score type is rejected.
    Other settings may differ and are recorded per delivery, so its rejected rows can be replayed.
    """
    stored = get_stored_variant(store)
    variant = variant or stored or AS_IS
    if stored and (stored.name, stored.shares) != (variant.name, variant.shares):
        raise VariantMismatchError(
            f"{store.root} holds {stored.name} scores, not {variant.name} ones"
        )
    if variant != get_stored_variant(store, delivery) and (delivery or not stored):
        calendar = variant.calendar and [day.isoformat() for day in variant.calendar]
        config = asdict(variant) | {
            "calendar": calendar,
            "date_formats": [*variant.date_formats],
        }
        store.marks[f"{VARIANT}:{delivery}" if stored else VARIANT] = config
    return variant


def union_variants(compute: Callable[[Variant], DataFrame]) -> DataFrame:
    """Union the results of `compute` for both variants, adding a leading `variant` column."""
    dfs = (
        compute(variant).selectExpr(f"'{variant.name}' AS variant", "*")
        for variant in VARIANTS
    )
    return reduce(DataFrame.unionByName, dfs)


def read_both_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read both deliveries from the source directory, tagging each row with its `variant`."""
    return union_variants(lambda variant: variant.read(spark, source))
