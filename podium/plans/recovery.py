"""A recovery drill: show on real data that an interrupted load can be safely rerun."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from podium.operators.totals import AVERAGE_EXPRS, aggregate_scores
from podium.plans.load import load
from podium.plans.variants import AS_IS
from podium.sources.store import TableStore
from podium.sources.tables import read_table
from podium.warehouse import Warehouse, copy_warehouse, open_warehouse


class Stopped(Exception):
    """The simulated failure raised by `FaultInjectingStore`."""


class FaultInjectingStore(TableStore):
    """A store that fails once, before writing a given table or before exposing its view."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        before: str | None = None,
        before_view: str | None = None,
    ):
        super().__init__(spark, root)
        self._before = before
        self._before_view = before_view

    def write(self, table: str, df: DataFrame, *layout, **options) -> list[str]:
        if table == self._before:
            self._before = None
            raise Stopped(f"Stopped before writing {table}")
        return super().write(table, df, *layout, **options)

    def view_of(self, table: str) -> str:
        if table == self._before_view:
            self._before_view = None
            raise Stopped(f"Stopped before making {table} available")
        return super().view_of(table)


def refresh_after_stop(spark: SparkSession, source: str) -> DataFrame:
    """Reload a copy of the stored warehouse twice, failing the first run before it writes speeches.

    Returns a speech summary for every politician in the final tables, which must match the
    result of an uninterrupted load.
    """
    target = copy_warehouse(spark, source)
    delivery = read_table(spark, source, AS_IS.delivery)
    with suppress(Stopped):
        load(delivery, FaultInjectingStore(spark, target, before="speech"), AS_IS)
    load(delivery, TableStore(spark, target), AS_IS)
    return _summarize_politicians(open_warehouse(spark, target))


def _summarize_politicians(warehouse: Warehouse) -> DataFrame:
    totals = aggregate_scores(
        warehouse.with_day(warehouse.scored_speeches()),
        ["speaker"],
        "min(speech_day) AS first_day",
        "max(speech_day) AS last_day",
    )
    return warehouse.with_speaker(totals, "right").selectExpr(
        "speaker_name",
        "party_name",
        "coalesce(speech_count, 0) AS speech_count",
        "first_day",
        "last_day",
        *AVERAGE_EXPRS,
    )
