"""Detect data drift between a delivery and the stored load it would replace.

A delivery can pass row-level validation and still be wrong, e.g. when it contains word counts
instead of intensities. To catch this, each emotion's delivered and stored scores are compared
using the two-sample Kolmogorov-Smirnov (KS) distance, computed exactly over all rows.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from podium.functions.scores import unpivot_emotions
from podium.operators.execution import run_concurrently, stage_to_parquet
from podium.operators.quantiles import ks_distances
from podium.plans.screening import validate_delivery, build_score_exprs
from podium.plans.variants import Variant
from podium.schema import EMOTIONS
from podium.warehouse import Warehouse


class Limits(NamedTuple):
    """Maximum rejection rate and KS distance allowed for a delivery."""

    reject_share: float = 0.25
    distance: float = 0.25


class DriftMetrics(NamedTuple):
    """Drift metrics for a delivery.

    `reject_share` is None for an empty delivery. A distance is None if either side has no scores.
    """

    rows_read: int
    reject_share: float | None
    distances: dict[str, float | None]

    def broken(self, thresholds: Limits) -> list[str]:
        """Return a message for each metric that exceeds its threshold or could not be computed."""
        checks = [("reject share", self.reject_share, thresholds.reject_share)]
        checks += [
            (f"{e} distance", distance, thresholds.distance)
            for e, distance in self.distances.items()
        ]
        return [
            (
                f"{name} is unknown"
                if value is None
                else f"{name} {value:.3f} exceeds {threshold}"
            )
            for name, value, threshold in checks
            if value is None or value > threshold
        ]


class DataDriftError(ValueError):
    """A delivery failed drift checks. `comparison` holds its metrics and `broken` the violations."""

    def __init__(self, comparison: DriftMetrics, violations: list[str]):
        super().__init__(
            f"The delivery does not resemble the stored load: {'; '.join(violations)}"
        )
        self.comparison = comparison
        self.broken = violations


def measure_drift(
    delivery_df: DataFrame, variant: Variant, warehouse: Warehouse
) -> DriftMetrics:
    """Compare the scores that a load would store with those of the warehouse's scored speeches."""
    side_expr = "IF(reject_reason IS NULL, 'accepted', 'rejected') AS side"
    validated_df = validate_delivery(delivery_df, variant).selectExpr(
        side_expr, *build_score_exprs(variant)
    )
    baseline_df = warehouse.scored_speeches().selectExpr("'stored' AS side", *EMOTIONS)
    combined_df = stage_to_parquet(validated_df.union(baseline_df), "scores")
    scores_df = combined_df.filter("side != 'rejected'").selectExpr(
        "side = 'stored' AS is_stored", unpivot_emotions(score="{e}")
    )
    reject_share_expr = "try_divide(count_if(side = 'rejected'), count(*))"
    (rows_read, reject_share), distances = run_concurrently(
        delivery_df.sparkSession,
        combined_df.filter("side != 'stored'")
        .selectExpr("count(*)", reject_share_expr)
        .first,
        ks_distances(scores_df, ["emotion"], "score", "is_stored").collect,
    )
    return DriftMetrics(
        rows_read, reject_share, dict.fromkeys(EMOTIONS) | dict(distances)
    )


def enforce_drift_thresholds(
    delivery_df: DataFrame, variant: Variant, warehouse: Warehouse, thresholds: Limits
) -> DriftMetrics:
    """Measure a delivery's drift and raise `DataDriftError` if it violates a threshold."""
    metrics = measure_drift(delivery_df, variant, warehouse)
    if violations := metrics.broken(thresholds):
        raise DataDriftError(metrics, violations)
    return metrics
