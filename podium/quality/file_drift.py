"""Detect individual files in a delivery that drift from the stored speeches.

One file of word counts among a hundred files of intensities barely affects delivery-level metrics,
yet puts its speakers at the top of every leaderboard. Drift is therefore computed per file, exactly
and over all rows. Metrics for small files are noisy, so a threshold is violated only when exceeded
by more than the sampling error (the Dvoretzky-Kiefer-Wolfowitz bound).
"""

from math import log

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scores import unpivot_emotions, expand_per_emotion
from podium.operators.execution import stage_to_parquet
from podium.operators.quantiles import ks_distances_from_baseline
from podium.operators.totals import aggregate
from podium.plans.screening import validate_delivery, build_score_exprs
from podium.plans.variants import AS_IS, Variant
from podium.quality.drift import Limits
from podium.sources.archive import FILE_ID_EXPR, unpack_to_scratch
from podium.sources.csv_files import PLAIN_CSV
from podium.sources.files import read_files
from podium.warehouse import Warehouse, open_warehouse

# Maximum probability that a proportion over independent rows is off by more than its error margin.
SIGNIFICANCE_LEVEL = 0.001


def measure_file_drift(
    delivery_df: DataFrame,
    variant: Variant,
    warehouse: Warehouse,
    thresholds: Limits = Limits(),
    significance_level: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Return `rows_read`, `reject_share`, each `<emotion>_distance` and `broken` per `file_name`.

    Each distance is the Kolmogorov-Smirnov distance between the scores the file would store and
    the warehouse's scores. It is null, and not a violation, if either side has no scores. `broken`
    lists the metrics that exceed their threshold plus the error margin, or is null if none do.
    """
    if not 0 < significance_level < 1:
        raise ValueError("The chance lies between 0 and 1")
    accepted_expr = "reject_reason IS NULL AS accepted"
    unpivot_expr = unpivot_emotions(score="{e}")
    validated_df = validate_delivery(delivery_df, variant).selectExpr(
        "file_name", accepted_expr, *build_score_exprs(variant)
    )
    validated_df = stage_to_parquet(validated_df, "scores")
    file_stats_df = aggregate(
        validated_df,
        ["file_name"],
        "count(*) AS rows_read",
        "avg(int(NOT accepted)) AS reject_share",
    )
    accepted_df = validated_df.filter("accepted").selectExpr("file_name", unpivot_expr)
    baseline_df = warehouse.scored_speeches().selectExpr(unpivot_expr)

    def build_margin_expr(size_column: str) -> str:
        return f"sqrt(try_divide({log(2 / significance_level) / 2}D, {size_column}))"

    distances_df = aggregate(
        ks_distances_from_baseline(
            accepted_df, baseline_df, "file_name", ["emotion"], "score"
        ),
        ["file_name"],
        *expand_per_emotion(
            "max(distance) FILTER (WHERE emotion = '{e}') AS {e}_distance"
        ),
        f"max({build_margin_expr('sample_size')} + {build_margin_expr('baseline_size')}) AS margin",
    )
    bounds = {
        "reject_share": f"double('{thresholds.reject_share}') + {build_margin_expr('rows_read')}"
    }
    bounds |= dict.fromkeys(
        expand_per_emotion("{e}_distance"), f"double('{thresholds.distance}') + margin"
    )
    violation_exprs = ", ".join(
        f"IF({name} > {bound}, '{name}', NULL)" for name, bound in bounds.items()
    )
    return file_stats_df.join(distances_df, "file_name", "left").selectExpr(
        "file_name",
        "rows_read",
        *bounds,
        f"nullif(concat_ws(',', {violation_exprs}), '') AS broken",
    )


def csv_file_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure the drift of each non-empty archived CSV file from the source's stored warehouse."""
    delivery_df = read_files(
        spark, unpack_to_scratch(spark, source, "csv_files"), PLAIN_CSV
    ).rows
    drift_df = measure_file_drift(delivery_df, AS_IS, open_warehouse(spark, source))
    return drift_df.selectExpr(FILE_ID_EXPR, "* EXCEPT (file_name)")
