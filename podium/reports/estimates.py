"""Fast approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.scores import unpivot_emotions, expand_per_emotion
from podium.operators.execution import new_scratch_path
from podium.operators.totals import aggregate
from podium.plans.variants import AS_IS
from podium.sources.store import TableStore
from podium.warehouse import Warehouse, WarehouseSource, open_warehouse

SPEAKER_SKETCHES = "speaker_sketches"

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_REGISTER_BITS = 14
# Pre-merge partial sketches into this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 256


def speaker_sketches(warehouse: Warehouse) -> DataFrame:
    """Compute the speech count and a HyperLogLog sketch of speaker names per party and year."""
    speeches = warehouse.with_speaker(warehouse.with_day(warehouse.table("speech")))
    # Hash names first because the sketch ignores empty strings.
    sketch_expr = f"hll_sketch_agg(xxhash64(speaker_name), {_REGISTER_BITS}) AS sketch"
    return aggregate(
        speeches, ["party_name", "year"], "count(*) AS speech_count", sketch_expr
    )


def roll_up_speakers(sketches: DataFrame) -> DataFrame:
    """Roll up speech counts and distinct speaker estimates by party-year, party, year and overall."""
    cube = sketches.cube("party_name", "year").agg(
        F.expr(
            "array('party_year', 'party', 'year', 'all')[int(grouping_id())] AS level"
        ),
        F.expr("sum(speech_count) AS speech_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS speakers"),
    )
    return cube.select("level", "party_name", "year", "speech_count", "speakers")


def approx_active_speakers(
    spark: SparkSession, source: WarehouseSource, target: str | None = None
) -> DataFrame:
    """Write the `speaker_sketches` table and estimate distinct speaker counts from it alone."""
    store = TableStore(spark, target or new_scratch_path(spark, "sketches"))
    store.replace(SPEAKER_SKETCHES, speaker_sketches(open_warehouse(spark, source)))
    store.publish()
    return roll_up_speakers(store.read(SPEAKER_SKETCHES))


def approx_score_quantiles(
    spark: SparkSession,
    source: WarehouseSource,
    percentiles: tuple[int, ...] = (50, 90, 95, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate score percentiles per year and emotion.

    Each result is an observed score with a relative rank error of at most `rank_error`.
    """
    warehouse = open_warehouse(spark, source)
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    percentile_template = f"percentile_approx({{e}}, array({probabilities}), {math.ceil(1 / rank_error)}) AS {{e}}"
    speeches = warehouse.with_day(warehouse.scored_speeches())
    yearly_quantiles = aggregate(
        speeches,
        ["year"],
        "count(*) AS speech_count",
        *expand_per_emotion(percentile_template),
    )
    percentile_map_expr = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), scores)"
    )
    return (
        yearly_quantiles.selectExpr(
            "year", "speech_count", unpivot_emotions(scores="{e}")
        )
        .selectExpr("*", f"explode({percentile_map_expr}) AS (percentile, score)")
        .select("year", "emotion", "percentile", "speech_count", "score")
    )


def approx_frequent_speakers(
    spark: SparkSession, source: str, share: float = 0.001
) -> DataFrame:
    """Find speakers with at least `share` of the scored delivery using a frequent-items sketch.

    The sketch never underestimates, so there are no false negatives. It tracks enough
    speakers to overestimate by less than a fifth of `share`.
    """
    max_items_tracked = math.ceil(20 / share)
    delivery = AS_IS.read(spark, source).dropna(
        subset=["speaker_name", "speaker_party_name"]
    )
    speakers = delivery.selectExpr(
        f"pmod(spark_partition_id(), {_MERGE_GROUPS}) AS merge_group",
        "to_json(array(speaker_name, speaker_party_name)) AS speaker",
    )
    sketches = aggregate(
        speakers,
        ["merge_group"],
        f"approx_top_k_accumulate(speaker, {max_items_tracked}) AS sketch",
        "count(*) AS rows",
    )
    # Group by a constant key so that empty input yields no rows; merging zero sketches would fail.
    merged = aggregate(
        sketches.withColumn("merge_group", F.lit(0)),
        ["merge_group"],
        f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
        "sum(rows) AS total_rows",
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {math.ceil(1.25 / share)}))",
        "total_rows",
    )
    return estimates.filter(f"count >= {share} * total_rows").selectExpr(
        "from_json(item, 'array<string>')[0] AS speaker_name",
        "from_json(item, 'array<string>')[1] AS party_name",
        "count AS estimated_rows",
        "total_rows",
    )
