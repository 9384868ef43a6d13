"""Profile the two deliveries and reconcile the speeches they contain."""

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scores import expand_per_emotion
from podium.functions.text import fingerprint
from podium.operators.totals import aggregate
from podium.plans.screening import validate_delivery
from podium.plans.variants import VARIANTS, read_both_deliveries, union_variants
from podium.schema import DELIVERY_COLUMNS
from podium.sources.tables import literal_table

_TEXT_COLUMNS = ("date", "speaker_name", "speaker_party_name", "text")


def get_latest_per_speech(deliveries_df: DataFrame, *fields: str) -> DataFrame:
    """Return one row per `speech_ref`, with `fields` from each delivery's latest row.

    The fields are returned in the `scored` and `counted` structs (null if a delivery lacks the
    speech), along with `scored_rows` and `counted_rows`. A single aggregation replaces two
    deduplications and a full join, and reduces heavily duplicated speeches before the shuffle.
    """
    speeches_df = deliveries_df.filter("speech_ref IS NOT NULL").selectExpr(
        "speech_ref",
        "variant = 'as_is' AS is_scored",
        "row_id",
        f"struct({', '.join(fields)}) AS row",
    )
    return aggregate(
        speeches_df,
        ["speech_ref"],
        "count_if(is_scored) AS scored_rows",
        "count_if(NOT is_scored) AS counted_rows",
        "max_by(row, IF(is_scored, row_id, NULL)) AS scored",
        "max_by(row, IF(is_scored, NULL, row_id)) AS counted",
    )


def delivery_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count rows and null, anomalous and distinct values per delivery and input column.

    Anomalous values (`odd_count`) are blank strings and NaN or infinite scores. All columns are
    profiled in one scan, and speech text is compared by fingerprint to avoid shuffling it.
    """
    stack_entries = [
        f"'{name}', trim({name}) = '', "
        f"{fingerprint(name) if name == 'text' else f'binary({name})'}, double(NULL)"
        for name in _TEXT_COLUMNS
    ]
    stack_entries += expand_per_emotion(
        "'{e}', isnan({e}) OR abs({e}) = double('inf'), binary(NULL), {e}"
    )
    unpivoted_df = read_both_deliveries(spark, source).selectExpr(
        "variant",
        f"stack({len(stack_entries)}, {', '.join(stack_entries)}) AS (column_name, is_odd, bytes, number)",
    )
    value_counts_df = aggregate(
        unpivoted_df, unpivoted_df.columns, "count(*) AS rows"
    ).drop("bytes", "number")
    # Zero-count placeholder rows keep an empty delivery's columns in the profile.
    placeholder_rows = [
        (variant.name, name, None, 0)
        for variant in VARIANTS
        for name in DELIVERY_COLUMNS
    ]
    schema = "variant string, column_name string, is_odd boolean, rows bigint"
    return aggregate(
        value_counts_df.union(literal_table(spark, placeholder_rows, schema)),
        ["variant", "column_name"],
        "sum(rows) AS row_count",
        "sum(IF(is_odd IS NULL, rows, 0)) AS null_count",
        "sum(IF(is_odd, rows, 0)) AS odd_count",
        "count_if(NOT is_odd) AS distinct_count",
    )


def load_dry_run(spark: SparkSession, source: str) -> DataFrame:
    """Report each load's row counts and date ranges by outcome, without writing any data."""
    validated_df = union_variants(
        lambda variant: validate_delivery(variant.read(spark, source), variant)
    )
    return aggregate(
        validated_df.selectExpr("*", "coalesce(reject_reason, 'accepted') AS outcome"),
        ["variant", "outcome"],
        "count(*) AS row_count",
        "count_if(score_total = 0) AS zero_sum_rows",
        "min(row_id) AS first_row_id",
        "min(speech_day) AS first_day",
        "max(speech_day) AS last_day",
    )


def reconcile_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each speech's latest date, names and text match in both deliveries."""
    fields = (*_TEXT_COLUMNS[:-1], f"{fingerprint('text')} AS text")
    mismatch_exprs = ", ".join(
        f"IF(scored.{name} <=> counted.{name}, NULL, '{name}')"
        for name in _TEXT_COLUMNS
    )
    comparison_df = get_latest_per_speech(
        read_both_deliveries(spark, source), *fields
    ).selectExpr("*", f"nullif(concat_ws(',', {mismatch_exprs}), '') AS differences")
    return comparison_df.selectExpr(
        "speech_ref",
        "scored_rows",
        "counted_rows",
        """CASE WHEN counted_rows = 0 THEN 'only_scored' WHEN scored_rows = 0 THEN 'only_counted'
                WHEN differences IS NULL THEN 'same' ELSE 'differs' END AS status""",
        "IF(scored_rows > 0 AND counted_rows > 0, differences, NULL) AS differing_columns",
    )
