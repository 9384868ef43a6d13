"""Validation of delivered rows, and calculation of the scores to store.

All transformations are row-level, so they work on both batch and streaming DataFrames.
"""

from pyspark.sql import DataFrame

from podium.functions.dates import parse_date_by_row_format, parse_speech_date
from podium.functions.scores import (
    overflows_float,
    parse_score,
    expand_per_emotion,
    fill_missing_with_zero,
)
from podium.plans.variants import Variant
from podium.schema import DELIVERY_COLUMNS, EMOTIONS

# Selects the raw columns of a validated row, plus its `reject_reason`.
RAW_COLUMNS_EXPR = "* EXCEPT (speech_day, scores, score_total)"


class MissingColumnsError(ValueError):
    """Raised when a delivery lacks required columns, all of which are listed in `columns`."""

    def __init__(self, columns: list[str]):
        super().__init__(f"The delivery lacks the columns: {', '.join(columns)}")
        self.columns = columns


def validate_delivery(delivery: DataFrame, variant: Variant) -> DataFrame:
    """Add `speech_day`, numeric `scores`, their `score_total`, and the first matching `reject_reason`.

    The input columns are left unchanged. Input scores may be numbers or strings.
    """
    column_types = {name.lower(): dtype for name, dtype in delivery.dtypes}
    if missing_columns := [
        name for name in ("row_id", *DELIVERY_COLUMNS) if name not in column_types
    ]:
        raise MissingColumnsError(missing_columns)

    score_fields = ", ".join(
        f"double({parse_score(name) if column_types[name] == 'string' else name}) AS {name}"
        for name in EMOTIONS
    )
    overflow_checks = expand_per_emotion(overflows_float("scores.{e}"))
    is_outside_calendar = "false"
    if variant.calendar:
        is_outside_calendar = "speech_day NOT BETWEEN DATE'{}' AND DATE'{}'".format(
            *variant.calendar
        )

    date_expr = parse_speech_date("date", variant.date_pattern)
    if variant.date_formats and "date_format" in column_types:
        row_format_expr = parse_date_by_row_format(
            "date", "date_format", variant.date_formats
        )
        date_expr = f"IF(date_format IS NULL, {date_expr}, {row_format_expr})"
    # Use a single-row generator so values are parsed once instead of in every check that uses them.
    parse_expr = f"inline(array(struct({date_expr} AS speech_day, struct({score_fields}) AS scores)))"
    return delivery.selectExpr("*", parse_expr).selectExpr(
        "*",
        f"{' + '.join(expand_per_emotion(fill_missing_with_zero('scores.{e}')))} AS score_total",
        f"""CASE WHEN speaker_name IS NULL THEN 'missing_speaker'
                 WHEN speaker_party_name IS NULL THEN 'missing_party'
                 WHEN date IS NULL THEN 'missing_date'
                 WHEN speech_day IS NULL THEN 'bad_date'
                 WHEN {is_outside_calendar} THEN 'date_out_of_calendar'
                 WHEN {" OR ".join(overflow_checks)} THEN 'bad_score'
            END AS reject_reason""",
    )


def build_score_exprs(variant: Variant) -> list[str]:
    """Build the SQL expressions that compute a validated row's five stored scores."""
    score_expr = fill_missing_with_zero("scores.{e}")
    if variant.shares:
        count_expr = (
            "coalesce(scores.{e}, double('nan'))"
            if variant.missing_as_nan
            else score_expr
        )
        score_expr = f"IF(score_total = 0, 0D, {count_expr} / score_total)"
    return expand_per_emotion(f"float({score_expr}) AS {{e}}")


def get_accepted_rows(validated_df: DataFrame, variant: Variant) -> DataFrame:
    """Return the rows that passed validation, with `party_name` and the five scores as stored."""
    return validated_df.filter("reject_reason IS NULL").selectExpr(
        f"* EXCEPT (date, speaker_party_name, reject_reason, {', '.join(EMOTIONS)})",
        "speaker_party_name AS party_name",
        *build_score_exprs(variant),
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw columns and `reject_reason`."""
    return validated_df.filter("reject_reason IS NOT NULL").selectExpr(RAW_COLUMNS_EXPR)


def clean(delivery: DataFrame, variant: Variant) -> DataFrame:
    """Validate a delivery and return its accepted rows."""
    return get_accepted_rows(validate_delivery(delivery, variant), variant)
