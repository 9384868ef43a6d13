"""Infer each input file's date format from its date values.

A single date such as 03/04/2020 is ambiguous, but the file's other dates usually resolve the
day/month order. Each candidate format is scored by how many values start with a valid date in
it, and the best match is used for the whole file. A date in another format only affects its row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.dates import parse_date_prefix
from podium.operators.execution import stage_to_parquet
from podium.operators.joins import broadcast_if_small
from podium.operators.totals import aggregate
from podium.sources.files import FileDelivery

AMBIGUOUS_DATES = "ambiguous_dates"


def infer_date_formats(df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return the inferred `date_format`, `dates_read` count and `tied_formats` per `file_name`.

    A tie resolves to the earliest listed candidate and marks the file `ambiguous`, unless no
    candidate parses any of its dates. Match counts are partially aggregated before the shuffle.
    """
    count_exprs = ", ".join(
        f"count({parse_date_prefix('date', candidate)})" for candidate in candidates
    )
    match_counts_df = aggregate(df, ["file_name"], f"array({count_exprs}) AS votes")
    max_matches = F.array_max("votes")
    best_formats = F.filter(
        F.lit(list(candidates)), lambda _, index: F.col("votes")[index] == max_matches
    )
    is_ambiguous = (F.size(best_formats) > 1) & (max_matches > 0)
    return match_counts_df.select(
        "file_name",
        best_formats[0].alias("date_format"),
        max_matches.alias("dates_read"),
        is_ambiguous.alias("ambiguous"),
        F.when(is_ambiguous, F.array_join(best_formats, " or ")).alias("tied_formats"),
    )


def with_date_formats(
    delivery: FileDelivery, candidates: Sequence[str], reject_ambiguous: bool = False
) -> tuple[FileDelivery, DataFrame | None]:
    """Add `date_format` to each row, and also return inference results for files with records.

    With `reject_ambiguous`, files with tied formats are rejected entirely. If `candidates` is
    empty, inference is skipped and the format is null.
    """
    if not candidates:
        rows_df = delivery.rows.selectExpr("*", "string(NULL) AS date_format")
        return FileDelivery(delivery.files, rows_df), None
    formats_df = stage_to_parquet(
        infer_date_formats(delivery.rows, candidates), "date-formats"
    )
    files_df, accepted_df = delivery.files, formats_df
    if reject_ambiguous:
        accepted_df = formats_df.filter("NOT ambiguous")
        files_df = files_df.join(
            formats_df.filter("ambiguous"), "file_name", "left"
        ).selectExpr(
            "file_name",
            f"IF(ambiguous, '{AMBIGUOUS_DATES}', status) AS status",
            "coalesce(tied_formats, detail) AS detail",
            "IF(ambiguous, NULL, row_count) AS row_count",
        )
    format_lookup_df = broadcast_if_small(
        accepted_df.select("file_name", "date_format")
    )
    rows_df = delivery.rows.join(format_lookup_df, "file_name").select(
        *delivery.rows.columns, "date_format"
    )
    return FileDelivery(files_df, rows_df), formats_df
