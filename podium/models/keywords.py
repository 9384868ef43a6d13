"""Keyword extraction: find words that are overrepresented in a group of speeches."""

from pyspark.sql import DataFrame

from podium.operators.execution import stage_to_parquet
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate

# A keyword's ratio of observed to expected count must exceed this threshold.
_MIN_LIFT = 1.5


def extract_keywords(speeches: DataFrame, group_col: str) -> DataFrame:
    """Extract each group's keywords from `words`, returning `word`, `seen`, `expected`, `keyness`.

    Keyness is the G statistic, which measures how unlikely the observed count is by chance.
    """
    tokens = speeches.selectExpr(group_col, "explode(words) AS word")
    counts = stage_to_parquet(
        aggregate(tokens, [group_col, "word"], "count(*) AS seen"), "word-counts"
    )
    word_totals = aggregate(counts, ["word"], "sum(seen) AS word_uses")
    group_totals = aggregate(counts, [group_col], "sum(seen) AS group_uses").withColumn(
        "all_uses", counts.selectExpr("sum(seen)").scalar()
    )
    scored = lookup_join(
        lookup_join(counts, word_totals, ["word"]), group_totals, [group_col]
    ).selectExpr(
        *counts.columns,
        "group_uses",
        "word_uses * (group_uses / all_uses) AS expected",
        "2 * (seen * ln(seen / expected) - seen + expected) AS keyness",
    )
    return scored.filter(f"seen > {_MIN_LIFT} * expected")
