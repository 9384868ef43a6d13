"""Checks for duplicates that survive loading, since loads keep every row and match names exactly."""

from pyspark.sql import DataFrame, SparkSession

from podium.functions.names import normalize_name
from podium.functions.text import fingerprint
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.plans.variants import read_both_deliveries
from podium.schema import EMOTIONS, SPEAKER_KEYS
from podium.warehouse import WarehouseSource, open_warehouse


def repeated_speeches(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Find duplicate speeches with the same politician, day, text and scores.

    Reports count every duplicate, so check these rows when a count seems high.
    Speeches missing any of the four values are excluded.
    """
    warehouse = open_warehouse(spark, source)
    duplicate_keys = ["speaker", "speech_date", "text", *EMOTIONS]
    speeches = (
        warehouse.speeches()
        .filter("text IS NOT NULL")
        .selectExpr("* EXCEPT (text)", f"{fingerprint('text')} AS text")
    )
    groups = aggregate(
        warehouse.with_scores(speeches),
        duplicate_keys,
        "min(speech_id) AS first_speech_id",
        "max(speech_id) AS last_speech_id",
        "count(*) AS copies",
    )
    duplicates = warehouse.with_speaker(warehouse.with_day(groups.filter("copies > 1")))
    return duplicates.select(
        "first_speech_id", "last_speech_id", "copies", "speech_day", *SPEAKER_KEYS
    )


def party_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Find party names that differ from a more common one only in case, whitespace or Unicode form.

    Each spelling would load as a separate party. `usual_name` is the most frequent spelling.
    """
    party_names = (
        read_both_deliveries(spark, source)
        .selectExpr("speaker_party_name AS party_name")
        .dropna()
    )
    spellings = aggregate(party_names, ["party_name"], "count(*) AS row_count")
    spellings = spellings.withColumn("plain", normalize_name("party_name"))
    canonical_names = aggregate(
        spellings,
        ["plain"],
        "min(struct(-row_count, party_name)).party_name AS usual_name",
    )
    alternate_spellings = lookup_join(spellings, canonical_names, ["plain"]).filter(
        "party_name != usual_name"
    )
    return alternate_spellings.select("party_name", "usual_name", "row_count")
