"""Rescoring of stored speeches with another emotion dictionary, into a separate warehouse."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from podium.functions.scores import expand_per_emotion
from podium.functions.text import lower_case, words
from podium.operators.execution import run_concurrently, stage_to_parquet
from podium.operators.joins import broadcast_if_small
from podium.operators.totals import aggregate
from podium.plans.variants import PROPORTIONAL, register_variant
from podium.schema import EMOTIONS
from podium.sources.folders import Folder
from podium.sources.store import TableStore
from podium.warehouse import Warehouse, WarehouseSource, open_warehouse

WORD_COUNTS = "word_counts"


def count_emotion_words(speeches: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the `word_count`, dictionary matches per emotion and total matches for each `id`.

    The dictionary has one row per `word` and `emotion`. Words are runs of letters, matched in
    lowercase. Duplicate entries count once, and entries outside the five emotions are ignored.
    If the dictionary can be broadcast, each speech is aggregated back to one row before any shuffle.
    """
    entries = dictionary.selectExpr(f"{lower_case('word')} AS word", "emotion")
    valid_entries = entries.filter(f"emotion IN {EMOTIONS}")
    word_lookup = stage_to_parquet(
        aggregate(
            valid_entries, ["word"], *expand_per_emotion("any(emotion = '{e}') {e}")
        ),
        "words",
    )
    tokens = speeches.selectExpr("id", f"explode_outer({words('text')}) AS word")
    counts = aggregate(
        tokens.join(broadcast_if_small(word_lookup), "word", "left"),
        ["id"],
        "count(word) AS word_count",
        *expand_per_emotion("count_if({e}) AS {e}"),
    )
    return counts.selectExpr("*", f"{' + '.join(EMOTIONS)} AS hit_count")


def rescore(
    spark: SparkSession, source: WarehouseSource, dictionary: DataFrame, target: str
) -> DataFrame:
    """Replace the target with the source's speeches, each scored by its shares of emotion words.

    Every speech keeps its id, text and keys, and gets a new score row, all zeros if no word matches
    the dictionary. The underlying counts are stored in `word_counts`. Text is copied without a
    shuffle. Returns each speech's counts, with its day, names and shares joined through the new keys.
    """
    if (
        isinstance(source, str)
        and Folder(spark, source).address == Folder(spark, target).address
    ):
        raise ValueError("Each dictionary needs a warehouse of its own")
    source_warehouse = open_warehouse(spark, source)
    store = TableStore(spark, target)
    tables = {
        name: source_warehouse.table(name)
        for name in ("party", "date_dim", "politician", "speech")
    }
    counts = count_emotion_words(tables["speech"], dictionary)
    tables["speech"] = tables["speech"].selectExpr(
        "* EXCEPT (score_id)", "id AS score_id"
    )

    def write_scores() -> None:
        store.replace(WORD_COUNTS, counts)
        share_exprs = expand_per_emotion(
            "float(coalesce(try_divide({e}, hit_count), 0)) AS {e}"
        )
        store.replace(
            "speech_score", store.read(WORD_COUNTS).selectExpr("id", *share_exprs)
        )

    store.start_afresh()
    register_variant(store, replace(PROPORTIONAL, calendar=None))
    run_concurrently(
        spark,
        write_scores,
        *(partial(store.replace, *table) for table in tables.items()),
    )
    store.publish()
    totals = store.read(WORD_COUNTS).selectExpr(
        "id AS score_id", "word_count", "hit_count"
    )
    speeches = Warehouse.in_store(store).flat_speeches().join(totals, "score_id")
    dimension_columns = "speech_day", "speaker_name", "party_name"
    return speeches.select(
        "speech_id", "word_count", "hit_count", *dimension_columns, *EMOTIONS
    )
