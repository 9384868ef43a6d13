"""Entity resolution for politicians loaded as duplicates because of name spelling variants."""

from pyspark.sql import DataFrame, SparkSession

from podium.functions.names import normalize_name
from podium.operators.execution import stage_to_parquet
from podium.operators.graphs import connected_components
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate
from podium.reports.leaderboards import report_suite
from podium.schema import POLITICIAN
from podium.warehouse import WarehouseSource, open_warehouse


def speaker_name_groups(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Group politicians within each party by fuzzy name matching.

    Names are normalized for case, whitespace and accent encoding, then linked if they differ by
    one insertion, deletion or substitution. Groups are the resulting connected components.
    """
    politicians = open_warehouse(spark, source).table("politician")
    names = stage_to_parquet(
        politicians.withColumn("plain", normalize_name("name")), "names"
    )

    spellings = aggregate(names, ["party", "plain"], "min(id) AS node")
    components = connected_components(_link_within_one_edit(spellings))
    groups = spellings.join(components, "node", "left").selectExpr(
        "party", "plain", "coalesce(root, node) AS group_id"
    )
    members = lookup_join(names, groups, ["party", "plain"])
    group_sizes = aggregate(members, ["group_id"], "count(*) AS group_size")
    return lookup_join(members, group_sizes, ["group_id"]).selectExpr(
        "id AS politician_id", "name", "group_id", "group_size"
    )


def merged_name_leaderboards(
    spark: SparkSession, source: WarehouseSource, k: int = 10
) -> DataFrame:
    """Build the twelve standard reports with each group of name variants merged into one speaker.

    Otherwise a misspelt name with a single outlier speech could rank on a leaderboard. A group's
    canonical name is the spelling with the most speeches, with ties broken by lowest id.
    """
    warehouse = open_warehouse(spark, source)
    speech_counts = aggregate(warehouse.table("speech"), ["speaker"], "count(*)").toDF(
        "id", "speeches"
    )
    groups = speaker_name_groups(spark, warehouse).selectExpr(
        "politician_id AS id", "group_id"
    )
    members = stage_to_parquet(
        warehouse.table("politician").join(groups, "id"), "name-groups"
    )
    canonical_names = aggregate(
        members.join(speech_counts, "id", "left"),
        ["group_id"],
        "min_by(name, struct(-coalesce(speeches, 0), id)) AS name",
    )
    renamed = lookup_join(members.drop("name"), canonical_names, ["group_id"]).select(
        *POLITICIAN.columns
    )
    return report_suite(spark, warehouse.replacing(politician=renamed), k)


def _link_within_one_edit(spellings: DataFrame) -> DataFrame:
    """Build edges that connect all spellings within edit distance 1, without pairwise comparison.

    A spelling's blocking keys are the patterns formed by replacing one character with a wildcard
    or inserting a wildcard. Two spellings are one edit apart if and only if they share a pattern,
    and each is linked only to that pattern's lowest id. A pattern matches at most one spelling
    per character of the alphabet, so there are no hot keys.
    """
    # An even `gap` inserts a wildcard between characters; an odd `gap` replaces a character.
    edit_positions = spellings.selectExpr(
        "*", "explode(sequence(0, 2 * length(plain))) AS gap"
    )
    patterns = edit_positions.selectExpr(
        "node",
        "party",
        "gap DIV 2 AS position",
        "unhex(sha2(left(plain, gap DIV 2) || substr(plain, (gap + 3) DIV 2), 256)) AS rest",
    )
    min_node_expr = "min(node) OVER (PARTITION BY party, position, rest) AS lowest"
    return patterns.selectExpr("node", min_node_expr)
