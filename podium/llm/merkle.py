"""Merkle manifests of a corpus, with inclusion proofs for individual documents.

Each document is a leaf. The leaves of a source form a tree whose root is the source's subroot, and
the subroots form the top-level tree. Internal nodes are content-addressed, stored as a mapping from
digest to children, so identical subtrees are deduplicated and the trees form a DAG.

Proofs are built top-down: the digits of a leaf's rank select the child at each node, and the
remaining children are its siblings. Requests that share a path prefix share one row for it, so the
root is looked up once and a proof is never shuffled once per leaf.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.frames import named, materialize, unpack_struct
from podium.operators.execution import new_scratch_path
from podium.operators.joins import lookup_join
from podium.operators.ordering import running_total
from podium.operators.totals import aggregate
from podium.sources.folders import Folder
from podium.sources.tables import literal_table

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_FILE = "manifest.json"
_TABLE_SCHEMAS = {
    "entries": "id long, source string, rank long, leaf_count long, leaf string",
    "sources": "source string, source_rank long, height int, subroot string",
    "nodes": "digest string, children array<string>, depth int",
}
_PROOF_TYPE = "array<struct<before: string, after: string>>"

# Select the child at index `digit` and append its siblings to the proof segments.
_PROOF_STEP_EXPRS = (
    "get(children, digit) AS digest",
    """array_append(segments, struct(
        array_join(slice(children, 1, digit), '') AS before,
        array_join(slice(children, digit + 2, size(children)), '') AS after)) AS segments""",
)


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. `root` is None for an empty corpus.

    Its folder contains three tables. `entries` holds each document's rank within its source.
    `sources` holds each source's rank, subroot and height. `nodes` maps a digest to its children,
    and stores the node's depth so that each traversal step reads only the relevant level.
    """

    folder: str
    root: str | None
    fanout: int
    top_height: int
    height: int
    id_column: str
    fields: list[str]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Manifest":
        if (header := Folder(spark, folder).read_last(_HEADER_FILE)) is None:
            raise FileNotFoundError(f"{folder} holds no finished manifest")
        return cls(**json.loads(header) | {"folder": folder})

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{self.folder}/{name}")


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<byte length>:<value>`, or `-` if null."""
    values = (named(field).cast("string") for field in fields)
    encoded = (
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
    )
    return F.sha2(F.concat(*(F.coalesce(field, F.lit("-")) for field in encoded)), 256)


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fanout: int = 16,
    id_column: str = "doc_id",
    source_column: str = "source",
    fields: Sequence[str] = LEAF_FIELDS,
) -> Manifest:
    """Write the manifest of a corpus to a new folder, by default in scratch space.

    Leaves are sorted by integer id, and sources in byte order. Each group of `fanout` consecutive
    nodes (the last may be smaller) gets the SHA-256 of its hex digests as its parent, until one
    node remains. Texts are read once, in full, and only digests are shuffled. Ranking a large
    source is distributed across tasks.

    Null and empty fields hash differently. Null ids and sources sort first. Ties on id are broken
    by leaf digest, and each duplicate row gets its own leaf. Columns outside `fields` are ignored.
    Empty input produces a manifest without a root.
    """
    if fanout < 2:
        raise ValueError("A node has room for at least two children")
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "manifest")

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        columns = [field.split()[0] for field in _TABLE_SCHEMAS[name].split(", ")]
        df.select(columns).write.parquet(f"{folder}/{name}")
        return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}")

    keys = named(id_column).cast("long"), named(source_column).cast("string")
    # The serial number is a tiebreaker, so many identical rows can also be ranked across tasks.
    leaves = docs.select(*keys, leaf_digest(fields), F.monotonically_increasing_id())
    leaves = materialize(leaves.toDF("id", "source", "leaf", "serial"))
    ranked = running_total(leaves, ["source"], ["id", "leaf", "serial"], "1")
    ranked = ranked.withColumnsRenamed({"earlier": "rank", "total": "leaf_count"})
    entries = write_and_reload(ranked, "entries").withColumn(
        "height", F.expr(_height_sql("leaf_count", fanout))
    )
    height_exprs = _height_sql("count_if(rank = 0)", fanout), "coalesce(max(height), 0)"
    top_height, max_source_height = entries.selectExpr(*height_exprs).first()

    leaf_level = entries.selectExpr(
        "source AS tree", "height", "rank", "leaf AS digest"
    )
    source_nodes, source_roots = _build_tree_levels(
        leaf_level, fanout, max_source_height, top_height
    )
    subroots = source_roots.selectExpr(
        "tree AS source", "height", "digest AS subroot", "0 AS corpus"
    )
    subroots = running_total(subroots, ["corpus"], ["source"], "1")
    sources = write_and_reload(
        subroots.withColumnRenamed("earlier", "source_rank"), "sources"
    )
    subroot_level = sources.select(
        F.lit(0), F.lit(top_height), "source_rank", "subroot"
    )
    top_nodes, root_df = _build_tree_levels(
        subroot_level.toDF(*leaf_level.columns), fanout, top_height, 0
    )
    empty_nodes = literal_table(spark, [], _TABLE_SCHEMAS["nodes"])
    nodes = reduce(DataFrame.union, source_nodes + top_nodes, empty_nodes)
    write_and_reload(nodes.distinct().sortWithinPartitions("depth"), "nodes")

    (root,) = root_df.select("digest").first() or (None,)
    height = top_height + max_source_height
    manifest = Manifest(
        folder, root, fanout, top_height, height, id_column, list(fields)
    )
    Folder(spark, folder).write_new(_HEADER_FILE, json.dumps(asdict(manifest)).encode())
    return manifest


def with_proofs(requests: DataFrame, manifest: Manifest) -> DataFrame:
    """Add `leaf`, `subroot` and `proof` columns for each row's `source` and `rank`.

    A proof has one step per node from the leaf up to the root, holding the concatenated digests of
    the siblings `before` and `after` the path. All three columns are null if the leaf does not
    exist. Duplicate requests are preserved. Other columns pass through, unless they share a name
    with an output column. Empty input produces empty output.
    """
    spark = requests.sparkSession
    fanout = manifest.fanout
    passthrough_columns = requests.drop("leaf", "subroot", "proof").columns
    lookups = requests.select(
        F.struct(*map(named, passthrough_columns)).alias("row"), "source", "rank"
    )
    source_digits = _digits_sql("source_rank", manifest.top_height, fanout)
    # Every path starts at a virtual parent of the root, so even a single leaf has a parent to join.
    path = f"concat(array(0), {source_digits}, {_digits_sql('rank', 'height', fanout)})"
    rank_in_range = f"rank >= 0 AND rank < get({_powers_sql(fanout)}, height)"
    lookups = lookup_join(lookups, manifest.table(spark, "sources"), ["source"], "left")
    lookups = lookups.selectExpr(
        "row", "subroot", f"IF({rank_in_range}, {path}, NULL) AS path"
    )
    last_step = (
        "slice(path, 1, size(path) - 1) AS parent",
        "element_at(path, -1) AS digit",
    )
    lookups = materialize(lookups.selectExpr("row", "subroot", *last_step))

    parents = _descend_tree(lookups.select("parent").distinct(), manifest)
    resolved = lookup_join(lookups, parents, ["parent"], "left").selectExpr(
        "row", "subroot", *_PROOF_STEP_EXPRS
    )
    return resolved.select(
        *unpack_struct("row", passthrough_columns),
        F.col("digest").alias("leaf"),
        F.expr("nvl2(digest, subroot, NULL) AS subroot"),
        F.expr(
            "nvl2(digest, reverse(slice(segments, 2, size(segments))), NULL) AS proof"
        ),
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof. No manifest is required."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step.before, acc, step.after), 256),
    )


def verify(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against the manifest entry for its id.

    Returns the id, the manifest's `leaf`, `subroot`, `root` and `proof` for it, the `folded_root`
    recomputed from the input row, and `verified`, which is true if the two roots match. If several
    entries share an id, including null, the first with a matching leaf is used, falling back to the
    first with that id. For an unknown id, `verified` is false and the other added columns except
    `root` are null. Duplicate rows are preserved. Columns outside the manifest's fields are ignored.
    Empty input produces empty output, so use `diff_manifests` to detect missing documents.
    """
    hashed = docs.select(
        named(manifest.id_column).cast("long"), leaf_digest(manifest.fields)
    )
    hashed = hashed.toDF("id", "leaf")
    entries = manifest.table(docs.sparkSession, "entries")
    for name, join_keys in (("own", ["id", "leaf"]), ("first", ["id"])):
        positions = aggregate(
            entries, join_keys, f"min(struct(source, rank)) AS {name}"
        )
        hashed = lookup_join(hashed, positions, join_keys, "left")
    requests = hashed.selectExpr(
        "id", "leaf AS given", "inline_outer(array(coalesce(own, first)))"
    )
    proofs = with_proofs(requests, manifest).select(
        F.col("id").alias(manifest.id_column),
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        "proof",
        compute_root_from_proof(F.col("given"), F.col("proof")).alias("folded_root"),
    )
    return proofs.selectExpr("*", "coalesce(folded_root = root, false) AS verified")


def diff_manifests(spark: SparkSession, old: Manifest, new: Manifest) -> DataFrame:
    """Return the id, `source` and `leaf` of each document whose count differs between two corpora.

    `gained` is the count in the new corpus minus the count in the old. A modified document appears
    as one removed and one added leaf, and identical corpora produce no rows. Either may be empty.

    No text is read. Both DAGs are traversed together, and shared subtrees are pruned. An update
    expands one path; an insert or delete expands the rest of its source.
    """
    if old.fields != new.fields:
        raise ValueError("The leaves of the two manifests are made of different fields")

    def read_signed_union(name: str) -> DataFrame:
        old_rows = old.table(spark, name).selectExpr("*", "-1L AS gained")
        return old_rows.union(new.table(spark, name).selectExpr("*", "1L"))

    def prune_unchanged(level: DataFrame) -> DataFrame:
        net_counts = aggregate(
            level, ["source", "height", "digest"], "sum(gained) AS gained"
        )
        return materialize(net_counts.filter("gained != 0"))

    level = prune_unchanged(
        read_signed_union("sources").withColumnRenamed("subroot", "digest")
    )
    nodes = read_signed_union("nodes").select("digest", "children")
    for height in range(
        max(manifest.height - manifest.top_height for manifest in (old, new)), 0, -1
    ):
        frontier = level.filter(f"height = {height}")
        parents = lookup_join(
            frontier, nodes.join(frontier, "digest", "semi").distinct(), ["digest"]
        )
        children = parents.selectExpr(
            "source", "height - 1", "explode(children)", "gained"
        )
        level = prune_unchanged(level.filter(f"height < {height}").union(children))
    leaves = level.withColumnRenamed("digest", "leaf")
    join_keys = ["source", "leaf"]
    ids = aggregate(
        lookup_join(read_signed_union("entries"), leaves, join_keys, "semi"),
        join_keys,
        "min(id) AS id",
    )
    return lookup_join(leaves, ids, join_keys).select(
        F.col("id").alias(new.id_column), *join_keys, "gained"
    )


def _descend_tree(targets: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the `children` and proof `segments` of each node on the path to a target `parent`."""
    spark = targets.sparkSession
    edges = targets.selectExpr("parent", "posexplode(parent) AS (depth, digit)")
    edges = edges.selectExpr("slice(parent, 1, depth) AS parent", "digit", "depth")
    edges = materialize(edges.distinct())
    nodes = manifest.table(spark, "nodes")
    virtual_parent = literal_table(spark, [(manifest.root,)], "root string").selectExpr(
        "CAST(array() AS array<int>) AS parent",
        "array(root) AS children",
        f"CAST(array() AS {_PROOF_TYPE}) AS segments",
    )
    levels = [virtual_parent]
    for depth in range(manifest.height):
        at_depth = F.col("depth") == depth
        selected = levels[-1].join(edges.filter(at_depth), "parent")
        selected = selected.selectExpr(
            "array_append(parent, digit) AS parent", *_PROOF_STEP_EXPRS
        )
        levels.append(
            materialize(
                selected.join(nodes.filter(at_depth), "digest").select(
                    virtual_parent.columns
                )
            )
        )
    return reduce(DataFrame.union, levels)


def _build_tree_levels(
    level: DataFrame, fanout: int, max_height: int, root_depth: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build each `tree` from its ranked digests. Return internal nodes by level, and the roots."""
    nodes_by_level = []
    roots = [level.filter("height = 0")]
    for level_height in range(1, max_height + 1):
        sibling_groups = level.filter(f"height >= {level_height}").selectExpr(
            "*", f"rank DIV {fanout} AS run"
        )
        children = "sort_array(collect_list(struct(rank, digest))).digest AS children"
        parents = aggregate(sibling_groups, ["tree", "height", "run"], children)
        digest = "sha2(array_join(children, ''), 256) AS digest"
        level = materialize(
            parents.selectExpr("tree", "height", "run AS rank", digest, "children")
        )
        depth = f"height - {level_height} + {root_depth} AS depth"
        nodes_by_level.append(level.selectExpr("digest", "children", depth))
        roots.append(level.filter(f"height = {level_height}").drop("children"))
    return nodes_by_level, reduce(DataFrame.union, roots)


def _powers_sql(fanout: int) -> str:
    return (
        f"array({', '.join(f'{fanout**n}L' for n in range(63) if fanout**n < 2**63)})"
    )


def _height_sql(leaf_count: str, fanout: int) -> str:
    """Return SQL for the height of a tree with `leaf_count` leaves."""
    return f"size(filter({_powers_sql(fanout)}, power -> power < {leaf_count}))"


def _digits_sql(rank: str, num_digits: str | int, fanout: int) -> str:
    """Return SQL for `num_digits` base-`fanout` digits of a rank, most significant first."""
    powers = f"reverse(slice({_powers_sql(fanout)}, 1, {num_digits}))"
    return f"transform({powers}, power -> int({rank} DIV power % {fanout}))"
