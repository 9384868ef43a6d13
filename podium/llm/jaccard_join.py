"""Group documents by the Jaccard similarity of their word shingles, with no false negatives.

1. Deduplicate exact copies and count shingle frequencies across the corpus. Texts with too many
   unique shingles cannot match anything and are pruned. This removes most texts.
2. Assign the remaining texts to bounded-size shards, co-locating likely matches, and self-join
   each shard. A large cluster's most typical text, the pivot, is replicated to all of its shards.
3. Combine shards into shard groups (the `district` column). Send a small sketch of each text to
   every shard group that shares one of its rarest shingles, unless both sides are already
   connected to the same pivot. The prefix filter of Xiao et al., "Efficient Similarity Joins for
   Near Duplicate Detection" (2008), guarantees that no other shard group contains a match.
4. Shuffle each text's shingles only to the shards that pass the size and sketch filters. This
   avoids shuffling texts that fill the same template differently and have no rare shingles.

Each lookup is a T-occurrence search in the shard's inverted index. Tasks emit only component
changes, so the cost of a near-duplicate cluster scales with its size, not its number of pairs.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from podium.llm.arrays import ngram_hashes, lists, lengths_to_offsets, run_offsets
from podium.llm.frames import named, materialize, salt_groups, unpack_struct
from podium.llm.occurrences import InvertedIndex, divide_skip
from podium.llm.packs import PACK_BYTES, Frequencies, Packs, total_text_bytes
from podium.llm.parity_sketches import SketchTable, parity_sketch
from podium.llm.words import LOWER_CASE, split_words
from podium.operators.graphs import connected_components
from podium.operators.joins import lookup_join
from podium.operators.totals import aggregate

# Number of typical shingles in a text's signature, which is used to select its pivot.
_SIGNATURE_SIZE = 4

# A text occupies one shard slot, plus one more per this many shingles.
_SHINGLES_PER_SLOT = 2048

# Approximate number of shards on each side (build and probe) of a sketch comparison task.
_SHARDS_PER_GROUP = 64

_TEXT_SCHEMA = "text string, copies long, id long"
_PROFILE_SCHEMA = """digest binary, node long, copies long, lowest long, size long,
    shared array<long>, sketch binary, badges array<long>, oddness double"""
_SEARCH_COLUMNS = ("node", "root", "copies", "size", "shared")
_SHARD_KEY = ("pivot", "core", "slice")
_PROBE_SCHEMA = "node long, size long, pivot long, core boolean, target int"
_MATCH_SCHEMA = "node long, root long, reached long, links long"


def with_jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
    shard_size: int = 256,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest integer id in the connected component.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    n-grams of `shingle_words` words; a shorter document forms a single shingle. Two documents are
    linked if the Jaccard similarity of their shingle sets is at least `threshold`. Shingles are
    compared by 64-bit hash. `count_links` also adds `n_links`, the number of other rows linked to
    each row, which requires comparing all pairs in a near-duplicate cluster, shard by shard.

    Null or blank texts have no shingles or links. Duplicate rows link to each other, but sharing
    an id does not create a link. Null ids are never chosen as the component id, so `component_id`
    is null only if all ids in the component are null. Other columns are preserved unless they
    collide with an output column. Empty input returns no rows. Texts are never truncated.
    """
    join = _Join(Fraction(str(threshold)), shingle_words, count_links, shard_size)
    other_columns = docs.drop(
        "n_shingles", "component_id", *["n_links"] * count_links
    ).columns
    return _with_groups(docs, join, id_column, text_column, pack_bytes).select(
        *unpack_struct("row", other_columns),
        F.col("size").alias("n_shingles"),
        F.expr("IF(size = 0, id, keeper.lowest) AS component_id"),
        *[F.expr("IF(size = 0, 0, copies - 1 + links) AS n_links")] * count_links,
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_size: int = 256,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Keep exactly one row per `with_jaccard_groups` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by the smallest SHA-256 of the text.
    Rows without words are singleton components and are always kept.
    """
    join = _Join(Fraction(str(threshold)), shingle_words, False, shard_size)
    grouped = _with_groups(docs, join, id_column, text_column, pack_bytes)
    canonical = grouped.filter(
        "size = 0 OR (digest = keeper.digest AND id <=> keeper.lowest)"
    )
    is_unique = F.expr("size = 0 OR copies = 1")
    deduplicated = canonical.filter(~is_unique).dropDuplicates(["digest"])
    return (
        canonical.filter(is_unique)
        .union(deduplicated)
        .select(unpack_struct("row", docs.columns))
    )


def _with_groups(
    docs: DataFrame, join: "_Join", id_column: str, text_column: str, pack_bytes: int
) -> DataFrame:
    """Return each `row` with its `id`, text statistics and component representative (`keeper`)."""
    if not 0 < join.threshold <= 1 or join.shingle_words < 1:
        raise ValueError(
            "The threshold lies above 0 and up to 1, and a shingle has words"
        )
    doc_id = named(id_column).cast("long").alias("id")
    text = F.coalesce(named(text_column).cast("string"), F.lit(""))
    texts = docs.select(text.alias("text"), F.expr("1L AS copies"), doc_id)
    texts = texts.mapInArrow(_deduplicate_batches, _TEXT_SCHEMA)
    packs = Packs(texts, F.xxhash64("text"), total_text_bytes(docs, text), pack_bytes)
    counts = packs.census(join.all_shingles)
    profiles = materialize(
        packs.apply(partial(join.profile, packs.count), _PROFILE_SCHEMA, [counts])
    )

    sharded = _assign_shards(profiles.filter("oddness IS NOT NULL"), join)
    matches = materialize(_search_other_shards(sharded, join))
    edges = sharded.select("node", "root").union(matches.select("root", "reached"))
    stats = profiles.select("digest", "node", "copies", "lowest", "size")
    stats = stats.join(connected_components(edges), "node", "left")
    stats = stats.withColumn("root", F.coalesce("root", "node"))
    if join.count_links:
        link_counts = aggregate(matches, ["node"], "sum(links) AS links")
        stats = stats.join(link_counts, "node", "left").fillna(0, "links")
    canonical = aggregate(
        stats, ["root"], "min(struct(lowest IS NULL, lowest, digest)) AS keeper"
    )
    digest = F.unhex(F.sha2(text, 256)).alias("digest")
    rows = docs.select(F.struct("*").alias("row"), doc_id, digest)
    return lookup_join(
        rows, lookup_join(stats, canonical, ["root"]), ["digest"], "left"
    )


def _assign_shards(candidates: DataFrame, join: "_Join") -> DataFrame:
    """Assign each text a shard, keyed by `pivot` and `slice`, and an initial component `root`."""
    signatures = candidates.selectExpr(
        "node", "size", "oddness", "explode(badges) AS badge"
    )
    most_typical = aggregate(
        signatures, ["badge"], "min(struct(oddness, node)) AS best"
    )
    pivots = aggregate(
        lookup_join(signatures, most_typical, ["badge"]),
        ["node", "size"],
        "min(best).node pivot",
    )
    shards = materialize(
        salt_groups(pivots, ["pivot"], "node", join.load()).drop("size")
    )
    profiles = candidates.selectExpr(
        "node", "node AS root", "copies", "size", "shared", "sketch"
    )
    members = shards.join(profiles, "node")
    if join.count_links:
        return materialize(members)
    pivot_replicas = shards.selectExpr(
        "pivot AS node", "pivot", "slices", "slice"
    ).distinct()
    shard_rows = _union_probe_and_build(
        lookup_join(pivot_replicas, profiles, ["node"]), members
    )
    shards = _group_round_robin(shard_rows, ["pivot"], "slice")
    schema = members.schema.toNullable()
    return materialize(
        shards.applyInArrow(lambda texts: join.search_at_home(texts), schema)
    )


def _search_other_shards(sharded: DataFrame, join: "_Join") -> DataFrame:
    """For each text, probe the shards that may hold matches it is not yet connected to.

    Texts connected to their shard's pivot (`core`) are probed separately from the rest. The
    symmetric difference of a matching pair's shared shingles is smaller than their combined
    `slack`, and the smaller text, which is on the build side, must have positive slack.
    """
    slack = F.size("shared") - join.overlap_with_larger(F.col("size")) + 1
    is_core = F.expr("root = pivot") & F.lit(not join.count_links)
    sharded = sharded.withColumns({"core": is_core, "slack": slack})
    indexed = sharded.filter("slack > 0")
    probes = materialize(_find_probe_shards(sharded, indexed, join))
    probes = salt_groups(probes, ["pivot", "core", "target"], "node", join.load())
    probes = materialize(
        probes.selectExpr("node", "pivot", "core", "target AS slice", "slice AS lane")
    )

    probe_side = lookup_join(probes, sharded.select(*_SEARCH_COLUMNS), ["node"])
    build_side = lookup_join(
        probes.drop("node").distinct(),
        indexed.select(*_SHARD_KEY, *_SEARCH_COLUMNS),
        _SHARD_KEY,
    )
    grouped = _group_round_robin(
        _union_probe_and_build(probe_side, build_side), _SHARD_KEY, "lane"
    )
    return grouped.applyInArrow(
        lambda texts: join.search_as_guests(texts), _MATCH_SCHEMA
    )


def _find_probe_shards(
    sharded: DataFrame, indexed: DataFrame, join: "_Join"
) -> DataFrame:
    """Find the shards each text must probe, without shuffling any shingle sets."""
    load = join.load() / _SHARDS_PER_GROUP
    num_shard_groups = sharded.agg(F.ceil(F.sum(load))).first()[0] or 1
    shard_group = _round_robin_partition(["pivot"], "run", num_shard_groups).alias(
        "district"
    )
    indexed = indexed.withColumn("run", F.expr(f"slice div {_SHARDS_PER_GROUP}"))
    probes = (
        _find_candidate_runs(sharded, indexed, join)
        .select("node", "size", shard_group)
        .distinct()
    )
    probes = salt_groups(materialize(probes), ["district"], "node", load)
    probes = probes.selectExpr("node", "district", "slice AS lane")

    sketch_columns = ["node", "root", "size", "slack", "sketch", *_SHARD_KEY]
    probe_side = lookup_join(probes, sharded.select(sketch_columns), ["node"])
    build_side = lookup_join(
        probes.drop("node").distinct(),
        indexed.select(shard_group, *sketch_columns),
        ["district"],
    )
    grouped = _group_round_robin(
        _union_probe_and_build(probe_side, build_side), ["district"], "lane"
    )
    return grouped.applyInArrow(lambda texts: join.plan_visits(texts), _PROBE_SCHEMA)


def _find_candidate_runs(
    sharded: DataFrame, indexed: DataFrame, join: "_Join"
) -> DataFrame:
    """Pair each text with every `run` (a cluster's shards in one shard group) matching its prefix.

    A cluster's core shards are indexed as one range to keep the index small for large clusters.
    """
    prefix_index = indexed.select(
        "pivot",
        "core",
        F.expr("IF(core, 0, run) AS first"),
        F.expr(f"IF(core, (slices - 1) div {_SHARDS_PER_GROUP}, run) AS last"),
        _explode_prefix(join.overlap_with_larger(F.col("size"))),
    ).distinct()
    probes = sharded.select(
        "node",
        "size",
        F.struct("root", "pivot", "slices").alias("own"),
        _explode_prefix(join.overlap_with_smaller(F.col("size"))),
    )
    runs = lookup_join(probes, prefix_index, ["shingle"])
    if not join.count_links:
        runs = runs.filter(
            "NOT (core AND own.root = pivot OR own.pivot = pivot AND own.slices = 1)"
        )
    return runs.selectExpr(
        "node", "size", "pivot", "explode(sequence(first, last)) AS run"
    )


def _union_probe_and_build(probe_side: DataFrame, build_side: DataFrame) -> DataFrame:
    probe_side = probe_side.withColumn("guest", F.lit(True))
    return build_side.withColumn("guest", F.lit(False)).unionByName(probe_side)


def _group_round_robin(
    df: DataFrame, keys: Sequence[str], salt_column: str
) -> GroupedData:
    """Group by `keys` and `salt_column`, spreading each key's salts across partitions."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = df.withColumn(
        "task", _round_robin_partition(keys, salt_column, num_partitions)
    ).repartitionById(num_partitions, "task")
    return partitioned.groupBy("task", *keys, salt_column)


def _round_robin_partition(
    keys: Sequence[str], salt_column: str, num_partitions: int
) -> Column:
    """Return a partition id: the hash of `keys` plus the salt, modulo `num_partitions`."""
    return F.pmod(
        F.pmod(F.xxhash64(*keys), num_partitions) + F.col(salt_column), num_partitions
    ).cast("int")


def _explode_prefix(min_overlap: Column) -> Column:
    """Explode a text's rarest shared shingles, enough that any `min_overlap` match includes one."""
    prefix_length = (F.size("shared") - min_overlap + 1).cast("int")
    return F.explode(F.slice("shared", 1, prefix_length)).alias("shingle")


@dataclass(frozen=True)
class _Join:
    """Configuration and executor-side steps of a similarity join."""

    threshold: Fraction
    shingle_words: int
    count_links: bool
    shard_size: int

    def load(self) -> Column:
        return (1 + F.col("size") / _SHINGLES_PER_SLOT) / self.shard_size

    def overlap_with_smaller(self, size):
        """Return the minimum shingle overlap required for any match."""
        return _ceil_fraction(size, self.threshold)

    def overlap_with_larger(self, size):
        """Return the minimum shingle overlap required to match a set of equal or larger size."""
        return _ceil_fraction(size, 2 * self.threshold / (1 + self.threshold))

    def all_shingles(self, rows: pa.Table, _: list) -> list[np.ndarray]:
        return [shingle_sets(_merge_duplicates(rows)["text"], self.shingle_words)[0]]

    def profile(
        self, num_buckets: int, rows: pa.Table, lookups: list[pa.Table]
    ) -> list:
        """Profile each distinct text in a pack. `oddness` is null for texts that cannot match."""
        texts = _merge_duplicates(rows)
        shingles, offsets = shingle_sets(texts["text"], self.shingle_words)
        frequencies = Frequencies.from_reply(lookups[0], num_buckets).of(shingles)
        sizes = np.diff(offsets)
        shared_counts = np.diff(lengths_to_offsets(frequencies > 1)[offsets])
        is_candidate = (sizes > 0) & (shared_counts >= self.overlap_with_smaller(sizes))
        shared = [shingles[:0]]
        sketches, signatures, atypical_ratios = ([None] * len(texts) for _ in range(3))
        for i in np.flatnonzero(is_candidate):
            text_shingles, counts = (
                values[offsets[i] : offsets[i + 1]]
                for values in (shingles, frequencies)
            )
            shared.append(
                text_shingles[np.argsort(counts, kind="stable")[-shared_counts[i] :]]
            )
            sketches[i] = parity_sketch(shared[-1], len(text_shingles))
            median_count = np.sort(counts)[len(counts) // 2]
            typical = text_shingles[
                (counts > median_count / 2) & (counts / 2 < median_count)
            ]
            signatures[i] = typical[:_SIGNATURE_SIZE].view(np.int64)
            atypical_ratios[i] = 1 - len(typical) / len(text_shingles)
        digests = [sha256(text.as_buffer()).digest() for text in texts["text"]]
        nodes = (rows["pack"][0].as_py() << 32) + np.arange(len(texts))
        shared = lists(
            np.concatenate(shared).view(np.int64),
            lengths_to_offsets(shared_counts * is_candidate),
        )
        stats = [digests, nodes, texts["copies"], texts["id"], sizes]
        return [*stats, shared, sketches, signatures, atypical_ratios]

    def search_at_home(self, shard: pa.Table) -> pa.Table:
        """Self-join a shard. Texts connected to the replicated pivot take it as their root."""
        shard = shard.sort_by([("size", "ascending"), ("node", "ascending")])
        is_replica = shard["guest"].to_numpy()
        all_rows = np.ones(len(shard), bool)
        roots, _ = self._search(shard, all_rows, all_rows)
        roots = np.where(
            roots == roots[is_replica][0], shard["pivot"].to_numpy(), roots
        )
        shard = shard.set_column(
            shard.column_names.index("root"), "root", pa.array(roots)
        )
        return shard.drop_columns(["guest", "task"]).filter(~is_replica)

    def plan_visits(self, shard_group: pa.Table) -> pa.Table:
        """Pair each probe row with the shards where a text passes the size and sketch filters."""
        shard_group = shard_group.sort_by(
            [(name, "ascending") for name in ("size", "node")]
        )
        is_probe = shard_group["guest"].to_numpy()
        probe_side = shard_group.filter(is_probe)
        build_side = shard_group.filter(~is_probe)
        sizes, slacks, nodes, roots, pivots, is_core, slices = (
            build_side[name].to_numpy()
            for name in ("size", "slack", "node", "root", *_SHARD_KEY)
        )
        shard_keys = np.column_stack([pivots, is_core, slices])
        _, first_rows, shard_ids = np.unique(
            shard_keys, axis=0, return_index=True, return_inverse=True
        )
        starts = sizes.searchsorted(
            self.overlap_with_smaller(probe_side["size"].to_numpy())
        ).tolist()
        stops = np.cumsum(~is_probe)[is_probe].tolist()
        sketches = SketchTable(build_side["sketch"])
        targets = []
        for probe, start, stop in zip(probe_side.to_pylist(), starts, stops):
            min_distances = sketches.least_differences(probe["sketch"], start, stop)
            candidates = start + np.flatnonzero(
                min_distances - probe["slack"] < slacks[start:stop]
            )
            if self.count_links:
                candidates = candidates[nodes[candidates] != probe["node"]]
            else:
                in_other_shard = (pivots[candidates] != probe["pivot"]) | (
                    slices[candidates] != probe["slice"]
                )
                candidates = candidates[
                    in_other_shard & (roots[candidates] != probe["root"])
                ]
            targets.append(np.unique(shard_ids[candidates]))
        probe_indices = np.repeat(np.arange(len(probe_side)), list(map(len, targets)))
        probe_rows = probe_side.select(["node", "size"]).take(probe_indices)
        target_keys = build_side.select(_SHARD_KEY).take(
            first_rows[np.concatenate([shard_ids[:0], *targets])]
        )
        names = ["node", "size", "pivot", "core", "target"]
        return pa.table(probe_rows.columns + target_keys.columns, names)

    def search_as_guests(self, shard: pa.Table) -> pa.Table:
        """Match probe rows against a shard's build side and return the texts that gain links."""
        shard = shard.sort_by([("size", "ascending"), ("node", "ascending")])
        is_probe = shard["guest"].to_numpy()
        new_roots, link_counts = self._search(shard, is_probe, ~is_probe)
        columns = {
            "node": shard["node"],
            "root": shard["root"],
            "reached": new_roots,
            "links": link_counts,
        }
        return pa.table(columns).filter(link_counts > 0)

    def _search(
        self, texts: pa.Table, is_probe: np.ndarray, is_indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match each probe text against earlier indexed texts and return roots and link counts."""
        nodes, roots, copies, sizes = (
            texts[name].to_numpy().copy() for name in _SEARCH_COLUMNS[:4]
        )
        lengths = pc.list_value_length(texts["shared"]).to_numpy()
        shingles = pc.list_flatten(texts["shared"]).to_numpy()
        offsets = lengths_to_offsets(lengths)
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        index = InvertedIndex(
            shingles[is_indexed[text_indices]], text_indices[is_indexed[text_indices]]
        )
        overlap_ratio = self.threshold / (1 + self.threshold)
        link_counts = np.zeros(len(texts), np.int64)
        for query in np.flatnonzero(is_probe):
            is_candidate = is_indexed[:query] & (
                sizes[:query] >= self.overlap_with_smaller(sizes[query])
            )
            labels = nodes if self.count_links else roots
            is_candidate &= labels[:query] != labels[query]
            if not is_candidate.any():
                continue
            required_overlaps = _ceil_fraction(
                sizes[:query] + sizes[query], overlap_ratio
            )
            posting_lists = index.lists(shingles[offsets[query] : offsets[query + 1]])
            min_overlap = int(required_overlaps[is_candidate.argmax()])
            for candidate, overlap in divide_skip(
                posting_lists, min_overlap, partial(_next_true, is_candidate)
            ):
                if overlap >= required_overlaps[candidate]:
                    link_counts[[query, candidate]] += copies[[candidate, query]]
                    min_root, max_root = sorted(roots[[query, candidate]])
                    roots[roots == max_root] = min_root
                    is_candidate &= labels[:query] != labels[query]
        return roots, link_counts


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts, LOWER_CASE)
    counts = np.diff(words.bounds)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    hashes = ngram_hashes(
        np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0), width
    )
    sets = []
    for start, end in pairwise(lengths_to_offsets(counts + padding).tolist()):
        shingles = np.sort(hashes[start : max(start, end - width + 1)])
        sets.append(shingles[run_offsets(shingles)[:-1]])
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _ceil_fraction(size, fraction: Fraction):
    """Return `ceil(size * fraction)` for a scalar, array or Column."""
    scaled = size * fraction.numerator + fraction.denominator - 1
    if isinstance(scaled, Column):
        return F.call_function("div", scaled, F.lit(fraction.denominator))
    return scaled // fraction.denominator


def _next_true(mask: np.ndarray, start: int) -> int | None:
    remaining = mask[start:]
    return start + int(remaining.argmax()) if remaining.any() else None


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _merge_duplicates(pa.table(batch)).to_batches()


def _merge_duplicates(texts: pa.Table) -> pa.Table:
    groups = texts.group_by("text", use_threads=False)
    merged = groups.aggregate([("copies", "sum"), ("id", "min")])
    return merged.rename_columns({"copies_sum": "copies", "id_min": "id"})
