import random
from collections import Counter
from dataclasses import replace
from hashlib import sha256
from itertools import batched, groupby

import pytest

from podium.llm.merkle import (
    Manifest,
    build_manifest,
    diff_manifests,
    verify,
    with_proofs,
)
from podium.sources.tables import literal_table
from tests.llm.corpora import sort_rows, with_extra_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def compute_root_from_proof(leaf: str, proof: list[tuple]) -> str:
    for left_siblings, right_siblings in proof:
        leaf = digest(left_siblings + leaf + right_siblings)
    return leaf


def build_merkle_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple]]]:
    """Build a Merkle tree bottom-up and return its root and each leaf's inclusion proof."""
    positions = list(range(len(nodes)))
    proofs = [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fanout))
        for leaf_idx, proof in enumerate(proofs):
            positions[leaf_idx], offset = divmod(positions[leaf_idx], fanout)
            siblings = sibling_groups[positions[leaf_idx]]
            proof.append(("".join(siblings[:offset]), "".join(siblings[offset + 1 :])))
        nodes = [digest("".join(siblings)) for siblings in sibling_groups]
    return nodes[0], proofs


def reference_root_and_proofs(
    rows: list[tuple], fanout: int
) -> tuple[str, list[tuple]]:
    """Return the Merkle root and a (row, rank, leaf, subroot, proof) tuple for each row."""

    def sort_key(row):
        source_key = row[1] is not None, (row[1] or "").encode()
        return source_key, row[0] is not None, row[0] or 0, leaf_of(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_merkle_tree(list(map(leaf_of, group)), fanout) for group in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return root, [
        (row, rank, leaf_of(row), subroot, proofs[rank] + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for rank, row in enumerate(group)
    ]


def generate_corpus() -> list[tuple]:
    """Generate a corpus with a large source, sources at and just above the fanout, and edge cases."""
    sizes = {"big": 300, None: 3, "": 1, "Z": 16, "é": 17, "～": 2, "😀": 9}
    sizes |= {f"s{i}": 1 + i % 3 for i in range(12)}
    ids = iter(random.Random(4).sample(range(-500, 5000), 1000))
    rows = [
        (next(ids), s, "en", n, f"Text {n}")
        for s, size in sizes.items()
        for n in range(size)
    ]
    rows += [
        (None, "odd", None, None, None),
        (9000, "odd", "", 0, ""),
        (9000, "big", "-", 1, "語"),
    ]
    return (
        rows
        + [(9001, "odd", "en", 5, "long " * 100_000)]
        + [(9002, "odd", "en", 1, "x")] * 70
    )


def normalize_proof_rows(rows) -> list:
    return sort_rows((*row[:-1], row[-1] and list(map(tuple, row[-1]))) for row in rows)


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(
        with_extra_columns(
            literal_table(spark, generate_corpus(), SCHEMA), "leaf", "rank", "id"
        )
    )


@pytest.mark.parametrize("fanout", [16, 3])
def test_top_down_proofs_match_reference_tree(spark, many_partitions, target, fanout):
    root, entries = reference_root_and_proofs(generate_corpus(), fanout)
    build_manifest(
        literal_table(spark, generate_corpus(), SCHEMA).repartition(5), target, fanout
    )
    manifest = Manifest.open(spark, target)
    requests_df = with_extra_columns(
        manifest.table(spark, "entries").drop("leaf_count"), "digit", "proof"
    )
    assert manifest.root == root
    assert normalize_proof_rows(
        with_proofs(requests_df, manifest).collect()
    ) == sort_rows(
        (*row[:2], rank, "digit", *proof_fields) for row, rank, *proof_fields in entries
    )


def test_nodes_are_content_addressed_and_identical_subtrees_deduplicated(
    spark, manifest
):
    nodes = manifest.table(spark, "nodes").collect()
    assert manifest.root == reference_root_and_proofs(generate_corpus(), 16)[0]
    assert all(node.digest == digest("".join(node.children)) for node in nodes)
    assert [node.children for node in nodes].count(
        [leaf_of(generate_corpus()[-1])] * 16
    ) == 1


def test_only_unchanged_rows_are_verified(spark, manifest):
    first_row = generate_corpus()[0]
    # Deliberately altered rows: one field of each kind, null instead of empty text, and an unknown ID.
    altered = [
        (*first_row[:i], value, *first_row[i + 1 :])
        for i, value in [(1, "Z"), (3, 7), (4, "text 0")]
    ]
    altered += [(9000, "odd", "", 0, None), (77_777, *first_row[1:])]
    rows = generate_corpus()[::9] + generate_corpus()[-75:] + altered
    docs_df = with_extra_columns(literal_table(spark, rows, SCHEMA), "root", "verified")
    actual = verify(docs_df, manifest).collect()
    expected = ((row[0], row not in altered) for row in rows)
    assert sort_rows((row.doc_id, row.verified) for row in actual) == sort_rows(
        expected
    )
    assert [row.doc_id for row in actual if row.proof is None] == [77_777]


def test_diff_manifests_returns_row_count_deltas(spark, manifest):
    # Corrupt the copy: drop rows and some duplicates, alter one row, duplicate one and add a source.
    old_rows = generate_corpus()
    new_rows = [row for row in old_rows[:-20] if row[1] != "é" and row[0] is not None]
    new_rows[150] = (*new_rows[150][:4], "altered")
    new_rows += [old_rows[301], (7000, "new", None, None, None)]
    deltas = Counter(new_rows)
    deltas.subtract(old_rows)
    new_manifest = build_manifest(literal_table(spark, new_rows, SCHEMA))
    assert sort_rows(
        diff_manifests(spark, manifest, new_manifest).collect()
    ) == sort_rows(
        (*row[:2], leaf_of(row), delta) for row, delta in deltas.items() if delta
    )
    assert diff_manifests(spark, new_manifest, new_manifest).isEmpty()
    with pytest.raises(ValueError, match="different fields"):
        diff_manifests(spark, manifest, replace(new_manifest, fields=["text"]))


def test_missing_leaf_returns_null_proof(spark, manifest):
    requests = [
        ("Z", 16),
        ("é", 17),
        ("big", 4000),
        ("big", -1),
        ("big", None),
        ("unknown", 0),
    ]
    result_df = with_proofs(
        literal_table(spark, requests, "source string, rank long"), manifest
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        (*row, None, None, None) for row in requests
    )


def test_root_is_leaf_for_single_document_and_null_for_empty_corpus(spark):
    row = generate_corpus()[0]
    single_df = literal_table(spark, [row], SCHEMA)
    leaf = leaf_of(row)
    single_manifest = build_manifest(single_df)
    assert sort_rows(verify(single_df, single_manifest).collect()) == [
        (row[0], leaf, leaf, leaf, [], leaf, True)
    ]
    assert verify(single_df.limit(0), single_manifest).isEmpty()
    empty_manifest = build_manifest(single_df.limit(0))
    assert sort_rows(verify(single_df, empty_manifest).collect()) == [
        (row[0], *[None] * 5, False)
    ]
    assert sort_rows(
        diff_manifests(spark, single_manifest, empty_manifest).collect()
    ) == [(*row[:2], leaf, -1)]
