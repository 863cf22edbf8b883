"""Test the manifest against a pure-Python Merkle tree reference implementation."""

import hashlib
from collections import defaultdict

import pytest

from safralake.llm.manifest import Manifest, MerkleTreeConfig, write_manifest
from tests.llm.support import EDGE_CASE_ROWS, add_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_sorted_tuples

FIELDS = MerkleTreeConfig().fields


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: dict) -> str:
    values = [row[name] for name in FIELDS]
    return sha256_hex(
        "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def compute_root_from_proof(node_hash: str, proof: list[dict]) -> str:
    for level in proof:
        node_hash = sha256_hex(level["before"] + node_hash + level["after"])
    return node_hash


def build_reference_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    positions, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, pos in zip(proofs, positions):
            start = pos // arity * arity
            left_siblings = nodes[start:pos]
            right_siblings = nodes[pos + 1 : start + arity]
            proof.append(
                {"before": "".join(left_siblings), "after": "".join(right_siblings)}
            )
        nodes = [
            sha256_hex("".join(nodes[pos : pos + arity]))
            for pos in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], proofs


def build_reference_manifest(rows: list[dict], arity: int = 3) -> list[dict]:
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf_of(r))
    ):
        rows_by_source[row["source"]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_reference_tree(list(map(leaf_of, rows_by_source[source])), arity)
        for source in sources
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        {"doc_id": row["doc_id"], "source": source, "leaf": leaf_of(row)}
        | {"proof": proof + subroot_proof, "subroot": subroot, "root": root}
        for source, (subroot, proofs), subroot_proof in zip(
            sources, subtrees, subroot_proofs
        )
        for row, proof in zip(rows_by_source[source], proofs)
    ]


def document(doc_id: int | None, source: str | None, text: str | None = "a\nb") -> dict:
    return dict(zip(FIELDS, (doc_id, source, None if doc_id == 5 else "pt", 3, text)))


def table(spark, rows: list[dict]):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return add_conflicting_columns(
        create_df(spark, schema, [tuple(row.values()) for row in rows]).repartition(3)
    )


@pytest.mark.parametrize(
    "shape",
    [MerkleTreeConfig(block_levels=2), MerkleTreeConfig(arity=2, block_levels=4)],
)
def test_matches_reference_for_block_boundary_sizes_and_edge_cases(scattered, shape):
    source_sizes = {None: 1, "": 2, "Z": 3, "a": 4, "b": 9, "c": 10, "d": 17, "é": 28}
    source_sizes |= {"\uffff": 81, "🙂": 82}
    rows = [
        document(7 * n % 83, source)
        for source, size in source_sizes.items()
        for n in range(size)
    ]
    rows += [document(doc_id, "odd", text) for doc_id, text in EDGE_CASE_ROWS]
    manifest = write_manifest(table(scattered, rows), shape=shape)
    expected = build_reference_manifest(rows, shape.arity)
    assert_rows_equal(manifest.proofs().toArrow().to_pylist(), expected)
    assert manifest.root() == expected[0]["root"]


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    unchanged_rows = [
        document(1, "a"),
        document(1, "a", "two"),
        document(None, None),
        document(5, "b", None),
    ]
    write_manifest(
        table(spark, [*unchanged_rows, document(2, "a"), document(3, "b")]), tmp_path
    )
    modified_df = table(
        spark, [*unchanged_rows, document(2, "a", "ab"), document(4, "a")]
    )
    manifest = Manifest(spark, str(tmp_path))
    results = manifest.verify(modified_df).collect()
    failed = {row.doc_id: row for row in results if not row.verified}
    assert (
        len(results) == 6 and failed.keys() == {2, 3} and failed[3].folded_root is None
    )
    assert failed[2].folded_root == compute_root_from_proof(
        leaf_of(document(2, "a", "ab")), failed[2].proof
    )
    assert collect_sorted_tuples(manifest.unlisted(modified_df), "doc_id") == [
        (2,),
        (4,),
    ]


def test_single_leaf_is_root_and_empty_table_has_no_root(spark):
    single_row_manifest = write_manifest(table(spark, [document(1, "a")]))
    assert collect_sorted_tuples(single_row_manifest.proofs(), "root", "proof") == [
        (leaf_of(document(1, "a")), [])
    ]
    empty_manifest = write_manifest(table(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(table(spark, [])).collect() == []
    )
