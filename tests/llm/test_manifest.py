"""Tests for the manifest against reference Merkle trees built level by level. Documents and tampering are synthetic."""

import hashlib
import random

import pytest

from acreline.llm.manifest import build_manifest, read_manifest, verify_documents
from acreline.llm.queries import manifest_audit
from acreline.llm.tree_layout import BlockLayout
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_df,
    sorted_rows,
    with_extra_columns,
)


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(doc_id, text, lang, source, n_chars) -> str:
    fields = (doc_id, source, lang, n_chars, text)
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in fields
        )
    )


def reference_merkle_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof path as ``(left, right)`` sibling hashes per level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for path, (group_index, offset) in zip(
            paths, (divmod(pos, fan_out) for pos in positions)
        ):
            path.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, positions = [sha256_hex(*group) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], paths


def reference_audit(
    rows: list[tuple], copies: list[tuple], fan_out: int = 16
) -> list[tuple]:
    """Return the expected audit rows, verifying each of ``copies`` against the same position in ``rows``."""
    sources = sorted(
        {row[3] for row in rows},
        key=lambda source: (source is not None, (source or "").encode()),
    )
    ordered = sorted(
        (row[0] is not None, row[0], reference_leaf_hash(*row), row[3]) for row in rows
    )
    leaves = [
        [leaf for _, _, leaf, leaf_source in ordered if leaf_source == source]
        for source in sources
    ]
    trees = [reference_merkle_tree(source_leaves, fan_out) for source_leaves in leaves]
    (root, upper_paths), proofs, audit = (
        reference_merkle_tree([subroot for subroot, _ in trees], fan_out),
        {},
        [],
    )
    for source_leaves, (subroot, paths), upper_path in zip(leaves, trees, upper_paths):
        for leaf, path in zip(source_leaves, paths):
            proofs.setdefault(leaf, (subroot, path + upper_path))
    for row, copy in zip(rows, copies):
        (subroot, path), digest = proofs[
            reference_leaf_hash(*row)
        ], reference_leaf_hash(*copy)
        for left, right in path:
            digest = sha256_hex(left, digest, right)
        audit.append(
            (
                row[0],
                reference_leaf_hash(*row),
                subroot,
                root,
                sha256_hex(*map("".join, path)),
                digest,
                digest == root,
            )
        )
    return audit


def make_documents(sizes: dict[str | None, int]) -> list[tuple]:
    sources = [source for source, size in sizes.items() for _ in range(size)]
    random.Random(13).shuffle(sources)
    return [
        (doc_id, f"Text é {doc_id}", "en", source, 9)
        for doc_id, source in enumerate(sources, start=-5)
    ]


def recursive_order(
    fan_out: int, root_level: int, index: int, levels: int, leaf_count: int
) -> list[tuple[int, int]]:
    """Return a subtree's ``(level, index)`` nodes in van Emde Boas order: the upper half, then each lower subtree."""
    if levels == 1:
        return [(root_level, index)] if index * fan_out**root_level < leaf_count else []
    upper_levels = levels - levels // 2
    subtree_roots = range(
        index * fan_out**upper_levels, (index + 1) * fan_out**upper_levels
    )
    subtrees = (
        recursive_order(
            fan_out, root_level - upper_levels, root, levels // 2, leaf_count
        )
        for root in subtree_roots
    )
    return sum(
        subtrees, recursive_order(fan_out, root_level, index, upper_levels, leaf_count)
    )


@pytest.mark.parametrize(
    ("fan_out", "height"), [(2, 0), (2, 3), (2, 6), (3, 4), (16, 2)]
)
def test_addresses_are_contiguous_in_recursive_order(fan_out, height):
    for leaf_count in range(1, fan_out**height + 1):
        layout, order = BlockLayout(fan_out, height, leaf_count), recursive_order(
            fan_out, height, 0, height + 1, leaf_count
        )
        assert [layout.addresses[level][index] for level, index in order] == list(
            range(layout.size)
        )


def test_four_level_binary_tree_has_van_emde_boas_layout():
    levels = [level.tolist() for level in reversed(BlockLayout(2, 3, 8).addresses)]
    assert levels == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


@pytest.mark.parametrize(
    ("fan_out", "block_height", "sizes"),
    [
        (
            16,
            3,
            {
                "hot": 4097,
                "full": 256,
                "over": 17,
                "lone": 1,
                None: 16,
                "": 2,
                "😀": 1,
                "￿": 3,
            },
        ),
        (3, 2, {f"source {size}": size for size in (*range(1, 12), 27, 81, 82)}),
    ],
)
def test_digests_match_reference_merkle_tree(spark, fan_out, block_height, sizes):
    rows = make_documents(sizes)
    rows += [
        (9000, None, None, "odd", None),
        (9001, "", "", "odd", 0),
        (9002, "Long " * 400_000, "en", "odd", 1),
    ]
    rows += [
        (None, "no id", "en", "odd", 5),
        *[(9003, "twice", "en", "odd", 5)] * 2,
        (9003, "tie", "en", "odd", 3),
    ]
    copies = [
        (row[0], row[1] and row[1].lower(), *row[2:]) if n % 3 == 0 else row
        for n, row in enumerate(rows)
    ]
    original_df, tampered_df = (
        with_extra_columns(
            create_df(spark, DOCUMENT_SCHEMA, data), "id", "leaf", "key", "root"
        )
        for data in (rows, copies)
    )
    manifest = build_manifest(original_df, fan_out=fan_out, block_height=block_height)
    assert sorted_rows(manifest_audit(manifest, tampered_df).collect()) == sorted_rows(
        reference_audit(rows, copies, fan_out)
    )
    assert (
        max(row.leaves for row in manifest.blocks.select("leaves").collect())
        == fan_out**block_height
    )


def test_saved_manifest_detects_modified_and_unknown_documents_in_partial_copy(
    spark, tmp_path
):
    rows = make_documents({"a": 40, "b": 3})
    build_manifest(create_df(spark, DOCUMENT_SCHEMA, rows)).write(
        f"{tmp_path}/manifest"
    )
    partial_copy_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [rows[0], (*rows[1][:3], "moved", 9), (777, "stranger", "en", "a", 8)],
    )
    results = sorted(
        verify_documents(
            read_manifest(spark, f"{tmp_path}/manifest"), partial_copy_df
        ).collect()
    )
    assert [(row.verified, row.proof is None) for row in results] == [
        (True, False),
        (False, False),
        (False, True),
    ]


def test_root_is_leaf_for_single_document_and_none_for_empty_input(spark):
    single_doc_df = create_df(spark, DOCUMENT_SCHEMA, make_documents({"a": 1}))
    empty_df = create_df(spark, DOCUMENT_SCHEMA, [])
    (row,) = verify_documents(build_manifest(single_doc_df), single_doc_df).collect()
    assert row.verified and row.proof == [] and row.leaf == row.subroot == row.root
    empty_manifest = build_manifest(empty_df)
    assert (
        empty_manifest.root is None
        and verify_documents(empty_manifest, empty_df).collect() == []
    )
    assert not verify_documents(empty_manifest, single_doc_df).first().verified
