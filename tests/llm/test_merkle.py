"""Tests for Merkle manifests against reference trees built level by level in memory."""

from collections import Counter
from hashlib import sha256
from itertools import batched, groupby

import pytest

from hexleaf.llm import merkle, queries
from hexleaf.llm.time_forward import TreeShape
from tests.builders import make_df, collect_dicts, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, no_broadcasts, with_conflicting_columns

FIELDS = ("doc_id", "lang", "text")


def sha256_hex(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: dict, fields) -> str:
    return sha256_hex(
        *(
            "-" if row[name] is None else f"{len(str(row[name]).encode())}:{row[name]}"
            for name in fields
        )
    )


def build_merkle_tree(leaves: list[str], fanout: int) -> tuple[str, list[list]]:
    level = leaves
    proofs = [[] for _ in leaves]
    leaves_per_node = 1
    while len(level) > 1:
        children = list(batched(level, fanout))
        for leaf_index, proof in enumerate(proofs):
            parent, position = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(children[parent][:position]),
                    "".join(children[parent][position + 1 :]),
                )
            )
        level = [sha256_hex(*siblings) for siblings in children]
        leaves_per_node = leaves_per_node * fanout
    return level[0], proofs


def reference_manifest(rows: list[dict], fields, fanout: int = 2) -> Counter:
    """Return the expected manifest as a Counter of (doc_id, leaf, subroot, root, proof) tuples."""

    def sort_key(row: dict) -> tuple:
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id or 0,
            hash_leaf(row, fields),
        )

    groups = [
        list(members)
        for _, members in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    trees = [
        build_merkle_tree([hash_leaf(row, fields) for row in members], fanout)
        for members in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return Counter(
        (row["doc_id"], hash_leaf(row, fields), subroot, root, (*proof, *subroot_proof))
        for members, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(members, proofs)
    )


def count_manifest_rows(manifest) -> Counter:
    rows = collect_dicts(manifest.select("doc_id", "leaf", "subroot", "root", "proof"))
    return Counter(
        (*list(row.values())[:4], tuple(tuple(step.values()) for step in row["proof"]))
        for row in rows
    )


def table(spark, rows):
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, lang string, text string", rows).repartition(3)
    )
    return docs.selectExpr(
        "*",
        *(
            f"0 AS `{name}`"
            for name in "tree leaf root proof group width number a.b".split()
        ),
    )


def test_query_matches_brute_force(spark, larger_data_dir):
    rows = collect_dicts(queries.read(spark, larger_data_dir, "documents"))
    assert count_manifest_rows(
        queries.document_manifest(spark, larger_data_dir)
    ) == reference_manifest(rows, queries.MANIFEST_FIELDS)


@pytest.mark.parametrize("shape", [TreeShape(2, 2), TreeShape(3, 2)], ids=str)
def test_multi_tier_trees_match_reference_with_edge_case_rows_and_skewed_groups(
    spark, shape
):
    group_sizes = {
        None: 3,
        "": 1,
        "Z": 2,
        "a": 4,
        "b": 5,
        "c": 9,
        "d": 16,
        "e": 17,
        "hot": 83,
        "￿": 1,
        "🙂": 10,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [
        ((-3) ** (n % 39) + n, lang, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)])
        for n, lang in enumerate(langs)
    ]
    docs = table(
        spark,
        [*rows, rows[70], rows[70], (rows[70][0], "hot", "other"), (None, "hot", "x")],
    )
    with no_broadcasts(spark):
        manifest = merkle.build_manifest(docs, FIELDS, "lang", shape)
    assert count_manifest_rows(manifest) == reference_manifest(
        collect_dicts(docs.select(*FIELDS)), FIELDS, shape.fanout
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    leaf = sha256_hex("1:7", "-", "2:é")
    docs = table(spark, [(7, None, "é")])
    assert count_manifest_rows(merkle.build_manifest(docs, FIELDS, "lang")) == {
        (7, leaf, leaf, leaf, ()): 1
    }
    assert merkle.verify_manifest(
        docs.limit(0), merkle.build_manifest(docs.limit(0), FIELDS, "lang"), FIELDS
    ).isEmpty()


def test_only_modified_deleted_and_inserted_rows_fail_verification(spark):
    rows = [(n, "ab"[n % 2], "") for n in range(8)] + [
        (7, "b", "shares its id"),
        (None, "a", "has no id"),
    ]
    manifest = merkle.build_manifest(table(spark, rows), FIELDS, "lang")
    current_rows = [
        (0, "a", None),
        (1, "a", ""),
        *rows[3:],
        rows[5],
        (4, "a", "second"),
        (99, "a", ""),
    ]
    result_df = merkle.verify_manifest(table(spark, current_rows), manifest, FIELDS)
    failed_df = result_df.filter("NOT verified").selectExpr(
        "doc_id", "leaf IS NOT NULL", "folded_root IS NOT NULL"
    )
    assert collect_tuples(failed_df) == [
        (0, True, True),
        (1, True, True),
        (2, True, False),
        (4, False, False),
        (99, False, False),
    ]
    assert result_df.filter("verified AND folded_root = root").count() == 7
