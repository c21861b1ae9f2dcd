"""Merkle manifests for datasets: a single root hash that commits to every row, plus an inclusion proof per row.

Rows are hashed as they are read, so only digests are shuffled. Each group of rows, such as a language, has its own
tree and subroot, so it can be published or verified independently. The subroots are the leaves of a top-level tree.
All hashes are SHA-256 in lowercase hex, and digests are hashed in that text form.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexleaf.functions.expressions import (
    derive_columns,
    derive_columns_with_barrier,
    literal,
    to_aliased_columns,
)
from hexleaf.llm.groups import broadcast_if_small, quoted
from hexleaf.llm.time_forward import PROOF_SCHEMA, MerkleForest, TreeShape
from hexleaf.scratch import Stage, stage_as_parquet, staging


def build_manifest(
    docs_df: DataFrame,
    fields: Sequence[str],
    group_by: str,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build a materialized manifest with one row per input row: doc_id, `group`, leaf, subroot, root and `proof`.

    A leaf hash covers only the columns in `fields`. Leaves are sorted by doc_id and groups by value, ascending with
    nulls first and strings in byte order. Rows with duplicate ids each get a leaf, ordered by digest. Null and the
    empty string hash to different leaves. An empty input produces no rows and no root.
    """
    digests_df = docs_df.selectExpr(
        "doc_id", f"{quoted(group_by)} AS `group`", f"{leaf_digest(fields)} AS digest"
    )
    with staging(docs_df.sparkSession) as stage:
        numbered_df = _with_global_row_number(
            stage(digests_df), ["group", "doc_id", "digest"], stage
        )
        groups_df = stage(
            numbered_df.groupBy("group").agg(
                *to_aliased_columns(tree="min(number)", width="count(*)")
            )
        )
        n_groups, max_width = groups_df.selectExpr(
            "count(*)", "coalesce(max(width), 0)"
        ).first()
        group_lookup_df = broadcast_if_small(
            groups_df.withColumnRenamed("group", "known_group")
        )
        leaves_df = numbered_df.join(group_lookup_df, F.expr("`group` <=> known_group"))
        leaves_df = leaves_df.selectExpr(
            "tree", "number - tree AS position", "width", "digest", "doc_id", "`group`"
        )
        forest = MerkleForest(leaves_df, max_width, shape, stage)

        subroots_df = _with_global_row_number(
            forest.roots(), ["tree"], stage
        ).selectExpr(
            "0L AS tree",
            "number AS position",
            f"{n_groups}L AS width",
            "digest",
            "tree AS of",
        )
        top_tree = MerkleForest(subroots_df, n_groups, shape, stage)
        root = top_tree.roots().selectExpr("max(digest)").first()[0]
        empty_proofs_df = top_tree.roots().selectExpr(
            "tree", f"CAST(array() AS {PROOF_SCHEMA}) AS proof"
        )
        subroot_proofs_df = stage(
            top_tree.proofs(empty_proofs_df).selectExpr(
                "of AS tree", "digest AS subroot", "proof"
            )
        )

        proofs_df = forest.proofs(subroot_proofs_df.drop("subroot")).join(
            broadcast_if_small(subroot_proofs_df.drop("proof")), "tree"
        )
        columns = (
            "doc_id",
            "`group`",
            "digest AS leaf",
            "subroot",
            f"string({literal(root)}) AS root",
            "proof",
        )
        return stage_as_parquet(proofs_df.selectExpr(*columns))


def verify_manifest(
    docs_df: DataFrame, manifest_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Verify the current rows against a stored manifest, and return the manifest with `folded_root` and `verified`.

    `folded_root` is recomputed from the current row and the stored proof, and is null for deleted rows. A row missing
    from the manifest is appended with only its doc_id and marked unverified. Rows with duplicate ids are matched by
    leaf hash, and the number of exact duplicates is not checked.
    """
    with staging(docs_df.sparkSession) as stage:
        current_df = docs_df.selectExpr(
            "doc_id", f"{leaf_digest(fields)} AS leaf", "true AS is_present"
        )
        grouped = current_df.union(
            manifest_df.selectExpr("doc_id", "leaf", "false")
        ).groupBy("doc_id", "leaf")
        presence_df = grouped.agg(
            *to_aliased_columns(
                is_present="bool_or(is_present)", is_listed="NOT bool_and(is_present)"
            )
        )
        unmatched_df = stage(presence_df.filter("is_present != is_listed"))
        unlisted_df = unmatched_df.filter("is_present").selectExpr(
            "doc_id", "leaf AS found"
        )
        replacements_df = unlisted_df.groupBy("doc_id").agg(
            *to_aliased_columns(found="min(found)")
        )
        missing_df = stage(
            unmatched_df.filter("is_listed")
            .join(replacements_df, "doc_id", "left")
            .select("doc_id", "leaf", "found")
        )
        mismatches_df = stage_as_parquet(
            missing_df.unionByName(
                unlisted_df.join(missing_df, "found", "left_anti"),
                allowMissingColumns=True,
            )
        )

    altered_df = broadcast_if_small(
        mismatches_df.filter("leaf IS NOT NULL").selectExpr(
            "leaf", "found", "true AS is_altered"
        )
    )
    recomputed_df = derive_columns_with_barrier(
        manifest_df.join(altered_df, "leaf", "left"),
        folded_root=root_from_proof("if(is_altered, found, leaf)"),
    )
    added_df = mismatches_df.filter("leaf IS NULL").select("doc_id")
    result_df = recomputed_df.select(
        *map(quoted, manifest_df.columns), "folded_root"
    ).unionByName(added_df, allowMissingColumns=True)
    return derive_columns(result_df, verified="(folded_root = root) IS TRUE")


def leaf_digest(fields: Sequence[str]) -> str:
    """Return SQL for a row's leaf hash. Fields are length-prefixed, or '-' if null, so the encoding is unambiguous."""
    values = (f"string({quoted(name)})" for name in fields)
    encoded_fields = (
        f"coalesce(concat(octet_length({value}), ':', {value}), '-')"
        for value in values
    )
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def root_from_proof(leaf_expr: str, proof_expr: str = "proof") -> str:
    """Return SQL that computes the root hash from a leaf and its inclusion proof."""
    return f"aggregate({proof_expr}, {leaf_expr}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


def proof_digest(proof_expr: str = "proof") -> str:
    """Return SQL that hashes all siblings in a proof, ordered bottom-up and left to right."""
    return f"sha2(array_join(transform({proof_expr}, step -> concat(step.before, step.after)), ''), 256)"


def _with_global_row_number(
    staged_df: DataFrame, order_by: Sequence[str], stage: Stage
) -> DataFrame:
    """Add a 0-based global row `number` in `order_by` order.

    The sorted range partitions are materialized first, so losing an executor cannot change their boundaries.
    """
    sorted_df = staged_df.orderBy(*map(quoted, order_by))
    partitioned_df = stage(
        derive_columns(
            sorted_df, part="spark_partition_id()", mark="monotonically_increasing_id()"
        )
    )
    partition_stats_df = partitioned_df.groupBy("part").agg(
        *to_aliased_columns(n_rows="count(*)", first_mark="min(mark)")
    )
    # The unpartitioned window and the broadcast hold only one row per sort partition.
    offsets_df = partition_stats_df.selectExpr(
        "part", "sum(n_rows) OVER (ORDER BY part) - n_rows - first_mark AS shift"
    )
    joined_df = partitioned_df.join(F.broadcast(stage(offsets_df)), "part")
    return joined_df.selectExpr(
        *map(quoted, staged_df.columns), "mark + shift AS number"
    )
