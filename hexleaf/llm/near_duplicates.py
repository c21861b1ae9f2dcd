"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document under every (coordinate, value) entry of its signature. Two signatures that collide at t of n
   coordinates share one of the n - t + 1 rarest entries of each, so only that prefix is joined (Chaudhuri et al.,
   "A primitive operator for similarity joins", 2006). Prefix filtering skips the long posting lists of boilerplate.
3. Compare every document that shares a prefix entry with its anchor, the most typical document in its posting lists.
   This connects a group of near duplicates with one comparison per document, regardless of group size.
4. Bound what each document can match using the shingles unique to it. This exact bound separates any number of pages
   generated from the same template without comparing them.
5. Compare the remaining candidates, which share a posting list, may match and are not yet known to be connected, in
   tiles of bounded size. A tile counts collisions on signatures only, so it can hold thousands of documents.
6. Fetch full shingle sets only to verify the pairs that pass tile screening. Posting lists are never truncated, and
   only pairs that connect components are emitted.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hexleaf.functions.arrays import connected_component_labels
from hexleaf.functions.expressions import derive_columns, to_aliased_columns
from hexleaf.llm.batches import map_texts
from hexleaf.llm.groups import (
    salted_join,
    broadcast_if_small,
    with_group_aggregates,
    exclude_doc_ids,
)
from hexleaf.llm.minhash import (
    MIN_WEIGHT,
    SKETCH_SCHEMA,
    SimilarityConfig,
    compute_fine_signatures,
    link_tile,
    screen_tile,
    compute_sketches,
)
from hexleaf.operators.graph import contract_to_stars
from hexleaf.operators.joins import repartition_for_fanout, get_shuffle_partitions
from hexleaf.scratch import Stage, stage_as_parquet, staging

DOCUMENTS_PER_BLOCK = 512

_SIGNATURES_PER_SET = 16
_DOCUMENTS_PER_SALT = 64
_LINKS_PER_TASK = 1_000_000


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    docs_per_block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates and return one row per id: doc_id, n_shingles, component_id, kept and n_rows.

    `component_id` is the lowest id in the connected component. Texts are split on ASCII whitespace, and A to Z are
    lowercased. A null text or one without words has an empty shingle set and matches nothing. Rows with the same id are
    merged and counted in `n_rows`; if their texts differ, the id gets the largest shingle count and lowest component id
    among them. Rows with a null id are dropped. `docs_per_block` controls task size and does not affect the result.
    """
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    with staging(docs.sparkSession) as stage:
        sketches = stage(
            map_texts(
                texts, lambda batch: compute_sketches(batch, similarity), SKETCH_SCHEMA
            )
        )
        ranked = derive_columns(
            sketches,
            copy="row_number() OVER (PARTITION BY fingerprint ORDER BY doc_id)",
        )
        unique_docs = stage(
            ranked.filter("copy = 1 AND n_shingles > 0").select(
                "doc_id", "fingerprint", "signature"
            )
        )
        candidates = _find_candidates(unique_docs, similarity, stage)
        shingle_sets = stage(_recompute_shingle_sets(texts, candidates, similarity))
        anchor_results = stage(
            _with_max_match_size(
                _compare_with_anchors(shingle_sets, similarity),
                shingle_sets,
                similarity,
            )
        )
        anchor_edges = anchor_results.filter("is_linked").selectExpr(
            "doc_id", "anchor AS other_id"
        )
        with_prefixes = anchor_results.join(
            candidates.select("doc_id", "prefix", "commonest"), "doc_id"
        )
        tiles = stage(
            _tiles(with_prefixes, docs_per_block * _SIGNATURES_PER_SET, stage)
        )
        screened = stage(
            _retained(
                tiles,
                _build_tile_signatures(tiles, shingle_sets, stage),
                similarity,
                docs_per_block,
            )
        )
        tile_parts = screened.join(
            candidates.select("doc_id", "prefix"), "doc_id"
        ).join(shingle_sets.drop("anchor", "lane"), "doc_id")
        tile_parts = repartition_for_fanout(tile_parts, "tile", "part").groupBy(
            "tile", "part"
        )
        tile_edges = tile_parts.applyInArrow(
            lambda part: link_tile(part, similarity), "doc_id bigint, other_id bigint"
        )
        components = _connected_components(
            stage(anchor_edges.union(tile_edges).filter("doc_id != other_id"))
        )

        clusters = unique_docs.join(components, "doc_id", "left").selectExpr(
            "fingerprint", "coalesce(lowest, doc_id) lowest"
        )
        members = salted_join(
            sketches.drop("signature"), clusters, "fingerprint", "doc_id", "left"
        ).groupBy("doc_id")
        agg_exprs = to_aliased_columns(
            n_shingles="max(n_shingles)",
            component_id="min(coalesce(lowest, doc_id))",
            n_rows="count(*)",
        )
        result = stage_as_parquet(members.agg(*agg_exprs))
    return result.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, with all its columns. Rows with a null id are always kept."""
    clusters = cluster_near_duplicates(docs, similarity)
    unique_docs = exclude_doc_ids(docs, clusters.filter("NOT kept OR n_rows > 1"))
    duplicate_ids = clusters.filter("kept AND n_rows > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        docs.join(
            broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
    )


def _find_candidates(
    unique_docs: DataFrame, similarity: SimilarityConfig, stage: Stage
) -> DataFrame:
    """Find documents that share a prefix entry with another document.

    Returns doc_id, the shared entries (`prefix`), `anchor`, a salt (`lane`) and the most frequent signature entry
    (`commonest`). Longer posting lists use more salt values, so a popular anchor does not skew one task. Posting list
    statistics are materialized before being joined back, so that adaptive query execution can split a long list.
    """
    postings = unique_docs.selectExpr("doc_id", "explode(signature) AS entry")
    entry_counts = stage(
        postings.groupBy("entry")
        .agg(*to_aliased_columns(length="count(*)"))
        .filter("length > 1")
    )
    shared_entries = postings.join(entry_counts.hint("shuffle_hash"), "entry").groupBy(
        "doc_id"
    )
    shared_entries = shared_entries.agg(
        *to_aliased_columns(
            lists="sort_array(collect_list(struct(length, entry)))",
            typicality="sum(length)",
        )
    )
    # Entries unique to a document are its rarest, so they already count toward the prefix length.
    prefixes = shared_entries.filter(
        f"size(lists) >= {similarity.min_collisions}"
    ).selectExpr(
        "doc_id",
        "typicality",
        "element_at(lists, -1).entry AS commonest",
        f"slice(lists.entry, 1, size(lists) - {similarity.min_collisions - 1}) AS prefix",
    )
    prefix_postings = stage(prefixes).selectExpr(
        "* EXCEPT (prefix)", "explode(prefix) AS entry"
    )
    entry_stats = prefix_postings.groupBy("entry").agg(
        *to_aliased_columns(
            leader="min(struct(-typicality AS rank, doc_id))", length="count(*)"
        )
    )
    with_leaders = prefix_postings.join(
        stage(entry_stats.filter("length > 1")), "entry"
    )
    salt_sql = f"pmod(xxhash64(doc_id), least(max(length) DIV {_DOCUMENTS_PER_SALT} + 1, {get_shuffle_partitions(unique_docs)}))"
    agg_exprs = to_aliased_columns(
        prefix="collect_list(entry)",
        anchor="min(leader).doc_id",
        lane=salt_sql,
        commonest="min(commonest)",
    )
    return stage(with_leaders.groupBy("doc_id").agg(*agg_exprs))


def _recompute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute the candidates' shingle sets from text; storing them for the whole corpus would take twice its size."""
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("doc_id", "anchor", "lane")), "doc_id"
    )
    shingle_sets = map_texts(
        candidate_texts,
        lambda batch: compute_sketches(batch, similarity, True),
        f"{SKETCH_SCHEMA}, shingles array<bigint>",
    )
    ranked = derive_columns(
        shingle_sets,
        copy="row_number() OVER (PARTITION BY doc_id, fingerprint ORDER BY anchor)",
    )
    return ranked.filter("copy = 1").drop("copy", "fingerprint")


def _compare_with_anchors(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return doc_id, n_shingles, anchor and `is_linked`, which is true if the document matches its anchor."""
    anchors = shingle_sets.selectExpr(
        "doc_id AS anchor", "struct(n_shingles, signature, shingles) AS other"
    )
    members = shingle_sets.filter("doc_id != anchor")
    pairs = members.join(
        members.select("anchor", "lane").distinct().join(anchors, "anchor"),
        ["anchor", "lane"],
    )
    collisions = "size(array_intersect(signature, other.signature))"
    intersection_size = "size(array_intersect(shingles, other.shingles))"
    is_similar = f"{100 + similarity.percent}L * {intersection_size} >= {similarity.percent} * (n_shingles + other.n_shingles)"
    columns = ("doc_id", "n_shingles", "anchor")
    compared = pairs.selectExpr(
        *columns,
        f"{collisions} >= {similarity.min_collisions} AND {is_similar} AS is_linked",
    )
    return compared.union(
        shingle_sets.filter("doc_id = anchor").selectExpr(*columns, "true")
    )


def _with_max_match_size(
    docs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add `reach`, the size of the largest set a document could match if that set held all its non-unique shingles."""
    shingle_stats = shingle_sets.selectExpr(
        "doc_id", "n_shingles", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    shingle_stats = shingle_stats.agg(
        *to_aliased_columns(
            doc_id="min(doc_id)", n_shingles="min(n_shingles)", holders="count(*)"
        )
    )
    unique_counts = (
        shingle_stats.filter("holders = 1")
        .groupBy("doc_id", "n_shingles")
        .agg(*to_aliased_columns(unshared="count(*)"))
    )
    max_combined_size = f"{100 + similarity.percent} * (n_shingles - coalesce(unshared, 0)) DIV {similarity.percent}"
    with_counts = docs.join(unique_counts, ["doc_id", "n_shingles"], "left")
    return with_counts.selectExpr(
        *docs.columns, f"{max_combined_size} - n_shingles AS reach"
    )


def _assign_blocks(
    candidates: DataFrame, docs_per_block: int, stage: Stage
) -> DataFrame:
    """Group candidates and assign each group to blocks.

    Returns doc_id, n_shingles, reach, prefix and the group (`party`), whose `place` holds a block key and block count.
    Documents are grouped by anchor, by whether they match it, and by whether they can only match smaller sets and
    therefore never each other (`is_aloof`). Large groups are split into blocks. Small groups with the same most
    frequent entry, such as pages from one template, share blocks so that one block comparison covers them all.
    """
    max_block_weight = docs_per_block * MIN_WEIGHT
    group_keys = ["anchor", "is_linked", "is_aloof"]
    with_group_stats = with_group_aggregates(
        derive_columns(
            candidates,
            is_aloof="reach < n_shingles",
            weight=f"greatest(n_shingles, {MIN_WEIGHT})",
        ),
        group_keys,
        "doc_id",
        party_weight=("sum", "weight"),
        smallest=("min", "n_shingles"),
        furthest=("max", "reach"),
        theme=("min", "commonest"),
    )
    group_hash = f"xxhash64({', '.join(group_keys)})"
    is_small = f"party_weight <= {max_block_weight // 2}"
    pooled = stage(
        derive_columns(with_group_stats, pool=f"if({is_small}, theme, {group_hash})")
    )
    num_blocks = f"int(ceil(pool_weight / {max_block_weight}))"
    block_key = (
        f"if({is_small}, xxhash64(pool, pmod({group_hash}, {num_blocks})), pool)"
    )
    placement = f"struct({block_key} AS key, if({is_small}, 1, {num_blocks}) AS blocks) AS place"
    return with_group_aggregates(
        pooled, ["pool"], "doc_id", pool_weight=("sum", "weight")
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "reach",
        "prefix",
        f"struct({', '.join(group_keys)}, smallest, furthest, {placement}) AS party",
    )


def _tiles(candidates: DataFrame, docs_per_block: int, stage: Stage) -> DataFrame:
    """Assign documents that still need comparing to tiles: tile, doc_id, home, side and the shared entries (`prefix`).

    A tile is a pair of blocks. It holds only those documents of each block that share a posting list with a group in
    the other and pass the size filter. `side` identifies the block, or the document if a block is paired with itself.
    Entries are hashed to 32 bits, which can add false positives but never false negatives.
    """
    assigned = stage(_assign_blocks(candidates, docs_per_block, stage))
    postings = assigned.selectExpr("* EXCEPT (prefix)", "explode(prefix) AS entry")
    entry_groups = stage(postings.selectExpr("entry", "party AS other").distinct())
    probes = postings.join(entry_groups, "entry").filter(
        """NOT (party.is_linked AND other.is_linked AND party.anchor = other.anchor)
           AND NOT (party.is_aloof AND other.is_aloof) AND reach >= other.smallest AND other.furthest >= n_shingles"""
    )
    probes = probes.groupBy(
        "doc_id", "party", *to_aliased_columns(to="other.place")
    ).agg(*to_aliased_columns(prefix="collect_set(hash(entry))"))
    block_pairs = derive_columns(
        derive_columns(probes, block="explode(sequence(0, to.blocks - 1))"),
        own="xxhash64(party.place.key, int(pmod(xxhash64(doc_id), party.place.blocks)))",
        visited="xxhash64(to.key, block)",
    )
    return block_pairs.selectExpr(
        "xxhash64(least(own, visited), greatest(own, visited)) AS tile",
        "doc_id",
        "if(party.is_linked, party.anchor, doc_id) AS home",
        "if(own = visited, doc_id, own) AS side",
        "prefix",
    )


def _build_tile_signatures(
    tiles: DataFrame, shingle_sets: DataFrame, stage: Stage
) -> DataFrame:
    """Return the shingle count, one byte per signature coordinate, and the fine signature of each tiled document."""

    def add_fine_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("shingles").append_column(
                "fine_signature", compute_fine_signatures(batch["shingles"])
            )

    tile_docs = shingle_sets.join(
        broadcast_if_small(stage(tiles.select("doc_id").distinct())), "doc_id"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "transform(signature, entry -> tinyint(shiftright(entry, 56))) AS signature",
        "shingles",
    )
    schema = "doc_id bigint, n_shingles bigint, signature array<tinyint>, fine_signature array<bigint>"
    return stage(tile_docs.mapInArrow(add_fine_signatures, schema))


def _retained(
    tiles: DataFrame,
    signatures: DataFrame,
    similarity: SimilarityConfig,
    docs_per_block: int,
) -> DataFrame:
    """Screen tiles by signature and return the documents to verify on full shingle sets: tile, doc_id, home, part."""
    grouped = repartition_for_fanout(tiles.join(signatures, "doc_id"), "tile").groupBy(
        "tile"
    )
    schema = "tile bigint, doc_id bigint, home bigint, part bigint"
    return grouped.applyInArrow(
        lambda tile: screen_tile(tile, similarity, docs_per_block), schema
    )


def _connected_components(edges: DataFrame) -> DataFrame:
    """Return doc_id and the `lowest` id in its component, for documents connected to a lower id.

    Each task first merges the components within its own partition of the edges.
    """
    num_partitions = edges.count() // _LINKS_PER_TASK + 1
    local_components = edges.repartition(num_partitions).mapInArrow(
        _merge_local_components, "piece bigint, whole bigint"
    )
    return contract_to_stars(local_components).selectExpr(
        "piece AS doc_id", "whole AS lowest"
    )


def _merge_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["doc_id"].to_numpy(), batch["other_id"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        ids, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        component_ids = ids[
            connected_component_labels(len(ids), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch(
            {
                "piece": ids[component_ids < ids],
                "whole": component_ids[component_ids < ids],
            }
        )
