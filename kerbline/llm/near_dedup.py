"""Near-duplicate detection using BagMinHash signatures, LSH banding and exact Jaccard verification.

Two texts are similar if the weighted Jaccard index of their word shingle multisets reaches a threshold. A
duplicate cluster is a connected component of the resulting similarity graph. Candidate pairs are never
materialized, since a single bucket may hold much of the corpus:

1. Collapse exact duplicates into one node.
2. Group overlapping buckets into neighbourhoods, so a text is not shuffled once per band.
3. In each task, compare the texts in one chunk of a neighbourhood, plus its most central text (the hub).
4. In multi-chunk neighbourhoods, prune texts with too many shingles that occur in no other component.
   This eliminates texts that only share boilerplate, without any pairwise comparison.
5. Of the remaining texts, compare those outside the largest component with all others, tile by tile, so
   no edge is missed regardless of bucket size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.sql import Sql, double
from kerbline.llm.linking import (
    replicate_to_tiles,
    propagate_min_value,
    find_connected_components,
)
from kerbline.llm.shingles import (
    PARTITION_LIST_COLUMNS,
    compute_band_keys,
    count_private,
    partition_shingles,
    link_similar_texts,
)
from kerbline.llm.texts import (
    TEXT_BYTES,
    TEXT_DIGEST,
    fetch_texts,
    limit_arrow_batch_bytes,
    slice_by_bytes,
)
from kerbline.operators.joins import join_exceptions, join_lookup
from kerbline.operators.materialize import Materialized, materialize

_SIGNATURE_BATCH_BYTES = 2**18
# Per-row overhead in a tile, added to the text size so that chunks of tiny texts are also bounded.
_ROW_BYTES = 512
_CHUNKS_PER_PART = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is 1 in 20,000 for a pair exactly at the threshold and
    1 in two million at 0.85. `chunk_bytes` sets how much text a task compares at once; it does not affect results.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 25
    slots_per_band: int = 5
    chunk_bytes: int = 2**21


DEFAULT_SIMILARITY = SimilarityConfig()


def near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Cluster documents (doc_id, text), returning `doc_id`, `digest`, `class_id` and `kept` for each row.

    Texts are lowercased and split on whitespace. A text with too few words becomes a single shingle, so
    all null, empty and blank texts form one cluster. `class_id` is the cluster's minimum doc_id, and is null
    only if all its ids are null. Exactly one row per cluster, one with that id, is marked `kept`, even if
    rows or ids are duplicated. Other columns are ignored.
    """
    texts = limit_arrow_batch_bytes(documents).selectExpr(
        "doc_id", f"{TEXT_DIGEST} AS digest", f"{TEXT_BYTES} AS text"
    )
    signatures = materialize(
        _compute_band_signatures(texts, config).withColumn(
            "row", F.monotonically_increasing_id()
        )
    ).rows
    nodes = materialize(
        signatures.groupBy("digest", "size", "shingles", "bands")
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(struct(doc_id IS NULL, doc_id, digest, row)) AS first"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    ).rows

    members = materialize(_build_neighbourhoods(nodes)).rows
    candidates = nodes.join(members, "node", "left_semi").select(
        "node", "digest", "bands"
    )
    node_texts = materialize(
        candidates.join(
            fetch_texts(texts.drop("doc_id"), candidates, ["digest"]), "digest"
        )
    ).rows
    edges = _find_similarity_edges(members, node_texts.drop("digest"), config)

    clustered = nodes.join(
        propagate_min_value(nodes, edges, "first"), "node", "left"
    ).filter("copies > 1 OR least IS NOT NULL")
    canonical = materialize(
        clustered.selectExpr("digest", "coalesce(least, first) AS keeper")
    )
    return join_lookup(
        signatures.select("doc_id", "digest", "row"), canonical, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "digest",
        "coalesce(keeper.doc_id, doc_id) AS class_id",
        "coalesce(keeper.row = row, true) AS kept",
    )


def remove_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return the canonical document of each `near_duplicates` cluster, with all its columns."""
    key_cols = ["doc_id", "digest"]
    grouped = near_duplicates(documents, config).groupBy(*key_cols)
    keep_flags = grouped.agg(
        F.bool_or("kept").alias("stays"), F.count("*").alias("copies")
    )
    duplicates = materialize(
        keep_flags.filter("copies > 1 OR NOT stays").drop("copies"),
        repeated="count_if(stays)",
    )
    keyed = documents.selectExpr(
        "struct(*) AS document", "doc_id", f"{TEXT_DIGEST} AS digest"
    )
    flagged = join_exceptions(keyed, duplicates, key_cols)
    deduplicated = flagged.filter("stays IS NULL")
    if duplicates.metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged.filter("stays").dropDuplicates(key_cols)
        )
    return deduplicated.select("document.*")


def _compute_band_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    lsh_params = config.words, config.bands, config.slots_per_band

    def compute_signatures(batches):
        for batch in batches:
            signatures = [
                compute_band_keys(chunk.to_pylist(), *lsh_params)
                for chunk in slice_by_bytes(batch["text"], _SIGNATURE_BATCH_BYTES)
            ]
            band_keys, shingle_counts = map(
                np.concatenate, zip(*signatures, strict=True)
            )
            metadata = batch.drop_columns("text").append_column(
                "shingles", pa.array(shingle_counts)
            )
            yield metadata.append_column("bands", pa.array(list(band_keys)))

    with_size = texts.selectExpr(
        "bigint(doc_id)", "digest", f"length(text) + {_ROW_BYTES}L AS size", "text"
    )
    return with_size.mapInArrow(
        compute_signatures,
        "doc_id bigint, digest binary, size bigint, shingles bigint, bands array<bigint>",
    )


def _build_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Group nodes so that any two sharing a band key appear together in at least one `neighbourhood`.

    Each bucket is assigned to the minimum node that shares any bucket with its own minimum node. A member's
    `pull` is a centrality score: the total size of its buckets in that neighbourhood. It is highest for
    the text that the others were copied from.
    """
    member_cols = "node", "size", "shingles"
    node_bands = nodes.selectExpr(*member_cols, "explode(bands) AS band")
    buckets = node_bands.groupBy("band").agg(
        F.min("node").alias("lowest"), F.count("*").alias("pull")
    )
    memberships = join_lookup(
        node_bands, materialize(buckets.filter("pull > 1")), ["band"]
    )
    memberships = materialize(
        memberships.groupBy("lowest", *member_cols).agg(F.sum("pull").alias("pull"))
    ).rows
    min_neighbours = memberships.groupBy("node").agg(
        F.min("lowest").alias("neighbourhood")
    )
    assigned = join_lookup(
        memberships,
        materialize(min_neighbours.withColumnRenamed("node", "lowest")),
        ["lowest"],
    )
    return assigned.groupBy("neighbourhood", *member_cols).agg(
        F.sum("pull").alias("pull")
    )


def _find_similarity_edges(
    members: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs within neighbourhoods."""
    oversized = materialize(
        members.groupBy("neighbourhood")
        .agg(
            F.ceil(F.sum("size") / config.chunk_bytes).alias("chunks"),
            F.expr("max(struct(pull, node)) AS hub"),
        )
        .filter("chunks > 1")
    )
    with_chunk_counts = join_lookup(members, oversized, ["neighbourhood"], "left")
    chunks = with_chunk_counts.selectExpr(
        "neighbourhood",
        "pmod(xxhash64(node), coalesce(chunks, 1)) AS tile",
        "pull",
        "node",
    )
    hubs = oversized.rows.selectExpr(
        "neighbourhood", "explode(sequence(0, chunks - 1)) AS tile", "hub.*"
    )
    tiles = chunks.union(hubs).selectExpr(
        "*", "node AS component", "true AS on_left", "true AS on_right"
    )
    edges = _verify_candidates(tiles, node_texts, config)
    if oversized.count == 0:
        return edges

    unresolved = (
        with_chunk_counts.filter("chunks > 1")
        .select(*members.columns)
        .join(find_connected_components(edges), "node", "left")
    )
    unresolved = materialize(
        unresolved.withColumn("component", F.coalesce("component", "node")),
        size="sum(size)",
    )
    node_texts = materialize(
        join_lookup(node_texts, unresolved, ["node"], "left_semi")
    ).rows
    tiles = _outsider_tiles(
        _filter_linkable_members(unresolved, node_texts, config), config.chunk_bytes
    )
    return edges.union(_verify_candidates(tiles, node_texts, config))


def _verify_candidates(
    tiles: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute exact similarities within each tile and return the resulting edges."""
    shingle_size = config.words
    threshold = config.threshold

    def verify_tile(tile: pa.Table) -> pa.Table:
        return link_similar_texts(tile, shingle_size, threshold)

    tile_members = tiles.select(
        "neighbourhood", "tile", "on_left", "on_right", "node", "component", "pull"
    )
    grouped = tile_members.join(node_texts, "node").groupBy("neighbourhood", "tile")
    return materialize(grouped.applyInArrow(verify_tile, "src bigint, dst bigint")).rows


def _filter_linkable_members(
    members: Materialized, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly reach the threshold.

    In any similar pair, the shorter text shares enough shingles to match even a text of its own length.
    A text can therefore be pruned if it shares too few to match the shortest such text in its neighbourhood.
    """

    def can_reach_threshold(other_shingles: Sql) -> Sql:
        return f"shared / (shingles + greatest({other_shingles}, shared) - shared) >= {double(config.threshold)}"

    shingle_counts = materialize(
        _with_shared_shingles(members, node_texts, config)
    ).rows
    min_shingles = (
        shingle_counts.filter(can_reach_threshold("shingles"))
        .groupBy("neighbourhood")
        .agg(F.min("shingles").alias("shortest"))
    )
    return join_lookup(
        shingle_counts,
        materialize(min_shingles),
        ["neighbourhood"],
        "left_semi",
        can_reach_threshold("shortest"),
    )


def _with_shared_shingles(
    members: Materialized, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add `shared`, the number of each member's `shingles` that also occur in another component."""
    shingle_size = config.words
    num_partitions = (
        members.metrics["size"] // (_CHUNKS_PER_PART * config.chunk_bytes) + 1
    )

    def partition_batches(batches):
        return (
            partition_shingles(batch, shingle_size, num_partitions) for batch in batches
        )

    texts = (
        members.rows.select("node", "component")
        .distinct()
        .join(node_texts.select("node", "text"), "node")
    )
    partitioned = texts.mapInArrow(
        partition_batches,
        "part bigint, "
        + ", ".join(f"{name} array<bigint>" for name in PARTITION_LIST_COLUMNS),
    )
    partial_counts = partitioned.groupBy("part").applyInArrow(
        count_private, "node bigint, private bigint"
    )
    private_counts = partial_counts.groupBy("node").agg(
        F.sum("private").alias("private")
    )
    return members.rows.join(private_counts, "node", "left").selectExpr(
        "*", "shingles - coalesce(private, 0) AS shared"
    )


def _outsider_tiles(members: DataFrame, chunk_bytes: int) -> DataFrame:
    """Build tiles covering all member pairs in a neighbourhood, except pairs within its largest component."""
    component_sizes = members.groupBy("neighbourhood", "component").agg(
        F.sum("size").alias("size")
    )
    chunk_counts = (
        component_sizes.groupBy("neighbourhood")
        .agg(
            F.sum("size").alias("size"),
            F.expr("max(struct(size, component)) AS largest"),
        )
        .filter("size > largest.size")
        .selectExpr(
            "neighbourhood",
            "largest.component AS largest",
            f"ceil((size - largest.size) / {chunk_bytes}) AS outer_chunks",
            f"ceil(largest.size / {chunk_bytes}) AS inner_chunks",
        )
    )
    inner_chunk = "outer_chunks + pmod(xxhash64(node), inner_chunks)"
    outer_chunk = "pmod(xxhash64(node), outer_chunks)"
    with_chunk_counts = join_lookup(
        members, materialize(chunk_counts), ["neighbourhood"]
    )
    chunked = with_chunk_counts.withColumn(
        "chunk", F.expr(f"IF(component = largest, {inner_chunk}, {outer_chunk})")
    )
    return replicate_to_tiles(
        chunked, partners="outer_chunks + IF(component = largest, 0, inner_chunks)"
    )
