"""Near-duplicate detection for embeddings, using an exact subspace pigeonhole join.

Unit vectors with cosine similarity at least t have a squared distance of at most 2 - 2t. When split into m
subspaces, they are within 1/m of that bound in at least one; a random rotation first spreads the distance evenly.
A range join in each subspace therefore finds every such pair, with few false positives in low dimensions.

The range joins shuffle only subvectors. Full vectors are joined back only for tiles in which they have a
candidate match. Tasks return counts and a spanning forest instead of pairs, so output stays small even for
large duplicate clusters.
"""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructType

from kerbline.functions.sql import double
from kerbline.llm.arrays import to_padded_matrix
from kerbline.llm.linking import replicate_to_tiles, propagate_min_value
from kerbline.llm.subspaces import (
    CODE_SCALE,
    encode_vectors,
    rotation,
    verify_tile,
    with_partners,
)
from kerbline.operators.joins import join_lookup
from kerbline.operators.materialize import materialize

_SPACE_KEY = ["label", "dimensions"]
_CELL_KEY = [*_SPACE_KEY, "subspace", "cell"]

_IS_VALID_VECTOR = "label IS NOT NULL AND forall(vector, x -> abs(x) < double('Infinity')) AND exists(vector, x -> x != 0)"
_DIGEST = "struct(xxhash64(label, vector) AS high, xxhash64(1, vector, label) AS low)"


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    width: int = 8,
    rows_per_chunk: int = 16_384,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each row of embeddings (vec_id, embedding, label).

    Two rows are linked if they have the same label and dimension and their double-precision cosine similarity
    is at least `threshold`. `n_links` counts a row's direct links, `component_id` is the minimum id in its
    connected component, and `kept` is true if that is the row's own id.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Exact duplicates are linked to each other. A row with a null id is linked like any other,
    and is kept only if its component has no non-null id. Other columns are ignored.

    `width` (dimensions per subspace) and `rows_per_chunk` (half the rows a task holds) do not affect
    the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the cosine threshold must be above 0 and at most 1")
    vectors = embeddings.selectExpr("vec_id", "label", "embedding AS vector")
    vectors = vectors.withColumn(
        "digest", F.expr(f"IF({_IS_VALID_VECTOR}, {_DIGEST}, NULL)")
    )
    deduplicated = (
        vectors.filter("digest IS NOT NULL")
        .groupBy("digest", "label", F.size("vector").alias("dimensions"))
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    nodes = materialize(
        _with_code(deduplicated, width).withColumn(
            "node", F.monotonically_increasing_id()
        )
    ).rows

    def verify(tile: pa.Table) -> pa.Table:
        return verify_tile(tile, threshold)

    tiles = _tiles(
        _assign_cells(nodes, threshold, width, rows_per_chunk), rows_per_chunk
    )
    candidates = tiles.groupBy(*_CELL_KEY, "tile").applyInArrow(
        with_partners, tiles.schema
    )
    enriched = candidates.join(nodes.select("node", "copies", "code", "vector"), "node")
    matches = materialize(
        enriched.groupBy(*_CELL_KEY, "tile").applyInArrow(
            verify, "node long, links long, peer long"
        )
    ).rows

    edges = (
        matches.filter("node != peer")
        .selectExpr("node AS src", "peer AS dst")
        .distinct()
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    duplicates = materialize(
        nodes.join(
            link_counts.join(propagate_min_value(nodes, edges, "vec_id"), "node"),
            "node",
            "left",
        )
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(least, vec_id) AS least",
        )
        .filter("n_links > 0")
    )
    return join_lookup(
        vectors.select("vec_id", "digest"), duplicates, ["digest"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0L) AS n_links",
        "coalesce(least, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
    )


def _with_code(vectors: DataFrame, width: int) -> DataFrame:
    def encode(batches):
        cached_rotation = lru_cache(4)(rotation)
        for batch in batches:
            for dimensions in np.unique(batch["dimensions"]).tolist():
                sub_batch = batch.filter(pc.equal(batch["dimensions"], dimensions))
                codes = encode_vectors(
                    to_padded_matrix(sub_batch["vector"]),
                    cached_rotation(dimensions, width),
                )
                yield sub_batch.append_column("code", pa.array(list(codes)))

    return vectors.mapInArrow(
        encode, StructType(list(vectors.schema)).add("code", ArrayType(ShortType()))
    )


def _assign_cells(
    nodes: DataFrame, threshold: float, width: int, rows_per_chunk: int
) -> DataFrame:
    """Assign each subvector (`part`) of a node to its own grid `cell` and every cell up to `reach` above it.

    Two subvectors within `reach` of each other therefore share a cell. Each grid axis roughly halves the rows
    per cell, so a label uses as many axes as needed for a cell to fit in a chunk. `guest` is a bitmask of the
    axes on which the row was replicated from the cell below.
    """
    num_axes = F.least(
        F.lit(width), F.ceil(F.log2(F.count("*") / rows_per_chunk))
    ).alias("axes")
    grid_axes = materialize(
        nodes.groupBy(*_SPACE_KEY).agg(num_axes).filter("axes > 0"),
        most="coalesce(max(axes), 0)",
    )
    # `reach` allows for quantisation error: rounding shifts each of the two codes by up to 0.5 per axis.
    max_sq_distance = f"{double(2 - 2 * threshold)} * {width} / size(code)"
    cells = (
        join_lookup(nodes, grid_axes, _SPACE_KEY, "left")
        .withColumn(
            "subspace", F.expr(f"explode(sequence(0, int(size(code) DIV {width}) - 1))")
        )
        .selectExpr(
            *(*_SPACE_KEY, "node", "axes", "subspace", "'' AS cell", "0L AS guest"),
            f"slice(code, subspace * {width} + 1, {width}) AS part",
            f"int(sqrt({max_sq_distance}) * {CODE_SCALE} + {double(math.sqrt(width))}) + 1 AS reach",
        )
    )
    for axis in range(grid_axes.metrics["most"]):
        first_cell, last_cell = (
            f"floor((part[{axis}] + {shift}) / (2 * reach))" for shift in ("0", "reach")
        )
        exploded = cells.selectExpr(
            "*",
            f"posexplode(IF({axis} < axes, sequence({first_cell}, {last_cell}), array(0L)))",
        )
        cells = exploded.withColumns(
            {
                "cell": F.expr("concat(cell, ' ', col)"),
                "guest": F.expr(f"guest + shiftleft(bigint(pos), {axis})"),
            }
        ).drop("pos", "col")
    return cells.drop("axes")


def _tiles(cells: DataFrame, rows_per_chunk: int) -> DataFrame:
    """Assign one tile per cell, hash-partitioning oversized cells into chunks with one tile per chunk pair."""
    chunk_counts = cells.groupBy(*_CELL_KEY).agg(
        F.ceil(F.count("*") / rows_per_chunk).alias("chunks")
    )
    joined = join_lookup(
        cells, materialize(chunk_counts.filter("chunks > 2")), _CELL_KEY, "left"
    ).fillna({"chunks": 1})
    return replicate_to_tiles(
        joined.withColumn("chunk", F.expr("pmod(xxhash64(node), chunks)")), "chunks"
    ).drop("chunks")
