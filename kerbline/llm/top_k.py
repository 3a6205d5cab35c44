"""Exact top-k maximum inner product search using cover trees.

The top level of the data tree is shared across the cluster: centres chosen from a sample partition all rows into
cells. Each query searches its own cell first, then only the cells whose upper bound, based on the covering radius,
is at least its k-th score. A cell's data rows and queries are hash-partitioned into blocks of bounded size, and a
task runs a dual-tree search on each pair of query and data blocks with local cover trees (see `cover_tree`).
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.vectors import register_pickle_by_value
from kerbline.llm.arrays import slice_batches, to_padded_matrix
from kerbline.llm.cover_tree import NO_SCORE, Balls, DualTreeSearch, greedy_cover
from kerbline.operators.materialize import Materialized, materialize
from kerbline.sources.tables import get_parallelism

register_pickle_by_value(__name__)

# These limit the size of the sample and the cell list, the only data that is collected or broadcast.
MAX_CELLS = 1024
SAMPLED_ROWS_PER_CELL = 16

_BLOCK_KEY = ["cell", "query_block", "data_block"]
_ROUTING_BATCH_SIZE = 256


def quantize(vector: str, steps: int) -> Column:
    """Quantize each vector component x to floor(steps * x); non-finite components become null."""
    return F.expr(
        f"transform({vector}, x -> IF(abs(x) < double('Infinity'), floor({steps} * double(x)), NULL))"
    )


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, rows_per_block: int = 50_000
) -> DataFrame:
    """Return each query's top `k` vectors by inner product, excluding its own id: query_id, rank, vec_id, score.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the smaller id,
    and a query with fewer than k candidates returns them all. Rows are deduplicated by id, keeping the
    smallest vector. Shorter vectors are zero-padded. A row is dropped if its id, its vector or any component
    is null, or if its squared norm does not fit in 63 bits, since a score could then overflow.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    data = materialize(_clean_vectors(data))
    centres = _select_centres(
        data,
        min(
            max(math.ceil(data.count / rows_per_block), get_parallelism(data.rows)),
            MAX_CELLS,
        ),
    )
    queries, data = (
        materialize(_with_cell(df, centres)).rows
        for df in (_clean_vectors(queries), data.rows)
    )
    cells = materialize(
        data.groupBy("cell").agg(
            F.max("distance").alias("radius"),
            F.max("norm").alias("longest"),
            F.ceil(F.count("*") / rows_per_block).alias("data_blocks"),
        )
    ).rows

    own_cell_queries = queries.withColumn("floor", F.lit(None).cast("bigint"))
    own_cell_results = materialize(
        _best(_search(own_cell_queries, data, cells, k, rows_per_block), k)
    ).rows
    kth_scores = own_cell_results.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    routed_queries = _route_to_candidate_cells(
        queries.join(kth_scores, "vec_id", "left"), cells.toArrow(), centres
    )
    return _best(
        own_cell_results.drop("rank").union(
            _search(routed_queries, data, cells, k, rows_per_block)
        ),
        k,
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr("bigint(vec_id)", "CAST(vector AS array<bigint>)")
    valid_df = typed_df.filter(
        "vec_id IS NOT NULL AND aggregate(vector, 0D, (sum, x) -> sum + double(x) * x) < 9.2e18"
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _best(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _select_centres(data: Materialized, cells: int) -> np.ndarray:
    sample = (
        data.rows.orderBy(F.xxhash64("vec_id"))
        .limit(cells * SAMPLED_ROWS_PER_CELL)
        .toArrow()
    )
    points = (
        to_padded_matrix(sample["vector"], width=1).astype(np.float64)
        if data.count
        else np.zeros((1, 1))
    )
    return points[greedy_cover(points, radius=0, most=cells)[0]]


def _align_matrices(
    vectors: pa.Array | pa.ChunkedArray, reference: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert `vectors` to a matrix with the dtype of `reference` and return both, zero-padded to the same width."""
    points = to_padded_matrix(vectors, width=reference.shape[1]).astype(
        reference.dtype, copy=False
    )
    return points, np.pad(
        reference, [(0, 0), (0, points.shape[1] - reference.shape[1])]
    )


def _with_cell(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the `cell` of the nearest centre, the `distance` from it, and the vector's `norm`."""

    @F.arrow_udf("cell bigint, distance double, norm double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        points, padded_centres = _align_matrices(vectors, centres)
        cell_ids = (
            points @ padded_centres.T - (padded_centres**2).sum(axis=1) / 2
        ).argmax(axis=1)
        distances_and_norms = np.linalg.norm(
            [points - padded_centres[cell_ids], points], axis=2
        )
        return pa.StructArray.from_arrays(
            [cell_ids, *distances_and_norms], ["cell", "distance", "norm"]
        )

    return df.select("*", F.inline(F.array(assign_cell("vector"))))


def _route_to_candidate_cells(
    queries: DataFrame, cells: pa.Table, centres: np.ndarray
) -> DataFrame:
    """Replicate each query to every other `cell` whose score upper bound meets the query's threshold (`floor`)."""
    cell_ids, radii, max_norms = (
        cells[name].to_numpy() for name in ("cell", "radius", "longest")
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _ROUTING_BATCH_SIZE):
            points, padded_centres = _align_matrices(batch["vector"], centres[cell_ids])
            bounds = Balls.of_points(points).upper_bounds(
                Balls(padded_centres, radii, max_norms)
            )
            is_candidate = (
                bounds >= batch["floor"].fill_null(NO_SCORE).to_numpy()[:, None]
            )
            yield batch.append_column(
                "cells", pa.array([cell_ids[mask] for mask in is_candidate])
            )

    schema = "vec_id bigint, vector array<bigint>, floor bigint, cell bigint, cells array<bigint>"
    routed = materialize(
        queries.select("vec_id", "vector", "floor", "cell").mapInArrow(
            route_queries, schema
        )
    ).rows
    return routed.withColumn("cell", F.expr("explode(array_remove(cells, cell))"))


def _search(
    visitors: DataFrame, data: DataFrame, cells: DataFrame, k: int, rows_per_block: int
) -> DataFrame:
    """Return the top matches in each block of a cell for every query routed to that cell (`visitors`).

    Cells with no queries are not shuffled.
    """
    queried_cells = visitors.groupBy("cell").agg(
        F.ceil(F.count("*") / rows_per_block).alias("query_blocks")
    )
    block_counts = F.broadcast(
        materialize(queried_cells.join(F.broadcast(cells), "cell")).rows
    )

    def assign_blocks(
        df: DataFrame, side: str, other_side: str, *extra_columns: str
    ) -> DataFrame:
        return df.join(block_counts, "cell").selectExpr(
            *("vec_id", "vector", *extra_columns, "cell AS cell"),
            f"pmod(xxhash64(vec_id), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
        )

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        return _search_block(query_block, data_block.sort_by("vec_id"), k)

    left = assign_blocks(visitors, "query", "data", "floor")
    right = assign_blocks(data, "data", "query")
    cogrouped = left.groupBy(*_BLOCK_KEY).cogroup(right.groupBy(*_BLOCK_KEY))
    return cogrouped.applyInArrow(
        search_block_pair, "query_id bigint, vec_id bigint, score bigint"
    )


def _search_block(queries: pa.Table, data: pa.Table, k: int) -> pa.Table:
    """Return the top matches for each query. Searches for k + 1 rows because one may be a self-match."""
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    if len(query_ids) == 0 or len(data_ids) == 0:
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], np.empty(0, np.int64))
        )
    matrices = _align_matrices(
        queries["vector"], to_padded_matrix(data["vector"], width=1)
    )
    search = DualTreeSearch(
        *matrices, k + 1, floors=queries["floor"].fill_null(NO_SCORE).to_numpy()
    )
    matched_ids = data_ids[search.rows]
    hits = np.nonzero((search.scores != NO_SCORE) & (matched_ids != query_ids[:, None]))
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": matched_ids[hits],
            "score": search.scores[hits],
        }
    )
