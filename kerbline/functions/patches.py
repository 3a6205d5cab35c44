"""Refinement step for spatial joins: exact tests of geometries against nearby polygon patches.

A *patch* is `struct<edges, east, odd>`: the `packed` edges of one polygon that intersect a window, the
window's eastern bound, and the parity of the remaining edges' crossings of that bound north of the
window. The point-in-polygon test casts a ray east to that bound and then north to infinity. Crossings
of the patch's own edges are counted, and `odd` accounts for the rest (Nehab and Hoppe, "Random-access
rendering of general vector graphics", 2008). The cost therefore depends on the local boundary rather
than the polygon's size, and holes and exclaves need no special handling. A patch is only valid within
its own window.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.vectors import (
    extract_fields,
    nest_like,
    parent_indices,
    iter_index_pairs,
    register_pickle_by_value,
    unnest,
)

register_pickle_by_value(__name__)

# Points within this many metres of an edge are on the boundary. Only allows for floating-point error.
TOLERANCE = 1e-7

# Offset from a polygon's boundary, in metres, of the probe points used to test its interior.
_PROBE_OFFSET = 1e-4

_OUTSIDE, _BORDER, _INSIDE = -1, 0, 1


def packed(edges: Column | str) -> Column:
    """Serialize a segment array as raw doubles. Edges are copied to every joined row, and binary copies fastest."""

    @F.arrow_udf("binary")
    def pack_edges(edge_lists: pa.Array) -> pa.Array:
        segments, sizes = unnest(edge_lists)
        rows = extract_fields(segments, "x1", "y1", "x2", "y2").T
        return pa.array(
            [
                rows[end - size : end].tobytes()
                for size, end in zip(sizes, sizes.cumsum(), strict=True)
            ]
        )

    return pack_edges(edges)


def relate(parts: Column | str, is_area: Column, patches: Column | str) -> Column:
    """Compute the spatial relation between a geometry and each patch's polygon.

    Each patch's window must contain the geometry. `leaves` is true if any point of the geometry is outside
    the polygon, `enters` is true if any point is strictly inside, and `held_m` is the length of its lines
    inside the polygon or on the boundary.
    """

    @F.arrow_udf("array<struct<leaves: boolean, enters: boolean, held_m: double>>")
    def relate_to_patches(
        geometries: pa.Array, area_flags: pa.Array, patch_lists: pa.Array
    ) -> pa.Array:
        structs, counts = unnest(patch_lists)
        shapes = _extract_segments(geometries).take(parent_indices(counts))
        with np.errstate(divide="ignore", invalid="ignore"):
            relations = _compute_relations(
                shapes,
                area_flags.to_numpy(zero_copy_only=False).repeat(counts),
                _patches(structs),
            )
        return nest_like(
            patch_lists,
            pa.StructArray.from_arrays(relations, ["leaves", "enters", "held_m"]),
        )

    return relate_to_patches(parts, F.coalesce(is_area, F.lit(False)), patches)


class _Segments(NamedTuple):
    """Flattened segment lists: `ends` has rows x1, y1, x2, y2, and `sizes` holds the length of each list."""

    ends: np.ndarray
    sizes: np.ndarray

    def take(self, list_idx: np.ndarray) -> "_Segments":
        indices = np.concatenate(
            [indices for _, indices in iter_index_pairs(list_idx, self.sizes)]
        )
        return _Segments(self.ends[:, indices], self.sizes[list_idx])

    def keep(self, mask: np.ndarray) -> "_Segments":
        return _Segments(
            self.ends[:, mask], self.tally(parent_indices(self.sizes)[mask])
        )

    def tally(
        self, list_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(list_idx, weights, minlength=len(self.sizes))

    def corners(self) -> tuple[np.ndarray, np.ndarray]:
        return np.minimum(self.ends[:2], self.ends[2:]), np.maximum(
            self.ends[:2], self.ends[2:]
        )


class _Patches(NamedTuple):
    edges: _Segments
    east: np.ndarray
    odd: np.ndarray


def _patches(structs: pa.Array) -> _Patches:
    edges = structs.field("edges")
    endpoints = (
        np.frombuffer(b"".join(edges.to_numpy(zero_copy_only=False)))
        .reshape(-1, 4)
        .T.copy()
    )
    sizes = pc.binary_length(edges).to_numpy() // (4 * endpoints.itemsize)
    return _Patches(
        _Segments(endpoints, sizes),
        *extract_fields(structs, "east"),
        *extract_fields(structs, "odd")
    )


def _extract_segments(geometries: pa.Array) -> _Segments:
    """Extract the segments of each geometry. A single vertex produces a zero-length segment."""
    lines, line_counts = unnest(geometries)
    vertices, vertex_counts = unnest(lines)
    xy = extract_fields(vertices, "x", "y")
    line_idx = parent_indices(vertex_counts)
    last_vertex_idx = (vertex_counts.cumsum() - 1)[line_idx]
    starts = np.flatnonzero(
        (np.arange(len(line_idx)) < last_vertex_idx) | (vertex_counts[line_idx] == 1)
    )
    endpoints = np.vstack(
        [xy[:, starts], xy[:, np.minimum(starts + 1, last_vertex_idx[starts])]]
    )
    return _Segments(
        endpoints,
        np.bincount(
            parent_indices(line_counts)[line_idx[starts]], minlength=len(geometries)
        ),
    )


def _compute_relations(
    shapes: _Segments, is_area: np.ndarray, patches: _Patches
) -> list[np.ndarray]:
    """Compute `leaves`, `enters` and `held_m` for each shape against the patch at the same index."""
    patches = _clip_patches(patches, shapes)
    shape_idx, locations, lengths = _split_at_boundary(patches, shapes)
    any_outside = shapes.tally(shape_idx[locations == _OUTSIDE]) > 0
    any_inside = shapes.tally(shape_idx[locations == _INSIDE]) > 0
    if is_area.any():
        overlaps_exterior, has_interior = _check_interiors(
            patches, shapes.keep(is_area.repeat(shapes.sizes))
        )
        any_inside |= has_interior & ~(any_outside | overlaps_exterior)
        any_outside |= overlaps_exterior
    return [
        any_outside,
        any_inside,
        shapes.tally(shape_idx, lengths * (locations != _OUTSIDE)).astype(float),
    ]


def _clip_patches(patches: _Patches, shapes: _Segments) -> _Patches:
    """Clip each patch to its shape's envelope, adjusting `odd` to preserve parity at the lower-left corner."""
    edges = patches.edges
    starts = shapes.sizes.cumsum() - shapes.sizes
    mins, maxs = shapes.corners()
    mins = np.minimum.reduceat(mins, starts, axis=1)
    maxs = np.maximum.reduceat(maxs, starts, axis=1)
    bbox_min = mins.repeat(edges.sizes, axis=1)
    bbox_max = maxs.repeat(edges.sizes, axis=1)
    edge_min, edge_max = edges.corners()
    overlaps = (
        (edge_max >= bbox_min - TOLERANCE) & (edge_min <= bbox_max + TOLERANCE)
    ).all(axis=0)
    crossing_changed = _ray_crosses_edge(
        bbox_min, patches.east.repeat(edges.sizes), edges.ends
    )
    crossing_changed[overlaps] ^= _ray_crosses_edge(
        bbox_min[:, overlaps], bbox_max[0, overlaps], edges.ends[:, overlaps]
    )
    parity_changed = edges.tally(parent_indices(edges.sizes)[crossing_changed]) % 2 == 1
    return _Patches(edges.keep(overlaps), maxs[0], patches.odd ^ parity_changed)


def _ray_crosses_edge(
    points: np.ndarray, east: np.ndarray, edges: np.ndarray
) -> np.ndarray:
    """Check whether each point's ray, which turns north at `east`, crosses the matching edge exactly once."""
    (x, y), (x1, y1, x2, y2) = points, edges
    above1, above2 = y1 > y, y2 > y
    crosses_horizontal = (above1 != above2) & (
        x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    )
    return crosses_horizontal ^ (above1 & (x1 > east)) ^ (above2 & (x2 > east))


def _contains_points(
    patches: _Patches, patch_idx: np.ndarray, points: np.ndarray
) -> np.ndarray:
    parity = patches.odd[patch_idx]
    for point_idx, edge_idx in iter_index_pairs(patch_idx, patches.edges.sizes):
        crosses = _ray_crosses_edge(
            points[:, point_idx],
            patches.east[patch_idx[point_idx]],
            patches.edges.ends[:, edge_idx],
        )
        np.logical_xor.at(parity, point_idx[crosses], True)
    return parity


def _locate_points(
    patches: _Patches, patch_idx: np.ndarray, points: np.ndarray
) -> np.ndarray:
    locations = np.where(
        _contains_points(patches, patch_idx, points), _INSIDE, _OUTSIDE
    )
    for point_idx, edge_idx in iter_index_pairs(patch_idx, patches.edges.sizes):
        start, end = np.split(patches.edges.ends[:, edge_idx], 2)
        offset = points[:, point_idx] - start
        delta = end - start
        fraction = np.nan_to_num(
            (offset * delta).sum(axis=0) / (delta * delta).sum(axis=0)
        ).clip(0, 1)
        locations[
            point_idx[((offset - fraction * delta) ** 2).sum(axis=0) <= TOLERANCE**2]
        ] = _BORDER
    return locations


def _find_split_points(
    patches: _Patches, lines: _Segments
) -> tuple[np.ndarray, np.ndarray]:
    """Return segment indices and fractions, sorted in that order, for segment starts and boundary intersections."""
    count = lines.ends.shape[1]
    index_chunks = [np.arange(count)]
    fraction_chunks = [np.zeros(count)]
    for segment_idx, edge_idx in iter_index_pairs(
        parent_indices(lines.sizes), patches.edges.sizes
    ):
        start, end = np.split(lines.ends[:, segment_idx], 2)
        (dx, dy), (x1, y1, x2, y2) = end - start, patches.edges.ends[
            :, edge_idx
        ] - np.vstack([start, start])
        cross1 = dx * y1 - dy * x1
        cross2 = dx * y2 - dy * x2
        length_sq = dx * dx + dy * dy
        # Rings are closed, so checking the start of each edge finds every vertex that touches a segment.
        touches = cross1**2 <= TOLERANCE**2 * length_sq
        edge_fraction = np.where(touches, 0, cross1 / (cross1 - cross2))
        fraction = (
            dx * (x1 + edge_fraction * (x2 - x1))
            + dy * (y1 + edge_fraction * (y2 - y1))
        ) / length_sq
        intersects = (touches | (cross1 * cross2 < 0)) & (fraction > 0) & (fraction < 1)
        index_chunks.append(segment_idx[intersects])
        fraction_chunks.append(fraction[intersects])
    segment_idx = np.concatenate(index_chunks)
    fraction = np.concatenate(fraction_chunks)
    order = np.lexsort((fraction, segment_idx))
    return segment_idx[order], fraction[order]


def _split_at_boundary(
    patches: _Patches, lines: _Segments
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split segments at the boundary and return each subsegment's parent list index, location and length."""
    segment_idx, t_start = _find_split_points(patches, lines)
    t_end = np.roll(t_start, -1)
    t_end[t_end == 0] = 1
    start, end = np.split(lines.ends[:, segment_idx], 2)
    parent_idx = parent_indices(lines.sizes)[segment_idx]
    locations = _locate_points(
        patches, parent_idx, start + (t_start + t_end) / 2 * (end - start)
    )
    return parent_idx, locations, (t_end - t_start) * np.hypot(*(end - start))


def _check_interiors(
    patches: _Patches, outlines: _Segments
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each area overlaps the polygon's exterior, and whether its interior is non-empty.

    This detects areas that enclose or exactly fill a hole, which testing their boundary alone would miss.
    """
    areas = _Patches(
        outlines, np.full(len(outlines.sizes), np.inf), np.zeros_like(patches.odd)
    )
    patch_idx, locations, _ = _split_at_boundary(areas, patches.edges)
    outlines = outlines.keep((outlines.ends[:2] != outlines.ends[2:]).any(axis=0))
    start, end = np.split(outlines.ends, 2)
    dx, dy = end - start
    normal_offset = np.array([-dy, dx]) * _PROBE_OFFSET / np.hypot(dx, dy)
    probes = np.hstack(
        [(start + end) / 2 + normal_offset, (start + end) / 2 - normal_offset]
    )
    area_idx = np.tile(parent_indices(outlines.sizes), 2)
    in_area = _contains_points(areas, area_idx, probes)
    outside_idx = [
        patch_idx[locations == _INSIDE],
        area_idx[in_area & ~_contains_points(patches, area_idx, probes)],
    ]
    return (
        outlines.tally(np.concatenate(outside_idx)) > 0,
        outlines.tally(area_idx[in_area]) > 0,
    )
