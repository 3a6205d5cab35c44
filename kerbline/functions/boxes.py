"""Axis-aligned bounding boxes, `struct<xmin, ymin, xmax, ymax>`, with inclusive bounds."""

from typing import NamedTuple

from kerbline.functions import lines
from kerbline.functions.sql import Sql, double, let, struct


class Box(NamedTuple):
    """A constant bounding box in grid metres."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def grown(self, margin: float) -> "Box":
        """Return the box expanded by `margin` on every side."""
        return Box(
            self.xmin - margin,
            self.ymin - margin,
            self.xmax + margin,
            self.ymax + margin,
        )

    @property
    def label(self) -> str:
        """The canonical string representation, identical for equal boxes."""
        return ",".join(str(float(bound)) for bound in self)

    @property
    def sql(self) -> Sql:
        """The box as a SQL struct literal."""
        return struct(**{name: double(value) for name, value in self._asdict().items()})


def envelope(parts: Sql) -> Sql:
    """Return the minimum bounding box of a geometry."""
    bounds = {
        f"{axis}{bound}": f"array_{bound}(flatten({parts}).{axis})"
        for bound in ("min", "max")
        for axis in "xy"
    }
    return struct(**bounds)


def max_side_length(box: Sql) -> Sql:
    """Return the larger of a box's width and height."""
    return f"greatest({box}.xmax - {box}.xmin, {box}.ymax - {box}.ymin)"


def boxes_intersect(a: Sql, b: Sql) -> Sql:
    """Check whether two boxes intersect."""
    return f"({a}.xmax >= {b}.xmin AND {a}.xmin <= {b}.xmax AND {a}.ymax >= {b}.ymin AND {a}.ymin <= {b}.ymax)"


def contains(a: Sql, b: Sql) -> Sql:
    """Check whether box `a` fully contains box `b`."""
    return f"({b}.xmin >= {a}.xmin AND {b}.xmax <= {a}.xmax AND {b}.ymin >= {a}.ymin AND {b}.ymax <= {a}.ymax)"


def _intersects_segment_envelope(box: Sql, segment: Sql) -> Sql:
    """Check whether a segment's envelope intersects the box."""
    conditions = (
        f"greatest({segment}.{axis}1, {segment}.{axis}2) >= {box}.{axis}min"
        f" AND least({segment}.{axis}1, {segment}.{axis}2) <= {box}.{axis}max"
        for axis in "xy"
    )
    return f"({' AND '.join(conditions)})"


def clip_fractions(box: Sql, segment: Sql) -> tuple[Sql, Sql]:
    """Return the entry and exit fractions along a segment whose envelope intersects the box."""
    x_fractions, y_fractions = (
        ", ".join(
            f"try_divide({box}.{axis}{bound} - {segment}.{axis}1, {segment}.{axis}2 - {segment}.{axis}1)"
            for bound in ("min", "max")
        )
        for axis in "xy"
    )
    return (
        f"greatest(0D, least({x_fractions}), least({y_fractions}))",
        f"least(1D, greatest({x_fractions}), greatest({y_fractions}))",
    )


def intersects_segment(box: Sql, segment: Sql) -> Sql:
    """Check whether the segment itself, not just its envelope, intersects the box."""
    t_enter, t_exit = clip_fractions(box, segment)
    return f"({_intersects_segment_envelope(box, segment)} AND {t_enter} <= {t_exit})"


def split_long_segments(segments: Sql, max_length: float, box: Box) -> Sql:
    """Clip segments longer than `max_length` to `box` and split them into equal-length subsegments.

    Short segments overlap few grid cells. `box` is the extent of the other side of the join; clipping to
    it prevents an outlier vertex from generating millions of subsegments that could never match.
    """
    t_enter, t_exit = clip_fractions(box.sql, "whole")
    count = f"greatest(1L, ceil((span.leaves - span.enters) * {lines.segment_length('whole')} / {double(max_length)}))"
    start, end = (
        f"span.enters + (span.leaves - span.enters) * {k} / steps"
        for k in ("(step - 1L)", "step")
    )
    subsegment = struct(
        x1=lines.interpolate_coordinate("whole", "x", start),
        y1=lines.interpolate_coordinate("whole", "y", start),
        x2=lines.interpolate_coordinate("whole", "x", end),
        y2=lines.interpolate_coordinate("whole", "y", end),
    )
    subsegments = let(
        "steps", count, f"transform(sequence(1L, steps), step -> {subsegment})"
    )
    return f"""flatten(transform({segments}, whole -> CASE
        WHEN {lines.segment_length("whole")} <= {double(max_length)} THEN array(whole)
        WHEN {intersects_segment(box.sql, "whole")} THEN {let("span", struct(enters=t_enter, leaves=t_exit), subsegments)}
        ELSE array()
    END))"""
