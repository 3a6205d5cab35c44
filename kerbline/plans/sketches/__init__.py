"""Approximate aggregations using bounded-size sketches, for when exact results are too expensive."""
