"""Coordinate transforms between national grid metres (SRID 27700) and WGS84 degrees (SRID 4326).

The projection uses the fourth-order Krueger series (Karney, "Transverse Mercator with an accuracy of a
few nanometers", 2011), the datum shift is a seven-parameter Helmert transformation, and latitudes are
recovered with Bowring's formula. No step is iterative, so the conversion is vectorized over all
vertices in a batch.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbline.functions.vectors import (
    extract_fields,
    nest_like,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

GRID_SRID = 27700
WGS84_SRID = 4326

# Semi-major and semi-minor axes of the two ellipsoids, in metres.
AIRY = (6_377_563.396, 6_356_256.909)
WGS84 = (6_378_137.0, 6_356_752.314245)

# Grid parameters: central meridian scale factor, true origin in degrees, and its grid coordinates.
SCALE = 0.9996012717
ORIGIN_LATITUDE, ORIGIN_LONGITUDE = 49.0, -2.0
ORIGIN_EASTING = 400_000.0
ORIGIN_NORTHING = -100_000.0

# Helmert parameters from Airy to WGS84: translation in metres, scale change, rotation in arc seconds.
TRANSLATION = (446.448, -125.157, 542.060)
SCALE_CHANGE = -20.4894e-6
ROTATION = (0.1502, 0.2470, 0.8421)

_N = (AIRY[0] - AIRY[1]) / (AIRY[0] + AIRY[1])
_ECCENTRICITY = 2 * _N**0.5 / (1 + _N)
_RADIUS = SCALE * AIRY[0] / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)

# Series coefficients: conformal sphere to plane, plane to sphere, conformal to geodetic latitude.
_TO_PLANE = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)
_TO_SPHERE = (
    -_N / 2 + 2 * _N**2 / 3 - 37 * _N**3 / 96 + _N**4 / 360,
    -(_N**2) / 48 - _N**3 / 15 + 437 * _N**4 / 1440,
    -17 * _N**3 / 480 + 37 * _N**4 / 840,
    -4397 * _N**4 / 161280,
)
_TO_GEODETIC = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)

Coordinates = tuple[np.ndarray, np.ndarray]


def grid_to_wgs84(parts: Column | str) -> Column:
    """Reproject geometry parts from grid metres to longitude (x) and latitude (y), preserving nulls."""
    return _transform_parts(parts, _to_degrees)


def wgs84_to_grid(parts: Column | str) -> Column:
    """Reproject geometry parts from longitude (x) and latitude (y) to grid metres, preserving nulls."""
    return _transform_parts(parts, _to_metres)


def _transform_parts(
    parts: Column | str, convert: Callable[[np.ndarray, np.ndarray], Coordinates]
) -> Column:
    @F.arrow_udf("array<array<struct<x: double, y: double>>>")
    def convert_vertices(geometries: pa.Array) -> pa.Array:
        lines = geometries.flatten()
        vertices = pa.StructArray.from_arrays(
            convert(*extract_fields(lines.flatten(), "x", "y")), ["x", "y"]
        )
        return nest_like(geometries, nest_like(lines, vertices))

    return convert_vertices(parts)


def _to_degrees(easting: np.ndarray, northing: np.ndarray) -> Coordinates:
    longitude, latitude = _shift_datum(
        *unproject(easting, northing), AIRY, WGS84, direction=1
    )
    return np.degrees(longitude), np.degrees(latitude)


def _to_metres(longitude: np.ndarray, latitude: np.ndarray) -> Coordinates:
    return project(
        *_shift_datum(
            np.radians(longitude), np.radians(latitude), WGS84, AIRY, direction=-1
        )
    )


def project(longitude: np.ndarray, latitude: np.ndarray) -> Coordinates:
    """Project longitude and latitude, in radians on the Airy ellipsoid, to easting and northing."""
    plane = (
        _transverse_mercator(longitude - np.radians(ORIGIN_LONGITUDE), latitude)
        + _false_origin()
    )
    return plane.imag, plane.real


def unproject(easting: np.ndarray, northing: np.ndarray) -> Coordinates:
    """Convert easting and northing to longitude and latitude, in radians on the Airy ellipsoid."""
    sphere = _apply_sine_series(
        _TO_SPHERE, (northing + 1j * easting - _false_origin()) / _RADIUS
    )
    conformal_latitude = np.arcsin(np.sin(sphere.real) / np.cosh(sphere.imag))
    longitude = np.arctan2(np.sinh(sphere.imag), np.cos(sphere.real)) + np.radians(
        ORIGIN_LONGITUDE
    )
    return longitude, _apply_sine_series(_TO_GEODETIC, conformal_latitude)


def _apply_sine_series(coefficients: Sequence[float], angle: np.ndarray) -> np.ndarray:
    return angle + sum(
        c * np.sin(2 * j * angle) for j, c in enumerate(coefficients, start=1)
    )


def _transverse_mercator(longitude: np.ndarray, latitude: np.ndarray) -> np.ndarray:
    """Return metres north of the equator (real part) and east of the central meridian (imaginary part)."""
    sin_latitude = np.sin(latitude)
    tan_conformal = np.sinh(
        np.arcsinh(np.tan(latitude))
        - _ECCENTRICITY * np.arctanh(_ECCENTRICITY * sin_latitude)
    )
    north = np.arctan2(tan_conformal, np.cos(longitude))
    east = np.arcsinh(np.sin(longitude) / np.hypot(tan_conformal, np.cos(longitude)))
    return _RADIUS * _apply_sine_series(_TO_PLANE, north + 1j * east)


def _false_origin() -> complex:
    return complex(ORIGIN_NORTHING, ORIGIN_EASTING) - _transverse_mercator(
        np.radians(0), np.radians(ORIGIN_LATITUDE)
    )


def _shift_datum(
    longitude: np.ndarray,
    latitude: np.ndarray,
    source: tuple[float, float],
    target: tuple[float, float],
    direction: int,
) -> Coordinates:
    """Transform coordinates, in radians at height 0, from the source ellipsoid to the target ellipsoid."""
    a, b = source
    normal_radius = a * a / np.hypot(a * np.cos(latitude), b * np.sin(latitude))
    x = normal_radius * np.cos(latitude) * np.cos(longitude)
    y = normal_radius * np.cos(latitude) * np.sin(longitude)
    z = normal_radius * (b / a) ** 2 * np.sin(latitude)

    tx, ty, tz = direction * np.array(TRANSLATION)
    rx, ry, rz = direction * np.radians(np.array(ROTATION) / 3600)
    k = 1 + direction * SCALE_CHANGE
    x, y, z = (
        tx + k * x - rz * y + ry * z,
        ty + rz * x + k * y - rx * z,
        tz - ry * x + rx * y + k * z,
    )

    a, b = target
    axis_distance = np.hypot(x, y)
    reduced_lat = np.arctan2(z * a, axis_distance * b)
    focal_sq = a * a - b * b
    latitude = np.arctan2(
        z + focal_sq / b * np.sin(reduced_lat) ** 3,
        axis_distance - focal_sq / a * np.cos(reduced_lat) ** 3,
    )
    return np.arctan2(y, x), latitude
