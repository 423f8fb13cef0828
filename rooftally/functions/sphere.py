"""Distance calculations on a spherical model of the Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def position(lng: str, lat: str) -> Column:
    """Convert longitude and latitude to Earth-centred Cartesian coordinates, as ``struct<x, y, z>`` in metres.

    A grid over these coordinates needs no special handling at the poles or the antimeridian. Each pole
    maps to a single position, regardless of longitude.
    """
    axis_distance = (
        f"if(abs({lat}) % 180 = 90, 0, {EARTH_RADIUS_M} * cos(radians({lat})))"
    )
    return F.expr(f"""struct({axis_distance} * cos(radians({lng})) AS x,
                   {axis_distance} * sin(radians({lng})) AS y,
                   {EARTH_RADIUS_M} * sin(radians({lat})) AS z)""")


def length(component_template: str) -> str:
    """Return SQL for a vector's Euclidean norm, given a component's SQL with ``{0}`` as the axis placeholder."""
    return f"sqrt({' + '.join(f'pow({component_template.format(axis)}, 2)' for axis in AXES)})"


def chord_length_sql(point_a: str, point_b: str) -> str:
    """Return SQL for the chord length between two positions, a lower bound on the great-circle distance."""
    return length(f"{point_a}.{{0}} - {point_b}.{{0}}")


def arc_to_chord_length(arc_length_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_length_m / (2 * EARTH_RADIUS_M))


def distance_m(point_a: str, point_b: str) -> Column:
    """Return the great-circle distance between two positions, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return F.expr(
        f"int(rint({diameter} * asin(least({chord_length_sql(point_a, point_b)} / {diameter}, 1))))"
    )
