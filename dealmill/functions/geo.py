"""Great-circle distances and a 3D grid index with no discontinuity at the poles or antimeridian."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
    xxhash64,
)

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are both in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def to_cartesian(latitude: Column, longitude: Column) -> list[Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in kilometres.

    Equivalent coordinates, such as longitudes -180 and 180, map to exactly the same point.
    """
    lon = (
        when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    lat, lon = radians(latitude), radians(lon)
    xy_radius = cos(lat) * EARTH_RADIUS_KM
    return [xy_radius * cos(lon), xy_radius * sin(lon), sin(lat) * EARTH_RADIUS_KM]


def euclidean_norm(vector: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = vector
    return sqrt(F.pow(x, 2) + F.pow(y, 2) + F.pow(z, 2))


def chord_to_great_circle_km(chord_km: Column) -> Column:
    """Convert a chord (straight-line) distance to a great-circle distance in kilometres."""
    diameter = 2 * EARTH_RADIUS_KM
    return asin(least(chord_km / diameter, lit(1.0))) * diameter


def grid_cell_id(point: Sequence[Column], cell_size_km: float) -> Column:
    """Return the ID of the cubic grid cell that contains ``point``."""
    return xxhash64(*[floor(coord / cell_size_km) for coord in point])


def neighbour_cell_ids(point: Sequence[Column], cell_size_km: float) -> Column:
    """Return the IDs of the eight cells that cover everything within half a cell of ``point``."""
    min_indices = [floor(coord / cell_size_km - 0.5) for coord in point]
    return array(
        *[
            xxhash64(*cell)
            for cell in product(*[(index, index + 1) for index in min_indices])
        ]
    )
