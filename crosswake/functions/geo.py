"""Distances, projections and grids on a spherical earth. Angles are in degrees."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from crosswake.functions.columns import Operand, as_column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
NAUTICAL_MILE_KM = 1.852
MERCATOR_RADIUS_M = 6378137.0
MERCATOR_MAX_LATITUDE = 85.05


class Vector(NamedTuple):
    """An east/north vector in a local tangent plane."""

    east: Column
    north: Column

    @classmethod
    def of(cls, struct_col: str) -> Vector:
        """Read a vector from a struct column created by ``as_struct``."""
        return cls(F.col(f"{struct_col}.east"), F.col(f"{struct_col}.north"))

    @classmethod
    def towards(cls, bearing: Operand, length: Operand = 1.0) -> Vector:
        """Build a vector from a bearing (clockwise from north) and a length."""
        angle = F.radians(as_column(bearing))
        length = as_column(length)
        return cls(length * F.sin(angle), length * F.cos(angle))

    def as_struct(self) -> Column:
        """Pack both components into a struct column."""
        return F.struct(self.east.alias("east"), self.north.alias("north"))

    def plus(self, other: Vector) -> Vector:
        """Return the sum of two vectors."""
        return Vector(self.east + other.east, self.north + other.north)

    def minus(self, other: Vector) -> Vector:
        """Return the difference of two vectors."""
        return Vector(self.east - other.east, self.north - other.north)

    def times(self, factor: Operand) -> Vector:
        """Return the vector scaled by a factor."""
        factor = as_column(factor)
        return Vector(self.east * factor, self.north * factor)

    def dot(self, other: Vector) -> Column:
        """Return the dot product."""
        return self.east * other.east + self.north * other.north

    def length(self) -> Column:
        """Return the Euclidean norm."""
        return F.sqrt(self.east**2 + self.north**2)

    def to_starboard(self) -> Vector:
        """Return the vector rotated 90 degrees clockwise."""
        return Vector(self.north, -self.east)


def on_earth(
    latitude: Operand = "latitude", longitude: Operand = "longitude"
) -> Column:
    """Check that both coordinates are in range. Rejects NaN and the "unknown" sentinel values 91 and 181."""
    return as_column(latitude).between(-90.0, 90.0) & as_column(longitude).between(
        -180.0, 180.0
    )


def haversine_km(lat1: Operand, lon1: Operand, lat2: Operand, lon2: Operand) -> Column:
    """Return the great-circle distance, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    lat_term = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    lon_term = (
        F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    )
    # For antipodal points, rounding can push the sum just above 1, making asin return NaN.
    half_angle = F.nanvl(F.asin(F.sqrt(lat_term + lon_term)), F.lit(math.pi / 2))
    return half_angle * (2 * EARTH_RADIUS_KM)


def distance_from_km(position_col: str) -> Column:
    """Return the distance from a struct column with ``latitude`` and ``longitude`` to the row's position."""
    return haversine_km(
        f"{position_col}.latitude", f"{position_col}.longitude", "latitude", "longitude"
    )


def normalize_angle(degrees: Operand) -> Column:
    """Wrap an angle to [-180, 180]. Angles already in range are preserved exactly."""
    degrees = as_column(degrees)
    return degrees - F.rint(degrees / 360) * 360


def offset_km(lat1: Operand, lon1: Operand, lat2: Operand, lon2: Operand) -> Vector:
    """Return the displacement to a nearby position, using an equirectangular projection at the mean latitude."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    east = (
        normalize_angle(lon2 - lon1)
        * KM_PER_DEGREE
        * F.cos(F.radians((lat1 + lat2) / 2))
    )
    return Vector(east, (lat2 - lat1) * KM_PER_DEGREE)


def apply_offset(
    latitude: Operand, longitude: Operand, displacement_km: Vector
) -> tuple[Column, Column]:
    """Return the latitude and longitude after a small displacement. Inverse of ``offset_km``."""
    latitude = as_column(latitude)
    delta_lat = displacement_km.north / KM_PER_DEGREE
    delta_lon = displacement_km.east / (
        F.cos(F.radians(latitude + delta_lat / 2)) * KM_PER_DEGREE
    )
    return latitude + delta_lat, normalize_angle(as_column(longitude) + delta_lon)


def to_ecef_km(latitude: Operand, longitude: Operand) -> tuple[Column, Column, Column]:
    """Convert to earth-centred Cartesian (ECEF) coordinates, which are continuous at the antimeridian and poles."""
    lat = F.radians(as_column(latitude))
    lon = F.radians(as_column(longitude))
    xy_radius_km = F.cos(lat) * EARTH_RADIUS_KM
    return (
        xy_radius_km * F.cos(lon),
        xy_radius_km * F.sin(lon),
        F.sin(lat) * EARTH_RADIUS_KM,
    )


def grid_cell(degrees: Operand, cell_deg: float) -> Column:
    """Return a coordinate's grid index. Flooring keeps the cells next to zero the same size as the rest."""
    return F.floor(as_column(degrees) / cell_deg).cast("int")


def grid_cells(
    cell_deg: float, latitude: Operand = "latitude", longitude: Operand = "longitude"
) -> list[Column]:
    """Return the ``lat_cell`` and ``lon_cell`` columns for a position."""
    return [
        grid_cell(latitude, cell_deg).alias("lat_cell"),
        grid_cell(longitude, cell_deg).alias("lon_cell"),
    ]


def _mercator_northing(latitude: Operand) -> Column:
    return F.log(F.tan(F.radians(as_column(latitude)) / 2 + math.pi / 4))


def web_mercator_m(latitude: Operand, longitude: Operand) -> Vector:
    """Project a position to Web Mercator (EPSG:3857) coordinates in metres."""
    return Vector(F.radians(as_column(longitude)), _mercator_northing(latitude)).times(
        MERCATOR_RADIUS_M
    )


def map_tile(latitude: Operand, longitude: Operand, zoom: int) -> tuple[Column, Column]:
    """Return the x and y of a position's web map tile. Points on the equator fall in the tile to the south."""
    latitude, n_tiles = as_column(latitude), 2**zoom
    x = F.least(
        F.floor((as_column(longitude) + 180) * n_tiles / 360), F.lit(n_tiles - 1)
    )
    y = F.floor((1 - _mercator_northing(latitude) / math.pi) * n_tiles / 2)
    return x.cast("int"), F.when(latitude == 0, n_tiles // 2).otherwise(y).cast("int")
