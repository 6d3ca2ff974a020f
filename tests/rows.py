"""Builders for small test tables. All vessels, names and voyages in the tests are synthetic."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession

from crosswake.sources.tables import SCHEMAS

MIDNIGHT = datetime(2024, 3, 10, tzinfo=timezone.utc)
DAY = 86400
KM_PER_DEGREE = math.radians(6371.0)
KM_PER_S_PER_KNOT = 1.852 / 3600

# The centre of a grid cell in the default search area.
HOME = (55.21, 14.25)

A = 200000001
B = 200000002
C = 200000003
D = 200000004

HEADER = "# Timestamp,Type of mobile,MMSI,Latitude,Longitude,Navigational status,SOG,COG,Heading,Name,Destination"
_FILE_COLUMNS = (
    "type_of_mobile",
    "mmsi",
    "latitude",
    "longitude",
    "navigational_status",
    "sog",
    "cog",
    "heading",
    "vessel_name",
    "destination",
)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=seconds)


def to_offset_seconds(timestamp: datetime | None) -> float | None:
    """Convert a timestamp to seconds since ``MIDNIGHT``; the inverse of ``at``."""
    return None if timestamp is None else (timestamp - MIDNIGHT).total_seconds()


def place(
    east_km: float = 0.0, north_km: float = 0.0, origin: tuple[float, float] = HOME
) -> dict:
    """Return the latitude and longitude of a point at a small offset from ``origin``."""
    longitude = origin[1] + east_km / (
        KM_PER_DEGREE * math.cos(math.radians(origin[0]))
    )
    return {
        "latitude": origin[0] + north_km / KM_PER_DEGREE,
        "longitude": math.remainder(longitude, 360),
    }


def haversine(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the great-circle distance in kilometres."""
    cos_lat_product = math.cos(math.radians(lat1)) * math.cos(math.radians(lat2))
    lon_term = cos_lat_product * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371.0
        * math.asin(
            min(math.sqrt(math.sin(math.radians(lat2 - lat1) / 2) ** 2 + lon_term), 1)
        )
    )


def report(
    mmsi: int | None,
    seconds: float,
    east_km: float = 0.0,
    north_km: float = 0.0,
    **overrides,
) -> dict:
    """Build a position report that passes every filter and arrives on time, then apply ``overrides``."""
    return {
        "mmsi": mmsi,
        "reported_at": at(seconds),
        "type_of_mobile": "Class A",
        **place(east_km, north_km),
        "navigational_status": "Under way using engine",
        "sog": 10.0,
        "cog": 90.0,
        "heading": 90,
        "vessel_name": f"VESSEL {mmsi}",
        "destination": None,
        "received_at": at(seconds + 2),
        **overrides,
    }


def make_straight_track(
    mmsi: int,
    times: Iterable[float],
    course: float,
    *,
    passes_at: float = 0.0,
    through: tuple[float, float] = (0.0, 0.0),
    knots: float = 10.0,
    origin: tuple[float, float] = HOME,
    **overrides,
) -> list[dict]:
    """Build a straight track that reaches offset ``through`` (km east, km north) from ``origin`` at ``passes_at``."""
    rows = []
    for seconds in times:
        km = (seconds - passes_at) * knots * KM_PER_S_PER_KNOT
        east = through[0] + km * math.sin(math.radians(course))
        north = through[1] + km * math.cos(math.radians(course))
        motion = {
            "sog": float(knots),
            "cog": float(course),
            "heading": round(course) % 360,
        }
        rows.append(
            report(
                mmsi, seconds, **{**place(east, north, origin), **motion, **overrides}
            )
        )
    return rows


def collision(
    mmsi1: int, mmsi2: int, seconds: float, through: tuple[float, float] = (0.0, 0.0)
) -> list[dict]:
    """Build reports for two vessels on crossing courses that pass the same point ten seconds apart."""
    times = [seconds + offset for offset in range(-300, 301, 30)]
    eastbound = make_straight_track(
        mmsi1, times, 90, passes_at=seconds, through=through, knots=6
    )
    return eastbound + make_straight_track(
        mmsi2, times, 0, passes_at=seconds + 10, through=through, knots=6
    )


def as_line(row: Mapping) -> str:
    """Format a report as a CSV line matching ``HEADER``."""
    fields = [
        "" if row[column] is None else str(row[column]) for column in _FILE_COLUMNS
    ]
    return ",".join([f"{row['reported_at']:%d/%m/%Y %H:%M:%S}", *fields])


def table(
    spark: SparkSession, rows: Iterable[Mapping], name: str = "position_reports"
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table; missing values are null."""
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def collect_sorted_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect a DataFrame as dicts with UTC timestamps, sorted by ``sort_columns``."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: [row[column] for column in sort_columns],
    )


def evaluate_expression(
    spark: SparkSession, schema: str, rows: Iterable[tuple], expression: Column
) -> list:
    """Evaluate a column expression on the input rows and return the results as a list."""
    return (
        spark.createDataFrame(list(rows), schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
