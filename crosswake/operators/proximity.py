"""Distance joins implemented as equi-joins on spatial cubes and time slots.

Positions are indexed in a 3D earth-centred (ECEF) grid, which has no discontinuity at the antimeridian or the
poles. Rows on the indexed side are keyed by their containing cube. Rows on the probe side are replicated to
every cube their radius can intersect, so each pair within bounds matches in exactly one cube. Candidate pairs
are then filtered by exact distance.

The grid size is tuned from a sample of the indexed side. Sparse traffic uses large cubes to limit probe
replication, and dense traffic uses small cubes to limit comparisons. Cubes that are still hot keys are salted.
Sampling only affects how the work is distributed, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crosswake.functions.columns import Operand, as_column
from crosswake.functions.geo import KM_PER_DEGREE, to_ecef_km, haversine_km
from crosswake.operators.joins import broadcast_if_small, prepare_lookup_table

# A cube with more rows than this in one time slot is salted into shards of about this size.
SHARD_ROWS = 512

# Fraction of rows sampled to estimate density.
_SAMPLE_FRACTION = 1 / 32

# Candidate cube and time slot sizes, as multiples of the proximity bounds.
_GRID_SCALES = (16, 8, 4, 2)

# Approximate cost of shuffling and sorting one replicated row, measured in comparisons.
_REPLICATION_COST = 100

# Three cube indexes fit in one 64-bit key as long as cubes are at least _MIN_CUBE_KM wide.
_CUBES_PER_AXIS = 2**21
_MIN_CUBE_KM = 0.01

# Pads the radius so that rounding errors cannot drop a pair exactly on the boundary.
_MARGIN = 1.0001


@dataclass(frozen=True)
class ProximityBounds:
    """Maximum separation between two rows, in kilometres and in ticks of their integer clock columns."""

    km: float
    ticks: int = 0


def _cube_key(x: Column, y: Column, z: Column) -> Column:
    return (x * _CUBES_PER_AXIS + y) * _CUBES_PER_AXIS + z


def _containing_cube_key(latitude: str, longitude: str, cube_km: float) -> Column:
    key = _cube_key(
        *(F.floor(axis / cube_km) for axis in to_ecef_km(latitude, longitude))
    )
    # A non-nullable key stops Spark from adding a null filter to the join, which would repeat the trigonometry.
    return F.coalesce(key, F.lit(0))


def _explode_nearby_cubes(
    df: DataFrame, latitude: str, longitude: str, radius_km: Operand, cube_km: float
) -> DataFrame:
    """Replicate each row for every ``cube`` that may be within ``radius_km`` of its position."""
    axes = dict(
        zip(
            ("cube_x", "cube_y", "cube_z"), to_ecef_km(latitude, longitude), strict=True
        )
    )
    radius = as_column(radius_km) * _MARGIN
    replicated = df.withColumns(
        {
            name: F.sequence(
                F.floor((axis - radius) / cube_km), F.floor((axis + radius) / cube_km)
            )
            for name, axis in axes.items()
        }
    )
    for name in axes:
        # explode_outer stops Spark from adding an empty-array filter, which would repeat the trigonometry.
        replicated = replicated.withColumn(name, F.explode_outer(name))
    return replicated.withColumn("cube", _cube_key(*map(F.col, axes))).drop(*axes)


@dataclass(frozen=True)
class _Grid:
    """A space-time grid whose cubes and time slots are ``scale`` times the proximity bounds.

    Each (cube, slot) cell is hashed into one ``spot`` join key, which sorts faster than two columns with
    repeated values.
    """

    reach: ProximityBounds
    scale: int
    scope: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        return ["spot", *self.scope]

    @property
    def cube_km(self) -> float:
        return max(self.reach.km * self.scale, _MIN_CUBE_KM)

    def slot(self, clock: Column) -> Column:
        return F.floor(clock / max(self.reach.ticks * self.scale, 1))

    def probes(self, first: DataFrame) -> DataFrame:
        """Replicate each probe row for every cell that may be within its proximity bounds."""
        clock, ticks = F.col("clock1"), self.reach.ticks
        return (
            _explode_nearby_cubes(first, "lat1", "lon1", self.reach.km, self.cube_km)
            .withColumn(
                "slot",
                F.explode(
                    F.sequence(self.slot(clock - ticks), self.slot(clock + ticks))
                ),
            )
            .select(*first.columns, F.xxhash64("cube", "slot").alias("spot"))
        )

    def filed(self, second: DataFrame) -> DataFrame:
        """Index each row by adding the ``spot`` key of its containing cell."""
        cube = _containing_cube_key("lat2", "lon2", self.cube_km)
        return second.withColumn("spot", F.xxhash64(cube, self.slot(F.col("clock2"))))

    def census(self, second: DataFrame) -> DataFrame:
        """Estimate ``n_rows`` for each cell that appears in a sample of ``second``."""
        sampled = self.filed(second.sample(_SAMPLE_FRACTION, seed=0))
        return sampled.groupBy(*self.keys).agg(
            (F.count("*") / _SAMPLE_FRACTION).alias("n_rows")
        )

    def crowding(self, second: DataFrame) -> tuple[float, float]:
        """Estimate the mean number of same-cell neighbours per row and the row count of the largest cell."""
        n_rows = F.col("n_rows")
        mean_neighbours_expr = F.try_divide(
            F.sum(n_rows * (n_rows - 1 / _SAMPLE_FRACTION)), F.sum(n_rows)
        )
        mean_neighbours, max_cell_rows = (
            self.census(second).agg(mean_neighbours_expr, F.max(n_rows)).first()
        )
        return mean_neighbours or 0.0, max_cell_rows or 0.0

    def fitted(self, mean_neighbours: float) -> _Grid:
        """Return the grid with the lowest expected cost per probe, given ``mean_neighbours`` on this grid."""
        n_time_dims = 1 if self.reach.ticks else 0

        def estimate_cost(scale: int) -> float:
            replication_factor = (1 + 2 / scale) ** (3 + n_time_dims)
            return replication_factor * (
                _REPLICATION_COST
                + mean_neighbours * (scale / self.scale) ** (2 + n_time_dims)
            )

        return _Grid(self.reach, min(_GRID_SCALES, key=estimate_cost), self.scope)


def estimate_mean_neighbours(second: DataFrame, bounds: ProximityBounds) -> float:
    """Estimate the mean number of neighbours per row within ``bounds``."""
    return _Grid(bounds, min(_GRID_SCALES)).crowding(second)[0]


def _salted_join(
    probes: DataFrame, indexed: DataFrame, hot_keys: DataFrame, keys: list[str]
) -> DataFrame:
    """Join on ``keys``, salting ``hot_keys``: indexed rows are hashed to one shard and probes replicated to all."""
    n_shards = F.coalesce("shards", F.lit(1))
    salted_indexed = indexed.join(hot_keys, keys, "left").withColumn(
        "shard", F.pmod(F.xxhash64(*indexed.columns), n_shards)
    )
    salted_probes = probes.join(hot_keys, keys, "left").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    # Force a sort-merge join: a broadcast join would leave a hot key's rows in whichever task read them.
    return (
        salted_probes.drop("shards")
        .join(salted_indexed.drop("shards").hint("merge"), [*keys, "shard"])
        .drop("shard")
    )


def _join_on_grid(
    first: DataFrame,
    second: DataFrame,
    bounds: ProximityBounds,
    scope: Sequence[str],
    shard_rows: int,
) -> DataFrame:
    """Generate candidate pairs by joining each row of ``first`` to the rows of ``second`` in the cells it probes."""
    coarse_grid = _Grid(bounds, max(_GRID_SCALES), scope)
    mean_neighbours, max_cell_rows = coarse_grid.crowding(second)
    grid = coarse_grid.fitted(mean_neighbours)
    if max_cell_rows <= shard_rows:
        return grid.probes(first).join(grid.filed(second), grid.keys)

    shard_counts = grid.census(second).select(
        *grid.keys, F.ceil(F.col("n_rows") / shard_rows).alias("shards")
    )
    hot_keys = prepare_lookup_table(shard_counts.filter(F.col("shards") > 1))
    return _salted_join(grid.probes(first), grid.filed(second), hot_keys, grid.keys)


def join_nearby(
    first: DataFrame,
    second: DataFrame,
    bounds: ProximityBounds,
    condition: Column,
    *,
    scope: Sequence[str] = (),
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Join rows that are within ``bounds``, satisfy ``condition`` and match on ``scope``, adding ``dist_km``.

    ``first`` requires ``lat1``, ``lon1`` and ``clock1``; ``second`` requires ``lat2``, ``lon2`` and ``clock2``.
    Rows of ``first`` are replicated a few times, so it should be the smaller side. ``second`` is also sampled
    to estimate density, so materialize it if it is expensive to compute.
    """
    within_time_range = F.abs(F.col("clock1") - F.col("clock2")) <= bounds.ticks
    within_lat_range = (
        F.abs(F.col("lat1") - F.col("lat2")) <= bounds.km * _MARGIN / KM_PER_DEGREE
    )
    return (
        _join_on_grid(first, second, bounds, scope, shard_rows)
        .drop("spot")
        .withColumn("dist_km", haversine_km("lat1", "lon1", "lat2", "lon2"))
        .filter(
            within_time_range
            & within_lat_range
            & condition
            & (F.col("dist_km") <= bounds.km)
        )
    )


def prefilter_nearby(
    first: DataFrame, second: DataFrame, bounds: ProximityBounds
) -> DataFrame:
    """Filter ``second`` to the cells ``first`` probes, keeping a superset of the rows ``join_nearby`` can match.

    If ``first`` is small enough to broadcast, ``second`` is scanned without a shuffle.
    """
    grid = _Grid(bounds, min(_GRID_SCALES))
    probe_keys = broadcast_if_small(grid.probes(first).select("spot"))
    return grid.filed(second).join(probe_keys, "spot", "left_semi").drop("spot")


def join_circles(points: DataFrame, circles: DataFrame, circle_id: str) -> DataFrame:
    """Join each point to every circle containing it (boundary inclusive), adding ``circle_id`` and ``centre_km``.

    Both sides require ``latitude`` and ``longitude``; circles also require ``radius_km``. ``points`` may be a
    streaming DataFrame. It is not shuffled unless ``circles`` is too large to broadcast.
    """
    max_radius_km = circles.agg(F.max("radius_km")).first()[0]
    cube_km = max(max_radius_km or 0.0, _MIN_CUBE_KM)
    centres = circles.select(
        circle_id,
        F.col("latitude").alias("centre_lat"),
        F.col("longitude").alias("centre_lon"),
        "radius_km",
    )
    circle_cubes = _explode_nearby_cubes(
        centres, "centre_lat", "centre_lon", "radius_km", cube_km
    )
    return (
        points.withColumn(
            "cube", _containing_cube_key("latitude", "longitude", cube_km)
        )
        .join(broadcast_if_small(circle_cubes), "cube")
        .withColumn(
            "centre_km",
            haversine_km("centre_lat", "centre_lon", "latitude", "longitude"),
        )
        .filter(F.col("centre_km") <= F.col("radius_km"))
        .select(*points.columns, circle_id, "centre_km")
    )
