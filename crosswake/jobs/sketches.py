"""Maintain daily sketches per grid square for counting distinct vessels over any date range."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crosswake.operators.density import build_daily_vessel_sketches
from crosswake.sources.store import Table, TableStore

VESSEL_SKETCHES = Table(
    "vessel_sketches",
    "lat_square int, lon_square int, day_start timestamp, n_reports bigint, vessels binary",
    day_of="day_start",
)


def append_sketches(store: TableStore, load_id: str, reports: DataFrame) -> None:
    """Append a load's sketches to ``VESSEL_SKETCHES``. Late-arriving reports add sketches to their day partitions."""
    store.load_once(
        load_id,
        lambda load: load.append(VESSEL_SKETCHES, build_daily_vessel_sketches(reports)),
    )
