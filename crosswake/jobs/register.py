"""Maintain one current record per vessel from partial, late-arriving and duplicate notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosswake.functions.columns import timestamped_value
from crosswake.sources.store import LoadTransaction, Table, TableStore

_FIELD_TYPES = {
    "vessel_name": "string",
    "callsign": "string",
    "ship_type": "string",
    "length_m": "int",
    "width_m": "int",
    "draught_m": "double",
    "destination": "string",
}

# Each value is stored with its sent_at timestamp, so merging is a max aggregation that is independent of load order.
_TIMESTAMPED_FIELDS = ", ".join(
    f"{name} struct<sent_at timestamp, value {data_type}>"
    for name, data_type in _FIELD_TYPES.items()
)
REGISTER = Table(
    "vessel_register",
    f"mmsi bigint, {_TIMESTAMPED_FIELDS}, first_sent_at timestamp, last_sent_at timestamp",
)


def update_register(store: TableStore, load_id: str, notices: DataFrame) -> None:
    """Upsert a load of notices, keeping the latest non-null value per field and breaking ties by greatest value."""
    updates = notices.dropna(subset=["mmsi", "sent_at"]).select(
        "mmsi",
        *(timestamped_value(name, "sent_at").alias(name) for name in _FIELD_TYPES),
        F.col("sent_at").alias("first_sent_at"),
        F.col("sent_at").alias("last_sent_at"),
    )
    latest_aggs = [F.max(name).alias(name) for name in (*_FIELD_TYPES, "last_sent_at")]

    def upsert(load: LoadTransaction) -> None:
        by_vessel = load.read(REGISTER).unionByName(updates).groupBy("mmsi")
        load.replace(
            REGISTER,
            by_vessel.agg(*latest_aggs, F.min("first_sent_at").alias("first_sent_at")),
        )

    store.load_once(load_id, upsert)


def read_register(store: TableStore) -> DataFrame:
    """Return the current record for each vessel, without the per-field timestamps."""
    return store.read(REGISTER).withColumns(
        {name: F.col(f"{name}.value") for name in _FIELD_TYPES}
    )
