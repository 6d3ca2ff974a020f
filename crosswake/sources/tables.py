"""Input tables, each stored as a ``<name>.parquet`` file or folder under a common data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # Raw data, one row per received transponder message.
    "position_reports": (
        "mmsi bigint, reported_at timestamp, type_of_mobile string, latitude double, longitude double, "
        "navigational_status string, sog double, cog double, heading int, vessel_name string, "
        "destination string, received_at timestamp"
    ),
    # Delivered CSV files, one row per line, header lines included.
    "report_lines": "file_name string, line_no bigint, line_text string",
    # Static vessel and voyage data declared by the crew.
    "vessel_notices": (
        "mmsi bigint, sent_at timestamp, vessel_name string, callsign string, ship_type string, "
        "length_m int, width_m int, draught_m double, destination string, received_at timestamp"
    ),
    # Location of the positioning antenna on each registered hull; reported positions refer to this point.
    "antenna_offsets": "mmsi bigint, to_bow_m int, to_stern_m int, to_port_m int, to_starboard_m int",
    # Encounters between two vessels that were filed for investigation.
    "incident_reports": (
        "incident_id bigint, own_mmsi bigint, other_mmsi bigint, occurred_at timestamp, latitude double, "
        "longitude double, outcome string, filed_at timestamp, narrative string"
    ),
    "search_areas": "area_id bigint, area_name string, latitude double, longitude double, radius_km double",
    "ports": "port_id bigint, port_name string, latitude double, longitude double, radius_km double",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
