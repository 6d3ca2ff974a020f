"""Write a case file for each event in the input files: a report, a map and tracks with lineage to source lines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.text import field_value, split_fields
from crosswake.jobs.collision_search import CSV_OPTIONS
from crosswake.operators.cleaning import TRACK_VALUE_COLUMNS
from crosswake.operators.drawings import render_event_maps
from crosswake.operators.events import trajectories
from crosswake.operators.fences import fenced
from crosswake.operators.filters import filter_moving_in_area
from crosswake.operators.joins import broadcast_if_small
from crosswake.operators.pairing import PAIR_KEY
from crosswake.operators.presentation import format_event_report
from crosswake.search import CollisionSearch
from crosswake.sources.folders import Folder
from crosswake.sources.position_files import Paths, read_position_files
from crosswake.sources.scratch import materialize, materialize_as_parquet
from crosswake.sources.small_files import PartitionedFileWriter

_POINT_KEY = (*PAIR_KEY, "mmsi", "reported_at")


@dataclass(frozen=True)
class CaseFiles:
    """Detected ``events`` and their track ``points``, with all source fields in the ``delivered`` map column."""

    events: DataFrame
    points: DataFrame

    @property
    def fields(self) -> DataFrame:
        """Source fields exploded to one row per event, point and source column."""
        field = F.explode("delivered").alias("column_name", "column_text")
        return self.points.select(*_POINT_KEY, field, "phase", "file_name", "n_sources")


def trace_point_lineage(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the parsed ``lines`` that match each trajectory point, and keep the first by file name and line text."""
    join_keys = ["mmsi", *TRACK_VALUE_COLUMNS]
    column_names = F.col("source.names")
    fields = F.slice(split_fields("source.line_text"), 1, F.size(column_names))
    field_map = F.map_from_arrays(
        column_names,
        F.zip_with(column_names, fields, lambda _, field: field_value(field)),
    )
    return (
        lines.join(
            broadcast_if_small(points.select(*PAIR_KEY, "phase", *join_keys)), join_keys
        )
        .groupBy(*_POINT_KEY, "phase")
        .agg(
            F.count("*").alias("n_sources"),
            F.min(F.struct("file_name", "line_text", "names")).alias("source"),
        )
        .select(
            *_POINT_KEY,
            "phase",
            "source.file_name",
            "n_sources",
            field_map.alias("delivered"),
        )
    )


def _write_tracks(
    points: DataFrame, source_columns: Sequence[str], writer: PartitionedFileWriter
) -> None:
    # Source column names contain no spaces, so these aliases cannot collide with them.
    aliases = {
        "track time": "reported_at",
        "track phase": "phase",
        "source file": "file_name",
        "source lines": "n_sources",
    }
    columns = [F.col(column).alias(alias) for alias, column in aliases.items()]
    columns += [
        F.col("delivered")[name].alias(
            f"delivered {name}" if name in PAIR_KEY else name
        )
        for name in source_columns
    ]
    writer.csv(points, ["mmsi", "reported_at"], columns, header=True, **CSV_OPTIONS)


def write_case_files(
    spark: SparkSession,
    paths: Paths,
    output_dir: str,
    config: SearchConfig = DEFAULT_CONFIG,
) -> CaseFiles:
    """Search CSV files and write a case file for every event. Column names may be quoted or tab-padded.

    Creates ``reports``, ``tracks`` and ``maps`` folders with one file per event, partitioned as ``mmsi1=<n>/mmsi2=<n>``.
    Tracks include the union of all input columns. The folders are left empty if there are no events.
    """
    source = read_position_files(spark, paths, lenient_headers=True)
    lines = materialize_as_parquet(
        filter_moving_in_area(fenced(source.lines), config), "delivered-lines"
    )
    search = CollisionSearch(lines, config)
    events = materialize(search.events)
    event_tracks = materialize(trajectories(events, search.tracks))
    points = materialize(trace_point_lineage(event_tracks, lines))

    # The trajectory time window bounds the number of rows per event.
    output = Folder(spark, output_dir)
    n_events = events.count()
    report_writer, track_writer, map_writer = (
        PartitionedFileWriter(output.child(name), PAIR_KEY, n_events)
        for name in ("reports", "tracks", "maps")
    )
    report_writer.text(
        format_event_report(events, PAIR_KEY), ["line_no"], F.col("line_text")
    )
    _write_tracks(points, source.all_names, track_writer)
    # Only the CSV writer supports a custom .svg extension. It writes lines without tabs unchanged.
    svg_lines = render_event_maps(event_tracks).select(
        *PAIR_KEY, F.posexplode(F.split(F.btrim("svg", F.lit("\n")), "\n"))
    )
    map_writer.csv(
        svg_lines,
        ["pos"],
        [F.col("col")],
        extension="svg",
        sep="\t",
        escapeQuotes="false",
    )
    return CaseFiles(events, points)
