"""End-to-end job that finds the most likely collision in position files and writes its report, tracks and map."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.operators import diagnostics, events
from crosswake.operators.drawings import render_event_maps
from crosswake.operators.filters import filter_moving_in_area
from crosswake.operators.presentation import format_event_report
from crosswake.operators.scoring import qualifies
from crosswake.search import CollisionSearch
from crosswake.sources.folders import Folder
from crosswake.sources.position_files import ALL_COLUMNS, Paths, read_position_files
from crosswake.sources.scratch import materialize

REPORT_FILE = "results.txt"
TRAJECTORIES_FILE = "trajectories.csv"
MAP_FILE = "collision_map.svg"
NEAREST_PAIRS_FILE = "nearest_pairs.csv"
TOP_CANDIDATES_FILE = "top_candidates.csv"

CSV_OPTIONS = {
    "timeZone": "UTC",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchResult:
    """Report counts after filtering and after cleaning, plus the top ``event`` (at most one row)."""

    n_filtered: int
    n_clean: int
    event: DataFrame

    @property
    def had_input(self) -> bool:
        """Whether any reports remained to search. Finding no collision in non-empty input is not an error."""
        return self.n_filtered > 0 and self.n_clean > 0


def write_report(lines: DataFrame, output_dir: str) -> None:
    """Collect a small text report and write it to ``results.txt``. Empty input clears any stale content."""
    text = "".join(f"{line_text}\n" for _, line_text in sorted(lines.collect()))
    Folder(lines.sparkSession, output_dir).write_text(REPORT_FILE, text)


def _write_listing(df: DataFrame, output: Folder, file_name: str) -> None:
    """Collect a small, bounded DataFrame and write it as a single CSV file."""
    lines = [
        line for (line,) in df.select(F.to_csv(F.struct("*"), CSV_OPTIONS)).collect()
    ]
    output.write_text(file_name, "\n".join([",".join(df.columns), *lines, ""]))


def search_reports(
    reports: DataFrame,
    output_dir: str,
    config: SearchConfig = DEFAULT_CONFIG,
    extra_columns: Sequence[str] = (),
) -> SearchResult:
    """Search parsed position reports and write the report, trajectories, map and candidate listings to a folder.

    All five files are always written, so no stale output remains from a previous run.
    """
    observation = Observation()
    filtered_reports = filter_moving_in_area(reports, config).observe(
        observation, F.count("*").alias("n_rows")
    )
    search = CollisionSearch(filtered_reports, config, extra=extra_columns)
    n_clean = search.tracks.count()
    # Cleaning keeps at least one row of non-empty input. On empty input, Spark may prune the observed stage.
    n_filtered = observation.get["n_rows"] if n_clean else 0
    _log.info("%d reports after filtering, %d after cleaning", n_filtered, n_clean)

    scored_pairs = materialize(search.scored_pairs)
    qualified_pairs = scored_pairs.filter(qualifies(config))
    event = materialize(
        events.best_event(events.build_events(qualified_pairs)).select(
            *events.EVENT_COLUMNS
        )
    )
    event_tracks = materialize(events.trajectories(F.broadcast(event), search.tracks))

    output = Folder(reports.sparkSession, output_dir)
    _write_listing(
        diagnostics.list_nearest_pairs(scored_pairs, config), output, NEAREST_PAIRS_FILE
    )
    _write_listing(
        diagnostics.top_candidates(qualified_pairs), output, TOP_CANDIDATES_FILE
    )
    _write_listing(
        events.format_trajectory_listing(event_tracks), output, TRAJECTORIES_FILE
    )
    map_row = render_event_maps(event_tracks).first()
    output.write_text(MAP_FILE, map_row.svg if map_row else "")
    write_report(format_event_report(event), output_dir)
    return SearchResult(n_filtered, n_clean, event)


def search_files(
    spark: SparkSession,
    paths: Paths,
    output_dir: str,
    config: SearchConfig = DEFAULT_CONFIG,
    extra_columns: Sequence[str] = (),
    lenient_headers: bool = False,
) -> SearchResult:
    """Run ``search_reports`` on CSV files, folders or glob patterns, read as a single dataset.

    ``extra_columns`` lists additional source columns to include in the trajectories, or is ``ALL_COLUMNS``.
    """
    source = read_position_files(spark, paths, extra_columns, lenient_headers)
    filter_columns = [
        name
        for name in ("type_of_mobile", "navigational_status")
        if {name, *ALL_COLUMNS} & set(extra_columns)
    ]
    return search_reports(
        source.reports, output_dir, config, [*filter_columns, *source.extra]
    )
