"""End-to-end tests for the search CLI: output files, exit codes and the text report."""

import csv
import json
from collections import Counter
from datetime import datetime, timezone
from xml.etree import ElementTree

from crosswake.cli import main
from crosswake.jobs.collision_search import write_report
from crosswake.jobs.event_updates import EVENT_SCHEMA
from crosswake.operators.presentation import format_event_report
from crosswake.plans.catalog import catalog
from tests.rows import HEADER, A, B, as_line, at, collision, report

SVG_NAMESPACE = "{http://www.w3.org/2000/svg}"


def write_daily_files(folder, rows):
    """Write the reports to two daily CSV files, split at midnight."""
    for name, before_midnight in (("day-09.csv", True), ("day-10.csv", False)):
        lines = [
            as_line(row)
            for row in rows
            if (row["reported_at"] < at(0)) == before_midnight
        ]
        (folder / name).write_text("\n".join([HEADER, *lines]))


def extract_track_polylines(svg_root):
    """Return the polyline points of each vessel's full track and its approach overlay."""
    groups = svg_root.iter(f"{SVG_NAMESPACE}g")
    return [
        [line.get("points").split() for line in group.iter(f"{SVG_NAMESPACE}polyline")]
        for group in groups
    ]


def test_report_layout(spark, tmp_path):
    event_time = datetime(2021, 1, 2, 3, 4, 5, 999000, timezone.utc)
    event = (
        A,
        B,
        " Åsa 100% ",
        "MV EXAMPLE",
        event_time,
        55.2,
        -0.0000126,
        1.2,
        1234,
        0,
        39,
        1.0,
    )
    write_report(
        format_event_report(spark.createDataFrame([event], EVENT_SCHEMA)),
        str(tmp_path / "new" / "folder"),
    )
    assert (tmp_path / "new" / "folder" / "results.txt").read_text(
        encoding="utf-8"
    ) == (
        "COLLISION DETECTION RESULTS\n"
        "========================================\n"
        "\n"
        "Vessel A  :  Åsa 100% \n"
        "MMSI A    : 200000001\n"
        "Vessel B  : MV EXAMPLE\n"
        "MMSI B    : 200000002\n"
        "Timestamp : 2021-01-02 03:04:05 UTC\n"
        "Latitude  : 55.200000\n"
        "Longitude : -0.000013\n"
        "Distance  : 1200.0 m\n"
        "CPA hits  : 1234 ping-pairs\n"
        "Time span : 39 s\n"
    )


def test_search_writes_all_outputs_and_rerun_overwrites_stale_files(
    spark, tmp_path, capsys, caplog
):
    write_daily_files(
        tmp_path,
        [
            {**row, "vessel_name": "R&D <1>", "destination": "HOME"}
            for row in collision(A, B, 0)
        ],
    )
    output_dir = tmp_path / "output"
    command = [
        "search",
        str(tmp_path / "day-09.csv"),
        str(tmp_path / "day-*.csv"),
        "--output",
        str(output_dir),
    ]

    assert main([*command, "--keep", "destination"], spark) == 0
    assert "42 reports after filtering, 42 after cleaning" in caplog.text
    assert f"MMSI B    : {B}" in capsys.readouterr().out
    tracks = list(
        csv.DictReader((output_dir / "trajectories.csv").read_text().splitlines())
    )
    assert [(int(row["mmsi"]), int(row["offset_s"])) for row in tracks] == [
        (mmsi, offset) for mmsi in (A, B) for offset in range(-300, 301, 30)
    ]
    assert (tracks[10]["reported_at"], tracks[10]["destination"]) == (
        "2024-03-10T00:00:00.000Z",
        "HOME",
    )
    assert len((output_dir / "nearest_pairs.csv").read_text().splitlines()) == 3
    assert len((output_dir / "top_candidates.csv").read_text().splitlines()) == 2

    svg_root = ElementTree.parse(output_dir / "collision_map.svg").getroot()
    assert f"R&D <1> ({A})" in [
        label.text for label in svg_root.iter(f"{SVG_NAMESPACE}text")
    ]
    (track_a, approach_a), (track_b, approach_b) = extract_track_polylines(svg_root)
    assert (len(track_a), len(track_b), approach_a, approach_b) == (
        21,
        21,
        track_a[:11],
        track_b[:11],
    )
    assert track_b[0] == "0.0,400.0"

    (tmp_path / "strict.json").write_text(json.dumps({"gates": {"min_points": 50}}))
    assert main([*command, "--settings", str(tmp_path / "strict.json")], spark) == 0
    assert "No collision found." in capsys.readouterr().out
    assert (
        (output_dir / "results.txt").read_text()
        == (output_dir / "collision_map.svg").read_text()
        == ""
    )
    assert len((output_dir / "trajectories.csv").read_text().splitlines()) == 1


def test_search_fails_when_all_reports_are_filtered_out(spark, tmp_path):
    write_daily_files(tmp_path, [report(A, 0, sog=0.0)])
    assert (
        main(
            ["search", str(tmp_path / "*.csv"), "--output", str(tmp_path / "output")],
            spark,
        )
        == 1
    )


def test_cli_lists_queries_and_writes_query_output(spark, sample, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        catalog()
    )
    command = [
        "query",
        "filter_rejection_counts",
        "--data",
        sample.data_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(command, spark) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8


def write_wide_files(folder):
    """Write vessel A's CSV with a quoted, padded header and extra columns, and vessel B's with the standard header."""
    rows = collision(A, B, 0)
    header = ",".join(
        f'"\t{name}" ' for name in [*HEADER.split(","), "Size, m", "Phase"]
    )
    wide_lines = [f'{as_line(row)},"1,5",full' for row in rows if row["mmsi"] == A]
    (folder / "wide.csv").write_text(
        "\n".join([header, *wide_lines, wide_lines[10].replace("full", "new")])
    )
    (folder / "usual.csv").write_text(
        "\n".join([HEADER, *(as_line(row) for row in rows if row["mmsi"] == B)])
    )


def test_lenient_headers_accepts_quoted_headers_and_keep_all_retains_columns(
    spark, tmp_path, capsys
):
    write_wide_files(tmp_path)
    command = [
        "search",
        str(tmp_path / "*.csv"),
        "--output",
        str(tmp_path / "output"),
        "--keep-all",
    ]
    assert (
        main(command, spark) == 0 and "No collision found." in capsys.readouterr().out
    )
    assert main([*command, "--lenient-headers"], spark) == 0
    first, *_, last = csv.DictReader(
        (tmp_path / "output" / "trajectories.csv").read_text().splitlines()
    )
    retained_cols = ["navigational_status", "heading", "size__m", "file_phase", "phase"]
    assert [first[name] for name in retained_cols] == [
        "Under way using engine",
        "90",
        "1,5",
        "full",
        "approach",
    ]
    assert [last[name] for name in retained_cols] == [
        "Under way using engine",
        "0",
        "",
        "",
        "departure",
    ]


def test_case_file_contains_report_map_and_tracks_with_lineage(spark, tmp_path, capsys):
    write_wide_files(tmp_path)
    assert (
        main(
            ["cases", str(tmp_path / "*.csv"), "--output", str(tmp_path / "cases")],
            spark,
        )
        == 0
    )
    assert "1 case files written." in capsys.readouterr().out
    report_text, tracks_csv, map_svg = (
        next(
            (tmp_path / "cases").glob(f"*/mmsi1={A}/mmsi2={B}/*.{extension}")
        ).read_text()
        for extension in ("txt", "csv", "svg")
    )
    assert (
        report_text.splitlines()[2:5]
        == ["", f"Vessel A  : VESSEL {A}", f"MMSI A    : {A}"]
        and report_text.count("\n") == 13
    )
    assert [
        len(line)
        for line, _ in extract_track_polylines(ElementTree.fromstring(map_svg))
    ] == [21, 21]
    points = list(csv.DictReader(tracks_csv.splitlines()))
    lineage = [
        (row["source file"], row["source lines"], row["size,_m"], row["phase"])
        for row in points
    ]
    assert len(points) == 42 and points[10]["timestamp"] == "10/03/2024 00:00:00"
    assert (lineage[10], lineage[-1]) == (
        ("wide.csv", "2", "1,5", "full"),
        ("usual.csv", "1", "", ""),
    )


def test_every_sample_event_is_rendered_with_continuous_tracks(spark, sample):
    rendered_point_counts = {
        (row.mmsi1, row.mmsi2, mmsi): len(line)
        for row in catalog()["event_map_drawings"](spark, sample.data_dir).collect()
        for mmsi, (line, _) in zip(
            (row.mmsi1, row.mmsi2),
            extract_track_polylines(ElementTree.fromstring(row.svg)),
            strict=True,
        )
    }
    points = sample.table("event_map_tracks").to_pylist()
    assert rendered_point_counts == Counter(
        (point["mmsi1"], point["mmsi2"], point["mmsi"]) for point in points
    )


def test_detects_event_from_two_close_ping_pairs(spark, tmp_path):
    # A faster vessel approaches from astern on a converging course, and both stop reporting when 137.6 m apart.
    rows = [
        report(A, 51, 0.0, 0.13, cog=180.0, sog=6.5),
        report(B, 51, 0.1, 0.295, cog=195.0, sog=9.5),
        report(A, 90, cog=180.0, sog=6.5),
        report(B, 90, 0.1376 * 0.6, 0.1376 * 0.8, cog=195.0, sog=9.5),
    ]
    write_daily_files(tmp_path, rows)
    assert (
        main(
            ["search", str(tmp_path / "*.csv"), "--output", str(tmp_path / "output")],
            spark,
        )
        == 0
    )
    lines = (tmp_path / "output" / "results.txt").read_text().splitlines()
    assert lines[-3:] == [
        "Distance  : 137.6 m",
        "CPA hits  : 2 ping-pairs",
        "Time span : 39 s",
    ]
