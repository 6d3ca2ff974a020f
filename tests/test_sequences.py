"""Time-sliced window operations and temporal joins must match their unsliced equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crosswake.operators.joins import (
    join_as_of,
    broadcast_if_small,
    join_reports_in_window,
)
from crosswake.operators.sequences import (
    split_runs,
    with_next,
    with_previous,
    within_gap,
)
from tests.expected import assert_same_rows
from tests.rows import (
    DAY,
    A,
    B,
    at,
    report,
    collect_sorted_rows,
    to_offset_seconds,
    table,
)


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(5)
    rows = [
        (A, at(s), rng.choice(["x"] * 12 + ["y", None]))
        for s in rng.sample(range(-3000, 3000), 300)
    ]
    rows += [(B, at(s * 50), "x") for s in range(60)] + [(0, at(7), "x")]
    return spark.createDataFrame(
        rows, "mmsi bigint, reported_at timestamp, state string"
    )


@pytest.mark.parametrize("slice_s", [1, 200, DAY])
def test_previous_and_next_match_lag_and_lead_for_any_slice_size(series, slice_s):
    neighbours_df = with_next(
        with_previous(series, ["mmsi"], ["state"], slice_s=slice_s),
        ["mmsi"],
        slice_s=slice_s,
    )
    unsliced_window = Window.partitionBy("mmsi").orderBy("reported_at")
    expected = series.withColumns(
        {
            "before": F.lag("state").over(unsliced_window),
            "after": F.lead("reported_at").over(unsliced_window),
        }
    )
    actual = neighbours_df.select(
        *series.columns, "previous.state", "next.reported_at"
    ).toDF(*expected.columns)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("slice_s", [1, 200, DAY])
def test_split_runs_is_independent_of_slice_size(series, slice_s):
    def continues_run(previous, row):
        return (previous["state"] == row["state"]) & within_gap(50)(previous, row)

    expected, previous_row, run_start = [], None, None
    for row in collect_sorted_rows(series, "mmsi", "reported_at"):
        previous_row = (
            previous_row
            if previous_row and previous_row["mmsi"] == row["mmsi"]
            else None
        )
        same_state = (
            previous_row and row["state"] and previous_row["state"] == row["state"]
        )
        if not (
            same_state
            and (row["reported_at"] - previous_row["reported_at"]).total_seconds() <= 50
        ):
            run_start = row["reported_at"]
        expected.append((run_start, previous_row and previous_row["reported_at"]))
        previous_row = row

    runs = collect_sorted_rows(
        split_runs(series, ["mmsi"], continues_run, ["state"], slice_s=slice_s),
        "mmsi",
        "reported_at",
    )
    assert [
        (row["run_start"], row["previous"] and row["previous"]["reported_at"])
        for row in runs
    ] == expected


def test_join_reports_in_window_includes_both_bounds(spark):
    anchors = spark.createDataFrame([(A, at(599.5))], "mmsi bigint, moment timestamp")
    reports = table(
        spark, [report(A, s) for s in (-1.5, -1, 599, 1199.9, 1200)] + [report(B, 599)]
    )
    joined_rows = collect_sorted_rows(
        join_reports_in_window(anchors, reports, "moment", 600), "offset_s"
    )
    assert [row["offset_s"] for row in joined_rows] == [-600, 0, 600]


def test_as_of_join_takes_latest_non_null_value_per_column(spark):
    notice_values = [(-30 * DAY, 10, 3), (0, 20, None), (0, 25, None), (5, None, 4)]
    notices = [
        {"mmsi": A, "sent_at": at(s), "length_m": length, "width_m": width}
        for s, length, width in notice_values
    ]
    notices = table(spark, [*notices, {"mmsi": B, "length_m": 1}], "vessel_notices")
    anchor_rows = [(A, at(s)) for s in (-31 * DAY, -1, 0, 0, 9 * DAY)] + [(B, at(0))]
    anchors = spark.createDataFrame(anchor_rows, "mmsi bigint, moment timestamp")
    joined_df = join_as_of(
        anchors,
        notices,
        "moment",
        "sent_at",
        length=F.col("length_m"),
        width=F.col("width_m"),
    )
    assert [
        (to_offset_seconds(row["moment"]), row["length"], row["width"])
        for row in collect_sorted_rows(joined_df, "mmsi", "moment")
    ] == [
        (-31 * DAY, None, None),
        (-1, 10, 3),
        (0, 25, 3),
        (0, 25, 3),
        (9 * DAY, 25, 4),
        (0, None, None),
    ]


def test_only_small_tables_are_marked_for_broadcast(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert broadcast_if_small(df, max_rows=10) is not df
