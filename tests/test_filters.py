"""Test row-level filter rules and their configuration."""

import math
import random

import pytest

from crosswake import ReportRules, SearchArea, SearchConfig
from crosswake.operators import filters
from tests.rows import A, haversine, report, collect_sorted_rows, table

# Each case pairs overrides to a valid report with the single rule they violate, or None if it stays valid.
CASES = [
    ({}, None),
    ({"reported_at": None}, "complete"),
    *(
        ({"type_of_mobile": mobile_type}, "mobile")
        for mobile_type in ("Class B", " Class A", None)
    ),
    *(({"cog": cog}, None) for cog in (0.0, 360.0)),
    *(({"cog": cog}, "course") for cog in (-1.0, 511.0, math.nan, None)),
    ({"navigational_status": "Under way sailing"}, None),
    ({"navigational_status": "Moored"}, "status"),
    *(({"vessel_name": name}, None) for name in ("", "PILOT 1")),
    *(({"vessel_name": name}, "name") for name in ("Rescue 1", "SARAH", None)),
    *(({"mmsi": mmsi}, None) for mmsi in (100000000, 888888888)),
    *(
        ({"mmsi": mmsi}, "mmsi")
        for mmsi in (99999999, 111111111, 123456789, 999999999, 1000000000)
    ),
    *(({"sog": sog}, None) for sog in (1.0, 40.0)),
    *(({"sog": sog}, "speed") for sog in (0.9, 40.1, math.nan, None)),
    ({"latitude": 55.9, "longitude": 15.5}, "area"),
    ({"longitude": 374.245}, "area"),
    ({"latitude": math.nan}, "area"),
]


@pytest.fixture(scope="module")
def cases(spark):
    return table(
        spark,
        [
            {**report(A, 0, heading=i), **overrides}
            for i, (overrides, _) in enumerate(CASES)
        ],
    )


def test_keeps_only_valid_reports(cases):
    retained_indices = [
        row["heading"]
        for row in collect_sorted_rows(filters.filter_moving_in_area(cases), "heading")
    ]
    assert retained_indices == [i for i, (_, rule) in enumerate(CASES) if rule is None]


def test_counts_rejections_per_rule(cases):
    violated_rules = [rule for _, rule in CASES]
    for row in filters.count_rejections(cases).collect():
        assert row.n_failed == row.n_first == violated_rules.count(row.rule_name)


def test_pilots_and_tugs_are_not_paired(spark):
    pairable_names = ["TUGELA", "TUG_1", "tug2", ""]
    excluded_names = [
        "TUG A",
        "A-tug",
        "ÅTUG",
        "Svitzer B",
        "DANPILOT",
        "Loods 3",
        None,
    ]
    reports_df = table(
        spark,
        [report(A, 0, vessel_name=name) for name in pairable_names + excluded_names],
    )
    assert [
        row.vessel_name for row in reports_df.filter(filters.is_pairable()).collect()
    ] == pairable_names


@pytest.mark.parametrize(
    "area",
    [
        SearchArea(),
        SearchArea(-21.5, 179.9, 93),
        SearchArea(0, -179.5, 93),
        SearchArea(88.5, 6, 150),
        SearchArea(-89.7, 0, 93),
    ],
)
def test_bounding_box_keeps_all_points_within_radius(spark, area):
    rng = random.Random(2)
    lon_spread = min(2 / math.cos(math.radians(area.latitude)), 180)
    points = [
        (
            area.latitude + rng.uniform(-1.5, 1.5),
            math.remainder(area.longitude + rng.uniform(-lon_spread, lon_spread), 360),
        )
        for _ in range(4000)
    ]
    expected = [
        p
        for p in points
        if abs(p[0]) <= 90
        and haversine(area.latitude, area.longitude, *p) <= area.radius_km
    ]
    points_df = spark.createDataFrame(points, "latitude double, longitude double")
    assert expected and points_df.filter(filters.in_area(area)).collect() == expected


def test_exclusion_lists_may_be_empty(spark):
    config = SearchConfig(rules=ReportRules(placeholder_mmsis=(), rescue_name_parts=()))
    assert (
        filters.filter_moving_in_area(
            table(spark, [report(111111111, 0, vessel_name="SARAH")]), config
        ).count()
        == 1
    )


def test_builds_config_from_nested_mapping():
    config = SearchConfig.from_mapping(
        {"bucket_s": 60, "area": {"radius_km": 5}, "rules": {"statuses": ["Moored"]}}
    )
    assert config == SearchConfig(
        SearchArea(radius_km=5), ReportRules(statuses=("Moored",)), bucket_s=60
    )


@pytest.mark.parametrize(
    "settings",
    [{"bucket_s": 7}, {"cell_deg": 0}, {"area": {"latitude": 91}}, {"radius": 1}],
)
def test_rejects_invalid_config(settings):
    with pytest.raises((TypeError, ValueError)):
        SearchConfig.from_mapping(settings)
