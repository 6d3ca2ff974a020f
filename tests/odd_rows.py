"""Edge-case rows to add to the sample tables. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import math
import random
from datetime import timedelta

from tests.rows import (
    DAY,
    HEADER,
    HOME,
    as_line,
    at,
    collision,
    place,
    report,
    make_straight_track,
)

# A corner shared by four grid cells, the equator at the prime meridian, the antimeridian, and a point near the pole.
_JUNCTIONS = [(55.2, 14.24), (0.0, 0.0), (-21.5, 180.0), (89.9, 10.0)]
_FIRST_MMSI = 210000000

_BAD_VALUES = {
    "mmsi": [None, -5, 2**62, 888888888],
    "reported_at": [None],
    "latitude": [None, math.nan, math.inf, 91.0, -0.0],
    "longitude": [None, math.nan, -math.inf, 374.24, 180.0, -180.0],
    "sog": [None, math.nan, math.inf, -1.0, 0.0, 0.5, 1.0, 40.0],
    "cog": [None, math.nan, 0.0, 359.9, 359.95, 360.0, 511.0],
    "vessel_name": [None, "", "tug", "TUG_1", "ÅTUG", "Tugela", "CAESAR", '<A & "B">'],
    "received_at": [None],
}


def _generate_junction_traffic(rng: random.Random) -> list[dict]:
    """Generate tracks that converge on each junction around midnight, with some vessels returning later."""
    rows = []
    for junction_index, origin in enumerate(_JUNCTIONS):
        for vessel_index in range(8):
            for encounter_s in (0, *rng.sample([1500, DAY, 3 * DAY], vessel_index % 2)):
                offsets = range(-700, 700, rng.randint(7, 45))
                times = [
                    encounter_s + offset + rng.choice([0, 0, 0.25, 0.999])
                    for offset in offsets
                ]
                rows += make_straight_track(
                    _FIRST_MMSI + 10 * junction_index + vessel_index,
                    times,
                    round(rng.uniform(0, 359), 1),
                    passes_at=encounter_s + rng.uniform(-40, 40),
                    through=(rng.gauss(0, 0.05), rng.gauss(0, 0.05)),
                    knots=round(rng.uniform(2, 14), 1),
                    origin=origin,
                )
    return rows


def _generate_reports(rng: random.Random) -> list[dict]:
    rows = _generate_junction_traffic(rng)
    for row in rng.sample(rows, 300):
        delay_s = rng.choice([-0.001, 0, 599, 600, 600.001, 12 * DAY, 25 * DAY])
        row["received_at"] = row["reported_at"] + timedelta(seconds=delay_s)
    rows += [dict(row) for row in rng.sample(rows, 300)]
    rows += [
        {**row, "latitude": row["latitude"] - rng.choice([1e-5, 0.3])}
        for row in rng.sample(rows, 60)
    ]
    for column, values in _BAD_VALUES.items():
        for value in values * 4:
            rng.choice(rows)[column] = value
    rows += [dict(rows[0])] * 500
    rows += collision(_FIRST_MMSI + 90, _FIRST_MMSI + 91, -at(0).timestamp() - 0.5)
    for arrival_s, east_km in ((-900, 0.1), (4000, 0.9), (9000, 0.2)):
        rows += [
            report(_FIRST_MMSI, arrival_s + s, east_km, 5.0, sog=0.0)
            for s in (-2400, -600, 0)
        ]
    return rows


def _generate_report_lines() -> list[dict]:
    line = as_line(report(_FIRST_MMSI, 0))
    files = {
        "odd name [1]+50% é*.csv": [
            HEADER,
            line,
            " ",
            "",
            HEADER,
            HEADER,
            ",,,,,,,,,,",
            line + ",",
            line + '""',
        ],
        "_hidden.csv.gz": [
            HEADER,
            *map(as_line, collision(_FIRST_MMSI, _FIRST_MMSI + 1, 0)),
        ],
        "blank-first-line.csv": ["", HEADER, line],
        "no-header.csv": [line, HEADER, line],
        "quoted.csv": [
            ",".join(f'\t"{column} " ' for column in [*HEADER.split(","), "Ship.type"]),
            *map(as_line, collision(_FIRST_MMSI + 2, _FIRST_MMSI + 3, 0) * 2),
        ],
        "thrice.csv": ["MMSI,mmsi, ##  Mmsi ,,", line],
    }
    return [
        {"file_name": file_name, "line_no": 3 * index + 1, "line_text": text}
        for file_name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _generate_static_reports(rng: random.Random) -> list[dict]:
    return [
        {
            "mmsi": rng.choice([None, *range(_FIRST_MMSI, _FIRST_MMSI + 6)]),
            "sent_at": rng.choice(
                [
                    None,
                    *(
                        at(s)
                        for s in (-9 * DAY, -3600, -3599.5, -60, 0, 0.5, 3600, DAY)
                    ),
                ]
            ),
            "vessel_name": rng.choice(
                [None, "", "@@ ", " åsa@", "ÅSA", "Asa", "ASA@@"]
            ),
            "ship_type": rng.choice([None, "Cargo", "Tug", "cargo"]),
            "length_m": rng.choice([None, 0, 80, 200]),
            "width_m": rng.choice([None, -1, 20]),
            "draught_m": rng.choice([None, math.nan, 4.5]),
            "destination": rng.choice([None, "", "b", "B"]),
            "received_at": rng.choice([None, at(0), at(15 * DAY)]),
        }
        for _ in range(150)
    ]


def _generate_incident_reports(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(60):
        junction_index = rng.choice([0, 0, 1, 2, 3])
        mmsis = [
            None,
            *range(
                _FIRST_MMSI + 10 * junction_index, _FIRST_MMSI + 10 * junction_index + 8
            ),
        ]
        rows.append(
            {
                "incident_id": i - 5,
                "own_mmsi": rng.choice(mmsis),
                "other_mmsi": rng.choice(mmsis),
                "occurred_at": rng.choice(
                    [None, at(0), at(0), at(-0.5), at(600), at(3600)]
                ),
                **rng.choice(
                    [place(0.3, -0.2, _JUNCTIONS[junction_index])] * 4
                    + [{"latitude": math.nan}]
                ),
                "outcome": rng.choice([None, "collision", "Collision", "safe"]),
                "filed_at": at(DAY),
            }
        )
    return rows


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate rows for every input table: nulls, NaNs, ties, duplicates, limits and grid/time boundary encounters."""
    rng = random.Random(7)
    return {
        "position_reports": _generate_reports(rng),
        "report_lines": _generate_report_lines(),
        "vessel_notices": _generate_static_reports(rng),
        "antenna_offsets": [
            {
                "mmsi": _FIRST_MMSI + i,
                "to_bow_m": to_bow,
                "to_stern_m": 2**31 - 1,
                "to_port_m": 0,
            }
            for i, to_bow in enumerate([None, -1, 2**31 - 1])
        ],
        "incident_reports": _generate_incident_reports(rng),
        "search_areas": [
            {
                "area_id": -1,
                "area_name": "Pole",
                "latitude": 90.0,
                "longitude": 0.0,
                "radius_km": 12.0,
            }
        ],
        "ports": [
            {
                "port_id": -i,
                "port_name": "Twin",
                **place(i - 1.0, 5.0, HOME),
                "radius_km": 1.0,
            }
            for i in (1, 2)
        ],
    }
