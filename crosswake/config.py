"""Collision search configuration. Units are kilometres, seconds, knots and degrees."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class SearchArea:
    """Circular search area. Defaults to 50 nautical miles around a point in the southern Baltic."""

    latitude: float = 55.225
    longitude: float = 14.245
    radius_km: float = 92.6

    def __post_init__(self) -> None:
        if not (
            abs(self.latitude) <= 90
            and abs(self.longitude) <= 180
            and self.radius_km > 0
        ):
            raise ValueError(f"not a circle on the earth: {self}")


@dataclass(frozen=True)
class ReportRules:
    """Filter criteria that select position reports from merchant vessels under way."""

    mobile_types: tuple[str, ...] = ("Class A",)
    statuses: tuple[str, ...] = ("Under way using engine", "Under way sailing")
    min_knots: float = 1.0
    max_knots: float = 40.0
    # Factory-default transponder MMSIs.
    placeholder_mmsis: tuple[int, ...] = (111111111, 123456789, 999999999)
    # Lowercase name substrings that identify rescue craft, which approach other vessels intentionally.
    rescue_name_parts: tuple[str, ...] = ("rescue", "sar")
    # Regex for lowercase pilot boat and tug names. Their tracks are kept but excluded from pairing.
    escort_name_pattern: str = r"pilot|svitzer|loods|lootsman|(?<!\w)tug(?!\w)"
    # Below this speed, a vessel's velocity is not meaningful.
    min_pairing_knots: float = 0.5


@dataclass(frozen=True)
class Gates:
    """Thresholds that distinguish a collision from two vessels sailing together."""

    min_points: int = 2
    max_span_s: int = 1800
    min_depth_km: float = 0.001
    min_closing_km_per_s: float = 0.0
    min_course_share: float = 0.2
    min_spread_km: float = 0.001
    min_cpa_share: float = 0.1


@dataclass(frozen=True)
class SearchConfig:
    """All parameters that affect the result of a collision search."""

    area: SearchArea = SearchArea()
    rules: ReportRules = ReportRules()
    gates: Gates = Gates()
    # An implied speed between reports above this limit (40 knots) indicates a position jump.
    max_km_per_s: float = 0.020578
    # Tracks are downsampled to one report per time bucket; reports in the same or adjacent buckets are paired.
    bucket_s: int = 30
    # Side length of a grid cell.
    cell_deg: float = 0.02
    # Maximum distance between paired reports.
    pair_radius_km: float = 0.2
    # Maximum measured or predicted passing distance that counts as a collision.
    collision_km: float = 0.15
    # Prediction horizon for the closest point of approach (CPA).
    cpa_horizon_s: int = 600
    # Skip CPA prediction when a course is unknown, instead of defaulting that course to north.
    cpa_needs_courses: bool = False
    # Maximum angle between courses that are considered parallel.
    parallel_deg: float = 10.0

    def __post_init__(self) -> None:
        if self.bucket_s <= 0 or 86400 % self.bucket_s:
            raise ValueError(f"bucket_s must divide a day, got {self.bucket_s}")
        if min(self.max_km_per_s, self.cell_deg, self.pair_radius_km) <= 0:
            raise ValueError(
                "max_km_per_s, cell_deg and pair_radius_km must be positive"
            )

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> SearchConfig:
        """Build a config from a nested mapping, such as parsed JSON, using defaults for missing keys."""
        section_classes = {"area": SearchArea, "rules": ReportRules, "gates": Gates}
        kwargs = dict(settings)
        for name, section_cls in section_classes.items():
            overrides = kwargs.get(name, {})
            kwargs[name] = section_cls(
                **{
                    k: tuple(v) if isinstance(v, list) else v
                    for k, v in overrides.items()
                }
            )
        return cls(**kwargs)


DEFAULT_CONFIG = SearchConfig()
