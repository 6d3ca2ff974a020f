"""Vessel encounter analytics on Spark: from raw position reports to ranked collision events."""

from crosswake.config import Gates, ReportRules, SearchArea, SearchConfig
from crosswake.search import CollisionSearch

__all__ = ["CollisionSearch", "Gates", "ReportRules", "SearchArea", "SearchConfig"]
