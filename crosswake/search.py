"""End-to-end collision search pipeline that exposes each intermediate stage."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from crosswake.config import DEFAULT_CONFIG, SearchConfig
from crosswake.functions.times import utc_day
from crosswake.operators import cleaning, episodes, events, filters, pairing, scoring
from crosswake.operators.proximity import join_circles
from crosswake.sources.scratch import materialize


class CollisionSearch:
    """The stages of a collision search: reports, tracks, ping pairs, scored vessel pairs and events.

    Stages are built on first access. Tracks are checkpointed to shared scratch storage because nearly every
    downstream stage reads them more than once; the other stages are ordinary lazy DataFrames.

    >>> CollisionSearch.of(reports).best_event.show()
    """

    def __init__(
        self,
        moving_reports: DataFrame,
        config: SearchConfig = DEFAULT_CONFIG,
        scope: Sequence[str] = (),
        extra: Sequence[str] = (),
    ) -> None:
        """Create a search over pre-filtered reports.

        Each group of the ``scope`` columns is searched independently. ``extra`` columns pass through to the tracks.
        """
        self.moving = moving_reports
        self.config = config
        self.scope = tuple(scope)
        self.extra = tuple(extra)

    @classmethod
    def of(
        cls,
        reports: DataFrame,
        config: SearchConfig = DEFAULT_CONFIG,
        extra: Sequence[str] = (),
    ) -> CollisionSearch:
        """Create a single search of the configured area over all reports."""
        return cls(filters.filter_moving_in_area(reports, config), config, extra=extra)

    @classmethod
    def per_day(
        cls, reports: DataFrame, config: SearchConfig = DEFAULT_CONFIG
    ) -> CollisionSearch:
        """Create a search grouped by UTC ``report_day``; tracks and pairs never span midnight."""
        moving_reports = filters.filter_moving_in_area(reports, config)
        return cls(
            moving_reports.withColumn("report_day", utc_day("reported_at")),
            config,
            ["report_day"],
        )

    @classmethod
    def per_area(
        cls, reports: DataFrame, areas: DataFrame, config: SearchConfig = DEFAULT_CONFIG
    ) -> CollisionSearch:
        """Create a search grouped by ``area_id``, using the circular ``areas`` instead of the configured area."""
        return cls(
            join_circles(
                filters.filter_moving_worldwide(reports, config), areas, "area_id"
            ),
            config,
            ["area_id"],
        )

    @cached_property
    def tracks(self) -> DataFrame:
        """Cleaned tracks with one plausible report per vessel and time bucket."""
        return materialize(
            cleaning.clean(self.moving, self.config, self.scope, self.extra)
        )

    @cached_property
    def ping_pairs(self) -> DataFrame:
        """Close pairs of track points in the same grid cell."""
        return pairing.ping_pairs(self.tracks, self.config, scope=self.scope)

    @cached_property
    def scored_pairs(self) -> DataFrame:
        """One scored row per vessel pair, aggregated over all its encounters."""
        return scoring.score(
            self.ping_pairs, self.config, [*self.scope, *pairing.PAIR_KEY]
        )

    @cached_property
    def qualified_pairs(self) -> DataFrame:
        """The scored pairs that meet all qualification criteria."""
        return self.scored_pairs.filter(scoring.qualifies(self.config))

    @cached_property
    def events(self) -> DataFrame:
        """The time and position of closest approach for each qualified pair."""
        return events.build_events(self.qualified_pairs, self.scope)

    @cached_property
    def best_event(self) -> DataFrame:
        """The most likely collision, per group if ``scope`` is set; a search without events yields no row."""
        return (
            events.select_best_events(self.events, self.scope)
            if self.scope
            else events.best_event(self.events)
        )

    @cached_property
    def episode_pairs(self) -> DataFrame:
        """Close pairs of track points, including across grid cells, each with its episode's start time."""
        if self.scope:
            raise ValueError(
                "episodes are defined for a single search, not one per day or area"
            )
        return episodes.with_episode(
            pairing.ping_pairs(self.tracks, self.config, across_cells=True)
        )

    @cached_property
    def episodes(self) -> DataFrame:
        """One row per episode (a single encounter between two vessels)."""
        return episodes.summarise_episodes(self.episode_pairs)

    @cached_property
    def episode_events(self) -> DataFrame:
        """Events scored per episode, so that none is missed due to a cell boundary or a repeat encounter."""
        return episodes.episode_events(self.episode_pairs, self.config)
