"""Kernels for iterative algorithms that Spark built-in functions cannot express.

Spark partitions and sorts the rows; each kernel processes the Arrow batches of one partition.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

from crosswake.functions.geo import EARTH_RADIUS_KM

Batches = Iterable[pd.DataFrame]

# Vectorization only pays off across many passages, and a single Arrow batch may contain just a few.
_BATCHES_PER_CHUNK = 25

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _haversine_km(lat1, lon1, lat2, lon2, lib=math):
    """Return the great-circle distance for scalar coordinates, or for arrays if ``lib`` is NumPy."""
    lon_term = (
        lib.cos(lib.radians(lat1))
        * lib.cos(lib.radians(lat2))
        * lib.sin(lib.radians(lon2 - lon1) / 2) ** 2
    )
    haversine = lib.sin(lib.radians(lat2 - lat1) / 2) ** 2 + lon_term
    return lib.atan2(lib.sqrt(haversine), lib.sqrt(abs(1 - haversine))) * (
        2 * EARTH_RADIUS_KM
    )


def _is_within_speed_limit(start, end, max_km_per_s: float, lib=math):
    """Check for a plausible speed between two (second, latitude, longitude) points, given as scalars or arrays."""
    elapsed_s = end[0] - start[0]
    distance_km = _haversine_km(start[1], start[2], end[1], end[2], lib)
    return (elapsed_s > 0) & (
        distance_km / (elapsed_s + (elapsed_s == 0)) <= max_km_per_s
    )


def keep_reachable(batches: Batches, max_km_per_s: float) -> Iterator[pd.DataFrame]:
    """Keep rows within the speed limit of the last kept row, per vessel and ``chunk``, starting at the chunk's anchor.

    Adds ``place``, the row's sequence number among the vessel's reports, and ``n_skipped`` since the last kept row.
    Consecutive rows are checked in one vectorized pass; a row-by-row scan only runs from a failure to the next valid row.
    """
    carry_key = carry_anchor = carry_offset = None
    for batch in filter(len, batches):
        keys = batch[["mmsi", "chunk"]].to_numpy()
        counts = batch["copies"].to_numpy()
        anchors = np.array(
            batch[
                ["anchor_second", "anchor_latitude", "anchor_longitude", "anchor_place"]
            ],
            float,
        )
        is_start = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        chunk_offsets = keys[:, 1].copy()
        if tuple(keys[0]) == carry_key:
            anchors[0], chunk_offsets[0] = carry_anchor, carry_offset
        start_rows = np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
        n_before = np.cumsum(counts) - counts
        seq_nums = chunk_offsets[start_rows] + n_before - n_before[start_rows]

        points = np.column_stack(
            [batch[["second", "latitude", "longitude"]].to_numpy(float), seq_nums]
        )
        previous = np.where(is_start[:, None], anchors, np.roll(points, 1, axis=0))
        keep_mask = np.isnan(previous[:, 0]) | _is_within_speed_limit(
            previous.T, points.T, max_km_per_s, np
        )
        row = -1
        for failed_row in np.flatnonzero(~keep_mask).tolist():
            if failed_row > row:
                row = failed_row
                anchor = previous[failed_row].tolist()
                while (
                    not keep_mask[row]
                    and row + 1 < len(points)
                    and not is_start[row + 1]
                ):
                    row += 1
                    keep_mask[row] = _is_within_speed_limit(
                        anchor, points[row].tolist(), max_km_per_s
                    )
                previous[row] = anchor

        carry_key = tuple(keys[-1])
        carry_offset = seq_nums[-1] + counts[-1]
        carry_anchor = points[-1] if keep_mask[-1] else previous[-1]
        yield batch.assign(
            place=seq_nums,
            n_skipped=np.nan_to_num(seq_nums - previous[:, 3] - 1).astype(int),
        )[keep_mask]


def _concat_batches(batches: Batches, n_batches: int) -> Iterator[pd.DataFrame]:
    batches = filter(len, batches)
    while group := list(islice(batches, n_batches)):
        yield pd.concat(group)


def kalman_filter(
    batches: Batches, variance: float, process_noise: float
) -> Iterator[pd.DataFrame]:
    """Replace the measured ``x`` and ``y`` with constant-velocity Kalman estimates and add the estimated ``speed``.

    ``elapsed_s`` is 0 at the start of a passage. Both axes have the same covariance, so a single complex-valued
    filter handles both. Each step is vectorized across all passages in a group of batches.
    """
    last_state, last_cov = np.zeros(2), np.zeros(3)
    for batch in _concat_batches(batches, _BATCHES_PER_CHUNK):
        # Column 0 carries over the previous batch's final state, so a passage can span batches.
        elapsed_s = np.append(0.0, batch["elapsed_s"])
        measurements = np.append(0, batch["x"] + 1j * batch["y"])
        states = np.stack([measurements, np.zeros_like(measurements)])
        state_covs = np.repeat([[variance], [0.0], [variance]], len(elapsed_s), axis=1)
        states[:, 0], state_covs[:, 0] = last_state, last_cov

        rows = np.flatnonzero(elapsed_s == 0)
        has_next = np.append(elapsed_s[1:] != 0, False)
        while len(rows := rows[has_next[rows]] + 1):
            (position, velocity), (position_var, covariance, velocity_var) = (
                states[:, rows - 1],
                state_covs[:, rows - 1],
            )
            dt = elapsed_s[rows]
            position += velocity * dt
            position_var += (
                dt * (2 * covariance + dt * velocity_var) + process_noise * dt**3 / 3
            )
            covariance += dt * velocity_var + process_noise * dt**2 / 2
            velocity_var += process_noise * dt

            residual_var = position_var + variance
            scaled_residual = (measurements[rows] - position) / residual_var
            cov_scale = variance / residual_var
            states[:, rows] = (
                position + position_var * scaled_residual,
                velocity + covariance * scaled_residual,
            )
            state_covs[:, rows] = (
                position_var * cov_scale,
                covariance * cov_scale,
                velocity_var - covariance**2 / residual_var,
            )

        last_state = states[:, -1]
        last_cov = state_covs[:, -1]
        yield batch.assign(
            x=states[0, 1:].real, y=states[0, 1:].imag, speed=abs(states[1, 1:])
        )


def _rebatch_by_passage(batches: Batches) -> Iterator[pd.DataFrame]:
    """Rebatch rows so that no passage is split across batches. ``opens`` marks the first row of a passage."""
    pending: list[pd.DataFrame] = []
    for batch in batches:
        start_rows = np.flatnonzero(batch["opens"])
        if len(start_rows) and (pending or start_rows[-1] > 0):
            yield pd.concat([*pending, batch.iloc[: start_rows[-1]]])
            pending, batch = [], batch.iloc[start_rows[-1] :]
        pending.append(batch)
    if pending:
        yield pd.concat(pending)


def douglas_peucker(batches: Batches, tolerance_km: float) -> Iterator[pd.DataFrame]:
    """Simplify tracks, keeping the rows needed to interpolate the rest linearly in time within the tolerance.

    Each iteration splits the segments between kept rows in one vectorized pass over all passages in a batch.
    """
    for passages in _rebatch_by_passage(batches):
        seconds, lat, lon, is_start = (
            passages[name].to_numpy()
            for name in ("second", "latitude", "longitude", "opens")
        )
        keep_mask = is_start | np.append(is_start[1:], True)
        candidate_rows = np.flatnonzero(~keep_mask)
        while len(candidate_rows):
            kept_rows = np.flatnonzero(keep_mask)
            segment_ids = np.searchsorted(kept_rows, candidate_rows)
            start, end = kept_rows[segment_ids - 1], kept_rows[segment_ids]
            fraction = (seconds[candidate_rows] - seconds[start]) / (
                seconds[end] - seconds[start]
            )
            interpolated = (
                axis[start] + (axis[end] - axis[start]) * fraction
                for axis in (lat, lon)
            )
            error_km = _haversine_km(
                lat[candidate_rows], lon[candidate_rows], *interpolated, np
            )

            max_error_km = np.zeros(len(kept_rows))
            np.maximum.at(max_error_km, segment_ids, error_km)
            needs_split = max_error_km[segment_ids] > tolerance_km
            peak_indices = np.flatnonzero(
                needs_split & (error_km == max_error_km[segment_ids])
            )
            _, first_indices = np.unique(segment_ids[peak_indices], return_index=True)
            keep_mask[candidate_rows[peak_indices[first_indices]]] = True
            candidate_rows = candidate_rows[needs_split & ~keep_mask[candidate_rows]]
        yield passages[keep_mask]


def mark_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Flag each value that differs from the previous one in the partition. The first value is always flagged."""
    last_value = None
    for batch in batches:
        values = batch.to_numpy()
        yield pa.array(np.append(values[:1] != last_value, values[1:] != values[:-1]))
        last_value = values[-1] if len(values) else last_value


def local_connected_components(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an edge array and, for each, the smallest node ID in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    parents = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return nodes, nodes[parents]


def least_connected(batches: Batches) -> Iterator[pd.DataFrame]:
    """Label each ``node`` with its connected ``component``, using only the edges in this partition."""
    if edges := [batch.to_numpy() for batch in batches]:
        nodes, components = local_connected_components(np.concatenate(edges))
        yield pd.DataFrame({"node": nodes, "component": components})
