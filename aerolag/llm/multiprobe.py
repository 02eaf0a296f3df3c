"""Multi-probe LSH with 2-stable projections for maximum inner product search.

Each hash table quantizes several Gaussian projections into slots (Datar et al., 2004). A query also probes adjacent
buckets, across the slot boundaries closest to it (Lv et al., "Multi-Probe LSH", 2007). The hashes are sensitive to
Euclidean distance, so rows are augmented with one coordinate that equalizes their norms; the nearest row then has the
largest inner product (Bachrach et al., 2014).
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np


class MultiProbeHasher(NamedTuple):
    """The hash functions of all tables, the probe sequence and an upper bound on the norm of indexed rows."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    probes: np.ndarray
    max_norm: float
    slot_width: float = 1.0

    @classmethod
    def draw(
        cls,
        dimensions: int,
        max_norm: float,
        tables: int,
        hashes: int,
        probes: int,
        seed: int,
    ) -> MultiProbeHasher:
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((tables, dimensions + 1, hashes))
        multipliers = rng.integers(-(2**63), 2**63, (tables, hashes)) | 1
        return cls(
            directions,
            rng.random((tables, hashes)),
            multipliers,
            build_probe_sequence(hashes, probes),
            max_norm,
        )

    def row_keys(self, rows: np.ndarray) -> np.ndarray:
        """Return the bucket key of each row, indexed by table and row."""
        scaled = rows / self.max_norm
        augmented = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )
        return np.array(
            [self._locate(augmented, table)[0] for table in range(len(self.shifts))]
        )

    def probe_keys(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket keys that each query probes in one table, most promising first."""
        augmented = np.column_stack(
            [
                queries / np.linalg.norm(queries, axis=1, keepdims=True),
                np.zeros(len(queries)),
            ]
        )
        keys, slot_offsets = self._locate(augmented, table)
        boundary_order = np.argsort(np.hstack([slot_offsets, 1 - slot_offsets]), axis=1)
        key_deltas = np.append(-self.multipliers[table], self.multipliers[table])[
            boundary_order
        ]
        return keys[:, None] + key_deltas @ self.probes.T

    def _locate(
        self, augmented: np.ndarray, table: int
    ) -> tuple[np.ndarray, np.ndarray]:
        slots, slot_offsets = np.divmod(
            augmented @ self.directions[table] / self.slot_width + self.shifts[table], 1
        )
        return slots.astype(np.int64) @ self.multipliers[table], slot_offsets


def build_probe_sequence(hashes: int, num_probes: int) -> np.ndarray:
    """Return one 0/1 row per probe marking the slot boundaries it crosses, with columns ordered nearest to farthest.

    A probe is less likely to succeed the larger the squared distances to its boundaries. Their expected values depend
    only on each boundary's rank, so one sequence serves all queries. The first probe is the query's own bucket.
    """
    ranks = np.arange(1, hashes + 1)
    expected_sq_distances = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    costs = np.append(
        expected_sq_distances, (1 - ranks / (hashes + 1) + expected_sq_distances)[::-1]
    )
    sequence, heap = [()], [(costs[0], (0,))]
    while heap and len(sequence) < num_probes:
        _, boundaries = heapq.heappop(heap)
        if not any(2 * hashes - 1 - boundary in boundaries for boundary in boundaries):
            sequence.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < 2 * hashes:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(heap, (costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in boundaries for boundary in range(2 * hashes)]
            for boundaries in sequence
        ],
        np.int64,
    )


def tune_slot_width(
    hasher: MultiProbeHasher, queries: np.ndarray, neighbours: np.ndarray, recall: float
) -> MultiProbeHasher:
    """Binary search for the slot width that reaches the target ``recall`` on (query, true neighbour) pairs."""
    unique_queries, inverse_indices = np.unique(queries, axis=0, return_inverse=True)
    low, high = 2.0**-10, 2.0**10
    while high > low * 1.02:
        trial = hasher._replace(slot_width=(low * high) ** 0.5)
        hits = np.zeros(len(neighbours), bool)
        for table, keys in enumerate(trial.row_keys(neighbours)):
            hits |= (
                trial.probe_keys(unique_queries, table)[inverse_indices]
                == keys[:, None]
            ).any(axis=1)
        low, high = (
            (low, trial.slot_width)
            if hits.mean() >= recall
            else (trial.slot_width, high)
        )
    return hasher._replace(slot_width=high)


def mean_candidates_per_query(
    hasher: MultiProbeHasher, queries: np.ndarray, rows: np.ndarray
) -> float:
    """Return the mean number of rows in the buckets that a query probes, counting duplicates."""
    keys = np.sort(hasher.row_keys(rows), axis=None)
    probe_keys = np.hstack(
        [hasher.probe_keys(queries, table) for table in range(len(hasher.shifts))]
    )
    return (
        np.searchsorted(keys, probe_keys, "right") - np.searchsorted(keys, probe_keys)
    ).sum() / len(queries)
