"""Exact nearest-neighbour search over an integer codebook in the Walsh-Hadamard domain.

The transform uses only addition and subtraction, and scales every squared distance by the padded length. In sequency
order the highest-variance coefficients come first, so a candidate's partial distance soon exceeds the best known
distance and the candidate is pruned. All arithmetic is on integers.
"""

from __future__ import annotations

import numpy as np

from aerolag.llm.arrays import changes

# Leading coefficients compared for every entry. Pruning any earlier would remove too few to justify the overhead.
_FULL_SCAN_COEFFICIENTS = 2
# The quartiles of this many coefficients define the grid cells used to pick each point's initial guess.
_INITIAL_GUESS_COEFFICIENTS = 4
_PAIRS_IN_CACHE = 2**16


def padded_length(length: int) -> int:
    """Return the smallest power of two that is at least ``length``."""
    return 1 << max(length - 1, 0).bit_length()


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Transform zero-padded integer rows. Coefficient k corresponds to the Walsh function with k sign changes."""
    size = padded_length(rows.shape[1])
    # Each step merges the transforms of two adjacent segments. A Walsh function with an odd number of sign changes ends
    # on -1, so repeating it adds a sign change and repeating it negated adds none; for an even number it is the reverse.
    coeffs = np.zeros((size, 1, len(rows)), rows.dtype)
    coeffs[: rows.shape[1], 0] = rows.T
    while len(coeffs) > 1:
        first, second = coeffs[0::2], coeffs[1::2]
        second[:, 1::2] *= -1
        coeffs = np.stack([first + second, first - second], axis=2).reshape(
            len(first), 2 * first.shape[1], len(rows)
        )
    return coeffs[0].T


def nearest_entries(
    points: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest entry index and squared Euclidean distance. Ties go to the lowest index."""
    size = padded_length(points.shape[1])
    # Use int32 when no distance can overflow it: the result is the same and takes half the memory.
    dtype = np.int32 if distance_bound(points, entries) * size < 2**31 else np.int64
    point_coeffs, entry_coeffs = (
        walsh_hadamard(rows.astype(dtype)).T for rows in (points, entries)
    )
    guesses = _initial_guesses(point_coeffs, entry_coeffs)
    batch_size = max(_PAIRS_IN_CACHE // len(entries), 1)
    batches = [
        slice(start, start + batch_size) for start in range(0, len(points), batch_size)
    ]
    indexes, distances = zip(
        *(
            _search_with_pruning(point_coeffs[:, batch], entry_coeffs, guesses[batch])
            for batch in batches
        )
    )
    return np.concatenate(indexes), np.concatenate(distances, dtype=np.int64) // size


def distance_bound(points: np.ndarray, entries: np.ndarray) -> int:
    """Return an upper bound on the squared distance between any point and entry. Components are on the last axis."""
    max_abs = max(
        abs(int(reducer(values)))
        for values in (points, entries)
        for reducer in (np.min, np.max)
    )
    return (2 * max_abs) ** 2 * entries.shape[-1]


def _initial_guesses(point_coeffs: np.ndarray, entry_coeffs: np.ndarray) -> np.ndarray:
    """Return the entry nearest to the centre of each point's grid cell. A closer guess allows earlier pruning."""
    cell_ids = 0
    cell_distances = np.zeros_like(entry_coeffs[:1])
    for point_coeff, entry_coeff in zip(
        point_coeffs[:_INITIAL_GUESS_COEFFICIENTS], entry_coeffs
    ):
        octiles = np.sort(entry_coeff)[np.arange(1, 8) * len(entry_coeff) // 8]
        cell_ids = 4 * cell_ids + sum(
            point_coeff > quartile for quartile in octiles[1::2]
        )
        cell_distances = (
            cell_distances[:, None] + np.square(octiles[0::2, None] - entry_coeff)
        ).reshape(-1, len(entry_coeff))
    return cell_distances.argmin(axis=1)[cell_ids]


def _search_with_pruning(
    point_coeffs: np.ndarray, entry_coeffs: np.ndarray, guesses: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest entry indexes and their scaled distances. Coefficients are indexed by (sequency, vector)."""

    def scaled_distances(entry_indexes: np.ndarray) -> np.ndarray:
        return np.square(point_coeffs - entry_coeffs.take(entry_indexes, axis=1)).sum(
            axis=0, dtype=point_coeffs.dtype
        )

    bounds = scaled_distances(guesses)
    partial_sums = np.zeros((len(guesses), entry_coeffs.shape[1]), point_coeffs.dtype)
    diffs = np.empty_like(partial_sums)
    for point_coeff, entry_coeff in zip(
        point_coeffs[:_FULL_SCAN_COEFFICIENTS], entry_coeffs
    ):
        partial_sums += np.square(
            np.subtract(point_coeff[:, None], entry_coeff, out=diffs), out=diffs
        )
    # Keep candidates that equal the bound, since they may win the tie-break.
    within_bound = np.flatnonzero(partial_sums <= bounds[:, None])
    rows = within_bound // partial_sums.shape[1]
    candidates = within_bound - rows * partial_sums.shape[1]
    partial_sums = partial_sums.take(within_bound)
    for num_coeffs in range(_FULL_SCAN_COEFFICIENTS + 1, len(point_coeffs) + 1):
        partial_sums += np.square(
            point_coeffs[num_coeffs - 1].take(rows)
            - entry_coeffs[num_coeffs - 1].take(candidates)
        )
        if num_coeffs.bit_count() == 1 and num_coeffs < len(point_coeffs):
            bounds = np.minimum(
                bounds,
                scaled_distances(candidates[_argmin_per_row(rows, partial_sums)]),
            )
        within_bound = np.flatnonzero(partial_sums <= bounds.take(rows))
        rows = rows.take(within_bound)
        candidates = candidates.take(within_bound)
        partial_sums = partial_sums.take(within_bound)
    best_positions = _argmin_per_row(rows, partial_sums)
    return candidates[best_positions], partial_sums[best_positions]


def _argmin_per_row(rows: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Return the first position of each row's minimum distance. ``rows`` must be ascending, with no row missing."""
    min_positions = np.flatnonzero(
        distances == np.minimum.reduceat(distances, np.flatnonzero(changes(rows)))[rows]
    )
    return min_positions[changes(rows[min_positions])]
