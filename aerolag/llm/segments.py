"""Find all maximal-scoring segments of a sequence in linear time.

Implements Ruzzo and Tompa, "A Linear Time Algorithm for Finding All Maximal Scoring Subsequences" (1999).
"""

from __future__ import annotations

import numpy as np

Segment = tuple[int, int, float]


def find_segments_above(
    scores: np.ndarray, threshold: float
) -> tuple[float, list[Segment]]:
    """Return the best segment score and the (start, end, score) of every maximal segment scoring above ``threshold``.

    A maximal segment never crosses a running minimum of the prefix sums, and its score cannot exceed the gain since
    that minimum. Only the intervals between minima whose peak gain exceeds ``threshold`` are therefore scanned.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    gains = prefix_sums - np.minimum.accumulate(prefix_sums)
    best_score = float(gains.max())
    if best_score <= max(threshold, 0):
        return best_score, []
    boundaries = np.append(np.flatnonzero(gains == 0), len(prefix_sums))
    candidate_intervals = np.flatnonzero(
        np.maximum.reduceat(gains, boundaries[:-1]) > max(threshold, 0)
    )
    return best_score, [
        (start + interval_start, end + interval_start, score)
        for interval_start, interval_end in zip(
            boundaries[candidate_intervals].tolist(),
            boundaries[candidate_intervals + 1].tolist(),
        )
        for start, end, score in _find_maximal_segments(
            prefix_sums[interval_start:interval_end]
        )
        if score > threshold
    ]


def _find_maximal_segments(prefix_sums: np.ndarray) -> list[Segment]:
    # Each entry is (start, end, start_sum, end_sum, index of the nearest earlier entry with a lower start_sum).
    stack: list[tuple[int, int, float, float, int]] = []
    positive_indices = np.flatnonzero(np.diff(prefix_sums) > 0)
    for start, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, prev_index = start + 1, len(stack) - 1
        while True:
            while prev_index >= 0 and stack[prev_index][2] >= start_sum:
                prev_index = stack[prev_index][4]
            if prev_index < 0 or stack[prev_index][3] >= end_sum:
                break
            merge_index = prev_index
            start, _, start_sum, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, end, start_sum, end_sum, prev_index))
    return [
        (start, end, end_sum - start_sum) for start, end, start_sum, end_sum, _ in stack
    ]
