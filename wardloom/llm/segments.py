"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative score before and after it.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``before``, or -1 if there is none.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return all maximal scoring segments, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring ones to its left and right, as long as
    their score is positive. Only positive scores are visited. The ``lower`` back-pointers make the backward search
    amortized constant time.
    """
    prefix_sums = np.cumulative_sum(scores, include_initial=True)
    indices = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    for i, before, after in zip(
        indices.tolist(),
        prefix_sums[indices].tolist(),
        prefix_sums[indices + 1].tolist(),
        strict=True,
    ):
        start, lower = i, len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].before >= before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].after >= after:
                break
            merge_target = candidates[lower]
            del candidates[lower:]
            start = merge_target.start
            before = merge_target.before
            lower = merge_target.lower
        candidates.append(_Candidate(start, i + 1, before, after, lower))
    return [
        Segment(candidate.start, candidate.end, candidate.after - candidate.before)
        for candidate in candidates
    ]
