"""MaxScore top-k retrieval with term-pair upper bounds, run by a single task on a single segment.

MaxScore (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995) skips documents that contain only
non-essential terms, which together cannot reach the current k-th best score. It bounds those terms by the sum of their
maximum impacts, as if one document had every maximum. The maximum joint impact of two terms is usually much lower
(Kumar et al., "Top-k aggregation using intersections of ranked inputs", 2009), so pair bounds skip more posting lists
while keeping the results exact.
"""

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class TermPostings(NamedTuple):
    """A term's posting list: ascending document positions (``places``), their impacts, and the maximum (``top``)."""

    places: np.ndarray
    impacts: np.ndarray
    top: int

    def impacts_at(self, positions: np.ndarray) -> np.ndarray:
        """Look up the term's impact on each given document by binary search, returning 0 where the term is absent."""
        indices = self.places.searchsorted(positions)
        return self.impacts.take(indices, mode="clip") * (
            self.places.take(indices, mode="clip") == positions
        )


class PairPostings(NamedTuple):
    """Documents containing both terms, by descending joint impact. ``top`` is the maximum, or 0 if there are none."""

    places: np.ndarray
    top: int


def intersect_postings(rare: TermPostings, common: TermPostings) -> PairPostings:
    common_impacts = common.impacts_at(rare.places)
    matches = common_impacts.nonzero()
    joint_impacts = rare.impacts[matches] + common_impacts[matches]
    return PairPostings(
        rare.places[matches][np.argsort(-joint_impacts)],
        int(joint_impacts.max(initial=0)),
    )


def prefix_bounds(
    max_impacts: Sequence[int], pairs: Sequence[Mapping[int, PairPostings]]
) -> list[int]:
    """Return non-decreasing upper bounds on the score contribution of the first ``n`` terms, starting at ``n = 0``.

    ``pairs[last]`` holds the available pair postings of a term with earlier terms. Each term is bounded on its own or
    as part of one such pair, whichever is tighter. The pair bound also covers documents with only one of the two.
    """
    prefix_sums = [0, *accumulate(max_impacts)]
    bounds = [0]
    for last, max_impact in enumerate(max_impacts):
        bound = bounds[last] + max_impact
        for first, pair in pairs[last].items():
            bound = min(
                bound,
                bounds[first]
                + max(pair.top, max_impacts[first], max_impact)
                + prefix_sums[last]
                - prefix_sums[first + 1],
            )
        bounds.append(bound)
    return bounds


def initial_threshold(
    postings: Sequence[TermPostings],
    pairs: Sequence[Mapping[int, PairPostings]],
    k: int,
) -> int:
    """Return the k-th best score among the top documents of the pair postings, or 1 if there are fewer than ``k``."""
    heads = [pair.places[:k] for term_pairs in pairs for pair in term_pairs.values()]
    if not heads or len(seeds := np.unique(np.concatenate(heads))) < k:
        return 1
    return max(
        int(np.partition(sum(term.impacts_at(seeds) for term in postings), -k)[-k]), 1
    )


def score_above_threshold(
    postings: Sequence[TermPostings],
    bounds: Sequence[int],
    threshold: int,
    num_docs: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and scores of all documents that score at least ``threshold``, which must be positive.

    The non-essential lists (the longest prefix that cannot reach the threshold) are never scanned, only probed for
    candidates from the other lists. A candidate is pruned as soon as it can no longer reach the threshold.
    """
    num_skipped = bisect_left(bounds, threshold) - 1
    partial_scores = np.zeros(num_docs, np.int64)
    for term in postings[num_skipped:]:
        partial_scores[term.places] += term.impacts
    positions = np.flatnonzero(partial_scores >= threshold - bounds[num_skipped])
    scores = partial_scores[positions]
    for term_index in reversed(range(num_skipped)):
        if not len(positions):
            break
        scores += postings[term_index].impacts_at(positions)
        is_competitive = scores >= threshold - bounds[term_index]
        positions = positions[is_competitive]
        scores = scores[is_competitive]
    return positions, scores


class TopKCollector:
    """Tracks the top ``k`` documents for one query, breaking ties in favor of smaller IDs."""

    def __init__(self, k: int):
        self.k = k
        self.doc_ids = self.scores = np.empty(0, np.int64)

    def search(
        self,
        doc_ids: np.ndarray,
        postings: Sequence[TermPostings],
        pairs: Sequence[Mapping[int, PairPostings]],
    ) -> None:
        """Search a segment and update the top ``k``. ``postings`` lists the query's terms, most frequent first."""
        threshold = (
            int(self.scores[-1])
            if len(self.scores) == self.k
            else initial_threshold(postings, pairs, self.k)
        )
        positions, scores = score_above_threshold(
            postings,
            prefix_bounds([term.top for term in postings], pairs),
            threshold,
            len(doc_ids),
        )
        if len(positions):
            doc_ids = np.append(self.doc_ids, doc_ids[positions])
            scores = np.append(self.scores, scores)
            top_indices = np.lexsort((doc_ids, -scores))[: self.k]
            self.doc_ids, self.scores = doc_ids[top_indices], scores[top_indices]
