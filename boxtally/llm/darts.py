"""DartMinHash signatures of sparse weighted sets (Christiani, 2020).

Each element has a weight-rank plane containing "darts": points of a Poisson process with a mean of one per unit
cell, generated deterministically by hashing. A dart hits a set if it lies below the element's weight in that set.
Every dart is hashed to one signature bucket, and each bucket keeps the lowest-ranked dart that hits the
set. Two sets agree in a bucket with a probability equal to their weighted Jaccard similarity.
A set of total weight ``n`` needs about ``n + k log k`` darts for ``k`` buckets, rather than ``n * k`` hashes.
"""

import math

import numpy as np

from boxtally.llm.arrays import draw, expand_runs, mix64

NO_DART = np.iinfo(np.uint64).max
# Bits of a dart's hash that give its rank (arrival time) within a cell; the rest select its bucket (coordinate).
TIME_BITS = 44
COORDINATE_BITS = 64 - TIME_BITS
# CDF of the Poisson distribution with mean 1, scaled to 16 bits.
POISSON_STEPS = np.round(
    np.cumsum([65536 / math.e / math.factorial(count) for count in range(9)])
).astype(np.int64)


def compute_dart_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_buckets: int,
) -> np.ndarray:
    """Return the minimum dart rank per set and bucket. A zero-weight set has ``NO_DART`` in every bucket.

    Set ``set_ids[i]`` contains the 64-bit hash ``elements[i]`` exactly once, with weight ``weights[i]``. Weights
    may be fractional. The cell size suits weights of about 1 or more, such as counts.
    """
    poisson_lookup = np.repeat(
        np.arange(len(POISSON_STEPS), dtype=np.uint8), np.diff(POISSON_STEPS, prepend=0)
    )
    elem_idx, level = expand_runs(np.ceil(weights).astype(np.int64))
    strip_set_ids = set_ids[elem_idx]
    strip_hashes = draw(elements[elem_idx], level)
    heights = weights[elem_idx] - level
    has_fractional_weights = bool((heights < 1).any())

    signatures = np.full((num_sets, num_buckets), NO_DART, np.uint64)
    total_weights = np.bincount(set_ids, weights, num_sets)
    is_incomplete = total_weights > 0
    rank_offsets = np.zeros(num_sets, np.int64)
    target_darts = num_buckets * (math.log(num_buckets) + 0.5)
    while is_incomplete.any():
        rank_spans = np.zeros(num_sets, np.int64)
        rank_spans[is_incomplete] = np.ceil(target_darts / total_weights[is_incomplete])
        strip_idx, cell_ranks = expand_runs(rank_spans[strip_set_ids])
        cell_set_ids = strip_set_ids[strip_idx]
        cell_ranks += rank_offsets[cell_set_ids]
        cell_hashes = draw(strip_hashes[strip_idx], cell_ranks)

        cell_idx, dart_idx = expand_runs(
            poisson_lookup[(cell_hashes >> 48).view(np.int64)]
        )
        darts = draw(cell_hashes[cell_idx], dart_idx)
        if has_fractional_weights:
            is_hit = mix64(darts) / 2.0**64 < heights[strip_idx[cell_idx]]
            cell_idx, darts = cell_idx[is_hit], darts[is_hit]
        buckets = (
            (darts & ((1 << COORDINATE_BITS) - 1)) * num_buckets >> COORDINATE_BITS
        ).view(np.int64)
        ranks = (
            cell_ranks.view(np.uint64)[cell_idx] << TIME_BITS | darts >> COORDINATE_BITS
        )
        np.minimum.at(
            signatures.reshape(-1),
            cell_set_ids[cell_idx] * num_buckets + buckets,
            ranks,
        )

        rank_offsets += rank_spans
        is_incomplete &= (signatures == NO_DART).any(axis=1)
        target_darts = 2 * num_buckets
    return signatures
