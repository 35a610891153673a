"""Byte-pair encoding (BPE) merges using a segment tree, for a single piece or a batch of short pieces."""

from itertools import pairwise

import numpy as np

from boxtally.llm.arrays import counts_to_offsets

# Sentinel rank for pairs that are not in the vocabulary.
NO_RANK = 1 << 24


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a piece as token ids by merging the leftmost lowest-ranked adjacent pair until none can be merged.

    The segment tree has one leaf per byte position, for the pair whose left token starts there. Each leaf stores
    ``rank * num_leaves + position``, so the root identifies the leftmost minimum. A merge updates three leaves,
    so encoding a piece of ``n`` bytes takes ``O(n log n)`` time.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    num_leaves = 1 << (size - 1).bit_length()
    no_pair = NO_RANK * num_leaves
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    tree = [no_pair] * (2 * num_leaves)
    for position in range(size - 1):
        tree[num_leaves + position] = (
            get_rank(piece[position : position + 2], NO_RANK) * num_leaves + position
        )
    for node in range((num_leaves + size - 2) // 2, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    def update_leaf(position: int, value: int) -> None:
        node = num_leaves + position
        while tree[node] != value:
            tree[node] = value
            if node == 1:
                return
            if tree[node ^ 1] < value:
                value = tree[node ^ 1]
            node >>= 1

    while tree[1] < no_pair:
        position = tree[1] % num_leaves
        prev_start = prev_pos[position]
        right_start = next_pos[position]
        end = next_pos[position] = next_pos[right_start]
        prev_pos[end] = position
        update_leaf(right_start, no_pair)
        if position:
            update_leaf(
                prev_start,
                get_rank(piece[prev_start:end], NO_RANK) * num_leaves + prev_start,
            )
        rank = (
            get_rank(piece[position : next_pos[end]], NO_RANK)
            if end < size
            else NO_RANK
        )
        update_leaf(position, rank * num_leaves + position)

    ids, position = [], 0
    while position < size:
        ids.append(ranks[piece[position : next_pos[position]]])
        position = next_pos[position]
    return ids


class PairForest:
    """Vectorized ``merge_pairs``: each array row holds one segment tree, and each step does one merge per piece."""

    def __init__(self, ranks: dict[bytes, int]):
        pair_ranks = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs, self._ranks = np.array(
            [*sorted(pair_ranks.items()), (1 << 62, NO_RANK)]
        ).T.copy()
        self._byte_ids = np.array(
            [ranks.get(bytes([value]), NO_RANK) for value in range(256)]
        )

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], NO_RANK
        )

    def merge(self, pieces: list[bytes], levels: int) -> list[bytes]:
        """Return packed int32 token ids per piece. Pieces must be out of vocabulary and at most ``2 ** levels`` bytes."""
        num_leaves = 1 << levels
        positions = np.arange(num_leaves + 1)
        sizes = np.array(list(map(len, pieces)))
        ids = np.full((len(pieces), num_leaves + 1), NO_RANK)
        ids[positions < sizes[:, None]] = self._byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        next_pos = np.tile(positions + 1, (len(pieces), 1))
        prev_pos = np.maximum(next_pos - 2, 0)

        # One array per level, from the leaves up to the roots.
        tree = [self._rank_of(ids[:, :-1], ids[:, 1:]) * num_leaves + positions[:-1]]
        for _ in range(levels):
            tree.append(np.minimum(tree[-1][:, 0::2], tree[-1][:, 1::2]))

        rows = np.arange(len(pieces))
        roots = tree[-1][:, 0]
        while len(rows := rows[roots[rows] < NO_RANK * num_leaves]):
            rank, position = np.divmod(roots[rows], num_leaves)
            right_start = next_pos[rows, position]
            next_pos[rows, position] = end = next_pos[rows, right_start]
            prev_pos[rows, end] = position
            ids[rows, position], ids[rows, right_start] = rank, NO_RANK
            for leaf in (right_start, position, prev_pos[rows, position]):
                value = (
                    self._rank_of(ids[rows, leaf], ids[rows, next_pos[rows, leaf]])
                    * num_leaves
                    + leaf
                )
                node = rows * num_leaves + leaf
                for level in map(np.ravel, tree[:-1]):
                    level[node] = value
                    value = np.minimum(value, level[node ^ 1])
                    node = node >> 1
                roots[rows] = value

        is_token = ids != NO_RANK
        packed = ids[is_token].astype(np.int32).tobytes()
        return [
            packed[start:stop]
            for start, stop in pairwise(
                (4 * counts_to_offsets(is_token.sum(axis=1))).tolist()
            )
        ]
