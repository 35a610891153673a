"""Build token streams and suffix arrays over pages, and count the pages containing each fixed-length substring."""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa

from boxtally.llm.arrays import (
    expand_runs,
    counts_to_offsets,
    get_run_lengths,
    find_run_starts,
)
from boxtally.llm.markup import Block
from boxtally.llm.words import sequence_hashes, split_words


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens using prefix doubling, breaking ties by position.

    Returns the sorted suffixes and an interval id for each, shared by suffixes with the same ``depth``-token prefix.
    """
    size = len(tokens)
    ranks = np.unique(tokens, return_inverse=True)[1]
    sorted_depth = 1
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        keys = ranks * (size + 1)
        keys[:-step] += ranks[step:] + 1
        ranks = np.unique(keys, return_inverse=True)[1]
        sorted_depth = sorted_depth + step
    intervals, suffixes = np.divmod(
        np.sort(ranks * size + np.arange(size)), max(size, 1)
    )
    return suffixes, intervals


@dataclass(frozen=True)
class Substrings:
    """Sorted ``suffixes``, the id of each suffix's leading substring (``numbers``), and substring hashes (``keys``)."""

    suffixes: np.ndarray
    numbers: np.ndarray
    keys: np.ndarray
    page_of: np.ndarray
    length: int

    def page_counts(self, page_mask: np.ndarray | None = None) -> np.ndarray:
        """Count the distinct pages containing each substring, optionally restricted to the pages in ``page_mask``."""
        page_ids = self.page_of[self.suffixes]
        run_starts = find_run_starts(self.numbers, page_ids)
        if page_mask is not None:
            run_starts = run_starts[page_mask[page_ids[run_starts]]]
        return np.bincount(self.numbers[run_starts], minlength=len(self.keys))

    def spreads(self, page_counts: np.ndarray) -> np.ndarray:
        """For each token, return the highest page count of any substring covering it."""
        start_counts = np.zeros(len(self.page_of), np.int64)
        start_counts[self.suffixes] = page_counts[self.numbers]
        max_counts = start_counts.copy()
        for step in range(1, self.length):
            np.maximum(max_counts[step:], start_counts[:-step], out=max_counts[step:])
        return max_counts


def _is_within_page(page_ids: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions that start ``length`` consecutive tokens from the same page."""
    return np.append(page_ids, np.full(length, -1))[length - 1 : -1] == page_ids


def find_substrings(
    tokens: np.ndarray, page_ids: np.ndarray, length: int
) -> Substrings:
    """Find all substrings of ``length`` tokens that do not cross a page boundary."""
    suffixes, intervals = build_suffix_array(tokens, length)
    within_page = _is_within_page(page_ids, length)[suffixes]
    suffixes = suffixes[within_page]
    intervals = intervals[within_page]
    run_starts = find_run_starts(intervals)
    substring_ids, _ = expand_runs(get_run_lengths(run_starts, len(suffixes)))
    keys = sequence_hashes(tokens.astype(np.uint64), length)[suffixes[run_starts]]
    return Substrings(suffixes, substring_ids, keys.view(np.int64), page_ids, length)


@dataclass(frozen=True)
class TokenStream:
    """Concatenated page tokens with their page and block indices. Separators and padding have block index -1."""

    tokens: np.ndarray
    page_of: np.ndarray
    block_of: np.ndarray
    length: int

    def substrings(self) -> Substrings:
        """Return every page's substrings of ``length`` tokens."""
        return find_substrings(self.tokens, self.page_of, self.length)

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash key and position of each substring occurrence, avoiding the sort in ``substrings``."""
        positions = np.flatnonzero(_is_within_page(self.page_of, self.length))
        return (
            sequence_hashes(self.tokens, self.length)[positions].view(np.int64),
            positions,
        )

    def block_spreads(
        self, token_page_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the upper median and the minimum page count of the words in each block."""
        block_ids = self.block_of[self.block_of >= 0]
        page_counts = token_page_counts[self.block_of >= 0]
        base = page_counts.max(initial=0) + 1
        sorted_counts = np.sort(block_ids * base + page_counts) % base
        block_starts = find_run_starts(block_ids)
        return (
            sorted_counts[
                block_starts + get_run_lengths(block_starts, len(block_ids)) // 2
            ],
            sorted_counts[block_starts],
        )


def build_token_stream(pages: list[list[Block]], length: int) -> TokenStream:
    """Tokenize pages for substrings of ``length`` tokens, prefixing each block with a token for its element path."""
    blocks = list(chain.from_iterable(pages))
    if not blocks:
        return TokenStream(
            np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), length
        )
    words = split_words(pa.array([block.text for block in blocks]))
    path_tokens = np.array([block.path + 1 for block in blocks], np.uint64)
    tokens = np.insert(words.hashes(), words.first[:-1], path_tokens)
    block_ids = np.insert(words.owners(), words.first[:-1], -1)

    # Pad both ends of each page so a short first or last block can still be part of a full-length substring.
    pad_length = length // 2
    page_offsets = counts_to_offsets(words.counts + 1)[
        counts_to_offsets([len(page) for page in pages])
    ]
    pad_positions = np.repeat(
        np.column_stack([page_offsets[:-1], page_offsets[1:]]), pad_length
    )
    page_ids = np.repeat(np.arange(len(pages)), np.diff(page_offsets) + 2 * pad_length)
    return TokenStream(
        np.insert(tokens, pad_positions, 0),
        page_ids,
        np.insert(block_ids, pad_positions, -1),
        length,
    )
