"""Vectorized word tokenization, n-gram hashing and winnowing for batches of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boxtally.llm.arrays import (
    GOLDEN_GAMMA,
    build_binary_array,
    get_bytes_and_offsets,
    draw,
    expand_runs,
    mix64,
    counts_to_offsets,
)

SPACE = 0x20
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != SPACE) & (data - np.uint8(0x09) > 4)


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, preserving byte offsets."""
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, stored as offsets into one byte buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` holds words ``first[t]`` to ``first[t + 1]`` (exclusive).
    In ``data``, text ``t`` begins at ``text_starts[t]`` and is followed by a space.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = draw(
            chunks[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
        )
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            num_extra_chunks = (lengths[long_words] - 1) // 8
            word_idx, chunk_idx = expand_runs(num_extra_chunks)
            offsets = self.starts[long_words][word_idx] + 8 * (chunk_idx + 1)
            chunk_hashes = draw(
                chunks[offsets]
                & LOW_BYTE_MASKS[
                    np.minimum(self.ends[long_words][word_idx] - offsets, 8)
                ],
                chunk_idx,
            )
            hashes[long_words] += mix64(
                np.add.reduceat(chunk_hashes, counts_to_offsets(num_extra_chunks)[:-1])
            )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as a binary array."""
        words_and_gaps = build_binary_array(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``mask``, separated by single spaces."""
        offsets = counts_to_offsets(mask)[self.first]
        selected_words = pa.LargeListArray.from_arrays(
            offsets, self.spellings().filter(mask)
        )
        return pc.binary_join(selected_words, pa.scalar(b" ", pa.large_binary())).cast(
            pa.string()
        )

    def sequence_starts(self, ngram_size: int) -> np.ndarray:
        """Return the starting word index of every n-gram that lies within a single text."""
        text_idx, word_offsets = expand_runs(
            np.maximum(self.counts - ngram_size + 1, 0)
        )
        return self.first[text_idx] + word_offsets


def split_words(
    texts: pa.Array,
    is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space,
    fold_case: bool = False,
) -> TokenizedTexts:
    """Tokenize texts into maximal runs of bytes that satisfy ``is_word_byte``. A null text has no words."""
    data, offsets = get_bytes_and_offsets(texts)
    data = np.insert(data, offsets[1:], SPACE)
    if fold_case:
        data = ascii_lower(data)
    text_starts = offsets + np.arange(len(offsets))
    boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
    )


def sequence_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding past the end of the array."""
    padded = np.concatenate([hashes, np.zeros(ngram_size, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``window_size`` hashes.

    The selection depends only on the window's contents, so identical windows select the same hash at the
    same offset (Schleimer, Wilkerson and Aiken, 2003).
    """
    if not len(window_starts):
        return window_starts
    return (
        window_starts
        + np.lib.stride_tricks.sliding_window_view(hashes, window_size).argmin(axis=1)[
            window_starts
        ]
    )
