"""Byte-level BPE encoding and decoding as Spark columns, using a file of token ranks."""

import base64
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import filterfalse
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession, functions as F

from boxtally.llm.arrays import (
    build_binary_array,
    get_bytes_and_offsets,
    counts_to_offsets,
)
from boxtally.llm.pair_trees import NO_RANK, PairForest, merge_pairs
from boxtally.llm.steps import limit_arrow_batch_size, sanitize_text, iter_slices
from boxtally.llm.words import SPACE

# Pre-tokenization pattern. Contractions, words, numbers, symbols and whitespace are encoded as separate pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Limits of the per-task token ID cache: number of pieces and bytes per piece.
MAX_CACHED_PIECES = 250_000
MAX_CACHED_PIECE_BYTES = 64
# Batch sizes: bytes of text per pre-tokenization pass and pieces per vectorized merge.
SPLIT_BYTES = 2 << 20
FOREST_PIECES = 4096


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line. Every single byte must be a token."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if missing := [value for value in range(256) if bytes([value]) not in ranks]:
        raise ValueError(f"{path} has no token for the byte {missing[0]}")
    if max(ranks.values()) >= NO_RANK:
        raise ValueError(f"{path} has ranks of {NO_RANK} or more")
    return ranks


class _PieceIdCache(dict):
    """Cache of packed token IDs by piece. Short pieces are cached in bulk; long ones are merged on demand."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.forest = ranks, PairForest(ranks)

    def __missing__(self, piece: str) -> bytes:
        return array("i", merge_pairs(piece.encode(), self.ranks)).tobytes()

    def learn(self, pieces: set[str]) -> None:
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        pieces_by_depth = defaultdict(list)
        for piece in filterfalse(self.__contains__, pieces):
            if (data := piece.encode()) in self.ranks:
                self[piece] = self.__missing__(piece)
            elif len(data) <= MAX_CACHED_PIECE_BYTES:
                pieces_by_depth[(len(data) - 1).bit_length()].append(piece)
        for depth, uncached in pieces_by_depth.items():
            for start in range(0, len(uncached), FOREST_PIECES):
                batch = uncached[start : start + FOREST_PIECES]
                self.update(
                    zip(
                        batch,
                        self.forest.merge(list(map(str.encode, batch)), depth),
                        strict=True,
                    )
                )


def _make_encoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    cache = _PieceIdCache(ranks)
    splitter = regex.compile(SPLIT_PATTERN)

    def encode(texts: pa.Array) -> pa.Array:
        # No piece spans a visible ASCII character followed by a space, so chunk there and split distinct chunks once.
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == SPACE) & (data[:-1] > SPACE) & (data[:-1] < 0x7F)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pc.dictionary_encode(build_binary_array(data, boundaries))

        chunk_pieces = [
            splitter.findall(chunk.decode())
            for chunk in chunks.dictionary.to_numpy(zero_copy_only=False)
        ]
        cache.learn(set().union(*chunk_pieces))
        packed = pa.array(
            [b"".join(map(cache.__getitem__, pieces)) for pieces in chunk_pieces],
            pa.large_binary(),
        )
        id_bytes, offsets = get_bytes_and_offsets(packed.take(chunks.indices))
        list_offsets = offsets[np.searchsorted(boundaries, text_offsets)] // 4
        return pa.ListArray.from_arrays(
            list_offsets.astype(np.int32), id_bytes.view(np.int32)
        )

    return lambda texts: pa.concat_arrays(
        [encode(texts[part]) for part in iter_slices(texts, SPLIT_BYTES)]
    )


def _make_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_rank) + 1
    tokens = pa.array(
        [tokens_by_rank.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode(rows: pa.Array) -> pa.Array:
        flat_ids = rows.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = counts_to_offsets(
            rows.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=rows.is_null()), b""
        )

    return decode


class BytePairCodec:
    """Encodes and decodes columns without a shuffle. There are no special tokens.

    Rows are processed independently, so duplicate rows, other columns and empty DataFrames pass through unchanged.
    The ranks are broadcast; their size scales with the vocabulary. Encoded columns are marked as
    non-deterministic only to stop the optimizer from re-evaluating the UDF for every reference to them.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        limit_arrow_batch_size(spark)
        self._ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(self, text: Column | str) -> Column:
        """Encode each text to token IDs without truncation. Null or empty text yields an empty array."""

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_make_encoder(self._ranks.value), batches)

        return F.arrow_udf(encode, "array<int>").asNondeterministic()(
            sanitize_text(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. The result is null if the array is null or contains a null or unknown ID."""

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_make_decoder(self._ranks.value), batches)

        return F.arrow_udf(decode, "binary")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of each text's ``ids`` and ``decoded`` bytes, using one Python worker instead of two."""

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decode = _make_decoder(self._ranks.value)
            for ids in map(_make_encoder(self._ranks.value), batches):
                yield pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "decoded"])

        return F.arrow_udf(
            round_trip, "ids array<int>, decoded binary"
        ).asNondeterministic()(sanitize_text(text))
