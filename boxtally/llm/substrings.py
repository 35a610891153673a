"""Substring deduplication: remove passages that occur earlier in the corpus, using seed-and-extend matching.

1. Seed. Winnowing selects an anchor for each window of ``min_words`` words, so identical windows share an anchor.
2. Join. Pair each occurrence of an anchor with its first occurrence only, avoiding an all-pairs join.
3. Extend. Fetch the words around the first occurrence and extend the match word by word in both directions.
4. Reseed. A window not covered by the match differs from the first occurrence, but may equal another such window.
   These few windows are hashed in full as new seeds and joined to their first occurrence in the same way.

Only anchors and the passages near a hit are shuffled by content; full texts are shuffled only by id.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from boxtally.llm.arrays import expand_runs, flatten, build_list_array, find_run_starts
from boxtally.llm.steps import Batch, checkpoint, select_doc_texts, map_batches
from boxtally.llm.words import TokenizedTexts, sequence_hashes, split_words, winnow
from boxtally.operators.joins import lookup_join

# Source documents are fetched in blocks of this many words, once per block however many documents reference it.
BLOCK_WORDS = 64
REPEATS_TYPE = "array<struct<start: int, stop: int, source_id: bigint>>"
RESULT_SCHEMA = f"doc_id bigint, n_words bigint, n_removed bigint, text string, repeats {REPEATS_TYPE}"


def remove_repeats(
    docs_df: DataFrame, min_words: int = 20, anchor_words: int = 7
) -> DataFrame:
    """Remove every word within a sequence of ``min_words`` words that also starts earlier in the corpus.

    "Earlier" means a smaller ``doc_id``, or a smaller position in the same document, in the original
    input. Words are split on ASCII whitespace and compared without normalisation. ``anchor_words`` only
    affects performance: shorter anchors produce fewer seeds but more chance matches.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by single spaces) and
    ``repeats``: maximal word ranges ``[start, stop)``, each with an earlier document that contains its beginning.

    Null or empty texts have no words, and texts are never truncated. Rows with a null id are dropped
    and other columns are ignored. Each id must identify one text: duplicate rows are treated as the same
    document rather than as repeats, and each produces an output row. Empty input returns an empty result.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words")
    finder = _RepeatFinder(min_words, anchor_words)
    texts_df = select_doc_texts(docs_df)

    anchors_df = checkpoint(
        map_batches(texts_df, finder.anchors, "seed bigint, doc_id bigint, start int")
    )
    hits_df = checkpoint(
        _find_repeated_seeds(anchors_df)
        .groupBy(
            "doc_id",
            "source_id",
            F.expr(f"int(source_start div {BLOCK_WORDS}) AS block"),
        )
        .agg(F.collect_list(F.struct("start", "source_start")).alias("hits"))
    )

    source_blocks_df = hits_df.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block").alias("blocks")
    )
    passages_df = map_batches(
        texts_df.join(source_blocks_df, "doc_id"),
        finder.passages,
        "source_id bigint, block int, passage binary",
    )
    sources_df = (
        lookup_join(
            hits_df,
            passages_df.dropDuplicates(["source_id", "block"]),
            ["source_id", "block"],
        )
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("source_id", "block", "passage", "hits")).alias(
                "sources"
            )
        )
    )
    schema_ddl = f"doc_id bigint, matched {REPEATS_TYPE}, unmatched array<struct<start: int, seed: binary>>"
    extended_df = checkpoint(
        map_batches(texts_df.join(sources_df, "doc_id"), finder.extend, schema_ddl)
    )

    reseeded_df = _find_repeated_seeds(
        extended_df.selectExpr("doc_id", "inline(unmatched)")
    )
    repeats_df = (
        extended_df.selectExpr("doc_id", "inline(matched)")
        .unionByName(
            reseeded_df.selectExpr(
                "doc_id", "start", f"start + {min_words} AS stop", "source_id"
            )
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop", "source_id"))).alias(
                "found"
            )
        )
    )
    return map_batches(
        texts_df.join(checkpoint(repeats_df), "doc_id", "left"),
        _remove_repeated_spans,
        RESULT_SCHEMA,
    )


def _find_repeated_seeds(seeds_df: DataFrame) -> DataFrame:
    """Return each repeat of a ``seed``, with the location of its first occurrence as ``source_id`` and ``source_start``."""
    seed_stats_df = seeds_df.groupBy("seed").agg(
        F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("uses")
    )
    first_seen_df = seed_stats_df.filter("uses > 1").selectExpr(
        "seed", "first.doc_id AS source_id", "first.start AS source_start"
    )
    return (
        lookup_join(seeds_df, first_seen_df, ["seed"])
        .filter("doc_id != source_id OR start != source_start")
        .drop("seed")
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side matching logic. Word positions are batch-relative internally and document-relative in rows."""

    min_words: int
    anchor_words: int

    @property
    def slack(self) -> int:
        """The maximum offset, in words, from the start of a window to its anchor."""
        return self.min_words - self.anchor_words

    def _windows(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start of each window, the start of its anchor, and the anchor hash at every word position."""
        hashes = sequence_hashes(words.hashes(), self.anchor_words)
        window_starts = words.sequence_starts(self.min_words)
        return window_starts, winnow(hashes, window_starts, self.slack + 1), hashes

    def anchors(self, batch: Batch) -> dict:
        words = split_words(batch["text"])
        _, anchor_starts, hashes = self._windows(words)
        anchor_starts = anchor_starts[find_run_starts(anchor_starts)]
        doc_idx = np.searchsorted(words.first, anchor_starts, "right") - 1
        return {
            "seed": hashes[anchor_starts].view(np.int64),
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": anchor_starts - words.first[doc_idx],
        }

    def _block_start(self, block: np.ndarray) -> np.ndarray:
        return np.maximum(block.astype(np.int64) * BLOCK_WORDS - self.slack, 0)

    def passages(self, batch: Batch) -> dict:
        """Extract each requested block with enough context to cover every window whose anchor starts in it."""
        words = split_words(batch["text"])
        doc_idx, block = flatten(batch["blocks"])
        block = block.to_numpy()
        last = words.first[doc_idx + 1] - 1
        start = words.first[doc_idx] + self._block_start(block)
        in_bounds = start <= last
        doc_idx = doc_idx[in_bounds]
        block = block[in_bounds]
        start = start[in_bounds]
        last = last[in_bounds]
        last = np.minimum(
            last, words.first[doc_idx] + (block + 1) * BLOCK_WORDS + self.min_words - 2
        )
        return {
            "source_id": batch["doc_id"].take(doc_idx),
            "block": block,
            "passage": _extract_span_bytes(words, start, last),
        }

    def extend(self, batch: Batch) -> dict:
        """Extend each anchor hit and split its windows into matched (fully covered by the match) and unmatched."""
        words = split_words(batch["text"])
        doc_idx, sources = flatten(batch["sources"])
        source_words = split_words(sources.field("passage"))
        passage_idx, hits = flatten(sources.field("hits"))
        doc_idx = doc_idx[passage_idx]
        target_pos = words.first[doc_idx] + hits.field("start").to_numpy()
        passage_offsets = self._block_start(sources.field("block").to_numpy())
        source_pos = (
            source_words.first[passage_idx]
            + hits.field("source_start").to_numpy()
            - passage_offsets[passage_idx]
        )

        word_ids = pc.dictionary_encode(
            pa.concat_arrays([words.spellings(), source_words.spellings()])
        ).indices.to_numpy()
        max_right = np.minimum(
            words.first[doc_idx + 1] - target_pos,
            source_words.first[passage_idx + 1] - source_pos,
        )
        max_left = np.minimum(
            target_pos - words.first[doc_idx],
            source_pos - source_words.first[passage_idx],
        ) * (max_right > 0)
        source_pos += len(words.starts)
        left_len = _count_matching_words(
            word_ids,
            target_pos - 1,
            source_pos - 1,
            -1,
            np.minimum(max_left, self.slack),
        )
        right_len = _count_matching_words(
            word_ids, target_pos, source_pos, 1, np.minimum(max_right, self.min_words)
        )

        hit_by_pos = np.full(len(words.starts), -1)
        valid_hits = np.flatnonzero(max_right > 0)
        hit_by_pos[target_pos[valid_hits]] = valid_hits
        window_starts, anchor_starts, _ = self._windows(words)
        hit_idx = hit_by_pos[anchor_starts]
        window_starts = window_starts[hit_idx >= 0]
        hit_idx = hit_idx[hit_idx >= 0]
        is_covered = (window_starts >= (target_pos - left_len)[hit_idx]) & (
            window_starts + self.min_words <= (target_pos + right_len)[hit_idx]
        )
        source_ids = sources.field("source_id").to_numpy()[
            passage_idx[hit_idx[is_covered]]
        ]
        matched, _, _ = _merge_ranges(
            words,
            window_starts[is_covered],
            window_starts[is_covered] + self.min_words,
            source_ids,
        )
        return {
            "doc_id": batch["doc_id"],
            "matched": matched,
            "unmatched": self._reseed(words, window_starts[~is_covered]),
        }

    def _reseed(self, words: TokenizedTexts, window_starts: np.ndarray) -> pa.ListArray:
        """Build a seed for each window from a 128-bit cryptographic digest of all its words."""
        normalised = split_words(words.joined(np.ones(len(words.starts), bool)))
        spans = _extract_span_bytes(
            normalised, window_starts, window_starts + self.min_words - 1
        )
        seeds = pa.array(
            [hashlib.blake2b(span, digest_size=16).digest() for span in spans],
            pa.binary(),
        )
        doc_idx = np.searchsorted(words.first, window_starts, "right") - 1
        return build_list_array(
            doc_idx,
            len(words.counts),
            {
                "start": (window_starts - words.first[doc_idx]).astype(np.int32),
                "seed": seeds,
            },
        )


def _extract_span_bytes(
    words: TokenizedTexts, first: np.ndarray, last: np.ndarray
) -> list[bytes]:
    data = words.data.tobytes()
    return [
        data[start:end]
        for start, end in zip(
            words.starts[first].tolist(), words.ends[last].tolist(), strict=True
        )
    ]


def _count_matching_words(
    word_ids: np.ndarray,
    target_pos: np.ndarray,
    source_pos: np.ndarray,
    direction: int,
    max_lengths: np.ndarray,
) -> np.ndarray:
    """Count consecutive matching words from each pair of positions in ``direction``, up to ``max_lengths``."""
    match_lengths = np.zeros(len(target_pos), np.int64)
    active = np.arange(len(target_pos))
    for step in range(max_lengths.max(initial=0)):
        active = active[max_lengths[active] > step]
        active = active[
            word_ids[target_pos[active] + direction * step]
            == word_ids[source_pos[active] + direction * step]
        ]
        match_lengths[active] = step + 1
    return match_lengths


def _merge_ranges(
    words: TokenizedTexts, starts: np.ndarray, stops: np.ndarray, source_ids: np.ndarray
) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
    """Merge sorted word ranges that overlap or are adjacent within a document.

    Returns a list of merged ranges per document, and their batch-relative starts and stops.
    """
    doc_idx = np.searchsorted(words.first, starts, "right") - 1
    running_max_stop = np.maximum.accumulate(stops)
    is_new_range = np.ones(len(starts), bool)
    is_new_range[1:] = (starts[1:] > running_max_stop[:-1]) | (
        doc_idx[1:] != doc_idx[:-1]
    )
    doc_idx = doc_idx[is_new_range]
    starts = starts[is_new_range]
    stops = running_max_stop[np.roll(is_new_range, -1)]
    fields = {
        "start": (starts - words.first[doc_idx]).astype(np.int32),
        "stop": (stops - words.first[doc_idx]).astype(np.int32),
        "source_id": source_ids[is_new_range],
    }
    return build_list_array(doc_idx, len(words.counts), fields), starts, stops


def _remove_repeated_spans(batch: Batch) -> dict:
    words = split_words(batch["text"])
    doc_idx, spans = flatten(batch["found"])
    starts, stops, source_ids = (field.to_numpy() for field in spans.flatten())
    in_bounds = stops <= words.counts[doc_idx]
    doc_offsets = words.first[doc_idx[in_bounds]]
    repeats, starts, stops = _merge_ranges(
        words,
        doc_offsets + starts[in_bounds],
        doc_offsets + stops[in_bounds],
        source_ids[in_bounds],
    )
    span_idx, offset_in_span = expand_runs(stops - starts)
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[starts[span_idx] + offset_in_span] = False
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": np.bincount(words.owners()[~keep_mask], minlength=len(batch)),
        "text": words.joined(keep_mask),
        "repeats": repeats,
    }
