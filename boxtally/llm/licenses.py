"""License notice detection: winnowed fingerprints generate candidates, and a banded alignment verifies them.

The template fingerprints form an inverted index that is serialized with each task, so a scan is a single pass
without a shuffle. Hits for one template on nearby diagonals form a candidate. A Smith-Waterman alignment in
a band around those diagonals then determines which template words the document contains, and where.

A few inserted words can break every fingerprint of a short template, so short templates are indexed by unigrams.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxtally.llm.arrays import expand_runs, get_run_lengths, find_run_starts
from boxtally.llm.license_templates import TEMPLATES, Template
from boxtally.llm.steps import Batch, select_doc_texts, map_batches
from boxtally.llm.words import TokenizedTexts, sequence_hashes, split_words, winnow

# Fingerprints are word bigrams, one per window of two, so any three consecutive shared words produce a hit.
NGRAM_SIZE = 2
WINNOW_WIDTH = 2
MIN_TEMPLATE_WORDS = NGRAM_SIZE + WINNOW_WIDTH - 1
MATCH, MISMATCH, GAP = 2, -1, -1
MATCHES_TYPE = """array<struct<license: string, template: int, coverage: double, start: int, stop: int,
    spans: array<struct<start: int, stop: int>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
    band: int = 8,
) -> DataFrame:
    """Return one row per document with its ``doc_id`` and license ``matches``, ordered by position.

    A match has the ``license``, the ``template`` index, the ``coverage`` (the fraction of the template's
    words found in order), its range ``[start, stop)`` in code points, and the contiguous matching ``spans``
    within it. ASCII case, punctuation and line breaks are ignored. Up to ``band`` consecutive words may be
    inserted or deleted if the matches on either side outweigh the gap penalty; a long template must still match
    three consecutive words. Overlapping matches are resolved by highest alignment score, then by highest
    coverage, then by lowest template index.

    Null or empty text has no matches, and texts of any length are scanned in full. Rows with a null ID are dropped,
    duplicate rows each yield an output row, and other columns are ignored. Empty input yields an empty result.
    """
    scanner = _LicenseScanner(templates, min_coverage, band)
    return map_batches(
        select_doc_texts(docs), scanner.scan, f"doc_id bigint, matches {MATCHES_TYPE}"
    )


def _is_term_byte(data: np.ndarray) -> np.ndarray:
    """Flag lowercase letters, digits and non-ASCII bytes, excluding symbols with UTF-8 lead byte C2 or E2."""
    is_term = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_term[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return is_term


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return split_words(texts, _is_term_byte, fold_case=True)


def _compute_fingerprints(
    words: TokenizedTexts, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ngram_hashes = sequence_hashes(hashes, NGRAM_SIZE)
    positions = winnow(
        ngram_hashes, words.sequence_starts(MIN_TEMPLATE_WORDS), WINNOW_WIDTH
    )
    positions = positions[find_run_starts(positions)]
    return ngram_hashes[positions], positions


class Alignment(NamedTuple):
    """A local alignment: its score and the (template position, text position) pairs of matching words."""

    score: int
    pairs: list[tuple[int, int]]


def align(
    template: Sequence, text: Sequence, min_diag: int, max_diag: int
) -> Alignment:
    """Return the best local alignment with text position minus template position in ``[min_diag, max_diag]``."""
    width = max_diag - min_diag + 1
    scores = [[0] * (width + 2)]
    best = (0, 0, 0)
    for template_pos, word in enumerate(template):
        prev_row, row = scores[-1], [0] * (width + 2)
        shift = template_pos + min_diag - 1
        for col_idx in range(max(1, -shift), min(width, len(text) - shift - 1) + 1):
            diag_score = prev_row[col_idx] + (
                MATCH if text[shift + col_idx] == word else MISMATCH
            )
            row[col_idx] = max(
                0, diag_score, prev_row[col_idx + 1] + GAP, row[col_idx - 1] + GAP
            )
        scores.append(row)
        if (score := max(row)) > best[0]:
            best = (score, template_pos + 1, row.index(score))

    score, row_idx, col_idx = best
    pairs = []
    while cell_score := scores[row_idx][col_idx]:
        text_pos = row_idx + min_diag + col_idx - 2
        is_match = text[text_pos] == template[row_idx - 1]
        if cell_score == scores[row_idx - 1][col_idx] + (
            MATCH if is_match else MISMATCH
        ):
            row_idx -= 1
            if is_match:
                pairs.append((row_idx, text_pos))
        elif cell_score == scores[row_idx - 1][col_idx + 1] + GAP:
            row_idx, col_idx = row_idx - 1, col_idx + 1
        else:
            col_idx -= 1
    return Alignment(score, pairs[::-1])


class _LicenseScanner:
    """Builds an inverted index of license templates and matches documents against it."""

    def __init__(self, templates: Sequence[Template], min_coverage: float, band: int):
        words = _tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        if not templates or words.counts.min() < MIN_TEMPLATE_WORDS:
            raise ValueError(
                f"a scan needs templates, each of {MIN_TEMPLATE_WORDS} words or more"
            )
        required = _tokenize(pa.array([template.required for template in templates]))
        hashes = words.hashes()
        self.min_coverage, self.band = min_coverage, band
        self.licenses = [template.license for template in templates]
        self.wordings = [part.tolist() for part in np.split(hashes, words.first[1:-1])]
        self.required = [
            set(part.tolist())
            for part in np.split(required.hashes(), required.first[1:-1])
        ]

        max_missing = np.floor(words.counts * (1 - min_coverage) + 1e-9)
        self.least_words = words.counts - max_missing
        self.vocabulary, vocab_idx = np.unique(hashes, return_inverse=True)
        self.uses = np.zeros((len(self.vocabulary), len(templates)), np.int64)
        np.add.at(self.uses, (vocab_idx, words.owners()), 1)

        # A template is short if the allowed missing words plus ``band`` insertions can break every winnowing window.
        is_short = self.least_words <= (MIN_TEMPLATE_WORDS - 1) * (
            max_missing + band + 1
        )
        # Insertions never remove unigram hits, but can break any number of fingerprints.
        self.least_hits = np.where(is_short, self.least_words, 1)
        fingerprints, positions = _compute_fingerprints(words, hashes)
        use_unigram = is_short[words.owners()]
        fingerprints = np.append(
            fingerprints[~use_unigram[positions]], hashes[use_unigram]
        )
        positions = np.append(
            positions[~use_unigram[positions]], np.flatnonzero(use_unigram)
        )
        order = np.argsort(fingerprints, kind="stable")
        self.posted_templates = words.owners()[positions[order]]
        self.posted_places = positions[order] - words.first[self.posted_templates]
        self.posting_starts = find_run_starts(fingerprints[order])
        self.posting_counts = get_run_lengths(self.posting_starts, len(order))
        self.prints = fingerprints[order][self.posting_starts]

    def scan(self, batch: Batch) -> dict:
        words = _tokenize(batch["text"])
        hashes = words.hashes()
        doc_hits = [[] for _ in range(len(batch))]
        for doc, template, min_diag, max_diag in self._candidates(words, hashes):
            doc_hashes = hashes[words.first[doc] : words.first[doc + 1]]
            doc_hits[doc] += [
                (template, hit)
                for hit in self._alignments(template, doc_hashes, min_diag, max_diag)
            ]
        matches = [
            self._describe(words, doc, self._best(hits)) if hits else []
            for doc, hits in enumerate(doc_hits)
        ]
        return {"doc_id": batch["doc_id"], "matches": matches}

    def _has_words(self, words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
        """Check whether each document contains enough of each template's words, in any order."""
        vocab_idx = np.searchsorted(self.vocabulary, hashes) % len(self.vocabulary)
        in_vocab = self.vocabulary[vocab_idx] == hashes
        present = np.zeros((len(words.counts), len(self.vocabulary)), bool)
        present[words.owners()[in_vocab], vocab_idx[in_vocab]] = True
        return present @ self.uses >= self.least_words

    def _candidates(self, words: TokenizedTexts, hashes: np.ndarray) -> list[list[int]]:
        """Return the document, template and diagonal range of each cluster that has enough hits."""
        has_words = self._has_words(words, hashes)
        search_mask = np.repeat(has_words.any(axis=1), words.counts)
        fingerprints, positions = _compute_fingerprints(words, hashes)
        fingerprints = np.append(
            fingerprints[search_mask[positions]], hashes[search_mask]
        )
        positions = np.append(
            positions[search_mask[positions]], np.flatnonzero(search_mask)
        )
        entry_idx = np.searchsorted(self.prints, fingerprints) % len(self.prints)
        in_index = self.prints[entry_idx] == fingerprints
        hit_idx, offsets = expand_runs(self.posting_counts[entry_idx[in_index]])
        postings = self.posting_starts[entry_idx[in_index]][hit_idx] + offsets
        positions = positions[in_index][hit_idx]
        docs = np.searchsorted(words.first, positions, "right") - 1
        diagonals = positions - words.first[docs] - self.posted_places[postings]
        templates = self.posted_templates[postings]
        hits = np.stack([diagonals, templates, docs])[:, has_words[docs, templates]]
        diagonals, templates, docs = hits[:, np.lexsort(hits)]
        starts = find_run_starts(
            docs, templates, np.cumsum(np.diff(diagonals, prepend=0) > self.band)
        )
        sizes = get_run_lengths(starts, len(docs))
        clusters = np.stack(
            [
                docs[starts],
                templates[starts],
                diagonals[starts],
                diagonals[starts + sizes - 1],
            ]
        )
        return clusters[:, sizes >= self.least_hits[templates[starts]]].T.tolist()

    def _alignments(
        self, template: int, text: np.ndarray, min_diag: int, max_diag: int
    ) -> Iterator[Alignment]:
        """Yield a cluster's qualifying alignments. Clusters spanning many copies are aligned a few copies at a time."""
        template_words = self.wordings[template]
        stride = len(template_words) + self.band
        for low in range(min_diag - self.band, max_diag + 1, stride):
            high = min(max_diag, low + 2 * stride) + self.band
            offset = max(low, 0)
            window = text[offset : max(0, high + len(template_words))].tolist()
            while self._suffices(
                template, [word for word in template_words if word in window]
            ):
                score, pairs = align(
                    template_words, window, low - offset, high - offset
                )
                if not pairs:
                    break
                if self._suffices(
                    template,
                    [template_words[template_pos] for template_pos, _ in pairs],
                ):
                    yield Alignment(
                        score,
                        [
                            (template_pos, text_pos + offset)
                            for template_pos, text_pos in pairs
                        ],
                    )
                for _, text_pos in pairs:
                    window[text_pos] = None
            if high >= max_diag + self.band:
                return

    def _suffices(self, template: int, found: list[int]) -> bool:
        return len(found) / len(
            self.wordings[template]
        ) >= self.min_coverage and self.required[template] <= set(found)

    def _best(self, hits: list[tuple[int, Alignment]]) -> list[tuple[int, Alignment]]:
        covered, selected = set(), []
        for template, alignment in sorted(
            hits, key=lambda hit: (-hit[1].score, len(self.wordings[hit[0]]), hit)
        ):
            positions = range(alignment.pairs[0][1], alignment.pairs[-1][1] + 1)
            if covered.isdisjoint(positions):
                covered.update(positions)
                selected.append((template, alignment))
        return sorted(selected, key=lambda hit: hit[1].pairs[0][1])

    def _describe(
        self, words: TokenizedTexts, doc: int, hits: list[tuple[int, Alignment]]
    ) -> list[dict]:
        """Build match records, converting word positions to code point ranges."""
        byte_offsets, span_counts = [], []
        for _, alignment in hits:
            template_shifts, text_shifts = (
                np.array(alignment.pairs) - np.arange(len(alignment.pairs))[:, None]
            ).T
            starts = find_run_starts(template_shifts, text_shifts)
            first_words = words.first[doc] + text_shifts[starts] + starts
            last_words = first_words + get_run_lengths(starts, len(text_shifts)) - 1
            byte_offsets += (
                np.column_stack([words.starts[first_words], words.ends[last_words]])
                .ravel()
                .tolist()
            )
            span_counts.append(len(starts))
        segments = pairwise([words.text_starts[doc], *byte_offsets])
        char_offsets = accumulate(
            np.count_nonzero(words.data[begin:end] & 0xC0 != 0x80)
            for begin, end in segments
        )

        matches = []
        for (template, alignment), count in zip(hits, span_counts, strict=True):
            spans = [
                {"start": next(char_offsets), "stop": next(char_offsets)}
                for _ in range(count)
            ]
            coverage = len(alignment.pairs) / len(self.wordings[template])
            location = {
                "start": spans[0]["start"],
                "stop": spans[-1]["stop"],
                "spans": spans,
            }
            matches.append(
                {
                    "license": self.licenses[template],
                    "template": template,
                    "coverage": coverage,
                    **location,
                }
            )
        return matches
