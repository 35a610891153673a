"""Document quality scoring with ordinal cumulative-link regression on hashed text features (McCullagh, 1980).

A single weight vector, shared across grades, scores each text. Ordered thresholds convert the score to
``P(grade >= g) = sigmoid(score - threshold[g])``, which yields the expected grade and the tail
probability used to filter documents. Scoring takes one pass over the corpus and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boxtally.llm.arrays import (
    draw,
    build_list_array,
    mix64,
    counts_to_offsets,
    get_run_lengths,
    find_run_starts,
)
from boxtally.llm.steps import (
    Batch,
    limit_arrow_batch_size,
    checkpoint,
    select_doc_texts,
    map_batches,
    iter_slices,
)
from boxtally.llm.words import split_words

# Shape classes for a word's first and last byte: lowercase or non-ASCII, uppercase, digit, or else the byte itself.
BYTE_CLASSES = np.arange(256, dtype=np.int64)
BYTE_CLASSES[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = ord("a")
BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
# Prefix lengths, in bytes, used to approximate a word's stem.
STEM_BYTES = (5, 7)
# Counts are normalised to a rate per this many words; shorter texts use raw counts.
RATE_WORDS = 100
# Features are selected by a G-test at the 1% significance level, and their ratios smoothed with a pseudocount.
MIN_G_STATISTIC = 6.63
PRIOR_EXAMPLES = 3


def extract_hashed_features(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as row indices, hash slots below ``2 ** hash_bits`` and values, sorted by row.

    Features are words, stems and word shapes (first and last byte class, and whether the word repeats
    the previous one). Values are log-scaled term frequencies, so they are comparable across text lengths.
    """
    words = split_words(texts)
    hashes = words.hashes()
    rows = words.owners()
    lengths = words.ends - words.starts
    is_repeat = np.zeros(len(hashes), bool)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    shapes = (
        BYTE_CLASSES[words.data[words.starts]] << 9
        | BYTE_CLASSES[words.data[words.ends - 1]] << 1
        | is_repeat
    )
    features = [(rows, hashes), (rows, draw(shapes.view(np.uint64), 0))]
    for stem_len in STEM_BYTES:
        starts = words.starts[lengths > stem_len]
        features.append(
            (
                rows[lengths > stem_len],
                mix64(replace(words, starts=starts, ends=starts + stem_len).hashes()),
            )
        )

    keys = np.sort(
        np.concatenate(
            [
                row << hash_bits | (hashed >> (64 - hash_bits)).view(np.int64)
                for row, hashed in features
            ]
        )
    )
    starts = find_run_starts(keys)
    rows = keys[starts] >> hash_bits
    slots = keys[starts] & ((1 << hash_bits) - 1)
    term_freqs = (
        get_run_lengths(starts, len(keys))
        * (RATE_WORDS / np.maximum(words.counts, RATE_WORDS))[rows]
    )
    return rows, slots.astype(np.int32), np.log1p(term_freqs.astype(np.float32))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: weights per hash slot, ascending ``grades``, and ascending thresholds between adjacent grades."""

    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade >= g)`` for each text and each grade ``g``."""
        rows, slots, values = extract_hashed_features(
            texts, len(self.weights).bit_length() - 1
        )
        scores = np.bincount(rows, values * self.weights[slots], len(texts))
        return _sigmoid(
            scores[:, None] - np.append(-np.inf, self.thresholds)[: len(self.grades)]
        )

    def assess(self, text: Column | str, min_grade: float) -> Column:
        """Score each full text, returning a struct of ``expected_grade`` and the ``tail_probability`` at ``min_grade``.

        Null or empty texts have no features and are scored from the thresholds alone. Rows are scored independently,
        so duplicate rows get identical results, and other columns and empty DataFrames pass through.
        """
        limit_arrow_batch_size(SparkSession.active())
        grade_deltas = np.diff(self.grades, prepend=0)
        min_grade_mask = np.arange(len(self.grades)) == np.searchsorted(
            self.grades, min_grade
        )

        def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                for chunk in iter_slices(texts):
                    tail_probs = self.tail_probabilities(texts[chunk])
                    null_mask = np.full(len(tail_probs), not len(self.grades))
                    fields = [
                        pa.array(tail_probs @ grade_deltas, mask=null_mask),
                        pa.array(tail_probs @ min_grade_mask, mask=null_mask),
                    ]
                    yield pa.StructArray.from_arrays(
                        fields, ["expected_grade", "tail_probability"]
                    )

        # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for every reference to the column.
        return F.arrow_udf(
            assess, "expected_grade double, tail_probability double"
        ).asNondeterministic()(text)

    def select(
        self, docs_df: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that satisfy ``is_selected``, keeping all columns."""
        return docs_df.filter(
            is_selected(self.assess("text", min_grade), min_probability)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new single-row Parquet table."""
        spark.createDataFrame(
            pa.table({name: [values] for name, values in vars(self).items()})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OrdinalModel":
        """Load a model written by ``save``."""
        return cls(
            **{
                name: np.array(values)
                for name, values in spark.read.parquet(path).first().asDict().items()
            }
        )


def is_selected(prediction: Column, min_probability: float = 0.5) -> Column:
    """Return whether the tail probability is at least ``min_probability``. Always true for a model fit on no ratings."""
    return F.coalesce(prediction["tail_probability"] >= min_probability, F.lit(True))


def fit_ordinal(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    max_rows: int = 10_000,
    max_features: int = 4_000_000,
    hash_bits: int = 21,
    l1_penalty: float = 0.3,
    num_steps: int = 150,
) -> OrdinalModel:
    """Fit a model on ``docs_df`` (``doc_id``, ``text``) with labels from ``ratings_df`` (``doc_id``, ``grade``).

    Training uses a sample of the rated documents, taken in order of hashed id and capped at ``max_rows``
    documents and ``max_features`` feature entries in total. Features are extracted on the executors from
    the full texts. ``l1_penalty`` is the L1 regularization strength, relative to the summed log loss.

    Ratings with a null id or grade, or with no matching document, are ignored. A document with several ratings
    uses the lowest, and documents are deduplicated by id. With no ratings, the model has no grades and
    predicts null; with a single grade, it predicts that grade for every text.
    """
    texts_df = select_doc_texts(docs_df)
    labels_df = (
        ratings_df.filter("grade IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
    )
    sample_df = checkpoint(
        labels_df.join(texts_df, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )

    def featurize(batch: Batch) -> dict:
        rows, slots, values = extract_hashed_features(batch["text"], hash_bits)
        features = {
            "slots": build_list_array(rows, len(batch), slots),
            "values": build_list_array(rows, len(batch), values),
        }
        return {"doc_id": batch["doc_id"], "grade": batch["grade"], **features}

    schema_ddl = "doc_id bigint, grade double, slots array<int>, values array<float>"
    examples_df = map_batches(
        texts_df.join(F.broadcast(sample_df), "doc_id"), featurize, schema_ddl
    )
    examples_df = checkpoint(
        examples_df.dropDuplicates(["doc_id"]).withColumn("draw", F.xxhash64("doc_id"))
    )
    return _maximise_likelihood(
        _collect_examples(examples_df, max_features), hash_bits, l1_penalty, num_steps
    )


class _Examples(NamedTuple):
    """Sparse training data: example ``i`` has label ``rated[i]`` and the next ``sizes[i]`` slots and values."""

    rated: np.ndarray
    sizes: np.ndarray
    slots: np.ndarray
    values: np.ndarray


def _collect_examples(examples_df: DataFrame, max_features: int) -> _Examples:
    """Collect examples to the driver in ``draw`` order, up to ``max_features`` feature entries in total."""
    sort_keys, sizes = (
        examples_df.select("draw", F.size("slots")).toArrow().sort_by("draw").columns
    )
    excess_keys = sort_keys.to_numpy()[np.cumsum(sizes.to_numpy()) > max_features]
    table = (
        (
            examples_df.filter(F.col("draw") < int(excess_keys[0]))
            if len(excess_keys)
            else examples_df
        )
        .toArrow()
        .sort_by("draw")
    )
    slots, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("slots", "values")
    )
    return _Examples(
        table["grade"].to_numpy(),
        pc.list_value_length(table["slots"]).to_numpy(),
        slots,
        values,
    )


def _select_features(
    examples: _Examples, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots significantly over- or underrepresented in some grade, and their absolute log-count ratios.

    Scaling a feature by this ratio lets a rare but predictive word get a large weight (Wang and Manning, 2012).
    """
    slot_counts = np.bincount(examples.slots)
    slots = np.flatnonzero(slot_counts > 1)
    doc_freqs = slot_counts[slots]
    scales = np.zeros(len(slots))
    for grade in grades:
        prior = np.mean(examples.rated == grade)
        grade_freqs = np.bincount(
            examples.slots[np.repeat(examples.rated == grade, examples.sizes)],
            None,
            len(slot_counts),
        )
        grade_freqs = grade_freqs[slots]
        log_likelihood_ratio = sum(
            count * np.log(np.maximum(count, 1) / (doc_freqs * expected_fraction))
            for count, expected_fraction in (
                (grade_freqs, prior),
                (doc_freqs - grade_freqs, 1 - prior),
            )
        )
        ratio = (grade_freqs / prior + PRIOR_EXAMPLES) / (
            (doc_freqs - grade_freqs) / (1 - prior) + PRIOR_EXAMPLES
        )
        scales = np.maximum(
            scales,
            np.abs(np.log(ratio)) * (2 * log_likelihood_ratio >= MIN_G_STATISTIC),
        )
    return slots[scales > 0], scales[scales > 0]


def _maximise_likelihood(
    examples: _Examples, hash_bits: int, l1_penalty: float, num_steps: int
) -> OrdinalModel:
    """Maximise the L1-penalised likelihood with proximal Adam.

    Thresholds are parameterized as the first threshold plus positive gaps, so they stay ordered.
    """
    grades, labels = np.unique(examples.rated, return_inverse=True)
    weights = np.zeros(1 << hash_bits, np.float32)
    if len(grades) < 2:
        return OrdinalModel(weights, grades, np.zeros(0))

    selected_slots, scales = _select_features(examples, grades)
    entries = np.flatnonzero(np.isin(examples.slots, selected_slots))
    columns = np.searchsorted(selected_slots, examples.slots[entries])
    values = examples.values[entries] * scales[columns]
    num_features = len(selected_slots)
    row_offsets = np.searchsorted(entries, counts_to_offsets(examples.sizes))
    counts = np.diff(row_offsets)

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        return np.cumsum(
            np.append(params[num_features], np.exp(params[num_features + 1 :]))
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        scores = np.diff(np.append(0, np.cumsum(values * params[columns]))[row_offsets])
        cutpoints = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        prob_ge = _sigmoid(scores - cutpoints[labels])
        prob_gt = _sigmoid(scores - cutpoints[labels + 1])
        # Factor the likelihood as prob_ge * (1 - prob_gt) * (1 - exp(-gap)) for numerical stability.
        gap_term = 1 / np.expm1(np.minimum(np.diff(cutpoints), 50))[labels]
        cutpoint_grad = np.bincount(labels, 1 - prob_ge + gap_term, len(cutpoints))
        cutpoint_grad -= np.bincount(labels + 1, prob_gt + gap_term, len(cutpoints))
        gap_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1] * np.append(
            1, np.exp(params[num_features + 1 :])
        )
        return np.append(
            np.bincount(
                columns, values * np.repeat(prob_ge + prob_gt - 1, counts), num_features
            ),
            gap_grad,
        )

    params = np.zeros(num_features + len(grades) - 1)
    label_cdf = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    initial_thresholds = np.log(label_cdf / (1 - label_cdf))
    params[num_features:] = np.append(
        initial_thresholds[0], np.log(np.diff(initial_thresholds))
    )
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, num_steps + 1):
        grad = compute_gradient(params)
        first_moment = 0.8 * first_moment + 0.2 * grad
        second_moment = 0.9 * second_moment + 0.1 * grad**2
        step_size = (
            0.5
            * min(step / 10, 1 - step / (num_steps + 1))
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1)
        )
        params -= step_size * first_moment
        params[:num_features] -= np.clip(
            params[:num_features],
            -l1_penalty * step_size[:num_features],
            l1_penalty * step_size[:num_features],
        )
    weights[selected_slots] = params[:num_features] * scales
    return OrdinalModel(weights, grades, compute_thresholds(params))
