"""Sample a corpus to target token proportions using iterative proportional fitting (Deming and Stephan, 1940).

Documents are aggregated into cells, one per combination of dimension values such as source, language and
topic. Raking scales the cells' sampling rates to match each dimension's targets in turn until they converge.
Each document is then sampled at its cell's rate. All steps are DataFrame expressions.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from boxtally.llm.steps import checkpoint

SWEEPS_PER_STEP = 3
# Rates can grow past 1 when a target is unreachable, so cap them to prevent overflow.
MAX_SAMPLING_RATE = 1e9


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def infer_topic(
    text: Column | str,
    topic_keywords: Mapping[str, Sequence[str]],
    default: str = "general",
) -> Column:
    """Return the first topic with a keyword that is a substring of the text, for corpora without topic labels."""
    matches = [
        F.when(
            reduce(
                operator.or_, (F.contains(text, F.lit(keyword)) for keyword in keywords)
            ),
            topic,
        )
        for topic, keywords in topic_keywords.items()
    ]
    return F.coalesce(*matches, F.lit(default))


@dataclass(frozen=True)
class Dimension:
    """A stratification dimension, with the target weight of each ``value`` among the sampled tokens.

    If ``weights`` is set, it defines the targets and unlisted values get zero weight. Otherwise a value's weight
    is its token count raised to ``smoothing``: 1 preserves the original proportions and 0 makes them uniform.
    Weights are normalized to sum to 1 over the observed values. Null is treated as a regular value.
    """

    value: Column | str
    weights: Mapping[str | None, float] | None = None
    smoothing: float = 1.0

    def weight(self, value: Column, token_count: Column) -> Column:
        """Return the unnormalized target weight of a value with the given token count."""
        if self.weights is None:
            return F.when(
                token_count > 0, F.pow(token_count, self.smoothing)
            ).otherwise(0.0)
        weight_cases = [
            F.when(value.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        ]
        return F.when(token_count > 0, F.coalesce(*weight_cases, F.lit(0.0))).otherwise(
            0.0
        )


@dataclass(frozen=True)
class Mixture:
    """A target data mixture for sampling ``token_share`` of the corpus without replacement.

    ``tokens`` is a document's token count; null and negative counts are treated as 0. Raking stops when a sweep
    shifts less than ``tolerance`` of the token budget, or after ``max_sweeps``. Targets that exceed the available
    data are met as closely as possible; use ``calibrate`` to inspect the expected result.
    """

    dimensions: Mapping[str, Dimension]
    tokens: Column
    token_share: float = 0.5
    seed: int = 0
    tolerance: float = 1e-3
    max_sweeps: int = 30

    def __post_init__(self):
        if not self.dimensions or not 0 < self.token_share <= 1:
            raise ValueError(
                "a mixture needs a dimension, and a token_share above 0 and not above 1"
            )
        if any(
            weight < 0
            for dim in self.dimensions.values()
            for weight in (dim.weights or {}).values()
        ):
            raise ValueError("weights must not be negative")

    @property
    def cell(self) -> Column:
        """A struct of the document's dimension values, cast to strings."""
        values = {
            name: F.col(d.value) if isinstance(d.value, str) else d.value
            for name, d in self.dimensions.items()
        }
        return F.struct(
            *(value.cast("string").alias(name) for name, value in values.items())
        )

    def calibrate(self, docs: DataFrame) -> DataFrame:
        """Fit the rates and return each ``cell`` with its ``tokens``, ``probability`` and marginal token ``targets``."""
        token_count = F.sum(F.greatest(self.tokens, F.lit(0)).cast("double")).alias(
            "tokens"
        )
        cells = checkpoint(
            self._with_targets(
                checkpoint(docs.groupBy(self.cell.alias("cell")).agg(token_count))
            )
        )
        for completed_sweeps in range(0, self.max_sweeps, SWEEPS_PER_STEP):
            for _ in range(min(SWEEPS_PER_STEP, self.max_sweeps - completed_sweeps)):
                cells = reduce(
                    _rake,
                    self.dimensions,
                    cells.withColumn("before", _sampling_probability()),
                )
            cells = checkpoint(cells)
            token_delta = F.sum(
                F.abs(_sampling_probability() - F.col("before")) * F.col("tokens")
            )
            if not cells.agg(
                token_delta > F.sum("tokens") * self.token_share * self.tolerance
            ).first()[0]:
                break
        return cells.select(
            "cell", "tokens", "targets", _sampling_probability().alias("probability")
        )

    def _with_targets(self, cells: DataFrame) -> DataFrame:
        """Add the token targets and an initial rate, which is 0 if any of the cell's values has zero weight."""
        totals = {
            name: F.sum("tokens").over(_dimension_window(name))
            for name in self.dimensions
        }
        with_totals = cells.withColumn(
            "totals", F.struct(*(total.alias(name) for name, total in totals.items()))
        )
        weights = {}
        weight_sum_exprs = []
        is_included = F.lit(True)
        for name, dimension in self.dimensions.items():
            value, total = F.col("cell")[name], F.col("totals")[name]
            weights[name] = dimension.weight(value, total)
            weight_sum_exprs.append(
                F.sum(weights[name] * F.try_divide(F.col("tokens"), total))
            )
            is_included &= dimension.weight(value, F.lit(1.0)) > 0
        total_tokens, *weight_sums = with_totals.agg(
            F.sum("tokens"), *weight_sum_exprs
        ).first()
        token_budget = (total_tokens or 0.0) * self.token_share
        targets = [
            (weight * token_budget / (weight_sum or 1.0)).alias(name)
            for (name, weight), weight_sum in zip(
                weights.items(), weight_sums, strict=True
            )
        ]
        rate = F.when(is_included, float(self.token_share)).otherwise(0.0)
        return with_totals.select(
            "cell", "tokens", F.struct(*targets).alias("targets"), rate.alias("rate")
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return every row as a ``doc`` struct with its ``cell``, ``n_tokens``, ``probability`` and ``sampled`` flag.

        Sampling hashes ``doc_id`` with the seed, so it is deterministic across runs and retries. Duplicate rows
        are kept or dropped together, as are rows with a null id. Texts are never truncated; a cell with no tokens
        gets its rate from its dimension values. Columns of ``docs`` cannot collide with the added columns, and
        empty input yields an empty result.
        """
        cells = self.calibrate(docs).select("cell", "probability")
        rows = docs.select(
            F.struct("*").alias("doc"),
            self.cell.alias("cell"),
            self.tokens.alias("n_tokens"),
        )
        uniform_hash = (
            F.shiftrightunsigned(F.xxhash64("doc.doc_id", F.lit(self.seed)), 11)
            / 2.0**53
        )
        return rows.join(cells, "cell").withColumn(
            "sampled", uniform_hash < F.col("probability")
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows with their original columns."""
        return self.draw(docs).filter("sampled").select("doc.*")


def _dimension_window(dimension: str) -> Window:
    return Window.partitionBy(F.col("cell")[dimension])


def _sampling_probability() -> Column:
    return F.least(F.col("rate"), F.lit(1.0))


def _rake(cells: DataFrame, dimension: str) -> DataFrame:
    """Scale the rates so the expected token count for each value of one dimension matches its target."""
    expected_tokens = F.sum(_sampling_probability() * F.col("tokens")).over(
        _dimension_window(dimension)
    )
    factor = F.coalesce(
        F.try_divide(F.col("targets")[dimension], expected_tokens), F.lit(1.0)
    )
    return cells.withColumn(
        "rate", F.least(F.col("rate") * factor, F.lit(MAX_SAMPLING_RATE))
    )
