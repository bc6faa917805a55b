"""Sample a corpus to match target token proportions by source, language and topic simultaneously.

Iterative proportional fitting (raking) finds one factor for each source, language and topic. A document's sampling
probability is the product of its three factors, capped at 1, and the factors are adjusted in turn until the expected
token counts meet every target. The corpus is read twice and never shuffled; fitting uses token totals per *cell*, a
combination of a source, a language and a topic.
"""

import logging
import zlib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.errors import DataError
from barsmith.functions.numeric import quote
from barsmith.llm.batches import map_rows
from barsmith.llm.documents import text_bytes, unique_column_name, with_struct_fields
from barsmith.settings import BROADCAST_ROWS, get_setting
from barsmith.sources.scratch import broadcast_if_small, materialize, materialize_steps

log = logging.getLogger(__name__)

_MIN_KEYWORD_BYTES = 6
# Without a cap, infeasible targets would make the weight of a fully sampled cell grow until it overflows.
_MAX_WEIGHT = 1e12


@dataclass(frozen=True)
class Mixture:
    """Target distribution and size of the sample.

    ``targets`` maps any of the ``dimensions`` to relative weights per value; omitted values get zero weight. The
    other dimensions use temperature sampling: each value's weight is its token count to the power ``flattening``.

    The token budget is ``fraction`` of all tokens, sampled without replacement. If a value has too few tokens for an
    explicit target, the budget shrinks to fit; under temperature sampling, the value is fully sampled and the others
    cover the shortfall. Fitting stops when every target is met within ``tolerance``, or after ``max_sweeps``.
    """

    dimensions: tuple[str, ...] = ("source", "lang", "topic")
    targets: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    flattening: float = 0.7
    fraction: float = 0.5
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 200

    def __post_init__(self) -> None:
        weights = [
            weight for values in self.targets.values() for weight in values.values()
        ]
        if (
            not 0 < self.fraction <= 1
            or min(weights, default=0) < 0
            or self.targets.keys() - set(self.dimensions)
        ):
            raise ValueError(
                f"needs a fraction in (0, 1] and non-negative targets for its own dimensions: {self}"
            )


def add_tokens_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add heuristic ``n_tokens`` and ``topic`` columns, as a fallback when the corpus has no better values.

    Tokens are words split on ASCII whitespace. The topic is a hash bucket of the most frequent long word, with ties
    broken by first occurrence. A text without a long word has a null topic.
    """

    def estimate_tokens_and_topic(data: bytes) -> tuple[int, str | None]:
        words = data.lower().split()
        top_keyword = Counter(
            [word for word in words if len(word) >= _MIN_KEYWORD_BYTES]
        ).most_common(1)
        return len(words), (
            f"topic{zlib.crc32(top_keyword[0][0]) % topics}" if top_keyword else None
        )

    return with_struct_fields(
        docs,
        map_rows(
            estimate_tokens_and_topic, "n_tokens BIGINT, topic STRING", text_bytes()
        ),
    )


def plan_mixture(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Add ``probability`` and ``sampled`` columns. Requires ``doc_id``, ``n_tokens`` and the dimension columns.

    Sampling hashes the seed and the id, so it is deterministic, and rows with the same id (including null) get the
    same random value. Null is a regular dimension value. Duplicate rows each count. Rows without tokens are never
    sampled.
    """
    cell_col = unique_column_name(docs, "_cell")
    rate_col = unique_column_name(docs, "_rate")
    rates = broadcast_if_small(
        fit_cells(docs, mixture).select("cell", "probability").toDF(cell_col, rate_col)
    )
    probability = F.when(F.col("n_tokens") > 0, F.col(rate_col)).otherwise(0.0)
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mixture.seed), "doc_id"), 11) / 2.0**53
    )
    joined = docs.join(rates, _cell(mixture) == F.col(cell_col), "left")
    return joined.withColumns(
        {"probability": probability, "sampled": uniform < probability}
    ).drop(cell_col, rate_col)


def fit_cells(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the total ``tokens`` and the fitted sampling ``probability`` for each ``cell`` that has tokens.

    Raking runs in memory if the cell table is small enough to broadcast and uses joins otherwise, with the same
    result. If the targets conflict, a warning is logged and the last iteration's result is returned.
    """
    spark = docs.sparkSession

    def fit_probabilities() -> DataFrame:
        token_counts = docs.select(_cell(mixture).alias("cell"), "n_tokens").filter(
            "n_tokens > 0"
        )
        cells = materialize(
            token_counts.groupBy("cell").agg(F.expr("double(sum(n_tokens)) AS tokens")),
            "cells",
        )
        n_cells = cells.count()
        if not n_cells:
            return cells.withColumn("probability", F.lit(0.0))
        rake = (
            _rake_in_memory
            if n_cells <= get_setting(spark, BROADCAST_ROWS)
            else _rake_by_joins
        )
        fitted, residual = rake(_with_targets(cells, mixture), mixture)
        if residual > mixture.tolerance:
            log.warning(
                "the targets cannot all be met: a factor still changed by %.2g in the last sweep",
                residual,
            )
        return fitted.selectExpr("cell", "tokens", "least(weight, 1D) AS probability")

    return materialize_steps(spark, "mixture", fit_probabilities)


def _cell(mixture: Mixture) -> Column:
    return F.struct(
        *(F.col(quote(name)).cast("string").alias(name) for name in mixture.dimensions)
    )


def _dimension_value(mixture: Mixture, n: int) -> Column:
    """Return a cell's value in dimension ``n``, wrapped in a struct to make it a null-safe join key."""
    return F.struct(F.col("cell")[mixture.dimensions[n]].alias("value")).alias(
        f"value_{n}"
    )


def _with_targets(cells: DataFrame, mixture: Mixture) -> DataFrame:
    """Add an initial weight and, for each dimension ``n``, ``value_n`` and its marginal token target ``target_n``."""
    total_tokens = cells.agg(F.sum("tokens")).first()[0]
    budget = mixture.fraction * total_tokens
    marginals = []
    for n, name in enumerate(mixture.dimensions):
        marginal = cells.groupBy(_dimension_value(mixture, n)).agg(
            F.sum("tokens").alias("available")
        )
        if name not in mixture.targets:
            marginals.append(
                marginal.withColumn("weight", F.pow("available", mixture.flattening))
            )
            continue
        targets = mixture.targets[name]
        lookup = F.map_from_arrays(
            F.lit(list(map(str, targets))), F.lit(list(map(float, targets.values())))
        )
        marginal = marginal.withColumn(
            "weight", F.try_element_at(lookup, F.col(f"value_{n}.value"))
        ).fillna(0.0)
        total_weight, rate_cap = marginal.agg(
            F.sum("weight"), F.min(F.try_divide("available", "weight"))
        ).first()
        if not total_weight:
            raise DataError(f"no document has a {name} with a positive target")
        budget = min(budget, rate_cap * total_weight)
        marginals.append(marginal)
    for n, marginal in enumerate(marginals):
        target = F.least(
            "available", F.col("weight") * _tokens_per_weight(marginal, budget)
        ).alias(f"target_{n}")
        cells = cells.select("*", _dimension_value(mixture, n)).join(
            marginal.select(f"value_{n}", target), f"value_{n}"
        )
    return materialize(
        cells.withColumn("weight", F.lit(budget / total_tokens)), "targets"
    )


def _tokens_per_weight(marginal: DataFrame, budget: float) -> float:
    """Return the tokens allocated per unit of weight, redistributing the shortfall of fully sampled values."""
    rate, prev_n_saturated = 0.0, -1
    while True:
        saturated = F.col("weight") * rate >= F.col("available")
        n_saturated, saturated_tokens, remaining_weight = marginal.agg(
            F.count_if(saturated),
            F.sum(F.when(saturated, F.col("available"))),
            F.sum(F.when(~saturated, F.col("weight"))),
        ).first()
        if n_saturated <= prev_n_saturated or not remaining_weight:
            return rate
        rate = (budget - (saturated_tokens or 0.0)) / remaining_weight
        prev_n_saturated = n_saturated


def _rake_in_memory(cells: DataFrame, mixture: Mixture) -> tuple[DataFrame, float]:
    table = cells.toArrow()
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    marginals = []
    for n in range(len(mixture.dimensions)):
        values = (
            table[f"value_{n}"]
            .combine_chunks()
            .field("value")
            .dictionary_encode(null_encoding="encode")
        )
        marginals.append((values.indices.to_numpy(), table[f"target_{n}"].to_numpy()))
    for _ in range(mixture.max_sweeps):
        residual = 0.0
        for values, targets in marginals:
            expected = np.bincount(values, tokens * np.minimum(weights, 1))[values]
            factors = np.divide(
                targets, expected, out=np.ones(len(tokens)), where=expected > 0
            )
            weights = np.minimum(weights * factors, _MAX_WEIGHT)
            residual = max(residual, np.abs(factors - 1).max())
        if residual <= mixture.tolerance:
            break
    fitted = table.select(["cell", "tokens"]).append_column("weight", pa.array(weights))
    return cells.sparkSession.createDataFrame(fitted), residual


def _rake_by_joins(cells: DataFrame, mixture: Mixture) -> tuple[DataFrame, float]:
    updates = {
        "weight": F.least(F.expr("weight * factor"), F.lit(_MAX_WEIGHT)),
        "gap": F.expr("greatest(gap, abs(factor - 1))"),
    }
    for _ in range(mixture.max_sweeps):
        cells = cells.withColumn("gap", F.lit(0.0))
        for n in range(len(mixture.dimensions)):
            factor = f"coalesce(try_divide(max(target_{n}), sum(tokens * least(weight, 1D))), 1D) AS factor"
            rescaled = cells.join(
                cells.groupBy(f"value_{n}").agg(F.expr(factor)), f"value_{n}"
            ).withColumns(updates)
            cells = materialize(rescaled.drop("factor"), "raked")
        residual = cells.agg(F.max("gap")).first()[0]
        if residual <= mixture.tolerance:
            break
    return cells, residual
