"""Quality filtering with adaptive thresholds per language and source. Everything runs as Spark SQL.

Typical values vary by language and source: German words are long, and source code is full of symbols.
Each signal is therefore summarised by a mergeable quantile sketch per language and source, and a document fails
when it is an outlier relative to its group's interquartile range (IQR).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import quote
from barsmith.llm.documents import text_string
from barsmith.llm.expressions import index_range, is_blank, let
from barsmith.sources.scratch import broadcast_if_small, materialize

# Pre-merge each group's sketches in this many buckets, so that no task receives a sketch from every other task.
_SKETCH_MERGE_GROUPS = 512


@dataclass(frozen=True)
class Signal:
    """A ratio of text metrics that is checked for high outliers and, if ``two_sided``, for low outliers too.

    ``min_spread`` is a lower bound on the IQR. Without it, a group in which nearly every document has the same
    value would reject the slightest deviation.
    """

    name: str
    sql: str
    min_spread: float
    two_sided: bool = False


SIGNALS = (
    Signal("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    Signal("symbols", "try_divide(n_symbols, word_chars)", 0.01),
    Signal("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    Signal("non_letters", "try_divide(n_non_letters, word_chars)", 0.1),
    Signal("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
    Signal("stutter", "try_divide(n_doubled_words, n_words)", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Configuration for the two fixed base rules and the adaptive thresholds.

    Each threshold is ``reach`` IQRs beyond a quartile (Tukey's fences). A group with fewer than ``min_group``
    documents falls back to its language's thresholds or, if the language is also too small, to corpus-wide ones.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    signals: tuple[Signal, ...] = SIGNALS
    reach: float = 3.0
    min_group: int = 50
    sketch_size: int = 1024


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``source``, metrics, ``base_failed``, ``failed_signals`` and ``kept``.

    A null or empty text has no words and fails the base rules. A null language or source is a regular group key.
    Duplicate rows are each counted and evaluated, a value equal to a threshold passes, and other columns are ignored.
    """
    return _evaluate_quality(docs, rules, "doc_id")


def filter_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the input rows that pass ``judge_quality``, unchanged."""
    rows = docs.select(
        F.struct(*map(quote, docs.columns)).alias("row"), "text", "lang", "source"
    )
    return _evaluate_quality(rows, rules, "row").filter("kept").select("row.*")


def compute_text_metrics(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, ``lang`` and ``source``, followed by the text metrics and ``base_failed``."""
    lines = rf"filter(split(text, '\n'), line -> NOT {is_blank('line')})"
    metric_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words(rules.repeat_window),
        "n_lines": "size(lines)",
        "n_doubled_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": r"regexp_count(text, r'[^\p{L}\s\p{M}]')",
    }
    fields = ", ".join(f"bigint({sql}) AS {name}" for name, sql in metric_exprs.items())
    metrics_struct = let(
        f"struct({fields})", words=r"regexp_extract_all(text, r'\S+', 0)", lines=lines
    )
    base_failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    return (
        docs.select(*passthrough_cols, "lang", "source", text_string().alias("text"))
        .selectExpr(
            *passthrough_cols, "lang", "source", f"inline(array({metrics_struct}))"
        )
        .selectExpr("*", f"{base_failed} AS base_failed")
    )


def sketch_signals(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build KLL sketches of each signal per language and source, over the documents that pass the base rules.

    Sketches from multiple loads can be stored, unioned and passed to ``compute_thresholds`` without rereading texts.
    """
    sketches = (
        F.expr(
            f"kll_sketch_agg_double(double(if(base_failed, NULL, {signal.sql})), {rules.sketch_size})"
        )
        for signal in rules.signals
    )
    return metrics.groupBy(
        "lang", "source", (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("lot")
    ).agg(
        F.expr("count_if(NOT base_failed) AS documents"),
        *(sketch.alias(signal.name) for sketch, signal in zip(sketches, rules.signals)),
    )


def compute_thresholds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute a ``thresholds`` struct per language and source, with ``low`` and ``high`` bounds for each signal."""
    bounds = ", ".join(
        f"{_bounds(signal, rules.reach)} AS {signal.name}" for signal in rules.signals
    )
    merge_exprs = [
        F.expr(f"kll_merge_agg_double({s.name}, {rules.sketch_size}) AS {s.name}")
        for s in rules.signals
    ]

    def aggregate_bounds(name: str, min_documents: int, *keys: str) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(
            F.sum("documents").alias("documents"), *merge_exprs
        )
        return merged.selectExpr(
            *keys,
            f"if(documents >= {max(min_documents, 1)}, struct({bounds}), NULL) AS {name}",
        )

    language_bounds = aggregate_bounds(
        "of_language", rules.min_group, "lang"
    ).withColumnRenamed("lang", "language")
    thresholds = F.coalesce(
        "of_group", "of_language", aggregate_bounds("of_corpus", 1).scalar()
    )
    return (
        aggregate_bounds("of_group", rules.min_group, "lang", "source")
        .join(language_bounds, F.expr("lang <=> language"))
        .select("lang", "source", thresholds.alias("thresholds"))
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``failed_signals`` and ``kept``. Groups without thresholds are checked against the base rules only."""
    lookup = broadcast_if_small(
        thresholds.selectExpr("struct(lang, source) AS _group", "thresholds")
    )
    failures = ", ".join(
        f"if({s.sql} < thresholds.{s.name}.low OR {s.sql} > thresholds.{s.name}.high, '{s.name}', NULL)"
        for s in rules.signals
    )
    return (
        metrics.join(lookup, F.expr("struct(lang, source) = _group"), "left")
        .selectExpr(
            *metrics.columns, f"array_compact(array({failures})) AS failed_signals"
        )
        .selectExpr("*", "NOT base_failed AND size(failed_signals) = 0 AS kept")
    )


def _evaluate_quality(
    docs: DataFrame, rules: QualityRules, passthrough_col: str
) -> DataFrame:
    metrics = materialize(
        compute_text_metrics(docs, rules, [passthrough_col]), "measures"
    )
    sketches = materialize(sketch_signals(metrics, rules), "sketches")
    return apply_thresholds(metrics, compute_thresholds(sketches, rules), rules)


def _bounds(signal: Signal, iqr_multiplier: float) -> str:
    low = "quartiles[0] - margin" if signal.two_sided else "double(NULL)"
    return let(
        f"struct({low} AS low, quartiles[1] + margin AS high)",
        quartiles=f"kll_sketch_get_quantile_double({signal.name}, array(0.25D, 0.75D))",
        margin=f"{iqr_multiplier} * greatest(quartiles[1] - quartiles[0], {signal.min_spread})",
    )


def _count_repeated_words(window: int) -> str:
    """Build a SQL expression that counts the ``words`` covered by duplicate n-grams of length ``window``.

    Most texts have no duplicates, so distinct hashes serve as a fast path. Otherwise, sorting makes equal n-grams
    adjacent.
    """
    positions = index_range(f"size(words) - {window - 1}")
    ngram = f"slice(words, i + 1, {window})"
    is_duplicate = "r.run = get(runs, i - 1).run OR r.run = get(runs, i + 1).run"
    newly_covered = f"least({window}, start - get(starts, i - 1))"
    n_covered = let(
        f"aggregate(transform(starts, (start, i) -> {newly_covered}), 0, (total, more) -> total + more)",
        runs=f"sort_array(transform({positions}, i -> struct(concat_ws(' ', {ngram}) AS run, i AS start)))",
        starts=f"sort_array(filter(runs, (r, i) -> {is_duplicate}).start)",
    )
    hashes = f"transform({positions}, i -> xxhash64({ngram}))"
    return let(
        f"if(size(array_distinct(hashes)) = size(hashes), 0, {n_covered})",
        hashes=hashes,
    )
