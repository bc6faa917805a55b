"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training sums n-gram counts per language in one pass. The model is a (languages x hash buckets) matrix of
log-probabilities whose size is independent of the corpus. It is broadcast, and tasks multiply it by sparse counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.errors import DataError
from barsmith.llm.batches import TextSlice, group_by_size, flat_map_slices, map_slices
from barsmith.llm.documents import text_string, with_struct_fields
from barsmith.llm.hashing import code_points, rolling_hashes

UNDETERMINED = "und"
# Size limit for the broadcast matrix: 256 languages at the default number of buckets.
MAX_MODEL_CELLS = 1 << 26


@dataclass(frozen=True)
class Ngrams:
    """Feature hasher that maps lowercased n-grams of 1 to ``longest`` characters into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 18

    def count(
        self, texts: list[str], rows: list[int] | range
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield partial sparse counts as ``(rows, buckets, counts)``, each sorted by row, for the caller to sum.

        Texts may share a row. Each run of non-letters collapses to one space, so a text without letters has no features.
        """
        for batch in group_by_size(
            TextSlice(row, 0, text) for row, text in zip(rows, texts)
        ):
            padded = [f" {text_slice.content.lower()} " for text_slice in batch]
            symbols = code_points("".join(padded))
            slice_ids = np.repeat(
                np.arange(len(batch), dtype=np.int32), [len(text) for text in padded]
            )
            is_letter = np.strings.isalpha(symbols.view("<U1"))
            keep_mask = is_letter | np.append(
                True, is_letter[:-1] | (slice_ids[1:] != slice_ids[:-1])
            )
            symbols = (symbols * is_letter).compress(keep_mask)
            slice_ids = slice_ids.compress(keep_mask)
            row_keys = np.array(
                [text_slice.owner << self.bits for text_slice in batch], np.uint64
            )[slice_ids]
            keys = []
            for length in range(1, self.longest + 1):
                hashes = rolling_hashes(symbols, length) >> np.uint64(64 - self.bits)
                is_valid = (
                    symbols != 0
                    if length == 1
                    else slice_ids[: len(hashes)] == slice_ids[length - 1 :]
                )
                keys.append((row_keys[: len(hashes)] | hashes).compress(is_valid))
            unique_keys, counts = np.unique(
                np.concatenate(keys).view(np.int64), return_counts=True
            )
            yield unique_keys >> self.bits, unique_keys & ((1 << self.bits) - 1), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language (sorted) and one column per bucket."""

    ngrams: Ngrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def train_language_model(
    docs: DataFrame, ngrams: Ngrams = Ngrams(), smoothing: float = 0.1
) -> LanguageModel:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``. Rows are not deduplicated."""
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", text_string().alias("text")
    )
    num_buckets = 1 << ngrams.bits
    max_languages = MAX_MODEL_CELLS // num_buckets
    labels = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(labels) > max_languages:
        raise DataError(
            f"a model of {num_buckets} buckets can hold {max_languages} languages; use fewer bits"
        )
    label_to_index = {label: index for index, label in enumerate(labels)}

    def count_ngrams(langs: list[str], texts: list[str]) -> Iterator[tuple]:
        rows = [label_to_index[lang] for lang in langs]
        yield from ngrams.count(texts, rows)
        # An extra bucket holds each language's text count, used for the priors.
        yield rows, [num_buckets] * len(rows), [1] * len(rows)

    partial_counts = flat_map_slices(
        labelled.filter(r"text RLIKE r'\p{L}'"),
        count_ngrams,
        "row BIGINT, bucket BIGINT, count BIGINT",
    )
    totals = (
        partial_counts.groupBy("row", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros((len(labels), num_buckets + 1), np.float32)
    counts[totals["row"].to_numpy(), totals["bucket"].to_numpy()] = totals[
        "count"
    ].to_numpy()
    has_samples = counts[:, -1] > 0
    counts, sample_counts = counts[has_samples, :-1], counts[has_samples, -1].astype(
        np.float64
    )
    # Buckets unseen in training stay zero so they do not favour any language.
    seen_mask = counts.any(axis=0)
    smoothed = counts[:, seen_mask] + smoothing
    counts[:, seen_mask] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True, dtype=np.float64)
    )
    return LanguageModel(
        ngrams,
        tuple(compress(labels, has_samples)),
        np.log(sample_counts / sample_counts.sum()),
        counts,
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each row's full text, and its probability ``score``.

    Overlapping n-grams are highly correlated, and treating them as independent saturates every score at 1. The score
    therefore weights ``n`` n-grams as ``sqrt(n)``, which preserves the prediction but lowers confidence on mixed text.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go to
    the language that sorts first. Every row is scored, including duplicates, using only its ``text``.
    """
    ngrams = model.ngrams
    languages = model.languages
    log_priors = model.log_priors
    broadcast_matrix = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)

    def predict(texts: list[str]) -> list[tuple[str, float]]:
        if not languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        log_probs = np.tile(log_priors, (len(texts), 1))
        feature_counts = np.zeros(len(texts))
        for rows, buckets, counts in ngrams.count(texts, range(len(texts))):
            feature_counts += np.bincount(rows, counts, len(texts))
            for lang_idx, log_likelihoods in enumerate(broadcast_matrix.value):
                log_probs[:, lang_idx] += np.bincount(
                    rows, log_likelihoods[buckets] * counts, len(texts)
                )
        logits = (log_probs - log_probs.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(feature_counts, 1)
        )[:, None]
        predictions = zip(
            log_probs.argmax(axis=1), 1 / np.exp(logits).sum(axis=1), feature_counts
        )
        return [
            (languages[best_idx], score) if count else (UNDETERMINED, 0.0)
            for best_idx, score, count in predictions
        ]

    return with_struct_fields(
        docs, map_slices(predict, "lang_pred STRING, score DOUBLE", text_string())
    )
