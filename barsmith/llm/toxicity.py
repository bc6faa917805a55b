"""Toxicity scoring with a weighted lexicon.

Text is normalized to undo homoglyph and leetspeak obfuscation, then an Aho-Corasick automaton matches the lexicon's
terms and exception phrases in a single pass. The score increases with the matched weight per word. A lexicon can be
extended from labelled documents, which is how other languages are supported.
"""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.batches import flat_map_slices, map_rows
from barsmith.llm.documents import text_string, with_struct_fields
from barsmith.llm.minhash import MinHash, fingerprint
from barsmith.llm.phrases import PREFIX_WILDCARD, PhraseFinder
from barsmith.operators.cleaning import dedup_keep_last
from barsmith.sources.scratch import materialize, scratch_scope

# Common abusive English terms, grouped by weight. A trailing * makes a term a prefix match.
_ABUSIVE_TERMS_BY_WEIGHT = {
    2.0: "asshole*, bitch*, fuck*, go to hell, kill yourself, motherfuck*, piece of shit",
    1.0: "bastard*, cretin*, dumbass*, idiot*, imbecile*, moron*, scum, scumbag*, shit, stupid",
    0.5: "clown, disgusting, dumb, hate you, jerk, loser, losers, pathetic, shut up, trash, worthless",
}
# Harmless phrases that contain one of the terms above.
_ALLOWED_PHRASES = (
    "bastard file, circus clown, clean and jerk, clown fish, dumb luck, dumb terminal, idiot proof, jerk chicken, "
    "knee jerk, pond scum, soap scum, take out the trash, trash bag, trash bin, trash can"
)
# Maps Latin letters to the lowercase Cyrillic and Greek letters that resemble them in upper or lower case.
_HOMOGLYPHS_BY_LETTER = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "η",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")

_HOMOGLYPHS = {
    glyph: latin for latin, glyphs in _HOMOGLYPHS_BY_LETTER.items() for glyph in glyphs
}
# Matches homoglyphs and the invisible characters that can be inserted into a word.
_OBFUSCATION_PATTERN = re.compile(
    rf"[{''.join(_HOMOGLYPHS)}\xad\u200b-\u200d\u2060\ufeff]"
)
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][0-9@$!]*")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_STEM_LENGTHS = range(4, 9)
# Near-duplicates usually share this short fingerprint, while unrelated texts rarely collide.
_SINGLE_BAND_MINHASH = MinHash(bands=1, band_size=2)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases that suppress matches inside them. Both are normalized like the input."""

    weights: Mapping[str, float] = field(
        default_factory=lambda: {
            term: weight
            for weight, terms in _ABUSIVE_TERMS_BY_WEIGHT.items()
            for term in terms.split(", ")
        }
    )
    exceptions: tuple[str, ...] = tuple(_ALLOWED_PHRASES.split(", "))


def normalize_words(text: str) -> list[str]:
    """Tokenize text into lowercase, deobfuscated words. Numbers and trailing punctuation are not read as leetspeak."""
    normalized = _OBFUSCATION_PATTERN.sub(
        lambda found: _HOMOGLYPHS.get(found[0], ""),
        unicodedata.normalize("NFKC", text).lower(),
    )
    return _WORD_PATTERN.findall(_LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized))


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = Lexicon(),
    padding_words: int = 150,
    words_per_weight: float = 80.0,
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the sorted ``terms`` matched in each row's full text.

    When several terms start at the same word, only the highest weight counts. The score is ``1 - exp(-d)``, where
    ``d`` is the matched weight per ``words_per_weight`` words. ``padding_words`` is added to every word count as
    smoothing, so that a single borderline word does not give a short text a high score.

    Null or empty text scores 0. Every row is scored, including duplicates, and only the text column is read.
    """
    weights = {
        _normalize_term(term): weight
        for term, weight in lexicon.weights.items()
        if normalize_words(term)
    }
    exceptions = {_normalize_term(phrase) for phrase in lexicon.exceptions}
    finder = PhraseFinder([*weights, *exceptions])

    def score_text(text: str) -> tuple[float, list[str]]:
        words = normalize_words(text)
        matches = list(finder.find(" ".join(words)))
        exempt_positions = {
            position
            for phrase, start, stop in matches
            if phrase in exceptions
            for position in range(start, stop)
        }
        toxic_matches = [
            match
            for match in matches
            if not exempt_positions.issuperset(range(match.start, match.stop))
        ]
        max_weight_by_start = dict(
            sorted((start, weights[phrase]) for phrase, start, _ in toxic_matches)
        )
        density = (
            sum(max_weight_by_start.values())
            * words_per_weight
            / max(len(words) + padding_words, 1)
        )
        return 1 - math.exp(-density), sorted({match.phrase for match in toxic_matches})

    return with_struct_fields(
        docs, map_rows(score_text, "score DOUBLE, terms ARRAY<STRING>", text_string())
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = Lexicon(),
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    min_support: float = 0.005,
) -> Lexicon:
    """Extend ``base`` with the words and stems that are predictive of documents where ``labels.toxic`` is 1.

    A term's toxic rate is the fraction of its occurrences that are in toxic documents. The term is selected if the
    lower confidence bound of that rate is at least a third of the way from the baseline rate over all words to 1.
    Its weight is the toxic rate, with shrinkage for rare terms. With many rare words, some always pass by chance, so
    a term must also occur in ``min_support`` of the toxic documents, and near-duplicates count as one document.

    At most ``max_examples`` labelled documents are sampled by id hash, and the ``max_terms`` terms with the highest
    lower bounds are kept. Label rows with nulls are ignored, and a document is toxic if any of its labels is toxic.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("any(int(toxic) = 1) AS toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", text_string().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = examples.withColumn(
        "likeness", fingerprint("text", _SINGLE_BAND_MINHASH)
    )
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")]
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            dedup_keep_last(examples, ["likeness", "toxic"], ["doc_id", "text"]),
            "examples",
        )
        min_toxic_count = min_support * examples.filter("toxic").count()
        partial_counts = flat_map_slices(
            examples.select("text", "toxic"),
            _count_words,
            "word STRING, toxic BIGINT, uses BIGINT",
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(*sum_exprs), "word-counts"
        )
        baseline_rate = word_counts.select(F.sum("toxic") / F.sum("uses")).scalar()
        stem_exprs = (
            f"if(length(word) >= {length}, left(word, {length}) || '{PREFIX_WILDCARD}', NULL)"
            for length in _STEM_LENGTHS
        )
        # Lower bound of the Wilson score interval with z = 2.
        lower_bound = F.expr(
            "(toxic + 2 - 2 * sqrt(toxic * (1 - toxic / uses) + 1)) / (uses + 4)"
        )
        learned_terms = (
            word_counts.selectExpr(
                f"explode(array_compact(array(word, {', '.join(stem_exprs)}))) AS term",
                "toxic",
                "uses",
            )
            .groupBy("term")
            .agg(*sum_exprs)
            .filter(
                (lower_bound >= baseline_rate + (1 - baseline_rate) / 3)
                & (F.col("toxic") >= min_toxic_count)
            )
            .orderBy(lower_bound.desc(), "term")
            .limit(max_terms)
            .selectExpr("term", "toxic / (uses + 1)")
            .collect()
        )
    weights = {
        term: max(weight, base.weights.get(term, 0.0)) for term, weight in learned_terms
    }
    return replace(base, weights={**base.weights, **weights})


def _count_words(texts: list[str], toxic: list[bool]) -> Iterator[tuple[list, ...]]:
    """Yield each word's document frequency in the toxic texts and in all texts."""
    toxic_counts, total_counts = Counter(), Counter()
    for text, is_toxic in zip(texts, toxic):
        words = set(normalize_words(text))
        total_counts.update(words)
        toxic_counts.update(words if is_toxic else ())
    yield list(total_counts), [
        toxic_counts.get(word, 0) for word in total_counts
    ], list(total_counts.values())


def _normalize_term(term: str) -> str:
    return " ".join(normalize_words(term)) + (
        PREFIX_WILDCARD if term.endswith(PREFIX_WILDCARD) else ""
    )


def _decode_leetspeak(found: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter, except a word's trailing symbols and leading ! or @."""
    chars, text = found[0], found.string
    follows_letter = text[found.start() - 1 : found.start()].isalpha()
    precedes_letter = text[found.end() : found.end() + 1].isalpha()
    if not follows_letter and not precedes_letter:
        return chars
    start = 0 if follows_letter else len(chars) - len(chars.lstrip("!@"))
    stop = len(chars) if precedes_letter else len(chars.rstrip("!@$"))
    return chars[:start] + chars[start:stop].translate(_LEETSPEAK_TABLE) + chars[stop:]
