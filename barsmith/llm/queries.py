"""Predefined queries that take ``(spark, data_dir)`` and apply one operator, with its defaults, to all documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import bpe
from barsmith.llm.documents import held_out, load_documents, load_labels
from barsmith.llm.language import identify_language, train_language_model
from barsmith.llm.licenses import scan_licenses
from barsmith.llm.lines import dedup_lines
from barsmith.llm.mixing import add_tokens_and_topic, plan_mixture
from barsmith.llm.quality import judge_quality
from barsmith.llm.repeats import remove_repeats
from barsmith.llm.simhash import simhash_classes
from barsmith.llm.toxicity import learn_lexicon, score_toxicity
from barsmith.llm.vocabulary import Vocabulary
from barsmith.sources.scratch import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
# Base names of the four most common licences, which the licence report counts separately.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier passage of 100+ bytes, with a digest of the remainder."""
    return remove_repeats(load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the base rules and its language and source thresholds."""
    return judge_quality(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_signals", ",").alias("failed_signals"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = load_documents(spark, data_dir)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, Vocabulary(spark, TOKENIZER_FILE)).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(id_bytes, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that are within edit distance 2 of an earlier line."""
    return dedup_lines(load_documents(spark, data_dir).select("doc_id", "text"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, their terms, and the positions of ``BASE_PHRASES`` matches."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return (
        scan_licenses(load_documents(spark, data_dir))
        .withColumn("base", base_notices)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(labels, ',') AS labels",
            "score",
            "terms",
        )
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    return simhash_classes(load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "class_id AS component_id",
    )


def mixture_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fitted probability and ``sampled`` flag for temperature sampling of half the tokens."""
    enriched = add_tokens_and_topic(load_documents(spark, data_dir))
    return plan_mixture(
        materialize(
            enriched.select("doc_id", "source", "lang", "topic", "n_tokens"),
            "described",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon that was extended without the held-out labels."""
    docs = load_documents(spark, data_dir)
    lexicon = learn_lexicon(docs, load_labels(spark, data_dir).filter(~held_out()))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", predicted
    )
