"""Pipeline from raw documents to token ids: language filtering, line dedup, near-dedup, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except the
last returns exactly the five columns of the documents table. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import bpe
from barsmith.llm.documents import COLUMNS, held_out, load_documents
from barsmith.llm.language import UNDETERMINED, identify_language, train_language_model
from barsmith.llm.lines import dedup_lines
from barsmith.llm.mixing import add_tokens_and_topic, plan_mixture
from barsmith.llm.queries import TOKENIZER_FILE
from barsmith.llm.simhash import drop_simhash_duplicates
from barsmith.llm.vocabulary import Vocabulary
from barsmith.sources.scratch import materialize_steps

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose language is undetermined or scores below ``MIN_LANGUAGE_SCORE``, including null and empty texts.

    The model is trained on labelled rows, and a null ``lang`` is filled with the prediction. Duplicate rows and rows
    with a null id get no special handling.
    """
    docs = docs.select(*COLUMNS)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    )
    identified_docs = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    )
    return identified_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop blank documents.

    Rows with a null id are dropped, and rows with the same id are collapsed into one document.
    """
    deduplicated = dedup_lines(docs.select(*COLUMNS)).filter(F.col("text").rlike(r"\S"))
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash near-duplicate cluster. Texts without words form one cluster.

    Rows with a null id are dropped, and rows with the same id are collapsed into one document.
    """
    return drop_simhash_duplicates(docs.select(*COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, flattening the source, language and topic distributions.

    A null source or language is its own category. Texts without words are dropped. Duplicate rows are sampled together.
    """
    return (
        plan_mixture(add_tokens_and_topic(docs.select(*COLUMNS)))
        .filter("sampled")
        .select(*COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded text. A null text produces no tokens.

    Rows with a null id are dropped, and rows with the same id are collapsed into one document.
    """
    decoded = bpe.round_trip(docs.select(*COLUMNS), Vocabulary(spark, TOKENIZER_FILE))
    return decoded.selectExpr(
        "doc_id", "lang", "source", "bigint(size(ids)) AS n_tokens", "ids", "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_steps(spark, name, partial(stage, spark, docs, sf_dir))
    return docs
