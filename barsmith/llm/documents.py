"""Helpers for the documents table: columns, loading, deduplication by id and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.numeric import quote
from barsmith.sources.tables import read_stage, table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_stage(spark, table_path(data_dir, "documents"))


def load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels from ``data_dir``. Only some documents are labelled."""
    return read_stage(spark, table_path(data_dir, "labels"))


def held_out() -> Column:
    """Return a predicate for the deterministic 25% evaluation holdout. It is false for a null ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def text_string(column: str = "text") -> Column:
    """Replace invalid UTF-8 sequences in a text column with U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts first (nulls last).

    Checks for duplicate ids first, to avoid shuffling full rows when the ids are already unique.
    """
    docs = docs.filter("doc_id IS NOT NULL")
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = F.struct(*map(quote, docs.columns))
    sort_key = F.struct(F.col("text").isNull(), "text", F.to_json(row))
    return (
        docs.groupBy("doc_id").agg(F.min_by(row, sort_key).alias("row")).select("row.*")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct_col)
    return struct_df.withColumns(
        {
            name: F.col(temp_col)[name]
            for name in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)
