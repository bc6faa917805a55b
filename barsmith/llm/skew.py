"""Joins for skewed data, where a single hot key may account for a large fraction of the documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.settings import task_count


def join_salted(
    docs: DataFrame, per_key: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``docs`` to a table with one row per key, salting on ``doc_id`` to distribute each key across all tasks."""
    salted_docs = docs.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(task_count(docs.sparkSession)))
    )
    salted_lookup = salted_docs.select(key, "salt").distinct().join(per_key, key)
    return salted_docs.join(salted_lookup, [key, "salt"], how).drop("salt")


def join_splittable(
    rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on an integer key so that adaptive query execution (AQE) can split skewed partitions.

    AQE only optimizes a skewed join when both sides read directly from a shuffle, but an aggregate grouped by the
    join key reuses its existing partitioning. Joining on the key's bitwise complement forces a separate shuffle.
    This is much cheaper than ``join_salted`` when most keys are rare.
    """
    complement = F.bitwise_not(key)
    rekeyed_lookup = per_key.withColumn("_complement", complement).drop(key)
    return rows.join(rekeyed_lookup, complement == F.col("_complement"), how).drop(
        "_complement"
    )
