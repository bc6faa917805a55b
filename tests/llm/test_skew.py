"""Tests for skew handling: a hot key with a third of all rows is distributed across multiple tasks."""

from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from barsmith.llm.buckets import link_buckets
from barsmith.llm.skew import join_salted, join_splittable
from barsmith.settings import preferring

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def small_tasks(spark, no_broadcast):
    with preferring(spark, LOW_SKEW_THRESHOLD_CONF):
        yield


@pytest.mark.parametrize("join", [join_salted, join_splittable])
@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_join_with_own_aggregate_distributes_hot_key_across_tasks(
    spark, small_tasks, join, how
):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id DIV 3) AS key"
    )
    counts_df = skewed_df.groupBy("key").count().filter("count > 1 AND key != 5")
    joined_rows = (
        join(skewed_df, counts_df, "key", how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    expected = (
        skewed_df.join(counts_df, "key", how)
        .select(joined_rows[0].__fields__[:-1])
        .collect()
    )
    assert sorted(row[:-1] for row in joined_rows) == sorted(expected)
    assert len({row.task for row in joined_rows if row.key == -1}) > 3


def test_tiles_of_single_partition_bucket_are_distributed_across_tasks(
    spark, small_tasks, tmp_path
):
    def match_all_pairs(left, right):
        task_context = TaskContext.get()
        (tmp_path / f"{task_context.stageId()}.{task_context.partitionId()}").touch()
        return np.nonzero(np.ones((len(left), len(right))))

    members_df = spark.range(200).selectExpr(
        "id DIV 200 AS bucket", "id AS doc_id", "id AS payload", "16L AS parts"
    )
    classes_df = link_buckets(members_df.repartition("bucket"), match_all_pairs)
    assert sorted(classes_df.collect()) == [(doc_id, 0) for doc_id in range(1, 200)]
    tasks_per_stage = Counter(path.stem for path in tmp_path.iterdir())
    assert min(tasks_per_stage.values()) > 3
