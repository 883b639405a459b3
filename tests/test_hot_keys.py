"""Test that a hot key with half of all rows is split across tasks. Thresholds are lowered to trigger skew handling."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from pulselake.operators.lookup import skew_aware_join
from pulselake.operators.running import add_running_aggregate, add_range_buckets
from pulselake.plans.compaction import file_inventory
from pulselake.sources.partitioned import PartitionedTable
from tests.rows import values

ROW_COUNT = 200_000


@pytest.fixture
def small_cluster(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return session


@pytest.fixture
def skewed(small_cluster: SparkSession) -> DataFrame:
    return small_cluster.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        "id", "int(if(id % 2 = 0, 0, id % 200)) AS key"
    )


def get_max_row_fraction(df: DataFrame, group_expr: str) -> float:
    return (
        max(
            values(
                df.selectExpr(f"{group_expr} AS unit").groupBy("unit").count(), "count"
            )
        )[0]
        / ROW_COUNT
    )


def test_skew_aware_join_splits_hot_key_unlike_plain_join(skewed):
    max_id_df = skewed.groupBy("key").max("id").withColumnRenamed("max(id)", "newest")
    partition_id_expr = "spark_partition_id()"
    assert (
        get_max_row_fraction(
            skewed.join(max_id_df, "key").filter("id <= newest"), partition_id_expr
        )
        >= 0.5
    )
    assert (
        get_max_row_fraction(
            skew_aware_join(skewed, max_id_df, ["key"]).filter("id <= newest"),
            partition_id_expr,
        )
        < 0.15
    )


def test_skew_aware_join_rejects_mismatched_join_key_types(skewed):
    with pytest.raises(TypeError, match="key"):
        skew_aware_join(skewed, skewed.selectExpr("id AS key"), ["key"])


def test_running_sum_over_hot_key_is_exact_across_small_range_buckets(skewed):
    bucketed_df = add_range_buckets(skewed, keys=["key"], order=["id"])
    assert get_max_row_fraction(bucketed_df, "stretch") < 0.15
    running_sum_df = add_running_aggregate(
        bucketed_df, "sum", "1", keys=["key"], order=["id"]
    ).filter("key = 0")
    assert values(
        running_sum_df,
        f"count_if(coalesce(earlier, 0) = id div 2 AND overall = {ROW_COUNT // 2})",
    ) == [(ROW_COUNT // 2,)]


def test_write_splits_only_hot_partition_across_tasks(small_cluster, skewed, tmp_path):
    table = PartitionedTable(
        small_cluster, str(tmp_path / "table"), "id bigint", ["key"]
    )
    table.append(skewed)
    assert get_max_row_fraction(table.read(), "_metadata.file_path") < 0.15
    assert values(file_inventory(table), "median(files)") == [(1,)]
