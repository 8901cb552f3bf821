"""Tests that skew handling distributes hot keys across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.operators.skew import (
    HOT_KEY_SETTING,
    skew_aware_join,
    repeat_rows,
    with_lead,
)
from tests.support import row_multiset, settings

ROW_COUNT = 30_000


@pytest.fixture(autouse=True)
def many_tasks(spark):
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 32,
        HOT_KEY_SETTING: 1000,
    }
    with settings(spark, spark_conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with key 7 (few distinct values) and null keys each in a third of rows."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS k"
    return spark.range(0, ROW_COUNT, 1, 32).selectExpr(
        key_expr, "if(id % 2 = 0, 0, id % 997) AS v"
    )


def get_max_partition_size(df):
    return max(row[1] for row in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    right_df = spark.range(400).selectExpr("nullif(id % 399 + 1, 9) AS k", "id AS w")
    joined_df = skew_aware_join(skewed, right_df, ["k"], how)
    assert row_multiset(joined_df) == row_multiset(skewed.join(right_df, "k", how))
    assert (
        get_max_partition_size(joined_df)
        < ROW_COUNT / 8
        < get_max_partition_size(skewed.join(right_df, "k", how))
    )


def test_skew_aware_join_matches_keys_of_different_types(spark, skewed):
    right_df = spark.range(10).selectExpr("int(id) AS k", "id AS w")
    assert row_multiset(
        skew_aware_join(skewed, right_df, ["k"], "inner")
    ) == row_multiset(skewed.join(right_df, "k"))


def test_with_lead_matches_window_lead_across_hot_key_ranges(skewed):
    order_col = F.nullif("v", F.lit(5))
    actual_df = with_lead(skewed, ["k"], [order_col], order_col, "next")
    expected_df = skewed.withColumn(
        "next", F.lead(order_col).over(Window.partitionBy("k").orderBy(order_col))
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)
    assert get_max_partition_size(actual_df.filter("next IS NOT NULL")) < ROW_COUNT / 6


def test_repeat_rows_distributes_copies_across_partitions(frame):
    repeated_df = repeat_rows(
        frame("v string, n bigint", ("hot", ROW_COUNT), (None, 1)), "n", block=100
    )
    assert row_multiset(repeated_df) == {("hot",): ROW_COUNT, (None,): 1}
    assert get_max_partition_size(repeated_df) < ROW_COUNT / 8
