"""Test that the skew-handling helpers match the equivalent plain window or join."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from staylens.operators import skew
from staylens.operators.ordering import (
    exact_quantiles,
    with_preceding,
    with_row_numbers,
)
from staylens.operators.skew import HotKeys, with_share
from tests.comparing import assert_rows_equal


@pytest.fixture(scope="module")
def lopsided(unusual_spark):
    """Return a skewed DataFrame split evenly between the key "hot", null keys and unique keys."""
    return unusual_spark.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key", "id"
    )


@pytest.fixture(scope="module")
def unadapted(spark):
    """Return a session with AQE and automatic broadcast joins disabled, so Spark does not mitigate skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    return session


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_equals_plain_join(lopsided, how):
    lookup_df = (
        lopsided.filter("id < 600").groupBy("key").agg(F.min("id").alias("least"))
    )
    duplicated_df = lopsided.union(lopsided)
    assert_rows_equal(
        HotKeys.of(duplicated_df, ["key"]).join(duplicated_df, lookup_df, how),
        duplicated_df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(unadapted):
    df = unadapted.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "id"
    )
    sizes = get_partition_sizes(
        HotKeys.of(df, ["key"]).join(df, df.groupBy("key").count())
    )
    assert sum(sizes) == 1_500_000
    assert max(sizes) < 0.1 * sum(sizes)


@pytest.mark.parametrize("valued_share", [1, 0.25, 0.01])
def test_preceding_value_is_forward_filled_across_partitions_within_each_key(
    unusual_spark, valued_share
):
    rng = Random(1)
    keys = [*range(12), *[5] * 24]
    df = unusual_spark.createDataFrame(
        [
            (
                rng.choice(keys),
                rng.randrange(-20, 20),
                i,
                i if rng.random() < valued_share else None,
            )
            for i in range(400)
        ],
        "key int, moment long, tie int, value int",
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("moment", "tie")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "earlier", F.last("value", ignorenulls=True).over(preceding_window)
    )
    assert_rows_equal(
        with_preceding(df, ["key"], ["moment", "tie"], F.col("value"), "earlier"),
        expected_df.collect(),
    )


def test_hot_key_with_tied_timestamps_is_sorted_across_partitions(unadapted):
    df = unadapted.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "0 AS moment", "id"
    )
    sizes = get_partition_sizes(
        with_preceding(df, ["key"], ["moment", "id"], F.col("id"), "earlier").filter(
            "earlier < id"
        )
    )
    assert sum(sizes) == 300_000 - 1001
    assert max(sizes) < 0.03 * sum(sizes)


def test_hot_key_shares_match_window_aggregation(lopsided):
    df = lopsided.dropna()
    expected_df = df.withColumn(
        "share", F.col("id") / F.sum("id").over(Window.partitionBy("key"))
    )
    assert_rows_equal(with_share(df, ["key"], "id", "share"), expected_df.collect())


def test_row_numbers_are_consecutive_across_partitions(unusual_spark):
    df = unusual_spark.range(200).selectExpr(
        "id % 7 AS site", "id * id % 5 AS period", "id"
    )
    expected_df = df.select(
        F.row_number().over(Window.orderBy("site", F.desc("period"), F.desc("id"))), "*"
    )
    numbered_df = with_row_numbers(df, "site", F.desc("period"), F.desc("id"))
    assert_rows_equal(numbered_df, expected_df.collect())
    assert max(get_partition_sizes(numbered_df)) < 50


def test_quantiles_are_exact(spark):
    rng = np.random.default_rng(1)
    groups = {
        "single": [5.0],
        "far apart": [0.0, 1e12],
        "mostly zero": [0.0] * 90 + [3.0] * 11,
        "one block": 1e9 + rng.integers(0, 50, 200),
        "spread": rng.lognormal(10, 4, 1000),
    }
    rows = [(key, float(value)) for key in groups for value in groups[key]]
    df = spark.createDataFrame(rows, "key string, value double")
    quantiles = {"least": 0.0, "median": 0.5, "p90": 0.9, "greatest": 1.0}
    expected = [
        (key, *np.quantile(groups[key], list(quantiles.values())).tolist())
        for key in groups
    ]
    assert_rows_equal(
        exact_quantiles(df.groupBy("key", "value").count(), ["key"], quantiles),
        expected,
    )


def test_range_partition_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 200)
    for count in (
        spark.sparkContext.defaultParallelism * rows_per_core
        for rows_per_core in (200, 2000)
    ):
        df = spark.range(count, numPartitions=1).selectExpr("'hot' AS key", "id")
        sizes_df = (
            skew.repartition_by_balanced_ranges(df, "key", "id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        max_size, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
        assert max_size < 400 and total_rows == count


@pytest.mark.parametrize("count", [0, 2400])
def test_repartition_is_skipped_when_all_partitions_are_small(
    spark, monkeypatch, count
):
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 200)
    df = spark.range(count, numPartitions=4).selectExpr("id % 100 AS key", "id")
    assert skew.repartition_if_oversized(df, ["key"], "id") is df


def test_oversized_partition_is_split_with_keys_colocated(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_RANGE", 200)
    for count in (1000, 10_000):
        df = spark.range(count, numPartitions=1).selectExpr("id DIV 4 AS key", "id")
        repartitioned_df = skew.repartition_if_oversized(df, ["key"], "id")
        sizes = get_partition_sizes(repartitioned_df)
        assert max(sizes) < 400 and sum(sizes) == count
        assert (
            repartitioned_df.select("key", F.spark_partition_id()).distinct().count()
            == count // 4
        )
