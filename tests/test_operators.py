"""Test the generic operators against standard windows, joins and brute-force implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    when,
    zeroifnull,
)

from feeledger.operators.components import with_connected_component
from feeledger.operators.frequent import find_frequent_values
from feeledger.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    chunked_cross_join,
    lookup_join,
    salted_join,
)
from feeledger.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
    with_skew_aware_running_aggregates,
)
from feeledger.sources.settings import session_settings
from tests.support import connected_components, get_physical_plan, collect_sorted


def make_skewed_df(spark, num_rows: int = 6000):
    """Build a DataFrame where half the rows have key 0 and a few have a null key."""
    id_col = col("id")
    key = when(id_col % 2 == 0, 0).when(id_col % 101 != 0, id_col % 500)
    value = nullif(id_col * 7 % 13, lit(3))
    return spark.range(num_rows, numPartitions=10).select(
        id_col, key.alias("key"), value.alias("value")
    )


@pytest.mark.parametrize("series", [["key"], []])
def test_running_aggregates_match_window_functions(spark, as_if_large, series):
    df, value = make_skewed_df(spark), col("value")
    window = Window.partitionBy(*series).orderBy("id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    running_total = zeroifnull(F.sum(value).over(preceding))
    expected = df.select(
        "*", running_total, F.max(value).over(preceding), F.min("id").over(following)
    )
    actual = with_running_aggregates(
        df,
        series,
        ["id"],
        a=sum_before(value),
        b=max_before(value),
        c=min_after(col("id")),
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_skew_aware_aggregates_split_and_materialize_only_hot_keys(spark, as_if_large):
    df, value = make_skewed_df(spark), col("value")
    preceding = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    actual = with_skew_aware_running_aggregates(
        df, df, ["key"], ["id"], total=sum_before(value)
    )
    assert collect_sorted(actual) == collect_sorted(
        df.select("*", zeroifnull(F.sum(value).over(preceding)))
    )
    assert len(actual.inputFiles()) > 1
    assert collect_sorted(
        spark.read.parquet(*actual.inputFiles()).groupBy("key").count()
    ) == [(0, 3000)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(600).select(
        (col("id") % 300).cast("int").alias("key"), col("id").alias("found")
    )
    assert collect_sorted(salted_join(df, lookup_df, ["key"], how)) == collect_sorted(
        df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("shape", ["exact copies", "one split"])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, shape):
    df = (
        make_skewed_df(spark).select("key")
        if shape == "exact copies"
        else make_skewed_df(spark).coalesce(1)
    )
    joined_df = salted_join(df, spark.range(500).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_lookup_join_broadcasts_only_within_size_limit(spark, as_if_large):
    def get_join_plan(text_length: int) -> str:
        lookup_df = spark.range(10).select(
            col("id").alias("key"), repeat(lit("x"), text_length).alias("text")
        )
        return get_physical_plan(lookup_join(make_skewed_df(spark), lookup_df, ["key"]))

    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "5000"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


@pytest.mark.parametrize("entries", [0, 2500])
def test_chunked_cross_join_returns_cartesian_product(spark, as_if_large, entries):
    joined_df = chunked_cross_join(spark.range(3).toDF("row"), spark.range(entries))
    assert collect_sorted(joined_df) == [
        (row, entry) for row in range(3) for entry in range(entries)
    ]


def test_finds_frequent_values_in_high_cardinality_columns(spark):
    id_col = col("id")
    df = spark.range(200_000).select(
        when(id_col % 100 == 0, -1)
        .when(id_col % 250 == 1, -2)
        .otherwise(id_col)
        .alias("a"),
        id_col.alias("b"),
    )
    ((column, value, estimated_count, total_count),) = find_frequent_values(
        df, 0.01
    ).collect()
    assert (column, value, total_count) == ("a", -1, 200_000)
    assert 2000 <= estimated_count < 3000


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2000, 2500)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    labelled_df = with_connected_component(
        spark.range(3500), "id", spark.createDataFrame(edges, "a bigint, b bigint")
    )
    labels = dict(labelled_df.select("id", "component").collect())
    expected_components = connected_components(range(3500), edges)
    sizes = Counter(labels.values())
    assert all(
        labels[node] in members and sizes[labels[node]] == len(members)
        for node, members in expected_components.items()
    )
