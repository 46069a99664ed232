import random
import statistics
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wetlane.operators.columns import create_literal_df
from wetlane.operators.components import connected_components
from wetlane.operators.dates import date_filter
from wetlane.operators.joins import lookup_join, prefilter_by_keys, salted_join
from wetlane.operators.numbering import (
    exact_median,
    add_global_row_number,
    add_group_row_number,
)
from wetlane.operators.ranking import ascending

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows are identical and some keys and values are null."""
    return spark.range(0, 6000, numPartitions=12).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 13) END AS key",
        "CASE WHEN id % 2 = 0 THEN 5D WHEN id % 11 > 0 THEN double(hash(id) % 100) END AS value",
    )


def test_global_row_number_sorts_strings_with_nulls_last(spark):
    numbered_df = add_global_row_number(
        create_literal_df(spark, [["9"], [None], ["10"]], "id string"),
        ["id"],
        "n",
        first=5,
    )
    assert_same_rows(numbered_df, [(5, "10"), (6, "9"), (7, None)])


def test_global_row_number_matches_unpartitioned_window(skewed):
    expected = (
        F.row_number()
        .over(Window.orderBy(ascending("key", "value")))
        .cast("bigint")
        .alias("n")
    )
    assert_same_rows(
        add_global_row_number(skewed, ["key", "value"], "n"),
        skewed.select(expected, "*"),
    )


def test_global_row_number_spreads_duplicates_across_partitions(skewed):
    partition_sizes_df = (
        add_global_row_number(skewed, ["key", "value"], "n")
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert partition_sizes_df.agg(F.max("count")).first()[0] < skewed.count() / 4


def test_group_row_number_matches_partitioned_window(skewed):
    key_window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        F.count("*").over(key_window).alias("group_size"),
        F.row_number()
        .over(key_window.orderBy(ascending("value")))
        .cast("bigint")
        .alias("n"),
    )
    assert_same_rows(add_group_row_number(skewed, ["key"], ["value"], "n"), expected_df)


def test_row_numbering_handles_empty_input(skewed):
    assert add_global_row_number(skewed.where("false"), ["key"], "n").isEmpty()
    assert add_group_row_number(
        skewed.where("false"), ["key"], ["value"], "n"
    ).isEmpty()


def test_exact_median(skewed):
    groups = skewed.groupBy("key").agg(F.collect_list("value")).collect()
    expected = [(key, len(values), statistics.median(values)) for key, values in groups]
    assert_same_rows(exact_median(skewed, ["key"], "value"), expected)


def test_lookup_join_is_null_safe_and_rejects_mismatched_key_types(spark):
    df = create_literal_df(spark, [[1], [2], [None]], "key int")
    lookup_df = create_literal_df(
        spark, [(1, "one"), (None, "none")], "key int, label string"
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"]), [(1, "one"), (2, None), (None, "none")]
    )
    assert_same_rows(prefilter_by_keys(df, lookup_df, ["key"]), [(1,), (None,)])
    with pytest.raises(TypeError):
        lookup_join(df.selectExpr("bigint(key) AS key"), lookup_df, ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4), ("unused", 5)],
        "key string, n int",
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how),
        lookup_join(skewed, lookup_df, ["key"], how),
    )


def test_salted_join_spreads_hot_key_without_aqe(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(0, 200_000, numPartitions=40).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    joined_df = salted_join(
        df, spark.range(200_000).selectExpr("id AS key", "1 AS found"), ["key"]
    )
    partition_sizes = [
        size
        for _, size in joined_df.groupBy(F.spark_partition_id()).sum("found").collect()
    ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 50_000


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(450, 550)),
        (7777, 7777),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]

    components = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )

    actual_df = connected_components(
        create_literal_df(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        actual_df, [(node, min(component)) for node, component in components.items()]
    )


def test_connected_components_handles_empty_input(spark):
    assert connected_components(
        create_literal_df(spark, [], "a bigint, b bigint")
    ).isEmpty()


@pytest.mark.parametrize(
    "dates", [[], [None], [date(2026, 1, 5)], [date(1, 1, 1), None]]
)
def test_date_filter(spark, dates):
    df = create_literal_df(
        spark, [[date(1, 1, 1)], [date(2026, 1, 5)], [None]], "day date"
    )
    assert_same_rows(df.where(date_filter("day", dates)), [(day,) for day in dates])
