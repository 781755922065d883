"""Test range-partitioned running totals against standard window functions."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests.helpers import assert_same_rows, rows_of
from uptake.execution import create_small_df
from uptake.operators.ordering import (
    Order,
    RunningAggregate,
    add_row_numbers,
    running_totals,
)


def test_running_totals_match_window_functions(spark):
    rng = random.Random(1)
    scores = [0.5, 0.5, 0.0, -0.0, None, math.nan, math.inf, -math.inf, 5e-324, -5e-324]
    teams = ["a", "a", "b", None]
    data = [
        (rng.choice(teams), rng.choice([*scores, rng.random()]), key, key % 7 - 3)
        for key in rng.sample(range(10**6), 3_000)
    ]
    df = create_small_df(
        spark, data, "team string, score double, key long, x long"
    ).repartition(5)
    actual_df = running_totals(
        df,
        Order.of(df, -col("score"), "key"),
        added=RunningAggregate(col("x"), ["team"]),
        highest=RunningAggregate(col("key"), combine=F.max),
    )
    team_window = Window.partitionBy("team")
    global_window = Window.partitionBy()
    expected_df = df.withColumns(
        {
            "added": F.sum("x").over(team_window.orderBy(-col("score"), "key")),
            "added_total": F.sum("x").over(team_window),
            "highest": F.max("key").over(global_window.orderBy(-col("score"), "key")),
            "highest_total": F.max("key").over(global_window),
        }
    ).drop("score")
    assert_same_rows(actual_df.select(*expected_df.columns), expected_df)


def test_order_is_preserved_for_keys_beyond_double_precision(spark):
    data = [(2**62 + i // 3, -i) for i in range(900)]
    df = create_small_df(spark, data, "major long, minor long")
    numbered_df = add_row_numbers(df, Order.of(df, "major", "minor"), id=[])
    assert [row[2] for row in rows_of(numbered_df)] == list(range(1, 901))


def test_row_numbers_are_exact_with_range_boundaries_from_other_data(spark):
    df = spark.range(500, numPartitions=3)
    for other_df in (spark.range(0), spark.range(10_000, 10_050)):
        numbered_df = add_row_numbers(df, Order.of(other_df, "id"), position=[])
        assert rows_of(numbered_df) == [(key, key + 1) for key in range(500)]


@pytest.mark.parametrize(
    "score", ["IF(id % 3 = 0, 0.25D, id / 1e5)", "0.5D", "pow(0.999, id)"]
)
def test_ranges_stay_balanced_on_skewed_data(spark, score):
    df = spark.range(60_000, numPartitions=4).withColumn("score", expr(score))
    ranged_df = Order.of(df, "score", "id").with_ranges(df)
    max_range_size = (
        ranged_df.groupBy(ranged_df.columns[-1]).count().agg(F.max("count")).first()[0]
    )
    assert max_range_size < 60_000 / 16
