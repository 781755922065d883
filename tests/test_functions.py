"""Tests for column expressions against hand-computed values."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, corr, lit, sort_array

from uptake.execution import create_small_df
from uptake.functions import metrics
from uptake.functions.coding import encode_category, sort_categories, coerce_integer
from uptake.functions.features import Bounds, bucket_fixed_width, minmax_scale
from uptake.functions.randomness import poisson, uniform
from uptake.functions.statistics import chi_square_tail, collect_if_within_limit
from uptake.functions.timestamps import utc_date
from uptake.operators.vectors import assemble_vector


def evaluate_expression(spark, expression, values, data_type="long"):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def test_coerce_integer_truncates_toward_zero(spark):
    texts = [
        "28",
        "28.0",
        "28.9",
        "-28.9",
        " +07. ",
        "0.99999999999999999999",
        "9" * 15,
    ]
    numbers = evaluate_expression(spark, coerce_integer(col("x")), texts, "string")
    assert numbers == [28, 28, 28, -28, 7, 0, 10**15 - 1]


def test_coerce_integer_returns_null_for_invalid_input(spark):
    texts = [None, "", " ", ".5", "1e3", "1 2", "1\n", "\t1", "٣", "NaN", "9" * 16]
    assert evaluate_expression(spark, coerce_integer(col("x")), texts, "string") == [
        None
    ] * len(texts)


def test_encode_category_requires_exact_match(spark):
    encoded = encode_category(col("x"), ("No", "Yes"))
    values = ["Yes", "No", "yes", "No ", None]
    assert evaluate_expression(spark, encoded, values, "string") == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_sort_categories_puts_zero_first():
    assert sort_categories([4, -2, 2, 0]) == (0, -2, 2, 4)
    assert sort_categories([3, -1]) == (-1, 3)


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([2630, 24327, 42507, 145414], [0, 30, 55, 200]),
        ([5, 5], [100, 100]),
        ([0, 97], [0, 199]),
    ],
)
def test_minmax_scale_matches_mllib(spark, values, expected):
    bounds = Bounds(min(values), max(values))
    assert (
        evaluate_expression(spark, minmax_scale(col("x"), bounds, 200), values)
        == expected
    )
    vectors_df = create_small_df(spark, [(v,) for v in values], "x long").select(
        assemble_vector(["x"])
    )
    scaler = MinMaxScaler(inputCol="features", outputCol="scaled", max=200).fit(
        vectors_df
    )
    scaled_df = scaler.transform(vectors_df).select(
        vector_to_array("scaled")[0].cast("long")
    )
    assert [row[0] for row in scaled_df.collect()] == expected


def test_minmax_scale_does_not_clip(spark):
    scaled = minmax_scale(col("x"), Bounds(0, 400), 200)
    assert evaluate_expression(spark, scaled, [-3, 1000, None]) == [-1, 500, None]


def test_fixed_width_buckets_truncate_toward_zero(spark):
    ages = [20, 29, 30, 77, -15, 2**62 + 5]
    decades = evaluate_expression(spark, bucket_fixed_width(col("x"), 10), ages)
    assert decades == [20, 20, 30, 70, -10, 2**62 - 4]


@pytest.mark.parametrize(
    ("statistic", "dof", "expected"),
    [
        (50 / 3, 1, math.erfc(math.sqrt(25 / 3))),
        (3.0, 2, math.exp(-1.5)),
        (0.0, 5, 1.0),
        (1e13, 3, 0.0),
        (1e10, 10**10, 0.5),
    ],
)
def test_chi_square_tail(spark, statistic, dof, expected):
    [p_value] = evaluate_expression(
        spark, chi_square_tail(col("x"), lit(dof)), [statistic], "double"
    )
    assert p_value == pytest.approx(expected, rel=1e-4)


def test_collect_returns_exact_values_within_limit_and_null_above(spark):
    df = spark.range(50_004, numPartitions=5).selectExpr(
        "id < 4 AS is_few", f"id + {2**62} AS x"
    )
    collected = dict(
        df.groupBy("is_few").agg(sort_array(collect_if_within_limit("x", 4))).collect()
    )
    assert collected == {True: [2**62 + offset for offset in range(4)], False: None}


def test_metrics_from_confusion_matrix_counts(spark):
    counts_df = create_small_df(
        spark, [(3, 2, 1, 4), (0, 0, 0, 5)], "tp long, fp long, fn long, tn long"
    )
    metric_fns = (
        metrics.precision,
        metrics.recall,
        metrics.balanced_accuracy,
        metrics.weighted_f1,
    )
    mixed, only_negatives = counts_df.select(
        *(metric_fn() for metric_fn in metric_fns)
    ).collect()
    assert tuple(mixed) == pytest.approx((0.6, 0.75, 0.708333, 0.703030), abs=1e-6)
    assert tuple(only_negatives) == (None, None, None, 1.0)


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 3, 1, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
    ]
    dates = evaluate_expression(spark, utc_date("x"), timestamps, "timestamp")
    assert dates == [date(2025, 3, 1), date(1969, 12, 31)]


@pytest.mark.parametrize("mean", [0.15, 0.5, 12.0])
def test_poisson_draws_match_expected_distribution(spark, mean):
    n = 200_000
    counts = dict(spark.range(n).groupBy(poisson("id", mean, "test")).count().collect())
    for k in range(20):
        expected = n * math.exp(-mean) * mean**k / math.factorial(k)
        assert abs(counts.get(k, 0) - expected) <= 5 * math.sqrt(expected) + 1


def test_uniform_draws_are_uncorrelated_across_steps_seeds_and_keys(spark):
    draw = uniform("id", "a")
    others = [
        uniform("id", "b"),
        uniform("id", "a", seed=43),
        uniform(col("id") + 1, "a"),
        "id",
    ]
    correlations = (
        spark.range(250_000).agg(*(corr(draw, other) for other in others)).first()
    )
    assert max(map(abs, correlations)) < 0.01
