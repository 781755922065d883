"""Test encoding, fitted preprocessing, sampling and the training sets built from them."""

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorIndexer
from pyspark.sql.functions import col, collect_list

from tests import made_up
from tests.helpers import assert_same_rows, run_duckdb_query
from uptake.execution import create_small_df
from uptake.insurance import LABELLED, RECIPE
from uptake.operators import sampling
from uptake.operators.columns import align_columns
from uptake.operators.preparation import Preparation, FeatureSpec, fit_categories
from uptake.operators.vectors import assemble_vector, unpack_vector
from uptake.plans.model import load_preparation, save_preparation
from uptake.queries import balance, features, features_sql, inputs, wide
from uptake.sources.tables import SCHEMAS, read_table

PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "tables", ["sample_dir", "odd_dir", "empty_dir"]
)


def assert_binomial(count, n, probability):
    assert abs(count - n * probability) <= 5 * math.sqrt(
        n * probability * (1 - probability)
    )


def assert_poisson(count, mean):
    assert abs(count - mean) <= 5 * math.sqrt(mean)


def test_strict_encoding_error_reports_invalid_column(spark):
    values = (1, *made_up.make_customer(vehicle_damage="yes").values(), 0)
    df = create_small_df(spark, [values], SCHEMAS["policyholders"])
    assert LABELLED.invalid_rows(df).first().invalid_column == "vehicle_damage"
    with pytest.raises(
        PySparkException, match="vehicle_damage holds the unlisted word 'yes'"
    ):
        LABELLED.encode(df, strict=True).collect()


def test_errors_report_missing_columns(spark):
    with pytest.raises(ValueError, match="inputs: premium"):
        FeatureSpec(("age",), scaled={"premium": 200})
    with pytest.raises(ValueError, match="missing columns: age"):
        align_columns(spark.range(1), ["age"], keep=["id"])


def test_category_indices_are_stable_for_scoring_and_change_on_refit(spark, tmp_path):
    data = [(-2, 0, 1, 0), (0, 0, 1, 0), (2, 50, 1, 1), (4, 100, 1, 1)] * 5
    df = create_small_df(spark, data, "flag long, amount long, noise long, y long")
    fitted = Preparation.fit(
        df, FeatureSpec(("flag", "amount", "noise"), scaled={"amount": 10}), "y"
    )
    assert fitted.selected == ("flag", "amount")
    assert fitted.categories == {"flag": (0, -2, 2, 4), "amount": (0, 5, 10)}
    save_preparation(spark, fitted, str(tmp_path))
    assert load_preparation(spark, str(tmp_path)) == fitted

    scoring_df = create_small_df(
        spark, [(1, 100, 4), (1, 900, 7)], "noise long, amount long, flag long"
    )

    def collect_vectors(preparation):
        return [
            list(row.features) for row in preparation.transform(scoring_df).collect()
        ]

    assert collect_vectors(fitted) == [[3, 2], [4, 3]]
    assert collect_vectors(fitted.refit(scoring_df)) == [[0, 0], [1, 1]]


def test_fifth_distinct_value_in_last_row_makes_column_continuous(spark):
    exprs = ["id", "IF(id = 4999, 9, id % 4) AS late", "id % 4 - 1 AS few"]
    df = spark.range(5_000).selectExpr(*exprs)
    assert fit_categories(df, df.columns) == {"few": (0, -1, 1, 2)}


def test_category_indices_match_mllib_vector_indexer(spark, sample_dir):
    slots_df = unpack_vector(inputs.wide_vectors(spark, sample_dir), 40)
    no_negative_zero_df = slots_df.withColumns(
        {name: col(name) + 0.0 for name in wide.SLOTS}
    )
    vectors = no_negative_zero_df.select(assemble_vector(wide.SLOTS))
    category_maps = (
        VectorIndexer(inputCol="features", maxCategories=4).fit(vectors).categoryMaps
    )
    expected = {
        f"slot_{slot}": sorted(indices, key=indices.get)
        for slot, indices in category_maps.items()
    }
    indexed_df = wide.index_categoricals(spark, sample_dir)
    assert indexed_df.schema["features"].metadata["categories"] == expected


def test_projected_vector_metadata_lists_selected_slots(spark, small_dir):
    selected_df = wide.select_features_fpr(spark, small_dir).where("is_selected")
    slots = wide.project_selected(spark, small_dir).schema["features"].metadata["slots"]
    assert slots == sorted(row.slot for row in selected_df.collect())


@PARAMETRIZE_DATASETS
def test_prepare_training_fits_preprocessing_on_all_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual_df = features.prepare_training(spark, data_dir)
    expected = run_duckdb_query(data_dir, features_sql.TRAINING_FEATURES)
    assert_same_rows(actual_df.select(*expected.column_names), expected)

    pdf = actual_df.toArrow().to_pandas()
    is_train_positive = (pdf.side == "training") & (pdf.label == 1)
    assert_binomial((pdf.side == "training").sum(), len(pdf), 0.7)
    assert_poisson(
        (pdf.copies[is_train_positive] - 1).sum(), 0.15 * is_train_positive.sum()
    )
    assert (pdf.copies[~is_train_positive] == 1).all()


@PARAMETRIZE_DATASETS
def test_split_first_fits_preprocessing_on_training_split_only(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = features.prepare_training_split_first(spark, data_dir).toArrow()
    split_assignments = actual.select(["id", "side"])
    expected = run_duckdb_query(
        data_dir, features_sql.SPLIT_FIRST_FEATURES, sides=split_assignments
    )
    assert_same_rows(actual.select(expected.column_names), expected)
    assert_binomial(actual["side"].to_pylist().count("check"), actual.num_rows, 0.3)


def test_training_sets_include_oversampled_rows_and_categorical_metadata(
    spark, small_dir
):
    datasets = inputs.prepare_export_training_sets(spark, small_dir)
    counts_df = datasets.training.union(datasets.check).groupBy("line_no").count()
    assert_same_rows(
        counts_df.toDF("line_no", "copies"), datasets.rows.select("line_no", "copies")
    )
    assert datasets.training.join(datasets.check, "line_no").isEmpty()
    assert list(datasets.feature_names) == [
        name for name in RECIPE.outputs if name in datasets.feature_names
    ]
    nominal_attrs = datasets.training.schema["features"].metadata["ml_attr"]["attrs"][
        "nominal"
    ]
    assert {datasets.feature_names[attr["idx"]] for attr in nominal_attrs} == set(
        datasets.preparation.categories
    )


def test_split_ratios_hold_across_subsets(spark, sample_dir):
    pdf = (
        balance.train_check_split(spark, sample_dir)
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    assert len(pdf) == read_table(spark, sample_dir, "policyholders").count()
    assert (pdf.tuning_side.isna() == (pdf.side == "check")).all()
    for subset in (pdf, pdf[pdf.response == 1], pdf[:3_000], pdf[-3_000:]):
        assert_binomial((subset.side == "training").sum(), len(subset), 0.7)
        assert_binomial(
            (subset.tuning_side == "validation").sum(), len(subset), 0.7 * 0.2
        )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: sampling.split(df, "id"),
        lambda df: sampling.oversample(df, "id", "response"),
        lambda df: sampling.sample_with_replacement(df, "id", 0.5),
    ],
)
def test_sampling_is_independent_of_row_order_and_other_rows(spark, odd_dir, draw):
    df = read_table(spark, odd_dir, "policyholders")
    subset_df = spark.createDataFrame(df.where("age > 30").orderBy("vintage").toArrow())
    assert_same_rows(draw(subset_df.repartition(7)), draw(df).where("age > 30"))


@PARAMETRIZE_DATASETS
def test_sampling_with_replacement_returns_responders_with_consecutive_draw_numbers(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    responders_df = read_table(spark, data_dir, "policyholders").where("response = 1")
    sampled_df = balance.sample_with_replacement(spark, data_dir)
    n_responders = responders_df.count()
    assert sampled_df.drop("draw_no").subtract(responders_df).isEmpty()
    draws = [
        row[1]
        for row in sampled_df.groupBy("id").agg(collect_list("draw_no")).collect()
    ]
    assert all(
        sorted(draw_nos) == list(range(1, len(draw_nos) + 1)) for draw_nos in draws
    )
    assert_poisson(sum(map(len, draws)), 0.5 * n_responders)
    assert_binomial(len(draws), n_responders, 0.3935)
    assert_binomial(sum(len(draw_nos) > 1 for draw_nos in draws), n_responders, 0.0902)


@PARAMETRIZE_DATASETS
def test_oversampling_keeps_all_rows_and_duplicates_only_responders(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    df = read_table(spark, data_dir, "policyholders")
    oversampled_df = balance.oversample_minority(spark, data_dir)
    assert_same_rows(oversampled_df.where("copy_no = 0").drop("copy_no"), df)
    duplicates_df = oversampled_df.where("copy_no > 0").drop("copy_no")
    responders_df = df.where("response = 1")
    assert duplicates_df.subtract(responders_df).isEmpty()
    assert_poisson(duplicates_df.count(), 0.15 * responders_df.count())


def test_oversampling_increases_total_weight_of_responders(spark, sample_dir):
    rows = balance.training_balance_report(spark, sample_dir).collect()
    report = {(row.side, row.label): row for row in rows}
    labelled_df = inputs.labelled_policyholders(spark, sample_dir)
    class_counts = dict(labelled_df.groupBy("response").count().collect())
    for label, count in class_counts.items():
        assert report["training", label].n_rows + report["check", label].n_rows == count
        assert report["check", label].weight == pytest.approx(
            1 - count / sum(class_counts.values())
        )
        assert report["check", label].n_with_copies == report["check", label].n_rows
    weight_ratio = (
        report["training", 1].total_weight / report["training", 0].total_weight
    )
    assert weight_ratio == pytest.approx(1.15, abs=0.06)
