"""Test random forests on held-out accuracy and the exact decision tree against brute force."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests import made_up
from tests.helpers import assert_same_rows, run_duckdb_query, rows_of
from uptake.execution import settings
from uptake.functions.features import Bounds
from uptake.insurance import CATEGORY_VALUES, FEATURES, LABEL, RECIPE
from uptake.operators.decision_tree import fit_decision_tree
from uptake.operators.forest import ForestSettings, predict
from uptake.operators.preparation import FeatureSpec
from uptake.plans import experiments, prospect_scoring
from uptake.plans.model import ResponseModel
from uptake.plans.training import fit_model
from uptake.queries import (
    exports_sql,
    features_sql,
    feeds,
    inputs,
    models,
    selection_sql,
)
from uptake.queries.inputs_sql import (
    DELIVERIES_CTE,
    ELEMENTS_CTE,
    POLICYHOLDERS_CTE,
    SCORING_CTE,
    TEN,
    TRAINING_CTE,
)
from uptake.sources.prediction_files import read_predictions
from uptake.sources.reports import read_report
from uptake.sources.tables import read_table, stream_table
from uptake.streaming.prospects import ProspectPreparation

MIN_BALANCED_ACCURACY = 0.70


def to_pandas(df):
    return df.toArrow().to_pandas()


def get_distinct_keys(data_dir, cte, key, condition="true"):
    """Return the sorted distinct keys of the CTE rows that match ``condition``."""
    sql = f"WITH {cte} SELECT DISTINCT {key} FROM {cte.split()[0]} WHERE {condition}"
    return sorted(run_duckdb_query(data_dir, sql).column(0).to_pylist())


def balanced_accuracy(table):
    return np.mean(
        [(table.prediction[table.label == label] == label).mean() for label in (0, 1)]
    )


def assert_consistent_scores(table):
    assert table.score.between(0, 1).all()
    assert (table.prediction == (table.score > 0.5)).all()


def assert_reported_accuracy(spark, output_dir, report_name, scored_pdfs):
    reported = [
        row["roc_auc"] for row in read_report(spark, str(output_dir), report_name)
    ]
    assert sorted(reported) == pytest.approx(
        sorted(map(balanced_accuracy, scored_pdfs))
    )


def assert_follows_response_rates(
    data_dir, labelled_cte, unlabelled_cte, key, predicted
):
    """Assert that predictions track group response rates and match for identical feature values."""
    ctes = f"{labelled_cte}, {unlabelled_cte}"
    labelled_name = labelled_cte.split()[0]
    scored_join = f"{unlabelled_cte.split()[0]} JOIN predicted USING ({key})"
    group_rates_sql = f"""
        WITH {ctes}
        SELECT rate / (SELECT avg(response) FROM {labelled_name}), picked
        FROM (SELECT previously_insured, vehicle_damage, avg(response) AS rate
              FROM {labelled_name} GROUP BY ALL HAVING count(*) >= 1000)
        NATURAL JOIN (SELECT previously_insured, vehicle_damage, avg(prediction) AS picked
                      FROM {scored_join} GROUP BY ALL HAVING count(*) >= 1000)"""
    group_rates = rows_of(
        run_duckdb_query(data_dir, group_rates_sql, predicted=predicted)
    )
    assert min(positive_rate for lift, positive_rate in group_rates if lift > 2) >= 0.4
    assert (
        max(positive_rate for lift, positive_rate in group_rates if lift < 1 / 3) <= 0.1
    )
    distinct_counts_sql = f"WITH {ctes} SELECT count(DISTINCT prediction) FROM {scored_join} GROUP BY {TEN}"
    assert set(
        rows_of(run_duckdb_query(data_dir, distinct_counts_sql, predicted=predicted))
    ) == {(1,)}


def test_train_and_score_predicts_every_scoring_line(spark, sample_dir):
    result = models.train_and_score(spark, sample_dir).toArrow()
    line_nos = get_distinct_keys(sample_dir, SCORING_CTE, "line_no")
    assert rows_of(result.select(["id", "line_no"])) == list(
        enumerate(line_nos, start=1)
    )
    predicted = result.rename_columns({"response": "prediction"})
    assert_follows_response_rates(
        sample_dir, TRAINING_CTE, SCORING_CTE, "line_no", predicted
    )


def test_baseline_forest_meets_accuracy_threshold(spark, sample_dir, tmp_path):
    pdf = to_pandas(models.forest_fit(spark, sample_dir, str(tmp_path)))
    assert sorted(pdf.line_no) == get_distinct_keys(sample_dir, TRAINING_CTE, "line_no")
    assert_consistent_scores(pdf)
    assert balanced_accuracy(pdf[pdf.side == "check"]) >= MIN_BALANCED_ACCURACY
    assert_reported_accuracy(
        spark, tmp_path, "baseline_metrics", [pdf[pdf.side == "check"]]
    )
    malformed = run_duckdb_query(sample_dir, exports_sql.MALFORMED_LINES)[
        "input_name"
    ].to_pylist()
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/training")
    assert quarantine_df.count() == malformed.count("training")


def test_tuning_validates_ten_candidates_on_same_rows(spark, sample_dir, tmp_path):
    pdf = to_pandas(models.forest_tune(spark, sample_dir, str(tmp_path))).sort_values(
        "max_bins"
    )
    n_lines = len(get_distinct_keys(sample_dir, TRAINING_CTE, "line_no"))
    assert list(pdf.max_bins) == list(range(20, 30))
    assert (pdf.tp + pdf.fn).nunique() == (pdf.fp + pdf.tn).nunique() == 1
    assert (
        (pdf[["tp", "fp", "fn", "tn"]].sum(axis=1) / n_lines).between(0.12, 0.17).all()
    )
    assert list(pdf.index[pdf.is_best]) == [pdf.balanced_accuracy.idxmax()]
    assert pdf.balanced_accuracy.min() >= MIN_BALANCED_ACCURACY
    forest = ResponseModel.load(spark, f"{tmp_path}/model").forest
    assert [forest.getMaxBins()] == list(pdf.max_bins[pdf.is_best])
    holdout_df = predict(
        forest, inputs.prepare_export_training_sets(spark, sample_dir).check
    ).drop("features")
    assert_reported_accuracy(spark, tmp_path, "tuned_metrics", [to_pandas(holdout_df)])


@pytest.mark.parametrize(
    ("query", "wanted"),
    [
        (feeds.stream_score_prospects, "true"),
        (
            models.forest_predict,
            """id IS NOT NULL QUALIFY row_number()
               OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC) = 1""",
        ),
    ],
    ids=["stream", "batch"],
)
def test_prospects_are_scored_with_saved_model(spark, sample_dir, query, wanted):
    scores = query(spark, sample_dir).toArrow()
    expected = get_distinct_keys(sample_dir, DELIVERIES_CTE, "delivery_id", wanted)
    assert sorted(scores["delivery_id"].to_pylist()) == expected
    assert_consistent_scores(scores.to_pandas())
    assert_follows_response_rates(
        sample_dir, POLICYHOLDERS_CTE, DELIVERIES_CTE, "delivery_id", scores
    )


def test_loaded_model_reproduces_scores_and_invalid_prospects_are_quarantined(
    spark, odd_dir, tmp_path
):
    model_dir = str(tmp_path / "model")
    prospects_df = read_table(spark, odd_dir, "prospects")
    model = prospect_scoring.train(
        read_table(spark, odd_dir, "policyholders"), model_dir
    )
    actual_df = prospect_scoring.score(prospects_df, model_dir, str(tmp_path))
    deliveries_df = inputs.valid_deliveries(spark, odd_dir)
    expected_df = model.score(deliveries_df).join(actual_df, "delivery_id", "semi")
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop(
        "invalid_column"
    )
    assert_same_rows(
        quarantine_df, prospects_df.join(deliveries_df, "delivery_id", "anti")
    )


def test_forest_is_independent_of_input_partitioning(spark, odd_dir):
    df = inputs.valid_policyholders(spark, odd_dir)
    first, second = (
        fit_model(train_df, RECIPE, "id", LABEL)
        for train_df in (df, df.repartition(5, "age"))
    )
    assert rows_of(first.score(df)) == rows_of(second.score(df))


def test_forest_is_independent_of_cores_and_shuffle_partitions(spark, monkeypatch):
    df = spark.range(120_000).selectExpr(
        "id", "id % 97 AS x", "int(hash(id) % 200 > x) AS y"
    )
    scores = []
    for cores in (2, 5):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with settings(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            model = fit_model(
                df, FeatureSpec(("x",)), "id", "y", ForestSettings(trees=3)
            )
        scores.append(
            [score for _, score, _ in rows_of(model.score(df.limit(97)).drop("y"))]
        )
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_extreme_prospect_values_do_not_fail_jobs(spark, tmp_path):
    numeric_cols = [name for name in FEATURES if name not in CATEGORY_VALUES]
    overrides = [
        {name: value} for name in numeric_cols for value in (-(2**63), 2**63 - 1)
    ]
    prospects = [
        made_up.make_customer(delivery_id=i, id=i, **fields)
        for i, fields in enumerate(overrides)
    ]
    policyholders = made_up.make_edge_case_tables()["policyholders"]
    policyholders = [
        record | {"annual_premium": record["id"] % 50} for record in policyholders
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"prospects": prospects, "policyholders": policyholders}
    )
    for query in (models.forest_predict, feeds.stream_score_prospects):
        assert query(spark, data_dir).where("score BETWEEN 0 AND 1").count() == len(
            prospects
        )

    job = ProspectPreparation(
        spark, f"{tmp_path}/job", {"annual_premium": Bounds(0, 49)}
    )
    job.start(stream_table(spark, data_dir, "prospects")).awaitTermination()
    invalid_cols = [row.invalid_column for row in job.quarantine.read().collect()]
    assert sorted(invalid_cols) == ["annual_premium"] * 2 + ["previously_insured"] * 2
    assert job.results.read().count() == len(prospects) - 4


def test_feature_contributions_sum_to_score_and_favour_strongest_feature(
    spark, sample_dir
):
    pdf = to_pandas(models.explain_predictions(spark, sample_dir))
    contributions = pdf.filter(like="_effect")
    assert pdf.id.is_unique and len(contributions.columns) == 9
    np.testing.assert_allclose(
        pdf.base_score + contributions.sum(axis=1), pdf.score, atol=1e-9
    )
    assert pdf.base_score.unique() == pytest.approx([0.5], abs=0.05)
    assert contributions.abs().mean().idxmax() == "previously_insured_effect"


def test_saved_model_scores_later_files_excluded_from_training(
    spark, sample_dir, tmp_path
):
    pdf = to_pandas(
        models.apply_saved_model(spark, sample_dir, str(tmp_path))
    ).sort_values("line_no")
    is_holdout = """file_name IN (
        SELECT file_name FROM training_lines GROUP BY 1
        QUALIFY row_number() OVER (ORDER BY min(line_no) DESC) <= 3 * count(*) OVER () // 10)"""
    holdout, scoring = (
        pdf[pdf.input_name == name] for name in ("held_back", "scoring")
    )
    assert list(holdout.line_no) == get_distinct_keys(
        sample_dir, TRAINING_CTE, "line_no", is_holdout
    )
    assert list(scoring.line_no) == get_distinct_keys(
        sample_dir, SCORING_CTE, "line_no"
    )
    assert all(
        list(subset.id) == list(range(1, len(subset) + 1))
        for subset in (holdout, scoring)
    )
    assert_consistent_scores(pdf)
    assert (
        balanced_accuracy(holdout) >= MIN_BALANCED_ACCURACY
        and scoring.label.isna().all()
    )
    assert_reported_accuracy(spark, tmp_path / "held_back", "metrics", [holdout])
    written_df = read_predictions(spark, f"{tmp_path}/scoring")
    assert rows_of(written_df) == list(zip(scoring.id, scoring.prediction))
    n_fitted = ResponseModel.load(spark, f"{tmp_path}/model").preparation.n_rows
    assert n_fitted + len(holdout) == len(
        get_distinct_keys(sample_dir, TRAINING_CTE, "line_no")
    )


def test_exported_forest_reproduces_model_scores(spark, odd_dir, small_dir):
    model = fit_model(inputs.valid_policyholders(spark, small_dir), RECIPE, "id", LABEL)
    nodes = {
        (node.tree_no, node.node_no): node for node in model.export(spark).collect()
    }
    deliveries_df = inputs.valid_deliveries(spark, odd_dir)
    explanations = {
        row.delivery_id: row for row in model.explain(deliveries_df).collect()
    }

    def traverse_tree(tree_no, row, contributions):
        node = nodes[tree_no, 0]
        while node.split_feature:
            value = row[node.split_feature]
            if node.threshold is not None:
                goes_left = value <= node.threshold
            elif value in node.left_values + node.right_values:
                goes_left = value in node.left_values
            else:
                goes_left = node.unseen_go_left
            child = nodes[tree_no, node.left_node if goes_left else node.right_node]
            contributions[node.split_feature] += (child.score - node.score) / 20
            node = child
        return node.score

    for row in RECIPE.derive(deliveries_df, model.preparation.bounds).collect():
        contributions, actual = (
            dict.fromkeys(RECIPE.outputs, 0.0),
            explanations[row.delivery_id],
        )
        expected_score = np.mean(
            [traverse_tree(tree_no, row, contributions) for tree_no in range(20)]
        )
        assert expected_score == pytest.approx(actual.score)
        assert contributions == pytest.approx(
            {name: actual[f"{name}_effect"] for name in contributions}
        )


def test_tuned_forest_exports_twenty_full_binary_trees(spark, odd_dir):
    trees = to_pandas(models.export_forest(spark, odd_dir)).groupby("tree_no")
    assert len(trees) == 20 and trees.size().max() <= 63
    assert (trees.size() == 2 * trees.split_feature.count() + 1).all()


@pytest.mark.parametrize(
    ("label", "expected"), [("0", 0.0), ("1", 1.0), ("id % 2", 0.5)]
)
def test_forest_with_constant_feature_returns_constant_score(spark, label, expected):
    df = spark.range(2_000).selectExpr("id", "7L AS x", f"{label} AS y")
    model = fit_model(df, FeatureSpec(("x",)), "id", "y")
    [(score,)] = rows_of(model.score(df).select("score").distinct())
    assert score == pytest.approx(expected, abs=0.02)
    assert model.export(spark).where("split_feature IS NULL").count() == 20


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no usable labelled rows"):
        models.forest_fit(spark, empty_dir)


def test_feature_importance_ranks_strongest_feature_first(spark, sample_dir):
    pdf = to_pandas(
        models.forest_feature_importance(spark, sample_dir).orderBy("importance_rank")
    )
    feature_tests = run_duckdb_query(sample_dir, selection_sql.FEATURE_TESTS)
    statistics = dict(rows_of(feature_tests.select(["feature", "statistic"])))
    assert dict(zip(pdf.feature, pdf.statistic)) == pytest.approx(statistics)
    assert list(pdf.importance_rank) == list(range(1, 10))
    assert (
        pdf.importance.is_monotonic_decreasing
        and pdf.importance.sum() == pytest.approx(1)
    )
    assert pdf.feature.iloc[0] == max(statistics, key=statistics.get)


def test_every_fold_meets_accuracy_threshold(spark, sample_dir, tmp_path):
    pdf = to_pandas(models.forest_cross_validation(spark, sample_dir, str(tmp_path)))
    assert_reported_accuracy(
        spark, tmp_path, "fold_metrics", [fold for _, fold in pdf.groupby("fold_no")]
    )
    assert sorted(pdf.id) == get_distinct_keys(sample_dir, POLICYHOLDERS_CTE, "id")
    assert_consistent_scores(pdf)
    for fold in range(5):
        assert (pdf.fold_no == fold).mean() == pytest.approx(0.2, abs=0.011)
        assert balanced_accuracy(pdf[pdf.fold_no == fold]) >= MIN_BALANCED_ACCURACY


def test_cross_validation_has_no_label_leakage(spark, odd_dir):
    def score_first_fold(df):
        forest_settings = ForestSettings(trees=3)
        scores_df = experiments.cross_validate(
            df, RECIPE, "id", LABEL, folds=2, settings=forest_settings
        )
        return rows_of(scores_df.where("fold_no = 0").select("id", "score"))

    df = inputs.valid_policyholders(spark, odd_dir)
    original_scores = score_first_fold(df)
    is_flipped = col("id").isin([key for key, _ in original_scores]).cast("int")
    assert (
        score_first_fold(df.withColumn(LABEL, F.abs(col(LABEL) - is_flipped)))
        == original_scores
    )


def test_wide_vectors_are_all_scored(spark, sample_dir, tmp_path):
    pdf = to_pandas(models.forest_wide_vectors(spark, sample_dir, str(tmp_path)))
    assert_reported_accuracy(
        spark, tmp_path, "wide_metrics", [pdf[pdf.side == "check"]]
    )
    assert sorted(pdf.id) == get_distinct_keys(sample_dir, ELEMENTS_CTE, "id")
    assert ((pdf.side == "unlabelled") == ~pdf.label.isin([0, 1])).all()
    assert_consistent_scores(pdf)
    assert balanced_accuracy(pdf[pdf.side == "check"]) >= MIN_BALANCED_ACCURACY


def test_class_weights_handle_class_imbalance(spark, sample_dir):
    pdf = to_pandas(models.compare_imbalance_handling(spark, sample_dir)).set_index(
        "variant_name"
    )
    assert sorted(pdf.index) == ["both", "oversampling", "plain", "weights"]
    assert (pdf.tp + pdf.fn).nunique() == (pdf.fp + pdf.tn).nunique() == 1
    assert set(pdf.n_valid) == {
        len(get_distinct_keys(sample_dir, POLICYHOLDERS_CTE, "id"))
    }
    for variant in ("weights", "both"):
        assert (
            pdf.balanced_accuracy[variant] >= MIN_BALANCED_ACCURACY
            and pdf.tp[variant] >= pdf.tp["plain"]
        )


def test_feature_sets_are_evaluated_on_same_rows(spark, sample_dir):
    pdf = to_pandas(models.compare_feature_sets(spark, sample_dir)).set_index(
        "feature_set"
    )
    assert list(pdf.n_features[["coded", "derived", "projected"]]) == [10, 9, 3]
    assert pdf.n_features["selected"] <= 9
    assert (pdf.tp + pdf.fn).nunique() == (pdf.fp + pdf.tn).nunique() == 1
    assert pdf.balanced_accuracy.drop("projected").min() >= MIN_BALANCED_ACCURACY


def brute_force_tree(table):
    """Build a reference tree by evaluating every split at every node, using exact fractions."""
    n_positives = int(table[:, -1].sum())

    def compute_impurity(rows):
        positives = int(rows[:, -1].sum())
        weights = (
            positives * (len(table) - n_positives),
            (len(rows) - positives) * n_positives,
        )
        return Fraction(2 * weights[0] * weights[1], sum(weights))

    def build_subtree(node_no, rows):
        splits = [
            (
                compute_impurity(rows[values <= threshold])
                + compute_impurity(rows[values > threshold]),
                idx,
                threshold,
            )
            for idx, values in enumerate(rows.T[:-1] if node_no < 32 else [])
            for threshold in np.unique(values)[:-1].tolist()
        ]
        node_stats = (node_no, len(rows), int(rows[:, -1].sum()))
        if not splits or min(splits)[0] == compute_impurity(rows):
            return [(*node_stats, None, None)]
        _, idx, threshold = min(splits)
        goes_left = rows[:, idx] <= threshold
        children = build_subtree(2 * node_no, rows[goes_left]) + build_subtree(
            2 * node_no + 1, rows[~goes_left]
        )
        return [(*node_stats, RECIPE.outputs[idx], threshold), *children]

    return sorted(build_subtree(1, table))


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_decision_tree_matches_brute_force_search(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table = np.array(
        rows_of(run_duckdb_query(data_dir, features_sql.DERIVED_FEATURES))
    )[:, 1:]
    assert rows_of(models.grow_decision_tree(spark, data_dir)) == brute_force_tree(
        table
    )


def test_decision_tree_breaks_ties_by_first_feature_and_lowest_threshold(spark):
    df = spark.range(3).selectExpr(
        "5L AS constant", "id AS a", "id AS b", "id % 2 AS y"
    )
    tree = fit_decision_tree(df, ["constant", "a", "b"], "y", 1)
    assert rows_of(tree) == [
        (1, 3, 1, "a", 0),
        (2, 1, 0, None, None),
        (3, 2, 1, None, None),
    ]
    assert rows_of(fit_decision_tree(df, ["constant"], "y", 1)) == [
        (1, 3, 1, None, None)
    ]
