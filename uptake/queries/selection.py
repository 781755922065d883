"""Chi-square feature selection and drift detection between training and scoring data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from uptake.insurance import FEATURES, LABEL, MEASURES, RECIPE
from uptake.operators.chi_square import chi_square, mark_selected, value_counts
from uptake.operators.columns import map_indices_to_names
from uptake.operators.drift import (
    detect_drift,
    count_refit_mismatches,
    count_unseen_values,
)
from uptake.operators.preparation import Preparation
from uptake.operators.sampling import prevalence_aggregates
from uptake.queries.inputs import (
    derived_policyholders,
    valid_deliveries,
    valid_policyholders,
    valid_prospects,
)

_CHI_SQUARE_COLUMNS = ("feature", "statistic", "dof", "p_value")


def chi_square_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each derived feature for independence from the response."""
    counts = value_counts(derived_policyholders(spark, data_dir), RECIPE.outputs, LABEL)
    return map_indices_to_names(chi_square(counts), RECIPE.outputs).select(
        *_CHI_SQUARE_COLUMNS
    )


def chi_square_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run chi-square tests within each region and flag the selected features."""
    features = [name for name in RECIPE.outputs if name != "region_code"]
    group_cols = ["region_code"]
    counts = value_counts(
        derived_policyholders(spark, data_dir), features, LABEL, group_cols
    )
    test_results = mark_selected(chi_square(counts, group_cols))
    return map_indices_to_names(test_results, features).select(
        *group_cols, *_CHI_SQUARE_COLUMNS, "is_selected"
    )


def response_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chi-square contingency table of observed and expected responses per value."""
    df = valid_policyholders(spark, data_dir)
    bounds, totals = RECIPE.fit_bounds_with(df, *prevalence_aggregates(LABEL))
    derived = RECIPE.derive(df, bounds)
    prevalence = totals.prevalence or 0.0
    counts = map_indices_to_names(
        value_counts(derived, RECIPE.outputs, LABEL), RECIPE.outputs
    )
    return counts.withColumnRenamed("value", "feature_value").withColumns(
        {
            "response_rate": col("positives") / col("n_rows"),
            "expected_positives": col("n_rows") * prevalence,
        }
    )


def scoring_drift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each derived feature for distribution drift between policyholders and prospects."""
    training = valid_policyholders(spark, data_dir)
    scoring = valid_deliveries(spark, data_dir)
    bounds = RECIPE.fit_bounds(training)
    training = RECIPE.derive(training, bounds)
    scoring = RECIPE.derive(scoring, bounds)
    return detect_drift(training, scoring, RECIPE.outputs)


def unseen_scoring_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scoring values that are unseen categories or fall outside the training range."""
    training = valid_policyholders(spark, data_dir)
    scoring = valid_deliveries(spark, data_dir)
    categorical_cols = [name for name in FEATURES if name not in MEASURES]
    unseen_counts = count_unseen_values(training, scoring, categorical_cols, MEASURES)
    return unseen_counts.withColumnRenamed("n_rows", "n_deliveries")


def refit_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prospects whose features change when bounds and encodings are refit on prospects."""
    fitted = Preparation.fit(
        valid_policyholders(spark, data_dir), RECIPE, LABEL, max_p_value=None
    )
    # Duplicates do not affect bounds or encodings, so the refit skips the deduplication shuffle.
    refitted = fitted.refit(valid_prospects(spark, data_dir))
    audit = count_refit_mismatches(fitted, refitted, valid_deliveries(spark, data_dir))
    return audit.withColumnRenamed("n_rows", "n_deliveries")
