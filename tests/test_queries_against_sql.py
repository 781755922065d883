"""Each query whose result SQL can state, on sample, odd, uniform and empty tables."""

from functools import partial

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, run_duckdb_query
from uptake.execution import run_concurrently
from uptake.queries import (
    balance,
    balance_sql,
    exports,
    exports_sql,
    features,
    features_sql,
    feeds,
    feeds_sql,
    predictions,
    predictions_sql,
    profiles,
    profiles_sql,
    selection,
    selection_sql,
    wide,
    wide_sql,
)

EXPECTED_SQL = {
    exports.ingest_csv_files: exports_sql.INGESTED_LINES,
    exports.validate_csv_lines: exports_sql.MALFORMED_LINES,
    exports.drop_header_rows: exports_sql.LINES_WITHOUT_HEADERS,
    exports.drop_identifier: exports_sql.FIELDS_WITHOUT_ID,
    exports.coerce_integers: exports_sql.COERCED_INTEGERS,
    exports.sequential_ids: exports_sql.RECORD_POSITIONS,
    features.encode_categories: features_sql.CATEGORY_CODES,
    features.minmax_scale: features_sql.SCALED_PREMIUMS,
    features.combine_features: features_sql.COMBINED_FLAGS,
    features.bucket_fixed_width: features_sql.AGE_DECADES,
    features.derive_features: features_sql.DERIVED_FEATURES,
    features.assemble_features: features_sql.FEATURE_ARRAYS,
    features.fit_preparation: features_sql.FITTED_PREPARATION,
    features.prepare_scoring: features_sql.REFITTED_SCORING_FEATURES,
    features.prepare_scoring_fitted: features_sql.FITTED_PROSPECT_FEATURES,
    features.align_columns: features_sql.ALIGNED_PROSPECT_FEATURES,
    profiles.describe_columns: profiles_sql.COLUMN_SUMMARIES,
    profiles.profile_by_region_and_class: profiles_sql.REGION_AND_CLASS_SUMMARIES,
    profiles.profile_training_file: profiles_sql.TRAINING_PROFILE,
    profiles.incremental_profile: profiles_sql.CUMULATIVE_FILE_PROFILES,
    profiles.center_columns: profiles_sql.CENTERED_FEATURES,
    profiles.covariance_matrix: profiles_sql.COVARIANCES,
    profiles.pearson_matrix: profiles_sql.CORRELATIONS,
    profiles.pearson_by_region: profiles_sql.REGION_CORRELATIONS,
    profiles.data_quality_report: profiles_sql.DATA_QUALITY,
    selection.chi_square_test: selection_sql.FEATURE_TESTS,
    selection.chi_square_by_region: selection_sql.REGION_FEATURE_TESTS,
    selection.response_contingency: selection_sql.RESPONSE_COUNTS,
    selection.scoring_drift_test: selection_sql.DRIFT_TESTS,
    selection.unseen_scoring_values: selection_sql.UNSEEN_VALUES,
    selection.refit_mismatch_audit: selection_sql.REFIT_MISMATCHES,
    balance.class_prevalence: balance_sql.PREVALENCES,
    balance.class_weights: balance_sql.CLASS_WEIGHTS,
    wide.describe_vector_slots: wide_sql.SLOT_SUMMARIES,
    wide.index_categoricals: wide_sql.INDEXED_VECTORS,
    wide.select_features_fpr: wide_sql.SLOT_TESTS,
    wide.project_selected: wide_sql.SELECTED_VECTORS,
    wide.pearson_matrix_wide: wide_sql.SLOT_CORRELATIONS,
    wide.correlated_feature_groups: wide_sql.CORRELATED_GROUPS,
    predictions.confusion_counts: predictions_sql.CONFUSION_COUNTS,
    predictions.evaluate_predictions: predictions_sql.MODEL_METRICS,
    predictions.precision_recall: predictions_sql.PRECISION_AND_RECALL,
    predictions.roc_auc: predictions_sql.HARD_ROC_AUC,
    predictions.weighted_f1: predictions_sql.WEIGHTED_F1,
    predictions.metrics_by_segment: predictions_sql.SEGMENT_METRICS,
    predictions.filter_class: predictions_sql.TRUE_POSITIVES,
    predictions.misclassified_entries: predictions_sql.MISCLASSIFIED_ENTRIES,
    predictions.compare_models: predictions_sql.MODEL_PAIRS,
    predictions.evaluate_against_replies: predictions_sql.REPLY_METRICS,
    predictions.roc_auc_scores: predictions_sql.SCORE_ROC_AUC,
    predictions.roc_curve: predictions_sql.ROC_POINTS,
    predictions.best_threshold: predictions_sql.BEST_THRESHOLDS,
    predictions.gains_by_decile: predictions_sql.DECILE_GAINS,
    predictions.top_customers_per_channel: predictions_sql.CALL_LISTS,
    predictions.write_predictions: predictions_sql.NUMBERED_PREDICTIONS,
    predictions.upsert_predictions: predictions_sql.CURRENT_PREDICTIONS,
    feeds.stream_ingest_csv: feeds_sql.FILE_LINE_COUNTS,
    feeds.stream_prepare_scoring: feeds_sql.PREPARED_DELIVERIES,
    feeds.stream_upsert_prospects: feeds_sql.CURRENT_PROSPECTS,
    feeds.stream_daily_profile: feeds_sql.DAILY_SUMMARIES,
    feeds.stream_rolling_metrics: feeds_sql.WEEKLY_METRICS,
    feeds.stream_chi_square: feeds_sql.LINE_FEATURE_TESTS,
    feeds.stream_match_replies: feeds_sql.MATCHED_REPLIES,
}


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_sql(
    spark, query, sample_dir, odd_dir, uniform_dir, empty_dir
):
    def check(data_dir):
        try:
            assert_same_rows(
                query(spark, data_dir), run_duckdb_query(data_dir, EXPECTED_SQL[query])
            )
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    folders = (sample_dir, odd_dir, uniform_dir, empty_dir)
    run_concurrently(spark, [partial(check, data_dir) for data_dir in folders])


@pytest.mark.parametrize(
    "other",
    [
        {"x": [1.0, 2.0]},
        {"x": [1.0, 2.0, 2.00001]},
        {"x": [1.0, 2.0, None]},
        {"x": [1, 2, 2]},
    ],
)
def test_the_comparison_notices_rows_values_nulls_and_types(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [2.0, 1.0, 2.0]}), pa.table(other))
