"""DuckDB batch reference queries for the final results of ``uptake.queries.feeds``."""

from uptake.insurance import SCORING_HEADER
from uptake.queries.features_sql import feature_tests_sql
from uptake.queries.inputs_sql import (
    CONFUSION_AGGREGATES,
    VALID_PREDICTIONS_CTE,
    DELIVERIES_CTE,
    FEATURES,
    POLICYHOLDERS_CTE,
    NINE,
    RATIO_METRIC_EXPRS,
    SCORING_CTE,
    TRAINING_CTE,
    derive_features_sql,
    unpivot_sql,
    summary_stats_sql,
)

FILE_LINE_COUNTS = f"""
WITH {SCORING_CTE}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (line_text = '{SCORING_HEADER}') AS n_headers,
       count(annual_premium) AS n_accepted, n_lines - n_headers - n_accepted AS n_rejected,
       coalesce(sum(annual_premium), 0)::BIGINT AS premium_sum
FROM scoring_lines LEFT JOIN scoring USING (line_no, file_name) GROUP BY file_name
"""

PREPARED_DELIVERIES = f"""
WITH {POLICYHOLDERS_CTE}, {DELIVERIES_CTE},
flagged AS (
    SELECT *, annual_premium < (SELECT min(annual_premium) FROM holders)
              OR annual_premium > (SELECT max(annual_premium) FROM holders) AS out_of_range
    FROM deliveries)
SELECT delivery_id, id, {NINE}, out_of_range FROM {derive_features_sql("flagged", "holders")}
"""

CURRENT_PROSPECTS = """
SELECT id, * EXCLUDE (id) FROM prospects WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC) = 1
"""

DAILY_SUMMARIES = f"""
WITH {DELIVERIES_CTE}
SELECT make_timestamp(epoch_us(updated_at))::DATE AS event_day, feature, {summary_stats_sql("n_deliveries")}
FROM {unpivot_sql("deliveries", FEATURES)} WHERE updated_at IS NOT NULL GROUP BY ALL
"""

WEEKLY_METRICS = f"""
WITH {VALID_PREDICTIONS_CTE},
windowed AS (
    SELECT *, make_timestamp(epoch_us(scored_at))::DATE - unnest(range(7))::INT AS window_start
    FROM (SELECT DISTINCT * FROM decided))
SELECT *, {RATIO_METRIC_EXPRS} FROM (SELECT model_name, window_start, {CONFUSION_AGGREGATES} FROM windowed GROUP BY ALL)
"""

LINE_FEATURE_TESTS = (
    f"WITH {TRAINING_CTE} SELECT * FROM {feature_tests_sql('training')}"
)

MATCHED_REPLIES = """
SELECT DISTINCT entry_id, reply_id, model_name, id, prediction, response,
       prediction = response AS is_right
FROM prediction_log JOIN offer_replies USING (id)
WHERE prediction IN (0, 1) AND response IN (0, 1)
  AND epoch_us(replied_at) - epoch_us(scored_at) BETWEEN 0 AND 720 * 3600000000
"""
