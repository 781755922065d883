"""DuckDB SQL equivalents of the queries in ``uptake.queries.predictions``."""

from uptake.queries.inputs_sql import (
    CONFUSION_AGGREGATES,
    VALID_PREDICTIONS_CTE,
    RATIO_METRIC_EXPRS,
)

_SCORED_CTE = (
    "scored AS (FROM prediction_log WHERE label IN (0, 1) AND score BETWEEN 0 AND 1)"
)
_IS_LATEST = """
    row_number() OVER (PARTITION BY model_name, id ORDER BY scored_at DESC, entry_id DESC) = 1"""
_WEIGHTED_F1 = """
    (if(tp + fn = 0, 0, (tp + fn) * 2 * tp / (2 * tp + fp + fn))
     + if(tn + fp = 0, 0, (tn + fp) * 2 * tn / (2 * tn + fp + fn)))
    / (tp + fp + fn + tn) AS weighted_f1"""


def _threshold_counts_sql(keys: str) -> str:
    return f"""(
        SELECT DISTINCT {keys}, score AS threshold,
               count(*) FILTER (label = 1) OVER downward AS tp,
               count(*) FILTER (label = 0) OVER downward AS fp,
               count(*) FILTER (label = 1) OVER whole AS positives,
               count(*) FILTER (label = 0) OVER whole AS negatives
        FROM scored
        WINDOW whole AS (PARTITION BY {keys}),
               downward AS (PARTITION BY {keys} ORDER BY score DESC))"""


CONFUSION_COUNTS = f"WITH {VALID_PREDICTIONS_CTE} SELECT model_name, {CONFUSION_AGGREGATES} FROM decided GROUP BY ALL"

MODEL_METRICS = (
    f"SELECT *, {RATIO_METRIC_EXPRS}, {_WEIGHTED_F1} FROM ({CONFUSION_COUNTS})"
)

PRECISION_AND_RECALL = (
    f"SELECT model_name, pos_precision, pos_recall FROM ({MODEL_METRICS})"
)

HARD_ROC_AUC = f"SELECT model_name, roc_auc FROM ({MODEL_METRICS})"

WEIGHTED_F1 = f"SELECT model_name, weighted_f1 FROM ({MODEL_METRICS})"

SEGMENT_METRICS = f"""
WITH {VALID_PREDICTIONS_CTE},
segmented AS (
    SELECT *, unnest(['region_code', 'policy_sales_channel']) AS dimension,
           unnest([region_code, policy_sales_channel]) AS v
    FROM decided)
SELECT *, {RATIO_METRIC_EXPRS}, {_WEIGHTED_F1}
FROM (SELECT model_name, dimension, coalesce(v::VARCHAR, 'unknown') AS segment, {CONFUSION_AGGREGATES}
      FROM segmented GROUP BY ALL)
"""

TRUE_POSITIVES = """
SELECT entry_id, model_name, id, region_code, policy_sales_channel
FROM prediction_log WHERE label = 1 AND prediction = 1
"""

MISCLASSIFIED_ENTRIES = f"""
WITH {VALID_PREDICTIONS_CTE}
SELECT DISTINCT entry_id, model_name, id, region_code, policy_sales_channel,
       if(label = 0, 'false_positive', 'false_negative') AS error_kind
FROM decided WHERE label <> prediction
"""

MODEL_PAIRS = f"""
WITH {VALID_PREDICTIONS_CTE},
latest AS (
    SELECT model_name, id, label = prediction AS hit
    FROM decided WHERE id IS NOT NULL QUALIFY {_IS_LATEST})
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_customers,
       count(*) FILTER (a.hit AND b.hit) AS both_right,
       count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right,
       count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM latest AS a JOIN latest AS b ON a.id = b.id AND a.model_name < b.model_name GROUP BY ALL
"""

REPLY_METRICS = f"""
WITH outcomes AS (
    SELECT DISTINCT entry_id, model_name, prediction, EXISTS (
        FROM offer_replies AS r
        WHERE r.id = e.id AND r.response = 1
          AND epoch_us(replied_at) - epoch_us(scored_at) BETWEEN 0 AND 720 * 3600000000
    )::INT AS label
    FROM prediction_log AS e WHERE e.label IS NULL AND id IS NOT NULL AND prediction IN (0, 1))
SELECT *, {RATIO_METRIC_EXPRS} FROM (SELECT model_name, {CONFUSION_AGGREGATES} FROM outcomes GROUP BY ALL)
"""

SCORE_ROC_AUC = f"""
WITH {_SCORED_CTE},
ranked AS (
    SELECT model_name, label,
           rank() OVER (PARTITION BY model_name ORDER BY score)
           + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
    FROM scored)
SELECT model_name,
       count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       (sum(midrank * label) - positives * (positives + 1) / 2)
       / nullif(positives * negatives, 0) AS roc_auc
FROM ranked GROUP BY model_name
"""

# The exact value that ``approx_roc_auc`` estimates, computed over all positive-negative pairs.
EXACT_MONTHLY_ROC_AUC = """
WITH scored AS (
    SELECT model_name, label, score,
           date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start
    FROM prediction_log WHERE label IN (0, 1) AND score BETWEEN 0 AND 1),
areas AS (
    SELECT model_name, month_start, avg((sign(p.score - n.score) + 1) / 2) AS area
    FROM scored AS p JOIN scored AS n USING (model_name, month_start)
    WHERE p.label = 1 AND n.label = 0 GROUP BY ALL)
SELECT model_name, month_start, sum(label)::BIGINT, sum(1 - label)::BIGINT, any_value(area)
FROM scored LEFT JOIN areas USING (model_name, month_start) GROUP BY ALL
"""

ROC_POINTS = f"""
WITH {_SCORED_CTE}
SELECT model_name, threshold, tp, fp, tp / nullif(positives, 0) AS true_positive_rate,
       fp / nullif(negatives, 0) AS false_positive_rate, tp / (tp + fp) AS pos_precision
FROM {_threshold_counts_sql("model_name")}
"""

BEST_THRESHOLDS = f"""
WITH {_SCORED_CTE}
SELECT model_name, region_code, threshold, tp, fp, positives - tp AS fn, negatives - fp AS tn,
       (tp / positives + tn / negatives) / 2 AS balanced_accuracy
FROM {_threshold_counts_sql("model_name, region_code")}
WHERE region_code IS NOT NULL AND positives > 0 AND negatives > 0
QUALIFY row_number() OVER (
    PARTITION BY model_name, region_code
    ORDER BY tp * negatives + tn * positives DESC, threshold DESC
) = 1
"""

DECILE_GAINS = f"""
WITH {_SCORED_CTE},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY score DESC, entry_id) AS i,
           count(*) OVER (PARTITION BY model_name) AS n
    FROM (SELECT DISTINCT * FROM scored)),
deciles AS (
    SELECT model_name, (1 + 10 * (i - 1) // n)::INT AS decile, count(*) AS n_entries,
           sum(label)::BIGINT AS positives, avg(score) AS mean_score, avg(label) AS response_rate
    FROM placed GROUP BY ALL)
SELECT *, sum(positives) OVER (PARTITION BY model_name ORDER BY decile)
          / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS cumulative_recall
FROM deciles
"""

CALL_LISTS = f"""
WITH latest AS (
    FROM prediction_log
    WHERE id IS NOT NULL AND policy_sales_channel IS NOT NULL AND score BETWEEN 0 AND 1
    QUALIFY {_IS_LATEST})
SELECT model_name, policy_sales_channel,
       row_number() OVER (
           PARTITION BY model_name, policy_sales_channel ORDER BY score DESC, id)::INT AS call_rank,
       id, score
FROM latest QUALIFY call_rank <= 100
"""

NUMBERED_PREDICTIONS = """
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY entry_id) AS id,
       prediction AS response
FROM (SELECT DISTINCT model_name, entry_id, prediction
      FROM prediction_log WHERE prediction IN (0, 1))
"""

CURRENT_PREDICTIONS = f"""
SELECT model_name, id, entry_id, scored_at, prediction
FROM prediction_log WHERE id IS NOT NULL AND prediction IN (0, 1) QUALIFY {_IS_LATEST}
"""
