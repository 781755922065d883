"""DuckDB SQL equivalents of the queries in ``uptake.queries.selection``."""

from uptake.queries.features_sql import indexed_features_sql, feature_tests_sql
from uptake.queries.inputs_sql import (
    DELIVERIES_CTE,
    DERIVED_FEATURE_NAMES,
    FEATURES,
    POLICYHOLDERS_CTE,
    chi_square_sql,
    derive_features_sql,
    unpivot_sql,
    snap_to_zero_sql,
)

_DERIVED_POLICYHOLDERS = derive_features_sql("holders", "holders")
_UNPIVOTED_NON_REGION_FEATURES = unpivot_sql(
    _DERIVED_POLICYHOLDERS,
    [name for name in DERIVED_FEATURE_NAMES if name != "region_code"],
)

FEATURE_TESTS = f"WITH {POLICYHOLDERS_CTE} SELECT feature, statistic, dof, p_value FROM {feature_tests_sql('holders')}"

REGION_FEATURE_TESTS = f"""
WITH {POLICYHOLDERS_CTE}
SELECT * EXCLUDE (n_rows) FROM {chi_square_sql(_UNPIVOTED_NON_REGION_FEATURES, "region_code, feature", "response")}
"""

RESPONSE_COUNTS = f"""
WITH {POLICYHOLDERS_CTE}
SELECT feature, v AS feature_value, count(*) AS n_rows, sum(response)::BIGINT AS positives,
       avg(response) AS response_rate,
       count(*) * (SELECT avg(response) FROM holders) AS expected_positives
FROM {unpivot_sql(_DERIVED_POLICYHOLDERS, DERIVED_FEATURE_NAMES)} GROUP BY feature, v
"""

DRIFT_TESTS = f"""
WITH {POLICYHOLDERS_CTE}, {DELIVERIES_CTE},
cells AS (
    SELECT feature, v, 'training' AS origin FROM {unpivot_sql(_DERIVED_POLICYHOLDERS, DERIVED_FEATURE_NAMES)}
    UNION ALL
    SELECT feature, v, 'scoring' FROM {unpivot_sql(derive_features_sql("deliveries", "holders"), DERIVED_FEATURE_NAMES)})
SELECT feature, statistic, dof, p_value, {snap_to_zero_sql("sqrt(statistic / n_rows)", 1e-6)} AS cramers_v
FROM {chi_square_sql("cells", "feature", "origin")}
WHERE EXISTS (FROM holders) AND EXISTS (FROM deliveries)
"""

UNSEEN_VALUES = f"""
WITH {POLICYHOLDERS_CTE}, {DELIVERIES_CTE},
known AS (SELECT DISTINCT feature, v, true AS is_known FROM {unpivot_sql("holders", FEATURES)}),
ranges AS (SELECT feature, min(v) AS low, max(v) AS high FROM known GROUP BY ALL),
findings AS (
    SELECT feature, v AS feature_value,
           CASE WHEN is_known THEN NULL
                WHEN feature NOT IN ('age', 'annual_premium', 'vintage') THEN 'new_code'
                WHEN v < low THEN 'below_range'
                WHEN v > high THEN 'above_range' END AS finding
    FROM {unpivot_sql("deliveries", FEATURES)}
    LEFT JOIN known USING (feature, v) LEFT JOIN ranges USING (feature))
SELECT *, count(*) AS n_deliveries FROM findings WHERE finding IS NOT NULL GROUP BY ALL
"""

REFIT_MISMATCHES = f"""
WITH {POLICYHOLDERS_CTE}, {DELIVERIES_CTE},
gaps AS (
    SELECT feature, delivery_id, abs(a.v - b.v) AS gap
    FROM {indexed_features_sql("deliveries", "holders")} AS a
    JOIN {indexed_features_sql("deliveries", "deliveries")} AS b USING (delivery_id, feature))
SELECT feature, count(delivery_id) AS n_deliveries, count(*) FILTER (gap > 0) AS n_changed,
       coalesce(max(gap), 0) AS max_difference
FROM unnest({DERIVED_FEATURE_NAMES}) AS names(feature) LEFT JOIN gaps USING (feature) GROUP BY ALL
"""
