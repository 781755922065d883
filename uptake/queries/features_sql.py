"""DuckDB reference queries for ``uptake.queries.features``."""

from uptake.queries.inputs_sql import (
    DELIVERIES_CTE,
    DERIVED_FEATURE_NAMES,
    POLICYHOLDERS_CTE,
    SCORING_CTE,
    TEN,
    TRAINING_CTE,
    chi_square_sql,
    encode_categories_sql,
    derive_features_sql,
    unpivot_sql,
)


def feature_tests_sql(table: str) -> str:
    """Build SQL for a chi-square test of each feature derived from an encoded, labelled table."""
    return chi_square_sql(
        unpivot_sql(derive_features_sql(table, table), DERIVED_FEATURE_NAMES),
        "feature",
        "response",
    )


def categories_sql(table: str) -> str:
    """Build SQL listing distinct values in index order for derived features with at most four."""
    distinct_values = f"(SELECT DISTINCT feature, v FROM {unpivot_sql(derive_features_sql(table, table), DERIVED_FEATURE_NAMES)})"
    return f"""(
        SELECT feature, coalesce(list(v ORDER BY v <> 0, v) FILTER (v IS NOT NULL), []) AS seen
        FROM unnest({DERIVED_FEATURE_NAMES}) AS names(feature) LEFT JOIN {distinct_values} USING (feature)
        GROUP BY feature HAVING count(v) <= 4)"""


def indexed_features_sql(table: str, fit_table: str) -> str:
    """Build SQL for the derived and indexed features of an encoded table, in long format."""
    return f"""(
        SELECT * REPLACE (coalesce(list_position(seen, v) - 1, len(seen), v) AS v)
        FROM {unpivot_sql(derive_features_sql(table, fit_table), DERIVED_FEATURE_NAMES)}
        LEFT JOIN {categories_sql(fit_table)} USING (feature))"""


def prepared(table: str, keys: str, fit_table: str, selection_table: str) -> str:
    """Build SQL for ``keys`` and the nine preprocessed features; unselected features are null."""
    feature_exprs = [
        f"max(v) FILTER (feature = '{name}' AND is_selected) AS {name}"
        for name in DERIVED_FEATURE_NAMES
    ]
    return f"""
        SELECT {keys}, {", ".join(feature_exprs)}
        FROM {indexed_features_sql(table, fit_table)} LEFT JOIN {feature_tests_sql(selection_table)} USING (feature)
        GROUP BY ALL"""


def _label_and_weight_sql(fit_table: str) -> str:
    return f"response AS label, abs(response - (SELECT avg(response) FROM {fit_table})) AS weight"


_FEATURE_POSITION = f"list_position({DERIVED_FEATURE_NAMES}, feature)"

CATEGORY_CODES = f"""
SELECT id, gender, vehicle_age, vehicle_damage,
       CASE WHEN gender IS NULL THEN 'gender'
            WHEN vehicle_age IS NULL THEN 'vehicle_age'
            WHEN vehicle_damage IS NULL THEN 'vehicle_damage' END AS first_uncoded
FROM {encode_categories_sql("policyholders")}
"""

SCALED_PREMIUMS = f"""
WITH {POLICYHOLDERS_CTE}
SELECT id, holders.annual_premium, scaled.annual_premium AS scaled_premium
FROM holders JOIN {derive_features_sql("holders", "holders")} AS scaled USING (id)
"""

COMBINED_FLAGS = f"""
WITH {POLICYHOLDERS_CTE}
SELECT id, previously_insured, vehicle_damage,
       4 * vehicle_damage - 2 * previously_insured AS insured_and_damage
FROM holders
"""

AGE_DECADES = f"WITH {POLICYHOLDERS_CTE} SELECT id, age, age // 10 * 10 AS age_decade FROM holders"

DERIVED_FEATURES = f"WITH {POLICYHOLDERS_CTE} SELECT * FROM {derive_features_sql('holders', 'holders')}"

FEATURE_ARRAYS = f"""
WITH {POLICYHOLDERS_CTE} SELECT id, response::DOUBLE AS label, [{TEN}]::DOUBLE[] AS features FROM holders
"""

FITTED_PREPARATION = f"""
WITH {POLICYHOLDERS_CTE},
verdicts AS (
    SELECT feature, coalesce(is_selected, false) AS is_selected
    FROM unnest({DERIVED_FEATURE_NAMES}) AS names(feature) LEFT JOIN {feature_tests_sql("holders")} USING (feature))
SELECT feature,
       if(feature = 'annual_premium', (SELECT min(annual_premium) FROM holders), NULL) AS scale_min,
       if(feature = 'annual_premium', (SELECT max(annual_premium) FROM holders), NULL) AS scale_max,
       is_selected,
       if(is_selected, count_if(is_selected) OVER (ORDER BY {_FEATURE_POSITION}) - 1, NULL)::INT AS slot,
       if(is_selected, array_to_string(seen, ','), NULL) AS categories
FROM verdicts LEFT JOIN {categories_sql("holders")} USING (feature)
"""

# The columns of ``prepare_training`` that do not depend on random sampling.
TRAINING_FEATURES = f"""
WITH {TRAINING_CTE}
{prepared("training", f"line_no, {_label_and_weight_sql('training')}", "training", "training")}
"""

# Expected output of ``prepare_training_split_first``. Needs a ``sides`` table with each id's split.
SPLIT_FIRST_FEATURES = f"""
WITH {POLICYHOLDERS_CTE}, fitted AS (FROM holders WHERE id IN (SELECT id FROM sides WHERE side = 'training'))
{prepared("holders", f"id, {_label_and_weight_sql('fitted')}", "fitted", "fitted")}
"""

REFITTED_SCORING_FEATURES = f"""
WITH {TRAINING_CTE}, {SCORING_CTE} {prepared("scoring", "line_no", "scoring", "training")}
"""

FITTED_PROSPECT_FEATURES = f"""
WITH {POLICYHOLDERS_CTE}, {DELIVERIES_CTE} {prepared("deliveries", "delivery_id, id", "holders", "holders")}
"""

ALIGNED_PROSPECT_FEATURES = f"""
WITH {POLICYHOLDERS_CTE}, {DELIVERIES_CTE}
SELECT delivery_id, coalesce(list(v::DOUBLE ORDER BY {_FEATURE_POSITION}) FILTER (is_selected), []) AS features
FROM {unpivot_sql(derive_features_sql("deliveries", "holders"), DERIVED_FEATURE_NAMES)}
LEFT JOIN {feature_tests_sql("holders")} USING (feature)
GROUP BY delivery_id
"""
