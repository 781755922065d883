"""DuckDB SQL equivalents of the queries in ``uptake.queries.profiles``."""

from uptake.queries.inputs_sql import (
    FEATURES,
    POLICYHOLDERS_CTE,
    TRAINING_CTE,
    CATEGORY_VALUES,
    encode_categories_sql,
    correlation_sql,
    unpivot_sql,
    snap_to_zero_sql,
    summary_stats_sql,
)

_COLUMNS = [*FEATURES, "response"]
_NON_REGION_FEATURES = [name for name in FEATURES if name != "region_code"]
_ALLOWED_VALUES = CATEGORY_VALUES | {"response": "[0, 1]"}
_PEARSON_R = correlation_sql("a.v", "b.v")


def _column_summaries_sql(table: str, count_alias: str) -> str:
    return f"""
        SELECT feature AS column_name, {summary_stats_sql(count_alias)}
        FROM unnest({_COLUMNS}) AS names(feature)
        LEFT JOIN {unpivot_sql(table, _COLUMNS)} USING (feature) GROUP BY ALL"""


def _pairs(table: str, join_key: str) -> str:
    unpivoted = unpivot_sql(table, FEATURES)
    return f"""(
        FROM (SELECT feature_a, unnest({FEATURES}) AS feature_b
              FROM unnest({FEATURES}) t(feature_a))
        LEFT JOIN (
            SELECT a.feature AS feature_a, b.feature AS feature_b,
                   {snap_to_zero_sql("covar_pop(a.v, b.v)", 1e-9)} AS covariance,
                   {snap_to_zero_sql(_PEARSON_R, 1e-9)} AS pearson_r,
                   {snap_to_zero_sql(f"{_PEARSON_R} * (count(*) - 1) / count(*)", 1e-9)} AS mixed_r
            FROM {unpivoted} AS a JOIN {unpivoted} AS b USING ({join_key}) GROUP BY ALL
        ) USING (feature_a, feature_b))"""


def _column_quality_sql(table: str, column: str) -> str:
    is_disallowed = (
        f"NOT list_contains({_ALLOWED_VALUES[column]}, {column})"
        if column in _ALLOWED_VALUES
        else "false"
    )
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null, count(*) FILTER ({is_disallowed}) AS n_unlisted,
               count(DISTINCT {column}) AS n_distinct
        FROM {table}"""


COLUMN_SUMMARIES = _column_summaries_sql(
    encode_categories_sql("policyholders"), "n_values"
)

REGION_AND_CLASS_SUMMARIES = f"""
WITH {POLICYHOLDERS_CTE}
SELECT region_code, response, feature, {summary_stats_sql("n_rows")}
FROM {unpivot_sql("holders", _NON_REGION_FEATURES)} GROUP BY ALL
"""

TRAINING_PROFILE = f"""
WITH {TRAINING_CTE},
matrix AS (
    SELECT feature_a AS column_name,
           {", ".join(f"max(mixed_r) FILTER (feature_b = '{name}') AS corr_{name}" for name in FEATURES)}
    FROM {_pairs("training", "line_no")} GROUP BY ALL)
SELECT * FROM ({_column_summaries_sql("training", "n_rows")}) LEFT JOIN matrix USING (column_name)
"""

CUMULATIVE_FILE_PROFILES = f"""
WITH {TRAINING_CTE},
files AS (SELECT file_name, min(line_no) AS opens FROM training_lines GROUP BY ALL)
SELECT upto.file_name, feature, {summary_stats_sql("n_rows")},
       {snap_to_zero_sql(correlation_sql("v", "response"), 1e-9)} AS response_r
FROM {unpivot_sql("training", FEATURES)} JOIN files USING (file_name)
JOIN files AS upto ON files.opens <= upto.opens
WHERE upto.file_name IN (SELECT file_name FROM training)
GROUP BY ALL
"""

CENTERED_FEATURES = f"""
WITH {POLICYHOLDERS_CTE}
SELECT id, {", ".join(f"{name} - avg({name}) OVER () AS {name}" for name in FEATURES)} FROM holders
"""

COVARIANCES = f"""
WITH {POLICYHOLDERS_CTE} SELECT feature_a, feature_b, covariance FROM {_pairs("holders", "id")}
"""

CORRELATIONS = f"""
WITH {POLICYHOLDERS_CTE} SELECT feature_a, feature_b, pearson_r, mixed_r FROM {_pairs("holders", "id")}
"""

REGION_CORRELATIONS = f"""
WITH {POLICYHOLDERS_CTE}, cells AS {unpivot_sql("holders", _NON_REGION_FEATURES)}
SELECT region_code, a.feature AS feature_a, b.feature AS feature_b, count(*) AS n_rows,
       {snap_to_zero_sql(_PEARSON_R, 1e-9)} AS pearson_r
FROM cells AS a JOIN cells AS b USING (id, region_code)
WHERE list_position({FEATURES}, a.feature) < list_position({FEATURES}, b.feature)
GROUP BY ALL
"""

DATA_QUALITY = " UNION ALL ".join(
    [_column_quality_sql("policyholders", column) for column in _COLUMNS]
    + [_column_quality_sql("prospects", column) for column in FEATURES]
)
