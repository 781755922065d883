"""DuckDB SQL fragments shared by the reference queries.

Only names are imported from the library; encodings and formulas are implemented independently.
"""

from uptake import insurance

FEATURES = list(insurance.FEATURES)
DERIVED_FEATURE_NAMES = [name for name in FEATURES if name != "vehicle_damage"]
# The values of each categorical column, ordered by code.
CATEGORY_VALUES = {
    "gender": "['Female', 'Male']",
    "vehicle_age": "['< 1 Year', '1-2 Year', '> 2 Years']",
    "vehicle_damage": "['No', 'Yes']",
}
TEN = ", ".join(FEATURES)
NINE = ", ".join(DERIVED_FEATURE_NAMES)


def snap_to_zero_sql(expr: str, tolerance: float) -> str:
    """Build SQL that replaces ``expr`` with 0 when its absolute value is below ``tolerance``."""
    return f"CASE WHEN abs({expr}) < {tolerance} THEN 0 ELSE {expr} END"


def category_code_sql(column: str, expr: str) -> str:
    """Build SQL that maps a categorical value to its integer code."""
    return f"(list_position({CATEGORY_VALUES[column]}, {expr}) - 1)::BIGINT"


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses a numeric string as an integer, truncating toward zero."""
    pattern = r"^ *([+-]?[0-9]{1,15})(\.[0-9]*)? *$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS BIGINT)"


def encode_categories_sql(table: str) -> str:
    """Build SQL that replaces a table's categorical values with integer codes."""
    code_exprs = ", ".join(
        f"{category_code_sql(name, name)} AS {name}" for name in CATEGORY_VALUES
    )
    return f"(SELECT * REPLACE ({code_exprs}) FROM {table})"


def unpivot_sql(table: str, columns: list[str]) -> str:
    """Build SQL that unpivots ``columns`` into (``feature``, ``v``) rows."""
    return f"(FROM {table} UNPIVOT INCLUDE NULLS (v FOR feature IN ({', '.join(columns)})))"


def derive_features_sql(table: str, fit_table: str) -> str:
    """Build SQL for an encoded table's nine derived features, with bounds from ``fit_table``."""
    min_premium = f"(SELECT min(annual_premium)::DOUBLE FROM {fit_table})"
    max_premium = f"(SELECT max(annual_premium)::DOUBLE FROM {fit_table})"
    return f"""(
        SELECT * EXCLUDE (vehicle_damage) REPLACE (
            age // 10 * 10 AS age,
            4 * vehicle_damage - 2 * previously_insured AS previously_insured,
            CASE WHEN {min_premium} = {max_premium} THEN 100
                 ELSE trunc((annual_premium - {min_premium}) * (200 / ({max_premium} - {min_premium})))
            END::BIGINT AS annual_premium)
        FROM {table})"""


def chi_square_sql(table: str, keys: str, label: str) -> str:
    """Build SQL for Pearson's chi-square test of ``v`` against ``label``, grouped by ``keys``.

    The p-value is computed from a series expansion of the lower tail probability.
    """
    lower_tail = """list_sum([
        exp((dof / 2 + k) * ln(x / 2) - x / 2 - lgamma(dof / 2 + k + 1))
        FOR k IN range((x / 2 + 10 * sqrt(x) + 50)::BIGINT)])"""
    return f"""(
        WITH observed AS (SELECT {keys}, v, {label} AS y, count(*) AS o FROM {table} GROUP BY ALL),
        by_value AS (SELECT {keys}, v, sum(o) AS n_v FROM observed GROUP BY ALL),
        by_label AS (SELECT {keys}, y, sum(o) AS n_y FROM observed GROUP BY ALL),
        totals AS (SELECT {keys}, sum(o)::BIGINT AS n_rows FROM observed GROUP BY ALL),
        sums AS (
            SELECT {keys}, n_rows, (count(DISTINCT v) - 1) * (count(DISTINCT y) - 1) AS dof,
                   fsum((coalesce(o, 0) - n_v * n_y / n_rows) ^ 2 / (n_v * n_y / n_rows)) AS x
            FROM by_value JOIN by_label USING ({keys}) JOIN totals USING ({keys})
            LEFT JOIN observed USING ({keys}, v, y) GROUP BY ALL),
        tails AS (
            SELECT *, CASE WHEN dof = 0 OR x = 0 THEN 1 ELSE 1 - {lower_tail} END AS p FROM sums)
        SELECT {keys}, n_rows, {snap_to_zero_sql("x", 1e-6)} AS statistic, dof,
               {snap_to_zero_sql("p", 1e-6)} AS p_value, p < 0.5 AS is_selected
        FROM tails)"""


def summary_stats_sql(count_alias: str) -> str:
    """Build SQL for summary statistics of ``v``, naming the count column ``count_alias``."""
    return f"""count(v) AS {count_alias}, min(v) AS min_value, max(v) AS max_value,
        avg(v) AS mean_value, stddev_samp(v) AS stddev_value"""


def correlation_sql(a: str, b: str) -> str:
    """Build SQL for the Pearson correlation, which is null if either input is constant."""
    return (
        f"CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END"
    )


def _parse_lines_sql(table: str, columns: list[str]) -> str:
    field_exprs = [
        f"{category_code_sql(name, f'f[{index}]') if name in CATEGORY_VALUES else parse_integer_sql(f'f[{index}]')} AS {name}"
        for index, name in enumerate(columns, start=2)
    ]
    return f"""(
        SELECT line_no, file_name, {", ".join(field_exprs)}
        FROM (SELECT *, string_split(line_text, ',') AS f FROM {table})
        WHERE len(f) = {len(columns) + 1})"""


_FEATURES_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in FEATURES)
_HAS_FEATURES_AND_LABEL = f"{_FEATURES_NOT_NULL} AND response IN (0, 1)"

TRAINING_CTE = f"""training AS (
    FROM {_parse_lines_sql("training_lines", [*FEATURES, "response"])} WHERE {_HAS_FEATURES_AND_LABEL})"""
SCORING_CTE = f"scoring AS (FROM {_parse_lines_sql('scoring_lines', FEATURES)} WHERE {_FEATURES_NOT_NULL})"
POLICYHOLDERS_CTE = f"holders AS (FROM {encode_categories_sql('policyholders')} WHERE {_HAS_FEATURES_AND_LABEL})"
DELIVERIES_CTE = f"deliveries AS (SELECT DISTINCT * FROM {encode_categories_sql('prospects')} WHERE {_FEATURES_NOT_NULL})"
ELEMENTS_CTE = """elements AS (
    SELECT id, label, (generate_subscripts(features, 1) - 1)::INT AS slot, unnest(features) AS v
    FROM feature_vectors
    WHERE len(features) = 40 AND len([x FOR x IN features IF isfinite(x)]) = 40)"""
VALID_PREDICTIONS_CTE = (
    "decided AS (FROM prediction_log WHERE label IN (0, 1) AND prediction IN (0, 1))"
)

CONFUSION_AGGREGATES = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""
RATIO_METRIC_EXPRS = """
    tp / nullif(tp + fp, 0) AS pos_precision,
    tp / nullif(tp + fn, 0) AS pos_recall,
    (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS roc_auc"""
