"""DuckDB SQL equivalents of the queries in ``uptake.queries.wide``."""

from uptake.queries.inputs_sql import (
    ELEMENTS_CTE,
    chi_square_sql,
    correlation_sql,
    snap_to_zero_sql,
)

_CHI_SQUARE_TESTS = chi_square_sql(
    "(FROM elements WHERE label IN (0, 1))", "slot", "label"
)
_CORRELATIONS_CTE = f"""correlations AS (
    SELECT a.slot AS slot_a, b.slot AS slot_b,
           {snap_to_zero_sql(correlation_sql("a.v", "b.v"), 1e-9)} AS pearson_r
    FROM elements AS a JOIN elements AS b USING (id) WHERE a.slot <> b.slot GROUP BY ALL)"""

SLOT_SUMMARIES = f"""
WITH cells AS (
    SELECT (generate_subscripts(features, 1) - 1)::INT AS slot, unnest(features) AS x
    FROM feature_vectors)
SELECT slot, count(*) - count(v) AS n_bad, count(v) AS n_values,
       min(v) AS min_value, max(v) AS max_value,
       {snap_to_zero_sql("avg(v)", 1e-9)} AS mean_value, {snap_to_zero_sql("stddev_samp(v)", 1e-9)} AS stddev_value
FROM (SELECT slot, if(isfinite(x), x, NULL) AS v FROM cells) GROUP BY slot
"""

INDEXED_VECTORS = f"""
WITH {ELEMENTS_CTE},
codes AS (
    SELECT slot, v, row_number() OVER (PARTITION BY slot ORDER BY v <> 0, v) - 1 AS code
    FROM (SELECT DISTINCT slot, v FROM elements)
    QUALIFY count(*) OVER (PARTITION BY slot) <= 4)
SELECT id, list(coalesce(code, v) ORDER BY slot) AS features
FROM elements LEFT JOIN codes USING (slot, v) GROUP BY id
"""

SLOT_TESTS = f"WITH {ELEMENTS_CTE} SELECT * EXCLUDE (n_rows) FROM {_CHI_SQUARE_TESTS}"

SELECTED_VECTORS = f"""
WITH {ELEMENTS_CTE}
SELECT id, label, coalesce(list(v ORDER BY slot) FILTER (is_selected), []) AS features
FROM elements JOIN {_CHI_SQUARE_TESTS} USING (slot) WHERE label IN (0, 1) GROUP BY ALL
"""

SLOT_CORRELATIONS = f"""
WITH {ELEMENTS_CTE}, {_CORRELATIONS_CTE}
SELECT slot_a::INT AS slot_a, slot_b::INT AS slot_b, pearson_r
FROM (SELECT range AS slot_a, unnest(range(range + 1, 40)) AS slot_b FROM range(40))
LEFT JOIN correlations USING (slot_a, slot_b)
"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE {ELEMENTS_CTE}, {_CORRELATIONS_CTE},
links AS MATERIALIZED (FROM correlations WHERE abs(pearson_r) >= 0.5),
reach(slot, other) AS (
    SELECT range::INT, range::INT FROM range(40)
    UNION
    SELECT slot, slot_b FROM reach JOIN links ON other = slot_a)
SELECT slot, min(other) AS group_slot, count(*)::INT AS group_size,
       (SELECT count(*) FROM links WHERE slot_a = slot)::INT AS n_links
FROM reach GROUP BY slot
"""
