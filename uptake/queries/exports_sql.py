"""DuckDB reference queries for ``uptake.queries.exports``."""

from uptake.insurance import SCORING_HEADER, TRAINING_HEADER
from uptake.queries.inputs_sql import (
    FEATURES,
    SCORING_CTE,
    TEN,
    TRAINING_CTE,
    CATEGORY_VALUES,
    category_code_sql,
    parse_integer_sql,
)


def _records_sql(table: str, header: str) -> str:
    return f"""(
        SELECT *, string_split(line_text, ',') AS f FROM {table} WHERE line_text <> '{header}')"""


def _parse_errors_sql(input_name: str, header: str) -> str:
    columns = header.lower().split(",")
    cases = [
        "WHEN regexp_full_match(line_text, ' *') THEN ['blank', NULL]",
        f"WHEN len(f) <> {len(columns)} THEN ['field_count', NULL]",
    ]
    for index, name in enumerate(columns[1:], start=2):
        field = f"f[{index}]"
        cases.append(f"WHEN {field} = '' THEN ['empty_field', '{name}']")
        if name in CATEGORY_VALUES:
            cases.append(
                f"WHEN {category_code_sql(name, field)} IS NULL THEN ['unknown_category', '{name}']"
            )
        else:
            cases.append(
                f"WHEN {parse_integer_sql(field)} IS NULL THEN ['not_a_number', '{name}']"
            )
        if name == "response":
            cases.append(
                f"WHEN {parse_integer_sql(field)} NOT IN (0, 1) THEN ['bad_label', '{name}']"
            )
    return f"""
        SELECT '{input_name}' AS input_name, line_no, file_name, CASE {" ".join(cases)} END AS fault
        FROM {_records_sql(f"{input_name}_lines", header)}"""


_INTEGER_EXPRS = [
    f"{parse_integer_sql(f'f[{index}]')} AS {name}"
    for index, name in enumerate([*FEATURES, "response"], start=2)
    if name not in CATEGORY_VALUES
]
_TEXT_EXPRS = [
    f"nullif(f[{index}], '') AS {name}" for index, name in enumerate(FEATURES, start=2)
]

INGESTED_LINES = f"""
WITH {TRAINING_CTE}, {SCORING_CTE}
SELECT 'training' AS input_name, line_no, {TEN}, response FROM training
UNION ALL
SELECT 'scoring', line_no, {TEN}, NULL FROM scoring
"""

MALFORMED_LINES = f"""
SELECT input_name, line_no, file_name, fault[1] AS reason, fault[2] AS column_name
FROM ({_parse_errors_sql("training", TRAINING_HEADER)} UNION ALL {_parse_errors_sql("scoring", SCORING_HEADER)})
WHERE fault IS NOT NULL
"""

LINES_WITHOUT_HEADERS = (
    f"SELECT * FROM training_lines WHERE line_text <> '{TRAINING_HEADER}'"
)

FIELDS_WITHOUT_ID = f"""
SELECT line_no, {", ".join(_TEXT_EXPRS)}
FROM {_records_sql("scoring_lines", SCORING_HEADER)} WHERE len(f) = 11
"""

COERCED_INTEGERS = f"""
SELECT line_no, {", ".join(_INTEGER_EXPRS)}
FROM {_records_sql("training_lines", TRAINING_HEADER)} WHERE len(f) = 12
"""

RECORD_POSITIONS = f"""
SELECT line_no, file_name,
       row_number() OVER (ORDER BY line_no) AS id,
       row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS file_position
FROM scoring_lines WHERE line_text <> '{SCORING_HEADER}'
"""
