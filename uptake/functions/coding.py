"""Encode categorical values and parse numeric strings as integers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring_index, when

# Up to 15 digits with an optional sign, fraction and space padding. Doubles hold 15 digits exactly.
NUMBER_PATTERN = r" *+[+-]?+[0-9]{1,15}+(?:\.[0-9]*+)?+ *+"
# Matches numbers whose integer part is 0 or 1.
LABEL_PATTERN = r" *+(?:[+-]?+0{1,15}+|\+?+0{0,14}+1)(?:\.[0-9]*+)?+ *+"


def parse_integer_part(numeric_str: Column) -> Column:
    """Parse the integer part of a numeric string (``-28.9`` gives -28); null if there is none."""
    return substring_index(numeric_str, ".", 1).try_cast("long")


def coerce_integer(text: Column) -> Column:
    """Parse a number, truncating toward zero; null if it does not match ``NUMBER_PATTERN``."""
    return when(text.rlike(rf"\A{NUMBER_PATTERN}\z"), parse_integer_part(text))


def encode_category(
    value: Column, categories: Sequence, unlisted: int | None = None
) -> Column:
    """Return the index of ``value`` in ``categories``, or ``unlisted`` if none matches exactly."""
    if not categories:
        return lit(unlisted).cast("long")
    code = when(value == categories[0], 0)
    for index, category in enumerate(categories[1:], start=1):
        code = code.when(value == category, index)
    return code.otherwise(unlisted).cast("long")


def sort_categories(values: Iterable) -> tuple:
    """Sort numeric categories into encoding order: zero first, then ascending."""
    return tuple(sorted(values, key=lambda value: (value != 0, value)))
