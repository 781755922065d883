"""Encode categorical columns and separate valid rows from invalid ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, raise_error, when

from uptake.functions.coding import encode_category

CLASSES = (0, 1)


@dataclass(frozen=True)
class Encoding:
    """A table's feature columns, allowed categories and optional label column.

    Each category is encoded as its index in ``words``, so the encoding never depends on the data.
    """

    features: tuple[str, ...]
    words: Mapping[str, Sequence[str]] = field(default_factory=dict)
    label: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns, followed by the label column if there is one."""
        return (*self.features, self.label) if self.label else self.features

    def listed_values(self, column: str) -> Sequence | None:
        """Return the allowed values for ``column``, or None if any number is allowed."""
        return CLASSES if column == self.label else self.words.get(column)

    def encode(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Encode categories as indices. Unknown values become null, or raise if ``strict``."""
        exprs = {
            name: encode_category(col(name), categories)
            for name, categories in self.words.items()
        }
        if strict:
            exprs = {
                name: coalesce(expr, _raise_unknown_category(name))
                for name, expr in exprs.items()
            }
        return df.withColumns(exprs)

    def valid_rows(self, df: DataFrame) -> DataFrame:
        """Drop rows with nulls, unknown categories or a non-binary label, and encode the rest."""
        return self.encode(df.filter(reduce(and_, map(self._is_usable, self.columns))))

    def invalid_rows(self, df: DataFrame) -> DataFrame:
        """Return invalid rows, unencoded, with the first failing column in ``invalid_column``."""
        flagged_df = df.withColumn("invalid_column", self.first_unusable(self.columns))
        return flagged_df.filter(col("invalid_column").isNotNull())

    def first_unusable(self, columns: Sequence[str]) -> Column:
        """Return the name of the first column with a null or disallowed value, or null if none."""
        return coalesce(*(when(~self._is_usable(name), name) for name in columns))

    def _is_usable(self, column: str) -> Column:
        value = col(column)
        allowed = self.listed_values(column)
        return (
            value.isNotNull()
            if allowed is None
            else value.isNotNull() & value.isin(*allowed)
        )


def _raise_unknown_category(column: str) -> Column:
    message = format_string(
        "column %s holds the unlisted word '%.80s'", lit(column), column
    )
    return raise_error(message)
