"""Select, reorder and reshape columns by name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ValueError listing any ``columns`` missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def align_columns(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep`` followed by ``features``, in the given order rather than schema order."""
    require_columns(df, [*keep, *features])
    return df.select(*keep, *features)


def melt(
    df: DataFrame, columns: Sequence[str | Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to long format: ``keep``, ``slot`` (the column index) and ``value``.

    Grouping by index is cheaper than by name; ``map_indices_to_names`` restores the names.
    """
    return df.select(*keep, posexplode(array(*columns)).alias("slot", "value"))


def map_indices_to_names(
    df: DataFrame, names: Sequence[str], index_col: str = "slot", into: str = "feature"
) -> DataFrame:
    """Replace an index column with the corresponding ``names``, preserving column order."""
    return df.withColumn(index_col, lit(list(names))[col(index_col)]).withColumnRenamed(
        index_col, into
    )
