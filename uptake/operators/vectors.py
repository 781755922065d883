"""Convert features between named columns, arrays and MLlib vectors."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, array_max, array_min, col, lit

VECTOR_COL = "features"


def slot_names(size: int) -> tuple[str, ...]:
    """Return the column names that ``unpack_vector`` assigns to the slots of a vector."""
    return tuple(f"slot_{slot}" for slot in range(size))


def filter_complete_vectors(
    df: DataFrame, size: int, column: str = VECTOR_COL
) -> DataFrame:
    """Keep the rows whose array has exactly ``size`` elements, all finite."""
    vector = col(column)
    # array_contains returns null if the value is absent and the array contains a null.
    no_nan_or_null = ~array_contains(vector, math.nan)
    no_infinity = (array_min(vector) > -math.inf) & (array_max(vector) < math.inf)
    return df.filter((F.size(vector) == size) & no_nan_or_null & no_infinity)


def unpack_vector(df: DataFrame, size: int, column: str = VECTOR_COL) -> DataFrame:
    """Replace an array with one column per slot, for use with operators that take named columns."""
    slot_exprs = [
        f"`{column}`[{slot}] AS {name}" for slot, name in enumerate(slot_names(size))
    ]
    return df.selectExpr("*", *slot_exprs).drop(column)


def pack(columns: Sequence[str | Column]) -> Column:
    """Combine ``columns``, in order, into a dense array of doubles."""
    return array(*columns).cast("array<double>")


def assemble_vector(
    columns: Sequence[str],
    category_counts: Mapping[str, int] | None = None,
    into: str = VECTOR_COL,
    values: Sequence[Column] | None = None,
) -> Column:
    """Assemble a dense MLlib vector whose metadata names the slots and marks the categorical ones.

    Trees split a categorical slot on category subsets instead of a threshold. MLlib rejects empty
    vectors, so if ``columns`` is empty the vector holds a single uninformative constant.
    If given, ``values`` supplies the slot values and ``columns`` only supplies their names.
    """
    if not columns:
        return array_to_vector(array(lit(0.0))).alias(into)
    attributes = {}
    for slot, name in enumerate(columns):
        if category_counts and name in category_counts:
            nominal_attr = {
                "idx": slot,
                "name": name,
                "num_vals": category_counts[name],
            }
            attributes.setdefault("nominal", []).append(nominal_attr)
        else:
            attributes.setdefault("numeric", []).append({"idx": slot, "name": name})
    metadata = {"ml_attr": {"num_attrs": len(columns), "attrs": attributes}}
    return array_to_vector(pack(values or columns)).alias(into, metadata=metadata)
