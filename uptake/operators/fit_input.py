"""Select and validate the input columns for fitting an MLlib classifier."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    lit,
    raise_error,
    unwrap_udt,
    when,
)

# Declaring both classes saves MLlib a pass, and keeps class 1 even if the training data lacks it.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def select_fit_input(train_df: DataFrame, vector_col: str) -> DataFrame:
    """Select the label, feature vector and weight columns."""
    # Class weights are all 0 when only one class occurs; such a forest should predict that class.
    weight = when(col("weight") > 0, col("weight")).otherwise(1.0)
    label = col("label").cast("double").alias("label", metadata=_BINARY_LABEL_METADATA)
    return train_df.select(label, vector_col, weight.alias("weight"))


def validate_fit_input(train_df: DataFrame, vector_col: str) -> DataFrame:
    """Apply ``select_fit_input`` and fail on any label, weight or vector that MLlib rejects.

    The expressions and error messages match MLlib's own, so Spark can reuse a cache of this result
    during fitting. An MLlib version with different checks causes a cache miss, which affects only
    performance.
    """
    label = col("label").cast("double")
    weight = col("weight").cast("double")
    df = (
        select_fit_input(train_df, vector_col)
        .withColumn("label", label)
        .withColumn("weight", weight)
    )
    features = col(vector_col)
    has_non_finite = exists(
        unwrap_udt(features)["values"],
        lambda x: x.isNaN() | (x == -math.inf) | (x == math.inf),
    )
    is_invalid_weight = (weight < 0) | (weight == math.inf)
    return df.select(
        when(
            label.isNull() | label.isNaN(),
            raise_error("Labels MUST NOT be Null or NaN"),
        )
        .when(
            (label != 0) & (label != 1),
            _raise_invalid_value("Labels MUST be in {0, 1}", label),
        )
        .otherwise(label)
        .alias("label"),
        when(
            weight.isNull() | weight.isNaN(),
            raise_error("Weights MUST NOT be Null or NaN"),
        )
        .when(
            is_invalid_weight,
            _raise_invalid_value("Weights MUST NOT be Negative or Infinity", weight),
        )
        .otherwise(weight)
        .alias("weight"),
        when(features.isNull(), raise_error("Vectors MUST NOT be Null"))
        .when(
            has_non_finite,
            _raise_invalid_value("Vector values MUST NOT be NaN or Infinity", features),
        )
        .otherwise(features)
        .alias(vector_col),
    )


def _raise_invalid_value(message: str, value: Column) -> Column:
    return raise_error(concat(lit(f"{message}, but got "), value.cast("string")))
