"""Split, resample and weight imbalanced data with a rare positive class.

Random draws are derived from a unique row key, so they need no shuffle and do not depend on
partitioning.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from uptake.functions.randomness import DEFAULT_SEED, poisson, uniform

TRAINING, CHECK = "training", "check"
FIT, VALIDATION = "fit", "validation"


@dataclass(frozen=True)
class Sampling:
    """Split and oversampling settings for a training run.

    ``training_share`` of the rows go to the training set, and ``fit_share`` of those are used to
    fit tuning candidates. Each training positive gets ``oversampling`` extra copies on average.
    """

    training_share: float = 0.7
    fit_share: float = 0.8
    oversampling: float = 0.15
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not (0 < self.training_share <= 1 and 0 < self.fit_share <= 1):
            raise ValueError(
                "training_share and fit_share must be above 0 and at most 1"
            )

    def side(self, key_col: str) -> Column:
        """Assign each row to the ``training`` or ``check`` (holdout) split."""
        draw = uniform(key_col, "split", self.seed)
        return when(draw < self.training_share, TRAINING).otherwise(CHECK)

    def tuning_side(self, key_col: str) -> Column:
        """Assign ``fit`` or ``validation``. Copies share a key, so never leak across splits."""
        return when(
            uniform(key_col, "tuning", self.seed) < self.fit_share, FIT
        ).otherwise(VALIDATION)

    def fold(self, key_col: str, num_folds: int) -> Column:
        """Assign each row a zero-based cross-validation fold."""
        return (uniform(key_col, "folds", self.seed) * num_folds).cast("int")

    def copies(self, key_col: str, is_minority: Column) -> Column:
        """Return a row's count after oversampling: 1, plus a Poisson draw for minority rows."""
        extra_copies = poisson(key_col, self.oversampling, "oversampling", self.seed)
        return when(is_minority, extra_copies + 1).otherwise(1).cast("long")


def split(df: DataFrame, key_col: str, config: Sampling = Sampling()) -> DataFrame:
    """Add ``side`` and, for the training rows, ``tuning_side``. The splits are not stratified."""
    tuning_split = when(col("side") == TRAINING, config.tuning_side(key_col))
    return df.withColumn("side", config.side(key_col)).withColumn(
        "tuning_side", tuning_split
    )


def repeat_rows(
    df: DataFrame, num_copies: Column, index_col: str = "copy_no"
) -> DataFrame:
    """Replicate each row ``num_copies`` times, indexed from 0. A count of zero drops the row."""
    copy_indices = when(num_copies > 0, sequence(lit(0), num_copies.cast("int") - 1))
    return df.withColumn(index_col, explode(copy_indices))


def sample_with_replacement(
    df: DataFrame, key_col: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each row ``fraction`` times on average, numbering its draws from 1 in ``draw_no``."""
    with_counts_df = df.withColumn("_draws", poisson(key_col, fraction, "sample", seed))
    sampled_df = repeat_rows(with_counts_df, col("_draws"), "draw_no").drop("_draws")
    return sampled_df.withColumn("draw_no", col("draw_no") + 1)


def oversample(
    df: DataFrame, key_col: str, label_col: str, config: Sampling = Sampling()
) -> DataFrame:
    """Randomly oversample the positive class in one pass, keeping originals as ``copy_no`` 0."""
    with_counts_df = df.withColumn(
        "_copies", config.copies(key_col, col(label_col) == 1)
    )
    return repeat_rows(with_counts_df, col("_copies")).drop("_copies")


def prevalence_aggregates(label_col: str) -> list[Column]:
    """Build the aggregates ``n_rows``, ``positives`` and their ratio ``prevalence``."""
    n_rows = count("*")
    positives = count_if(col(label_col) == 1)
    prevalence = try_divide(positives, n_rows)
    return [
        n_rows.alias("n_rows"),
        positives.alias("positives"),
        prevalence.alias("prevalence"),
    ]


def positive_share(df: DataFrame, label_col: str) -> float:
    """Return the fraction of rows labelled 1, or 0 for an empty DataFrame."""
    return df.agg(*prevalence_aggregates(label_col)).first().prevalence or 0.0


def class_weight(label_col: str, prevalence: float) -> Column:
    """Weight each class by the other's frequency, so that both have the same total weight."""
    return when(col(label_col) == 0, prevalence).otherwise(1.0 - prevalence)


def balance_classes(
    df: DataFrame,
    key_col: str,
    label_col: str,
    prevalence: float,
    config: Sampling = Sampling(),
) -> DataFrame:
    """Add ``weight``, ``side`` and ``copies``. Only positives in the training set are oversampled.

    Copies keep their weight, so oversampling shifts the class balance toward the positives.
    """
    split_df = df.withColumns(
        {"weight": class_weight(label_col, prevalence), "side": config.side(key_col)}
    )
    is_minority = (col(label_col) == 1) & (col("side") == TRAINING)
    return split_df.withColumn("copies", config.copies(key_col, is_minority))


def balance_report(balanced_df: DataFrame, label_col: str) -> DataFrame:
    """Report row counts and total weight per split and class of a ``balance_classes`` result."""
    counts_df = balanced_df.groupBy(
        "side", col(label_col).alias("label"), "weight"
    ).agg(count("*").alias("n_rows"), F.sum("copies").alias("n_with_copies"))
    return counts_df.withColumn("total_weight", col("weight") * col("n_with_copies"))
