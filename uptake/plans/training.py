"""Build training datasets from encoded, labelled rows, then fit and evaluate random forests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from threading import Semaphore
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from uptake.operators.chi_square import MAX_P_VALUE
from uptake.operators.evaluation import evaluate
from uptake.operators.forest import (
    Forest,
    ForestSettings,
    bin_candidates,
    fit_forest,
    max_concurrent_fits,
    held_for_fitting,
    predict,
    shared_by_fits,
    tune_bins,
)
from uptake.operators.preparation import Preparation, FeatureSpec
from uptake.operators.sampling import (
    CHECK,
    FIT,
    TRAINING,
    Sampling,
    balance_classes,
    repeat_rows,
)
from uptake.operators.vectors import VECTOR_COL
from uptake.plans.model import ResponseModel

# Train on every row exactly once, with no holdout split or oversampling.
NO_SAMPLING = Sampling(training_share=1.0, oversampling=0.0)


@dataclass(frozen=True)
class TrainingSets:
    """Preprocessed data and the fitted ``Preparation`` that produced it.

    ``rows`` has one row per input row, with the key, ``label``, the selected features (both as
    columns and as the ``features`` vector), ``weight``, ``side`` and ``copies``. ``fit_on``
    records which rows the preprocessing was fitted on.
    """

    rows: DataFrame
    key: str
    preparation: Preparation
    sampling: Sampling
    fit_on: Literal["training", "all"] = "training"

    @property
    def feature_names(self) -> tuple[str, ...]:
        """The selected features in input column order, which is also their vector order."""
        return self.preparation.selected

    @property
    def training(self) -> DataFrame:
        """The oversampled training split, with key, label, features and weight columns."""
        return repeat_rows(self._side(TRAINING), col("copies")).drop(
            "copies", "copy_no"
        )

    @property
    def n_training(self) -> int:
        """The expected row count of ``training``, computed without scanning the data."""
        n_rows = (
            self.preparation.n_rows
            + self.sampling.oversampling * self.preparation.positives
        )
        return round(
            n_rows * (self.sampling.training_share if self.fit_on == "all" else 1)
        )

    @property
    def check(self) -> DataFrame:
        """The holdout split, with the same columns as ``training`` and no oversampling."""
        return self._side(CHECK).drop("copies")

    @contextmanager
    def trainer(
        self, settings: ForestSettings = ForestSettings()
    ) -> Iterator["Trainer"]:
        """Checkpoint the training split and yield a ``Trainer`` for use in the ``with`` block."""
        n_rows = self.preparation.n_rows
        with held_for_fitting(self.training, self.key, n_rows, settings) as train_df:
            row_bytes = settings.row_bytes(len(self.feature_names))
            semaphore = Semaphore(
                max_concurrent_fits(train_df.sparkSession, self.n_training, row_bytes)
            )
            yield Trainer(self, train_df, settings, semaphore)

    def _side(self, side: str) -> DataFrame:
        columns = (self.key, "label", VECTOR_COL, "weight", "copies")
        return self.rows.filter(col("side") == side).select(*columns)


def prepare_training(
    df: DataFrame,
    recipe: FeatureSpec,
    key: str,
    label: str,
    sampling: Sampling = Sampling(),
    fit_on: Literal["training", "all"] = "training",
    max_p_value: float | None = MAX_P_VALUE,
) -> TrainingSets:
    """Derive, select and index features, then weight, split and oversample the rows.

    ``df`` must be encoded and have a unique ``key``. By default, scaling bounds, feature
    selection, category indices and class weights are fitted on the training split only, to avoid
    leakage from the holdout split. ``fit_on="all"`` fits them before splitting.
    """
    if fit_on not in ("training", "all"):
        raise ValueError(f"fit_on must be 'training' or 'all', got {fit_on!r}")
    labelled_df = df.withColumnRenamed(label, "label")
    fit_df = (
        labelled_df
        if fit_on == "all"
        else labelled_df.filter(sampling.side(key) == TRAINING)
    )
    preparation = Preparation.fit(fit_df, recipe, "label", max_p_value)
    prepared_df = preparation.transform(labelled_df)
    balanced_df = balance_classes(
        prepared_df, key, "label", preparation.positive_share, sampling
    )
    return TrainingSets(balanced_df, key, preparation, sampling, fit_on)


class TrainingResult(NamedTuple):
    """A model with its settings, holdout metrics and, if tuned, the tuning candidates."""

    model: ResponseModel
    settings: ForestSettings
    check_metrics: DataFrame
    candidates: DataFrame | None = None


@dataclass(frozen=True)
class Trainer:
    """Fits forests on a checkpointed training split. Create one with ``TrainingSets.trainer``.

    Methods may be called concurrently: the ``turns`` semaphore limits the number of simultaneous
    fits to what memory allows.
    """

    sets: TrainingSets
    training: DataFrame
    settings: ForestSettings
    turns: Semaphore

    def baseline(self) -> TrainingResult:
        """Fit one forest with the configured settings. Tuning is centred on the same bin count."""
        return self._fit(self.settings)

    def tuned(self, base_bins: int | None = None) -> TrainingResult:
        """Try ten bin counts around ``base_bins`` (default: the baseline's) and refit the best."""
        is_fit_split = self.sets.sampling.tuning_side(self.sets.key) == FIT
        fit_df = self.training.filter(is_fit_split)
        val_df = self.training.filter(~is_fit_split)
        candidates = bin_candidates(base_bins or self.settings.bins)
        with shared_by_fits(fit_df.drop(self.sets.key)) as cached_df:
            tuning = tune_bins(
                partial(self._in_turn, cached_df), val_df, candidates, self.settings
            )
        return self._fit(tuning.best)._replace(candidates=tuning.candidates)

    def _in_turn(self, df: DataFrame, settings: ForestSettings) -> Forest:
        with self.turns:
            return fit_forest(df, settings)

    def _fit(self, settings: ForestSettings) -> TrainingResult:
        forest = self._in_turn(self.training, settings)
        metrics_df = evaluate(predict(forest, self.sets.check))
        report_df = metrics_df.select(lit(settings.bins).alias("max_bins"), "*")
        return TrainingResult(
            ResponseModel(self.sets.preparation, forest), settings, report_df
        )


def fit_model(
    df: DataFrame,
    recipe: FeatureSpec,
    key: str,
    label: str,
    settings: ForestSettings = ForestSettings(),
    max_p_value: float | None = MAX_P_VALUE,
) -> ResponseModel:
    """Fit the preprocessing and a class-weighted forest on all of ``df``."""
    datasets = prepare_training(df, recipe, key, label, NO_SAMPLING, "all", max_p_value)
    with datasets.trainer(settings) as trainer:
        return ResponseModel(
            datasets.preparation, fit_forest(trainer.training, settings)
        )
