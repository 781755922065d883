"""Retrain as labelled lines arrive, and score unlabelled lines with the current champion model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from uptake.execution import create_small_df
from uptake.insurance import LABEL, RECIPE, SCORING_CSV, TRAINING_CSV
from uptake.operators.evaluation import confusion_counts
from uptake.operators.forest import ForestSettings, exact_balanced_accuracy
from uptake.operators.sampling import CHECK, Sampling
from uptake.plans.model import ResponseModel, saved_versions
from uptake.plans.training import prepare_training
from uptake.sources.stored_tables import AppendTable
from uptake.streaming.ingestion import LineIngestion

_DECISION_SCHEMA = """
    version long, n_lines long, n_lines_at_last_contest long,
    challenger_accuracy double, champion_accuracy double, is_promoted boolean
"""
_SKIPPED_COMPARISON = (None, None, False)
_SCORE_SCHEMA = """
    line_no long, file_name string, model_version long, score double, prediction double
"""


class Retraining(LineIngestion):
    """Ingests labelled lines and trains a challenger model after each batch that adds rows.

    The challenger and champion are evaluated on the same validation set. The split depends only on
    the line number, so neither model has trained on those rows. If the challenger has the higher
    balanced accuracy, it is saved in ``model_folder`` with the batch ID as its version.

    A ``min_growth`` above 0 defers retraining until the line count has grown by that fraction,
    which bounds the total training cost to a multiple of the last fit. ``decisions`` has one row
    per batch, with null accuracies when the comparison was skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_growth: float = 0.0,
        sampling: Sampling = Sampling(),
        settings: ForestSettings = ForestSettings(),
    ) -> None:
        super().__init__(spark, folder, TRAINING_CSV)
        self._min_growth = min_growth
        self._sampling = sampling
        self._settings = settings
        self.model_folder = f"{folder}/model"
        self.decisions = AppendTable(spark, f"{folder}/decisions", _DECISION_SCHEMA)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._write(batch_df, batch_id)
        labelled_df = self.accepted.read().withColumnRenamed(LABEL, "label")
        n_lines = labelled_df.count()
        n_lines_at_last_fit = self._lines_at_last_contest()
        result = _SKIPPED_COMPARISON
        if n_lines > (1 + self._min_growth) * n_lines_at_last_fit:
            datasets = prepare_training(
                labelled_df, RECIPE, "line_no", "label", self._sampling
            )
            if datasets.preparation.n_rows:
                with datasets.trainer(self._settings) as trainer:
                    challenger = trainer.baseline().model
                validation_df = labelled_df.filter(
                    self._sampling.side("line_no") == CHECK
                )
                n_lines_at_last_fit = n_lines
                result = self._contest(challenger, validation_df, batch_id)
        decision = (batch_id, n_lines, n_lines_at_last_fit, *result)
        self.decisions.append(
            create_small_df(self._spark, [decision], _DECISION_SCHEMA), batch_id
        )

    def _lines_at_last_contest(self) -> int:
        last_decision = self.decisions.read(self.decisions.batches()[-1:]).first()
        return (last_decision and last_decision.n_lines_at_last_contest) or 0

    def _contest(
        self, challenger: ResponseModel, validation_df: DataFrame, batch_id: int
    ) -> tuple:
        """Promote the challenger if it beats the champion. Return both accuracies and the decision."""
        versions = saved_versions(self._spark, self.model_folder).numbers()
        challenger_acc = _balanced_accuracy(challenger, validation_df)
        champion_acc = None
        if prior_versions := [version for version in versions if version < batch_id]:
            champion_acc = _balanced_accuracy(
                ResponseModel.load(self._spark, self.model_folder, prior_versions[-1]),
                validation_df,
            )
        # A batch replayed after a restart may already have saved its challenger.
        is_promoted = (
            batch_id in versions
            or champion_acc is None
            or challenger_acc > champion_acc
        )
        if is_promoted and batch_id not in versions:
            challenger.save(self._spark, self.model_folder, batch_id)
        return challenger_acc, champion_acc, is_promoted


class LineScoring(LineIngestion):
    """Ingests unlabelled lines and appends the latest saved model's predictions to ``scores``.

    The job fails if no model has been saved yet, and processes the backlog when restarted.
    """

    def __init__(self, spark: SparkSession, folder: str, model_folder: str) -> None:
        super().__init__(spark, folder, SCORING_CSV)
        self._model_folder = model_folder
        self._version = None
        self._model = None
        self.scores = AppendTable(spark, f"{folder}/scores", _SCORE_SCHEMA)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._write(batch_df, batch_id)
        latest_version = saved_versions(self._spark, self._model_folder).latest()
        if latest_version != self._version:
            self._model = ResponseModel.load(
                self._spark, self._model_folder, latest_version
            )
            self._version = latest_version
        scored_df = self._model.score(self.accepted.read([batch_id]))
        self.scores.append(
            scored_df.withColumn("model_version", lit(latest_version).cast("long")),
            batch_id,
        )


def _balanced_accuracy(model: ResponseModel, validation_df: DataFrame) -> float | None:
    """Return the balanced accuracy on the validation set, or None if a class is missing."""
    accuracy = exact_balanced_accuracy(
        confusion_counts(model.score(validation_df)).first()
    )
    return float(accuracy) if accuracy >= 0 else None
