"""Save, load and apply fitted preprocessing and its random forest as a single model."""

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    get,
    lit,
    size,
    transform,
    try_divide,
    when,
)

from uptake.execution import create_small_df
from uptake.operators.attribution import sum_contributions, compute_path_contributions
from uptake.operators.forest import Forest, predict
from uptake.operators.preparation import Preparation
from uptake.operators.vectors import VECTOR_COL
from uptake.sources.storage import read_text, create_temp_folder, write_text
from uptake.sources.stored_tables import NumberedFolders

_PREPARATION_FILE = "preparation.json"


def saved_versions(spark: SparkSession, folder: str) -> NumberedFolders:
    """Return the versions in a model folder. Each save adds one, and the highest is current."""
    return NumberedFolders(spark, folder, "version")


def write_preparation(
    spark: SparkSession, preparation: Preparation, version_folder: str
) -> None:
    """Write ``preparation`` as JSON to the folder of a version that is being published."""
    write_text(spark, f"{version_folder}/{_PREPARATION_FILE}", preparation.to_json())


def save_preparation(
    spark: SparkSession, preparation: Preparation, folder: str
) -> None:
    """Save ``preparation`` without a forest, as the next version in ``folder``."""
    versions = saved_versions(spark, folder)
    with versions.publishing(versions.next_number()) as staging_folder:
        write_preparation(spark, preparation, staging_folder)


def load_preparation(
    spark: SparkSession, folder: str, version: int | None = None
) -> Preparation:
    """Load a ``Preparation`` saved with or without a forest. Defaults to the latest version."""
    versions = saved_versions(spark, folder)
    path = versions.path(versions.latest() if version is None else version)
    return Preparation.from_json(read_text(spark, f"{path}/{_PREPARATION_FILE}"))


def describe_preparation(spark: SparkSession, preparation: Preparation) -> DataFrame:
    """Return each derived feature's scaling bounds, vector index and categories in index order."""
    rows = []
    for name in preparation.recipe.outputs:
        scale_min, scale_max = preparation.bounds.get(name, (None, None))
        index = (
            preparation.selected.index(name) if name in preparation.selected else None
        )
        categories = preparation.categories.get(name)
        categories_csv = None if categories is None else ",".join(map(str, categories))
        rows.append(
            (name, scale_min, scale_max, index is not None, index, categories_csv)
        )
    schema = (
        "feature string, scale_min long, scale_max long, is_selected boolean, slot int"
    )
    return create_small_df(spark, rows, f"{schema}, categories string")


@dataclass(frozen=True)
class ResponseModel:
    """The fitted preprocessing and random forest used to score encoded customer rows."""

    preparation: Preparation
    forest: Forest

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with ``score`` and ``prediction``. Supports streaming."""
        scored_df = predict(self.forest, self.preparation.transform(df))
        return scored_df.drop(VECTOR_COL, *self.preparation.selected)

    def explain(self, df: DataFrame) -> DataFrame:
        """Score ``df``, adding ``base_score`` and one ``<feature>_effect`` per derived feature.

        Each split on a row's decision path attributes the change in node score to its feature.
        The base score and the contributions, averaged over the trees, sum to the row's score.
        """
        features = self.preparation.recipe.outputs
        forest = self.forest
        # Safe to collect: the node count is bounded by the forest's shape, not the data size.
        bias, contribs = compute_path_contributions(
            self.export(df.sparkSession).collect(), features
        )
        scored_df = predict(
            forest.copy({forest.leafCol: "_leaves"}), self.preparation.transform(df)
        )
        leaf_ids = vector_to_array("_leaves").cast("array<int>")
        effects = {
            f"{name}_effect": sum_contributions("_leaves", contribs[name])
            for name in features
        }
        leaves_df = scored_df.withColumn("_leaves", leaf_ids).withColumn(
            "base_score", lit(bias)
        )
        return leaves_df.withColumns(effects).drop(
            VECTOR_COL, "_leaves", *self.preparation.selected
        )

    def save(
        self, spark: SparkSession, folder: str, version: int | None = None
    ) -> None:
        """Save the preprocessing and forest as one version in ``folder``, by default the next."""
        versions = saved_versions(spark, folder)
        with versions.publishing(
            versions.next_number() if version is None else version
        ) as staging_folder:
            self.forest.save(f"{staging_folder}/forest")
            write_preparation(spark, self.preparation, staging_folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "ResponseModel":
        """Load a saved model. Defaults to the latest version."""
        versions = saved_versions(spark, folder)
        version = versions.latest() if version is None else version
        forest = Forest.load(f"{versions.path(version)}/forest")
        return cls(load_preparation(spark, folder, version), forest)

    def feature_importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by impurity-based importance and include their chi-square statistics."""
        names = self.preparation.selected
        importances = dict(
            zip(names, self.forest.featureImportances.toArray().tolist())
        )
        ranked_names = sorted(names, key=lambda name: (-importances[name], name))
        rows = [
            (name, importances[name], rank, self.preparation.statistics[name])
            for rank, name in enumerate(ranked_names, start=1)
        ]
        schema = (
            "feature string, importance double, importance_rank int, statistic double"
        )
        return create_small_df(spark, rows, schema)

    def export(self, spark: SparkSession) -> DataFrame:
        """Export one row per tree node, using derived feature values instead of category indices.

        To score a row, start each tree at node 0. Go to ``left_node`` if ``split_feature`` is at
        most ``threshold`` or in ``left_values``, and to ``right_node`` if it exceeds ``threshold``
        or is in ``right_values``. A category in neither list follows ``unseen_go_left``. The
        row's score is the mean ``score`` of the leaves it reaches.
        """
        forest_path = f"{create_temp_folder(spark, 'export')}/forest"
        self.forest.save(forest_path)
        nodes_df = spark.read.parquet(f"{forest_path}/data").select(
            "treeID", "nodeData.*"
        )

        names = self.preparation.selected
        categories = self.preparation.categories
        feature_idx = col("split.featureIndex")
        split = col("split.leftCategoriesOrThreshold")
        is_split = col("leftChild") >= 0
        is_categorical = col("split.numCategories") > 0
        lookups = [
            lit(list(categories.get(name, ()))).cast("array<double>") for name in names
        ]
        values = get(array(*lookups).cast("array<array<double>>"), feature_idx)
        left_values = transform(split, lambda index: get(values, index.cast("int")))
        class_weights = col("impurityStats")
        return nodes_df.select(
            col("treeID").alias("tree_no"),
            col("id").alias("node_no"),
            get(lit(list(names)).cast("array<string>"), feature_idx).alias(
                "split_feature"
            ),
            when(is_split & ~is_categorical, split[0]).alias("threshold"),
            when(is_categorical, left_values).alias("left_values"),
            when(is_categorical, array_except(values, left_values)).alias(
                "right_values"
            ),
            # MLlib tests membership in the shorter list, so unseen categories follow the longer.
            when(is_categorical, 2 * size(split) > size(values)).alias(
                "unseen_go_left"
            ),
            when(is_split, col("leftChild")).alias("left_node"),
            when(is_split, col("rightChild")).alias("right_node"),
            when(is_split, col("gain")).alias("gain"),
            col("rawCount").alias("n_rows"),
            try_divide(class_weights[1], class_weights[0] + class_weights[1]).alias(
                "score"
            ),
        )
