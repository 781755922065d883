"""Training ablations and cross-validation. Inputs are encoded, labelled rows with a unique key."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    map_from_arrays,
    struct,
    when,
)

from uptake.execution import run_concurrently
from uptake.functions.features import Bounds
from uptake.functions.metrics import CONFUSION_CELLS, balanced_accuracy
from uptake.operators.chi_square import select_feature_indices
from uptake.operators.correlation import co_moments
from uptake.operators.forest import (
    Forest,
    ForestSettings,
    compare_forests,
    fit_forest,
    held_for_fitting,
    predict,
    require_non_empty,
    run_fits,
    shared_by_fits,
)
from uptake.operators.pca import Components
from uptake.operators.preparation import FeatureSpec
from uptake.operators.sampling import (
    TRAINING,
    Sampling,
    class_weight,
    oversample,
    prevalence_aggregates,
)
from uptake.operators.vectors import assemble_vector
from uptake.sources.storage import materialize


def compare_imbalance_handling(
    df: DataFrame,
    recipe: FeatureSpec,
    key: str,
    label: str,
    sampling: Sampling = Sampling(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate forests trained with class weights, oversampling, both and neither.

    All four variants use the same features, derived from the full dataset. Each variant's rows
    are sampled and validated once, rather than on every training pass.
    """
    labelled_df = df.withColumnRenamed(label, "label")
    is_training = sampling.side(key) == TRAINING
    train_labels = when(is_training, col("label"))
    bounds, stats = recipe.fit_bounds_with(
        labelled_df,
        count(train_labels).alias("n_rows"),
        avg(train_labels).alias("share"),
    )
    weight = class_weight("label", stats.share or 0.0).alias("weight")
    derived_df = recipe.derive(labelled_df, bounds)
    vector_df = derived_df.select(key, "label", weight, assemble_vector(recipe.outputs))

    def fit_variant(train_df: DataFrame) -> Forest:
        with shared_by_fits(train_df.drop(key)) as cached_df:
            return fit_forest(cached_df, settings)

    with held_for_fitting(
        vector_df.filter(is_training), key, stats.n_rows, settings
    ) as weighted_df:
        unweighted_df = weighted_df.withColumn("weight", lit(1.0))
        variants = {
            "plain": unweighted_df,
            "weights": weighted_df,
            "oversampling": oversample(unweighted_df, key, "label", sampling),
            "both": oversample(weighted_df, key, "label", sampling),
        }
        tasks = [partial(fit_variant, train_df) for train_df in variants.values()]
        row_bytes = settings.row_bytes(len(recipe.outputs))
        forests = dict(
            zip(variants, run_fits(df.sparkSession, tasks, stats.n_rows, row_bytes))
        )
    return _evaluate_variants(
        forests, vector_df.filter(~is_training), "variant_name", stats.n_rows
    )


def compare_feature_sets(
    df: DataFrame,
    recipe: FeatureSpec,
    key: str,
    label: str,
    n_components: int = 3,
    sampling: Sampling = Sampling(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Evaluate forests trained on encoded, derived, chi-square-selected and PCA features.

    Scaling bounds, feature selection, PCA and class weights are all fitted on the training split.
    Only the encoded columns are shuffled and checkpointed; each fit caches just its own vectors.
    """
    spark = df.sparkSession
    labelled_df = df.withColumnRenamed(label, "label")
    is_training = sampling.side(key) == TRAINING
    prevalence_aggs = prevalence_aggregates("label")
    bounds, stats = recipe.fit_bounds_with(
        labelled_df.filter(is_training), *prevalence_aggs
    )
    weight = class_weight("label", stats.prevalence or 0.0).alias("weight")
    n_training = stats.n_rows
    derived_exprs = {
        f"derived_{name}": recipe.expression(name, bounds) for name in recipe.outputs
    }
    derived_df = labelled_df.withColumns(derived_exprs)
    derived_cols = list(derived_exprs)
    selected_indices, pca = run_concurrently(
        spark,
        [
            lambda: select_feature_indices(
                derived_df.filter(is_training), derived_cols, "label"
            ),
            lambda: Components.fit(
                co_moments(derived_df.filter(is_training), derived_cols), n_components
            ),
        ],
    )
    feature_sets = {
        "coded": recipe.inputs,
        "derived": derived_cols,
        "selected": [derived_cols[index] for index in selected_indices],
        "projected": pca.names,
    }

    def build_vectors(split_df: DataFrame, *names: str) -> DataFrame:
        projected_df = pca.project(split_df.withColumns(derived_exprs), derived_cols)
        vector_cols = [assemble_vector(feature_sets[name], into=name) for name in names]
        return projected_df.select("label", weight, *vector_cols)

    def fit_feature_set(train_df: DataFrame, name: str) -> Forest:
        # Tag by name, or identical sets would share a cache entry that either fit could release.
        tagged_df = build_vectors(train_df, name).withColumn("feature_set", lit(name))
        with shared_by_fits(tagged_df, name) as cached_df:
            return fit_forest(cached_df, settings, name)

    encoded_df = labelled_df.filter(is_training).select(
        *dict.fromkeys([key, "label", *recipe.inputs])
    )
    with held_for_fitting(encoded_df, key, n_training, settings) as train_df:
        tasks = [partial(fit_feature_set, train_df, name) for name in feature_sets]
        row_bytes = settings.row_bytes(len(recipe.inputs))
        forests = dict(zip(feature_sets, run_fits(spark, tasks, n_training, row_bytes)))

    holdout_df = build_vectors(labelled_df.filter(~is_training), *feature_sets)
    metrics_df = _evaluate_variants(forests, holdout_df, "feature_set", n_training)
    sizes = map_from_arrays(
        lit(list(feature_sets)), lit([*map(len, feature_sets.values())])
    )
    n_features = sizes[col("feature_set")].alias("n_features")
    return metrics_df.select("feature_set", n_features, *metrics_df.columns[1:])


def cross_validate(
    df: DataFrame,
    recipe: FeatureSpec,
    key: str,
    label: str,
    folds: int = 5,
    sampling: Sampling = Sampling(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return out-of-fold predictions, with bounds, weights and a forest fitted on the other folds.

    The input is scanned twice: once for per-fold statistics and once to checkpoint it for all
    fits. Vectors are assembled once, in the second pass, and shared by folds with equal bounds.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {folds}")
    fold_no = sampling.fold(key, folds).alias("fold_no")
    folds_df = df.select(key, col(label).alias("label"), fold_no, *recipe.inputs)
    range_aggs = [
        struct(F.min(name), F.max(name)).alias(name) for name in recipe.scaled
    ]
    stats = (
        folds_df.groupBy("fold_no")
        .agg(*prevalence_aggregates("label"), *range_aggs)
        .collect()
    )
    n_rows = sum(row.n_rows for row in stats)
    require_non_empty(n_rows)
    train_stats = [
        [row for row in stats if row.fold_no != fold] for fold in range(folds)
    ]
    bounds, weights = zip(
        *(_pool_fold_stats(fold_stats, recipe) for fold_stats in train_stats)
    )
    vector_cols = [f"_features_{bounds.index(fold_bounds)}" for fold_bounds in bounds]
    columns = [key, "label", "fold_no"]
    for name, fold_bounds in dict(zip(vector_cols, bounds)).items():
        derived_exprs = [
            recipe.expression(feature, fold_bounds) for feature in recipe.outputs
        ]
        columns.append(assemble_vector(recipe.outputs, into=name, values=derived_exprs))

    def score_fold(checkpoint_df: DataFrame, fold: int) -> DataFrame:
        vector_df = checkpoint_df.select(
            key, "label", "fold_no", weights[fold], vector_cols[fold]
        )
        forest = fit_forest(
            vector_df.filter(col("fold_no") != fold), settings, vector_cols[fold]
        )
        scored_df = predict(forest, vector_df.filter(col("fold_no") == fold))
        return scored_df.select(key, "label", "fold_no", "score", "prediction")

    with held_for_fitting(folds_df, key, n_rows, settings, columns) as checkpoint_df:
        tasks = [partial(score_fold, checkpoint_df, fold) for fold in range(folds)]
        row_bytes = settings.row_bytes(len(recipe.outputs))
        scores_df = reduce(
            DataFrame.union, run_fits(df.sparkSession, tasks, n_rows, row_bytes)
        )
        return materialize(scores_df, "folds")


def _pool_fold_stats(
    stats: Sequence[Row], recipe: FeatureSpec
) -> tuple[dict[str, Bounds], Column]:
    """Combine per-fold statistics into scaling bounds and a class weight column."""
    if not stats:
        raise ValueError("there are too few rows to fill two folds")
    bounds = {
        name: Bounds(
            min(fold[name][0] for fold in stats), max(fold[name][1] for fold in stats)
        )
        for name in recipe.scaled
    }
    prevalence = sum(fold.positives for fold in stats) / sum(
        fold.n_rows for fold in stats
    )
    return bounds, class_weight("label", prevalence).alias("weight")


def _evaluate_variants(
    forests: Mapping[str, Forest], holdout_df: DataFrame, name: str, n_training: int
) -> DataFrame:
    return compare_forests(forests, holdout_df, name).select(
        name,
        (expr("tp + fp + fn + tn") + n_training).alias("n_valid"),
        *CONFUSION_CELLS,
        balanced_accuracy().alias("balanced_accuracy"),
    )
