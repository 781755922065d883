"""Build model features for training and for scoring."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from uptake.execution import run_concurrently
from uptake.insurance import CATEGORY_VALUES, FEATURES, LABEL, LABELLED, RECIPE
from uptake.operators import columns
from uptake.operators.preparation import Preparation
from uptake.operators.vectors import pack
from uptake.plans import training
from uptake.plans.model import describe_preparation, load_preparation, save_preparation
from uptake.queries.inputs import (
    derived_policyholders,
    export_rows,
    prepare_export_training_sets,
    valid_deliveries,
    valid_policyholders,
)
from uptake.sources.storage import create_temp_folder
from uptake.sources.tables import read_table


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each policyholder's categories and report the first column that cannot be encoded."""
    policyholders_df = read_table(spark, data_dir, "policyholders")
    flagged_df = policyholders_df.withColumn(
        "first_uncoded", LABELLED.first_unusable([*CATEGORY_VALUES])
    )
    return LABELLED.encode(flagged_df).select("id", *CATEGORY_VALUES, "first_uncoded")


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid policyholder's premium, both raw and min-max scaled to [0, 200]."""
    df = valid_policyholders(spark, data_dir)
    scaled_premium = RECIPE.expression("annual_premium", RECIPE.fit_bounds(df))
    return df.select("id", "annual_premium", scaled_premium.alias("scaled_premium"))


def combine_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid policyholder's insured and damage flags and their combined feature."""
    combined_feature = RECIPE.expression("previously_insured", {}).alias(
        "insured_and_damage"
    )
    df = valid_policyholders(spark, data_dir)
    return df.select("id", "previously_insured", "vehicle_damage", combined_feature)


def bucket_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid policyholder's age and its 10-year bucket."""
    age_bucket = RECIPE.expression("age", {}).alias("age_decade")
    return valid_policyholders(spark, data_dir).select("id", "age", age_bucket)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for valid policyholders: scale premium, combine flags and bucket age."""
    return derived_policyholders(spark, data_dir)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid policyholder's id, label and an array of the ten encoded features."""
    df = valid_policyholders(spark, data_dir)
    label = col(LABEL).cast("double")
    return df.select("id", label.alias("label"), pack(FEATURES).alias("features"))


def fit_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save, reload and describe the scaling bounds, feature selection and category indices."""
    folder = create_temp_folder(spark, "preparation")
    save_preparation(spark, _fit_on_policyholders(spark, data_dir), folder)
    return describe_preparation(spark, load_preparation(spark, folder))


def prepare_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the training export for the forest: features, weight, split and copy count."""
    datasets = prepare_export_training_sets(spark, data_dir)
    features = _all_features(datasets.preparation)
    return datasets.rows.select(
        "line_no", "label", *features, "weight", "side", "copies"
    )


def prepare_training_split_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess policyholders, fitting only on the training split to avoid data leakage."""
    datasets = training.prepare_training(
        valid_policyholders(spark, data_dir), RECIPE, "id", LABEL
    )
    return datasets.rows.select(
        "id", "side", "label", *_all_features(datasets.preparation), "weight"
    )


def prepare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess scoring rows with the features selected in training; refit bounds and indices."""
    preparation, scoring_df = run_concurrently(
        spark,
        [
            lambda: Preparation.fit(
                export_rows(spark, data_dir, "training"), RECIPE, LABEL
            ),
            lambda: export_rows(spark, data_dir, "scoring"),
        ],
    )
    return (
        preparation.refit(scoring_df)
        .transform(scoring_df)
        .select("line_no", *_all_features(preparation))
    )


def prepare_scoring_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply preprocessing fitted on policyholders to prospects to avoid training-serving skew."""
    preparation = _fit_on_policyholders(spark, data_dir)
    prepared_df = preparation.transform(valid_deliveries(spark, data_dir))
    return prepared_df.select("delivery_id", "id", *_all_features(preparation))


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each prospect's derived features with the model's feature selection and order."""
    preparation = _fit_on_policyholders(spark, data_dir)
    derived_df = RECIPE.derive(valid_deliveries(spark, data_dir), preparation.bounds)
    aligned_df = columns.align_columns(
        derived_df, preparation.selected, keep=["delivery_id"]
    )
    return aligned_df.select(
        "delivery_id", pack(preparation.selected).alias("features")
    )


def _fit_on_policyholders(spark: SparkSession, data_dir: str) -> Preparation:
    return Preparation.fit(valid_policyholders(spark, data_dir), RECIPE, LABEL)


def _all_features(preparation: Preparation) -> list[Column]:
    """Return all feature columns, with nulls for unselected ones to keep the schema stable."""
    return [
        (
            col(name)
            if name in preparation.selected
            else lit(None).cast("long").alias(name)
        )
        for name in preparation.recipe.outputs
    ]
