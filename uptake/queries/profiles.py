"""Profile customer data: summary statistics, correlations, PCA and data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from uptake.insurance import (
    FEATURES,
    LABEL,
    LABELLED,
    MEASURES,
    RECIPE,
    SEGMENTS,
    TRAINING_CSV,
    UNLABELLED,
)
from uptake.operators.correlation import (
    co_moments,
    covariance,
    mixed_pearson,
    with_pair_names,
    pearson,
)
from uptake.operators.forest import ForestSettings
from uptake.operators.pca import Components, scatter_grid
from uptake.operators.summary import bin_boundaries, center, describe, quality_report
from uptake.plans.profile import IncrementalProfile, build_profile
from uptake.queries.inputs import (
    derived_policyholders,
    export_lines,
    valid_policyholders,
)
from uptake.sources.csv_lines import parse_lines
from uptake.sources.storage import materialize, create_temp_folder
from uptake.sources.tables import read_table

_NON_REGION_FEATURES = tuple(name for name in FEATURES if name != "region_code")


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, range, mean and standard deviation per encoded column, ignoring its nulls."""
    encoded = LABELLED.encode(read_table(spark, data_dir, "policyholders"))
    return describe(encoded, LABELLED.columns).withColumnRenamed(
        "feature", "column_name"
    )


def profile_by_region_and_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each feature by region and response class."""
    df = valid_policyholders(spark, data_dir)
    summaries = describe(df, _NON_REGION_FEATURES, ["region_code", LABEL])
    return summaries.withColumnRenamed("n_values", "n_rows")


def profile_training_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pre-training summary and correlation matrix for the labelled export."""
    parsed = parse_lines(export_lines(spark, data_dir, "training"), TRAINING_CSV)
    # Profiling takes two passes, so materialize the parsed integers to avoid parsing twice.
    return build_profile(
        materialize(parsed.select(*LABELLED.columns), "parsed"), LABELLED
    )


def incremental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled export's cumulative profile after each file, built in two batches."""
    lines = export_lines(spark, data_dir, "training")
    profile = IncrementalProfile(
        spark, create_temp_folder(spark, "profile"), TRAINING_CSV
    )
    latest_file = lines.agg(max_by("file_name", "line_no")).first()[0]
    profile.add(lines.filter(col("file_name") != latest_file))
    profile.add(lines.filter(col("file_name") == latest_file))
    return profile.history()


def center_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean-center the features of valid policyholders."""
    return center(
        valid_policyholders(spark, data_dir).select("id", *FEATURES), FEATURES
    )


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population covariance for every ordered pair of features."""
    pairs = with_pair_names(
        co_moments(valid_policyholders(spark, data_dir), FEATURES), FEATURES
    )
    return pairs.select("feature_a", "feature_b", covariance().alias("covariance"))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard and mixed Pearson correlations for every ordered pair of features."""
    pairs = with_pair_names(
        co_moments(valid_policyholders(spark, data_dir), FEATURES), FEATURES
    )
    correlations = [pearson().alias("pearson_r"), mixed_pearson().alias("mixed_r")]
    return pairs.select("feature_a", "feature_b", *correlations)


def pearson_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between features within each region."""
    pairs = co_moments(
        valid_policyholders(spark, data_dir), _NON_REGION_FEATURES, ["region_code"]
    )
    named_pairs = with_pair_names(pairs.filter("slot_a < slot_b"), _NON_REGION_FEATURES)
    return named_pairs.select(
        "region_code", "feature_a", "feature_b", "n_rows", pearson().alias("pearson_r")
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project valid policyholders onto the top three principal components."""
    return _project_with_pca(spark, data_dir, 3).select("id", "pc1", "pc2", "pc3")


def pca_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per grid cell of the 2D PCA projection, using a cell size of 10."""
    return scatter_grid(_project_with_pca(spark, data_dir, 2), LABEL, cell_size=10)


def pca_scatter_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per grid cell of the 3D PCA projection, using a cell size of 20."""
    return scatter_grid(
        _project_with_pca(spark, data_dir, 3), LABEL, cell_size=20, axes="xyz"
    )


def approx_bin_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantile bin boundaries for each numeric feature, using the forest's bin count."""
    df = read_table(spark, data_dir, "policyholders")
    return bin_boundaries(df, [*MEASURES, *SEGMENTS], ForestSettings.bins)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, disallowed and distinct values per column of policyholders and prospects."""
    policyholders, prospects = (
        quality_report(read_table(spark, data_dir, name), encoding).select(
            lit(name).alias("table_name"), "*"
        )
        for name, encoding in (("policyholders", LABELLED), ("prospects", UNLABELLED))
    )
    return policyholders.union(prospects)


def _project_with_pca(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    df = derived_policyholders(spark, data_dir)
    return Components.fit(co_moments(df, RECIPE.outputs), k).project(df, RECIPE.outputs)
