"""Profile, select, index and project the 40-slot feature vectors of the wide customer extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from uptake.insurance import VECTOR_WIDTH
from uptake.operators.chi_square import (
    chi_square,
    mark_selected,
    select_feature_indices,
    value_counts,
)
from uptake.operators.correlation import correlated_groups, pearson, vector_co_moments
from uptake.operators.encoding import CLASSES
from uptake.operators.pca import Components
from uptake.operators.preparation import (
    MAX_CATEGORIES,
    fit_categories,
    index_categories,
)
from uptake.operators.summary import describe_slots, distinct_counts
from uptake.operators.vectors import VECTOR_COL, pack, slot_names, unpack_vector
from uptake.queries.inputs import wide_vectors
from uptake.sources.tables import read_table

SLOTS = slot_names(VECTOR_WIDTH)


def describe_vector_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for every slot in any vector, including malformed vectors."""
    return describe_slots(read_table(spark, data_dir, "feature_vectors"))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each slot's cardinality and flag low-cardinality slots as categorical."""
    return distinct_counts(wide_vectors(spark, data_dir), MAX_CATEGORIES)


def index_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical slots of each vector as zero-based indices.

    The column's ``categories`` metadata lists the values of those slots in index order.
    """
    df = unpack_vector(wide_vectors(spark, data_dir), VECTOR_WIDTH)
    categories = fit_categories(df, SLOTS)
    indexed = pack(SLOTS).alias(VECTOR_COL, metadata={"categories": categories})
    return index_categories(df, categories).select("id", indexed)


def select_features_fpr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each slot for independence from the label and flag the selected slots."""
    test_results = mark_selected(
        chi_square(
            value_counts(_read_labelled_vectors(spark, data_dir), SLOTS, "label")
        )
    )
    return test_results.select("slot", "statistic", "dof", "p_value", "is_selected")


def project_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice the labelled vectors to the selected slots, listed in the ``slots`` metadata."""
    df = _read_labelled_vectors(spark, data_dir)
    selected_slots = select_feature_indices(df, SLOTS, "label")
    projected = pack([SLOTS[slot] for slot in selected_slots]).alias(
        VECTOR_COL, metadata={"slots": selected_slots}
    )
    return df.select("id", "label", projected)


def pearson_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations between slots."""
    pairs = _pairs(spark, data_dir).filter("slot_a < slot_b")
    return pairs.select("slot_a", "slot_b", pearson().alias("pearson_r"))


def correlated_feature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group slots connected by absolute correlations of at least 0.5 as candidates for merging."""
    return correlated_groups(_pairs(spark, data_dir), VECTOR_WIDTH, min_correlation=0.5)


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance of the top three principal components."""
    return Components.fit(_pairs(spark, data_dir), k=3).describe(spark)


def _read_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpack_vector(
        wide_vectors(spark, data_dir).filter(col("label").isin(*CLASSES)), VECTOR_WIDTH
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_co_moments(wide_vectors(spark, data_dir), VECTOR_WIDTH)
