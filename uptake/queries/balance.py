"""Class imbalance queries: responder prevalence, class weights, data splits and oversampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from uptake.insurance import LABEL, LABELLED, SEGMENTS
from uptake.operators import sampling
from uptake.operators.grouping import aggregate_segments
from uptake.queries.inputs import labelled_policyholders
from uptake.sources.tables import read_table


def class_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate overall, per region and per sales channel."""
    df = labelled_policyholders(spark, data_dir)
    return aggregate_segments(
        df, SEGMENTS, sampling.prevalence_aggregates(LABEL), overall=True
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled policyholder so that both classes have the same total weight."""
    df = labelled_policyholders(spark, data_dir)
    weight = sampling.class_weight(LABEL, sampling.positive_share(df, LABEL))
    return df.select("id", col(LABEL).alias("label"), weight.alias("weight"))


def train_check_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split policyholders 70/30 into training and holdout, then split training 80/20 for tuning."""
    return sampling.split(
        read_table(spark, data_dir, "policyholders").select("id", LABEL), "id"
    )


def sample_with_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample responders with replacement, drawing about half as many rows as there are responders."""
    responders_df = read_table(spark, data_dir, "policyholders").filter(col(LABEL) == 1)
    sampled_df = sampling.sample_with_replacement(responders_df, "id", fraction=0.5)
    return sampled_df.select("id", "draw_no", *LABELLED.columns)


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all policyholders, with responders randomly oversampled by about 15%."""
    oversampled_df = sampling.oversample(
        read_table(spark, data_dir, "policyholders"), "id", LABEL
    )
    return oversampled_df.select("id", "copy_no", *LABELLED.columns)


def training_balance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total weight per class and split after weighting, splitting and oversampling."""
    df = labelled_policyholders(spark, data_dir)
    balanced_df = sampling.balance_classes(
        df, "id", LABEL, sampling.positive_share(df, LABEL)
    )
    return sampling.balance_report(balanced_df, LABEL)
