"""Test the physical plan properties that determine how the queries scale."""

import re
import time
from contextlib import nullcontext
from threading import Lock

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from tests.helpers import assert_same_rows, executed_plan, rows_of
from uptake.execution import run_concurrently, settings, storage_memory
from uptake.insurance import REPLY_WINDOW
from uptake.operators.forest import (
    ForestSettings,
    fit_forest,
    max_concurrent_fits,
    held_for_fitting,
    predict,
    shared_by_fits,
    tune_bins,
)
from uptake.operators.ordering import Order, add_row_numbers
from uptake.operators.preparation import FeatureSpec
from uptake.operators.replies import label_from_replies, match_replies
from uptake.operators.sampling import (
    FIT,
    TRAINING,
    Sampling,
    class_weight,
    oversample,
    positive_share,
)
from uptake.operators.skew import hot_keys
from uptake.operators.vectors import assemble_vector
from uptake.plans import experiments, training
from uptake.queries import (
    balance,
    exports,
    features,
    inputs,
    models,
    predictions,
    profiles,
    selection,
    wide,
)
from uptake.sources.storage import list_names
from uptake.sources.tables import read_table

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting the rows any job reads from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


def get_materialized_caches(spark):
    """Return the plan of each cached RDD that has data on disk, keyed by RDD ID."""
    caches = spark.sparkContext._jsc.sc().getRDDStorageInfo()
    return {cache.id(): cache.name() for cache in caches if cache.diskSize()}


def get_new_cache_validation_flags(spark, caches_before):
    """Return whether each cache materialized since ``caches_before`` includes fit input validation."""
    caches = get_materialized_caches(spark)
    return [
        "raise_error" in caches[rdd_id]
        for rdd_id in caches.keys() - caches_before.keys()
    ]


def trees_of(forest):
    return forest.toDebugString.partition("\n")[2]


def count_shuffles(plan):
    return len(re.findall(r"\bExchange (?:hash|range|Single|RoundRobin)", plan))


@pytest.mark.parametrize(
    ("query", "most_shuffles"),
    [
        (exports.coerce_integers, 0),
        (features.derive_features, 0),
        (features.prepare_training_split_first, 0),
        (balance.class_weights, 0),
        (balance.train_check_split, 0),
        (balance.oversample_minority, 0),
        (profiles.center_columns, 0),
        (profiles.pca_project, 0),
        (wide.index_categoricals, 0),
        (profiles.describe_columns, 1),
        (profiles.pearson_matrix, 1),
        (profiles.pearson_by_region, 1),
        (balance.class_prevalence, 1),
        (predictions.metrics_by_segment, 1),
        (profiles.profile_training_file, 2),
        (selection.chi_square_by_region, 2),
    ],
)
def test_plans_have_one_scan_bounded_shuffles_and_no_python_udfs(
    spark, small_dir, query, most_shuffles
):
    plan = executed_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1 and count_shuffles(plan) <= most_shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("query", "passes"),
    [
        (profiles.describe_columns, 1),
        (profiles.pearson_matrix, 2),
        (profiles.pca_project, 4),
        (features.prepare_training_split_first, 3),
        (models.forest_cross_validation, 2),
    ],
)
def test_table_scan_count_including_eager_actions(
    spark, small_dir, monkeypatch, query, passes
):
    df = read_table(spark, small_dir, "policyholders")
    tracked_df, n_read = with_read_counter(df)
    for module in (inputs, profiles):
        monkeypatch.setattr(module, "read_table", lambda *_: tracked_df)
    query(spark, small_dir).collect()
    assert n_read.value == passes * df.count()


def test_profiling_reads_export_lines_once(spark, small_dir, monkeypatch):
    lines_df = inputs.export_lines(spark, small_dir, "training")
    tracked_df, n_read = with_read_counter(lines_df)
    monkeypatch.setattr(profiles, "export_lines", lambda *_: tracked_df)
    profiles.profile_training_file(spark, small_dir).collect()
    assert n_read.value == lines_df.count()


def test_folds_read_precomputed_vectors_scaled_with_per_fold_bounds(spark, monkeypatch):
    x_expr = "CASE id WHEN 0 THEN 5000 ELSE id % 97 END AS x"
    df = spark.range(900).selectExpr(
        "id", x_expr, "int(pmod(hash(id), 97) < x) AS label"
    )
    spec = FeatureSpec(("x",), scaled={"x": 200})
    forest_settings = ForestSettings(trees=2, depth=2)
    plans = []

    def spy_fit(vectors, *args):
        plans.append(executed_plan(vectors))
        return fit_forest(vectors, *args)

    monkeypatch.setattr(experiments, "fit_forest", spy_fit)
    scores_df = experiments.cross_validate(
        df, spec, "id", "label", folds=3, settings=forest_settings
    )
    with held_for_fitting(df, "id", 900, forest_settings) as materialized_df:
        for fold in range(3):
            is_holdout = Sampling().fold("id", 3) == fold
            train_df = materialized_df.where(~is_holdout)
            weight = class_weight("label", positive_share(train_df, "label")).alias(
                "weight"
            )
            derived_df = spec.derive(materialized_df, spec.fit_bounds(train_df))
            vectors = derived_df.select("*", weight, assemble_vector(["x"]))
            expected_df = predict(
                fit_forest(vectors.where(~is_holdout), forest_settings),
                vectors.where(is_holdout),
            )
            actual = dict(
                rows_of(scores_df.where(col("fold_no") == fold).select("id", "score"))
            )
            assert actual == pytest.approx(
                dict(rows_of(expected_df.select("id", "score"))), abs=1e-9
            )
    assert len(plans) == 3 and not any(re.search(r"UDF|array", plan) for plan in plans)


@pytest.mark.parametrize(
    ("gigabytes", "trees", "n_features", "expected"),
    [
        (0, 20, 9, 1),
        (4, 20, 9, 1),
        (8, 20, 9, 2),
        (8, 100, 9, 1),
        (8, 20, 90, 1),
        (64, 20, 9, 4),
    ],
)
def test_concurrency_of_large_fits_is_limited_by_memory(
    spark, monkeypatch, gigabytes, trees, n_features, expected
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    monkeypatch.setattr(
        "uptake.operators.forest.storage_memory", lambda _: gigabytes * 10**9
    )
    assert (
        max_concurrent_fits(
            spark, 10_000_000, ForestSettings(trees).row_bytes(n_features)
        )
        == expected
    )


def test_storage_memory_is_fraction_of_heap(spark):
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    assert heap_bytes / 4 < storage_memory(spark) < heap_bytes


def test_each_feature_set_is_fitted_from_its_own_cached_vectors(spark, monkeypatch):
    df = spark.range(9_000).selectExpr(
        "id", "id AS a", "id div 7 AS b", "int(id > 6000) AS y"
    )
    forest_settings = ForestSettings(trees=2, depth=1)
    fit_calls = {}

    def spy_fit(vectors, fit_settings, name):
        vector_cols = [column for column, dtype in vectors.dtypes if dtype == "vector"]
        ordered_rows = vectors.select(spark_partition_id(), name).collect()
        fit_calls[name] = (vector_cols, vectors.storageLevel.useDisk, ordered_rows)
        return fit_forest(vectors, fit_settings, name)

    monkeypatch.setattr(experiments, "fit_forest", spy_fit)
    experiments.compare_feature_sets(
        df, FeatureSpec(("a", "b")), "id", "y", 1, settings=forest_settings
    )
    assert [call[:2] == ([name], True) for name, call in fit_calls.items()] == [
        True
    ] * 4
    train_df = df.where(Sampling().side("id") == TRAINING)
    with held_for_fitting(
        train_df, "id", train_df.count(), forest_settings
    ) as materialized_df:
        expected = materialized_df.select(
            spark_partition_id(), assemble_vector(["a", "b"])
        ).collect()
    assert [
        fit_calls[name][2] == expected for name in ("coded", "derived", "selected")
    ] == [True] * 3
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_all_candidates_are_validated_in_one_pass(spark):
    df = spark.range(200).selectExpr("id", "id % 2 AS label", "1D AS weight")
    forest = fit_forest(
        df.select("*", assemble_vector(["id"])), ForestSettings(trees=2)
    )
    tracked_df, n_read = with_read_counter(df)
    tuning = tune_bins(
        lambda _: forest, tracked_df.select("*", assemble_vector(["id"])), range(20, 30)
    )
    assert (tuning.candidates.count(), tuning.best.bins, n_read.value) == (10, 20, 200)


def test_baseline_and_candidate_fits_share_concurrency_limit(spark, monkeypatch):
    df = spark.range(300).selectExpr("id", "id % 9 AS x", "id % 2 AS y")
    fit_lock = Lock()
    datasets = training.prepare_training(df, FeatureSpec(("x",)), "id", "y")
    forest = fit_forest(datasets.training, ForestSettings(trees=2))

    def fake_exclusive_fit(*_):
        assert fit_lock.acquire(blocking=False)
        time.sleep(0.05)
        fit_lock.release()
        return forest

    monkeypatch.setattr(training, "fit_forest", fake_exclusive_fit)
    monkeypatch.setattr("uptake.operators.forest.MAX_ROWS_PER_CORE", 1)
    with datasets.trainer() as trainer:
        run_concurrently(spark, [trainer.baseline, trainer.tuned])


@pytest.mark.parametrize(
    ("fit_on", "oversampling", "expected"),
    [("all", 0.15, 3), ("training", 0.15, 3), ("training", 4.0, 1)],
)
def test_fit_concurrency_depends_on_training_row_count(
    spark, monkeypatch, fit_on, oversampling, expected
):
    df = spark.range(10_000).selectExpr("id", "id % 9 AS x", "id % 2 AS y")
    sampling = Sampling(oversampling=oversampling)
    datasets = training.prepare_training(
        df, FeatureSpec(("x",)), "id", "y", sampling, fit_on
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    monkeypatch.setattr("uptake.operators.forest.MAX_ROWS_PER_CORE", 25_000)
    with datasets.trainer() as trainer:
        assert sum(trainer.turns.acquire(blocking=False) for _ in range(10)) == expected
        assert datasets.n_training == pytest.approx(trainer.training.count(), rel=0.03)


def test_candidates_share_one_disk_cache_that_preserves_row_order(spark, monkeypatch):
    df = spark.range(12_000).selectExpr("id", "id AS x", "int(id > 9000) AS y")
    fit_calls = []
    datasets = training.prepare_training(df, FeatureSpec(("x",)), "id", "y")
    forest = fit_forest(datasets.training, ForestSettings(trees=2, depth=1))

    def collect_with_partition_ids(vectors):
        return vectors.select(
            spark_partition_id(), "label", "features", "weight"
        ).collect()

    def spy_fit(vectors, _):
        level = vectors.storageLevel
        fit_calls.append(
            (level.useDisk, level.useMemory, collect_with_partition_ids(vectors))
        )
        return forest

    monkeypatch.setattr(training, "fit_forest", spy_fit)
    with datasets.trainer() as trainer:
        fit_rows = collect_with_partition_ids(
            trainer.training.where(datasets.sampling.tuning_side("id") == FIT)
        )
        trainer.tuned()
        assert fit_calls[10:] == [
            (False, False, collect_with_partition_ids(trainer.training))
        ]
    assert [call == (True, False, fit_rows) for call in fit_calls[:10]] == [True] * 10
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


@pytest.mark.parametrize("vector", ["features", "projected"])
def test_shared_rows_are_validated_once_for_all_fits(spark, vector):
    df = spark.range(600, numPartitions=3).selectExpr(
        "id", "int(pmod(hash(id), 600) < id) AS label", "id % 3 / 2 AS weight"
    )
    tracked_df, n_read = with_read_counter(df)
    vectors = tracked_df.select("*", assemble_vector(["id"], into=vector))
    caches_before = get_materialized_caches(spark)
    settings_grid = [ForestSettings(trees=2, depth=2, bins=bins) for bins in (20, 21)]
    with shared_by_fits(vectors, vector) as shared_df:
        forests = [
            trees_of(fit_forest(shared_df, fit_settings, vector))
            for fit_settings in settings_grid
        ]
        assert (get_new_cache_validation_flags(spark, caches_before), n_read.value) == (
            [True],
            600,
        )
    assert forests == [
        trees_of(fit_forest(vectors, fit_settings, vector))
        for fit_settings in settings_grid
    ]


@pytest.mark.parametrize(
    ("column", "value", "fault"),
    [
        ("label", 2, "Labels"),
        ("weight", float("inf"), "Weights"),
        ("x", float("nan"), "values"),
    ],
)
def test_invalid_rows_are_rejected_before_cache_is_shared(spark, column, value, fault):
    df = spark.range(9).selectExpr("id AS x", "id % 2 AS label", "1D AS weight")
    invalid_df = df.withColumn(
        column, when(col("x") == 4, value).otherwise(col(column))
    )
    vectors = invalid_df.select("*", assemble_vector(["x"]))
    with pytest.raises(Exception, match=f"{fault} MUST"), shared_by_fits(vectors):
        pass
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_each_imbalance_variant_reads_training_split_once(spark, monkeypatch):
    df = spark.range(3_000).selectExpr(
        "id", "id AS x", "int(pmod(hash(id), 5000) < id) AS label"
    )
    forest_settings = ForestSettings(trees=2, depth=2)
    train_df = df.where(Sampling().side("id") == TRAINING)
    weight = class_weight("label", positive_share(train_df, "label")).alias("weight")
    tracked_df, n_read = with_read_counter(train_df.coalesce(2))
    weighted_df = tracked_df.select("id", "label", weight, assemble_vector(["x"]))
    actual_forests = []

    def spy_fit(*args):
        actual_forests.append(forest := fit_forest(*args))
        return forest

    monkeypatch.setattr(
        experiments, "held_for_fitting", lambda *_: nullcontext(weighted_df)
    )
    monkeypatch.setattr(experiments, "fit_forest", spy_fit)
    experiments.compare_imbalance_handling(
        df, FeatureSpec(("x",)), "id", "label", settings=forest_settings
    )
    assert n_read.value == 4 * train_df.count()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    variants = [weighted_df, weighted_df.withColumn("weight", lit(1.0))]
    variants += [oversample(variant, "id", "label") for variant in variants]
    expected_forests = [fit_forest(variant, forest_settings) for variant in variants]
    assert sorted(map(trees_of, actual_forests)) == sorted(
        map(trees_of, expected_forests)
    )


def test_tuning_with_and_without_validated_cache_exports_same_nodes(spark, monkeypatch):
    df = spark.range(900).selectExpr(
        "id", "id AS x", "int(pmod(hash(id), 900) < id) AS y"
    )
    datasets = training.prepare_training(df, FeatureSpec(("x",)), "id", "y")
    caches_before = get_materialized_caches(spark)
    validation_flags = []

    def spy_tune_bins(*args):
        tuning = tune_bins(*args)
        validation_flags.append(get_new_cache_validation_flags(spark, caches_before))
        return tuning

    monkeypatch.setattr(training, "tune_bins", spy_tune_bins)
    with datasets.trainer(ForestSettings(trees=2, depth=2)) as trainer:
        cached_result = trainer.tuned()
        assert validation_flags == [[True]]
        monkeypatch.setattr(training, "shared_by_fits", nullcontext)
        uncached_result = trainer.tuned()
    assert_same_rows(cached_result.candidates, uncached_result.candidates)
    assert_same_rows(
        cached_result.model.export(spark), uncached_result.model.export(spark)
    )


def test_row_numbering_with_ordered_partitions_adds_no_shuffle(spark):
    df = spark.range(4_000, numPartitions=3).selectExpr(
        "hash(id) AS key", "id % 2 AS g"
    )
    numbered_df = add_row_numbers(
        df, Order.of(df, "key"), partition_in_order=True, n=["g"]
    )
    rows = rows_of(numbered_df.where("g = 1").select("n", "key", spark_partition_id()))
    assert all(list(column) == sorted(column) for column in zip(*rows))
    assert len({row[2] for row in rows}) > 4
    baseline_df = add_row_numbers(df, Order.of(df, "key"), n=["g"])
    assert executed_plan(numbered_df).count("Exchange") == executed_plan(
        baseline_df
    ).count("Exchange")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = executed_plan(predictions.evaluate_predictions(spark, small_dir))
    assert (
        "ReadSchema: struct<model_name:string,prediction:double,label:bigint>" in plan
    )
    assert re.search(r"PushedFilters: \[.*In\(label", plan)


def test_top_customers_limit_is_applied_before_shuffle(spark, small_dir):
    plan = executed_plan(predictions.top_customers_per_channel(spark, small_dir))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        predictions.roc_curve,
        predictions.roc_auc_scores,
        predictions.best_threshold,
        predictions.gains_by_decile,
    ],
)
def test_rows_and_range_offsets_share_one_scan(spark, small_dir, query):
    plan = executed_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize("relate", [label_from_replies, match_replies])
def test_salting_spreads_hot_keys_across_partitions_without_changing_result(
    spark, relate
):
    df = spark.range(30_000, numPartitions=8).withColumn(
        "time", timestamp_seconds("id")
    )
    entries_df = df.selectExpr("IF(id % 3 = 0, 29999, id) AS id", "time AS scored_at")
    replies_df = df.selectExpr("IF(id % 3 = 0, 1, id) AS id", "time AS replied_at")
    salt_counts = [hot_keys(entries_df, "id"), hot_keys(replies_df, "id")]
    assert salt_counts == [{29_999: 21}, {1: 21}]
    with settings(spark, SHUFFLE_JOIN_CONF):
        salted_df = relate(
            entries_df,
            replies_df,
            REPLY_WINDOW,
            *salt_counts[: 2 if relate is match_replies else 1],
        )
        partition_sizes = [
            size
            for _, size in salted_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert_same_rows(salted_df, relate(entries_df, replies_df, REPLY_WINDOW))


def test_hot_keys_are_detected_by_row_count_not_fraction(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert hot_keys(spark.range(300), "id") == {}


def test_key_skewed_on_both_join_sides_is_salted_on_both(spark):
    df = spark.range(200).selectExpr("7L AS id", "timestamp_seconds(id) AS time")
    entries_df = df.toDF("id", "scored_at")
    replies_df = df.toDF("id", "replied_at")
    with settings(spark, SHUFFLE_JOIN_CONF | {"spark.sql.shuffle.partitions": "64"}):
        salt_counts = hot_keys(df, "id", rows_per_lane=50)
        matched_df = match_replies(
            entries_df, replies_df, REPLY_WINDOW, salt_counts, salt_counts
        )
        pdf = matched_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    assert (
        len(pdf)
        == len(pdf.drop_duplicates(["scored_at", "replied_at"]))
        == 200 * 201 // 2
    )
    assert (
        pdf.groupby("task")[["scored_at", "replied_at"]].nunique().max() < 150
    ).all()


def test_training_cleans_up_caches_and_checkpoints(spark, small_dir):
    for query in (models.forest_fit, models.grow_decision_tree):
        assert query(spark, small_dir).count()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
    assert list_names(spark, spark.sparkContext.getCheckpointDir()) == []


def test_fit_input_is_deterministic_for_stage_retries(spark):
    with held_for_fitting(spark.range(1_000), "id", 1_000) as df:
        sampled_rdd = df._jdf.rdd().sample(False, 0.5, 1)
        assert sampled_rdd.outputDeterministicLevel().toString() == "DETERMINATE"
