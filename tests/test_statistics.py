"""Check chi-square tests, correlations, PCA and sketches against MLlib, NumPy and brute force."""

import gzip
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import PCA
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql.functions import col

from tests import made_up
from tests.helpers import assert_same_rows, run_duckdb_query, rows_of
from uptake.execution import broadcast_if_small, create_small_df
from uptake.insurance import RECIPE, TRAINING_CSV
from uptake.operators import correlation
from uptake.operators.chi_square import chi_square, value_counts
from uptake.operators.pca import Components
from uptake.operators.summary import bin_boundaries, distinct_counts
from uptake.operators.vectors import assemble_vector, pack
from uptake.plans.profile import IncrementalProfile
from uptake.queries import features_sql, inputs, profiles, profiles_sql, selection, wide
from uptake.queries.inputs_sql import ELEMENTS_CTE

PARAMETRIZE_DATASETS = pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])


def leading_components(matrix, k):
    _, singular_values, vectors = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    loadings = [vector * np.sign(max(vector, key=abs)) for vector in vectors[:k]]
    return np.array(loadings), singular_values**2 / (len(matrix) - 1)


def read_complete_vectors(data_dir):
    sql = f"WITH {ELEMENTS_CTE} SELECT list(v ORDER BY slot) FROM elements GROUP BY id"
    return np.array(run_duckdb_query(data_dir, sql).column(0).to_pylist())


def assert_equal_frequency_bins(boundaries, values):
    values, n = np.sort(values), len(values)
    assert len(boundaries) == 24 and boundaries == sorted(boundaries)
    for k, boundary in enumerate(boundaries, start=1):
        low_rank, high_rank = (
            np.searchsorted(values, boundary, side) for side in ("left", "right")
        )
        assert low_rank < high_rank
        assert (
            low_rank <= (k / 25 + 0.001) * n + 1
            and high_rank >= (k / 25 - 0.001) * n - 1
        )


def test_chi_square_matches_manual_calculation(spark):
    cells = {(0, 0): 30, (0, 1): 10, (1, 0): 20, (1, 1): 40}
    rows = [(value, 7, label) for (value, label), n in cells.items() for _ in range(n)]
    df = create_small_df(spark, rows, "x long, constant long, y long")
    results = chi_square(value_counts(df, ["x", "constant"], "y"))
    assert rows_of(results.select("slot", "statistic", "dof", "p_value")) == [
        (0, pytest.approx(50 / 3), 1, pytest.approx(4.455709e-05)),
        (1, 0.0, 0, 1.0),
    ]


def test_chi_square_stays_precise_for_trillions_of_rows(spark):
    group_size = 3 * 10**12 + 1
    positives = 33 * 10**10 + 7
    delta = 12_345
    cells = [
        (0, 0, group_size, positives - delta),
        (0, 1, group_size, positives + delta),
    ]
    counts = create_small_df(
        spark, cells, "slot int, value long, n_rows long, positives long"
    )
    expected = 2 * delta**2 * group_size / (positives * (group_size - positives))
    assert chi_square(counts).first().statistic == pytest.approx(expected, rel=1e-9)


def test_chi_square_supports_cardinality_above_mllib_limit(spark):
    df = spark.range(30_000).withColumn("y", col("id") % 2)
    result = chi_square(value_counts(df, ["id"], "y")).first()
    assert (result.statistic, result.dof) == (30_000, 29_999)


def test_chi_square_matches_mllib(spark, sample_dir):
    df = inputs.derived_policyholders(spark, sample_dir)
    vectors = df.select("response", assemble_vector(RECIPE.outputs))
    actual = {
        row.feature: row
        for row in selection.chi_square_test(spark, sample_dir).collect()
    }
    expected = ChiSquareTest.test(vectors, "features", "response", flatten=True)
    for slot, p_value, dof, statistic in expected.collect():
        row = actual[RECIPE.outputs[slot]]
        assert tuple(row)[1:] == pytest.approx((statistic, dof, p_value), abs=1e-6)


def test_correlations_are_stable_for_large_offsets_and_small_scales(spark):
    columns = {
        "x": "id",
        "far": "1e15 - id",
        "tiny": "1e-12 * id * id",
        "constant": "0.1D",
    }
    df = spark.range(5, numPartitions=3).selectExpr(
        *(f"{e} AS {n}" for n, e in columns.items())
    )
    expected = [1.0, -1.0, np.corrcoef(np.arange(5), np.arange(5) ** 2)[0, 1], None]
    ungrouped = correlation.co_moments(df, list(columns))
    grouped = correlation.co_moments(
        df.selectExpr("*", "int(NULL) AS g"), list(columns), ["g"]
    )
    packed = correlation.vector_co_moments(
        df.select(pack([*columns]).alias("features")), 4
    )
    metrics = [
        correlation.pearson(),
        correlation.mixed_pearson(),
        correlation.covariance(),
    ]
    for moments in (ungrouped, grouped, packed):
        x_pairs = (
            moments.filter("slot_a = 0")
            .orderBy("slot_b")
            .select(*metrics, "mean_a")
            .collect()
        )
        assert [row[0] for row in x_pairs] == pytest.approx(expected)
        assert tuple(x_pairs[0]) == pytest.approx((1.0, 0.8, 2.0, 2.0))


def write_feature_vectors(folder, vectors):
    rows = [
        {"id": key, "features": vector} for key, vector in enumerate(vectors.tolist())
    ]
    return made_up.write_tables(folder, {"feature_vectors": rows})


@pytest.mark.parametrize("factor", [1e80, 1e-90])
def test_wide_statistics_are_scale_invariant(spark, tmp_path, factor):
    vectors = np.random.default_rng(1).normal(size=(60, 40)).cumsum(axis=1)
    data_dir = write_feature_vectors(tmp_path, vectors * factor)
    actual = [row[2] for row in rows_of(wide.pearson_matrix_wide(spark, data_dir))]
    np.testing.assert_allclose(
        actual, np.corrcoef(vectors.T)[np.triu_indices(40, 1)], atol=1e-9
    )
    loadings, variances = leading_components(vectors, 3)
    components = np.array(rows_of(wide.pca_components(spark, data_dir)))
    np.testing.assert_allclose(components[:, 2], loadings.ravel(), atol=1e-6)
    np.testing.assert_allclose(components[::40, 3], variances[:3] * factor**2)


def test_extreme_outlier_yields_finite_statistics_and_raises_in_pca(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(100, 40))
    vectors[7, 3] = 1e160
    data_dir = write_feature_vectors(tmp_path, vectors)
    scaled = vectors / np.abs(vectors).max(axis=0)
    actual = [row[2] for row in rows_of(wide.pearson_matrix_wide(spark, data_dir))]
    np.testing.assert_allclose(
        actual, np.corrcoef(scaled.T)[np.triu_indices(40, 1)], atol=1e-9
    )
    assert (
        wide.correlated_feature_groups(spark, data_dir)
        .filter("group_size > 1")
        .isEmpty()
    )
    summary = wide.describe_vector_slots(spark, data_dir).filter("slot = 3").first()
    assert (summary.mean_value, summary.stddev_value) == pytest.approx((1e158, 1e159))
    with pytest.raises(OverflowError, match="eigenvalue"):
        wide.pca_components(spark, data_dir)


def test_variance_is_independent_of_outlier_position(spark):
    n_rows, fraction = 1_000_000, 101 / 1_000_000
    for is_outlier in ("id < 101", f"id >= {n_rows - 101}"):
        df = spark.range(n_rows).selectExpr(
            f"IF({is_outlier}, 1000000000000003, 3) AS x"
        )
        variance = (
            correlation.co_moments(df, ["x"])
            .select(correlation.covariance())
            .first()[0]
        )
        assert variance == pytest.approx(1e30 * fraction * (1 - fraction), rel=1e-10)


def test_only_small_dataframes_are_broadcast(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert_same_rows(broadcast_if_small(df, max_rows=10), df)


def test_pca_projections_are_not_centered(spark):
    df = create_small_df(spark, [(1, 1), (2, 2), (3, 3)], "a long, b long")
    moments = correlation.co_moments(df, ["a", "b"])
    projected = Components.fit(moments, 1).project(df, ["a", "b"])
    assert [row.pc1 for row in projected.collect()] == pytest.approx(
        math.sqrt(2) * np.arange(1, 4)
    )
    with pytest.raises(ValueError, match="k must lie"):
        Components.fit(moments, 3)


def test_pca_components_match_mllib_up_to_sign(spark, small_dir):
    df = inputs.derived_policyholders(spark, small_dir)
    actual = Components.fit(correlation.co_moments(df, RECIPE.outputs), 3)
    expected = PCA(k=3, inputCol="features").fit(
        df.select(assemble_vector(RECIPE.outputs))
    )
    assert np.abs(actual.loadings @ expected.pc.toArray()) == pytest.approx(
        np.eye(3), abs=1e-9
    )


@PARAMETRIZE_DATASETS
def test_pca_projection_and_scatter_match_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table = np.array(rows_of(run_duckdb_query(data_dir, features_sql.DERIVED_FEATURES)))
    points = table[:, 1:-1] @ leading_components(table[:, 1:-1], 3)[0].T
    actual = rows_of(profiles.pca_project(spark, data_dir))
    assert [row[0] for row in actual] == table[:, 0].tolist()
    np.testing.assert_allclose(
        [row[1:] for row in actual], points, rtol=1e-6, atol=1e-6
    )

    grids = {profiles.pca_scatter_grid: (2, 10), profiles.pca_scatter_cubes: (3, 20)}
    for query, (n_dims, width) in grids.items():
        cells = [
            tuple(cell)
            for cell in np.floor(points[:, :n_dims] / width).astype(int).tolist()
        ]
        positives = Counter(
            cell for cell, response in zip(cells, table[:, -1]) if response
        )
        expected = sorted(
            (*cell, n, positives[cell]) for cell, n in Counter(cells).items()
        )
        assert rows_of(query(spark, data_dir)) == expected


@PARAMETRIZE_DATASETS
def test_wide_pca_components_match_numpy(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    loadings, variances = leading_components(read_complete_vectors(data_dir), 3)
    expected = [
        (k + 1, slot, loadings[k, slot], variances[k], variances[k] / variances.sum())
        for k in range(3)
        for slot in range(40)
    ]
    np.testing.assert_allclose(
        rows_of(wide.pca_components(spark, data_dir)), expected, atol=1e-6
    )


@PARAMETRIZE_DATASETS
def test_numeric_features_get_equal_frequency_bins(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = rows_of(profiles.approx_bin_boundaries(spark, data_dir))
    names = {"age", "region_code", "annual_premium", "policy_sales_channel", "vintage"}
    assert {row[0] for row in rows} == names
    for name in names:
        values = run_duckdb_query(data_dir, f"SELECT {name} FROM policyholders")[
            0
        ].drop_null()
        assert_equal_frequency_bins(
            [row[2] for row in rows if row[0] == name], values.to_numpy()
        )


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    df = spark.range(1_000_000, numPartitions=40).selectExpr(
        "id * id AS x", "id % 5 AS y"
    )
    boundaries = [row[2] for row in rows_of(bin_boundaries(df, ["x"], 25))]
    assert_equal_frequency_bins(boundaries, np.arange(1_000_000) ** 2)
    assert rows_of(
        distinct_counts(df.select(pack(["x", "y"]).alias("features")), 4)
    ) == [
        (0, 1_000_000, pytest.approx(1_000_000, rel=0.05), False),
        (1, 1_000_000, 5, False),
    ]


@PARAMETRIZE_DATASETS
def test_distinct_values_per_slot(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = read_complete_vectors(data_dir)
    counts = [len(np.unique(values)) for values in vectors.T]
    expected = [
        (s, len(vectors), pytest.approx(n, rel=0.05), n <= 4)
        for s, n in enumerate(counts)
    ]
    assert rows_of(wide.approx_distinct_values(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "query",
    [
        profiles.pca_project,
        profiles.pca_scatter_grid,
        profiles.approx_bin_boundaries,
        wide.pca_components,
        wide.approx_distinct_values,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_incremental_profile_is_independent_of_batching(spark, odd_dir, tmp_path):
    lines = inputs.export_lines(spark, odd_dir, "training")
    is_big_file = col("file_name") == "big.csv"
    for batch in (lines.filter(is_big_file), lines.filter(is_big_file), lines):
        IncrementalProfile(spark, str(tmp_path), TRAINING_CSV).add(batch)
    history = IncrementalProfile(spark, str(tmp_path), TRAINING_CSV).history()
    assert_same_rows(
        history, run_duckdb_query(odd_dir, profiles_sql.CUMULATIVE_FILE_PROFILES)
    )


def test_incremental_profile_reads_only_new_files(spark, tmp_path):
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    line_template = "1,Male,{},1,28,0,1-2 Year,Yes,100,26,217,1\n"
    profile = IncrementalProfile(spark, str(tmp_path / "profile"), TRAINING_CSV)
    (export_dir / "z 1.csv.gz").write_bytes(
        gzip.compress(line_template.format(20).encode())
    )
    profile.add_folder(str(export_dir))
    # Corrupt the processed file so that any attempt to reread it fails.
    (export_dir / "z 1.csv.gz").write_bytes(b"no longer an archive")
    (export_dir / "a.csv").write_text(line_template.format(40))
    profile.add_folder(str(export_dir))
    profile.add_folder(str(export_dir))
    age_stats = (
        profile.history().filter("feature = 'age'").select("n_rows", "mean_value")
    )
    assert rows_of(age_stats) == [(1, 20.0), (2, 30.0)]
