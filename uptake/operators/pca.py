"""Principal component analysis (PCA) of unstandardised features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, floor

from uptake.execution import create_small_df
from uptake.functions.features import weighted_sum

# Loadings smaller than this are floating-point noise and are reported as 0.
LOADING_TOLERANCE = 1e-6
_SCHEMA = (
    "component int, slot int, loading double, eigenvalue double, explained_share double"
)


@dataclass(frozen=True)
class Components:
    """The leading eigenvectors of a sample covariance matrix, one per row of ``loadings``.

    Each is signed so that its largest-magnitude entry is positive, which makes fits reproducible.
    """

    loadings: np.ndarray
    eigenvalues: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, co_moments_df: DataFrame, k: int) -> "Components":
        """Fit ``k`` components from ungrouped ``co_moments`` or ``vector_co_moments``.

        Spark aggregates the data to an n_features x n_features matrix; only that is collected to
        the driver. It is normalised by the largest scale before the eigendecomposition, so the
        loadings are correct even if a variance overflows.
        """
        rows = co_moments_df.select(
            "slot_a", "slot_b", "n_rows", "co_moment", "scale_a"
        ).collect()
        n_features = max(row.slot_a for row in rows) + 1
        if not 1 <= k <= n_features:
            raise ValueError(
                f"k must lie between 1 and the {n_features} features, got {k}"
            )
        covariances = np.zeros((n_features, n_features))
        scales = np.zeros(n_features)
        for slot_a, slot_b, n_rows, co_moment, scale in rows:
            if n_rows > 1 and co_moment:
                covariances[slot_a, slot_b], scales[slot_a] = (
                    co_moment / (n_rows - 1),
                    scale,
                )
        max_scale = float(scales.max()) or 1.0
        covariances *= np.outer(scales / max_scale, scales / max_scale)
        # Sort by descending variance so one huge column does not cost smaller components precision.
        order = np.argsort(-covariances.diagonal(), kind="stable")
        eigenvalues, eigenvectors = np.linalg.eigh(covariances[np.ix_(order, order)])
        components = eigenvectors[np.argsort(order)].T[::-1][:k]
        signs = np.sign(components[np.arange(k), np.abs(components).argmax(axis=1)])
        top_eigenvalues = eigenvalues[::-1][:k]
        variances = np.array(
            [value * max_scale * max_scale for value in top_eigenvalues.tolist()]
        )
        return cls(
            components * signs[:, None],
            variances,
            top_eigenvalues / (covariances.trace() or 1.0),
        )

    @property
    def names(self) -> list[str]:
        """The names of the columns that ``project`` adds."""
        return [f"pc{i}" for i in range(1, len(self.loadings) + 1)]

    def project(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Add pc1, pc2, ...: the dot products of the uncentred ``columns`` with each component."""
        projections = [
            weighted_sum(dict(zip(columns, vector)))
            for vector in self.loadings.tolist()
        ]
        return df.withColumns(dict(zip(self.names, projections)))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and slot, or no rows if the data had zero variance."""
        if not np.isfinite(self.eigenvalues).all():
            raise OverflowError(
                "an eigenvalue is too large for a double; scale the features down"
            )
        loadings = np.where(
            np.abs(self.loadings) < LOADING_TOLERANCE, 0.0, self.loadings
        )
        rows = [
            (
                component + 1,
                slot,
                loading,
                self.eigenvalues[component],
                self.shares[component],
            )
            for (component, slot), loading in np.ndenumerate(loadings)
            if self.shares.any()
        ]
        return create_small_df(spark, rows, _SCHEMA)


def scatter_grid(
    projected_df: DataFrame, label_col: str, cell_size: float, axes: str = "xy"
) -> DataFrame:
    """Count rows and positives per 2D grid cell of a projection, or 3D with ``axes="xyz"``.

    Plotting the binned counts gives a scatter plot that scales to any number of rows.
    """
    cell_cols = [
        floor(col(f"pc{i}") / cell_size).alias(f"cell_{axis}")
        for i, axis in enumerate(axes, start=1)
    ]
    positives = count_if(col(label_col) == 1)
    return projected_df.groupBy(*cell_cols).agg(
        count("*").alias("n_rows"), positives.alias("positives")
    )
