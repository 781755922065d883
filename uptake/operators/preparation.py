"""Derive, select and index features. The state fitted on training data can be saved and reused."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from uptake.functions.coding import encode_category, sort_categories
from uptake.functions.features import (
    Bounds,
    bucket_fixed_width,
    integer_sum,
    minmax_position,
    minmax_scale,
    saturate_on_overflow,
    weighted_sum,
)
from uptake.functions.statistics import collect_if_within_limit
from uptake.operators.chi_square import MAX_P_VALUE, chi_square, value_counts
from uptake.operators.columns import melt, require_columns
from uptake.operators.vectors import VECTOR_COL, assemble_vector

MAX_CATEGORIES = 4
# Number of rows checked to rule out high-cardinality columns before the full scan.
_SCREENING_ROWS = 200


@dataclass(frozen=True)
class FeatureSpec:
    """Specification for deriving model features from encoded input columns.

    - ``scaled`` maps a column to the upper bound of its min-max scaled range, which starts at 0.
    - ``bucketed`` maps a column to its bucket width.
    - ``combined`` maps a column to the coefficients of the weighted sum that replaces it. The other
      columns in that sum are dropped.
    """

    inputs: tuple[str, ...]
    scaled: Mapping[str, float] = field(default_factory=dict)
    bucketed: Mapping[str, int] = field(default_factory=dict)
    combined: Mapping[str, Mapping[str, int]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        transformed_cols = [*self.scaled, *self.bucketed, *self.combined]
        if unknown_cols := {*transformed_cols, *self._absorbed} - set(self.inputs):
            raise ValueError(
                f"not among the recipe's inputs: {', '.join(sorted(unknown_cols))}"
            )
        if len(set(transformed_cols)) < len(transformed_cols):
            raise ValueError(
                "a column can be scaled, bucketed or combined, but only one of these"
            )

    @property
    def outputs(self) -> tuple[str, ...]:
        """The derived feature names, in input order."""
        return tuple(name for name in self.inputs if name not in self._absorbed)

    @property
    def _absorbed(self) -> set[str]:
        return {name for weights in self.combined.values() for name in weights} - set(
            self.combined
        )

    def fit_bounds(self, df: DataFrame) -> dict[str, Bounds]:
        """Compute the minimum and maximum of each scaled column."""
        return self.fit_bounds_with(df)[0] if self.scaled else {}

    def fit_bounds_with(
        self, df: DataFrame, *extra_aggs: Column
    ) -> tuple[dict[str, Bounds], Row]:
        """Return the scaling bounds and a row with ``extra_aggs``, computed in the same pass."""
        require_columns(df, self.inputs)
        bounds_aggs = [
            struct(F.min(name), F.max(name)).alias(name) for name in self.scaled
        ]
        agg_row = df.agg(*bounds_aggs, *extra_aggs).first()
        return {name: Bounds(*agg_row[name]) for name in self.scaled}, agg_row

    def expression(self, feature: str, bounds: Mapping[str, Bounds]) -> Column:
        """Build the expression that derives a feature from the input columns.

        A value that overflows is clamped to the bigint range. It follows the same tree branch as
        the true value, so outliers cannot make training or scoring fail.
        """
        if feature in self.scaled or feature in self.combined:
            return saturate_on_overflow(*self._exact_and_estimate(feature, bounds))
        if feature in self.bucketed:
            return bucket_fixed_width(F.col(feature), self.bucketed[feature])
        return F.col(feature)

    def first_overflowing(self, bounds: Mapping[str, Bounds]) -> Column:
        """Return the name of the first derived feature that overflows a bigint, or null if none."""
        overflow_checks = [lit(None).cast("string")]
        for name in self.outputs:
            if name in self.scaled or name in self.combined:
                exact, estimate = self._exact_and_estimate(name, bounds)
                overflow_checks.append(
                    when(exact.isNull() & estimate.isNotNull(), name)
                )
        return coalesce(*overflow_checks)

    def _exact_and_estimate(
        self, name: str, bounds: Mapping[str, Bounds]
    ) -> tuple[Column, Column]:
        if name in self.scaled:
            scale_args = (F.col(name), bounds[name], self.scaled[name])
            return minmax_scale(*scale_args), minmax_position(*scale_args)
        weights = self.combined[name]
        return integer_sum(weights), weighted_sum(
            {col: float(weights[col]) for col in weights}
        )

    def derive(
        self, df: DataFrame, bounds: Mapping[str, Bounds] | None = None
    ) -> DataFrame:
        """Replace the inputs with derived features. By default, ``bounds`` are fitted on ``df``."""
        bounds = self.fit_bounds(df) if bounds is None else bounds
        transformed_cols = [*self.scaled, *self.bucketed, *self.combined]
        derived_df = df.withColumns(
            {name: self.expression(name, bounds) for name in transformed_cols}
        )
        return derived_df.drop(*self._absorbed)


@dataclass(frozen=True)
class Preparation:
    """A feature spec together with the state fitted on labelled data.

    ``selected`` defines the slot order of the feature vector. ``categories`` lists the values of
    each selected low-cardinality feature, ordered by category index. ``statistics`` holds every
    feature's chi-square statistic against the label.
    """

    recipe: FeatureSpec
    bounds: Mapping[str, Bounds]
    selected: tuple[str, ...]
    categories: Mapping[str, tuple]
    statistics: Mapping[str, float]
    n_rows: int
    positives: int
    max_categories: int = MAX_CATEGORIES

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        recipe: FeatureSpec,
        label_col: str,
        max_p_value: float | None = MAX_P_VALUE,
        max_categories: int = MAX_CATEGORIES,
    ) -> "Preparation":
        """Fit in two passes: bounds first, then feature selection, categories and class counts.

        With ``max_p_value=None`` every feature is selected.
        """
        bounds = recipe.fit_bounds(df)
        features = recipe.outputs
        counts_df = value_counts(recipe.derive(df, bounds), features, label_col)
        categories_agg = collect_if_within_limit("value", max_categories).alias(
            "few_values"
        )
        tests = {
            features[t.slot]: t
            for t in chi_square(counts_df, also=[categories_agg]).collect()
        }
        selected = tuple(
            name
            for name in features
            if max_p_value is None
            or (name in tests and tests[name].p_value < max_p_value)
        )
        distinct_values = {
            name: tests[name].few_values if name in tests else () for name in selected
        }
        return cls(
            recipe=recipe,
            bounds=bounds,
            selected=selected,
            categories={
                n: sort_categories(v)
                for n, v in distinct_values.items()
                if v is not None
            },
            statistics={n: tests[n].statistic if n in tests else 0.0 for n in features},
            n_rows=max((test.n_rows for test in tests.values()), default=0),
            positives=max((test.positives for test in tests.values()), default=0),
            max_categories=max_categories,
        )

    @property
    def positive_share(self) -> float:
        """The fraction of fitted rows with label 1."""
        return self.positives / self.n_rows if self.n_rows else 0.0

    def refit(self, df: DataFrame) -> "Preparation":
        """Refit bounds and category indices on unlabelled data, keeping the selected features.

        The same inputs may then produce different feature values than in training;
        ``uptake.operators.drift.count_refit_mismatches`` measures this training-serving skew.
        """
        bounds = self.recipe.fit_bounds(df)
        derived_df = self.recipe.derive(df, bounds)
        categories = fit_categories(derived_df, self.selected, self.max_categories)
        return replace(self, bounds=bounds, categories=categories)

    def expression(self, feature: str) -> Column:
        """Build the expression that derives a feature and, if it is categorical, indexes it."""
        derived = self.recipe.expression(feature, self.bounds)
        return (
            _index(derived, self.categories[feature])
            if feature in self.categories
            else derived
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the inputs with the selected features and assemble the ``features`` vector."""
        require_columns(df, self.recipe.inputs)
        indexed_df = index_categories(
            self.recipe.derive(df, self.bounds), self.categories
        )
        unselected_cols = [
            name for name in self.recipe.outputs if name not in self.selected
        ]
        category_counts = {
            name: len(values) for name, values in self.categories.items()
        }
        return indexed_df.drop(VECTOR_COL, *unselected_cols).select(
            "*", assemble_vector(self.selected, category_counts)
        )

    def to_json(self) -> str:
        """Serialise the full fitted state to JSON."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, json_str: str) -> "Preparation":
        """Deserialise the output of ``to_json``."""
        state = json.loads(json_str)
        typed_fields = {
            "recipe": FeatureSpec(
                **state["recipe"] | {"inputs": tuple(state["recipe"]["inputs"])}
            ),
            "bounds": {name: Bounds(*pair) for name, pair in state["bounds"].items()},
            "selected": tuple(state["selected"]),
            "categories": {
                name: tuple(values) for name, values in state["categories"].items()
            },
        }
        return cls(**state | typed_fields)


def fit_categories(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> dict[str, tuple]:
    """Map each column with at most ``max_categories`` distinct values to its values in index order.

    Screening the first rows rules out most continuous columns, so their values are never
    shuffled. The remaining columns are checked on the full dataset.
    """
    head = df.select(*columns).take(_SCREENING_ROWS)
    candidates = [
        name for name in columns if len({row[name] for row in head}) <= max_categories
    ]
    if not head or not candidates:
        return dict.fromkeys(candidates, ())
    grouped = melt(df, candidates).distinct().groupBy("slot")
    values_by_slot = dict(
        grouped.agg(collect_if_within_limit("value", max_categories)).collect()
    )
    return {
        name: sort_categories(values_by_slot[slot])
        for slot, name in enumerate(candidates)
        if values_by_slot[slot] is not None
    }


def index_categories(df: DataFrame, categories: Mapping[str, Sequence]) -> DataFrame:
    """Replace values with their category indices. Unseen values get the first unused index."""
    return df.withColumns(
        {name: _index(F.col(name), values) for name, values in categories.items()}
    )


def _index(value: Column, categories: Sequence) -> Column:
    return encode_category(value, categories, unlisted=len(categories))
