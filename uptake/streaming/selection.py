"""Incrementally update the feature selection from a stream of labelled lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from uptake.execution import ensure_parallelism
from uptake.functions.features import Bounds, minmax_scale
from uptake.operators.chi_square import chi_square, mark_selected, value_counts
from uptake.operators.columns import map_indices_to_names
from uptake.operators.preparation import FeatureSpec
from uptake.sources.csv_lines import CsvLayout, parse_lines
from uptake.sources.stored_tables import AppendTable, UpsertTable
from uptake.streaming.runner import start_stream

_COUNTS_SCHEMA = "slot int, value long, n_rows long, positives long"
_SCHEMA = """
    feature string, n_rows long, statistic double, dof long, p_value double, is_selected boolean
"""


class RunningSelection:
    """Maintains the chi-square feature selection over all labelled lines seen so far in ``table``.

    Each batch adds its counts per feature and derived value to the stored contingency table. A new
    minimum or maximum rescales every earlier row, so raw value counts are stored as well. These are
    rescanned only when the scaling bounds change; the input lines are never reprocessed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, layout: CsvLayout, recipe: FeatureSpec
    ) -> None:
        self._checkpoint = f"{folder}/checkpoint"
        self._layout = layout
        self._recipe = recipe
        self._raw = AppendTable(spark, f"{folder}/raw_counts", _COUNTS_SCHEMA)
        # Each contingency cell stores its raw value range and the last batch that included it.
        cells_schema = f"{_COUNTS_SCHEMA}, low long, high long, batch long"
        self._cells = UpsertTable(
            spark, f"{folder}/cells", cells_schema, ["slot", "value"], ["batch"]
        )
        self.table = UpsertTable(
            spark, f"{folder}/selection", _SCHEMA, ["feature"], ["n_rows"]
        )

    def start(self, lines_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over labelled lines."""
        return start_stream(lines_df, self._checkpoint, self._write, every)

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        spec = self._recipe
        parsed_df = parse_lines(ensure_parallelism(batch_df), self._layout)
        feature_cols = [
            name if name in spec.scaled else spec.expression(name, {})
            for name in spec.outputs
        ]
        self._raw.append(
            value_counts(parsed_df, feature_cols, self._layout.encoding.label), batch_id
        )
        last_batch_id = self._cells.read().agg(F.max("batch")).first()[0]
        if last_batch_id != batch_id:
            self._cells.upsert(self._merged(self._cells_of(last_batch_id), batch_id))
        selection_df = mark_selected(chi_square(self._cells_of(batch_id)))
        self.table.upsert(map_indices_to_names(selection_df, spec.outputs))

    def _cells_of(self, batch_id: int | None) -> DataFrame:
        return self._cells.read().filter(col("batch") == lit(batch_id)).drop("batch")

    def _merged(self, stored_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a batch's counts into the contingency cells, rebuilding them if the bounds changed."""
        raw_value = derived_value = col("value")
        bound_cols = {"low": raw_value, "high": raw_value}
        raw_counts_df = self._raw.read([batch_id]).withColumns(bound_cols)
        bounds_by_slot = self._bounds(stored_df.union(raw_counts_df))
        if bounds_by_slot != self._bounds(stored_df):
            stored_df = stored_df.limit(0)
            raw_counts_df = self._raw.read().withColumns(bound_cols)
        for slot, (name, bounds) in bounds_by_slot.items():
            scaled_value = minmax_scale(raw_value, bounds, self._recipe.scaled[name])
            derived_value = when(col("slot") == slot, scaled_value).otherwise(
                derived_value
            )
        grouped = stored_df.union(
            raw_counts_df.withColumn("value", derived_value)
        ).groupBy("slot", "value")
        agg_funcs = {"n_rows": F.sum, "positives": F.sum, "low": F.min, "high": F.max}
        merged_df = grouped.agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )
        return merged_df.withColumn("batch", lit(batch_id))

    def _bounds(self, cells_df: DataFrame) -> dict[int, tuple[str, Bounds]]:
        """Return each scaled feature's name and raw value range, keyed by feature index (``slot``)."""
        feature_names = self._recipe.outputs
        bounds_df = cells_df.groupBy("slot").agg(F.min("low"), F.max("high"))
        return {
            slot: (feature_names[slot], Bounds(low, high))
            for slot, low, high in bounds_df.collect()
            if feature_names[slot] in self._recipe.scaled
        }
