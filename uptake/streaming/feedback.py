"""Join a stream of replies to the corresponding streaming predictions."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from uptake.execution import broadcast_if_small, cached, run_concurrently
from uptake.functions.timestamps import to_microseconds
from uptake.insurance import REPLY_WINDOW
from uptake.operators.encoding import CLASSES
from uptake.operators.replies import match_replies
from uptake.operators.skew import hot_keys
from uptake.sources.stored_tables import AppendTable
from uptake.streaming.runner import append_concurrently, start_stream

# Timestamps are stored as microseconds so that each batch can record min/max statistics for them.
_ENTRY_SCHEMA = (
    "entry_id long, id long, micros long, model_name string, prediction double"
)
_REPLY_SCHEMA = "reply_id long, id long, micros long, response long"
_MATCH_SCHEMA = """
    entry_id long, reply_id long, model_name string, id long,
    prediction double, response long, is_right boolean
"""


class ReplyMatching:
    """Joins prediction log entries to their replies and appends each pair to ``matches``.

    Either side may arrive arbitrarily late, so rows can never be evicted. A stream-stream join
    would hold all of them in state and route each customer to a single task. Instead, rows are
    appended to Parquet history tables. Each micro-batch scans the batches within the join window
    of its new rows once, filters them to its own customers, and joins them with hot keys salted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, reply_window: timedelta = REPLY_WINDOW
    ) -> None:
        self._spark = spark
        self._checkpoint = f"{folder}/checkpoint"
        self._wait = reply_window
        self._entries = AppendTable(
            spark, f"{folder}/entries", _ENTRY_SCHEMA, ["entry_id", "micros"]
        )
        self._replies = AppendTable(
            spark, f"{folder}/replies", _REPLY_SCHEMA, ["reply_id", "micros"]
        )
        self.matches = AppendTable(spark, f"{folder}/matches", _MATCH_SCHEMA)

    def start(
        self, prediction_log: DataFrame, replies: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query, deduplicating both log entries and replies."""
        prediction_events = prediction_log.filter(
            col("prediction").isin(*CLASSES)
        ).selectExpr(
            "entry_id",
            "id",
            "unix_micros(scored_at) AS micros",
            "model_name",
            "prediction",
        )
        reply_events = replies.filter(col("response").isin(*CLASSES)).selectExpr(
            "reply_id", "id", "unix_micros(replied_at) AS micros", "response"
        )
        events = prediction_events.unionByName(reply_events, allowMissingColumns=True)
        valid_events = events.filter("id IS NOT NULL AND micros IS NOT NULL")
        return start_stream(valid_events, self._checkpoint, self._write, every)

    def _write(self, events: DataFrame, batch_id: int) -> None:
        new_rows_by_table = {
            history: history.new_in(events.filter(isnotnull(key)), key, batch_id)
            for history, key in (
                (self._entries, "entry_id"),
                (self._replies, "reply_id"),
            )
        }
        append_concurrently(new_rows_by_table, batch_id)

        new_entries = self._entries.read([batch_id])
        new_replies = self._replies.read([batch_id])
        window_micros = to_microseconds(self._wait)
        old_entries = _read_join_candidates(
            self._entries, batch_id, new_replies, below=window_micros
        )
        old_replies = _read_join_candidates(
            self._replies, batch_id, new_entries, above=window_micros
        )
        with cached(old_entries), cached(old_replies):
            # Each pair is emitted in the batch in which the second of its two rows arrives.
            pairs = self._match(new_entries, old_replies.union(new_replies))
            pairs = pairs.union(self._match(old_entries, new_replies))
            self.matches.append(
                pairs.selectExpr("*", "prediction = response AS is_right"), batch_id
            )

    def _match(self, entries: DataFrame, replies: DataFrame) -> DataFrame:
        hot_ids = run_concurrently(
            self._spark, [partial(hot_keys, df, "id") for df in (entries, replies)]
        )
        event_time = timestamp_micros("micros")
        join_inputs = entries.withColumn("scored_at", event_time), replies.withColumn(
            "replied_at", event_time
        )
        return match_replies(
            *(df.drop("micros") for df in join_inputs), self._wait, *hot_ids
        )


def _read_join_candidates(
    history: AppendTable, batch_id: int, new_rows: DataFrame, **bounds: int
) -> DataFrame:
    """Read earlier rows for the customers in ``new_rows`` from batches within the time bounds."""
    df = history.read(
        batch_ids := history.batches_near(new_rows, "micros", batch_id, **bounds)
    )
    if not batch_ids:
        return df
    customer_ids = broadcast_if_small(new_rows.select("id").distinct())
    return df.join(customer_ids, "id", "semi").select(*df.columns)
