"""Join predictions (``id``, ``scored_at``) to subsequent replies (``id``, ``replied_at``).

A reply matches a prediction if it comes from the same customer within the attribution window
``[scored_at, scored_at + wait]``, inclusive at both ends.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, unix_micros, when

from uptake.functions.timestamps import to_microseconds, period_index
from uptake.operators.skew import salt_join_keys


def label_from_replies(
    entries: DataFrame,
    acceptances: DataFrame,
    wait: timedelta,
    often_scored: Mapping[int, int] | None = None,
) -> DataFrame:
    """Set ``label`` to 1 for each prediction with a matching reply in ``acceptances``, else to 0.

    Timestamps are bucketed into periods of length ``wait``, so an attribution window covers the end
    of one period and the start of the next. Only the last reply in the former and the first in the
    latter matter. Each prediction therefore joins to at most one row, however often its customer
    replied. The hot keys in ``often_scored`` are salted to spread their rows across tasks.
    """
    period = period_index("replied_at", wait)
    reply_micros = unix_micros("replied_at")
    is_same_period = col("_ahead") == 0
    is_next_period = col("_ahead") == 1
    reply_bounds_df = (
        acceptances.dropna(subset=["id", "replied_at"])
        .withColumn("_ahead", explode(lit([0, 1])))
        .groupBy("id", (period - col("_ahead")).alias("_period"))
        .agg(
            F.max(when(is_same_period, reply_micros)).alias("_last_of_own"),
            F.min(when(is_next_period, reply_micros)).alias("_first_of_next"),
        )
    )
    bucketed_df = entries.withColumn("_period", period_index("scored_at", wait))
    bucketed_df, reply_bounds_df = salt_join_keys(
        bucketed_df, reply_bounds_df, "id", often_scored, "_lane"
    )
    window_start = unix_micros("scored_at")
    window_end = window_start + to_microseconds(wait)
    has_reply = (col("_last_of_own") >= window_start) | (
        col("_first_of_next") <= window_end
    )
    return (
        bucketed_df.join(reply_bounds_df, ["id", "_period", "_lane"], "left")
        .withColumn("label", when(has_reply, 1).otherwise(0))
        .drop("_period", "_lane", "_last_of_own", "_first_of_next")
    )


def match_replies(
    entries: DataFrame,
    replies: DataFrame,
    wait: timedelta,
    often_scored: Mapping[int, int] | None = None,
    often_replying: Mapping[int, int] | None = None,
) -> DataFrame:
    """Return one row per matching prediction and reply, with the columns of both.

    A reply is joined only to predictions in the same or previous period. ``often_scored`` and
    ``often_replying`` are the ``hot_keys`` of the two sides; a customer in both is salted on both.
    """
    entries, replies = salt_join_keys(
        entries, replies, "id", often_scored, "_entry_lane"
    )
    replies, entries = salt_join_keys(
        replies, entries, "id", often_replying, "_reply_lane"
    )
    period = period_index("replied_at", wait)
    join_keys = ["_period", "_entry_lane", "_reply_lane"]
    entries = entries.withColumn("_period", period_index("scored_at", wait))
    replies = replies.withColumn("_period", explode(array(period - 1, period)))
    delay_micros = unix_micros("replied_at") - unix_micros("scored_at")
    joined_df = entries.join(replies, ["id", *join_keys]).drop(*join_keys)
    return joined_df.filter(delay_micros.between(0, to_microseconds(wait)))
