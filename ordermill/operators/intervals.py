"""Interval concurrency and sessionization without pairwise comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from ordermill.functions.times import add_minutes, slot_number


def count_interval_boundaries(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Count interval ``starts`` and ``ends`` per key and ``instant``.

    The running total of ``starts - ends`` is the number of active half-open intervals.
    """
    boundaries = array(
        struct(col(start_col).alias("instant"), lit(True).alias("is_start")),
        struct(col(end_col).alias("instant"), lit(False).alias("is_start")),
    )
    return (
        intervals.select(*keys, inline(boundaries))
        .groupBy(*keys, "instant")
        .agg(
            count_if("is_start").alias("starts"),
            count_if(~col("is_start")).alias("ends"),
        )
    )


def build_partial_sessions(
    events: DataFrame, key: str, time_col: str, gap_minutes: int
) -> DataFrame:
    """Pre-aggregate events into partial sessions: ``key``, ``start``, ``end`` and ``n_events``.

    Events in the same time slot of ``gap_minutes`` always share a session, so each key has at
    most one row per slot regardless of its event count.
    """
    return (
        events.groupBy(key, slot_number(col(time_col), gap_minutes).alias("slot"))
        .agg(
            F.min(time_col).alias("start"),
            F.max(time_col).alias("end"),
            count("*").alias("n_events"),
        )
        .drop("slot")
    )


def merge_sessions(sessions: DataFrame, key: str, gap_minutes: int) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(key).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap", col("start") > add_minutes(max_previous_end, gap_minutes)
        )
        .withColumn("session", count_if("after_gap").over(window))
        .groupBy(key, "session")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("n_events").alias("n_events"),
        )
        .drop("session")
    )
