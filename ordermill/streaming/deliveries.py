"""Streaming jobs for deliveries and corrections. Each takes raw streams and a dedicated folder."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence

from ordermill.delivery.cleaning import clean_deliveries, is_delivered
from ordermill.delivery.corrections import UPDATE_ORDER, clean_updates
from ordermill.functions.times import add_minutes, slot_number, whole_seconds_between
from ordermill.operators.intervals import merge_sessions, build_partial_sessions
from ordermill.operators.joins import skew_join
from ordermill.operators.ranking import get_latest_per_key
from ordermill.sources.bucketing import (
    DAYS_PER_PERIOD,
    IDS_PER_RANGE,
    ByIdRange,
    ByPeriod,
)
from ordermill.sources.versioned import get_bucket_id
from ordermill.streaming.job import StreamingJob, cached, foreach_batch, get_job_table

_SHIFT_COLUMNS = ("runner_id", "shift_start", "shift_end", "n_pickups")


def order_pickups_job(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    folder: str,
    max_wait_minutes: int = 120,
    days_per_bucket: int = DAYS_PER_PERIOD,
) -> StreamingJob:
    """Join orders to pickups within ``max_wait_minutes``, appending each distinct match once.

    Both streams feed one deduplicated events table. Each batch's new events are joined to stored
    events in nearby time buckets, so either side can arrive arbitrarily late.
    """
    orders = customer_orders.select(
        "order_id", col("order_time").alias("time"), lit(False).alias("is_pickup")
    )
    pickups = clean_deliveries(runner_orders).select(
        "order_id",
        col("pickup_time").alias("time"),
        lit(True).alias("is_pickup"),
        "runner_id",
    )
    stream = pickups.unionByName(orders, allowMissingColumns=True).filter(
        isnotnull("time")
    )
    events_table = get_job_table(
        stream, folder, "events", ByPeriod("time", days_per_bucket), "order_id"
    )

    def match_events(order_events: DataFrame, pickup_events: DataFrame) -> DataFrame:
        return _match_pickups(order_events, pickup_events, max_wait_minutes)

    by_order_time = ByPeriod("order_time", days_per_bucket)
    matches_table = get_job_table(
        match_events(stream, stream), folder, "result", by_order_time
    )
    bucket_radius = _minutes_to_buckets(max_wait_minutes, days_per_bucket)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        version = events_table.append_unseen(batch, batch_id)
        new_df = events_table.read(parts=version.added)
        existing_df = events_table.read_around(new_df, bucket_radius, version.kept)
        matches_table.append(
            match_events(new_df, existing_df.union(new_df)).union(
                match_events(existing_df, new_df)
            ),
            batch_id,
        )

    return StreamingJob(
        foreach_batch(stream, process_batch), folder, matches_table.read
    )


def delivery_state_job(
    updates: DataFrame, folder: str, ids_per_range: int = IDS_PER_RANGE
) -> StreamingJob:
    """Maintain the latest cleaned state and distinct update count for each corrected order."""
    stream = clean_updates(updates).select(
        "order_id",
        "runner_id",
        "pickup_time",
        "distance_km",
        col("duration_min_corrected").alias("duration_min"),
        (~is_delivered()).alias("cancelled"),
        *UPDATE_ORDER,
        lit(1).cast("bigint").alias("n_updates"),
    )
    dedup_table = get_job_table(
        stream, folder, "seen", ByIdRange("order_id", ids_per_range)
    )
    state_table = get_job_table(
        stream, folder, "result", ByIdRange("order_id", ids_per_range)
    )

    def get_latest_state(df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, "order_id", UPDATE_ORDER, summed=["n_updates"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_updates = dedup_table.read(
            parts=dedup_table.append_unseen(batch, batch_id).added
        )
        state_table.upsert(new_updates, ["order_id"], get_latest_state, batch_id)

    return StreamingJob(
        foreach_batch(stream, process_batch),
        folder,
        lambda: state_table.read().drop("update_id"),
    )


def runner_shifts_job(
    runner_orders: DataFrame,
    folder: str,
    gap_minutes: int = 90,
    days_per_bucket: int = DAYS_PER_PERIOD,
) -> StreamingJob:
    """Sessionize each runner's pickups into shifts, with at most ``gap_minutes`` between pickups.

    Shifts are bucketed by end time. Each batch is merged only with the shifts within the gap of its
    pickups, and only the buckets containing those shifts are rewritten.
    """
    pickups = (
        clean_deliveries(runner_orders).select("runner_id", "pickup_time").dropna()
    )

    def sessionize(df: DataFrame) -> DataFrame:
        return build_partial_sessions(df, "runner_id", "pickup_time", gap_minutes)

    by_shift_end = ByPeriod("shift_end", days_per_bucket)
    shifts_table = get_job_table(
        sessionize(pickups).toDF(*_SHIFT_COLUMNS), folder, "result", by_shift_end
    )

    def find_affected_shifts(new_sessions: DataFrame) -> DataFrame:
        """Return the stored shifts within the gap of a new partial session for the same runner."""
        bounds = new_sessions.select(
            col("runner_id").alias("courier"),
            add_minutes(col("start"), -gap_minutes).alias("since"),
            add_minutes(col("end"), gap_minutes).alias("until"),
        )
        min_bucket = min(
            shifts_table.buckets_of(bounds.withColumnRenamed("since", "shift_end")),
            default=None,
        )
        if min_bucket is None:
            return shifts_table.read(parts=[])
        candidate_parts = [
            part
            for part in shifts_table.current().parts
            if get_bucket_id(part) >= min_bucket
        ]
        # Collect as a string, because a Python datetime would be converted via the local time zone.
        upper_bound = lit(
            bounds.agg(F.max("until").cast("string")).first()[0]
        ).try_cast("timestamp_ntz")
        start = col("shift_start")
        end = col("shift_end")
        join_condition = [
            col("runner_id") == col("courier"),
            start <= bounds.until,
            end >= bounds.since,
        ]
        candidate_shifts = shifts_table.read(parts=candidate_parts).filter(
            upper_bound.isNull() | (start <= upper_bound)
        )
        return candidate_shifts.join(bounds, join_condition, "left_semi")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if shifts_table.current().includes(batch_id):
            return
        with cached(sessionize(batch)) as new_sessions, cached(
            find_affected_shifts(new_sessions)
        ) as affected_shifts:
            merged_sessions = merge_sessions(
                new_sessions.union(affected_shifts), "runner_id", gap_minutes
            )
            merged_shifts = merged_sessions.toDF(*_SHIFT_COLUMNS)
            if affected_buckets := shifts_table.buckets_of(affected_shifts):
                unchanged_shifts = shifts_table.read(affected_buckets).join(
                    affected_shifts, ["runner_id", "shift_start"], "anti"
                )
                shifts_table.rewrite(
                    affected_buckets,
                    unchanged_shifts.unionByName(merged_shifts),
                    batch_id,
                )
            else:
                shifts_table.append(merged_shifts, batch_id)

    return StreamingJob(
        foreach_batch(pickups, process_batch), folder, shifts_table.read
    )


def _minutes_to_buckets(minutes: int, days_per_bucket: int) -> int:
    return math.ceil(minutes / (days_per_bucket * 24 * 60))


def _match_pickups(
    orders: DataFrame, pickups: DataFrame, max_wait_minutes: int
) -> DataFrame:
    # Adding a time slot to the join key avoids pairing far-apart events of a hot order id. Each
    # pickup is exploded into every slot that could contain its order, which is usually just one.
    time = col("time")
    slot_minutes = 4 * max_wait_minutes
    slot = slot_number(time, slot_minutes)
    first_slot = slot_number(add_minutes(time, -max_wait_minutes), slot_minutes)
    orders = orders.filter(~col("is_pickup")).select(
        "order_id", time.alias("order_time"), slot.alias("slot")
    )
    pickups = pickups.filter("is_pickup").select(
        "order_id",
        "runner_id",
        time.alias("pickup_time"),
        explode(sequence(first_slot, slot)).alias("slot"),
    )
    order_time = col("order_time")
    pickup_time = col("pickup_time")
    return (
        skew_join(orders, pickups, ["order_id", "slot"])
        .filter(
            pickup_time.between(order_time, add_minutes(order_time, max_wait_minutes))
        )
        .withColumn("wait_seconds", whole_seconds_between(order_time, pickup_time))
        .drop("slot")
    )
