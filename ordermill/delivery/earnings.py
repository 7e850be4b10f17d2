"""Daily revenue and courier pay, updated incrementally from new orders and late corrections."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from ordermill.delivery.cleaning import is_delivered
from ordermill.delivery.corrections import (
    UPDATE_ORDER,
    clean_updates,
    filter_newer_updates,
)
from ordermill.delivery.per_order import summarise_handovers, summarise_items
from ordermill.delivery.revenue import EARNINGS_TOTAL_TYPE, STANDARD_TARIFF, Tariff
from ordermill.functions.numbers import MONEY_TOTAL_TYPE, sum_or_zero
from ordermill.functions.times import start_of_day
from ordermill.sources.bucketing import IDS_PER_RANGE, ByHash, ByIdRange
from ordermill.sources.folders import subfolder
from ordermill.sources.storage import materialize, release
from ordermill.sources.versioned import VersionedTable

_TRIP_FIELDS = ("delivered", "distance_km")
_TRIP_SCHEMA = "delivered boolean, distance_km decimal(10,2)"
_ORDERS_SCHEMA = (
    f"order_id bigint, order_date date, revenue {MONEY_TOTAL_TYPE}, {_TRIP_SCHEMA}"
)
_CORRECTIONS_SCHEMA = (
    f"order_id bigint, {_TRIP_SCHEMA}, updated_at timestamp_ntz, update_id bigint"
)
_DAILY_EARNINGS_SCHEMA = (
    f"order_date date, n_orders bigint, revenue {MONEY_TOTAL_TYPE}, courier_pay {EARNINGS_TOTAL_TYPE}, "
    f"net_earnings {EARNINGS_TOTAL_TYPE}"
)


class DailyEarnings:
    """Daily order count, revenue, courier pay and net earnings; each delivered order counts once.

    The aggregates are backed by a narrow table of all orders and a small table of their latest
    corrections. Each change first marks the affected dates as stale, so the next run can recover
    from an interrupted one. Only stale dates are recomputed, and dates left with no delivered
    orders are removed. No-op input triggers no writes.

    For a given directory, use either ``load`` (complete orders) or ``append`` (new log rows).
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        tariff: Tariff = STANDARD_TARIFF,
        ids_per_range: int = IDS_PER_RANGE,
    ):
        by_order = ByIdRange("order_id", ids_per_range)
        single_bucket = ByHash("order_date", buckets=1)
        self._tariff = tariff
        self._orders = VersionedTable(
            spark, subfolder(base_dir, "orders"), _ORDERS_SCHEMA, by_order
        )
        self._updates = VersionedTable(
            spark, subfolder(base_dir, "updates"), _CORRECTIONS_SCHEMA, by_order
        )
        self._stale = VersionedTable(
            spark, subfolder(base_dir, "stale"), "order_date date", single_bucket
        )
        self._days = VersionedTable(
            spark, subfolder(base_dir, "days"), _DAILY_EARNINGS_SCHEMA, single_bucket
        )
        self._history = VersionedTable(
            spark,
            subfolder(base_dir, "history"),
            f"load_number int, {_DAILY_EARNINGS_SCHEMA}",
            single_bucket,
        )

    def load(
        self, items: DataFrame, deliveries: DataFrame, pizza_names: DataFrame
    ) -> None:
        """Upsert new or changed orders from the uncorrected logs.

        The input may be limited to recent orders, but must include all rows for each.
        """
        orders = self._summaries(items, deliveries, pizza_names, "left")
        stored = self._orders.read().select("order_id", struct("*").alias("stored"))
        joined = orders.join(stored, "order_id", "left")
        changes = joined.filter(~struct(*orders.columns).eqNullSafe(col("stored")))
        # An order's date can change if its earliest item arrives late.
        order_date = col("order_date")
        previous_date = when(isnull("stored"), order_date).otherwise(
            col("stored.order_date")
        )
        changes = materialize(
            changes.withColumn("was_on", previous_date).drop("stored")
        )
        stale_dates = changes.select(
            explode(array("order_date", "was_on")).alias("order_date")
        )
        self._apply(self._orders, changes.drop("was_on"), stale_dates)
        release(changes)

    def append(
        self,
        load_number: int,
        items: DataFrame,
        deliveries: DataFrame,
        updates: DataFrame,
        pizza_names: DataFrame,
    ) -> None:
        """Ingest the log rows added since the last load, then snapshot the daily totals.

        An order's rows may span multiple loads. Loads must arrive in ``load_number`` order: one
        numbered at or below the last completed load is treated as a replay and skipped.
        """
        if load_number <= self._history.current().batch_id:
            return
        if not self._orders.current().includes(load_number):
            incoming = materialize(
                self._summaries(items, deliveries, pizza_names, "full")
            )
            stored = self._orders.read_around(incoming).join(
                incoming, "order_id", "left_semi"
            )
            stale_dates = (
                stored.unionByName(incoming).filter(_has_items()).select("order_date")
            )
            self._stale.append(stale_dates.distinct())
            self._orders.upsert(
                incoming, ["order_id"], _merge_partial_orders, batch_id=load_number
            )
            release(incoming)
        self.refresh(updates)
        self._history.append(
            self.read().withColumn("load_number", lit(load_number)), load_number
        )

    def refresh(self, updates: DataFrame) -> None:
        """Apply raw ``updates`` idempotently, deferring any whose order has not arrived yet."""
        cleaned = clean_updates(updates).withColumn("delivered", is_delivered())
        newer_updates = filter_newer_updates(
            cleaned.select("order_id", *_TRIP_FIELDS, *UPDATE_ORDER), self._updates
        )
        affected_orders = self._orders.read_around(newer_updates).join(
            newer_updates, "order_id", "left_semi"
        )
        self._apply(self._updates, newer_updates, affected_orders.select("order_date"))
        release(newer_updates)

    def read(self) -> DataFrame:
        """Return the current daily totals."""
        return self._days.read()

    def history(self) -> DataFrame:
        """Return the snapshots of the daily totals taken after each appended ``load_number``."""
        return self._history.read()

    def _summaries(
        self, items: DataFrame, deliveries: DataFrame, pizza_names: DataFrame, how: str
    ) -> DataFrame:
        priced_items = items.join(
            self._tariff.price_list(pizza_names), "pizza_id", "left"
        )
        return (
            summarise_items(
                priced_items,
                sum_or_zero("price").cast(MONEY_TOTAL_TYPE).alias("revenue"),
            )
            .join(summarise_handovers(deliveries), "order_id", how)
            .select(
                "order_id",
                to_date("order_time").alias("order_date"),
                "revenue",
                *_TRIP_FIELDS,
            )
        )

    def _apply(
        self, table: VersionedTable, changes: DataFrame, stale_dates: DataFrame
    ) -> None:
        if not changes.isEmpty():
            self._stale.append(stale_dates.distinct())
            table.upsert(changes, ["order_id"])
        if self._stale.current().parts:
            is_stale = _build_order_date_filter(self._stale.read())
            recomputed = self._totals(
                self._corrected(self._orders.read().filter(is_stale))
            )
            self._days.overwrite(
                self._days.read().filter(~is_stale).unionByName(recomputed)
            )
            self._stale.clear()

    def _corrected(self, orders: DataFrame) -> DataFrame:
        trip = struct(*_TRIP_FIELDS)
        updates = self._updates.read_around(orders).select(
            "order_id", trip.alias("update")
        )
        corrected = orders.join(updates, "order_id", "left")
        corrected = corrected.withColumn("trip", coalesce("update", trip))
        return corrected.select("order_date", "revenue", "trip.*")

    def _totals(self, orders: DataFrame) -> DataFrame:
        revenue = F.sum("revenue")
        pay = sum_or_zero("distance_km") * lit(self._tariff.pay_per_km)
        return (
            orders.filter(col("delivered") & _has_items())
            .groupBy("order_date")
            .agg(
                count("*").alias("n_orders"),
                revenue.alias("revenue"),
                pay.alias("courier_pay"),
                (revenue - pay).alias("net_earnings"),
            )
        )


def assign_load_number(time_col: str, load_starts: Sequence[date]) -> Column:
    """Bucket ``time_col`` into 1-based loads split at ``load_starts``; nulls go to the last one."""
    started_flags = (
        coalesce(col(time_col) >= start_of_day(start), lit(True))
        for start in load_starts
    )
    return sum((flag.cast("int") for flag in started_flags), lit(1))


def _has_items() -> Column:
    """Return whether an order has items; revenue is null, not 0, while it has only handovers."""
    return isnotnull("revenue")


def _merge_partial_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
        bool_or("delivered").alias("delivered"),
        F.max("distance_km").alias("distance_km"),
    )


def _build_order_date_filter(orders: DataFrame) -> Column:
    """Build a null-safe filter on the dates in ``orders``, using literals for Parquet pushdown."""
    dates = {day for (day,) in orders.select("order_date").distinct().collect()}
    order_date = col("order_date")
    matches_date = order_date.isNotNull() & order_date.isin(sorted(dates - {None}))
    return matches_date | order_date.isNull() if None in dates else matches_date
