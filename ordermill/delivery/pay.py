"""Courier pay and adjustments from late corrections. Null courier ids form one group."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    trunc,
    when,
)

from ordermill.delivery.cleaning import is_delivered
from ordermill.delivery.corrections import (
    UPDATE_ORDER,
    get_latest_updates,
    scan_updates,
)
from ordermill.delivery.revenue import EARNINGS_TOTAL_TYPE, STANDARD_TARIFF, Tariff
from ordermill.functions.numbers import sum_or_zero
from ordermill.operators.joins import skew_join
from ordermill.operators.windows import add_window_columns


class UnbalancedLedgerError(ValueError):
    """Raised when a courier's original pay plus adjustments does not equal the corrected pay."""


def paid_trips(deliveries: DataFrame) -> DataFrame:
    """Select one payable handover per delivered order.

    Uses the longest distance, consistent with the daily earnings. Ties are broken by earliest
    pickup and then by lowest courier id. Nulls always sort last.
    """
    sort_cols = [-F.col("distance_km"), F.col("pickup_time"), F.col("runner_id")]
    sort_key = struct(*(field for col in sort_cols for field in (col.isNull(), col)))
    trip = min_by(struct("runner_id", "pickup_time", "distance_km"), sort_key)
    by_order = deliveries.filter(is_delivered()).groupBy("order_id")
    return by_order.agg(trip.alias("trip")).select("order_id", "trip.*")


def runner_weekly_pay(trips: DataFrame, tariff: Tariff = STANDARD_TARIFF) -> DataFrame:
    """Aggregate paid ``trips`` by courier and week, with weeks starting on Monday.

    ``week_start`` is null for trips with no pickup time. ``n_unmeasured`` counts the trips that
    cannot be paid until their distance is corrected.
    """
    week_start = trunc(F.col("pickup_time").cast("date"), "week").alias("week_start")
    return trips.groupBy("runner_id", week_start).agg(
        count("*").alias("n_trips"),
        count_if(isnull("distance_km")).alias("n_unmeasured"),
        sum_or_zero("distance_km").alias("total_km"),
        _calculate_pay(F.sum("distance_km"), tariff).alias("pay"),
    )


def pay_adjustments(
    trips: DataFrame, updates: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Build a ledger of courier pay adjustments from the cleaned ``updates``.

    An order's opening balance comes from its row in the paid ``trips``, if any. Reassigning an
    order to another courier produces two entries. Updates that change no amount, such as
    duplicates, produce none.
    """

    def add_previous_balance(balances: DataFrame, block: Column | None) -> DataFrame:
        lag_cols = {"before": F.col("debt")}
        return add_window_columns(
            balances, ["order_id"], UPDATE_ORDER, block, previous=lag_cols
        )

    balances = updates.select(
        "order_id", *UPDATE_ORDER, _amount_owed_after_update(tariff).alias("debt")
    )
    opening_balances = trips.select(
        "order_id", _amount_owed(F.col("distance_km"), tariff).alias("opening")
    )
    transitions = skew_join(
        scan_updates(balances, add_previous_balance),
        opening_balances,
        "order_id",
        "left",
    )

    old = coalesce("before", "opening")
    new = F.col("debt")
    same_courier = old.isNotNull() & old["runner_id"].eqNullSafe(new["runner_id"])
    delta = array(new.withField("amount", new["amount"] - old["amount"]))
    transfer = array(new, old.withField("amount", -old["amount"]))
    entries = transitions.select(
        "*", inline(when(same_courier, delta).otherwise(transfer))
    )
    adjustment = F.col("amount").cast(EARNINGS_TOTAL_TYPE).alias("adjustment")
    nonzero_entries = entries.filter(F.col("amount") != 0)
    return nonzero_entries.select(
        "update_id", "runner_id", "order_id", "updated_at", adjustment
    )


def reconcile(
    ledger: DataFrame,
    trips: DataFrame,
    updates: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> None:
    """Raise unless each courier's pay for ``trips`` plus ``ledger`` equals the corrected pay."""
    opening_balances = trips.select(
        "order_id", _amount_owed(F.col("distance_km"), tariff).alias("debt")
    )
    latest = get_latest_updates(updates).select(
        "order_id", _amount_owed_after_update(tariff).alias("debt")
    )
    closing_balances = opening_balances.join(
        latest, "order_id", "left_anti"
    ).unionByName(latest)
    postings = [
        opening_balances.select("debt.*"),
        ledger.select("runner_id", "adjustment"),
        closing_balances.select("debt.runner_id", -F.col("debt.amount")),
    ]
    diffs = (
        reduce(DataFrame.union, postings)
        .groupBy("runner_id")
        .agg(F.sum("amount").alias("gap"))
    )
    if mismatch := diffs.filter(F.col("gap") != 0).first():
        raise UnbalancedLedgerError(
            f"the pay of courier {mismatch.runner_id} is off by {mismatch.gap}"
        )


def _calculate_pay(distance_km: Column, tariff: Tariff) -> Column:
    return (coalesce(distance_km, lit(0)) * lit(tariff.pay_per_km)).cast(
        EARNINGS_TOTAL_TYPE
    )


def _amount_owed(distance_km: Column, tariff: Tariff) -> Column:
    return struct("runner_id", _calculate_pay(distance_km, tariff).alias("amount"))


def _amount_owed_after_update(tariff: Tariff) -> Column:
    return _amount_owed(when(is_delivered(), F.col("distance_km")), tariff)
