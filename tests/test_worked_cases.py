"""Small test cases with hand-computed results, independent of the jobs' reference SQL."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from ordermill.plans.jobs import JOBS
from tests.comparison import assert_rows_equal
from tests.datasets import write_tables

MENU = [(1, "tea", Decimal("2.50")), (2, "Tea", Decimal(4)), (3, None, None)]
PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian"), (3, "Special")]
TOPPINGS = [(1, "ham"), (2, "egg"), (3, None)]


def day(day_number):
    """Return the given day of March 2024. Out-of-range values roll over into other months."""
    return date(2024, 3, 1) + timedelta(days=day_number - 1)


def make_timestamp(time_str, day_number=4):
    return datetime.fromisoformat(f"{day(day_number)} {time_str}")


def item(order_id, order_time=None, customer=7, pizza=1, exclusions=None, extras=None):
    return order_id, customer, pizza, exclusions, extras, order_time


def handover(
    order_id, pickup_time=None, runner=5, distance=None, duration=None, note=None
):
    return order_id, runner, pickup_time and str(pickup_time), distance, duration, note


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, options=None, **tables):
        return JOBS[name](spark, write_tables(tmp_path, tables), **(options or {}))

    return run_job


def test_customer_loyalty_profile(run):
    purchases = [("A", day(2), 1), ("A", day(2), 2), ("A", day(9), 3), ("A", None, 3)]
    purchases += [("a", None, 99), (None, day(1), 1)]
    members = [("A", day(5)), ("B", day(6))]
    assert_rows_equal(
        run(
            "customer_loyalty_profile", purchases=purchases, menu=MENU, members=members
        ),
        [
            ("A", day(5), 4, 2, day(2), day(9), Decimal("6.50"), "Tea"),
            ("B", day(6), 0, 0, None, None, 0, None),
            ("a", None, 1, 0, None, None, 0, None),
        ],
    )


def test_membership_lift(run):
    purchases = [("A", day(10 + offset), 1) for offset in (-29, -28, -1, -1, 0, 27, 28)]
    purchases += [
        ("A", day(11), 3),
        ("A", day(12), 99),
        ("A", None, 1),
        ("C", day(10), 1),
    ]
    members = [("A", day(10)), ("B", day(31)), ("C", None), ("D", day(32))]
    assert_rows_equal(
        run("membership_lift", purchases=purchases, menu=MENU, members=members),
        [(day(1), 2, 2, 3, Decimal("7.50"), 5), (day(32), 1, 0, 0, 0, 0)],
    )


def test_member_cohort_retention(run):
    purchases = [("A", day(9), 1), ("A", day(32), None), ("A", day(33), 1)]
    purchases += [("B", day(31), 1), ("B", day(32), 1), ("B", date(2025, 3, 1), 1)]
    members = [
        ("A", day(10)),
        ("B", day(31)),
        ("C", day(1)),
        ("D", day(2)),
        ("E", None),
    ]
    assert_rows_equal(
        run("member_cohort_retention", purchases=purchases, members=members),
        [(day(1), 0, 1, 4, 0.25), (day(1), 1, 2, 4, 0.5), (day(1), 12, 1, 4, 0.25)],
    )


def test_revenue_rollup(run):
    items = [
        item(1, make_timestamp("12:00")),
        item(1, make_timestamp("12:00"), 8, 3),
        item(1, make_timestamp("12:00"), pizza=99),
    ]
    items += [item(2), item(3, make_timestamp("12:00"))]
    handovers = [
        handover(1),
        handover(1),
        handover(2),
        handover(3, note="Cancellation"),
    ]
    tables = {"runner_orders": handovers, "pizza_names": PIZZA_NAMES}
    assert_rows_equal(
        run("revenue_rollup", customer_orders=items, **tables),
        [
            ("month_pizza", day(1), "Meatlovers", 2, 1, 24),
            ("month_pizza", day(1), "Special", 2, 1, None),
            ("month_pizza", None, "Meatlovers", 1, 1, 12),
            ("month", day(1), None, 4, 2, 24),
            ("month", None, None, 1, 1, 12),
            ("pizza", None, "Meatlovers", 3, 1, 36),
            ("pizza", None, "Special", 2, 1, None),
            ("total", None, None, 5, 2, 36),
        ],
    )


def test_runner_scorecard(run):
    handovers = [handover(1, make_timestamp("12:00"), 5, "2km", "10")] * 2
    handovers += [
        handover(1, make_timestamp("12:00"), 5, "2 km", "10"),
        handover(2, None, 5, "far", "105"),
    ]
    handovers += [handover(4, None, 5, "1.5", "21")]
    handovers += [handover(3, make_timestamp("09:00", 1), note="Cancellation")]
    ratings = [(1, 5), (2, 2), (2, 2), (2, 9), (3, 1)]
    runners = [(5, day(6)), (6, day(1))]
    assert_rows_equal(
        run(
            "runner_scorecard",
            runners=runners,
            runner_orders=handovers,
            ratings=ratings,
        ),
        [(5, 5, 4, Decimal("5.5"), 15.5, 3.0, -2), (6, 0, 0, None, None, None, None)],
    )


def test_speed_outliers(run):
    distances = ["0.9", "1", "3", "4", "9", "9.05", "0"]
    handovers = [handover(n, None, 5, km, "10") for n, km in enumerate(distances)]
    handovers += [handovers[5]] * 3 + [handover(9, None, 5, "99", "1", "Cancellation")]
    assert_rows_equal(
        run("speed_outliers", runner_orders=handovers),
        [
            (0, 5, Decimal("0.9"), 10, Decimal("0.09"), Decimal("0.3")),
            (5, 5, Decimal("9.05"), 10, Decimal("0.91"), Decimal("0.3")),
        ],
    )


def test_kitchen_backlog(run):
    # The second order is picked up exactly when the third and fourth are placed.
    intervals = [
        ("10:50", "13:30"),
        ("12:10", "12:20"),
        ("12:20", "12:40"),
        ("12:20", "12:25"),
    ]
    intervals += [("13:30", "13:31"), ("14:00", "14:00")]
    items = [
        item(n, make_timestamp(order_time))
        for n, (order_time, _) in enumerate(intervals)
    ] + [item(1, make_timestamp("12:15"))]
    handovers = [
        handover(n, make_timestamp(pickup_time))
        for n, (_, pickup_time) in enumerate(intervals)
    ]
    assert_rows_equal(
        run("kitchen_backlog", customer_orders=items, runner_orders=handovers),
        [
            (make_timestamp("10:00"), 1, 1),
            (make_timestamp("12:00"), 3, 3),
            (make_timestamp("13:00"), 1, 1),
        ],
    )


def test_rating_by_wait(run):
    items = [item(n, make_timestamp("12:00")) for n in range(4)]
    trips = [
        ("12:10:59", "9mins"),
        ("12:10", "10"),
        ("12:15", "105 minutes"),
        ("11:00", "59"),
    ]
    handovers = [
        handover(n, make_timestamp(pickup_time), duration=duration)
        for n, (pickup_time, duration) in enumerate(trips)
    ]
    ratings = [(0, 5), (0, 5), (0, 2), (1, 4), (1, 0), (2, 1), (3, 3)]
    assert_rows_equal(
        run(
            "rating_by_wait",
            customer_orders=items,
            runner_orders=handovers,
            ratings=ratings,
        ),
        [(10, 0, 1, 0, 0, 2, 4.0), (20, 0, 0, 0, 1, 0, 4.0), (120, 1, 0, 0, 0, 0, 1.0)],
    )


def test_topping_request_rates(run):
    items = [
        item(1, extras="2, 2, 77"),
        item(1, exclusions="1", extras=" 2"),
        item(2),
        item(2),
    ]
    items += [item(3, pizza=2, extras="1, x"), item(4, pizza=None, extras="1")]
    tables = {"pizza_recipes": [(1, "1, 3")], "pizza_toppings": TOPPINGS}
    assert_rows_equal(
        run("topping_request_rates", customer_orders=items, **tables),
        [
            (1, 2, "extra", 2, 0.5, False),
            (1, 1, "exclusion", 1, 0.25, True),
            (2, 1, "extra", 1, 1.0, False),
        ],
    )


def test_ingredient_usage(run):
    items = [
        item(1, make_timestamp("12:00")),
        item(1, make_timestamp("12:00"), exclusions="1", extras="1, 2, 2"),
    ]
    items += [item(1, pizza=2, extras="2, 77"), item(2, make_timestamp("12:00"))]
    handovers = [handover(1), handover(1), handover(2, note="Cancellation")]
    tables = {"pizza_recipes": [(1, "1, 1, 3")], "pizza_toppings": TOPPINGS}
    assert_rows_equal(
        run(
            "ingredient_usage", customer_orders=items, runner_orders=handovers, **tables
        ),
        [
            (day(4), 1, "ham", 3),
            (day(4), 2, "egg", 2),
            (day(4), 3, None, 2),
            (None, 2, "egg", 1),
        ],
    )


def test_order_facts(run):
    items = [
        item(1, make_timestamp("12:05"), 9),
        item(1, make_timestamp("12:00:00.5"), None),
        item(2),
        item(3),
    ]
    handovers = [
        handover(1, make_timestamp("12:10"), 5, "2", "105"),
        handover(1, make_timestamp("12:30"), 5, "3", "9"),
    ]
    handovers += [
        handover(n, make_timestamp("12:01"), 5, "9", "200", "Cancellation")
        for n in (1, 2)
    ]
    ratings = [(1, 2), (1, 5), (1, 6), (3, 1)]
    assert_rows_equal(
        run(
            "order_facts",
            customer_orders=items,
            runner_orders=handovers,
            ratings=ratings,
        ),
        [
            (1, 9, make_timestamp("12:00:00.5"), 2, "delivered", 599, 3, 105, 3.5),
            (2, 7, None, 1, "cancelled", None, None, None, None),
            (3, 7, None, 1, "unassigned", None, None, None, 1.0),
        ],
    )


def test_source_integrity_audit(run):
    audit_df = run(
        "source_integrity_audit",
        purchases=[("A", None, 1), ("A", None, None), ("A", None, 99)],
        menu=MENU,
        customer_orders=[
            item(1, make_timestamp("12:00")),
            item(1, make_timestamp("13:00")),
            item(2, pizza=None),
            item(2),
        ],
        pizza_names=PIZZA_NAMES,
        runner_orders=[
            handover(1, make_timestamp("11:59")),
            handover(1, make_timestamp("12:00"), None),
            handover(3),
        ],
        runners=[(5, None)],
        ratings=[(1, 5), (1, 6), (2, None), (None, 1), (None, 0)],
    )
    assert {row.rule: row[1:] for row in audit_df.collect()} == {
        "unknown_product": (3, 2),
        "unknown_pizza": (4, 1),
        "no_handover": (4, 2),
        "no_items": (3, 1),
        "unknown_runner": (3, 1),
        "repeated_handover": (3, 2),
        "pickup_before_order": (3, 1),
        "unknown_order": (5, 3),
        "repeated_rating": (5, 2),
        "rating_out_of_range": (5, 2),
    }


def test_delivery_version_history(run):
    def make_update(update_id, time_str, runner, note=None):
        return (
            update_id,
            *handover(1, runner=runner, note=note),
            make_timestamp(time_str),
        )

    updates = [
        make_update(9, "10:00", None),
        make_update(2, "11:00", None, "cancellation"),
    ]
    updates += [
        make_update(4, "12:00", 5, "Cancellation"),
        *[make_update(3, "12:00", 5)] * 2,
    ]
    assert_rows_equal(
        run("delivery_version_history", runner_order_updates=updates),
        [
            (1, 1, None, False, make_timestamp("10:00"), make_timestamp("12:00")),
            (1, 2, 5, False, make_timestamp("12:00"), make_timestamp("12:00")),
            (1, 3, 5, True, make_timestamp("12:00"), None),
        ],
    )


def test_revenue_lost_to_cancellations(run):
    items = [item(1, make_timestamp("12:00"), pizza=pizza) for pizza in (1, 2, 3)] + [
        item(2),
        item(3, pizza=3),
    ]
    notes = [
        (1, "Kitchen Cancellation"),
        (1, "Late Customer Cancellation"),
        (3, "Cancellation"),
    ]
    handovers = [
        handover(n, note=note) for n, note in [*notes, (2, "Cancellation"), (2, None)]
    ]
    tables = {"runner_orders": handovers, "pizza_names": PIZZA_NAMES}
    assert_rows_equal(
        run("revenue_lost_to_cancellations", customer_orders=items, **tables),
        [(day(1), "Customer", 1, 3, 22), (None, None, 1, 1, 0)],
    )


def test_runner_survival_curve(run):
    # Runner 1 returns at the churn threshold, runner 2 a day later. Runner 5 works after last_day.
    active_days = {
        1: [1, 29, 50],
        2: [1, 1, 30],
        3: [32],
        4: [33],
        5: [61],
        6: [60],
        7: [1],
    }
    handovers = [
        handover(1, make_timestamp("12:00", n), runner)
        for runner, days in active_days.items()
        for n in days
    ]
    runners = [*((runner, day(1)) for runner in range(1, 6)), (6, None)]
    tables = {"runners": runners, "runner_orders": handovers}
    quarter = date(2024, 1, 1)
    assert_rows_equal(
        run("runner_survival_curve", {"last_day": day(60)}, **tables),
        [
            (quarter, 27, 4, 0, 1, 1.0),
            (quarter, 28, 3, 2, 0, 1 / 3),
            (quarter, 59, 1, 0, 1, 1 / 3),
            (None, 0, 1, 0, 1, 1.0),
        ],
    )


def test_runner_weekly_pay(run):
    # 2024-03-04 is a Monday.
    handovers = [
        handover(1, make_timestamp("00:00", 4), 5, "2km"),
        handover(1, make_timestamp("00:10", 4), 5, "2.5km"),
    ]
    handovers += [
        handover(2, make_timestamp("23:59", 10), 5, "far"),
        handover(3, make_timestamp("23:59", 3), 5, "10"),
    ]
    handovers += [
        handover(4, None, 5, "1"),
        handover(5, None, 5, "9", note="Cancellation"),
    ]
    assert_rows_equal(
        run("runner_weekly_pay", runner_orders=handovers),
        [
            (5, day(4), 2, 1, Decimal("2.5"), Decimal("0.75")),
            (5, day(-3), 1, 0, 10, 3),
            (5, None, 1, 0, 1, Decimal("0.3")),
        ],
    )


@pytest.mark.parametrize(
    "options, expected",
    [
        ({}, [(5, 2, 0.5), (1, 1, 0.0)]),
        ({"last_day": day(31)}, [(5, 2, 0.5)]),
        ({"last_day": day(61)}, [(5, 2, 0.5), (1, 1, 0.0), (None, 1, 0.0)]),
    ],
)
def test_reorder_rate_ignores_future_date_outlier(run, options, expected):
    orders = [(1, 1), (1, 31), (2, 1), (2, 32), (3, 2), (4, 2600)]
    items = [
        item(n, make_timestamp("12:00", day_number), customer)
        for n, (customer, day_number) in enumerate(orders)
    ]
    ratings = [(0, 5), (2, 5), (4, 4), (4, 1), (4, 0)]
    rates_df = run(
        "reorder_rate_by_rating", options, customer_orders=items, ratings=ratings
    )
    assert_rows_equal(rates_df, expected)


def test_raw_format_profile(run):
    durations = ["9mins", "7mins", "105 minutes", "41 minutes", "about 20", "null", ""]
    durations += ["ask Sam", "rang 3 times at the door", "5 or so"]
    handovers = [handover(1, duration=text) for text in durations]
    handovers += [handover(2, distance="3,5 km")]
    assert_rows_equal(
        run("raw_format_profile", runner_orders=handovers),
        [
            ("duration", "9mins", 2, 2, 0),
            ("duration", "999 minutes", 1, 1, 0),
            ("duration", "99 minutes", 1, 1, 1),
            ("duration", "about 99", 1, 0, 0),
            ("duration", "<free text>", 3, 1, 1),
            ("distance", "9,9 km", 1, 0, 0),
        ],
    )
