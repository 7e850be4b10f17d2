"""Test the delivery reports on five orders against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ordermill.delivery import (
    catalogue,
    cleaning,
    couriers,
    orders,
    per_order,
    ratings,
    revenue,
    tickets,
    toppings,
    trips,
    waits,
)
from tests.comparison import assert_rows_equal

TARIFF = revenue.Tariff(prices={"Classic": 12, "Garden": 10})


@pytest.fixture(scope="module")
def items(table):
    rows = [
        (1, 7, 1, "", "", datetime(2024, 3, 3, 10, 0, 50)),
        (1, 7, 1, "", "", datetime(2024, 3, 3, 10, 0, 50)),
        (2, 7, 1, "1", "2, 11", datetime(2024, 3, 4, 23, 50)),
        (3, 8, 2, "1, 2", "null", datetime(2024, 3, 9, 12)),
        (3, 8, 1, None, "2", datetime(2024, 3, 9, 12)),
        (4, 8, 2, "null", "3", datetime(2024, 3, 9, 12, 30)),
        (5, 9, 3, None, None, datetime(2024, 3, 10, 10, 15)),
    ]
    return cleaning.clean_order_items(table("customer_orders", rows))


@pytest.fixture(scope="module")
def deliveries(table):
    rows = [
        (1, 1, "2024-03-03 10:11:10", "10km", "20 minutes", ""),
        (2, 1, "2024-03-05 01:05:00", "4.5 km", "15mins", None),
        (3, 2, "2024-03-09 12:20:30", "12", "25", "null"),
        (4, 2, "null", "null", "null", "Customer Cancellation"),
        (5, 3, "2024-03-10 10:20:00", "21km", "105 minutes", "late"),
    ]
    return cleaning.clean_deliveries(table("runner_orders", rows))


@pytest.fixture(scope="module")
def delivered(items, deliveries):
    return per_order.delivered_items(items, deliveries)


@pytest.fixture(scope="module")
def names(table):
    return table("pizza_names", [(1, "Classic"), (2, "Garden"), (3, "Deluxe")])


@pytest.fixture(scope="module")
def recipes(table):
    return table("pizza_recipes", [(1, "3, 1"), (2, "2, 11, 1"), (3, "11")])


@pytest.fixture(scope="module")
def pantry(table):
    return table(
        "pizza_toppings", [(1, "basil"), (2, "corn"), (3, "feta"), (11, "olive")]
    )


def test_volumes_include_cancelled_orders(items):
    assert orders.order_totals(items).collect() == [(7, 5)]
    assert orders.volume_by_hour(items).collect() == [(10, 3), (12, 3), (23, 1)]
    assert orders.volume_by_weekday(items).collect() == [(0, 3), (1, 1), (6, 3)]


def test_delivered_counts(deliveries, delivered, names):
    assert_rows_equal(
        couriers.deliveries_by_runner(deliveries), [(1, 2), (2, 1), (3, 1)]
    )
    assert_rows_equal(
        orders.delivered_by_product(delivered, names),
        [("Classic", 4), ("Garden", 1), ("Deluxe", 1)],
    )
    assert_rows_equal(
        orders.customer_product_mix(delivered, names),
        [(7, "Classic", 3), (8, "Classic", 1), (8, "Garden", 1), (9, "Deluxe", 1)],
    )


def test_largest_delivery_breaks_ties_by_lowest_order_id(items, deliveries):
    assert orders.largest_delivery(items, deliveries).collect() == [(1, 2)]
    assert orders.largest_delivery(items, deliveries, k=3).collect() == [
        (1, 2),
        (3, 2),
        (2, 1),
    ]


def test_modifications(delivered):
    assert_rows_equal(
        orders.modification_breakdown(delivered),
        [
            (7, "modified", 1),
            (7, "unmodified", 2),
            (8, "modified", 2),
            (9, "unmodified", 1),
        ],
    )
    assert_rows_equal(
        orders.fully_modified_items(delivered), [("exclusions and extras", 1)]
    )


def test_signups_are_grouped_by_week_across_years(table):
    days = [date(2021, 1, 1), date(2021, 1, 7), date(2021, 1, 8), date(2022, 1, 2)]
    signups = couriers.runner_signups_by_week(table("runners", list(enumerate(days))))
    assert signups.collect() == [("01", 3), ("02", 1)]


def test_uncorrected_wait_times_drop_full_hours(items, deliveries):
    assert_rows_equal(
        waits.pickup_minutes_by_runner(items, deliveries),
        [(1, 12.5, 42.5), (2, 20, 20), (3, 5, 5)],
    )
    assert_rows_equal(
        waits.prep_time_by_order_size(items, deliveries), [(1, 10, 40), (2, 15, 15)]
    )


def test_distances_by_pizza_and_by_trip(items, deliveries):
    assert_rows_equal(
        trips.distance_by_customer(items, deliveries),
        [(7, 8.17, 7.25), (8, 12, 12), (9, 21, 21)],
    )


def test_uncorrected_durations_are_truncated_to_two_digits(deliveries):
    assert trips.duration_spread(deliveries).collect() == [(15, 90)]
    assert_rows_equal(
        trips.runner_speed(deliveries), [(1, 0.4, 0.4), (2, 0.48, 0.48), (3, 2.1, 0.2)]
    )


def test_delivery_rates(deliveries):
    assert_rows_equal(
        couriers.runner_delivery_rate(deliveries),
        [(1, 0, 100), (2, 0.5, 50), (3, 0, 100)],
    )


def test_overlap_excludes_adjacent_trips_and_handles_multi_week_trips(table):
    def make_trip(order_id, runner_id, pickup, minutes):
        return (order_id, runner_id, f"2024-03-{pickup}:00", "1km", str(minutes), None)

    rows = [
        make_trip(1, 1, "06 23:50", 10),
        make_trip(2, 1, "07 00:00", 10),
        make_trip(3, 2, "01 00:00", 30 * 24 * 60),
        make_trip(4, 2, "20 12:00", 10),
        make_trip(5, 3, "06 23:55", 10),
    ]
    assert_rows_equal(
        trips.runner_trip_overlap(
            cleaning.clean_deliveries(table("runner_orders", rows))
        ),
        [(1, 2, 0, 1, 1200), (2, 2, 2, 2, 30 * 24 * 3600), (3, 1, 0, 1, 600)],
    )


def test_recipes_preserve_ingredient_order(recipes, names, pantry):
    assert_rows_equal(
        catalogue.recipe_ingredients(recipes, names, pantry),
        [
            ("Classic", "feta, basil"),
            ("Garden", "corn, olive, basil"),
            ("Deluxe", "olive"),
        ],
    )


def test_most_requested_toppings(items, pantry):
    assert toppings.top_extra(items, pantry, k=2).collect() == [
        ("corn", 2),
        ("feta", 1),
    ]
    assert toppings.top_exclusion(items, pantry).collect() == [("basil", 2)]


def test_duplicate_items_are_numbered_consecutively(items):
    assert_rows_equal(
        tickets.order_item_modifiers(items),
        [
            (1, 1, None, None),
            (1, 2, None, None),
            (2, 1, ["1"], ["2", "11"]),
            (3, 1, None, ["2"]),
            (3, 2, ["1", "2"], None),
            (4, 1, None, ["3"]),
            (5, 1, None, None),
        ],
    )


def test_order_item_labels(items, names, pantry):
    assert_rows_equal(
        tickets.order_item_labels(items, names, pantry),
        [
            (1, "Classic"),
            (1, "Classic"),
            (2, "Classic - Exclude basil - Extra corn, olive"),
            (3, "Classic - Extra corn"),
            (3, "Garden - Exclude basil, corn"),
            (4, "Garden - Extra feta"),
            (5, "Deluxe"),
        ],
    )


def test_excluded_topping_can_be_added_as_extra(table, recipes, pantry):
    item = table("customer_orders", [(1, 7, 2, "1, 11", "2, 1", None)])
    ingredient_lists = tickets.kitchen_ingredient_lists(item, recipes, pantry)
    assert ingredient_lists.collect() == [(1, 2, "basil, 2x corn")]


def test_revenue_and_net_earnings(items, deliveries, delivered, names):
    assert revenue.gross_revenue(delivered, names, TARIFF).collect() == [(58,)]
    assert revenue.revenue_with_extras(delivered, names, TARIFF).collect() == [(52, 61)]
    assert revenue.net_earnings(items, deliveries, names, TARIFF).collect() == [
        (Decimal("50.05"),)
    ]


def test_delivery_report(table, items, deliveries):
    order_ratings = table("ratings", [(1, 5), (2, 3), (3, 4), (4, None), (5, 2)])
    common_rows = [
        (1, 7, 1, 5, 10, 20, 0.5, 2),
        (3, 8, 2, 4, 20, 25, 0.48, 2),
        (4, 8, 2, None, None, None, None, 1),
    ]
    assert_rows_equal(
        ratings.delivery_report(items, deliveries, order_ratings).drop("pickup_time"),
        [*common_rows, (2, 7, 1, 3, 15, 15, 0.3, 1), (5, 9, 3, 2, 5, 10, 2.1, 1)],
    )
    assert_rows_equal(
        ratings.delivery_report(items, deliveries, order_ratings, corrected=True).drop(
            "pickup_time"
        ),
        [*common_rows, (2, 7, 1, 3, 75, 15, 0.3, 1), (5, 9, 3, 2, 5, 105, 0.2, 1)],
    )
