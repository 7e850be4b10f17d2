"""Test the approximate and iterative reports against exact brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import pairwise, product
from statistics import fmean

import pytest

from ordermill.plans import couriers, kitchen, loyalty, orders
from ordermill.plans.inputs_sql import HANDOVERS, ITEMS, PLACED_ORDERS, SALES
from tests import brute_force
from tests.comparison import fetch_sql_rows


@pytest.fixture(params=["typical", "awkward"])
def source_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_close_counts(estimates, exact_counts):
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - exact), exact) for key, exact in exact_counts.items()
    ]
    assert fmean(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95
    assert all(error <= max(0.2 * exact, 3) for error, exact in errors)


def test_product_reach(spark, source_dir):
    exact = fetch_sql_rows(
        source_dir,
        """
        SELECT product_id, coalesce(strftime(order_date, '%Y-%m'), 'all'),
            count(*), count(DISTINCT customer_id)
        FROM purchases WHERE COLUMNS(*) IS NOT NULL
        GROUP BY product_id, ROLLUP (strftime(order_date, '%Y-%m'))
        """,
    )
    actual = loyalty.approx_product_reach(spark, source_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(row[:3] for row in exact)
    assert_close_counts(
        {row[:2]: row[3] for row in actual}, {row[:2]: row[3] for row in exact}
    )


@pytest.mark.parametrize("days", [7, 28])
def test_active_customers(spark, source_dir, days):
    exact = fetch_sql_rows(
        source_dir,
        f"""
        WITH visits AS (
            SELECT DISTINCT customer_id, order_time::DATE AS day FROM customer_orders
            WHERE customer_id IS NOT NULL AND order_time IS NOT NULL
        )
        SELECT last_day, count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day AS last_day FROM visits)
        JOIN visits ON day <= last_day AND day > last_day - {days} GROUP BY ALL
        """,
    )
    actual = orders.approx_active_customers(spark, source_dir).collect()
    assert_close_counts(
        {row.order_date: row[f"active_{days}d"] for row in actual}, dict(exact)
    )


def test_wait_quantiles(spark, source_dir):
    exact = fetch_sql_rows(
        source_dir,
        f"""
        SELECT hour(placed), list(wait ORDER BY wait) FROM (
            SELECT placed, (epoch_us(min(pickup)) - epoch_us(placed)) / 1e6 AS wait
            FROM {PLACED_ORDERS} JOIN {HANDOVERS} USING (order_id) GROUP BY order_id, placed
        ) WHERE wait >= 0 GROUP BY ALL ORDER BY ALL
        """,
    )
    actual = sorted(couriers.approx_wait_quantiles(spark, source_dir).collect())
    assert [row[:2] for row in actual] == [(hour, len(waits)) for hour, waits in exact]
    for row, (_, waits) in zip(actual, exact):
        for q, estimate in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            assert estimate in waits
            assert bisect_right(waits, estimate) / len(waits) >= q - 0.005
            assert bisect_left(waits, estimate) / len(waits) <= q + 0.005


def test_common_customisations(spark, source_dir):
    combinations = fetch_sql_rows(
        source_dir, f"SELECT pizza_id, exclusions, extras FROM {ITEMS}"
    )
    exact = Counter(row for row in combinations if row[1:] != (None, None))
    result = kitchen.approx_common_customisations(spark, source_dir)
    actual = {row[:3]: row.n_items for row in result.collect()}
    assert actual.keys() >= {
        row for row, n in exact.items() if n >= 0.002 * exact.total()
    }
    assert all(exact[row] == n >= 0.001 * exact.total() for row, n in actual.items())


def test_product_rank(spark, source_dir):
    histories = fetch_sql_rows(
        source_dir,
        f"""
        SELECT list(basket ORDER BY order_date) FROM (
            SELECT customer_id, order_date, list(DISTINCT product_id) AS basket FROM {SALES}
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
        ) GROUP BY customer_id
        """,
    )
    edge_weights = Counter(
        edge
        for (visits,) in histories
        for pair in pairwise(visits)
        for edge in product(*pair)
    )
    products = [
        product_id
        for (product_id,) in fetch_sql_rows(source_dir, "SELECT product_id FROM menu")
    ]
    actual = dict(loyalty.next_visit_product_rank(spark, source_dir).collect())
    assert actual == pytest.approx(
        brute_force.page_rank(products, edge_weights), abs=1e-10
    )


def test_adjusted_ratings(spark, awkward_dir):
    observations = fetch_sql_rows(
        awkward_dir,
        f"""
        SELECT courier, customer, rating FROM ratings
        JOIN (SELECT order_id, min(customer_id) AS customer FROM customer_orders GROUP BY ALL)
            USING (order_id)
        JOIN (SELECT order_id, min(runner_id) AS courier FROM {HANDOVERS}
              WHERE delivered GROUP BY ALL) USING (order_id)
        WHERE rating BETWEEN 1 AND 5 AND courier IS NOT NULL AND customer IS NOT NULL
        """,
    )
    mean = fmean(rating for *_, rating in observations)
    centred = [
        (courier, customer, rating - mean) for courier, customer, rating in observations
    ]
    effects = brute_force.subject_effects(centred, penalty=10)

    actual = couriers.adjusted_runner_ratings(spark, awkward_dir).collect()
    assert sorted(row.runner_id for row in actual) == sorted(effects)
    for row in actual:
        runner_ratings = [
            rating for courier, _, rating in observations if courier == row.runner_id
        ]
        expected = (
            len(runner_ratings),
            fmean(runner_ratings),
            mean + effects[row.runner_id],
        )
        assert row[1:] == pytest.approx(expected, abs=1e-7)
