"""Test the loyalty reports against hand-calculated results on a small dataset."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from ordermill.loyalty import customers, membership, points, products, spending
from tests.comparison import assert_rows_equal

TEA, SOUP, SALAD = 1, 2, 3
TEA_BONUS = points.PointsScheme(bonus_products=("tea",))


def march(day):
    return date(2024, 3, day)


@pytest.fixture(scope="module")
def purchases(table):
    visits = {
        ("u1", march(1)): [SOUP, SOUP, TEA],
        ("u1", march(10)): [SOUP, SALAD],
        ("u1", march(16)): [SALAD],
        ("u1", march(17)): [SOUP, TEA],
        ("u1", march(18)): [SALAD],
        ("u1", date(2024, 4, 1)): [SOUP],
        ("u2", march(5)): [TEA, SALAD],
        ("u2", march(22)): [SOUP, SOUP],
        ("u3", march(2)): [SALAD],
        ("u3", march(4)): [TEA],
    }
    return table(
        "purchases",
        [(*visit, item) for visit, items in visits.items() for item in items],
    )


@pytest.fixture(scope="module")
def menu(table):
    menu_items = [(TEA, "tea", 4), (SOUP, "soup", 6), (SALAD, "salad", 6)]
    return table(
        "menu",
        [(product_id, name, Decimal(price)) for product_id, name, price in menu_items],
    )


@pytest.fixture(scope="module")
def members(table):
    return table("members", [("u1", march(10)), ("u2", march(20)), ("u4", march(1))])


def test_customer_spend_and_visit_days(purchases, menu):
    assert_rows_equal(
        spending.customer_spend(purchases, menu), [("u1", 56), ("u2", 22), ("u3", 10)]
    )
    assert_rows_equal(
        spending.customer_visit_days(purchases), [("u1", 6), ("u2", 2), ("u3", 2)]
    )


def test_first_purchase_deduplicates_product_names(purchases, menu):
    assert_rows_equal(
        spending.first_purchase(purchases, menu),
        [
            ("u1", "soup"),
            ("u1", "tea"),
            ("u2", "salad"),
            ("u2", "tea"),
            ("u3", "salad"),
        ],
    )


def test_best_seller_is_unique_and_favourites_keep_ties(purchases, menu):
    assert_rows_equal(
        spending.product_popularity(purchases, menu),
        [("soup", 7, True), ("salad", 5, False), ("tea", 4, False)],
    )
    assert_rows_equal(
        spending.favourite_products(purchases, menu),
        [
            ("u1", "soup", 5, 1),
            ("u2", "soup", 2, 1),
            ("u3", "salad", 1, 1),
            ("u3", "tea", 1, 1),
        ],
    )


def test_best_seller_allows_null_product_name(table, purchases):
    menu = table("menu", [(TEA, "tea", None), (SOUP, None, None)])
    assert_rows_equal(
        spending.product_popularity(purchases, menu),
        [(None, 7, True), ("tea", 4, False)],
    )


def test_first_purchase_as_member_keeps_duplicates(purchases, menu, members):
    assert_rows_equal(
        membership.first_purchase_as_member(purchases, menu, members),
        [("u1", "salad"), ("u1", "soup"), ("u2", "soup"), ("u2", "soup")],
    )


def test_only_on_or_before_variant_includes_join_date(purchases, menu, members):
    expected = {
        ("on_or_before", "u1"): ["salad", "soup"],
        ("on_or_before", "u2"): ["salad", "tea"],
        ("before", "u1"): ["soup", "soup", "tea"],
        ("before", "u2"): ["salad", "tea"],
    }
    assert_rows_equal(
        membership.last_purchase_before_joining(purchases, menu, members),
        [(*key, name) for key, names in expected.items() for name in names],
    )
    totals = membership.pre_membership_totals(purchases, menu, members)
    assert_rows_equal(totals, [("u1", 3, 16), ("u2", 2, 10)])


@pytest.mark.parametrize("chosen", [None, ["u2", "nobody"], []])
def test_loyalty_points_filters_by_customer(purchases, menu, chosen):
    all_rows = [("u1", 640), ("u2", 260), ("u3", 140)]
    assert_rows_equal(
        points.loyalty_points(purchases, menu, chosen, TEA_BONUS),
        [row for row in all_rows if chosen is None or row[0] in chosen],
    )


def test_uncorrected_welcome_points_omit_purchases(purchases, menu, members):
    result = points.welcome_week_points(
        purchases, menu, members, date(2024, 4, 1), TEA_BONUS
    )
    assert_rows_equal(result, [("u1", 520, 760), ("u2", 260, 380)])


def test_ledger_membership_flags(purchases, menu, members):
    ledger = membership.purchase_ledger(purchases, menu, members).collect()
    flag_counts = Counter((row.member, row.member_corrected) for row in ledger)
    assert flag_counts == {("Y", "Y"): 9, ("Y", "N"): 5, ("N", "N"): 2}


def test_ledger_ranks(purchases, menu, members):
    ledger = membership.ranked_purchase_ledger(purchases, menu, members)
    u1_ranks = [(4, 1), (4, 1), (6, 3), (7, 4), (7, 4), (9, 6), (10, 7)]
    u2_ranks = [(3, 1)] * 2
    non_member_ranks = [(None, None)] * 7
    assert_rows_equal(
        ledger.select("ranking", "ranking_corrected"),
        u1_ranks + u2_ranks + non_member_ranks,
    )


def test_statement_fills_inactive_months(table, menu, members):
    purchases = table(
        "purchases", [("u1", date(2023, 12, 31), SOUP), ("u1", march(10), SOUP)]
    )
    assert_rows_equal(
        points.monthly_points_statement(purchases, menu, members).drop("customer_id"),
        [
            (date(2023, 12, 1), 60, 60),
            (date(2024, 1, 1), 0, 60),
            (date(2024, 2, 1), 0, 60),
            (march(1), 120, 180),
        ],
    )


def test_visit_streaks(purchases):
    assert_rows_equal(
        customers.visit_streaks(purchases),
        [
            ("u1", 4, 3, march(16), 14),
            ("u2", 2, 1, march(5), 17),
            ("u3", 2, 1, march(2), 2),
        ],
    )


def test_rfm_scores_are_equal_for_tied_values(purchases, menu):
    assert_rows_equal(
        customers.rfm_scores(purchases, menu),
        [
            ("u1", 0, 6, 56, 4, 4, 4),
            ("u2", 10, 2, 22, 2, 1, 2),
            ("u3", 28, 2, 10, 1, 1, 1),
        ],
    )


def test_product_pair_lift_includes_single_product_baskets(purchases, menu):
    assert_rows_equal(
        products.product_pairs(purchases, menu),
        [(TEA, SOUP, 2, 1.0), (TEA, SALAD, 1, 0.5), (SOUP, SALAD, 1, 0.4)],
    )
