"""Test invariants that hold for any input. Text inputs are randomly generated."""

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ordermill.delivery.cleaning import clean_deliveries, clean_order_items
from ordermill.functions.parsing import parse_id_list
from ordermill.plans.inputs import load
from ordermill.plans.jobs import JOBS
from tests.comparison import assert_matches_sql, assert_rows_equal, get_reference_sql
from tests.datasets import make_edge_case_tables, write_tables

FRAGMENTS = [
    "0",
    "5",
    "19",
    "995",
    ".",
    "-",
    "+",
    " ",
    ",",
    ", ",
    "km",
    "m",
    "null",
    "\U0001f6b2",
]
RAW_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def integer(text):
    return int(text) if re.fullmatch(r" *[+-]?\d+ *", text) else None


def expected_kilometres(text):
    try:
        value = Decimal(text.replace("km", "")).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return value if abs(value) < 10**8 else None


def expected_leading_number(text):
    value = integer(re.match(r"\d*", text).group())
    return value if value is not None and value < 2**31 else None


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(RAW_TEXT, min_size=100, max_size=100))
def test_text_parsing_matches_python_reference(table, texts):
    runner_orders = table(
        "runner_orders", [(n, 1, *[text] * 4) for n, text in enumerate(texts)]
    )
    actual = clean_deliveries(runner_orders, "duration").select(
        "distance_km",
        "duration_min",
        "duration_min_corrected",
        parse_id_list(col("duration")),
    )
    for text, row in zip(texts, actual.collect(), strict=True):
        ids = [
            number for number in map(integer, text.split(", ")) if number is not None
        ]
        assert row == (
            expected_kilometres(text),
            integer(text[:2]),
            expected_leading_number(text),
            ids,
        ), text


def test_clean_order_items_is_idempotent(spark, awkward_dir):
    [items] = load(spark, awkward_dir, "items")
    assert_rows_equal(clean_order_items(items), items.collect())


@pytest.mark.parametrize("name", ["volume_by_hour", "volume_by_weekday"])
def test_volumes_sum_to_total_item_count(spark, awkward_dir, name):
    volumes = JOBS[name](spark, awkward_dir).collect()
    assert sum(row.n_items for row in volumes) == len(
        make_edge_case_tables()["customer_orders"]
    )


@pytest.mark.parametrize(
    "name",
    [
        "customer_visit_days",
        "member_cohort_retention",
        "product_pairs",
        "pickup_minutes_by_runner",
        "kitchen_backlog",
        "runner_trip_overlap",
    ],
)
def test_duplicate_log_rows_do_not_change_results(spark, awkward_dir, tmp_path, name):
    tables = make_edge_case_tables()
    duplicated_logs = {
        log: tables[log] * 2
        for log in ("purchases", "customer_orders", "runner_orders")
    }
    source_dir = write_tables(tmp_path, {**tables, **duplicated_logs})
    assert_matches_sql(
        JOBS[name](spark, source_dir), get_reference_sql(name), awkward_dir
    )
