"""Test every job on typical, edge-case and empty tables, against reference SQL where available."""

import re

import pytest

from ordermill.plans.jobs import JOBS
from tests.comparison import assert_matches_sql, get_physical_plan, get_reference_sql
from tests.together import run_checks_concurrently

# Approximate, iterative and ML jobs. Other modules check these against brute force or held-out data.
JOBS_WITHOUT_SQL = {
    "adjusted_runner_ratings",
    "next_visit_product_rank",
    *(name for name in JOBS if name.startswith("approx_")),
    *(name for name, job in JOBS.items() if job.__module__.endswith(".models")),
}

SORT_KEYS = {
    "customer_product_mix": ["customer_id"],
    "modification_breakdown": ["customer_id", "modification_status"],
    "volume_by_hour": ["hour"],
    "volume_by_weekday": ["dow"],
    "runner_signups_by_week": ["week"],
    "pickup_minutes_by_runner": ["runner_id"],
    "prep_time_by_order_size": ["num_pizzas"],
    "distance_by_customer": ["customer_id"],
    "runner_speed": ["runner_id"],
    "runner_delivery_rate": ["runner_id"],
    "order_item_labels": ["order_id"],
}


def check_job(spark, name, source_dir):
    result = JOBS[name](spark, source_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
    )
    if name in JOBS_WITHOUT_SQL:
        assert all(
            value == value for row in result.collect() for value in row
        ), "NaN in the result"
    else:
        assert_matches_sql(result, get_reference_sql(name), source_dir)


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def checks(spark, request):
    source_dir = request.getfixturevalue(f"{request.param}_dir")
    yield from run_checks_concurrently(
        request, lambda name: check_job(spark, name, source_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()


@pytest.mark.parametrize("name", SORT_KEYS)
def test_report_is_sorted_with_nulls_last(spark, awkward_dir, name):
    rows = JOBS[name](spark, awkward_dir).collect()
    keys = [[(row[key] is None, row[key]) for key in SORT_KEYS[name]] for row in rows]
    assert keys == sorted(keys)
