"""Tests that task count, not task size, scales with row count, regardless of shuffle bytes."""

import uuid

import pytest

from ordermill.operators.partitions import ROWS_PER_TASK_SETTING
from ordermill.plans.jobs import JOBS
from tests.comparison import assert_rows_equal, fetch_sql_rows

# Well above the session's shuffle partition count.
N_TASKS = 40

# Maps each job to a source table that it groups or sorts.
GROUPED_TABLES = {
    "membership_effect_model": "purchases",
    "distance_by_customer": "customer_orders",
    "largest_delivery": "customer_orders",
    "net_earnings": "runner_orders",
    "runner_trip_overlap": "runner_orders",
    "pickup_minutes_by_runner": "customer_orders",
    "delivery_report": "customer_orders",
    "delivery_report_corrected": "customer_orders",
    "prep_time_by_order_size": "customer_orders",
    "delivery_territories": "customer_orders",
}


@pytest.fixture
def widest_stage(spark):
    """Yield a function returning the maximum task count of any stage since the test began."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    tracker = sc.statusTracker()

    def get_max_task_count():
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
        stages = (
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    yield get_max_task_count
    sc.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize("name", GROUPED_TABLES)
def test_task_count_scales_with_row_count(
    spark, configure, awkward_dir, widest_stage, name
):
    expected = [tuple(row) for row in JOBS[name](spark, awkward_dir).collect()]
    [(n_rows,)] = fetch_sql_rows(
        awkward_dir, f"SELECT count(*) FROM {GROUPED_TABLES[name]}"
    )
    configure({ROWS_PER_TASK_SETTING: n_rows // N_TASKS})
    assert_rows_equal(JOBS[name](spark, awkward_dir), expected)
    assert widest_stage() >= N_TASKS
