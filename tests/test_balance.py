"""Test skew handling: use Spark's event log to check that no task reads all rows of a hot key.

The jobs run on tables in which one key holds a third of the rows. Spark's size thresholds are
scaled down with the data, so that it plans as it would for tables too large to broadcast.
"""

import json
import multiprocessing
from collections import Counter
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from pathlib import Path

import pytest

from ordermill.operators.hot_keys import HOT_KEY_ROWS_SETTING
from ordermill.plans.jobs import JOBS
from ordermill.session import build_session
from ordermill.sources.schemas import SCHEMAS
from tests.comparison import fetch_sql_rows
from tests.datasets import write_tables
from tests.settings import TEST_SPARK_SETTINGS

N_FILES = 8
MEASURED_JOBS = [name for name in JOBS if not name.endswith("_report_run")]

# Each of these columns is set to a single hot value in a different third of its table's rows.
HOT_COLUMNS = {
    "purchases": ["customer_id", "order_date", "product_id"],
    "customer_orders": ["order_id", "customer_id", "order_time"],
    "runner_orders": ["runner_id", "pickup_time"],
    "ratings": ["order_id"],
}

# The hot value defaults to the column's mode. Override it where the mode would match nothing.
HOT_VALUES = {
    "order_id": "(SELECT mode(order_id) FROM customer_orders)",
    "pickup_time": "'2021-01-05 12:30:00'",
}

SCALED_DOWN_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "2000",
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.autoBroadcastJoinThreshold": "6k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.shuffle.compress": "false",
}


def make_skewed_rows(source_dir: str, table: str) -> list[tuple]:
    query = f"SELECT *, row_number() OVER () % 3 AS third FROM {table}"
    for bucket, column in enumerate(HOT_COLUMNS.get(table, [])):
        hot_value = HOT_VALUES.get(column, f"(SELECT mode({column}) FROM {table})")
        query = f"SELECT * REPLACE (if(third = {bucket}, {hot_value}, {column}) AS {column}) FROM ({query})"
    return fetch_sql_rows(source_dir, f"SELECT * EXCLUDE (third) FROM ({query})")


def write_skewed_dataset(source_dir: str, output_dir: Path) -> str:
    tables = {name: make_skewed_rows(source_dir, name) for name in SCHEMAS}
    for part in range(N_FILES):
        chunks = {name: tables[name][part::N_FILES] for name in HOT_COLUMNS}
        write_tables(output_dir, chunks if part else {**tables, **chunks})
    return str(output_dir)


def most_rows_in_a_task(source_dir: str, log_dir: Path) -> Counter:
    """Run the jobs and return, for each, the maximum shuffle records read by a single task."""
    event_log_settings = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    spark = build_session(
        "local[*]",
        {**TEST_SPARK_SETTINGS, **SCALED_DOWN_SETTINGS, **event_log_settings},
    )
    spark.sparkContext.setLogLevel("ERROR")

    def run_job(name):
        spark.sparkContext.setLocalProperty("measured", name)
        JOBS[name](spark, source_dir).write.format("noop").mode("overwrite").save()

    with ThreadPoolExecutor(6) as pool:
        list(pool.map(run_job, MEASURED_JOBS))
    spark.stop()

    job_by_stage, max_rows_by_job = {}, Counter()
    [log_path] = log_dir.glob("local-*")
    with log_path.open() as lines:
        for event in map(json.loads, lines):
            if event["Event"] == "SparkListenerStageSubmitted":
                job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "measured"
                ]
            elif "Task Metrics" in event:
                job = job_by_stage[event["Stage ID"]]
                rows_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                max_rows_by_job[job] = max(max_rows_by_job[job], rows_read)
    return max_rows_by_job


@pytest.fixture(scope="module")
def busiest_tasks(typical_dir, tmp_path_factory):
    source_dir = write_skewed_dataset(typical_dir, tmp_path_factory.mktemp("lopsided"))
    log_dir = tmp_path_factory.mktemp("log")
    # Use a separate process because event logging can only be enabled at Spark startup.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(most_rows_in_a_task, source_dir, log_dir).result()


@pytest.fixture(scope="module")
def rows_of_hot_courier(typical_dir):
    """Return the hot courier's row count. The purchase and item hot keys have even more rows."""
    return fetch_sql_rows(typical_dir, "SELECT count(*) // 3 FROM runner_orders")[0][0]


@pytest.mark.parametrize("name", MEASURED_JOBS)
def test_no_task_reads_all_rows_of_hot_key(busiest_tasks, rows_of_hot_courier, name):
    assert name in busiest_tasks
    assert busiest_tasks[name] < rows_of_hot_courier
