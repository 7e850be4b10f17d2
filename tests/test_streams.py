"""Tests for streaming jobs: late data, restarts and mid-batch failures."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermill.plans import streams, streams_sql
from ordermill.plans.jobs import JOBS
from ordermill.sources.folders import SharedFiles
from ordermill.sources.tables import read_stream, read_table
from ordermill.streaming.orders import hourly_volume_job
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.datasets import make_edge_case_tables, write_tables
from tests.together import run_checks_concurrently

STREAMED_TABLES = (
    "purchases",
    "customer_orders",
    "runner_orders",
    "runner_order_updates",
)
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


def write_source_batch(source_dir: Path, batch_index: int, n_batches: int) -> str:
    """Write one batch of the shuffled streaming tables, plus the static tables in batch 0."""
    tables = make_edge_case_tables()
    base_tables = tables if batch_index == 0 else {}
    return write_tables(
        source_dir,
        {
            **base_tables,
            **{name: tables[name][batch_index::n_batches] for name in STREAMED_TABLES},
        },
    )


def remove_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the sink commits but before Spark records it in the checkpoint."""
    last_batch_id = max(
        int(commit.name) for commit in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink()


@pytest.fixture(scope="module")
def replays(spark, request, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("replays")

    def check_replay(name):
        source_dir = base_dir / name
        output_dir = base_dir / "output"
        JOBS[name](spark, write_source_batch(source_dir, 0, 3), str(output_dir))
        JOBS[name](spark, write_source_batch(source_dir, 1, 3), str(output_dir))
        remove_last_commit(output_dir / name / "checkpoint")
        result_df = JOBS[name](
            spark, write_source_batch(source_dir, 2, 3), str(output_dir)
        )
        assert_matches_sql(result_df, get_reference_sql(name), source_dir)

    yield from run_checks_concurrently(request, check_replay)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_matches_sql_after_late_data_and_batch_replay(replays, name):
    replays[name].result()


@pytest.mark.parametrize(
    "name", ["stream_hourly_volume", "stream_order_pickups", "stream_delivery_state"]
)
def test_failure_between_table_commits_loses_no_data(
    spark, tmp_path, monkeypatch, name
):
    original_publish = SharedFiles.publish_text
    published = []

    def fail_after_first_commit(files, *args):
        if published:
            raise OSError("stopped")
        published.append(original_publish(files, *args))

    source_dir = write_source_batch(tmp_path / "source", 0, 1)
    output_dir = str(tmp_path / "output")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(SharedFiles, "publish_text", fail_after_first_commit)
        JOBS[name](spark, source_dir, output_dir)
    assert_matches_sql(
        JOBS[name](spark, source_dir, output_dir), get_reference_sql(name), source_dir
    )


def test_late_pickup_merges_shifts_across_buckets(spark, tmp_path):
    def process_pickups(*pickups):
        rows = [(1, 5, f"2024-03-{pickup}:00", None, None, None) for pickup in pickups]
        source_dir = write_tables(tmp_path / "source", {"runner_orders": rows})
        return streams.stream_runner_shifts(
            spark, source_dir, str(tmp_path / "output")
        ).collect()

    assert len(process_pickups("06 23:00", "07 02:00")) == 2
    assert process_pickups("07 00:30") == [
        (5, datetime(2024, 3, 6, 23), datetime(2024, 3, 7, 2), 3)
    ]


def collect_second_batch_writes(spark, base_dir, name, first_batch, second_batch):
    """Run a job after each batch and return the second run's result and row count per new file."""
    JOBS[name](
        spark, write_tables(base_dir / "source", first_batch), str(base_dir / "output")
    )
    files_before = set((base_dir / "output").rglob("*.parquet"))
    result_df = JOBS[name](
        spark, write_tables(base_dir / "source", second_batch), str(base_dir / "output")
    )
    new_files = set((base_dir / "output").rglob("*.parquet")) - files_before
    return result_df, [pq.read_metadata(file).num_rows for file in new_files]


def test_pickup_one_year_late_rewrites_one_bucket(spark, tmp_path):
    def make_pickup_batch(*timestamps):
        return {
            "runner_orders": [(1, 5, str(ts), None, None, None) for ts in timestamps]
        }

    pickup_times = [datetime(2024, 1, 4, 12) + timedelta(days=n) for n in range(364)]
    late_batch = make_pickup_batch(pickup_times[0] + timedelta(hours=1))
    job_name = "stream_runner_shifts"
    shifts_df, rows_per_file = collect_second_batch_writes(
        spark, tmp_path, job_name, make_pickup_batch(*pickup_times), late_batch
    )
    assert rows_per_file == [7]
    assert_matches_sql(shifts_df, get_reference_sql(job_name), tmp_path / "source")


def test_small_batch_writes_only_affected_balances(spark, tmp_path):
    customer_ids = list(map(str, range(500)))
    purchase_date = date(2024, 3, 1)
    tables = {
        "menu": [(1, "soup", Decimal(2))],
        "members": [(customer_id, None) for customer_id in customer_ids],
        "purchases": [(customer_id, purchase_date, 1) for customer_id in customer_ids],
    }
    small_batch = {"purchases": [("7", purchase_date, 1)]}
    points_df, rows_per_file = collect_second_batch_writes(
        spark, tmp_path, "stream_loyalty_points", tables, small_batch
    )
    assert rows_per_file == [1]
    assert points_df.filter("n_items > 1").collect() == [("7", 2, 40, purchase_date)]


@pytest.mark.parametrize("first", ["customer_orders", "runner_orders"])
def test_join_across_buckets_is_independent_of_arrival_order(spark, tmp_path, first):
    order_time = datetime(2024, 3, 6, 23)
    pickup_time = datetime(2024, 3, 7, 1)
    tables = {
        "customer_orders": [(1, None, None, None, None, order_time)],
        "runner_orders": [(1, None, str(pickup_time), None, None, None)],
    }

    def process_batch(batch):
        source_dir = write_tables(tmp_path / "source", batch)
        return streams.stream_order_pickups(
            spark, source_dir, str(tmp_path / "output")
        ).collect()

    assert process_batch({first: tables[first]}) == []
    assert process_batch(tables) == [(1, order_time, None, pickup_time, 7200)]


def test_stream_reads_partitioned_source(spark, awkward_dir, tmp_path):
    source_dir = write_source_batch(tmp_path, 0, 1)
    purchases_df = read_table(spark, awkward_dir, "purchases")
    purchases_df.write.parquet(
        f"{source_dir}/purchases.parquet", "overwrite", partitionBy="product_id"
    )
    balances_df = streams.stream_loyalty_points(spark, source_dir)
    assert_matches_sql(balances_df, streams_sql.STREAM_LOYALTY_POINTS, awkward_dir)


def test_running_query_processes_new_files_in_separate_micro_batches(spark, tmp_path):
    source_dir = tmp_path / "source"
    items_df = read_stream(
        spark,
        write_source_batch(source_dir, 0, 3),
        "customer_orders",
        bytes_per_batch=1,
    )
    job = hourly_volume_job(items_df, str(tmp_path / "output"), days_per_bucket=1)
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        write_source_batch(source_dir, 1, 3)
        write_source_batch(source_dir, 2, 3)
        query.processAllAvailable()
        assert query.lastProgress.batchId >= 2
    finally:
        query.stop()
    assert_matches_sql(job.read(), streams_sql.STREAM_HOURLY_VOLUME, source_dir)
