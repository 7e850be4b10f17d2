"""Tests for jobs that persist tables: reruns, restarts and out-of-order updates."""

from datetime import datetime

import pytest
from pyspark.sql.functions import day

from ordermill.delivery.corrections import CourierLog
from ordermill.delivery.earnings import DailyEarnings
from ordermill.plans import audits, report_runs, stored, stored_sql
from ordermill.plans.inputs import load
from ordermill.quality.quarantine import PARSERS
from ordermill.sources.folders import SharedFiles
from ordermill.sources.storage import get_current_version_path, read_stored_table
from ordermill.sources.tables import MissingColumnError, read_table
from tests.comparison import assert_matches_sql, assert_rows_equal, get_reference_sql
from tests.datasets import make_edge_case_tables, write_tables


def update_batches(table):
    """Split the edge-case updates into batches, newest first, and replay the first batch last."""
    updates = sorted(
        make_edge_case_tables()["runner_order_updates"], key=lambda row: row[-1]
    )[::-1]
    batches = [updates[0::3], updates[1::3], [], updates[2::3], updates[0::3]]
    return [table("runner_order_updates", batch) for batch in batches]


@pytest.mark.parametrize("name", ["loyalty_report_run", "delivery_report_run"])
def test_rerun_after_failure_writes_correct_reports(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    original_replace_table = report_runs.replace_table

    def write_duplicates_and_fail(df, output_dir, report):
        if report in ("purchase_ledger", "add_products"):
            original_replace_table(df.union(df), output_dir, report)
            raise OSError("stopped")
        return original_replace_table(df, output_dir, report)

    run = getattr(report_runs, name)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(report_runs, "replace_table", write_duplicates_and_fail)
        run(spark, awkward_dir, str(tmp_path))

    counts_df = run(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(counts_df, get_reference_sql(name), awkward_dir)
    for report, _ in counts_df.collect():
        assert_matches_sql(
            read_stored_table(spark, str(tmp_path), report),
            get_reference_sql(report),
            awkward_dir,
        )


@pytest.mark.parametrize(
    "run, broken",
    [
        (report_runs.loyalty_report_run, "members"),
        (report_runs.delivery_report_run, "ratings"),
    ],
)
def test_missing_column_fails_run_before_any_write(spark, tmp_path, run, broken):
    source_dir = write_tables(tmp_path / "source", {})
    spark.range(1).write.parquet(f"{source_dir}/{broken}.parquet", mode="overwrite")
    with pytest.raises(MissingColumnError):
        run(spark, source_dir, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_replace_ratings_overwrites_existing_data_and_schema(
    spark, awkward_dir, tmp_path
):
    existing_df = spark.sql("SELECT 'old' AS rating")
    existing_df.write.saveAsTable(
        "ratings_under_test", path=str(tmp_path / "elsewhere")
    )
    for _ in range(2):
        stored.replace_ratings(
            spark, awkward_dir, str(tmp_path), table="ratings_under_test"
        )
        assert_matches_sql(
            spark.table("ratings_under_test"), "FROM ratings", awkward_dir
        )


def test_reloading_ratings_creates_no_extra_catalog_tables(spark, awkward_dir):
    stored.replace_ratings(spark, awkward_dir)
    table_names = [table.name for table in spark.catalog.listTables()]
    stored.delivery_report(spark, awkward_dir)
    assert stored.RATINGS_TABLE in table_names
    assert [table.name for table in spark.catalog.listTables()] == table_names


def test_replace_ratings_rejects_managed_table(spark, awkward_dir):
    spark.range(1).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="managed"):
        stored.replace_ratings(spark, awkward_dir, table="somebody_elses")
    assert spark.table("somebody_elses").count() == 1


def test_every_row_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    audits.quarantine_bad_values(spark, awkward_dir, str(tmp_path))
    accepted_dir = write_tables(tmp_path / "accepted", {})
    for table_name in PARSERS:
        version_path = get_current_version_path(
            spark, str(tmp_path / "checked"), table_name
        )
        accepted_df, quarantined_df = (
            spark.read.parquet(f"{version_path}/verdict={verdict}")
            for verdict in ("accepted", "quarantined")
        )
        assert_matches_sql(
            accepted_df.union(quarantined_df), f"FROM {table_name}", awkward_dir
        )
        accepted_df.write.parquet(f"{accepted_dir}/{table_name}.parquet", mode="append")
    assert audits.quarantine_bad_values(spark, accepted_dir).isEmpty()


def test_courier_log_is_independent_of_batching_order_and_restarts(
    spark, table, awkward_dir, tmp_path
):
    for batch_df in update_batches(table):
        courier_log = CourierLog(spark, str(tmp_path))
        courier_log.load(read_table(spark, awkward_dir, "runner_orders"))
        courier_log.merge(batch_df)
    assert_matches_sql(
        courier_log.read(), stored_sql.MERGE_DELIVERY_UPDATES, awkward_dir
    )


def test_daily_earnings_are_independent_of_batching_order_and_restarts(
    spark, table, awkward_dir, tmp_path
):
    for batch_df in update_batches(table):
        earnings = DailyEarnings(spark, str(tmp_path))
        earnings.load(*load(spark, awkward_dir, "items", "deliveries", "pizza_names"))
        earnings.refresh(batch_df)
    assert_matches_sql(earnings.read(), stored_sql.DAILY_EARNINGS_REFRESH, awkward_dir)


def test_refresh_deletes_empty_day_and_inserts_new_day(spark, tmp_path):
    def run_refresh(tables):
        source_dir = write_tables(tmp_path / "source", tables)
        earnings_df = stored.daily_earnings_refresh(
            spark, source_dir, str(tmp_path / "output")
        )
        return earnings_df.select(day("order_date"), "net_earnings")

    initial_tables = {
        "pizza_names": [(1, "Vegetarian")],
        "customer_orders": [
            (n, 7, 1, None, None, datetime(2024, 3, n)) for n in (1, 2, 3)
        ],
        "runner_orders": [(n, 5, None, "10km", None, None) for n in (1, 2)],
    }
    assert_rows_equal(run_refresh(initial_tables), [(1, 7), (2, 7)])
    updates = [
        (1, 1, 5, None, None, None, "Cancellation", datetime(2024, 3, 9)),
        (2, 3, 5, None, None, None, None, datetime(2024, 3, 9)),
    ]
    assert_rows_equal(run_refresh({"runner_order_updates": updates}), [(2, 7), (3, 10)])


@pytest.mark.parametrize("name", ["merge_delivery_updates", "daily_earnings_refresh"])
def test_rerun_ingests_new_rows_and_skips_writes_when_unchanged(spark, tmp_path, name):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "output"
    incremental_tables = ("customer_orders", "runner_orders", "runner_order_updates")
    for batch_index in (0, 1):
        batch = {
            table_name: tables[table_name][batch_index::2]
            for table_name in incremental_tables
        }
        source_dir = write_tables(
            tmp_path / "source", batch if batch_index else {**tables, **batch}
        )
        assert_matches_sql(
            getattr(stored, name)(spark, source_dir, str(output_dir)),
            get_reference_sql(name),
            source_dir,
        )

    files_before = set(output_dir.rglob("*"))
    getattr(stored, name)(spark, source_dir, str(output_dir))
    assert set(output_dir.rglob("*")) == files_before


@pytest.mark.parametrize(
    "commits", [2, 6], ids=["after the orders", "after the updates"]
)
def test_earnings_refresh_recovers_from_failure_before_aggregation(
    spark, awkward_dir, tmp_path, monkeypatch, commits
):
    original_publish = SharedFiles.publish_text
    published = []

    def fail_after_commit_limit(files, *args):
        if len(published) == commits:
            raise OSError("stopped")
        published.append(original_publish(files, *args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SharedFiles, "publish_text", fail_after_commit_limit)
        stored.daily_earnings_refresh(spark, awkward_dir, str(tmp_path))
    earnings_df = stored.daily_earnings_refresh(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(earnings_df, stored_sql.DAILY_EARNINGS_REFRESH, awkward_dir)
