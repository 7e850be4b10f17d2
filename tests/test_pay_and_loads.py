"""Test the pay ledger and incremental earnings loads. All data is synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ordermill.delivery import pay
from ordermill.operators.hot_keys import HOT_KEY_ROWS_SETTING
from ordermill.plans import stored, stored_sql
from ordermill.plans.inputs import load
from ordermill.sources.folders import SharedFiles
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.datasets import write_tables

APRIL, MAY, JUNE = (datetime(2021, month, 9) for month in (4, 5, 6))


def update(update_id, order_id, runner_id, distance, updated_at, cancellation=None):
    return (
        update_id,
        order_id,
        runner_id,
        None,
        distance,
        None,
        cancellation,
        updated_at,
    )


def test_updates_adjust_pay_and_reconciliation_detects_missing_entry(spark, tmp_path):
    runner_orders = [(1, 5, None, "10km", None, None), (1, 4, None, "2km", None, None)]
    updates = [update(9, 1, 5, "12", APRIL)] * 2 + [update(2, 1, None, "1", MAY)]
    updates += [
        update(3, 1, None, "1", JUNE, "Cancellation"),
        update(4, 2, 6, "far", MAY),
    ]
    updates += [update(5, 2, 6, "20", MAY)]
    source_dir = write_tables(
        tmp_path, {"runner_orders": runner_orders, "runner_order_updates": updates}
    )
    ledger = stored.runner_pay_adjustments(spark, source_dir)
    entries = [
        (9, 5, "0.6"),
        (2, 5, "-3.6"),
        (2, None, "0.3"),
        (3, None, "-0.3"),
        (5, 6, "6"),
    ]
    expected = [
        (update_id, runner_id, Decimal(amount))
        for update_id, runner_id, amount in entries
    ]
    assert_rows_equal(ledger.select("update_id", "runner_id", "adjustment"), expected)
    with pytest.raises(pay.UnbalancedLedgerError, match="courier 6 is off by -6"):
        pay.reconcile(
            ledger.filter("update_id <> 5"),
            *load(spark, source_dir, "paid_trips", "updates")
        )


def test_ledger_matches_reference_sql_with_hot_keys(spark, configure, awkward_dir):
    configure({HOT_KEY_ROWS_SETTING: "3"})
    ledger = stored.runner_pay_adjustments(spark, awkward_dir)
    assert_matches_sql(ledger, stored_sql.RUNNER_PAY_ADJUSTMENTS, awkward_dir)


def test_incremental_loads_handle_failure_rerun_and_late_data(
    spark, tmp_path, monkeypatch
):
    def make_item(order_id, order_time):
        return order_id, 7, 1, None, None, order_time

    lookup_tables = {"pizza_names": [(1, "Vegetarian")]}
    log_tables = {
        "customer_orders": [
            make_item(1, MAY),
            make_item(1, MAY),
            make_item(1, None),
            make_item(2, APRIL),
        ],
        "runner_orders": [
            (order_id, 5, str(APRIL), "10", None, None) for order_id in (1, 2)
        ],
        "runner_order_updates": [update(1, 2, 5, None, JUNE, "Cancellation")],
    }
    source_dir = write_tables(tmp_path / "first", log_tables | lookup_tables)
    output_dir = tmp_path / "output"
    original_publish = SharedFiles.publish_text

    def fail_on_second_totals_commit(files, name, text):
        if files.location(name).endswith("days/versions/2"):
            raise OSError("stopped")
        original_publish(files, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SharedFiles, "publish_text", fail_on_second_totals_commit)
        stored.daily_earnings_append(spark, source_dir, str(output_dir))
    april, may = APRIL.date(), MAY.date()
    expected = [
        (1, april, 1, 10, 3, 7),
        (2, april, 1, 10, 3, 7),
        (2, may, 1, 20, 3, 17),
    ]
    expected += [(3, may, 1, 30, 3, 27)]
    assert_rows_equal(
        stored.daily_earnings_append(spark, source_dir, str(output_dir)), expected
    )

    files_before_rerun = set(output_dir.rglob("*"))
    assert_rows_equal(
        stored.daily_earnings_append(spark, source_dir, str(output_dir)), expected
    )
    assert set(output_dir.rglob("*")) == files_before_rerun

    late_tables = {"customer_orders": [make_item(1, datetime(2021, 3, 1))]}
    late_source_dir = write_tables(tmp_path / "later", late_tables | lookup_tables)
    result = stored.daily_earnings_append(
        spark, late_source_dir, str(output_dir), load_number=4
    )
    assert_rows_equal(result, [*expected, (4, date(2021, 3, 1), 1, 40, 3, 37)])
