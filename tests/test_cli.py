"""Test the command-line interface."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.cli import main
from ordermill.plans.jobs import JOBS
from tests.comparison import assert_matches_sql, get_reference_sql


def test_list_shows_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert dict(line.split(maxsplit=1) for line in lines).keys() == JOBS.keys()


def test_save_as_writes_result(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "spend")
    main(["run", "customer_spend", awkward_dir, "--save-as", path])
    assert_matches_sql(
        spark.read.parquet(path), get_reference_sql("customer_spend"), awkward_dir
    )


@pytest.mark.usefixtures("spark")
def test_job_writes_table_to_output_dir(awkward_dir, tmp_path, capsys):
    main(
        [
            "run",
            "clean_deliveries",
            awkward_dir,
            "--output-dir",
            str(tmp_path),
            "--rows",
            "1",
        ]
    )
    assert "distance_km" in capsys.readouterr().out
    assert (tmp_path / "clean_deliveries" / "1" / "_SUCCESS").exists()


def test_streaming_query_runs_until_stopped(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "shifts")
    command = [
        "run",
        "stream_runner_shifts",
        awkward_dir,
        "--every",
        "1 second",
        "--save-as",
        path,
    ]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(main, command)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            assert not future.done()
        finally:
            query.stop()
        future.result()
    assert_matches_sql(
        spark.read.parquet(path), get_reference_sql("stream_runner_shifts"), awkward_dir
    )


def test_applies_job_specific_options(spark, awkward_dir, tmp_path):
    def run_job(job, *options):
        main(["run", job, awkward_dir, "--save-as", str(tmp_path / job), *options])
        return spark.read.parquet(str(tmp_path / job))

    assert (
        run_job("replace_ratings", "--table", "stars").count()
        == spark.table("stars").count()
    )

    product = '{"pizza_id": 777, "pizza_name": "Plain", "toppings": "1"}'
    assert (777, "Plain", "1") in run_job(
        "add_products", "--product", product
    ).collect()

    customer_id = (
        JOBS["loyalty_points"](spark, awkward_dir).dropna().first().customer_id
    )
    points = run_job(
        "loyalty_points", "--customer", customer_id, "--customer", "nobody"
    )
    assert [row.customer_id for row in points.collect()] == [customer_id]

    output_dir = tmp_path / "output"
    run_job(
        "stream_runner_shifts",
        "--days-per-bucket",
        "90",
        "--output-dir",
        str(output_dir),
    )
    assert (
        "days=90" in (output_dir / "stream_runner_shifts/result/versions/1").read_text()
    )


def test_rejects_unsupported_job_option(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "customer_spend", awkward_dir, "--cutoff", "2021-01-01"])
    assert "takes no --cutoff" in capsys.readouterr().err
