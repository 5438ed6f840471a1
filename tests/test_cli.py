"""Running jobs by name from the command line."""

from __future__ import annotations

import pytest

from acctflow.cli import available_jobs, main


def test_run_a_job_with_options_and_write_its_result(spark, sf0001, work_dir):
    out = f"{work_dir}/result"
    assert main(["daily_snapshot", "--root", sf0001, "--run-date", "2024-03-10", "--output", out], spark=spark) == 0
    expected = available_jobs()["daily_snapshot"](spark, sf0001, run_date="2024-03-10")
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, expected.collect()))


def test_an_option_the_job_does_not_take_is_an_error(spark, sf0001, capsys):
    with pytest.raises(SystemExit):
        main(["daily_sync_replay", "--root", sf0001, "--run-date", "2024-03-10"], spark=spark)
    assert "does not take --run-date" in capsys.readouterr().err


def test_a_scheduled_job_runs_for_today(spark, sf0001, capsys):
    assert main(["daily_snapshot", "--root", sf0001], spark=spark) == 0
    assert "daily_snapshot: 0 rows" in capsys.readouterr().out  # the tables end long before today


def test_jobs_that_send_take_a_named_sender(spark, sf0001, work_dir, capsys):
    options = ["deliver_daily_sync", "--root", sf0001, "--run-date", "2024-03-10", "--out-dir", f"{work_dir}/out"]
    with pytest.raises(SystemExit):
        main(options, spark=spark)
    assert "needs --sender" in capsys.readouterr().err
    assert main([*options, "--sender", "acctflow.operators.delivery:dry_run_sender"], spark=spark) == 0
    assert spark.read.parquet(f"{work_dir}/out/responses/accounts").where("ok").count() > 0
