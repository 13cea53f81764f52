"""The command line lists and runs jobs."""

from __future__ import annotations

import os

import pytest

from eventide.__main__ import JOBS, main


def test_list(capsys):
    assert main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert names == sorted(JOBS) and "hot_items" in names


def test_run_writes_output(spark, sf_dir, tmp_path):
    out = str(tmp_path / "out")
    assert main(["run", "login_repeat_failures", sf_dir, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["user_id", "ip", "event_type", "event_time", "seq"]
    assert os.path.isdir(out)


@pytest.mark.parametrize("job", ["login_bursts", "login_fail_sequences"])
def test_every_alert_is_printed(spark, tmp_path, capsys, job):
    # Made-up logins: 60 accounts with three failures within a second.
    rows = [(user, f"ip{user}", "fail", 1000 * user + i, user * 10 + i) for user in range(60) for i in range(3)]
    spark.createDataFrame(rows, "user_id long, ip string, event_type string, event_time long, seq long") \
        .write.parquet(str(tmp_path / "login_events.parquet"))
    assert main(["run", job, str(tmp_path)]) == 0
    names, *lines = capsys.readouterr().out.splitlines()
    assert names.split("\t")[0] == "user_id" and {line.split("\t")[0] for line in lines} == {str(user) for user in range(60)}
