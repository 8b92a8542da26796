"""Run clock defaults and shared work folders."""

from __future__ import annotations

import datetime as dt

from vaultflow.session import checkpoint_root, resolve_as_of, resolve_run_ts, work_dir


def test_run_clock_defaults():
    day = resolve_as_of("2024-03-05")
    assert day == dt.date(2024, 3, 5)
    assert resolve_run_ts(None, day) == dt.datetime(2024, 3, 5)
    assert resolve_run_ts("2024-03-05T10:30:00", day) == dt.datetime(2024, 3, 5, 10, 30)
    aware = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert resolve_run_ts(aware, day) == dt.datetime(2024, 3, 5, 10)
    assert resolve_as_of(None) == dt.datetime.now(dt.timezone.utc).date()


def test_work_folders_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = work_dir(spark, "job"), work_dir(spark, "job")
    assert first.startswith(root + "/job-") and second.startswith(root + "/job-") and first != second
