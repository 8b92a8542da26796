"""Reports read from the published current-rows snapshot give the same answers as from raw."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from vaultflow.plans import reports, snapshot
from vaultflow.sources.catalog import forget_table, old_versions


@pytest.fixture(scope="module")
def published(spark, sf001):
    counts = dict(snapshot.publish_current_snapshot(spark, sf001, database="current_test").collect())
    return counts


def test_snapshot_counts(spark, sf001, published):
    assert_same(
        snapshot.publish_current_snapshot(spark, sf001, database="current_test"),
        duck(sf001),
        snapshot.CURRENT_ROWS_SNAPSHOT_SQL,
    )


@pytest.mark.parametrize(
    "name", ["customer_monthly_activity", "account_running_balance", "customer_360", "rolling_30d_card_spend"]
)
def test_reports_from_snapshot(spark, sf001, published, name):
    df = getattr(reports, name)(spark, "catalog:current_test")
    assert_same(df, duck(sf001), getattr(reports, name.upper() + "_SQL"))


def test_snapshot_reads_need_no_dedup_exchange(spark, published):
    from vaultflow.plans.current import read_current

    plan = read_current(spark, "catalog:current_test", "transactions")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_a_query_finishes_on_the_snapshot_it_started_with(spark, sf0001):
    def publish():
        snapshot.publish_current_snapshot(spark, sf0001, database="current_versions", tables=("branches",))

    publish()
    started = spark.table("current_versions.branches")
    files, rows = set(started.inputFiles()), started.count()
    publish()
    assert started.count() == rows and files.isdisjoint(spark.table("current_versions.branches").inputFiles())
    later = dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=1)
    (replaced,) = old_versions(spark, "current_versions.branches", later)
    assert all(replaced.rpartition("/")[2] in file for file in files)


def test_tables_that_own_their_files_are_not_replaced(spark):
    spark.sql("CREATE TABLE IF NOT EXISTS default.owned USING parquet AS SELECT 1 AS id")
    with pytest.raises(ValueError):
        forget_table(spark, "default.owned")
    assert spark.table("default.owned").count() == 1
