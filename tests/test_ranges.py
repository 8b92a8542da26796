"""Merges by id range rewrite only what they touch, and any series of them equals one."""

from __future__ import annotations

import datetime as dt

from tests.oracle import assert_same, duck, rows_of_spark
from vaultflow.plans import incremental, ranges
from vaultflow.schemas import RAW_SCHEMAS

DAY, RUN = dt.date(2024, 12, 31), dt.datetime(2024, 12, 31)


def test_merged_transactions_match_the_specification(spark, sf001, odd):
    for path in (sf001, odd):
        assert_same(ranges.transactions_merged_by_range(spark, path), duck(path), incremental.INCREMENTAL_SILVER_TRANSACTIONS_SQL)


def test_a_series_of_merges_equals_one(spark, sf0001):
    def merged(*runs):
        return rows_of_spark(ranges.transactions_merged_by_range(spark, sf0001, runs=runs, as_of=DAY))

    assert merged(dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 1), dt.datetime(2023, 5, 5), None) == merged(None)


def test_no_rows_give_an_empty_table(spark, tmp_path):
    raw = spark.createDataFrame([], RAW_SCHEMAS["transactions"])
    ranges.merge_newer_rows(spark, raw, "transactions", str(tmp_path / "t"), DAY, RUN)
    assert ranges.read_ranges(spark, str(tmp_path / "t"), "transactions").collect() == []
