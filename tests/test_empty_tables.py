"""Reports that promise a row per table, column or key give it for empty tables, too."""

from __future__ import annotations

import pytest

from vaultflow.plans import quality, reports
from vaultflow.schemas import FOREIGN_KEYS, RAW_SCHEMAS


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for table, schema in RAW_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{root}/{table}.parquet")
    return root


def test_reports_on_empty_tables(spark, empty):
    profile = {tuple(r) for r in quality.raw_profile(spark, empty).collect()}
    assert profile == {(t, f.name, 0, 0, 0) for t, schema in RAW_SCHEMAS.items() for f in schema.fields}
    assert {tuple(r) for r in quality.referential_orphans(spark, empty).collect()} == {
        (child, column, parent, 0, 0, 0, 0) for child, column, parent in FOREIGN_KEYS
    }
    assert {tuple(r) for r in quality.dq_rejection_report(spark, empty).collect()} == {(t, 0, 0, 0, 0) for t in RAW_SCHEMAS}
    assert [tuple(r) for r in reports.branch_txn_volume_rollup(spark, empty).collect()] == [("all", None, None, 0, None)]
