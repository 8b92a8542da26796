"""Raw tables whose source changed its columns between ingests."""

from __future__ import annotations

import datetime as dt

from vaultflow.plans.evolving import refresh_with_changed_columns
from vaultflow.plans.retention import compact_table
from vaultflow.plans.silver import silver_branches
from vaultflow.schemas import RAW_SCHEMAS
from vaultflow.sources.catalog import create_table
from vaultflow.sources.raw import append_parquet

DAY = dt.date(2020, 1, 1)
BRANCH = "branch_id bigint, branch_name string, city string, state string, opened_date date, ifsc_code string, updated_at timestamp"


def _ingests(spark) -> list:
    """Made-up branches in three shapes; branch 1 is in all of them."""
    plain = [(1, "Old", "A", "x", DAY, "I1", dt.datetime(2020, 1, 1)), (2, " Two ", "B", "y", DAY, "I2", dt.datetime(2020, 1, 1))]
    narrow = [(1, "Mid", DAY, "I1", dt.datetime(2021, 1, 1)), (3, "Three", DAY, "I3", dt.datetime(2021, 1, 1))]
    wide = [("z1", dt.datetime(2022, 1, 1), "I1", DAY, "New", "1", 7)]
    return [
        spark.createDataFrame(plain, BRANCH),
        spark.createDataFrame(narrow, "branch_id int, branch_name string, opened_date date, ifsc_code string, updated_at timestamp"),
        spark.createDataFrame(wide, "zone string, updated_at timestamp, ifsc_code string, opened_date date, branch_name string, branch_id string, floors int"),
    ]


def _layer(spark, root: str, order: tuple[int, ...]) -> str:
    ingests = _ingests(spark)
    for i in order:
        append_parquet(ingests[i], root, "branches")
    return root


def test_refresh_keeps_new_columns_until_the_plain_job_runs(spark, tmp_path):
    root = _layer(spark, str(tmp_path), (2, 1, 0))
    table = refresh_with_changed_columns(spark, root, "branches", as_of="2024-01-01")
    rows = {r.branch_id: r for r in table.collect()}
    assert {k: (r.branch_name, r.city, r.zone, r.floors) for k, r in rows.items()} == {
        "1": ("New", "Unknown", "z1", 7), "2": ("Two", "B", None, None), "3": ("Three", "Unknown", None, None),
    }
    changes = {(r.column_name, r.change, r.found_type): r.writes for r in spark.table("silver.branches_schema_changes").collect()}
    assert changes == {
        ("branch_id", "retyped", "int"): 1, ("branch_id", "retyped", "string"): 1,
        ("city", "dropped", None): 2, ("state", "dropped", None): 2,
        ("floors", "added", "int"): 1, ("zone", "added", "string"): 1,
    }
    # A new session finds the table with the columns that it was published with.
    spark.sql("DROP TABLE silver.branches")
    create_table(spark, "silver.branches", RAW_SCHEMAS["branches"])
    assert spark.table("silver.branches").where("zone = 'z1'").count() == 1
    plain = _layer(spark, str(tmp_path / "plain"), (0,))
    again = silver_branches(spark, plain, as_of="2024-01-01")
    assert again.columns == [*RAW_SCHEMAS["branches"].names, "silver_ingestion_time"]
    assert sorted(r.branch_id for r in again.collect()) == [1, 2]


def test_no_rows(spark, tmp_path):
    append_parquet(_ingests(spark)[1].limit(0), str(tmp_path), "branches")
    assert refresh_with_changed_columns(spark, str(tmp_path), "branches").count() == 0
