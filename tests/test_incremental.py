"""Incremental merges: any series of runs equals one run over all rows, and reruns change nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from vaultflow.plans import incremental


def test_series_of_runs_equals_one_run(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    cuts = [dt.datetime(2020, 1, 1), dt.datetime(2022, 6, 1), dt.datetime(2022, 6, 1), None]
    for cut in cuts:
        result = incremental.incremental_silver_transactions(spark, sf001, state_root=state, until=cut)
    assert_same(result, duck(sf001), incremental.INCREMENTAL_SILVER_TRANSACTIONS_SQL)
    runs = spark.read.parquet(state + "/runs").count()
    assert runs == 3  # the repeated cut reads nothing new and commits no run
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES silver.transactions").collect()}
    assert props["vaultflow.merge.change_log"] == state
    assert props["vaultflow.merge.watermark"] == incremental.current_watermark(spark, state).isoformat()
    assert props["vaultflow.merge.run"] == incremental.last_run(spark, state)


def test_rerun_of_same_run_is_idempotent(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    first = incremental.upsert_silver_customers(spark, sf001, state_root=state).count()
    again = incremental.upsert_silver_customers(spark, sf001, state_root=state).count()
    assert first == again
    assert_same(
        spark.table("silver.customers"), duck(sf001), incremental.UPSERT_SILVER_CUSTOMERS_SQL
    )


def test_whole_rebuild_in_between_is_recovered(spark, sf001, tmp_path):
    from vaultflow.plans.silver import silver_transactions

    state = str(tmp_path / "state")
    incremental.incremental_silver_transactions(spark, sf001, state_root=state, until=dt.datetime(2021, 1, 1))
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES silver.transactions").collect()}
    assert props["vaultflow.merge.run"] == "initial"
    silver_transactions(spark, sf001)  # a whole rebuild replaces the merged table
    result = incremental.incremental_silver_transactions(spark, sf001, state_root=state)
    assert_same(result, duck(sf001), incremental.INCREMENTAL_SILVER_TRANSACTIONS_SQL)


def test_later_runs_update_only_their_ids(spark, sf001, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    incremental.incremental_silver_transactions(spark, sf001, state_root=state, until=dt.datetime(2022, 1, 1))

    def no_rebuild(*args, **kwargs):
        raise AssertionError("the table should be updated from this run's changes only")

    monkeypatch.setattr(incremental, "materialize", no_rebuild)
    result = incremental.incremental_silver_transactions(spark, sf001, state_root=state)
    assert_same(result, duck(sf001), incremental.INCREMENTAL_SILVER_TRANSACTIONS_SQL)


def test_history_series_equals_one_build(spark, sf001, tmp_path):
    from vaultflow.operators import history
    from vaultflow.plans import entities
    from vaultflow.sources.raw import read_raw_table

    state = str(tmp_path / "history")
    raw = read_raw_table(spark, sf001, "customers")
    cuts = ["2020-01-01", "2022-06-01", "2022-06-01", "2099-01-01"]
    for cut in cuts:
        limited = str(tmp_path / f"raw-{cut}")
        raw.where(raw.updated_at <= cut).write.mode("overwrite").parquet(f"{limited}/customers.parquet")
        result = entities.customers_scd2(spark, limited, state_root=state)
        # the mark names the last run, so the next run only recomputes touched customers
        name = "silver.customers_history"
        assert incremental.table_mark(spark, name, state) == incremental.last_run(spark, state)
    assert_same(result, duck(sf001), entities.CUSTOMERS_SCD2_SQL)
    full = history.customers_scd2_df(raw)
    assert result.exceptAll(full).count() == 0 and full.exceptAll(result).count() == 0


def test_stop_before_commit_then_rerun(spark, sf001, tmp_path, monkeypatch):
    state = str(tmp_path / "state")
    incremental.incremental_silver_transactions(spark, sf001, state_root=state, until=dt.datetime(2021, 6, 1))
    real_mark = incremental.mark_table

    def stop_after_marking(*args, **kwargs):
        real_mark(*args, **kwargs)
        raise RuntimeError("stopped before the run was committed")

    monkeypatch.setattr(incremental, "mark_table", stop_after_marking)
    with pytest.raises(RuntimeError):
        incremental.incremental_silver_transactions(spark, sf001, state_root=state)
    monkeypatch.setattr(incremental, "mark_table", real_mark)
    result = incremental.incremental_silver_transactions(spark, sf001, state_root=state)
    assert_same(result, duck(sf001), incremental.INCREMENTAL_SILVER_TRANSACTIONS_SQL)


def test_late_customer_rows_reach_the_history(spark, tmp_path):
    """A row older than all rows seen so far gets its version in the next run; repeats change nothing."""
    from vaultflow.plans.entities import customers_scd2
    from vaultflow.schemas import RAW_SCHEMAS

    root, state = str(tmp_path / "lake"), str(tmp_path / "state")
    names = [f.name for f in RAW_SCHEMAS["customers"].fields]

    def arrive(customer, city, day):  # made-up customers
        known = {"customer_id": customer, "city": city, "updated_at": dt.datetime(2024, 1, day)}
        row = tuple(known.get(name) for name in names)
        spark.createDataFrame([row], RAW_SCHEMAS["customers"]).write.mode("append").parquet(f"{root}/bronze/customers")

    def cities():
        rows = customers_scd2(spark, root, state).orderBy("customer_id", "valid_from").collect()
        return [(r.customer_id, r.city, r.is_current) for r in rows]

    arrive(1, "Pune", 10)
    arrive(2, "Agra", 20)
    assert cities() == [(1, "Pune", True), (2, "Agra", True)]
    arrive(1, "Delhi", 5)
    late = [(1, "Delhi", False), (1, "Pune", True), (2, "Agra", True)]
    assert cities() == late and cities() == late
    arrive(2, "Surat", 25)
    assert cities() == [*late[:2], (2, "Agra", False), (2, "Surat", True)]


def test_rows_without_an_id_move_the_watermark(spark, tmp_path):
    from vaultflow.plans.incremental import current_watermark, merge_increment
    from vaultflow.schemas import RAW_SCHEMAS

    state = str(tmp_path / "state")
    names = [f.name for f in RAW_SCHEMAS["transactions"].fields]
    seen = dt.datetime(2024, 1, 2)
    row = tuple({"updated_at": seen}.get(name) for name in names)
    raw = spark.createDataFrame([row], RAW_SCHEMAS["transactions"])
    assert merge_increment(spark, raw, "transactions", state).count() == 0
    assert current_watermark(spark, state) == seen
    assert merge_increment(spark, raw, "transactions", state).count() == 0
