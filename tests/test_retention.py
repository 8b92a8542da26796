"""Rewriting the raw layer loses no row, whatever happens meanwhile, and erased customers leave no trace in any layer."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck, rows_of_spark
from vaultflow.plans import layers, retention
from vaultflow.plans.gold import gold_customer_summary
from vaultflow.plans.incremental import incremental_silver_transactions
from vaultflow.plans.silver import silver_branches, silver_cards
from vaultflow.schemas import KEYS
from vaultflow.sources.raw import append_parquet, read_raw_table, write_parquet_batch


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_match_the_specification(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(retention.compact_exported_tables(spark, path), duck(path), retention.COMPACT_RAW_LAYER_SQL)
    assert_same(retention.erase_departed_customers(spark, path), duck(path), retention.ERASE_CUSTOMERS_SQL)


def test_appends_and_batches_are_all_read(spark, sf001, tmp_path):
    root, branches = str(tmp_path), spark.read.parquet(f"{sf001}/branches.parquet")
    n = branches.count()
    for copies, batch in enumerate((None, "2024-01-31 10:30", None), 1):
        if batch:
            write_parquet_batch(branches, root, "branches", batch)
        else:
            layers.ingest_table(spark, sf001, "branches", root)
        held = read_raw_table(spark, root, "branches")
        assert (held.count(), held.columns) == (copies * n, branches.columns)
    late = branches.limit(1).withColumn("branch_id", F.lit(777).cast("long")).withColumn("ifsc_code", F.lit("x"))
    append_parquet(late, root, "branches")
    assert silver_branches(spark, root).where("branch_id = 777").count() == 1


def test_compaction_sorts_small_parts_into_one_file(spark, sf001, tmp_path, monkeypatch):
    root, saved = str(tmp_path), []
    for _ in range(2):
        layers.ingest_table(spark, sf001, "accounts", root)
    rows = set(read_raw_table(spark, root, "accounts").collect())
    save = retention.WorkTables.save

    def count_parts(self, df, name):
        saved.append(save(self, df, name))
        by_part = saved[-1].groupBy(F.input_file_name()).agg(F.min("updated_at").alias("a"), F.max("updated_at").alias("b"), F.count("*").alias("n"))
        saved.append(by_part.orderBy("a").collect())
        return saved[-2]

    monkeypatch.setattr(retention, "PART_BYTES", 10_000)
    monkeypatch.setattr(retention.WorkTables, "save", count_parts)
    assert retention.compact_table(spark, root, "accounts")["rows_after"] == len(rows)
    after, parts = read_raw_table(spark, root, "accounts"), saved[1]
    assert len(after.inputFiles()) == 1 and after.count() == len(rows) and set(after.collect()) == rows
    assert len(parts) > 4 and max(part.n for part in parts) < len(rows) / 2
    assert all(part.b <= following.a for part, following in zip(parts, parts[1:]))


def test_overlapping_compactions_neither_lose_nor_double_rows(spark, sf001, tmp_path):
    root = str(tmp_path)
    for _ in range(2):
        layers.ingest_table(spark, sf001, "branches", root)
    rows = set(read_raw_table(spark, root, "branches").collect())
    with ThreadPoolExecutor(4) as pool:
        notes = list(pool.map(lambda _: retention.compact_table(spark, root, "branches"), range(4)))
    assert {note["rows_after"] for note in notes} == {len(rows)}
    assert read_raw_table(spark, root, "branches").count() == len(rows)


def test_silver_rows_of_erased_owners_go_without_a_raw_row(spark, sf0001):
    silver_cards(spark, sf0001)
    owners = [r.customer_id for r in spark.table("silver.cards").select("customer_id").distinct().orderBy("customer_id").limit(2).collect()]
    ids = {table: spark.createDataFrame([], "id long") for table in retention.ERASED_TABLES}
    retention.erase_from_catalog(spark, ids | {"customers": spark.createDataFrame([(owners[0],)], "id long")})
    kept = {r.customer_id for r in spark.table("silver.cards").collect()}
    assert owners[0] not in kept and owners[1] in kept


def test_a_stopped_erasure_is_completed_by_the_next_run(spark, sf0001, tmp_path, monkeypatch):
    root, log = retention.attach_export(spark, sf0001, retention.ERASED_TABLES), str(tmp_path / "log")
    gold_customer_summary(spark, root, as_of="2024-12-31")
    incremental_silver_transactions(spark, root, log)
    # Everyone with a support ticket: more than would leave by themselves.
    people = read_raw_table(spark, root, "support_tickets").where("customer_id IS NOT NULL").select("customer_id").distinct()
    want = {r.table_name: r for r in retention.erase_customers(spark, retention.attach_export(spark, sf0001, retention.ERASED_TABLES), people).collect()}
    assert all(r.rows_deleted > 0 for r in want.values())

    erase = retention.erase_from_raw

    def stop_at_loans(spark, root, table, ids, job):
        if table == "loans":
            raise RuntimeError("stopped")
        return erase(spark, root, table, ids, job)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="loans"):
        patch.setattr(retention, "erase_from_raw", stop_at_loans)
        retention.erase_customers(spark, root, people)
    done = retention.erase_customers(spark, root, people)
    assert {r.table_name: r for r in done.collect()} == want
    ids = {t: {r.id for r in spark.read.parquet(f"{root}/erasures/departed/{t}").collect()} for t in retention.ERASED_TABLES}
    for table in retention.ERASED_TABLES:
        owner, parent = retention.OWNERS.get(table, (KEYS[table], "customers"))
        layers_of = [read_raw_table(spark, root, table)]
        if spark.catalog.tableExists(f"silver.{table}"):
            layers_of.append(spark.table(f"silver.{table}"))
        for rows in layers_of:
            for row in rows.select(KEYS[table], F.col(owner).alias("owner")).collect():
                assert row[0] not in ids[table] and row[1] not in ids[parent]
    assert not ids["customers"] & {r[0] for r in spark.table("gold.customer_transaction_summary").select("customer_id").collect()}
    with pytest.raises(ValueError, match="new change log"):
        incremental_silver_transactions(spark, root, log)
    source = read_raw_table(spark, sf0001, "customers")
    assert rows_of_spark(read_raw_table(spark, root, "customers")) == rows_of_spark(
        source.where(~F.coalesce(F.col("customer_id").isin(list(ids["customers"])), F.lit(False)))
    )
