"""Round trips of the raw layer, the catalog and the multi-table jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from vaultflow.plans import layers
from vaultflow.plans.silver import clean_table
from vaultflow.schemas import TABLES
from vaultflow.sources.raw import ParquetSource, read_raw_table, write_parquet_batch


def _source_rows(spark, sf, table):
    return spark.read.parquet(os.path.join(sf, f"{table}.parquet")).count()


def test_append_twice_doubles(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    once = layers.ingest_table(spark, sf001, "branches", root).count()
    twice = layers.ingest_table(spark, sf001, "branches", root).count()
    assert once == _source_rows(spark, sf001, "branches")
    assert twice == 2 * once
    assert layers.ingest_table(spark, sf001, "branches", root).columns == spark.read.parquet(
        os.path.join(sf001, "branches.parquet")
    ).columns


def test_ingest_all_reports_every_table(spark, sf001, tmp_path):
    counts = dict(layers.ingest_all(spark, ParquetSource(sf001), str(tmp_path / "lake")).collect())
    assert set(counts) == set(TABLES)
    for table, n in counts.items():
        assert n == _source_rows(spark, sf001, table)


def test_failed_table_does_not_stop_others(spark, sf001, tmp_path):
    counts = dict(
        layers.ingest_all(spark, sf001, str(tmp_path / "lake"), tables=("branches", "no_such_table")).collect()
    )
    assert counts["no_such_table"] is None
    assert counts["branches"] == _source_rows(spark, sf001, "branches")


def test_resume_replaces_a_partial_batch(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    # a run that stopped half-way left 3 rows of batch B and a complete earlier batch A
    partial = spark.read.parquet(os.path.join(sf001, "branches.parquet")).limit(3)
    write_parquet_batch(partial, root, "branches", "B")
    layers.ingest_all_resume(spark, sf001, "A", root, tables=("branches",))
    result = dict((r[0], r[2]) for r in layers.ingest_all_resume(spark, sf001, "B", root, tables=("branches",)).collect())
    assert result["branches"] == _source_rows(spark, sf001, "branches")
    again = layers.ingest_all_resume(spark, sf001, "B", root, tables=("branches",)).collect()[0][2]
    assert again == result["branches"]
    per_batch = dict(
        spark.read.parquet(f"{root}/bronze/branches").groupBy("batch_id").agg(F.count(F.lit(1))).collect()
    )
    assert per_batch == {"A": result["branches"], "B": result["branches"]}


def test_any_batch_id_and_an_empty_source_replace_a_batch(spark, sf001, tmp_path):
    """A batch id with characters that folder names escape works, and an empty source leaves an empty batch."""
    root, empty, batch = str(tmp_path / "lake"), str(tmp_path / "empty"), "2024-01-31 10:30 [a=b]"
    branches = spark.read.parquet(os.path.join(sf001, "branches.parquet"))
    branches.limit(0).write.parquet(f"{empty}/branches.parquet")
    for source, rows in ((sf001, branches.count()), (empty, 0)):
        result = layers.ingest_all_resume(spark, source, batch, root, tables=("branches",)).collect()
        assert [tuple(r) for r in result] == [("branches", batch, rows)]
        held = spark.read.schema(branches.schema.add("batch_id", "string")).parquet(f"{root}/bronze/branches")
        assert held.where(F.col("batch_id") == batch).count() == held.count() == rows


def test_refresh_silver_all_isolates_failures(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    layers.ingest_all(spark, sf001, root, tables=("branches", "employees"))
    counts = dict(layers.refresh_silver_all(spark, root, tables=("branches", "employees", "loans")).collect())
    assert counts["loans"] is None
    assert counts["branches"] == spark.table("silver.branches").count() > 0
    assert counts["employees"] == spark.table("silver.employees").count() > 0


def test_raw_layer_feeds_silver_with_all_snapshots(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    layers.ingest_table(spark, sf001, "branches", root)
    layers.ingest_table(spark, sf001, "branches", root)
    from vaultflow.plans.silver import silver_branches

    twice = silver_branches(spark, root).count()
    once = silver_branches(spark, sf001).count()
    assert twice == once


def test_jdbc_reads_split_on_the_key():
    from vaultflow.sources.raw import JdbcSource

    # made-up connection settings for the test; no database is contacted
    src = JdbcSource(
        url="jdbc:mysql://db.example:3306/bank",
        user="reader",
        partitioning={"transactions": ("transaction_id", 3000000000000, 3999999999999, 64)},
    )
    opts = src.options("transactions")
    assert opts["partitionColumn"] == "transaction_id" and opts["numPartitions"] == "64"
    assert "partitionColumn" not in src.options("branches")
    auto = JdbcSource(url="jdbc:mysql://db.example:3306/bank", partitioning={"loans": ("loan_id", None, None, 8)})
    assert "partitionColumn" not in auto.options("loans")
    assert auto.options("loans", bounds=(6, 9))["upperBound"] == "9"
    assert auto.bounds_query("loans", "loan_id") == "SELECT MIN(loan_id) AS lo, MAX(loan_id) AS hi FROM loans"


def test_ddl_creates_known_tables_only(spark):
    from vaultflow.sources.catalog import create_gold_table, create_silver_table, describe_table

    assert create_silver_table(spark, "no_such_table") is False
    assert create_silver_table(spark, "transactions") is True
    assert create_gold_table(spark, "customer_transaction_summary") is True
    types = dict(describe_table(spark, "silver.transactions").collect())
    assert types["txn_date"] == "timestamp" and types["amount"] == "decimal(18,2)"
    gold_types = dict(describe_table(spark, "gold.customer_transaction_summary").collect())
    assert gold_types["average_transaction_amount"] == "decimal(22,6)"


def test_newest_batch_wins_in_silver(spark, tmp_path):
    import datetime as dt

    from vaultflow.plans.silver import silver_branches
    from vaultflow.schemas import RAW_SCHEMAS

    root = str(tmp_path / "lake")
    # made-up branch rows: batch 2024-02-01 renames the branch
    schema = RAW_SCHEMAS["branches"]
    old = spark.createDataFrame(
        [(1001, "Alpha Branch", "Pune", "MH", dt.date(2000, 1, 1), "bank0001001", dt.datetime(2024, 1, 1))], schema
    )
    new = spark.createDataFrame(
        [(1001, "Zeta Branch", "Pune", "MH", dt.date(2000, 1, 1), "bank0001001", dt.datetime(2024, 1, 1))], schema
    )
    write_parquet_batch(old, root, "branches", "2024-01-01")
    write_parquet_batch(new, root, "branches", "2024-02-01")
    out = silver_branches(spark, root, as_of="2024-03-01").collect()
    assert [r.branch_name for r in out] == ["Zeta Branch"]
    assert "batch_id" not in silver_branches(spark, root, as_of="2024-03-01").columns


def test_overlapping_rebuilds_publish_whole_tables(spark, sf0001):
    """Three rebuilds of one silver table and three summaries at once all see complete tables."""
    from concurrent.futures import ThreadPoolExecutor

    from vaultflow.plans.gold import gold_customer_summary
    from vaultflow.plans.silver import silver_transactions

    jobs = [silver_transactions, gold_customer_summary] * 3
    alone = [silver_transactions(spark, sf0001).count(), gold_customer_summary(spark, sf0001).count()]
    with ThreadPoolExecutor(len(jobs)) as pool:
        counts = list(pool.map(lambda job: job(spark, sf0001).count(), jobs))
    assert counts == alone * 3


def test_overlapping_runs_each_read_complete_tables(spark, sf001):
    found = layers.overlapping_refresh(spark, sf001).collect()
    alone = {t: clean_table(read_raw_table(spark, sf001, t), t, as_of="2024-12-31", newest_wins=True).count() for t in TABLES}
    alone["customer_transaction_summary"] = alone["customers"]
    assert sorted(map(tuple, found)) == sorted((n, t, rows) for n in (1, 2, 3) for t, rows in alone.items())


def test_a_new_session_finds_the_version_published_last(spark, tmp_path, monkeypatch):
    """A slow run starts first and publishes last; after the catalog forgets the table, its rows come back."""
    import datetime as dt

    from vaultflow.schemas import SILVER_SCHEMAS
    from vaultflow.sources import catalog

    schema, name = SILVER_SCHEMAS["branches"], "silver.branches"

    def rows(branch_id: int):
        return spark.createDataFrame([(branch_id, *[None] * (len(schema) - 1))], schema)

    conform = catalog.conform

    def slow(df, schema):
        monkeypatch.setattr(catalog, "conform", conform)
        catalog.overwrite_table(spark, rows(2), name, schema)  # starts later, publishes first
        return conform(df, schema)

    monkeypatch.setattr(catalog, "conform", slow)
    catalog.overwrite_table(spark, rows(1), name, schema)
    current = spark.table(name).inputFiles()[0]
    spark.sql(f"DROP TABLE {name}")
    catalog.create_silver_table(spark, "branches")
    assert [r.branch_id for r in spark.table(name).collect()] == [1]
    old = catalog.old_versions(spark, name, dt.datetime.now(dt.timezone.utc))
    assert old and not any(version.rpartition("/")[2] in current for version in old)
    assert catalog.old_versions(spark, name, dt.datetime(2000, 1, 1)) == []
