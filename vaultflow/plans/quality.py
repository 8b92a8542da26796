"""Data-quality reports over the raw layer.

All of them aggregate before comparing: a child table is reduced to one row
per reference value before it meets its parent's ids, and profiles count
(column, value) pairs with partial aggregation, so hot values such as the
payroll account cost one row per map task rather than one per posting.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.operators.dedup import keep_one_per_key
from vaultflow.plans import silver as silver_plans
from vaultflow.schemas import FOREIGN_KEYS, KEYS, RAW_SCHEMAS, TABLES
from vaultflow.session import resolve_as_of, resolve_run_ts, work_dir
from vaultflow.sources.catalog import overwrite_table, write_silver_table
from vaultflow.sources.raw import read_raw_table


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- quarantine


def quarantine_transactions_df(raw: DataFrame) -> DataFrame:
    """Every raw row with the first rule it broke, or NULL when accepted.

    Rules in order: 'null_key' (no transaction_id), 'superseded' (not the
    newest row of its id; of exact copies only one is chosen), 'bad_amount'
    (amount NULL or negative).

    Rows are numbered once, in a written copy, so that every later reader sees
    the same number for the same row. The chosen row of every id
    comes from the map-side-limited de-duplication (its ties, exact copies
    included, broken by that identity), and every row is then tagged by a
    join on the identity, which spreads evenly: an id held by a third of all
    rows never gathers in one task.
    """
    rid = "__vf_row"
    folder = work_dir(raw.sparkSession, "numbered-rows")
    raw.withColumn(rid, F.monotonically_increasing_id()).write.parquet(folder)
    with_id = raw.sparkSession.read.parquet(folder)
    keyed = with_id.where(F.col("transaction_id").isNotNull())
    chosen = keep_one_per_key(keyed, ["transaction_id"], [F.col("updated_at").desc_nulls_last()]).select(
        rid, F.lit(True).alias("__chosen")
    )
    amount = F.col("amount")
    tagged = (
        keyed.join(chosen, rid, "left")
        .withColumn(
            "rule",
            F.when(F.col("__chosen").isNull(), "superseded").when(amount.isNull() | (amount < 0), "bad_amount"),
        )
        .drop(rid, "__chosen")
    )
    unkeyed = with_id.where(F.col("transaction_id").isNull()).drop(rid).withColumn("rule", F.lit("null_key"))
    return tagged.unionByName(unkeyed)


def quarantine_transactions(
    spark: SparkSession,
    raw_root: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Split raw transactions into silver.transactions and silver.transactions_quarantine.

    Accepted rows are cleaned like the silver job cleans them (trim and upper
    the categories, timestamp ``txn_date``, fill a missing merchant category);
    quarantined rows keep their raw values and carry their rule. Both outputs
    are replaced on every run. Returns every raw row with its rule.
    """
    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)
    # Tag once, into the shared work folder; both outputs and the returned
    # rows read that copy instead of repeating the de-duplication and join.
    staged = work_dir(spark, "quarantine")
    quarantine_transactions_df(read_raw_table(spark, raw_root, "transactions")).write.parquet(staged)
    tagged = spark.read.parquet(staged)
    accepted = tagged.where(F.col("rule").isNull()).drop("rule")
    spec = silver_plans.SPECS["transactions"]
    ctx = silver_plans.RunContext(day, ts)
    cleaned = accepted
    for step in spec.steps:
        cleaned = step(cleaned, ctx)
    write_silver_table(spark, cleaned, "transactions", ts)
    quarantined = tagged.where(F.col("rule").isNotNull())
    schema = T.StructType(
        list(RAW_SCHEMAS["transactions"].fields)
        + [T.StructField("rule", T.StringType()), T.StructField("quarantined_at", T.TimestampType())]
    )
    overwrite_table(
        spark,
        quarantined.withColumn("quarantined_at", F.lit(ts.replace(tzinfo=dt.timezone.utc))),
        "silver.transactions_quarantine",
        schema,
    )
    return tagged


# ---------------------------------------------------------------- profiles


def raw_profile_df(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values of every column of every table.

    Each table is unpivoted to (column, value) with values as text, which
    keeps every type's identity (decimals print canonically at their scale),
    then counted per pair once and rolled up per column: one shuffle of at
    most one row per distinct value and map task.
    """
    parts = []
    for table, df in frames.items():
        stacked = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                        for c in df.columns
                    ]
                )
            ).alias("kv")
        ).select(F.lit(table).alias("table_name"), "kv.column_name", "kv.value")
        parts.append(stacked)
    pairs = _union_all(parts).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("table_name", "column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.count("value").cast("bigint").alias("distinct_count"),
    )


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("distinct_count", T.LongType()),
    ]
)


def raw_profile(spark: SparkSession, raw_root: str, parallelism: int = 4) -> DataFrame:
    """Profile every column of every raw table: rows, NULLs and distinct values.

    Each table is profiled by its own job, several at a time; a table's
    result is one row per column, so only those summaries are gathered.
    A table that cannot be profiled fails the report.
    """
    from concurrent.futures import ThreadPoolExecutor

    def one(table: str) -> list[tuple]:
        rows = read_raw_table(spark, raw_root, table)
        found = {r["column_name"]: tuple(r) for r in raw_profile_df({table: rows}).collect()}
        # The columns of an empty table have no values to count.
        return [found.get(c, (table, c, 0, 0, 0)) for c in rows.columns]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(one, TABLES))
    return spark.createDataFrame([row for rows in results for row in rows], PROFILE_SCHEMA)


def referential_orphans_df(frames: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key: child rows, NULL references, orphan rows and orphan values.

    Every child column is first reduced to (reference, rows) — one row per
    distinct value, however hot — and all of them are matched against the
    union of parent ids in a single join on (parent table, id).
    """
    by_child: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in FOREIGN_KEYS:
        by_child.setdefault(child, []).append((column, parent))
    refs = _union_all(
        [
            frames[child]
            .select(
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(column).alias("child_column"),
                                F.lit(parent).alias("parent_table"),
                                F.col(column).cast("bigint").alias("ref"),
                            )
                            for column, parent in columns
                        ]
                    )
                ).alias("fk")
            )
            .groupBy("fk.child_column", "fk.parent_table", "fk.ref")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(child).alias("child_table"), "child_column", "parent_table", "ref", "n")
            for child, columns in by_child.items()
        ]
    )
    # A reference that stands for no row gives every foreign key its line, also when its table is empty.
    spark = refs.sparkSession
    none = [(child, column, parent, None, 0) for child, column, parent in FOREIGN_KEYS]
    refs = refs.union(
        spark.createDataFrame(none, "child_table string, child_column string, parent_table string, ref long, n long")
    )
    parents = sorted({parent for _, _, parent in FOREIGN_KEYS})
    ids = _union_all(
        [
            frames[p].select(F.lit(p).alias("parent_table"), F.col(KEYS[p]).alias("ref")).where(F.col("ref").isNotNull())
            for p in parents
        ]
    ).distinct().withColumn("found", F.lit(True))
    marked = refs.join(ids, ["parent_table", "ref"], "left")
    is_orphan = F.col("ref").isNotNull() & F.col("found").isNull()
    return marked.groupBy("child_table", "child_column", "parent_table").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("ref").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_refs"),
        F.coalesce(F.sum(F.when(is_orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(is_orphan).cast("bigint").alias("orphan_keys"),
    )


def referential_orphans(spark: SparkSession, raw_root: str) -> DataFrame:
    """Count references that point at no existing parent row, per foreign key."""
    return referential_orphans_df({t: read_raw_table(spark, raw_root, t) for t in TABLES})


def duplicate_key_report_df(frames: dict[str, DataFrame]) -> DataFrame:
    """Ids held by two or more raw rows, with row and distinct-version counts."""
    parts = []
    for table, df in frames.items():
        key = KEYS[table]
        # Both groupings aggregate map-side first, so an id held by a third of
        # all rows (as copies or as versions) never lands whole in one task.
        versions = df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("n").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        )
        parts.append(
            per_key.where(F.col("row_count") >= 2).select(
                F.lit(table).alias("table_name"),
                F.col("key_value").cast("bigint").alias("key_value"),
                "row_count",
                "distinct_versions",
                "first_seen",
                "last_seen",
            )
        )
    return _union_all(parts)


DUPLICATES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("key_value", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("distinct_versions", T.LongType()),
        T.StructField("first_seen", T.TimestampType()),
        T.StructField("last_seen", T.TimestampType()),
    ]
)


def duplicate_key_report(spark: SparkSession, raw_root: str, parallelism: int = 4) -> DataFrame:
    """Every id that occurs more than once in a raw table.

    Each table is reported by its own job, several at a time, into a fresh
    folder under the shared checkpoint root; the report reads them back as one
    table, so nothing passes through the Spark driver.
    """
    from concurrent.futures import ThreadPoolExecutor

    out = work_dir(spark, "duplicate-keys")

    def one(table: str) -> None:
        report = duplicate_key_report_df({table: read_raw_table(spark, raw_root, table)})
        report.write.mode("overwrite").parquet(f"{out}/{table}")

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(one, TABLES))
    return spark.read.schema(DUPLICATES_SCHEMA).parquet(*[f"{out}/{t}" for t in TABLES])


def dq_rejection_report(
    spark: SparkSession,
    raw_root: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Rebuild silver and report, per table, rows read, distinct keys, rows kept and rejected.

    ``rows_out`` is the row count of the silver table written in this same run.
    """
    from vaultflow.plans.layers import refresh_silver_all

    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)
    written = refresh_silver_all(spark, raw_root, as_of=day, run_ts=ts)
    parts = []
    for table in TABLES:
        key = KEYS[table]
        parts.append(
            read_raw_table(spark, raw_root, table).agg(
                F.lit(table).alias("table_name"),
                F.count(F.lit(1)).alias("rows_in"),
                (F.countDistinct(key) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))).alias("distinct_keys"),
            )
        )
    counts = _union_all(parts)
    out = counts.join(written.withColumnRenamed("row_count", "rows_out"), "table_name", "left")
    return out.select(
        "table_name",
        F.col("rows_in").cast("bigint").alias("rows_in"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        F.col("rows_out").cast("bigint").alias("rows_out"),
        (F.col("distinct_keys") - F.col("rows_out")).cast("bigint").alias("rows_rejected"),
    )


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect).

QUARANTINE_TRANSACTIONS_SQL = """
SELECT transaction_id, account_id, CAST(txn_date AS TIMESTAMP) AS txn_date, txn_type, amount, channel,
       merchant_category, CAST(updated_at AS TIMESTAMP) AS updated_at,
       CASE WHEN transaction_id IS NULL THEN 'null_key'
            WHEN rn > 1 THEN 'superseded'
            WHEN amount IS NULL OR amount < 0 THEN 'bad_amount' END AS rule
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST,
         account_id ASC NULLS LAST, txn_date ASC NULLS LAST, txn_type ASC NULLS LAST,
         amount ASC NULLS LAST, channel ASC NULLS LAST, merchant_category ASC NULLS LAST,
         updated_at ASC NULLS LAST) AS rn
  FROM transactions
)
"""


def _profile_sql(table: str) -> str:
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
        f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count FROM {table}"
        for c in cols
    )


RAW_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in TABLES)


def _orphans_sql(child: str, column: str, parent: str) -> str:
    pkey = KEYS[parent]
    return (
        f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
        f"CAST(count(*) AS BIGINT) AS child_rows, "
        f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS null_refs, "
        f"CAST(count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) AS BIGINT) AS orphan_rows, "
        f"CAST(count(DISTINCT {column}) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL)) AS BIGINT) AS orphan_keys "
        f"FROM {child}"
    )


REFERENTIAL_ORPHANS_SQL = "\nUNION ALL\n".join(_orphans_sql(*fk) for fk in FOREIGN_KEYS)


def _duplicates_sql(table: str) -> str:
    key = KEYS[table]
    return (
        f"SELECT '{table}' AS table_name, CAST({key} AS BIGINT) AS key_value, "
        f"CAST(count(*) AS BIGINT) AS row_count, "
        f"CAST(count(DISTINCT {table}) AS BIGINT) AS distinct_versions, "
        f"CAST(min(updated_at) AS TIMESTAMP) AS first_seen, CAST(max(updated_at) AS TIMESTAMP) AS last_seen "
        f"FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) >= 2"
    )


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(_duplicates_sql(t) for t in TABLES)



def _rejection_sql(table: str) -> str:
    key = KEYS[table]
    silver_sql = getattr(silver_plans, "SILVER_" + table.upper() + "_SQL")
    return (
        f"SELECT '{table}' AS table_name, CAST(r.rows_in AS BIGINT) AS rows_in, "
        f"CAST(r.keys AS BIGINT) AS distinct_keys, CAST(s.n AS BIGINT) AS rows_out, "
        f"CAST(r.keys - s.n AS BIGINT) AS rows_rejected FROM "
        f"(SELECT count(*) AS rows_in, count(DISTINCT {key}) + coalesce(max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END), 0) AS keys "
        f"FROM {table}) r, (SELECT count(*) AS n FROM ({silver_sql})) s"
    )


DQ_REJECTION_REPORT_SQL = "\nUNION ALL\n".join(_rejection_sql(t) for t in TABLES)
