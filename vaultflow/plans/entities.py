"""Customer and account entities: histories, identity clusters and text folding."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.functions.text import OUTER_BLANKS
from vaultflow.operators import rules as R
from vaultflow.operators.graph import connected_components
from vaultflow.operators.history import customers_scd2_df, status_periods_df
from vaultflow.plans.current import read_current, with_current
from vaultflow.sources.catalog import overwrite_table
from vaultflow.sources.raw import read_raw_table

CUSTOMERS_SCD2_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("annual_income", T.DecimalType(18, 2)),
        T.StructField("join_date", T.DateType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)


def customers_scd2(spark: SparkSession, raw_root: str, state_root: str | None = None) -> DataFrame:
    """Maintain ``silver.customers_history``: every customer's attribute versions.

    A run takes raw customer rows that are newer than its watermark or stand in
    files written since the last run (late rows), recomputes the versions of
    just the customers they touch (from all of those customers' raw rows, so
    that each lands in the right place), and
    swaps those customers' versions into the table: the history only gains
    versions and closes the interval of the version that was current. The
    first run, or a table that does not carry this history's last run mark,
    is built from every raw row. Without ``state_root`` each call starts a
    fresh history state under the shared checkpoint folder.
    """
    from vaultflow.plans import incremental as inc
    from vaultflow.session import checkpoint_root, work_dir

    checkpoint_root(spark)
    root = state_root or work_dir(spark, "customers-history")
    name = "silver.customers_history"
    table = read_raw_table(spark, raw_root, "customers")
    raw = table.where(F.col("customer_id").isNotNull())
    arrivals = table.select("customer_id", "updated_at", F.col("_metadata.file_modification_time").alias("file_time"))
    w = inc.current_watermark(spark, root)
    up_to_date = inc.table_mark(spark, name, root) == (inc.last_run(spark, root) or "")
    delta = arrivals
    if w is not None:
        files_read = spark.read.parquet(f"{root}/runs").agg(F.max("file_time")).first()[0]
        delta = arrivals.where((F.col("updated_at") > F.lit(w)) | (F.col("file_time") > F.lit(files_read)))
    touched = delta.where("customer_id IS NOT NULL").select("customer_id").distinct().checkpoint(eager=True)
    high, newest_file = delta.agg(F.max("updated_at"), F.max("file_time")).first()
    run_id = inc.INITIAL_RUN if w is None else w.strftime("%Y%m%dT%H%M%S%f")
    if high is None and up_to_date and spark.catalog.tableExists(name):
        return spark.table(name)
    if w is not None and up_to_date and spark.catalog.tableExists(name):
        versions = customers_scd2_df(raw.join(touched, "customer_id", "left_semi"))
        kept = spark.table(name).join(touched, "customer_id", "left_anti")
        overwrite_table(spark, kept.unionByName(versions.select(kept.columns)), name, CUSTOMERS_SCD2_SCHEMA)
    else:
        overwrite_table(spark, customers_scd2_df(raw), name, CUSTOMERS_SCD2_SCHEMA)
    if high is not None:
        inc.mark_table(spark, name, root, run_id)
        (
            spark.createDataFrame(
                [(run_id, max(high, w or high), newest_file)], "run_id string, watermark timestamp, file_time timestamp"
            )
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(f"{root}/runs")
        )
    return spark.table(name)


def account_status_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each account's status periods from the versions seen in the raw layer."""
    return status_periods_df(read_raw_table(spark, raw_root, "accounts"))


def customer_entity_resolution_df(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Cluster current customers linked through a shared email or phone."""
    email_key = F.lower(F.btrim(F.col("email"), F.lit(OUTER_BLANKS)))
    phone_key = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    keys = customers.select(
        "customer_id",
        F.explode(
            F.array(
                F.when(email_key != "", F.concat(F.lit("e:"), email_key)),
                F.when(phone_key != "", F.concat(F.lit("p:"), phone_key)),
            )
        ).alias("key"),
    ).where(F.col("key").isNotNull())
    ids = customers.select("customer_id")
    labels = connected_components(spark, ids, keys, entity="customer_id", key="key")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "customer_id",
        F.col("component").alias("cluster_id"),
        F.col("cluster_size").cast("bigint").alias("cluster_size"),
    )


def customer_entity_resolution(spark: SparkSession, raw_root: str) -> DataFrame:
    """Group current customer records that share an email or phone into clusters."""
    return customer_entity_resolution_df(spark, read_current(spark, raw_root, "customers"))


def lower_strings(
    spark: SparkSession, raw_root: str, table: str = "customers", columns: Sequence[str] = ("email",)
) -> DataFrame:
    """A raw table with the listed text columns lower-cased; everything else as it is."""
    return R.lower_strings(read_raw_table(spark, raw_root, table), list(columns))


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect).

_TRACKED = (
    "name, gender, date_of_birth, city, state, phone, email, occupation, "
    "annual_income, join_date, credit_score"
)
_TRACKED_ORDER = ", ".join(f"{c.strip()} ASC NULLS LAST" for c in _TRACKED.split(","))
_TRACKED_SAME = " AND ".join(
    f"{c.strip()} IS NOT DISTINCT FROM lag({c.strip()}) OVER w" for c in _TRACKED.split(",")
)

CUSTOMERS_SCD2_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM customers WHERE customer_id IS NOT NULL),
m AS (
  SELECT *, row_number() OVER w AS rn, ({_TRACKED_SAME}) AS same
  FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS LAST, {_TRACKED_ORDER})
),
v AS (SELECT * FROM m WHERE rn = 1 OR NOT coalesce(same, false))
SELECT customer_id,
       CAST(row_number() OVER w AS INTEGER) AS version,
       {_TRACKED},
       CAST(updated_at AS TIMESTAMP) AS valid_from,
       CAST(lead(updated_at) OVER w AS TIMESTAMP) AS valid_to,
       lead(updated_at) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at ASC NULLS LAST, {_TRACKED_ORDER})
"""

_NORM_STATUS = "upper(trim(status, ' ' || chr(9) || chr(160)))"

ACCOUNT_STATUS_HISTORY_SQL = f"""
WITH d AS (SELECT account_id, {_NORM_STATUS} AS status, updated_at FROM accounts WHERE account_id IS NOT NULL),
m AS (
  SELECT *, row_number() OVER w AS rn, status IS NOT DISTINCT FROM lag(status) OVER w AS same
  FROM d WINDOW w AS (PARTITION BY account_id ORDER BY updated_at ASC NULLS LAST, status ASC NULLS LAST)
),
v AS (SELECT * FROM m WHERE rn = 1 OR NOT coalesce(same, false))
SELECT account_id,
       CAST(row_number() OVER w AS INTEGER) AS period_no,
       status,
       CAST(updated_at AS TIMESTAMP) AS valid_from,
       CAST(lead(updated_at) OVER w AS TIMESTAMP) AS valid_to
FROM v WINDOW w AS (PARTITION BY account_id ORDER BY updated_at ASC NULLS LAST, status ASC NULLS LAST)
"""

CUSTOMER_ENTITY_RESOLUTION_SQL = with_current("customers") + """
, k AS (
  SELECT customer_id, 'e:' || lower(trim(email, ' ' || chr(9) || chr(160))) AS key FROM customers_c
  WHERE email IS NOT NULL AND lower(trim(email, ' ' || chr(9) || chr(160))) <> ''
  UNION
  SELECT customer_id, 'p:' || regexp_replace(phone, '[^0-9]', '', 'g') FROM customers_c
  WHERE phone IS NOT NULL AND regexp_replace(phone, '[^0-9]', '', 'g') <> ''
),
e AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM k a JOIN k b USING (key)),
r AS (
  SELECT * FROM (
    WITH RECURSIVE walk(src, dst) AS (
      SELECT customer_id, customer_id FROM customers_c
      UNION
      SELECT walk.src, e.dst FROM walk JOIN e ON e.src = walk.dst
    ) SELECT * FROM walk)
),
c AS (SELECT src AS customer_id, min(dst) AS cluster_id FROM r GROUP BY src)
SELECT customer_id, cluster_id,
       CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size
FROM c
"""

LOWER_STRINGS_SQL = """
SELECT customer_id, name, gender, date_of_birth, city, state, phone, lower(email) AS email, occupation,
       annual_income, join_date, credit_score, CAST(updated_at AS TIMESTAMP) AS updated_at
FROM customers
"""
