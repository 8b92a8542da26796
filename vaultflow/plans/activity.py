"""How many different customers were active in any range of dates, from stored daily summaries.

Distinct counts of single days can't be added up, as most customers are active on
several. Each day is therefore stored as a sketch (HyperLogLog) of its customers,
a few kilobytes at most, and sketches of several days can be merged. To answer
many periods at once, days are merged into blocks of 1, 2, 4, 8 and so on first.
Any period consists of at most two blocks of each size.

A sketch with 2**14 registers is off by about 0.8% (one standard deviation).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.plans.current import read_current, with_current
from vaultflow.session import checkpoint_root, path_exists, work_dir

LOG_REGISTERS = 14
# Blocks of up to 2**15 days, or 90 years.
SIZES = 15


def customers_by_day(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """(day, customers): the sketch of all customers whose accounts had a posting on that day."""
    active = transactions.where("account_id IS NOT NULL AND txn_date IS NOT NULL").select(
        "account_id", F.to_date("txn_date").alias("day")
    )
    owners = accounts.where("customer_id IS NOT NULL").select("account_id", "customer_id")
    return active.distinct().join(owners, "account_id").groupBy("day").agg(
        F.hll_sketch_agg("customer_id", LOG_REGISTERS).alias("customers")
    )


def store_days(spark: SparkSession, raw_root: str, folder: str, first: dt.date | None = None, last: dt.date | None = None) -> None:
    """Store the summaries of all days, or of those from ``first`` to ``last``, whose old summaries they replace.

    Days are filed by month, and only files of months with a given day are written again.
    """
    checkpoint_root(spark)
    postings = read_current(spark, raw_root, "transactions")
    day = F.to_date("txn_date")
    if first is not None:
        postings = postings.where(day >= F.lit(first))
    if last is not None:
        postings = postings.where(day <= F.lit(last))
    month = F.date_format("day", "yyyy-MM")
    days = customers_by_day(read_current(spark, raw_root, "accounts"), postings).withColumn("month", month)
    if (first is not None or last is not None) and path_exists(spark, folder):
        stored = read_days(spark, folder).where(F.lit(False) if first is None else F.col("day") < F.lit(first))
        after = read_days(spark, folder).where(F.lit(False) if last is None else F.col("day") > F.lit(last))
        bounds = [F.date_format(F.lit(d), "yyyy-MM") for d in (first, last) if d is not None]
        # Of the other days, only those that share a month with the first or last day move.
        days = days.unionByName(stored.union(after).withColumn("month", month).where(F.col("month").isin(*bounds)))
        days = days.checkpoint()
    writer = days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("month").parquet(folder)


def read_days(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("day date, customers binary, month string").parquet(folder).select("day", "customers")


def active_customers(days: DataFrame, periods: DataFrame) -> DataFrame:
    """approx_customers of each period (period_start, period_end; both days included), from stored days alone."""
    size = F.explode(F.sequence(F.lit(0), F.lit(SIZES))).alias("size")
    day = F.unix_date("day")
    blocks = (
        days.select("customers", day.alias("day"), size)
        .groupBy("size", F.expr("shiftright(day, size)").alias("block"))
        .agg(F.hll_union_agg("customers").alias("customers"))
    )
    spans = periods.distinct().select("period_start", "period_end", size).selectExpr(
        "*",
        "shiftright(unix_date(period_start) + shiftleft(1, size) - 1, size) AS a",
        "shiftright(unix_date(period_end) + 1, size) AS b",
    )
    # Larger blocks cover whole pairs, so only an odd first and an even last block are left at this size.
    parts = spans.where("a < b").select(
        "period_start", "period_end", "size",
        F.explode(F.expr("array_compact(array(if(a % 2 <> 0, a, NULL), if(b % 2 <> 0, b - 1, NULL)))")).alias("block"),
    )
    merged = parts.join(blocks, ["size", "block"]).groupBy("period_start", "period_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n")
    )
    return periods.join(merged, ["period_start", "period_end"], "left").select(
        "period_start", "period_end", F.coalesce("n", F.lit(0)).cast("long").alias("approx_customers")
    )


def month_periods(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """Every period from the start of one month to the end of the same or a later one."""
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    starts = spark.range(1).select(F.explode(months).alias("period_start"))
    ends = F.sequence(F.col("period_start"), F.lit(last), F.expr("interval 1 month"))
    return starts.select("period_start", F.explode(ends).alias("month")).select("period_start", F.last_day("month").alias("period_end"))


def active_customers_any_period(
    spark: SparkSession, raw_root: str, periods: DataFrame | None = None, folder: str | None = None
) -> DataFrame:
    """Active customers of each period; by default all runs of months from 2019 to 2024.

    With a ``folder`` that holds daily summaries (``store_days``), transactions aren't read.
    """
    if folder is None:
        folder = work_dir(spark, "active-days")
        store_days(spark, raw_root, folder)
    if periods is None:
        periods = month_periods(spark, dt.date(2019, 1, 1), dt.date(2024, 12, 1))
    return active_customers(read_days(spark, folder), periods)


# ---------------------------------------------------------------------------
# Exact numbers (DuckDB dialect) for the default periods, which the estimates must come close to.
ACTIVE_CUSTOMERS_ANY_PERIOD_SQL = f"""
{with_current("accounts", "transactions")},
active AS (
  SELECT DISTINCT customer_id, date_trunc('month', CAST(txn_date AS TIMESTAMP)) AS month
  FROM transactions_c JOIN accounts_c USING (account_id) WHERE customer_id IS NOT NULL
),
months AS (SELECT unnest(generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)
SELECT CAST(a.m AS DATE) AS period_start, last_day(b.m) AS period_end, count(DISTINCT customer_id) AS customers
FROM months a JOIN months b ON a.m <= b.m LEFT JOIN active ON month BETWEEN a.m AND b.m
GROUP BY a.m, b.m
"""
