"""Statements, account alerts, month-close restatements, loan vintages and change feeds.

These jobs follow accounts and loans over time. Postings are reduced to one row
per account and day (or month) before any window, so a window holds an
account's busy days and never its postings, however many there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.functions.categories import is_credit, is_debit, signed_amount
from vaultflow.functions.dates import month_start
from vaultflow.functions.text import norm
from vaultflow.operators.dedup import keep_one_per_key, latest_rows
from vaultflow.operators.history import status_periods_df
from vaultflow.operators.joins import salted_join, sampled_hot_keys
from vaultflow.plans.current import current_rows, norm_sql, read_current, with_current
from vaultflow.plans.entities import ACCOUNT_STATUS_HISTORY_SQL
from vaultflow.schemas import MONEY_SUM, RAW_SCHEMAS
from vaultflow.session import resolve_as_of
from vaultflow.sources.catalog import overwrite_table
from vaultflow.sources.raw import read_raw_table

YEAR_END = "2024-12-31"
ACCOUNTS_COPY = "silver.accounts_copy"


def _money(column: Column) -> Column:
    return F.coalesce(column, F.lit(0)).cast(MONEY_SUM)


def _dated_postings(transactions: DataFrame) -> DataFrame:
    return transactions.where("account_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL").withColumn(
        "day", F.to_date("txn_date")
    )


# ---------------------------------------------------------------- monthly statements


def account_monthly_statements_df(transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """One statement per account and month, from the first posting to the last month ended by ``as_of``.

    A posting counts towards the average balance for the days from its own to
    the month's last, so no daily rows are needed. A month without postings
    repeats the closing balance of the busy month before it.
    """
    last_month = ((as_of + dt.timedelta(days=1)).replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    days_counted = F.datediff(F.last_day("day"), "day") + 1
    busy = (
        _dated_postings(transactions)
        .withColumn("busy_month", month_start("day"))
        .where(F.col("busy_month") <= F.lit(last_month))
        .groupBy("account_id", "busy_month")
        .agg(
            _money(F.sum(F.when(is_credit("txn_type"), F.col("amount")))).alias("in"),
            _money(F.sum(F.when(is_debit("txn_type"), F.col("amount")))).alias("out"),
            F.sum(signed_amount("txn_type", "amount") * days_counted).cast("double").alias("money_days"),
        )
    )
    by_month = Window.partitionBy("account_id").orderBy("busy_month")
    until = F.coalesce(F.add_months(F.lead("busy_month").over(by_month), -1), F.lit(last_month))
    months = busy.select(
        "*", F.sum(F.col("in") - F.col("out")).over(by_month).cast(MONEY_SUM).alias("closing_balance"), until.alias("until")
    ).withColumn("month", F.explode(F.expr("sequence(busy_month, until, interval 1 month)")))
    is_busy = F.col("month") == F.col("busy_month")
    flows = months.withColumns({"credits": _money(F.when(is_busy, F.col("in"))), "debits": _money(F.when(is_busy, F.col("out")))})
    opening = (F.col("closing_balance") - F.col("credits") + F.col("debits")).cast(MONEY_SUM)
    from_postings = F.when(is_busy, F.col("money_days") / F.dayofmonth(F.last_day("month"))).otherwise(0.0)
    return flows.select(
        "account_id",
        "month",
        opening.alias("opening_balance"),
        "credits",
        "debits",
        "closing_balance",
        (opening.cast("double") + from_postings).alias("average_daily_balance"),
    )


def account_monthly_statements(spark: SparkSession, raw_root: str, as_of: dt.date | str = YEAR_END) -> DataFrame:
    """Monthly statement per account: opening and closing balance, flows and average daily balance."""
    return account_monthly_statements_df(read_current(spark, raw_root, "transactions"), resolve_as_of(as_of))


# ---------------------------------------------------------------- alerts


def account_monitoring_alerts_df(
    transactions: DataFrame,
    status_periods: DataFrame,
    hot_accounts: DataFrame,
    as_of: dt.date,
    threshold: float = 10000.00,
) -> DataFrame:
    """One row per alert: rule, account_id, day, and count and total of the postings behind it.

    STRUCTURING: cash deposits below the threshold that reach it together within
    seven days. REACTIVATED: the first posting day after over a year of silence.
    INACTIVE_ACCOUNT: postings made while the account was closed or frozen.
    """
    postings = _dated_postings(transactions).where(F.col("day") <= F.lit(as_of))
    limit = F.lit(threshold).cast("decimal(18,2)")
    is_small_cash = (
        (norm("txn_type") == "DEPOSIT") & norm("channel").isin("ATM", "BRANCH") & (F.col("amount") > 0) & (F.col("amount") < limit)
    )
    daily = postings.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total"),
        F.count_if(is_small_cash).alias("cash_n"),
        F.sum(F.when(is_small_cash, F.col("amount"))).alias("cash_total"),
    )
    by_day = Window.partitionBy("account_id").orderBy(F.unix_date("day"))
    week = by_day.rangeBetween(-6, 0)
    watched = daily.select(
        "*",
        F.sum("cash_n").over(week).alias("week_n"),
        F.sum("cash_total").over(week).alias("week_total"),
        F.datediff("day", F.lag("day").over(by_day)).alias("silent_days"),
    )
    found = F.array(
        F.when(
            (F.col("cash_n") > 0) & (F.col("week_total") >= limit),
            F.struct(F.lit("STRUCTURING").alias("rule"), F.col("week_n").alias("n"), F.col("week_total").cast(MONEY_SUM).alias("total")),
        ),
        F.when(
            F.col("silent_days") > 365,
            F.struct(F.lit("REACTIVATED").alias("rule"), F.col("n"), F.col("total").cast(MONEY_SUM).alias("total")),
        ),
    )
    from_days = watched.select("account_id", "day", F.explode(F.array_compact(found)).alias("alert")).select(
        "alert.rule", "account_id", "day", F.col("alert.n").alias("posting_count"), F.col("alert.total").alias("total_amount")
    )
    inactive = status_periods.where(F.col("status").isin("CLOSED", "FROZEN")).select("account_id", "valid_from", "valid_to")
    in_period = (F.col("valid_from") <= F.col("txn_date")) & (F.col("valid_to").isNull() | (F.col("txn_date") < F.col("valid_to")))
    from_status = (
        salted_join(postings, inactive, "account_id", hot_accounts, spread_by="transaction_id")
        .where(in_period)
        .groupBy(F.lit("INACTIVE_ACCOUNT").alias("rule"), "account_id", "day")
        .agg(F.count(F.lit(1)).alias("posting_count"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    )
    return from_days.unionByName(from_status)


def account_monitoring_alerts(
    spark: SparkSession, raw_root: str, as_of: dt.date | str = YEAR_END, threshold: float = 10000.00
) -> DataFrame:
    """Alerts on split-up cash deposits, long-silent accounts and postings to closed or frozen accounts."""
    raw = read_raw_table(spark, raw_root, "transactions")
    return account_monitoring_alerts_df(
        current_rows(raw, "transactions"),
        status_periods_df(read_raw_table(spark, raw_root, "accounts")),
        sampled_hot_keys(raw, "account_id", "account_id"),
        resolve_as_of(as_of),
        threshold,
    )


# ---------------------------------------------------------------- month close


def month_close_restatement_df(raw_transactions: DataFrame, close_days: int = 5) -> DataFrame:
    """Each month's totals as known when its books closed, and as known today.

    A version of a transaction was the current one at a close if it was written
    before it and the next version was not. Copies of a version are dropped
    first, so that the window sees one row per version.
    """
    known = raw_transactions.where(F.col("transaction_id").isNotNull())
    versions = keep_one_per_key(known, ["transaction_id", "updated_at"]).select(
        "transaction_id", "updated_at", "txn_date", "amount"
    )
    by_time = Window.partitionBy("transaction_id").orderBy("updated_at")
    month = month_start("txn_date")
    close = F.date_add(F.add_months(month, 1), close_days).cast("timestamp")
    replaced = F.lead("updated_at").over(by_time)
    dated = versions.select(
        month.alias("month"),
        "amount",
        ((F.col("updated_at") < close) & (replaced.isNull() | (replaced >= close))).alias("at_close"),
        replaced.isNull().alias("today"),
    ).where("month IS NOT NULL AND (at_close OR today)")
    totals = dated.groupBy("month").agg(
        F.count_if("at_close").alias("closed_count"),
        _money(F.sum(F.when(F.col("at_close"), F.col("amount")))).alias("closed_amount"),
        F.count_if("today").alias("final_count"),
        _money(F.sum(F.when(F.col("today"), F.col("amount")))).alias("final_amount"),
    )
    return totals.withColumn("restated_amount", (F.col("final_amount") - F.col("closed_amount")).cast("decimal(29,2)"))


def month_close_restatement(spark: SparkSession, raw_root: str, close_days: int = 5) -> DataFrame:
    """What late postings and corrections changed in each month after its books closed."""
    return month_close_restatement_df(read_raw_table(spark, raw_root, "transactions"), close_days)


# ---------------------------------------------------------------- loan vintages


def _whole_months(start: Column, end: Column) -> Column:
    """Calendar months from the month of ``start`` to that of ``end``."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def loan_vintage_defaults_df(raw_loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Cumulative default rate per quarter of origination and months on book.

    A loan defaults when a version of it first says so, whatever later ones say.
    Each defaulted loan counts once, at the first month that covers its default.
    """
    defaulted = (
        raw_loans.where(norm("status").isin("DEFAULTED", "WRITTEN OFF"))
        .groupBy("loan_id")
        .agg(F.to_date(F.min("updated_at")).alias("default_date"))
    )
    months = _whole_months(F.col("start_date"), F.col("default_date"))
    loans = (
        latest_rows(raw_loans, "loan_id")
        .where(F.col("start_date") <= F.lit(as_of))
        .join(defaulted, "loan_id", "left")
        .select(
            F.trunc("start_date", "quarter").alias("vintage"),
            F.greatest(
                months + (F.add_months("start_date", months) < F.col("default_date")).cast("int"),
                F.when(F.col("default_date").isNotNull(), 0),
            ).alias("default_month"),
        )
    )
    counts = loans.groupBy("vintage", "default_month").agg(F.count(F.lit(1)).alias("n"))
    vintages = counts.groupBy("vintage").agg(
        F.sum("n").alias("loan_count"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("default_month").isNotNull(), F.struct("default_month", "n")))
        ).alias("defaults"),
    )
    quarter_end = F.date_sub(F.add_months("vintage", 3), 1)
    grid = (
        vintages.where(quarter_end <= F.lit(as_of))
        .withColumn("months_on_book", F.explode(F.sequence(F.lit(0), _whole_months(quarter_end, F.lit(as_of)))))
        .where(F.add_months(quarter_end, F.col("months_on_book")) <= F.lit(as_of))
    )
    so_far = Window.partitionBy("vintage").orderBy("months_on_book")
    new = F.coalesce(F.try_element_at("defaults", F.col("months_on_book")), F.lit(0))
    return grid.select("vintage", "months_on_book", "loan_count", F.sum(new).over(so_far).alias("defaulted_count")).withColumn(
        "default_rate", F.col("defaulted_count") / F.col("loan_count")
    )


def loan_vintage_defaults(spark: SparkSession, raw_root: str, as_of: dt.date | str = YEAR_END) -> DataFrame:
    """Cumulative default rate of loans by quarter of origination and months since their start."""
    return loan_vintage_defaults_df(read_raw_table(spark, raw_root, "loans"), resolve_as_of(as_of))


# ---------------------------------------------------------------- change feed


def changes_between(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """INSERT, UPDATE and DELETE rows that turn one full copy of a table into another."""
    columns = [c for c in before.columns if c != key]
    old = before.select(key, F.struct(*columns).alias("old"))
    new = after.select(key, F.struct(*columns).alias("new"))
    change = F.when(F.col("old").isNull(), "INSERT").when(F.col("new").isNull(), "DELETE").otherwise("UPDATE")
    return (
        old.join(new, key, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(key, change.alias("change"), F.coalesce("new", "old").alias("row"))
        .select(key, "change", "row.*")
    )


def apply_changes(kept: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """The kept table after the changes; applying them again gives the same rows."""
    written = changes.where("change <> 'DELETE'").select(kept.columns)
    return kept.join(changes.select(key), key, "left_anti").select(kept.columns).unionByName(written)


def open_accounts_before(raw_accounts: DataFrame, time: str) -> DataFrame:
    """A full copy of the source at a time, for a source that removes closed accounts."""
    written = raw_accounts.where(F.col("updated_at") < F.lit(time).cast("timestamp"))
    return latest_rows(written, "account_id").where(~norm("status").eqNullSafe(F.lit("CLOSED")))


def snapshot_change_feed(
    spark: SparkSession, raw_root: str, first: str = "2024-01-01 00:00:00", second: str = "2025-07-01 00:00:00"
) -> DataFrame:
    """Accounts that differ between two full copies of the source.

    ``silver.accounts_copy`` is published as the first copy and then brought to
    the second one by the changes alone.
    """
    accounts = read_raw_table(spark, raw_root, "accounts").select(RAW_SCHEMAS["accounts"].fieldNames())
    before = open_accounts_before(accounts, first)
    changes = changes_between(before, open_accounts_before(accounts, second), "account_id")
    overwrite_table(spark, before, ACCOUNTS_COPY, RAW_SCHEMAS["accounts"])
    overwrite_table(spark, apply_changes(spark.table(ACCOUNTS_COPY), changes, "account_id"), ACCOUNTS_COPY, RAW_SCHEMAS["accounts"])
    return changes


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect). It works day by day or view by view, where the jobs take a shorter way.

_TYPE, _CHANNEL = norm_sql("txn_type"), norm_sql("channel")

ACCOUNT_MONTHLY_STATEMENTS_SQL = with_current("transactions") + f"""
, flows AS (
  SELECT account_id, CAST(CAST(txn_date AS TIMESTAMP) AS DATE) AS day,
         sum(CASE WHEN {_TYPE} IN ('DEPOSIT', 'INTEREST CREDIT', 'TRANSFER IN') THEN amount ELSE 0 END) AS credit,
         sum(CASE WHEN {_TYPE} IN ('WITHDRAWAL', 'FEE DEBIT', 'TRANSFER OUT') THEN amount ELSE 0 END) AS debit
  FROM transactions_c WHERE account_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT account_id, CAST(unnest(generate_series(date_trunc('month', min(day)), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM flows GROUP BY account_id
),
balances AS (
  SELECT account_id, day, coalesce(credit, 0) AS credit, coalesce(debit, 0) AS debit,
         sum(coalesce(credit, 0) - coalesce(debit, 0)) OVER (PARTITION BY account_id ORDER BY day) AS balance
  FROM days LEFT JOIN flows USING (account_id, day)
)
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(arg_min(balance - credit + debit, day) AS DECIMAL(28,2)) AS opening_balance,
       CAST(sum(credit) AS DECIMAL(28,2)) AS credits, CAST(sum(debit) AS DECIMAL(28,2)) AS debits,
       CAST(arg_max(balance, day) AS DECIMAL(28,2)) AS closing_balance,
       CAST(sum(balance) AS DOUBLE) / count(*) AS average_daily_balance
FROM balances GROUP BY ALL
"""

ACCOUNT_MONITORING_ALERTS_SQL = with_current("transactions") + f"""
, periods AS ({ACCOUNT_STATUS_HISTORY_SQL}),
postings AS (
  SELECT *, CAST(CAST(txn_date AS TIMESTAMP) AS DATE) AS day FROM transactions_c
  WHERE account_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL
    AND CAST(CAST(txn_date AS TIMESTAMP) AS DATE) <= DATE '2024-12-31'
),
cash AS (
  SELECT account_id, day, amount FROM postings
  WHERE {_TYPE} = 'DEPOSIT' AND {_CHANNEL} IN ('ATM', 'BRANCH') AND amount > 0 AND amount < 10000
)
SELECT 'STRUCTURING' AS rule, d.account_id, d.day, count(*) AS posting_count, CAST(sum(c.amount) AS DECIMAL(28,2)) AS total_amount
FROM (SELECT DISTINCT account_id, day FROM cash) d
JOIN cash c ON c.account_id = d.account_id AND c.day BETWEEN d.day - 6 AND d.day
GROUP BY ALL HAVING sum(c.amount) >= 10000
UNION ALL
SELECT 'REACTIVATED', account_id, day, n, CAST(total AS DECIMAL(28,2))
FROM (SELECT account_id, day, count(*) AS n, sum(amount) AS total FROM postings GROUP BY ALL)
QUALIFY day - lag(day) OVER (PARTITION BY account_id ORDER BY day) > 365
UNION ALL
SELECT 'INACTIVE_ACCOUNT', p.account_id, p.day, count(*), CAST(sum(p.amount) AS DECIMAL(28,2))
FROM postings p JOIN periods s ON s.account_id = p.account_id AND s.status IN ('CLOSED', 'FROZEN')
 AND s.valid_from <= CAST(p.txn_date AS TIMESTAMP) AND (s.valid_to IS NULL OR CAST(p.txn_date AS TIMESTAMP) < s.valid_to)
GROUP BY ALL
"""

_TRANSACTION_ORDER = "updated_at DESC, account_id, txn_date, txn_type, amount, channel, merchant_category"

MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH rows_ AS (
  SELECT *, CAST(date_trunc('month', CAST(txn_date AS TIMESTAMP)) AS DATE) AS month FROM transactions WHERE transaction_id IS NOT NULL
),
months AS (SELECT DISTINCT month FROM rows_ WHERE month IS NOT NULL),
views AS (
  SELECT m.month AS close_month, r.* FROM months m JOIN rows_ r
    ON CAST(r.updated_at AS TIMESTAMP) < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 5 DAY
   AND r.transaction_id IN (SELECT transaction_id FROM rows_ o WHERE o.month = m.month)
  QUALIFY row_number() OVER (PARTITION BY m.month, r.transaction_id ORDER BY {_TRANSACTION_ORDER}) = 1
),
closed AS (SELECT month, count(*) AS n, sum(amount) AS total FROM views WHERE month = close_month GROUP BY month),
final AS (
  SELECT month, count(*) AS n, sum(amount) AS total
  FROM (SELECT * FROM rows_ QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY {_TRANSACTION_ORDER}) = 1)
  WHERE month IS NOT NULL GROUP BY month
)
SELECT month, coalesce(c.n, 0) AS closed_count, CAST(coalesce(c.total, 0) AS DECIMAL(28,2)) AS closed_amount,
       coalesce(f.n, 0) AS final_count, CAST(coalesce(f.total, 0) AS DECIMAL(28,2)) AS final_amount,
       CAST(coalesce(f.total, 0) - coalesce(c.total, 0) AS DECIMAL(29,2)) AS restated_amount
FROM closed c FULL JOIN final f USING (month)
"""

LOAN_VINTAGE_DEFAULTS_SQL = with_current("loans") + f"""
, defaults AS (
  SELECT loan_id, CAST(CAST(min(updated_at) AS TIMESTAMP) AS DATE) AS default_date FROM loans
  WHERE {norm_sql("status")} IN ('DEFAULTED', 'WRITTEN OFF') GROUP BY loan_id
),
book AS (
  SELECT CAST(date_trunc('quarter', start_date) AS DATE) AS vintage, start_date, default_date
  FROM loans_c LEFT JOIN defaults USING (loan_id) WHERE start_date <= DATE '2024-12-31'
)
SELECT vintage, CAST(m AS INTEGER) AS months_on_book, count(*) AS loan_count,
       count(*) FILTER (default_date <= start_date + to_months(CAST(m AS INTEGER))) AS defaulted_count,
       count(*) FILTER (default_date <= start_date + to_months(CAST(m AS INTEGER))) / count(*) AS default_rate
FROM book, range(0, 1200) AS months(m)
WHERE vintage + INTERVAL 3 MONTH - INTERVAL 1 DAY + to_months(CAST(m AS INTEGER)) <= DATE '2024-12-31'
GROUP BY ALL
"""

_OPEN_ACCOUNTS_SQL = (
    "SELECT * FROM (SELECT * FROM accounts WHERE account_id IS NOT NULL AND CAST(updated_at AS TIMESTAMP) < TIMESTAMP '{0}' "
    "QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, customer_id, branch_id, account_type, "
    "balance, open_date, status) = 1) WHERE " + norm_sql("status") + " IS DISTINCT FROM 'CLOSED'"
)

SNAPSHOT_CHANGE_FEED_SQL = f"""
WITH a AS ({_OPEN_ACCOUNTS_SQL.format("2024-01-01")}), b AS ({_OPEN_ACCOUNTS_SQL.format("2025-07-01")}),
changed AS (
  SELECT 'DELETE' AS change, * FROM a WHERE account_id NOT IN (SELECT account_id FROM b)
  UNION ALL
  SELECT if(account_id IN (SELECT account_id FROM a), 'UPDATE', 'INSERT'), * FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
)
SELECT account_id, change, customer_id, branch_id, account_type, balance, open_date, status,
       CAST(updated_at AS TIMESTAMP) AS updated_at
FROM changed
"""
