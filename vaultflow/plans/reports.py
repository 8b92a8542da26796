"""Business reports over the current rows of the raw tables.

Each report is a pure function of DataFrames plus a job ``(spark, raw_root,
...)`` that reads the raw layer. Two habits keep them fast at scale:

* **Reduce before joining.** Transactions (and card purchases) are first
  aggregated to account (card, loan) grain, where partial aggregation runs
  map-side; the payroll account that carries a tenth of all postings and the
  corporate card that carries a sixteenth then join as a handful of rows.
* **No global windows over large data.** Windows are partitioned by a key
  whose groups are small (hours of one account, months, the top 100), and
  running totals split a busy account by hour first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.functions.categories import CREDIT_TYPES, DEBIT_TYPES, signed_amount
from vaultflow.functions.dates import month_start
from vaultflow.functions.text import norm
from vaultflow.operators.joins import hot_keys, salted_join, sampled_hot_keys
from vaultflow.plans.current import norm_sql, read_current, with_current
from vaultflow.schemas import MONEY, MONEY_SUM
from vaultflow.session import resolve_as_of

SUM28 = MONEY_SUM


def _zero():
    return F.lit(0).cast(SUM28)


def _count0(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _sum0(c: str):
    return F.coalesce(F.col(c).cast(SUM28), _zero()).alias(c)


def _credit(c="txn_type"):
    return F.coalesce(norm(c).isin(*CREDIT_TYPES), F.lit(False))


def _debit(c="txn_type"):
    return F.coalesce(norm(c).isin(*DEBIT_TYPES), F.lit(False))


def _cur(spark, root, *tables):
    return [read_current(spark, root, t) for t in tables]


def _raw_or_snapshot(spark, root, table):
    """The stored rows of a table (raw layer or snapshot), for cheap key statistics."""
    from vaultflow.plans.snapshot import is_snapshot, read_snapshot
    from vaultflow.sources.raw import read_raw_table

    return read_snapshot(spark, root, table) if is_snapshot(root) else read_raw_table(spark, root, table)


# ----------------------------------------------------------- customer activity


def customer_monthly_activity_df(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    per_account_month = (
        transactions.where(F.col("txn_date").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("account_id", month_start("txn_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(_credit(), F.col("amount"))).alias("cr"),
            F.sum(F.when(_debit(), F.col("amount"))).alias("db"),
        )
    )
    owners = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    out = (
        per_account_month.join(owners, "account_id")
        .groupBy("customer_id", "month")
        .agg(
            F.sum("n").alias("txn_count"),
            F.coalesce(F.sum("cr").cast(SUM28), _zero()).alias("credit_amount"),
            F.coalesce(F.sum("db").cast(SUM28), _zero()).alias("debit_amount"),
        )
    )
    return out.withColumn("net_amount", (F.col("credit_amount") - F.col("debit_amount")).cast(SUM28))


def customer_monthly_activity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per customer and calendar month: transactions, credits, debits and net flow."""
    t, a = _cur(spark, raw_root, "transactions", "accounts")
    return customer_monthly_activity_df(t, a)


def account_running_balance_df(transactions: DataFrame, bucket: str = "hour") -> DataFrame:
    """Running net flow per account, ordered by (txn_date, transaction_id).

    Split by time bucket (an hour by default) so no window group is a whole
    account: the sum of all earlier buckets comes from per-bucket totals (a
    few tens of thousands of rows even for the payroll account), and only
    the postings of one account-bucket are ordered together. Buckets follow
    txn_date, the first ordering column, so bucket order is posting order.
    """
    base = transactions.where(
        F.col("account_id").isNotNull() & F.col("txn_date").isNotNull() & F.col("amount").isNotNull()
    ).select(
        "transaction_id",
        "account_id",
        "txn_date",
        signed_amount("txn_type", "amount").cast(MONEY).alias("signed_amount"),
        F.date_trunc(bucket, "txn_date").alias("bucket"),
    )
    totals = base.groupBy("account_id", "bucket").agg(F.sum("signed_amount").alias("bucket_total"))
    before = Window.partitionBy("account_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(
        "account_id", "bucket", F.coalesce(F.sum("bucket_total").over(before), _zero()).alias("before")
    )
    within = (
        Window.partitionBy("account_id", "bucket")
        .orderBy("txn_date", "transaction_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = base.withColumn("in_bucket", F.sum("signed_amount").over(within))
    return running.join(prior, ["account_id", "bucket"]).select(
        "transaction_id",
        "account_id",
        "txn_date",
        "signed_amount",
        (F.col("before") + F.col("in_bucket")).cast(SUM28).alias("running_net"),
    )


def account_running_balance(spark: SparkSession, raw_root: str) -> DataFrame:
    """For every transaction, its account's running net flow up to and including it."""
    (t,) = _cur(spark, raw_root, "transactions")
    return account_running_balance_df(t)


def account_balance_reconciliation_df(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    flows = (
        transactions.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum(F.when(F.col("amount").isNotNull(), signed_amount("txn_type", "amount"))).alias("flow"),
        )
    )
    out = accounts.select("account_id", "balance").join(flows, "account_id", "left")
    net = F.coalesce(F.col("flow").cast(SUM28), _zero())
    return out.select(
        "account_id",
        "balance",
        net.alias("net_flow"),
        (F.col("balance") - net).alias("difference"),
        F.coalesce(F.col("txn_count"), F.lit(0)).cast("bigint").alias("txn_count"),
    )


def account_balance_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each account's stored balance against the net flow of its transactions."""
    a, t = _cur(spark, raw_root, "accounts", "transactions")
    return account_balance_reconciliation_df(a, t)


def top_customers_by_volume_df(accounts: DataFrame, transactions: DataFrame, n: int = 100) -> DataFrame:
    per_account = (
        transactions.where(F.col("amount").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.sum("amount").alias("s"), F.count(F.lit(1)).alias("c"))
    )
    owners = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    per_customer = (
        per_account.join(owners, "account_id")
        .groupBy("customer_id")
        .agg(F.sum("s").cast(SUM28).alias("total_amount"), F.sum("c").alias("txn_count"))
    )
    order = [F.col("total_amount").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "customer_id", "total_amount", "txn_count")


def top_customers_by_volume(spark: SparkSession, raw_root: str, n: int = 100) -> DataFrame:
    """The customers who moved the most money through their accounts (top 100)."""
    a, t = _cur(spark, raw_root, "accounts", "transactions")
    return top_customers_by_volume_df(a, t, n)


def dormant_accounts_df(
    accounts: DataFrame, transactions: DataFrame, as_of: dt.date, days: int = 365
) -> DataFrame:
    last = (
        transactions.where(
            F.col("account_id").isNotNull() & (F.to_date("txn_date") <= F.lit(as_of))
        )
        .groupBy("account_id")
        .agg(F.max("txn_date").alias("last_txn_date"))
    )
    active = accounts.where(norm("status") == "ACTIVE").select("account_id", "customer_id")
    joined = active.join(last, "account_id", "left")
    cutoff = F.date_sub(F.lit(as_of), days)
    return joined.where(
        F.col("last_txn_date").isNull() | (F.to_date("last_txn_date") < cutoff)
    ).select(
        "account_id",
        "customer_id",
        "last_txn_date",
        F.datediff(F.lit(as_of), F.to_date("last_txn_date")).cast("int").alias("days_inactive"),
    )


def dormant_accounts(spark: SparkSession, raw_root: str, as_of=None, days: int = 365) -> DataFrame:
    """Active accounts without a transaction for more than ``days`` days."""
    a, t = _cur(spark, raw_root, "accounts", "transactions")
    return dormant_accounts_df(a, t, resolve_as_of(as_of), days)


def large_cash_transaction_report_df(
    accounts: DataFrame, transactions: DataFrame, threshold: float = 10000.00
) -> DataFrame:
    ttype = norm("txn_type")
    cash = transactions.where(
        F.col("account_id").isNotNull()
        & F.col("txn_date").isNotNull()
        & F.col("amount").isNotNull()
        & norm("channel").isin("ATM", "BRANCH")
        & ttype.isin("DEPOSIT", "WITHDRAWAL")
    )
    per_day = cash.groupBy("account_id", F.to_date("txn_date").alias("day")).agg(
        F.coalesce(F.sum(F.when(ttype == "DEPOSIT", F.col("amount"))).cast(SUM28), _zero()).alias("cash_in"),
        F.coalesce(F.sum(F.when(ttype == "WITHDRAWAL", F.col("amount"))).cast(SUM28), _zero()).alias("cash_out"),
    )
    flagged = per_day.withColumn("total", F.col("cash_in") + F.col("cash_out")).where(
        F.col("total") > F.lit(threshold).cast("decimal(20,2)")
    )
    owners = accounts.select("account_id", "customer_id")
    return flagged.join(owners, "account_id", "left").select(
        "account_id", "customer_id", "day", "cash_in", "cash_out", "total"
    )


def large_cash_transaction_report(
    spark: SparkSession, raw_root: str, threshold: float = 10000.00
) -> DataFrame:
    """Account-days whose cash deposits and withdrawals together exceed the threshold."""
    a, t = _cur(spark, raw_root, "accounts", "transactions")
    return large_cash_transaction_report_df(a, t, threshold)


def channel_mix_by_month_df(transactions: DataFrame) -> DataFrame:
    grouped = (
        transactions.where(F.col("txn_date").isNotNull())
        .groupBy(month_start("txn_date").alias("month"), norm("channel").alias("channel"))
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(SUM28).alias("total_amount"))
    )
    month_total = F.sum("txn_count").over(Window.partitionBy("month"))
    return grouped.withColumn("share", F.col("txn_count") / month_total)


def channel_mix_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transaction count, amount and share per channel and month."""
    (t,) = _cur(spark, raw_root, "transactions")
    return channel_mix_by_month_df(t)


def transaction_amount_outliers_df(
    transactions: DataFrame,
    min_rows: int = 10,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Postings above their account's mean plus three population standard deviations.

    Statistics are a partial aggregation per account. Joining them back is at
    posting grain, so accounts with more postings than a task should get
    (``hot``, by default found from the statistics) are spread over several.
    """
    base = transactions.where(F.col("account_id").isNotNull() & F.col("amount").isNotNull())
    stats = base.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("amount").cast("double")).alias("account_mean"),
        F.stddev_pop(F.col("amount").cast("double")).alias("account_stddev"),
    )
    if hot is None:
        hot = hot_keys(stats, "account_id", "n")
    wide = stats.where(F.col("n") >= min_rows).drop("n")
    joined = salted_join(base, wide, "account_id", hot, spread_by="transaction_id")
    return joined.where(
        F.col("amount").cast("double") > F.col("account_mean") + 3 * F.col("account_stddev")
    ).select("transaction_id", "account_id", "amount", "account_mean", "account_stddev")


def transaction_amount_outliers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transactions far above (mean + 3 standard deviations) their own account's amounts."""
    (t,) = _cur(spark, raw_root, "transactions")
    hot = sampled_hot_keys(_raw_or_snapshot(spark, raw_root, "transactions"), "account_id", "account_id")
    return transaction_amount_outliers_df(t, hot=hot)


def customer_cohort_activity_df(accounts: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """Retention grid from distinct (customer, month) activity.

    Distinct (customer, month) pairs are formed with map-side de-duplication,
    so the customer's first month is a window over at most one row per month
    of activity, however many accounts the customer holds. A cohort's size is
    its number of customers active in month 0, which every member is by
    definition.
    """
    account_months = (
        transactions.where(F.col("account_id").isNotNull() & (F.to_date("txn_date") <= F.lit(as_of)))
        .select("account_id", month_start("txn_date").alias("month"))
        .distinct()
    )
    owners = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    active = account_months.join(owners, "account_id").select("customer_id", "month").distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    grid = (
        active.withColumn("cohort_month", first)
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return grid.select("cohort_month", "months_since", "active_customers", size.alias("cohort_size"))


def customer_cohort_activity(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """Monthly retention of customers by the month of their first transaction."""
    a, t = _cur(spark, raw_root, "accounts", "transactions")
    return customer_cohort_activity_df(a, t, resolve_as_of(as_of))


# ---------------------------------------------------------------- branches


def branch_portfolio_summary_df(
    branches: DataFrame, accounts: DataFrame, loans: DataFrame, employees: DataFrame
) -> DataFrame:
    acc = accounts.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("account_count"),
        F.count_if(norm("status") == "ACTIVE").alias("active_accounts"),
        F.sum("balance").alias("total_balance"),
    )
    lns = loans.groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("loan_amount").alias("total_loan_amount")
    )
    emp = employees.groupBy("branch_id").agg(F.count(F.lit(1)).alias("employee_count"))
    out = (
        branches.select("branch_id")
        .join(acc, "branch_id", "left")
        .join(lns, "branch_id", "left")
        .join(emp, "branch_id", "left")
    )
    return out.select(
        "branch_id",
        _count0("account_count"),
        _count0("active_accounts"),
        _sum0("total_balance"),
        _count0("loan_count"),
        _sum0("total_loan_amount"),
        _count0("employee_count"),
    )


def branch_portfolio_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per branch: accounts, active accounts, balances, loans and staff."""
    return branch_portfolio_summary_df(*_cur(spark, raw_root, "branches", "accounts", "loans", "employees"))


def employee_headcount_by_branch_df(employees: DataFrame) -> DataFrame:
    return (
        employees.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id", norm("role").alias("role"))
        .agg(F.count(F.lit(1)).alias("headcount"), F.sum("salary").cast(SUM28).alias("total_salary"))
    )


def employee_headcount_by_branch(spark: SparkSession, raw_root: str) -> DataFrame:
    """Headcount and payroll per branch and role."""
    return employee_headcount_by_branch_df(*_cur(spark, raw_root, "employees"))


def branch_txn_volume_rollup_df(
    branches: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    per_account = (
        transactions.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s"))
    )
    per_branch = (
        per_account.join(accounts.select("account_id", "branch_id"), "account_id")
        .groupBy("branch_id")
        .agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    )
    located = per_branch.join(
        branches.select("branch_id", norm("state").alias("state")), "branch_id"
    )
    # A row that stands for no posting, so that the grand total exists also when nothing matches.
    nothing = branches.sparkSession.range(1).select(
        *(F.lit(None).cast(located.schema[c].dataType).alias(c) for c in ("branch_id", "s", "state")), F.lit(0).alias("n")
    )
    rolled = located.unionByName(nothing).rollup("state", "branch_id").agg(
        F.sum("n").cast("bigint").alias("txn_count"),
        F.sum("s").cast(SUM28).alias("total_amount"),
        F.grouping_id().alias("gid"),
    ).where("gid = 3 OR txn_count > 0")
    level = F.when(F.col("gid") == 0, "branch").when(F.col("gid") == 1, "state").otherwise("all")
    return rolled.select(level.alias("level"), "state", "branch_id", "txn_count", "total_amount")


def branch_txn_volume_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Transaction volume per branch, with subtotals per state and a grand total."""
    return branch_txn_volume_rollup_df(*_cur(spark, raw_root, "branches", "accounts", "transactions"))


# ---------------------------------------------------------------- loans


def loan_portfolio_by_type_df(loans: DataFrame) -> DataFrame:
    return loans.groupBy(norm("loan_type").alias("loan_type"), norm("status").alias("status")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum("loan_amount").cast(SUM28).alias("total_amount"),
        F.avg(F.col("interest_rate").cast("double")).alias("avg_interest_rate"),
        F.avg(F.col("term_months").cast("double")).alias("avg_term_months"),
    )


def loan_portfolio_by_type(spark: SparkSession, raw_root: str) -> DataFrame:
    """Loan count, volume, average rate and term per loan type and status."""
    return loan_portfolio_by_type_df(*_cur(spark, raw_root, "loans"))


def loan_repayment_status_df(loans: DataFrame, payments: DataFrame) -> DataFrame:
    paid = payments.where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("amount_paid").alias("total_paid"),
        F.sum("principal_component").alias("principal_paid"),
        F.sum("interest_component").alias("interest_paid"),
        F.count_if(F.coalesce(F.col("late_payment_flag"), F.lit(False))).alias("late_count"),
        F.max("payment_date").alias("last_payment_date"),
    )
    out = loans.select("loan_id", "customer_id", "loan_amount").join(paid, "loan_id", "left")
    principal = F.coalesce(F.col("principal_paid").cast(SUM28), _zero())
    return out.select(
        "loan_id",
        "customer_id",
        "loan_amount",
        F.coalesce(F.col("payment_count"), F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce(F.col("total_paid").cast(SUM28), _zero()).alias("total_paid"),
        principal.alias("principal_paid"),
        F.coalesce(F.col("interest_paid").cast(SUM28), _zero()).alias("interest_paid"),
        F.coalesce(F.col("late_count"), F.lit(0)).cast("bigint").alias("late_count"),
        "last_payment_date",
        (F.col("loan_amount") - principal).alias("outstanding_principal"),
    )


def loan_repayment_status(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per loan: paid in total, principal and interest, late count and principal outstanding."""
    return loan_repayment_status_df(*_cur(spark, raw_root, "loans", "loan_payments"))


def late_payment_rate_by_loan_type_df(loans: DataFrame, payments: DataFrame) -> DataFrame:
    per_loan = (
        payments.where(F.col("late_payment_flag").isNotNull() & F.col("loan_id").isNotNull())
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("late_payment_flag").alias("late"))
    )
    out = (
        per_loan.join(loans.select("loan_id", norm("loan_type").alias("loan_type")), "loan_id")
        .groupBy("loan_type")
        .agg(F.sum("n").cast("bigint").alias("payments"), F.sum("late").cast("bigint").alias("late_payments"))
    )
    return out.withColumn("late_rate", F.col("late_payments") / F.col("payments"))


def late_payment_rate_by_loan_type(spark: SparkSession, raw_root: str) -> DataFrame:
    """Share of loan payments recorded late, per loan type."""
    return late_payment_rate_by_loan_type_df(*_cur(spark, raw_root, "loans", "loan_payments"))


def loan_amortization_schedule_df(loans: DataFrame) -> DataFrame:
    """Level monthly instalment schedule, in closed form per instalment.

    With monthly rate r and instalment A, the opening balance of instalment k
    is ``P(1+r)^(k-1) - A((1+r)^(k-1) - 1)/r`` (``P - (k-1)A`` when r = 0), so
    every row is computed independently after one explode: no sequential loop.
    """
    eligible = loans.where(
        (F.col("loan_amount") > 0)
        & (F.col("term_months") > 0)
        & F.col("interest_rate").isNotNull()
        & (F.col("interest_rate") >= 0)
    ).select(
        "loan_id",
        "start_date",
        F.col("loan_amount").cast("double").alias("p"),
        F.col("term_months").alias("n"),
        (F.col("interest_rate").cast("double") / 1200.0).alias("r"),
    )
    p, n, r = F.col("p"), F.col("n"), F.col("r")
    instalment = F.when(r == 0, p / n).otherwise(p * r / (1 - F.pow(1 + r, -n)))
    rows = eligible.withColumn("a", instalment).withColumn(
        "instalment_no", F.explode(F.sequence(F.lit(1), n))
    )
    k, a = F.col("instalment_no"), F.col("a")
    growth = F.pow(1 + r, k - 1)
    opening = F.when(r == 0, p - (k - 1) * a).otherwise(p * growth - a * (growth - 1) / r)
    interest = r * F.col("opening_balance")
    return (
        rows.withColumn("opening_balance", opening)
        .select(
            "loan_id",
            k.cast("int").alias("instalment_no"),
            F.add_months("start_date", k).alias("due_date"),
            "opening_balance",
            a.alias("instalment"),
            interest.alias("interest"),
            (a - interest).alias("principal"),
        )
    )


def loan_amortization_schedule(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each loan expanded into its level monthly instalments with interest and principal."""
    return loan_amortization_schedule_df(*_cur(spark, raw_root, "loans"))


def missed_instalments_df(loans: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Instalments due by ``as_of`` that fewer payments than their number had covered by the due date.

    Instalment k of a loan is due k months after its start (as in the
    amortization schedule). It is missed when the loan has fewer than k
    recorded payments dated on or before that due date. Due dates and
    payments are merged into one ordered event list per loan, and a running
    count of payments gives each due date its count: an as-of comparison
    with one window per loan, which never holds more than the loan's term
    plus its payments.
    """
    eligible = loans.where(
        (F.col("loan_amount") > 0)
        & (F.col("term_months") > 0)
        & F.col("interest_rate").isNotNull()
        & (F.col("interest_rate") >= 0)
        & F.col("start_date").isNotNull()
    )
    dues = (
        eligible.select("loan_id", "start_date", F.explode(F.sequence(F.lit(1), F.col("term_months"))).alias("k"))
        .withColumn("day", F.add_months("start_date", F.col("k")))
        .where(F.col("day") <= F.lit(as_of))
        .select("loan_id", "day", F.lit(1).alias("kind"), "k")
    )
    paid = payments.where(F.col("loan_id").isNotNull() & F.col("payment_date").isNotNull()).select(
        "loan_id", F.col("payment_date").alias("day"), F.lit(0).alias("kind"), F.lit(None).cast("int").alias("k")
    )
    w = Window.partitionBy("loan_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = dues.unionByName(paid).withColumn("paid_by_due", F.sum(1 - F.col("kind")).over(w))
    return counted.where((F.col("kind") == 1) & (F.col("paid_by_due") < F.col("k"))).select(
        "loan_id",
        F.col("k").cast("int").alias("instalment_no"),
        F.col("day").alias("due_date"),
        F.col("paid_by_due").cast("bigint").alias("paid_by_due"),
        (F.col("k") - F.col("paid_by_due")).cast("bigint").alias("shortfall"),
    )


def loan_delinquency_buckets_df(loans: DataFrame, payments: DataFrame, as_of: dt.date) -> DataFrame:
    """Per scheduled loan: its oldest instalment still unpaid on ``as_of``, days past due and bucket.

    Each recorded payment up to ``as_of`` settles the oldest open instalment, so
    a loan that paid late but caught up is CURRENT, and with p payments the
    oldest unpaid instalment is number p + 1. Its due date and the number of
    instalments due follow from the loan's start date, without listing the
    schedule. Closed loans owe nothing and have a bucket of their own. Loans
    without a schedule (positive amount and term, a rate, a start date) are
    left out.
    """
    paid = (
        payments.where(F.col("loan_id").isNotNull() & (F.col("payment_date") <= F.lit(as_of)))
        .groupBy("loan_id")
        .agg(F.count(F.lit(1)).alias("paid"))
    )
    scheduled = loans.where(
        (F.col("loan_amount") > 0)
        & (F.col("term_months") > 0)
        & F.col("interest_rate").isNotNull()
        & (F.col("interest_rate") >= 0)
        & F.col("start_date").isNotNull()
    ).select("loan_id", "start_date", "term_months", F.coalesce(norm("status") == "CLOSED", F.lit(False)).alias("closed"))
    start = F.col("start_date")
    months = 12 * (F.lit(as_of.year) - F.year(start)) + F.lit(as_of.month) - F.month(start)
    elapsed = months - (F.add_months(start, months) > F.lit(as_of)).cast("int")
    due = F.greatest(F.least(elapsed, F.col("term_months")), F.lit(0))
    unpaid = F.greatest(due - F.coalesce(F.col("paid"), F.lit(0)), F.lit(0))
    oldest = F.when(F.col("unpaid_count") > 0, F.add_months(start, F.coalesce(F.col("paid"), F.lit(0)).cast("int") + 1))
    dpd = F.datediff(F.lit(as_of), F.col("oldest_unpaid_due"))
    bucket = (
        F.when(F.col("closed"), "CLOSED")
        .when(dpd.isNull() | (dpd <= 0), "CURRENT")
        .when(dpd <= 30, "1_30")
        .when(dpd <= 60, "31_60")
        .when(dpd <= 90, "61_90")
        .otherwise("OVER_90")
    )
    return (
        scheduled.join(paid, "loan_id", "left")
        .withColumn("unpaid_count", F.when(F.col("closed"), F.lit(0)).otherwise(unpaid).cast("bigint"))
        .withColumn("oldest_unpaid_due", oldest)
        .select("loan_id", "oldest_unpaid_due", dpd.cast("int").alias("days_past_due"), bucket.alias("bucket"), "unpaid_count")
    )


def loan_delinquency_buckets(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """Each scheduled loan's days past due on its oldest unpaid instalment, in delinquency buckets."""
    return loan_delinquency_buckets_df(*_cur(spark, raw_root, "loans", "loan_payments"), resolve_as_of(as_of))


def missed_instalments(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """Scheduled loan instalments due by as_of that the recorded payments had not covered."""
    return missed_instalments_df(*_cur(spark, raw_root, "loans", "loan_payments"), resolve_as_of(as_of))


def loan_payment_component_mismatch_df(payments: DataFrame) -> DataFrame:
    parts = F.col("principal_component") + F.col("interest_component")
    return payments.where(
        F.col("amount_paid").isNotNull()
        & F.col("principal_component").isNotNull()
        & F.col("interest_component").isNotNull()
        & (parts != F.col("amount_paid"))
    ).select(
        "payment_id",
        "loan_id",
        "amount_paid",
        parts.alias("components_sum"),
        (F.col("amount_paid") - parts).alias("difference"),
    )


def loan_payment_component_mismatch(spark: SparkSession, raw_root: str) -> DataFrame:
    """Loan payments whose principal and interest parts do not add up to the amount paid."""
    return loan_payment_component_mismatch_df(*_cur(spark, raw_root, "loan_payments"))


def loans_by_credit_band_df(customers: DataFrame, loans: DataFrame) -> DataFrame:
    per_customer = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("loan_amount").alias("s"),
        F.count_if(norm("status").isin("DEFAULTED", "WRITTEN OFF")).alias("d"),
    )
    score = F.col("credit_score")
    band = (
        F.when(score.between(300, 579), "POOR")
        .when(score.between(580, 669), "FAIR")
        .when(score.between(670, 739), "GOOD")
        .when(score.between(740, 799), "VERY_GOOD")
        .when(score.between(800, 900), "EXCELLENT")
        .otherwise("UNKNOWN")
    )
    joined = per_customer.join(customers.select("customer_id", "credit_score"), "customer_id", "left")
    return joined.groupBy(band.alias("credit_band")).agg(
        F.sum("n").cast("bigint").alias("loan_count"),
        F.sum("s").cast(SUM28).alias("total_amount"),
        F.sum("d").cast("bigint").alias("defaulted_count"),
    )


def loans_by_credit_band(spark: SparkSession, raw_root: str) -> DataFrame:
    """Loan volume and defaults per borrower credit-score band."""
    return loans_by_credit_band_df(*_cur(spark, raw_root, "customers", "loans"))


# ---------------------------------------------------------------- cards


def card_spend_by_category_month_df(card_txns: DataFrame) -> DataFrame:
    fraud = F.coalesce(F.col("is_fraud"), F.lit(False))
    return (
        card_txns.where(F.col("txn_date").isNotNull())
        .groupBy(norm("merchant_category").alias("merchant_category"), month_start("txn_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.sum("amount").cast(SUM28).alias("total_amount"),
            F.count_if(fraud).alias("fraud_count"),
            F.coalesce(F.sum(F.when(fraud, F.col("amount"))).cast(SUM28), _zero()).alias("fraud_amount"),
        )
    )


def card_spend_by_category_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Card spend and confirmed fraud per merchant category and month."""
    return card_spend_by_category_month_df(*_cur(spark, raw_root, "card_transactions"))


def card_fraud_rate_by_card_type_df(cards: DataFrame, card_txns: DataFrame) -> DataFrame:
    per_card = (
        card_txns.where(F.col("is_fraud").isNotNull() & F.col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("f"))
    )
    out = (
        per_card.join(cards.select("card_id", norm("card_type").alias("card_type")), "card_id")
        .groupBy("card_type")
        .agg(F.sum("n").cast("bigint").alias("txn_count"), F.sum("f").cast("bigint").alias("fraud_count"))
    )
    return out.withColumn("fraud_rate", F.col("fraud_count") / F.col("txn_count"))


def card_fraud_rate_by_card_type(spark: SparkSession, raw_root: str) -> DataFrame:
    """Confirmed fraud rate of card purchases per card type."""
    return card_fraud_rate_by_card_type_df(*_cur(spark, raw_root, "cards", "card_transactions"))


def card_monthly_utilization_df(cards: DataFrame, card_txns: DataFrame) -> DataFrame:
    credit_cards = cards.where(norm("card_type") == "CREDIT").select("card_id", "credit_limit")
    spend = (
        card_txns.where(F.col("txn_date").isNotNull() & F.col("amount").isNotNull())
        .groupBy("card_id", month_start("txn_date").alias("month"))
        .agg(F.sum("amount").cast(SUM28).alias("spend"))
    )
    limit = F.col("credit_limit")
    return spend.join(credit_cards, "card_id").select(
        "card_id",
        "month",
        "spend",
        "credit_limit",
        F.when(limit > 0, F.col("spend").cast("double") / limit.cast("double")).alias("utilization"),
    )


def card_monthly_utilization(spark: SparkSession, raw_root: str) -> DataFrame:
    """Monthly spend of each credit card against its credit limit."""
    return card_monthly_utilization_df(*_cur(spark, raw_root, "cards", "card_transactions"))


def top_card_categories_per_customer_df(cards: DataFrame, card_txns: DataFrame, top: int = 3) -> DataFrame:
    per_card = (
        card_txns.where(F.col("amount").isNotNull() & F.col("merchant_category").isNotNull())
        .groupBy("card_id", norm("merchant_category").alias("merchant_category"))
        .agg(F.sum("amount").alias("s"))
    )
    holders = cards.where(F.col("customer_id").isNotNull()).select("card_id", "customer_id")
    per_customer = (
        per_card.join(holders, "card_id")
        .groupBy("customer_id", "merchant_category")
        .agg(F.sum("s").cast(SUM28).alias("spend"))
    )
    w = Window.partitionBy("customer_id").orderBy(F.col("spend").desc(), F.col("merchant_category").asc())
    return (
        per_customer.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("customer_id", "rank", "merchant_category", "spend")
    )


def top_card_categories_per_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each customer's three merchant categories with the largest card spend."""
    return top_card_categories_per_customer_df(*_cur(spark, raw_root, "cards", "card_transactions"))


def expired_active_cards_df(cards: DataFrame, as_of: dt.date) -> DataFrame:
    return cards.where(
        (norm("status") == "ACTIVE") & F.col("expiry_date").isNotNull() & (F.col("expiry_date") < F.lit(as_of))
    ).select(
        "card_id",
        "customer_id",
        "expiry_date",
        F.datediff(F.lit(as_of), F.col("expiry_date")).cast("int").alias("days_past_expiry"),
    )


def expired_active_cards(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """Cards still marked active although their expiry date has passed."""
    return expired_active_cards_df(*_cur(spark, raw_root, "cards"), resolve_as_of(as_of))


def rolling_30d_card_spend_df(card_txns: DataFrame, days: int = 30) -> DataFrame:
    """Each purchase with its card's spend and count over the ``days`` days ending that day.

    The window runs over per-card daily totals (a few thousand rows even for
    the corporate card), and purchases pick up their day's figure by an
    equi-join on (card_id, txn_date).
    """
    base = card_txns.where(
        F.col("card_id").isNotNull() & F.col("txn_date").isNotNull() & F.col("amount").isNotNull()
    )
    daily = base.groupBy("card_id", "txn_date").agg(
        F.sum("amount").alias("day_spend"), F.count(F.lit(1)).alias("day_count")
    )
    day_no = F.datediff(F.col("txn_date"), F.lit(dt.date(1970, 1, 1)))
    w = Window.partitionBy("card_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    rolling = daily.select(
        "card_id",
        "txn_date",
        F.sum("day_spend").over(w).cast(SUM28).alias("spend_30d"),
        F.sum("day_count").over(w).cast("bigint").alias("txn_count_30d"),
    )
    return base.select("card_txn_id", "card_id", "txn_date").join(rolling, ["card_id", "txn_date"]).select(
        "card_txn_id", "card_id", "txn_date", "spend_30d", "txn_count_30d"
    )


def rolling_30d_card_spend(spark: SparkSession, raw_root: str) -> DataFrame:
    """For each card purchase, the card's spend and purchase count over the last 30 days."""
    return rolling_30d_card_spend_df(*_cur(spark, raw_root, "card_transactions"))


# ---------------------------------------------------------------- customers


def customer_360_df(
    customers: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    loans: DataFrame,
    tickets: DataFrame,
    transactions: DataFrame,
) -> DataFrame:
    txn_per_account = (
        transactions.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    acc = (
        accounts.join(txn_per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("account_count"),
            F.count_if(norm("status") == "ACTIVE").alias("active_account_count"),
            F.sum("balance").alias("total_balance"),
            F.sum("n").alias("txn_count"),
        )
    )
    crd = cards.groupBy("customer_id").agg(F.count(F.lit(1)).alias("card_count"))
    lns = loans.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("loan_amount").alias("total_loan_amount")
    )
    tks = (
        tickets.where(F.col("date_resolved").isNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("open_tickets"))
    )
    out = (
        customers.select("customer_id")
        .join(acc, "customer_id", "left")
        .join(crd, "customer_id", "left")
        .join(lns, "customer_id", "left")
        .join(tks, "customer_id", "left")
    )
    return out.select(
        "customer_id",
        _count0("account_count"),
        _count0("active_account_count"),
        _sum0("total_balance"),
        _count0("card_count"),
        _count0("loan_count"),
        _sum0("total_loan_amount"),
        _count0("open_tickets"),
        _count0("txn_count"),
    )


def customer_360(spark: SparkSession, raw_root: str) -> DataFrame:
    """One wide row per customer: accounts, cards, loans, open tickets and transactions."""
    return customer_360_df(
        *_cur(spark, raw_root, "customers", "accounts", "cards", "loans", "support_tickets", "transactions")
    )


def customer_age_income_bands_df(customers: DataFrame, as_of: dt.date) -> DataFrame:
    dob = F.col("date_of_birth")
    asof = F.lit(as_of)
    not_yet = (F.month(asof) < F.month(dob)) | (
        (F.month(asof) == F.month(dob)) & (F.dayofmonth(asof) < F.dayofmonth(dob))
    )
    age = F.year(asof) - F.year(dob) - F.when(not_yet, 1).otherwise(0)
    band = (
        F.when(dob.isNull() | (dob > asof), "UNKNOWN")
        .when(age < 25, "UNDER_25")
        .when(age < 35, "25_34")
        .when(age < 45, "35_44")
        .when(age < 55, "45_54")
        .when(age < 65, "55_64")
        .otherwise("65_PLUS")
    )
    score = F.col("credit_score")
    return customers.groupBy(band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(F.col("annual_income").cast("double")).alias("avg_income"),
        F.avg(F.when(score.between(300, 900), score.cast("double"))).alias("avg_credit_score"),
    )


def customer_age_income_bands(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """Customer count, average income and average valid credit score per age band."""
    return customer_age_income_bands_df(*_cur(spark, raw_root, "customers"), resolve_as_of(as_of))


# ---------------------------------------------------------------- tickets


def ticket_resolution_stats_df(tickets: DataFrame) -> DataFrame:
    opened, resolved = F.col("date_opened"), F.col("date_resolved")
    is_resolved = opened.isNotNull() & resolved.isNotNull() & (resolved >= opened)
    score = F.col("satisfaction_score")
    return tickets.groupBy(norm("issue_type").alias("issue_type")).agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(is_resolved).alias("resolved_count"),
        F.avg(F.when(is_resolved, F.datediff(resolved, opened).cast("double"))).alias("avg_days_to_resolve"),
        F.avg(F.when(score.between(1, 5), score.cast("double"))).alias("avg_satisfaction"),
    )


def ticket_resolution_stats(spark: SparkSession, raw_root: str) -> DataFrame:
    """Volume, resolution rate, time to resolve and satisfaction per issue type."""
    return ticket_resolution_stats_df(*_cur(spark, raw_root, "support_tickets"))


def ticket_backlog_by_month_df(tickets: DataFrame, as_of: dt.date) -> DataFrame:
    """Tickets open at each month end, from +1/-1 events per month and a running sum.

    A ticket is open at the end of every month from the month it was opened up
    to the month before it was resolved; so it adds +1 in its opening month and
    -1 in its resolution month (only when that month is later). The running sum
    is taken over one row per month, never over tickets.
    """
    base = tickets.where(F.col("date_opened").isNotNull() & (F.col("date_opened") <= F.lit(as_of)))
    opened_m = month_start("date_opened")
    resolved_m = month_start("date_resolved")
    open_ev = F.struct(opened_m.alias("m"), F.lit(1).alias("d"))
    close_ev = F.struct(resolved_m.alias("m"), F.lit(-1).alias("d"))
    # Resolved in or before its opening month: never open at a month end.
    events = base.select(
        F.explode(
            F.when(F.col("date_resolved").isNull(), F.array(open_ev))
            .when(resolved_m > opened_m, F.array(open_ev, close_ev))
            .otherwise(F.array().cast("array<struct<m:date,d:int>>"))
        ).alias("e")
    )
    deltas = events.groupBy(F.col("e.m").alias("m")).agg(F.sum("e.d").alias("d"))
    bounds = base.agg(F.min(opened_m).alias("lo"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.trunc(F.lit(as_of), "month"), F.expr("INTERVAL 1 MONTH"))).alias("m")
    )
    series = months.join(deltas, "m", "left").withColumn("d", F.coalesce(F.col("d"), F.lit(0)))
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        F.last_day("m").alias("month_end"), F.sum("d").over(w).cast("bigint").alias("open_tickets")
    )


def ticket_backlog_by_month(spark: SparkSession, raw_root: str, as_of=None) -> DataFrame:
    """Number of support tickets still open at the end of each month."""
    return ticket_backlog_by_month_df(*_cur(spark, raw_root, "support_tickets"), resolve_as_of(as_of))


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect) stating what each report returns over views
# named like the raw tables; tests compare the reports with it. as_of is today.

_CREDIT_SQL = "('DEPOSIT', 'INTEREST CREDIT', 'TRANSFER IN')"
_DEBIT_SQL = "('WITHDRAWAL', 'FEE DEBIT', 'TRANSFER OUT')"
_TYPE = norm_sql("t.txn_type")
_SIGNED = (
    f"CASE WHEN {_TYPE} IN {_CREDIT_SQL} THEN t.amount "
    f"WHEN {_TYPE} IN {_DEBIT_SQL} THEN -t.amount ELSE CAST(0 AS DECIMAL(18,2)) END"
)

CUSTOMER_MONTHLY_ACTIVITY_SQL = with_current("transactions", "accounts") + f"""
SELECT a.customer_id,
       CAST(date_trunc('month', t.txn_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS txn_count,
       CAST(coalesce(sum(t.amount) FILTER (WHERE {_TYPE} IN {_CREDIT_SQL}), 0) AS DECIMAL(28,2)) AS credit_amount,
       CAST(coalesce(sum(t.amount) FILTER (WHERE {_TYPE} IN {_DEBIT_SQL}), 0) AS DECIMAL(28,2)) AS debit_amount,
       CAST(coalesce(sum(t.amount) FILTER (WHERE {_TYPE} IN {_CREDIT_SQL}), 0)
          - coalesce(sum(t.amount) FILTER (WHERE {_TYPE} IN {_DEBIT_SQL}), 0) AS DECIMAL(28,2)) AS net_amount
FROM transactions_c t JOIN accounts_c a ON t.account_id = a.account_id
WHERE t.txn_date IS NOT NULL AND a.customer_id IS NOT NULL
GROUP BY 1, 2
"""

ACCOUNT_RUNNING_BALANCE_SQL = with_current("transactions") + f"""
SELECT transaction_id, account_id, CAST(txn_date AS TIMESTAMP) AS txn_date, signed_amount,
       CAST(sum(signed_amount) OVER (PARTITION BY account_id ORDER BY txn_date, transaction_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_net
FROM (SELECT t.*, CAST({_SIGNED} AS DECIMAL(18,2)) AS signed_amount FROM transactions_c t
      WHERE t.account_id IS NOT NULL AND t.txn_date IS NOT NULL AND t.amount IS NOT NULL)
"""

ACCOUNT_BALANCE_RECONCILIATION_SQL = with_current("accounts", "transactions") + f"""
, f AS (
  SELECT t.account_id, count(*) AS n, sum({_SIGNED}) FILTER (WHERE t.amount IS NOT NULL) AS flow
  FROM transactions_c t GROUP BY 1
)
SELECT a.account_id, a.balance,
       CAST(coalesce(f.flow, 0) AS DECIMAL(28,2)) AS net_flow,
       CAST(a.balance - coalesce(f.flow, 0) AS DECIMAL(29,2)) AS difference,
       CAST(coalesce(f.n, 0) AS BIGINT) AS txn_count
FROM accounts_c a LEFT JOIN f ON f.account_id = a.account_id
"""

TOP_CUSTOMERS_BY_VOLUME_SQL = with_current("accounts", "transactions") + """
, c AS (
  SELECT a.customer_id, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount, count(*) AS txn_count
  FROM transactions_c t JOIN accounts_c a ON t.account_id = a.account_id
  WHERE t.amount IS NOT NULL AND a.customer_id IS NOT NULL
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank,
       customer_id, total_amount, CAST(txn_count AS BIGINT) AS txn_count
FROM c QUALIFY rank <= 100
"""

DORMANT_ACCOUNTS_SQL = with_current("accounts", "transactions") + f"""
, l AS (
  SELECT account_id, max(txn_date) AS last_txn_date FROM transactions_c
  WHERE CAST(txn_date AS DATE) <= current_date GROUP BY 1
)
SELECT a.account_id, a.customer_id, CAST(l.last_txn_date AS TIMESTAMP) AS last_txn_date,
       CAST(current_date - CAST(l.last_txn_date AS DATE) AS INTEGER) AS days_inactive
FROM accounts_c a LEFT JOIN l ON l.account_id = a.account_id
WHERE {norm_sql("a.status")} = 'ACTIVE'
  AND (l.last_txn_date IS NULL OR CAST(l.last_txn_date AS DATE) < current_date - 365)
"""

LARGE_CASH_TRANSACTION_REPORT_SQL = with_current("accounts", "transactions") + f"""
, d AS (
  SELECT t.account_id, CAST(t.txn_date AS DATE) AS day,
         CAST(coalesce(sum(t.amount) FILTER (WHERE {_TYPE} = 'DEPOSIT'), 0) AS DECIMAL(28,2)) AS cash_in,
         CAST(coalesce(sum(t.amount) FILTER (WHERE {_TYPE} = 'WITHDRAWAL'), 0) AS DECIMAL(28,2)) AS cash_out
  FROM transactions_c t
  WHERE t.account_id IS NOT NULL AND t.txn_date IS NOT NULL AND t.amount IS NOT NULL
    AND {norm_sql("t.channel")} IN ('ATM', 'BRANCH') AND {_TYPE} IN ('DEPOSIT', 'WITHDRAWAL')
  GROUP BY 1, 2
)
SELECT d.account_id, a.customer_id, d.day, d.cash_in, d.cash_out,
       CAST(d.cash_in + d.cash_out AS DECIMAL(29,2)) AS total
FROM d LEFT JOIN accounts_c a ON a.account_id = d.account_id
WHERE d.cash_in + d.cash_out > 10000.00
"""

CHANNEL_MIX_BY_MONTH_SQL = with_current("transactions") + f"""
, g AS (
  SELECT CAST(date_trunc('month', txn_date) AS DATE) AS month, {norm_sql("channel")} AS channel,
         count(*) AS txn_count, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
  FROM transactions_c WHERE txn_date IS NOT NULL GROUP BY 1, 2
)
SELECT month, channel, CAST(txn_count AS BIGINT) AS txn_count, total_amount,
       txn_count / sum(txn_count) OVER (PARTITION BY month) AS share
FROM g
"""

TRANSACTION_AMOUNT_OUTLIERS_SQL = with_current("transactions") + """
, b AS (SELECT * FROM transactions_c WHERE account_id IS NOT NULL AND amount IS NOT NULL),
s AS (
  SELECT account_id, avg(CAST(amount AS DOUBLE)) AS m, stddev_pop(CAST(amount AS DOUBLE)) AS sd
  FROM b GROUP BY 1 HAVING count(*) >= 10
)
SELECT b.transaction_id, b.account_id, b.amount, s.m AS account_mean, s.sd AS account_stddev
FROM b JOIN s ON s.account_id = b.account_id
WHERE CAST(b.amount AS DOUBLE) > s.m + 3 * s.sd
"""

CUSTOMER_COHORT_ACTIVITY_SQL = with_current("accounts", "transactions") + """
, act AS (
  SELECT DISTINCT a.customer_id, CAST(date_trunc('month', t.txn_date) AS DATE) AS month
  FROM transactions_c t JOIN accounts_c a ON t.account_id = a.account_id
  WHERE CAST(t.txn_date AS DATE) <= current_date AND a.customer_id IS NOT NULL
),
coh AS (SELECT customer_id, min(month) AS cohort_month FROM act GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month,
       CAST(datediff('month', coh.cohort_month, act.month) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS active_customers,
       CAST(any_value(size.cohort_size) AS BIGINT) AS cohort_size
FROM act JOIN coh USING (customer_id) JOIN size USING (cohort_month)
GROUP BY 1, 2
"""

BRANCH_PORTFOLIO_SUMMARY_SQL = with_current("branches", "accounts", "loans", "employees") + f"""
, a AS (SELECT branch_id, count(*) AS n, count(*) FILTER (WHERE {norm_sql("status")} = 'ACTIVE') AS act,
               sum(balance) AS bal FROM accounts_c GROUP BY 1),
l AS (SELECT branch_id, count(*) AS n, sum(loan_amount) AS amt FROM loans_c GROUP BY 1),
e AS (SELECT branch_id, count(*) AS n FROM employees_c GROUP BY 1)
SELECT b.branch_id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS account_count,
       CAST(coalesce(a.act, 0) AS BIGINT) AS active_accounts,
       CAST(coalesce(a.bal, 0) AS DECIMAL(28,2)) AS total_balance,
       CAST(coalesce(l.n, 0) AS BIGINT) AS loan_count,
       CAST(coalesce(l.amt, 0) AS DECIMAL(28,2)) AS total_loan_amount,
       CAST(coalesce(e.n, 0) AS BIGINT) AS employee_count
FROM branches_c b
LEFT JOIN a ON a.branch_id = b.branch_id
LEFT JOIN l ON l.branch_id = b.branch_id
LEFT JOIN e ON e.branch_id = b.branch_id
"""

EMPLOYEE_HEADCOUNT_BY_BRANCH_SQL = with_current("employees") + f"""
SELECT branch_id, {norm_sql("role")} AS role, CAST(count(*) AS BIGINT) AS headcount,
       CAST(sum(salary) AS DECIMAL(28,2)) AS total_salary
FROM employees_c WHERE branch_id IS NOT NULL GROUP BY 1, 2
"""

BRANCH_TXN_VOLUME_ROLLUP_SQL = with_current("branches", "accounts", "transactions") + f"""
, j AS (
  SELECT {norm_sql("b.state")} AS state, b.branch_id, t.amount
  FROM transactions_c t JOIN accounts_c a ON t.account_id = a.account_id
  JOIN branches_c b ON b.branch_id = a.branch_id
)
SELECT CASE grouping_id(state, branch_id) WHEN 0 THEN 'branch' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, branch_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM j GROUP BY ROLLUP (state, branch_id)
"""

LOAN_PORTFOLIO_BY_TYPE_SQL = with_current("loans") + f"""
SELECT {norm_sql("loan_type")} AS loan_type, {norm_sql("status")} AS status,
       CAST(count(*) AS BIGINT) AS loan_count, CAST(sum(loan_amount) AS DECIMAL(28,2)) AS total_amount,
       avg(CAST(interest_rate AS DOUBLE)) AS avg_interest_rate,
       avg(CAST(term_months AS DOUBLE)) AS avg_term_months
FROM loans_c GROUP BY 1, 2
"""

LOAN_REPAYMENT_STATUS_SQL = with_current("loans", "loan_payments") + """
, p AS (
  SELECT loan_id, count(*) AS n, sum(amount_paid) AS tp, sum(principal_component) AS pp,
         sum(interest_component) AS ip, count(*) FILTER (WHERE late_payment_flag) AS late,
         max(payment_date) AS last_date
  FROM loan_payments_c GROUP BY 1
)
SELECT l.loan_id, l.customer_id, l.loan_amount,
       CAST(coalesce(p.n, 0) AS BIGINT) AS payment_count,
       CAST(coalesce(p.tp, 0) AS DECIMAL(28,2)) AS total_paid,
       CAST(coalesce(p.pp, 0) AS DECIMAL(28,2)) AS principal_paid,
       CAST(coalesce(p.ip, 0) AS DECIMAL(28,2)) AS interest_paid,
       CAST(coalesce(p.late, 0) AS BIGINT) AS late_count,
       p.last_date AS last_payment_date,
       CAST(l.loan_amount - coalesce(p.pp, 0) AS DECIMAL(29,2)) AS outstanding_principal
FROM loans_c l LEFT JOIN p ON p.loan_id = l.loan_id
"""

LATE_PAYMENT_RATE_BY_LOAN_TYPE_SQL = with_current("loans", "loan_payments") + f"""
SELECT {norm_sql("l.loan_type")} AS loan_type, CAST(count(*) AS BIGINT) AS payments,
       CAST(count(*) FILTER (WHERE p.late_payment_flag) AS BIGINT) AS late_payments,
       count(*) FILTER (WHERE p.late_payment_flag) / count(*) AS late_rate
FROM loan_payments_c p JOIN loans_c l ON l.loan_id = p.loan_id
WHERE p.late_payment_flag IS NOT NULL
GROUP BY 1
"""

LOAN_AMORTIZATION_SCHEDULE_SQL = with_current("loans") + """
, e AS (
  SELECT loan_id, start_date, CAST(loan_amount AS DOUBLE) AS p, term_months AS n,
         CAST(interest_rate AS DOUBLE) / 1200.0 AS r
  FROM loans_c WHERE loan_amount > 0 AND term_months > 0 AND interest_rate >= 0
),
a AS (SELECT *, CASE WHEN r = 0 THEN p / n ELSE p * r / (1 - pow(1 + r, -n)) END AS a FROM e),
k AS (SELECT a.*, CAST(k.k AS INTEGER) AS k FROM a, range(1, a.n + 1) AS k(k)),
b AS (
  SELECT *, CASE WHEN r = 0 THEN p - (k - 1) * a
                 ELSE p * pow(1 + r, k - 1) - a * (pow(1 + r, k - 1) - 1) / r END AS ob
  FROM k
)
SELECT loan_id, k AS instalment_no, CAST(start_date + to_months(k) AS DATE) AS due_date,
       ob AS opening_balance, a AS instalment, r * ob AS interest, a - r * ob AS principal
FROM b
"""

LOAN_PAYMENT_COMPONENT_MISMATCH_SQL = with_current("loan_payments") + """
SELECT payment_id, loan_id, amount_paid,
       CAST(principal_component + interest_component AS DECIMAL(19,2)) AS components_sum,
       CAST(amount_paid - (principal_component + interest_component) AS DECIMAL(20,2)) AS difference
FROM loan_payments_c
WHERE amount_paid IS NOT NULL AND principal_component IS NOT NULL AND interest_component IS NOT NULL
  AND principal_component + interest_component <> amount_paid
"""

LOANS_BY_CREDIT_BAND_SQL = with_current("customers", "loans") + f"""
SELECT CASE WHEN c.credit_score BETWEEN 300 AND 579 THEN 'POOR'
            WHEN c.credit_score BETWEEN 580 AND 669 THEN 'FAIR'
            WHEN c.credit_score BETWEEN 670 AND 739 THEN 'GOOD'
            WHEN c.credit_score BETWEEN 740 AND 799 THEN 'VERY_GOOD'
            WHEN c.credit_score BETWEEN 800 AND 900 THEN 'EXCELLENT'
            ELSE 'UNKNOWN' END AS credit_band,
       CAST(count(*) AS BIGINT) AS loan_count,
       CAST(sum(l.loan_amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE {norm_sql("l.status")} IN ('DEFAULTED', 'WRITTEN OFF')) AS BIGINT) AS defaulted_count
FROM loans_c l LEFT JOIN customers_c c ON c.customer_id = l.customer_id
GROUP BY 1
"""

CARD_SPEND_BY_CATEGORY_MONTH_SQL = with_current("card_transactions") + f"""
SELECT {norm_sql("merchant_category")} AS merchant_category,
       CAST(date_trunc('month', txn_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(count(*) FILTER (WHERE is_fraud) AS BIGINT) AS fraud_count,
       CAST(coalesce(sum(amount) FILTER (WHERE is_fraud), 0) AS DECIMAL(28,2)) AS fraud_amount
FROM card_transactions_c WHERE txn_date IS NOT NULL GROUP BY 1, 2
"""

CARD_FRAUD_RATE_BY_CARD_TYPE_SQL = with_current("cards", "card_transactions") + f"""
SELECT {norm_sql("c.card_type")} AS card_type, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(count(*) FILTER (WHERE t.is_fraud) AS BIGINT) AS fraud_count,
       count(*) FILTER (WHERE t.is_fraud) / count(*) AS fraud_rate
FROM card_transactions_c t JOIN cards_c c ON c.card_id = t.card_id
WHERE t.is_fraud IS NOT NULL GROUP BY 1
"""

CARD_MONTHLY_UTILIZATION_SQL = with_current("cards", "card_transactions") + f"""
SELECT t.card_id, CAST(date_trunc('month', t.txn_date) AS DATE) AS month,
       CAST(sum(t.amount) AS DECIMAL(28,2)) AS spend, any_value(c.credit_limit) AS credit_limit,
       CASE WHEN any_value(c.credit_limit) > 0
            THEN CAST(sum(t.amount) AS DOUBLE) / CAST(any_value(c.credit_limit) AS DOUBLE) END AS utilization
FROM card_transactions_c t JOIN cards_c c ON c.card_id = t.card_id
WHERE {norm_sql("c.card_type")} = 'CREDIT' AND t.txn_date IS NOT NULL AND t.amount IS NOT NULL
GROUP BY 1, 2
"""

TOP_CARD_CATEGORIES_PER_CUSTOMER_SQL = with_current("cards", "card_transactions") + f"""
, s AS (
  SELECT c.customer_id, {norm_sql("t.merchant_category")} AS merchant_category,
         CAST(sum(t.amount) AS DECIMAL(28,2)) AS spend
  FROM card_transactions_c t JOIN cards_c c ON c.card_id = t.card_id
  WHERE t.amount IS NOT NULL AND t.merchant_category IS NOT NULL AND c.customer_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT customer_id,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY spend DESC, merchant_category) AS INTEGER) AS rank,
       merchant_category, spend
FROM s QUALIFY rank <= 3
"""

EXPIRED_ACTIVE_CARDS_SQL = with_current("cards") + f"""
SELECT card_id, customer_id, expiry_date, CAST(current_date - expiry_date AS INTEGER) AS days_past_expiry
FROM cards_c WHERE {norm_sql("status")} = 'ACTIVE' AND expiry_date < current_date
"""

ROLLING_30D_CARD_SPEND_SQL = with_current("card_transactions") + """
, b AS (SELECT * FROM card_transactions_c WHERE card_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL)
SELECT x.card_txn_id, x.card_id, x.txn_date,
       CAST(sum(y.amount) AS DECIMAL(28,2)) AS spend_30d, CAST(count(*) AS BIGINT) AS txn_count_30d
FROM b x JOIN b y ON y.card_id = x.card_id AND y.txn_date BETWEEN x.txn_date - 29 AND x.txn_date
GROUP BY 1, 2, 3
"""

CUSTOMER_360_SQL = with_current(
    "customers", "accounts", "cards", "loans", "support_tickets", "transactions"
) + f"""
, tx AS (SELECT account_id, count(*) AS n FROM transactions_c GROUP BY 1),
a AS (SELECT a.customer_id, count(*) AS n, count(*) FILTER (WHERE {norm_sql("a.status")} = 'ACTIVE') AS act,
             sum(a.balance) AS bal, sum(tx.n) AS txn
      FROM accounts_c a LEFT JOIN tx ON tx.account_id = a.account_id GROUP BY 1),
cd AS (SELECT customer_id, count(*) AS n FROM cards_c GROUP BY 1),
l AS (SELECT customer_id, count(*) AS n, sum(loan_amount) AS amt FROM loans_c GROUP BY 1),
tk AS (SELECT customer_id, count(*) AS n FROM support_tickets_c WHERE date_resolved IS NULL GROUP BY 1)
SELECT c.customer_id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS account_count,
       CAST(coalesce(a.act, 0) AS BIGINT) AS active_account_count,
       CAST(coalesce(a.bal, 0) AS DECIMAL(28,2)) AS total_balance,
       CAST(coalesce(cd.n, 0) AS BIGINT) AS card_count,
       CAST(coalesce(l.n, 0) AS BIGINT) AS loan_count,
       CAST(coalesce(l.amt, 0) AS DECIMAL(28,2)) AS total_loan_amount,
       CAST(coalesce(tk.n, 0) AS BIGINT) AS open_tickets,
       CAST(coalesce(a.txn, 0) AS BIGINT) AS txn_count
FROM customers_c c
LEFT JOIN a ON a.customer_id = c.customer_id
LEFT JOIN cd ON cd.customer_id = c.customer_id
LEFT JOIN l ON l.customer_id = c.customer_id
LEFT JOIN tk ON tk.customer_id = c.customer_id
"""

CUSTOMER_AGE_INCOME_BANDS_SQL = with_current("customers") + """
, g AS (
  SELECT *, CASE WHEN date_of_birth IS NULL OR date_of_birth > current_date THEN NULL
                 ELSE year(current_date) - year(date_of_birth)
                      - CASE WHEN month(current_date) < month(date_of_birth)
                               OR (month(current_date) = month(date_of_birth)
                                   AND day(current_date) < day(date_of_birth)) THEN 1 ELSE 0 END
            END AS age
  FROM customers_c
)
SELECT CASE WHEN age IS NULL THEN 'UNKNOWN' WHEN age < 25 THEN 'UNDER_25' WHEN age < 35 THEN '25_34'
            WHEN age < 45 THEN '35_44' WHEN age < 55 THEN '45_54' WHEN age < 65 THEN '55_64'
            ELSE '65_PLUS' END AS age_band,
       CAST(count(*) AS BIGINT) AS customer_count,
       avg(CAST(annual_income AS DOUBLE)) AS avg_income,
       avg(CAST(credit_score AS DOUBLE)) FILTER (WHERE credit_score BETWEEN 300 AND 900) AS avg_credit_score
FROM g GROUP BY 1
"""

TICKET_RESOLUTION_STATS_SQL = with_current("support_tickets") + f"""
SELECT {norm_sql("issue_type")} AS issue_type, CAST(count(*) AS BIGINT) AS ticket_count,
       CAST(count(*) FILTER (WHERE date_resolved >= date_opened) AS BIGINT) AS resolved_count,
       avg(CAST(date_resolved - date_opened AS DOUBLE)) FILTER (WHERE date_resolved >= date_opened) AS avg_days_to_resolve,
       avg(CAST(satisfaction_score AS DOUBLE)) FILTER (WHERE satisfaction_score BETWEEN 1 AND 5) AS avg_satisfaction
FROM support_tickets_c GROUP BY 1
"""

TICKET_BACKLOG_BY_MONTH_SQL = with_current("support_tickets") + """
, t AS (SELECT * FROM support_tickets_c WHERE date_opened IS NOT NULL AND date_opened <= current_date),
m AS (
  SELECT CAST(last_day(CAST(g.m AS DATE)) AS DATE) AS month_end
  FROM (SELECT min(date_trunc('month', date_opened)) AS lo FROM t) b,
       generate_series(b.lo, date_trunc('month', current_date), INTERVAL 1 MONTH) AS g(m)
  WHERE b.lo IS NOT NULL
)
SELECT m.month_end,
       CAST((SELECT count(*) FROM t WHERE t.date_opened <= m.month_end
             AND (t.date_resolved IS NULL OR t.date_resolved > m.month_end)) AS BIGINT) AS open_tickets
FROM m
"""

MISSED_INSTALMENTS_SQL = with_current("loans", "loan_payments") + """
, l AS (
  SELECT * FROM loans_c WHERE loan_amount > 0 AND term_months > 0 AND interest_rate >= 0
    AND start_date IS NOT NULL
),
s AS (
  SELECT l.loan_id, CAST(k.k AS INTEGER) AS k, CAST(l.start_date + to_months(k.k) AS DATE) AS due
  FROM l, range(1, l.term_months + 1) AS k(k)
),
p AS (SELECT loan_id, payment_date FROM loan_payments_c WHERE loan_id IS NOT NULL AND payment_date IS NOT NULL)
SELECT s.loan_id, s.k AS instalment_no, s.due AS due_date,
       CAST(count(p.payment_date) AS BIGINT) AS paid_by_due,
       CAST(s.k - count(p.payment_date) AS BIGINT) AS shortfall
FROM s LEFT JOIN p ON p.loan_id = s.loan_id AND p.payment_date <= s.due
WHERE s.due <= current_date
GROUP BY s.loan_id, s.k, s.due
HAVING count(p.payment_date) < s.k
"""

LOAN_DELINQUENCY_BUCKETS_SQL = with_current("loans", "loan_payments") + f"""
, l AS (
  SELECT loan_id, start_date, term_months, coalesce({norm_sql("status")} = 'CLOSED', FALSE) AS closed FROM loans_c
  WHERE loan_amount > 0 AND term_months > 0 AND interest_rate >= 0 AND start_date IS NOT NULL
),
p AS (SELECT loan_id, count(*) AS paid FROM loan_payments_c WHERE payment_date <= current_date GROUP BY 1),
s AS (
  SELECT l.loan_id, CAST(l.start_date + to_months(k.k) AS DATE) AS due
  FROM l LEFT JOIN p USING (loan_id), range(1, l.term_months + 1) AS k(k)
  WHERE NOT l.closed AND k.k > coalesce(p.paid, 0)
),
m AS (SELECT loan_id, min(due) AS d, count(*) AS n FROM s WHERE due <= current_date GROUP BY 1),
j AS (SELECT l.loan_id, l.closed, m.d, m.n, CAST(current_date - m.d AS INTEGER) AS dpd FROM l LEFT JOIN m USING (loan_id))
SELECT loan_id, d AS oldest_unpaid_due, dpd AS days_past_due,
       CASE WHEN closed THEN 'CLOSED' WHEN dpd IS NULL OR dpd <= 0 THEN 'CURRENT' WHEN dpd <= 30 THEN '1_30'
            WHEN dpd <= 60 THEN '31_60' WHEN dpd <= 90 THEN '61_90' ELSE 'OVER_90' END AS bucket,
       CAST(coalesce(n, 0) AS BIGINT) AS unpaid_count
FROM j
"""
