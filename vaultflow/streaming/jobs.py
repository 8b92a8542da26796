"""Streaming jobs over the raw change feed, and the tables that they maintain.

A stream keeps an exact change log of the row that counts per id (the first to
arrive, or the newest). Tables such as ``silver.card_daily_spend`` are functions of
those rows. Each job below drains what has arrived, publishes its table and
returns it. ``start_stream`` keeps a feed running and publishes its tables anew
after every micro-batch, so one feed can serve several tables. Readers always see
a complete version.

State (checkpoint and change log) lives under ``state_dir``; restarting with the
same folder resumes where the last committed micro-batch ended. Without
``state_dir`` a fresh folder under the shared checkpoint root is used.

Derived tables (daily spend, velocity windows, account totals) are
aggregations over the exact per-id rows, reduced per (card, day) or per
account before any window is formed, so neither the corporate card nor the
payroll account lands in one oversized group.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vaultflow.functions.categories import CREDIT_TYPES, DEBIT_TYPES
from vaultflow.functions.text import norm
from vaultflow.operators.joins import hot_keys, salted_join
from vaultflow.plans.current import CURRENT_ROWS_SQL, FIRST_ROWS_SQL, norm_sql
from vaultflow.schemas import KEYS, MONEY_SUM, RAW_SCHEMAS, SILVER_AUDIT
from vaultflow.session import resolve_as_of, work_dir
from vaultflow.sources.catalog import overwrite_table
from vaultflow.streaming.first_arrival import (
    current_rows,
    ordering_struct,
    read_raw_stream,
    run_first_arrival,
    stream_folders,
)

Output = Callable[[DataFrame], DataFrame]


def _publish(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace ``silver.{table}`` with the stream's current table and return it."""
    name = f"silver.{table}"
    overwrite_table(spark, df, name, df.schema)
    return spark.table(name)


def _drain(
    spark: SparkSession,
    raw_root: str,
    table: str,
    output: str,
    rows_of: Output,
    state_dir: str | None,
    max_files_per_trigger: int | None,
    newest: bool = False,
) -> DataFrame:
    """Log all that has arrived, then publish ``output`` once."""
    schema, key = RAW_SCHEMAS[table], KEYS[table]
    changelog, checkpoint = stream_folders(spark, f"stream-{table}", state_dir)
    stream = read_raw_stream(spark, raw_root, table, schema, max_files_per_trigger)
    _, columns = ordering_struct(stream, key, newest)
    run_first_arrival(spark, stream, key, changelog, checkpoint, newest=newest)
    return _publish(spark, rows_of(current_rows(spark, changelog, key, columns, schema)), output)


def start_stream(
    spark: SparkSession,
    raw_root: str,
    table: str,
    state_dir: str,
    newest: bool = False,
    max_files_per_trigger: int | None = None,
    outputs: Mapping[str, Output] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a continuously running stream over ``table`` that keeps the ``outputs`` current.

    ``outputs`` names the tables of the silver database and the functions that
    give their rows, for example ``{"card_daily_spend": daily_spend}``. They are
    published before a micro-batch counts as done; one that stops half-way is
    repeated after a restart, with the same result. Each publication reads the
    change log, so give large feeds a trigger interval (``every="10 minutes"``).
    """
    schema, key = RAW_SCHEMAS[table], KEYS[table]
    changelog, checkpoint = stream_folders(spark, "stream", state_dir)
    stream = read_raw_stream(spark, raw_root, table, schema, max_files_per_trigger)
    _, columns = ordering_struct(stream, key, newest)

    def publish() -> None:
        for name, rows_of in (outputs or {}).items():
            _publish(spark, rows_of(current_rows(spark, changelog, key, columns, schema)), name)

    return run_first_arrival(
        spark, stream, key, changelog, checkpoint, newest=newest, available_now=False, after_batch=publish, every=every
    )


def _counted(purchases: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    return purchases.where(
        F.col("card_id").isNotNull()
        & F.col("txn_date").isNotNull()
        & F.col("amount").isNotNull()
        & (F.col("txn_date") <= F.lit(resolve_as_of(as_of)))
    )


def silver_purchases(first: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Silver card transactions from first-arrived purchases."""
    kept = _counted(first, as_of).where(F.col("is_fraud").isNotNull() & (F.col("amount") >= 0))
    return kept.select(
        "card_txn_id",
        "card_id",
        "txn_date",
        F.coalesce(F.upper(F.trim("merchant_category")), F.lit("Unknown")).alias("merchant_category"),
        "amount",
        "is_fraud",
        "updated_at",
        F.col("written_at").alias(SILVER_AUDIT),
    )


def stream_card_transactions_to_silver(
    spark: SparkSession,
    raw_root: str,
    state_dir: str | None = None,
    as_of: dt.date | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean each purchase's first-arrived version into silver.card_transactions, once per purchase."""
    return _drain(
        spark, raw_root, "card_transactions", "card_transactions", lambda first: silver_purchases(first, as_of),
        state_dir, max_files_per_trigger,
    )


def daily_spend(first: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Purchase count and spend per card and day, from first-arrived purchases."""
    return (
        _counted(first, as_of)
        .groupBy("card_id", F.col("txn_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(MONEY_SUM).alias("total_amount"))
    )


def stream_card_daily_spend(
    spark: SparkSession,
    raw_root: str,
    state_dir: str | None = None,
    as_of: dt.date | str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per card and day: purchase count and spend over first-arrived purchases."""
    return _drain(
        spark, raw_root, "card_transactions", "card_daily_spend", lambda first: daily_spend(first, as_of),
        state_dir, max_files_per_trigger,
    )


def velocity_alerts(
    first: DataFrame, as_of: dt.date | str | None = None, window_days: int = 3, min_purchases: int = 5
) -> DataFrame:
    """Windows of consecutive days with many purchases of a card.

    Purchases are reduced to per-(card, day) counts first; each day then
    contributes to the ``window_days`` windows that contain it.
    """
    starts = daily_spend(first, as_of).select(
        "card_id",
        "txn_count",
        "total_amount",
        F.explode(F.sequence(F.date_sub("day", window_days - 1), F.col("day"))).alias("window_start"),
    )
    windows = starts.groupBy("card_id", "window_start").agg(
        F.sum("txn_count").alias("txn_count"), F.sum("total_amount").cast(MONEY_SUM).alias("total_amount")
    )
    return windows.where(F.col("txn_count") >= min_purchases)


def stream_card_velocity_alerts(
    spark: SparkSession,
    raw_root: str,
    state_dir: str | None = None,
    as_of: dt.date | str | None = None,
    window_days: int = 3,
    min_purchases: int = 5,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Cards with at least ``min_purchases`` purchases within ``window_days`` consecutive days."""
    return _drain(
        spark, raw_root, "card_transactions", "card_velocity_alerts",
        lambda first: velocity_alerts(first, as_of, window_days, min_purchases), state_dir, max_files_per_trigger,
    )


def net_flow(first: DataFrame) -> DataFrame:
    """Count, credits, debits, net and last posting per account, from first-arrived transactions."""
    ttype = norm("txn_type")
    credit = F.coalesce(ttype.isin(*CREDIT_TYPES), F.lit(False))
    debit = F.coalesce(ttype.isin(*DEBIT_TYPES), F.lit(False))
    zero = F.lit(0).cast(MONEY_SUM)
    totals = (
        first.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.coalesce(F.sum(F.when(credit, F.col("amount"))).cast(MONEY_SUM), zero).alias("credit_total"),
            F.coalesce(F.sum(F.when(debit, F.col("amount"))).cast(MONEY_SUM), zero).alias("debit_total"),
            F.max("txn_date").alias("last_txn_date"),
        )
    )
    return totals.select(
        "account_id",
        "txn_count",
        "credit_total",
        "debit_total",
        (F.col("credit_total") - F.col("debit_total")).alias("net"),
        "last_txn_date",
    )


def stream_account_net_flow(
    spark: SparkSession,
    raw_root: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per account: count, credits, debits, net and last posting over first-arrived transactions."""
    return _drain(
        spark, raw_root, "transactions", "account_net_flow", net_flow, state_dir, max_files_per_trigger
    )


def current_tickets(latest: DataFrame) -> DataFrame:
    """Tickets as of their newest version."""
    return latest.select(
        "ticket_id",
        "customer_id",
        "issue_type",
        "date_opened",
        "date_resolved",
        norm("status").alias("status"),
        "satisfaction_score",
        "updated_at",
    )


def stream_ticket_latest_status(
    spark: SparkSession,
    raw_root: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Current state of every support ticket: its newest version, whatever the arrival order."""
    return _drain(
        spark, raw_root, "support_tickets", "support_tickets_current", current_tickets,
        state_dir, max_files_per_trigger, newest=True,
    )


# ---------------------------------------------------------------- two streams

CARD_VERSION = T.StructField("version", T.StructType([T.StructField("card_id", T.LongType()), T.StructField("updated_at", T.TimestampType())]))


def blocked_card_purchases(first: DataFrame, card_versions: DataFrame) -> DataFrame:
    """First-arrived purchases whose card was blocked, lost or expired when they were written.

    A card version holds until the next one is written, so a purchase meets at
    most one. Only versions that block a card are joined.
    """
    by_time = Window.partitionBy("card_id").orderBy("updated_at")
    periods = card_versions.select(
        "card_id",
        norm("status").alias("card_status"),
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(by_time).alias("valid_to"),
    ).where(F.col("card_status").isin("BLOCKED", "LOST", "EXPIRED"))
    hot = hot_keys(first.groupBy("card_id").agg(F.count(F.lit(1)).alias("n")), "card_id", "n")
    purchases = first.where("card_id IS NOT NULL").select(
        "card_txn_id", "card_id", "txn_date", "amount", F.col("updated_at").alias("purchased_at")
    )
    return (
        salted_join(purchases, periods, "card_id", hot, spread_by="card_txn_id")
        .where("valid_from <= purchased_at AND (valid_to IS NULL OR purchased_at < valid_to)")
        .select("card_txn_id", "card_id", "txn_date", "amount", "card_status", "purchased_at")
    )


def watch_blocked_cards(
    spark: SparkSession,
    raw_root: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Read cards and purchases as two streams that keep ``silver.blocked_card_purchases`` current.

    The table is published after each micro-batch of either stream (with
    ``available_now``, once at the end), from all that both have logged. So a card
    change that is read late still counts, and it does not matter which stream is
    ahead.
    """
    cards_schema = T.StructType([*RAW_SCHEMAS["cards"].fields, CARD_VERSION])
    sources = {"cards": (cards_schema, CARD_VERSION.name), "card_transactions": (RAW_SCHEMAS["card_transactions"], "card_txn_id")}
    one_at_a_time = Lock()

    def logged(table: str) -> DataFrame:
        schema, key = sources[table]
        columns = [f.name for f in schema.fields if f.name not in (key, "updated_at")]
        return current_rows(spark, f"{state_dir}/{table}/changelog", key, columns, schema)

    def publish() -> None:
        # The later publication also reads the later log, so the table never goes back.
        with one_at_a_time:
            _publish(spark, blocked_card_purchases(logged("card_transactions"), logged("cards")), "blocked_card_purchases")

    queries = []
    for table, (_, key) in sources.items():
        stream = read_raw_stream(spark, raw_root, table, RAW_SCHEMAS[table], max_files_per_trigger)
        if table == "cards":
            stream = stream.where("card_id IS NOT NULL").withColumn(key, F.struct("card_id", "updated_at"))
        changelog, checkpoint = stream_folders(spark, table, f"{state_dir}/{table}")
        queries.append(
            run_first_arrival(
                spark, stream, key, changelog, checkpoint, available_now=available_now,
                after_batch=None if available_now else publish, every=every,
            )
        )
    if available_now:
        publish()
    return queries


def stream_blocked_card_purchases(
    spark: SparkSession, raw_root: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Alerts on purchases made with a card that was blocked, lost or expired at that moment."""
    folder = state_dir or work_dir(spark, "stream-blocked-cards")
    watch_blocked_cards(spark, raw_root, folder, max_files_per_trigger, available_now=True)
    return spark.table("silver.blocked_card_purchases")


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect) for the final tables once every row has
# arrived, as of today. The silver stream's audit column is the micro-batch
# time, which SQL cannot state, so it has no entry here.

_COUNTED = (
    "card_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL AND txn_date <= current_date"
)

STREAM_CARD_DAILY_SPEND_SQL = f"""
SELECT card_id, txn_date AS day, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount
FROM ({FIRST_ROWS_SQL["card_transactions"]}) WHERE {_COUNTED}
GROUP BY 1, 2
"""

STREAM_CARD_VELOCITY_ALERTS_SQL = f"""
WITH p AS (SELECT * FROM ({FIRST_ROWS_SQL["card_transactions"]}) WHERE {_COUNTED}),
s AS (SELECT DISTINCT card_id, CAST(txn_date - CAST(k AS INTEGER) AS DATE) AS window_start FROM p, range(0, 3) AS r(k))
SELECT s.card_id, s.window_start, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS total_amount
FROM s JOIN p ON p.card_id = s.card_id AND p.txn_date BETWEEN s.window_start AND s.window_start + 2
GROUP BY 1, 2 HAVING count(*) >= 5
"""

STREAM_ACCOUNT_NET_FLOW_SQL = f"""
WITH t AS (SELECT *, upper(trim(txn_type, ' ' || chr(9) || chr(160))) AS k
           FROM ({FIRST_ROWS_SQL["transactions"]}) WHERE account_id IS NOT NULL)
SELECT account_id, CAST(count(*) AS BIGINT) AS txn_count,
       CAST(coalesce(sum(amount) FILTER (WHERE k IN ('DEPOSIT', 'INTEREST CREDIT', 'TRANSFER IN')), 0) AS DECIMAL(28,2)) AS credit_total,
       CAST(coalesce(sum(amount) FILTER (WHERE k IN ('WITHDRAWAL', 'FEE DEBIT', 'TRANSFER OUT')), 0) AS DECIMAL(28,2)) AS debit_total,
       CAST(coalesce(sum(amount) FILTER (WHERE k IN ('DEPOSIT', 'INTEREST CREDIT', 'TRANSFER IN')), 0)
          - coalesce(sum(amount) FILTER (WHERE k IN ('WITHDRAWAL', 'FEE DEBIT', 'TRANSFER OUT')), 0) AS DECIMAL(29,2)) AS net,
       CAST(max(txn_date) AS TIMESTAMP) AS last_txn_date
FROM t GROUP BY 1
"""

STREAM_TICKET_LATEST_STATUS_SQL = f"""
SELECT ticket_id, customer_id, issue_type, date_opened, date_resolved,
       upper(trim(status, ' ' || chr(9) || chr(160))) AS status, satisfaction_score,
       CAST(updated_at AS TIMESTAMP) AS updated_at
FROM ({CURRENT_ROWS_SQL["support_tickets"]})
"""

STREAM_BLOCKED_CARD_PURCHASES_SQL = f"""
SELECT card_txn_id, card_id, txn_date, amount, card_status, purchased_at
FROM (
  SELECT p.card_txn_id, p.card_id, p.txn_date, p.amount, {norm_sql("c.status")} AS card_status,
         CAST(p.updated_at AS TIMESTAMP) AS purchased_at
  FROM ({FIRST_ROWS_SQL["card_transactions"]}) p JOIN cards c ON c.card_id = p.card_id AND c.updated_at <= p.updated_at
  QUALIFY row_number() OVER (
    PARTITION BY p.card_txn_id ORDER BY c.updated_at DESC, c.customer_id, c.account_id, c.card_type, c.issue_date,
    c.expiry_date, c.credit_limit, c.status) = 1
)
WHERE card_status IN ('BLOCKED', 'LOST', 'EXPIRED')
"""
