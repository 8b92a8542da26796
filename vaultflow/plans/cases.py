"""One case per customer from the alerts of all monitoring rules."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.plans.current import CURRENT_ROWS_SQL, read_current
from vaultflow.plans.monitoring import ACCOUNT_MONITORING_ALERTS_SQL, account_monitoring_alerts
from vaultflow.plans.transfers import CIRCULAR_TRANSFERS_SQL, circular_transfers
from vaultflow.session import work_dir
from vaultflow.sources.catalog import overwrite_table
from vaultflow.streaming.jobs import (
    STREAM_BLOCKED_CARD_PURCHASES_SQL,
    STREAM_CARD_VELOCITY_ALERTS_SQL,
    stream_blocked_card_purchases,
    stream_card_velocity_alerts,
)

RULES = ("account", "velocity", "blocked_card", "circular")


def alerts_by_owner(alerts: dict[str, DataFrame], accounts: DataFrame, cards: DataFrame) -> DataFrame:
    """(customer_id, rule, day, account_id, card_id) of every alert; customer_id is NULL if nobody is known to own it."""
    none = F.lit(None).cast("long")
    on_accounts = alerts["account"].select(F.lit("account").alias("rule"), "day", "account_id").union(
        alerts["circular"].select(F.lit("circular"), F.to_date("started_at"), "origin_account_id")
    )
    on_cards = alerts["velocity"].select(F.lit("velocity").alias("rule"), F.col("window_start").alias("day"), "card_id").union(
        alerts["blocked_card"].select(F.lit("blocked_card"), F.to_date("purchased_at"), "card_id")
    )
    by_account = on_accounts.join(accounts.select("account_id", "customer_id"), "account_id", "left")
    by_card = on_cards.join(cards.select("card_id", "customer_id"), "card_id", "left")
    return by_account.select("customer_id", "rule", "day", "account_id", none.alias("card_id")).union(
        by_card.select("customer_id", "rule", "day", none, "card_id")
    )


def purchase_alerts(spark: SparkSession, raw_root: str, as_of: dt.date | str | None) -> dict[str, DataFrame]:
    """The alerts of both rules on purchases. The second continues the purchase log of the first, and so reads only new ones."""
    feed = work_dir(spark, "purchase-alerts")
    return {
        "velocity": stream_card_velocity_alerts(spark, raw_root, f"{feed}/card_transactions", as_of=as_of),
        "blocked_card": stream_blocked_card_purchases(spark, raw_root, feed),
    }


def customer_alert_cases(spark: SparkSession, raw_root: str, as_of: dt.date | str | None = "2024-12-31") -> DataFrame:
    """Gather all alerts into one case per customer, for investigators to work through.

    Publishes the cases as ``gold.alert_cases`` and their single alerts as ``gold.case_alerts``. Alerts that
    belong to nobody share one case without a customer.
    """
    # The search for rings has many short steps, which leave room for the streams.
    with ThreadPoolExecutor(1) as pool:
        rings = pool.submit(circular_transfers, spark, raw_root)
        alerts = purchase_alerts(spark, raw_root, as_of)
        alerts |= {"account": account_monitoring_alerts(spark, raw_root, as_of=as_of), "circular": rings.result()}
    single = alerts_by_owner(alerts, read_current(spark, raw_root, "accounts"), read_current(spark, raw_root, "cards"))
    overwrite_table(spark, single, "gold.case_alerts", single.schema)
    cases = spark.table("gold.case_alerts").groupBy("customer_id").agg(
        *(F.count_if(F.col("rule") == rule).alias(f"{rule}_alerts") for rule in RULES),
        F.count(F.lit(1)).alias("alert_count"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
    )
    overwrite_table(spark, cases, "gold.alert_cases", cases.schema)
    return spark.table("gold.alert_cases")


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect).
CUSTOMER_ALERT_CASES_SQL = f"""
WITH owners AS (
  SELECT account_id AS id, customer_id FROM ({CURRENT_ROWS_SQL["accounts"]})
  UNION ALL SELECT card_id, customer_id FROM ({CURRENT_ROWS_SQL["cards"]})
),
alerts AS (
  SELECT 1 AS r, account_id AS id, day FROM ({ACCOUNT_MONITORING_ALERTS_SQL})
  UNION ALL SELECT 2, card_id, window_start FROM ({STREAM_CARD_VELOCITY_ALERTS_SQL})
  UNION ALL SELECT 3, card_id, CAST(purchased_at AS DATE) FROM ({STREAM_BLOCKED_CARD_PURCHASES_SQL})
  UNION ALL SELECT 4, id, CAST(t0 AS DATE) FROM ({CIRCULAR_TRANSFERS_SQL}) AS rings(ids, id, hops, t0, t1, sent, returned)
)
SELECT customer_id, count(*) FILTER (WHERE r = 1), count(*) FILTER (WHERE r = 2), count(*) FILTER (WHERE r = 3),
       count(*) FILTER (WHERE r = 4), count(*), min(day), max(day)
FROM alerts LEFT JOIN owners USING (id) GROUP BY customer_id
"""
