"""Transfers between accounts: pair their two sides, and find money that comes back.

A transfer is booked twice, by the account that pays (Transfer Out) and by the one
that receives (Transfer In). Each booking is a leg.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.text import norm
from vaultflow.operators.dedup import latest_rows
from vaultflow.plans.current import norm_sql
from vaultflow.session import WorkTables
from vaultflow.sources.raw import read_raw_table

OUT, IN = "TRANSFER OUT", "TRANSFER IN"


def read_legs(spark: SparkSession, raw_root: str) -> DataFrame:
    """Current legs, with the type in normal form."""
    return latest_rows(read_raw_table(spark, raw_root, "transfer_legs"), "leg_id").withColumn("txn_type", norm("txn_type"))


def match_legs(spark: SparkSession, legs: DataFrame) -> DataFrame:
    """One row per leg: leg_id, status, partner_id, amount_gap.

    Legs of a transfer agree on payer, receiver and reference. A group of one paying and one
    receiving leg is a pair (MATCHED, or DIFFERENT if amount or currency differ). Larger groups with
    both types are AMBIGUOUS, and all other legs UNMATCHED. Groups are reduced to counts and one leg of
    each type before anything is joined, so a reference that very many legs share does no harm.
    """
    pays = F.col("txn_type") == OUT
    sides = legs.where(F.col("txn_type").isin(OUT, IN)).select(
        "leg_id", "amount", norm("currency").alias("currency"), pays.alias("pays"), norm("payment_ref").alias("ref"),
        F.when(pays, F.col("account_id")).otherwise(F.col("counterparty_id")).alias("payer"),
        F.when(pays, F.col("counterparty_id")).otherwise(F.col("account_id")).alias("receiver"),
    )
    group = ["ref", "payer", "receiver"]
    leg = F.struct("leg_id", "amount", "currency")
    tables = WorkTables(spark, "transfers")
    sides = tables.save(sides.where("ref <> '' AND payer IS NOT NULL AND receiver IS NOT NULL"), "sides")
    groups = sides.groupBy(*group).agg(
        F.count_if("pays").alias("n_out"), F.count_if(~F.col("pays")).alias("n_in"),
        F.min(F.when(F.col("pays"), leg)).alias("paid"), F.min(F.when(~F.col("pays"), leg)).alias("received"),
    )
    groups = tables.save(groups.where("n_out > 0 AND n_in > 0"), "groups")

    same_currency = F.col("paid.currency") == F.col("received.currency")
    gap = F.when(same_currency, F.col("received.amount") - F.col("paid.amount")).cast("decimal(19,2)")
    pairs = groups.where("n_out = 1 AND n_in = 1").withColumn("amount_gap", gap)
    status = F.when(F.col("amount_gap") == 0, "MATCHED").otherwise("DIFFERENT")
    ids = F.array(F.struct("paid.leg_id", F.col("received.leg_id").alias("partner_id")), F.struct(F.col("received.leg_id"), F.col("paid.leg_id").alias("partner_id")))
    paired = pairs.select(status.alias("status"), "amount_gap", F.explode(ids).alias("leg")).select("leg.leg_id", "status", "leg.partner_id", "amount_gap")
    crowded = sides.join(groups.where("n_out > 1 OR n_in > 1").select(*group), group, "left_semi").select(
        "leg_id", F.lit("AMBIGUOUS").alias("status"), F.lit(None).cast("long").alias("partner_id"), F.lit(None).cast("decimal(19,2)").alias("amount_gap")
    )
    return legs.select("leg_id").join(paired.union(crowded), "leg_id", "left").na.fill("UNMATCHED", ["status"])


def transfer_matching(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pair the paying and the receiving side of each transfer, and show sides that are missing or differ."""
    return match_legs(spark, read_legs(spark, raw_root))


def find_rings(
    spark: SparkSession, legs: DataFrame, hours: int = 168, share: Decimal = Decimal("0.9"), max_legs: int = 5
) -> DataFrame:
    """Chains of payments that return to the first payer within ``hours``.

    Each payment follows the one before it, from the account that received it, in the same currency, and
    passes on at least ``share`` of the amount. No account pays twice.

    Chains grow by one payment per step. The next payment lies in the same or the following period of
    ``hours``, and in the same or the next lower band of amounts. Joining on account, currency, period and
    band keeps accounts with very many payments from meeting all of them.
    """
    band = F.floor(F.log("amount") / F.lit(-1.001 * math.log(share))).cast("long")  # a little wider than ``share``, for rounding
    period = F.floor(F.unix_micros("txn_date") / F.lit(hours * 3_600_000_000)).cast("long")
    paid = legs.where(
        (F.col("txn_type") == OUT) & (F.col("amount") > 0) & (F.col("account_id") != F.col("counterparty_id"))
        & F.col("txn_date").isNotNull() & F.col("currency").isNotNull()
    ).select("leg_id", "account_id", "counterparty_id", "amount", norm("currency").alias("currency"), "txn_date", band.alias("band"), period.alias("period"))
    tables = WorkTables(spark, "rings")
    # Whoever never receives money can't be in a ring, and neither can whoever never pays.
    receivers = paid.select(F.col("counterparty_id").alias("account_id")).distinct()
    payers = paid.select(F.col("account_id").alias("counterparty_id")).distinct()
    paid = tables.save(paid.join(receivers, "account_id", "left_semi").join(payers, "counterparty_id", "left_semi"), "legs")
    chains = paid.select(
        F.array("leg_id").alias("leg_ids"), F.array("account_id").alias("payers"), F.col("txn_date").alias("started_at"),
        F.col("amount").alias("amount_sent"), F.col("counterparty_id").alias("account_id"), "currency",
        F.col("txn_date").alias("last_at"), F.col("amount").alias("last_amount"), "band", "period",
    )
    rings = None
    for step in range(2, max_legs + 1):
        places = chains.withColumn("band", F.explode(F.array("band", F.col("band") - 1))).withColumn(
            "period", F.explode(F.array("period", F.col("period") + 1))
        )
        following = places.join(paid, ["account_id", "currency", "band", "period"]).where(
            (F.col("txn_date") > F.col("last_at"))
            & (F.unix_micros("txn_date") - F.unix_micros("started_at") <= hours * 3_600_000_000)
            & (F.col("amount") <= F.col("last_amount"))
            & (F.col("amount") >= F.lit(share) * F.col("last_amount"))
        )
        # The next account may only have paid before if it is the first one, which closes the ring.
        open_or_closed = (F.col("counterparty_id") == F.col("payers")[0]) | ~F.array_contains("payers", F.col("counterparty_id"))
        longer = following.where(open_or_closed).select(
            F.array_append("leg_ids", F.col("leg_id")).alias("leg_ids"), F.array_append("payers", F.col("account_id")).alias("payers"),
            "started_at", "amount_sent", F.col("counterparty_id").alias("account_id"), "currency",
            F.col("txn_date").alias("last_at"), F.col("amount").alias("last_amount"), "band", "period",
        )
        longer = tables.save(longer, f"chains-{step}")
        closed = F.col("account_id") == F.col("payers")[0]
        found = longer.where(closed).select(
            "leg_ids", F.col("payers")[0].alias("origin_account_id"), F.size("leg_ids").alias("hop_count"),
            "started_at", F.col("last_at").alias("returned_at"), "amount_sent", F.col("last_amount").alias("amount_returned"),
        )
        rings = found if rings is None else rings.union(found)
        chains = longer.where(~closed)
    return rings


def circular_transfers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Money that returns to the account it came from through other accounts, within a week."""
    return find_rings(spark, read_legs(spark, raw_root))


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect).
LEGS_SQL = """legs AS (
  SELECT * FROM transfer_legs WHERE leg_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY leg_id ORDER BY updated_at DESC, account_id NULLS LAST, counterparty_id NULLS LAST, txn_type NULLS LAST,
    amount NULLS LAST, currency NULLS LAST, txn_date NULLS LAST, payment_ref NULLS LAST) = 1
)"""

TRANSFER_MATCHING_SQL = f"""
WITH {LEGS_SQL},
sides AS (
  SELECT leg_id, amount, {norm_sql("currency")} AS cur, {norm_sql("txn_type")} = '{OUT}' AS pays,
         CASE WHEN {norm_sql("txn_type")} IN ('{OUT}', '{IN}') THEN nullif({norm_sql("payment_ref")}, '') END AS ref,
         CASE WHEN pays THEN account_id ELSE counterparty_id END AS payer,
         CASE WHEN pays THEN counterparty_id ELSE account_id END AS receiver
  FROM legs
),
grouped AS (
  SELECT *, ref || '/' || payer || '/' || receiver AS g,
         count(*) FILTER (WHERE pays) OVER w AS outs, count(*) FILTER (WHERE NOT pays) OVER w AS ins
  FROM sides WINDOW w AS (PARTITION BY ref || '/' || payer || '/' || receiver)
)
SELECT a.leg_id,
       CASE WHEN a.g IS NULL OR a.outs = 0 OR a.ins = 0 THEN 'UNMATCHED' WHEN b.leg_id IS NULL THEN 'AMBIGUOUS'
            WHEN a.amount = b.amount AND a.cur = b.cur THEN 'MATCHED' ELSE 'DIFFERENT' END AS status,
       b.leg_id AS partner_id,
       CASE WHEN a.cur = b.cur THEN CASE WHEN a.pays THEN b.amount - a.amount ELSE a.amount - b.amount END END AS amount_gap
FROM grouped a LEFT JOIN grouped b ON a.g = b.g AND a.pays <> b.pays AND a.outs = 1 AND a.ins = 1
"""

CIRCULAR_TRANSFERS_SQL = f"""
WITH RECURSIVE {LEGS_SQL},
paid AS (
  SELECT leg_id, account_id AS a, counterparty_id AS b, amount, {norm_sql("currency")} AS cur, CAST(txn_date AS TIMESTAMP) AS t
  FROM legs WHERE {norm_sql("txn_type")} = '{OUT}' AND amount > 0 AND account_id <> counterparty_id AND txn_date IS NOT NULL
),
chains AS (
  SELECT [leg_id] AS ids, [a] AS payers, b, t AS t0, t, amount AS sent, amount, cur FROM paid WHERE cur IS NOT NULL
  UNION ALL
  SELECT list_append(ids, leg_id), list_append(payers, p.a), p.b, t0, p.t, sent, p.amount, p.cur
  FROM chains c JOIN paid p ON p.a = c.b AND p.cur = c.cur AND p.t > c.t AND p.t <= t0 + INTERVAL 168 HOUR
   AND p.amount <= c.amount AND p.amount >= 0.9 * c.amount
  WHERE len(ids) < 5 AND c.b <> payers[1] AND NOT list_contains(payers, c.b)
)
SELECT ids, payers[1], CAST(len(ids) AS INT), t0, t, sent, amount FROM chains WHERE b = payers[1]
"""
