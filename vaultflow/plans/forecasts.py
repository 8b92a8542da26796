"""Scores for what comes next: new card purchases, instalments that fall due, customers about to leave.

Each job trains on what was known by a date, saves the model, and scores from
the saved copy with a function of its own, which later runs call without
training again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.functions.text import norm
from vaultflow.operators.joins import sampled_hot_keys
from vaultflow.plans import models
from vaultflow.plans.current import read_current
from vaultflow.plans.snapshot import is_snapshot
from vaultflow.session import checkpoint_root, resolve_as_of, work_dir
from vaultflow.sources.raw import read_raw_table

# ---------------------------------------------------------------- new card purchases


def train_fraud_model(
    cards: DataFrame, purchases: DataFrame, before: dt.date, model_dir: str, hot_cards: DataFrame | None = None
) -> None:
    """Learn from the confirmed labels of purchases made before a date, and save the model."""
    checkpoint_root(purchases.sparkSession)
    known = purchases.where(F.col("txn_date") < F.lit(before))
    labelled = models.card_fraud_features(cards, known, hot_cards).where("is_fraud IS NOT NULL").checkpoint()
    models.fit_classifier(labelled, "card_txn_id", model_path=model_dir, **models.FRAUD_MODEL)


def score_purchases_since(
    cards: DataFrame, purchases: DataFrame, since: dt.date, model_dir: str, hot_cards: DataFrame | None = None
) -> DataFrame:
    """Fraud scores of purchases from a date on; ``purchases`` also holds their cards' earlier ones."""
    features = models.card_fraud_features(cards, purchases, hot_cards).where(F.col("txn_date") >= F.lit(since))
    return models.score_rows(model_dir, features, "card_txn_id", "fraud_score")


def score_new_card_transactions(
    spark: SparkSession, raw_root: str, cutoff: dt.date | str = "2024-01-01", model_dir: str | None = None
) -> DataFrame:
    """Fraud risk of purchases since ``cutoff``, from a model that knows only earlier ones."""
    day, path = resolve_as_of(cutoff), model_dir or work_dir(spark, "models/new-purchases")
    cards, purchases = (read_current(spark, raw_root, t) for t in ("cards", "card_transactions"))
    # The busiest cards are found once, in rows as they are stored: finding current rows takes a shuffle.
    stored = purchases if is_snapshot(raw_root) else read_raw_table(spark, raw_root, "card_transactions")
    hot = sampled_hot_keys(stored, "card_id", "card_id")
    train_fraud_model(cards, purchases, day, path, hot)
    return score_purchases_since(cards, purchases, day, path, hot)


# ---------------------------------------------------------------- instalments that fall due


def next_instalments(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """The first instalment after ``as_of`` of every active loan that still has one: loan_id, instalment_no, due_date."""
    day = F.lit(as_of)
    running = loans.where((norm("status") == "ACTIVE") & (F.col("start_date") <= day) & (F.col("term_months") > 0))
    months = (F.year(day) - F.year("start_date")) * 12 + F.month(day) - F.month("start_date")
    number = F.greatest(months + (F.add_months("start_date", months) <= day).cast("int"), F.lit(1))
    return (
        running.withColumn("instalment_no", number)
        .where("instalment_no <= term_months")
        .select("loan_id", "instalment_no", F.add_months("start_date", F.col("instalment_no")).alias("due_date"))
    )


def score_next_instalments(loans: DataFrame, as_of: dt.date, model_dir: str) -> DataFrame:
    """Each active loan's next instalment with its risk of being paid late, from a saved model."""
    due = next_instalments(loans, as_of)
    # A due instalment has the features of a payment made on its due date.
    expected = due.select(
        F.col("loan_id").alias("payment_id"), "loan_id", F.col("due_date").alias("payment_date"),
        F.lit(None).cast("boolean").alias("late_payment_flag"),
    )
    scores = models.score_instalments(model_dir, loans, expected).withColumnRenamed("payment_id", "loan_id")
    return due.join(scores, "loan_id")


def upcoming_instalment_risk(
    spark: SparkSession, raw_root: str, as_of: dt.date | str = "2024-06-30", model_dir: str | None = None
) -> DataFrame:
    """Train on payments up to ``as_of``, then score every active loan's next instalment."""
    day, path = resolve_as_of(as_of), model_dir or work_dir(spark, "models/next-instalments")
    loans, payments = (read_current(spark, raw_root, t) for t in ("loans", "loan_payments"))
    checkpoint_root(spark)
    past = payments.where((F.col("payment_date") <= F.lit(day)) & F.col("late_payment_flag").isNotNull())
    models.fit_classifier(
        models.late_payment_features(loans, past).checkpoint(), "payment_id", model_path=path, **models.LATE_MODEL
    )
    return score_next_instalments(loans, day, path)


# ---------------------------------------------------------------- customers about to leave

HORIZON_DAYS = 90
ACTIVE_DAYS = 365
SPANS = (14, 30, 60, 90, 180, 365)
CHURN_MODEL = {
    "label_col": "left",
    "categorical": [],
    "numeric": ["silent_days", "known_days", "mean_gap", "silence_in_gaps", *(f"days_{n}" for n in SPANS)],
    "max_depth": 4,
    "max_iter": 40,
}


def customer_days(accounts: DataFrame, transactions: DataFrame, as_of: dt.date) -> DataFrame:
    """The days up to ``as_of`` on which each customer had postings."""
    days = transactions.select("account_id", F.to_date("txn_date").alias("day")).where(F.col("day") <= F.lit(as_of)).distinct()
    owners = accounts.where("customer_id IS NOT NULL").select("account_id", "customer_id")
    return days.join(owners, "account_id").select("customer_id", "day").distinct()


def churn_features(days: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """One row per customer and cutoff with activity in the year before it.

    ``left`` says that none followed in the next 90 days, as far as ``days`` reaches.
    """
    cutoff = F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff")
    age = F.datediff("cutoff", "day")
    seen = days.select("customer_id", "day", cutoff).withColumn("age", age).where(F.col("age").between(-HORIZON_DAYS, ACTIVE_DAYS - 1))
    features = (
        seen.groupBy("customer_id", "cutoff")
        .agg(
            F.min(F.when(F.col("age") >= 0, F.col("age"))).cast("double").alias("silent_days"),
            F.max("age").cast("double").alias("known_days"),
            *(F.count_if(F.col("age").between(0, n - 1)).cast("double").alias(f"days_{n}") for n in SPANS),
            (F.min("age") >= 0).alias("left"),
        )
        .where("silent_days IS NOT NULL")
    )
    gap = (F.col("known_days") - F.col("silent_days") + 1) / F.col(f"days_{ACTIVE_DAYS}")
    return features.withColumn("mean_gap", gap).withColumn("silence_in_gaps", F.col("silent_days") / F.col("mean_gap"))


def score_churn(days: DataFrame, as_of: dt.date, model_dir: str) -> DataFrame:
    """The risk, from a saved model, that each recently active customer has no postings in the next 90 days."""
    return models.score_rows(model_dir, churn_features(days, [as_of]), "customer_id", "churn_score")


def customer_churn_prediction(
    spark: SparkSession, raw_root: str, as_of: dt.date | str = "2024-09-30", model_dir: str | None = None
) -> DataFrame:
    """Learn from three earlier quarters who stopped transacting, then score today's active customers."""
    day, path = resolve_as_of(as_of), model_dir or work_dir(spark, "models/churn")
    accounts, transactions = (read_current(spark, raw_root, t) for t in ("accounts", "transactions"))
    checkpoint_root(spark)
    days = customer_days(accounts, transactions, day).checkpoint()
    earlier = [day - dt.timedelta(days=HORIZON_DAYS * k) for k in (1, 2, 3)]
    models.fit_classifier(churn_features(days, earlier).checkpoint(), "customer_id", model_path=path, **CHURN_MODEL)
    return score_churn(days, day, path)
