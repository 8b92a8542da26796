"""Forecasts rank what happened later, and a saved model scores in lots as it does at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from vaultflow.plans import forecasts
from vaultflow.plans.current import read_current


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def area(scored, labels, score):
    joined = scored.join(labels, scored.columns[0]).withColumn("label", F.col("label").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label").evaluate(joined)


def test_new_purchases(spark, sf01, tmp_path):
    scored = forecasts.score_new_card_transactions(spark, sf01, model_dir=str(tmp_path)).checkpoint()
    cards, purchases = (read_current(spark, sf01, t) for t in ("cards", "card_transactions"))
    new = purchases.where("txn_date >= DATE '2024-01-01'")
    assert scored.count() == new.count()
    assert area(scored, new.where("is_fraud IS NOT NULL").selectExpr("card_txn_id", "is_fraud AS label"), "fraud_score") >= 0.75
    later = forecasts.score_purchases_since(cards, purchases, dt.date(2024, 10, 1), str(tmp_path))
    both = later.withColumnRenamed("fraud_score", "again").join(scored, "card_txn_id")
    assert both.count() == later.count() > 0
    assert both.where("abs(fraud_score - again) > 1e-9").count() == 0


def test_busy_cards_are_found_once_in_stored_rows(spark, sf001, monkeypatch):
    """Neither training nor scoring looks for them again among the current rows."""
    def again(*args, **options):
        raise AssertionError("busy cards are looked for again")

    monkeypatch.setattr(forecasts.models, "sampled_hot_keys", again)
    monkeypatch.setattr(forecasts.models, "fit_classifier", lambda *args, **options: None)
    monkeypatch.setattr(forecasts.models, "score_rows", lambda path, features, *names: features)
    new = read_current(spark, sf001, "card_transactions").where("txn_date >= DATE '2024-01-01'")
    assert forecasts.score_new_card_transactions(spark, sf001).count() == new.count()


def test_next_instalments(spark):
    start = dt.date(2024, 1, 31)
    rows = [
        (1, " active", start, 12),
        (2, "Active", start, 5),
        (3, "ACTIVE", start, 4),
        (4, "CLOSED", start, 12),
        (5, "ACTIVE", dt.date(2024, 6, 30), 1),
        (6, "ACTIVE", None, 12),
        (7, "ACTIVE", dt.date(2024, 7, 1), 12),
    ]
    loans = spark.createDataFrame(rows, "loan_id long, status string, start_date date, term_months int")
    found = {tuple(r) for r in forecasts.next_instalments(loans, dt.date(2024, 6, 30)).collect()}
    assert found == {(1, 6, dt.date(2024, 7, 31)), (5, 1, dt.date(2024, 7, 30))}


def test_instalment_risk(spark, sf01, tmp_path):
    scored = forecasts.upcoming_instalment_risk(spark, sf01, model_dir=str(tmp_path)).checkpoint()
    assert scored.count() == scored.select("loan_id").distinct().count() > 0
    later = read_current(spark, sf01, "loan_payments").where(
        "payment_date > DATE '2024-06-30' AND payment_date <= DATE '2024-12-27' AND late_payment_flag IS NOT NULL"
    )
    assert area(scored, later.selectExpr("loan_id", "late_payment_flag AS label"), "late_score") >= 0.58


def test_churn(spark, sf01, tmp_path):
    scored = forecasts.customer_churn_prediction(spark, sf01, model_dir=str(tmp_path)).checkpoint()
    accounts, transactions = (read_current(spark, sf01, t) for t in ("accounts", "transactions"))
    days = forecasts.customer_days(accounts, transactions, dt.date(2024, 12, 29))
    active = days.where("day > date_sub(DATE '2024-09-30', 365) AND day <= DATE '2024-09-30'").select("customer_id").distinct()
    assert scored.count() == active.count()
    stayed = days.where("day > DATE '2024-09-30'").select("customer_id", F.lit(False).alias("stayed")).distinct()
    labels = active.join(stayed, "customer_id", "left").select("customer_id", F.col("stayed").isNull().alias("label"))
    assert area(scored, labels, "churn_score") >= 0.75
