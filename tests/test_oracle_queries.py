"""Every query with a specification SQL statement matches it, on sf0.01 and on the odd-rows tables."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same, duck
from vaultflow.plans import cases, entities, gold, incremental, layers, monitoring, patterns, quality, reports, silver, steps, transfers
from vaultflow.streaming import jobs as streams
from vaultflow.streaming import sessions

PAIRS = {
    "silver_branches": (silver.silver_branches, silver.SILVER_BRANCHES_SQL),
    "silver_employees": (silver.silver_employees, silver.SILVER_EMPLOYEES_SQL),
    "silver_customers": (silver.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    "silver_accounts": (silver.silver_accounts, silver.SILVER_ACCOUNTS_SQL),
    "silver_transactions": (silver.silver_transactions, silver.SILVER_TRANSACTIONS_SQL),
    "silver_cards": (silver.silver_cards, silver.SILVER_CARDS_SQL),
    "silver_card_transactions": (silver.silver_card_transactions, silver.SILVER_CARD_TRANSACTIONS_SQL),
    "silver_loans": (silver.silver_loans, silver.SILVER_LOANS_SQL),
    "silver_loan_payments": (silver.silver_loan_payments, silver.SILVER_LOAN_PAYMENTS_SQL),
    "silver_support_tickets": (silver.silver_support_tickets, silver.SILVER_SUPPORT_TICKETS_SQL),
    "silver_support_tickets_keep_open": (
        silver.silver_support_tickets_keep_open,
        silver.SILVER_SUPPORT_TICKETS_KEEP_OPEN_SQL,
    ),
    "silver_accounts_latest": (silver.silver_accounts_latest, silver.SILVER_ACCOUNTS_LATEST_SQL),
    "gold_customer_summary": (gold.gold_customer_summary, gold.GOLD_CUSTOMER_SUMMARY_SQL),
    "gold_customer_summary_as_written": (
        gold.gold_customer_summary_as_written,
        gold.GOLD_CUSTOMER_SUMMARY_AS_WRITTEN_SQL,
    ),
    "gold_branch_daily_summary": (gold.gold_branch_daily_summary, gold.GOLD_BRANCH_DAILY_SUMMARY_SQL),
    "ingest_table": (layers.ingest_table, layers.INGEST_TABLE_SQL),
    "ingest_all": (layers.ingest_all, layers.INGEST_ALL_SQL),
    "ingest_all_resume": (layers.ingest_all_resume, layers.INGEST_ALL_RESUME_SQL),
    "refresh_silver_all": (layers.refresh_silver_all, layers.REFRESH_SILVER_ALL_SQL),
    "raw_to_gold_refresh": (layers.raw_to_gold_refresh, layers.RAW_TO_GOLD_REFRESH_SQL),
    "quarantine_transactions": (quality.quarantine_transactions, quality.QUARANTINE_TRANSACTIONS_SQL),
    "dq_rejection_report": (quality.dq_rejection_report, quality.DQ_REJECTION_REPORT_SQL),
    "raw_profile": (quality.raw_profile, quality.RAW_PROFILE_SQL),
    "referential_orphans": (quality.referential_orphans, quality.REFERENTIAL_ORPHANS_SQL),
    "duplicate_key_report": (quality.duplicate_key_report, quality.DUPLICATE_KEY_REPORT_SQL),
    "customers_scd2": (entities.customers_scd2, entities.CUSTOMERS_SCD2_SQL),
    "account_status_history": (entities.account_status_history, entities.ACCOUNT_STATUS_HISTORY_SQL),
    "customer_entity_resolution": (
        entities.customer_entity_resolution,
        entities.CUSTOMER_ENTITY_RESOLUTION_SQL,
    ),
    "lower_strings": (entities.lower_strings, entities.LOWER_STRINGS_SQL),
    "incremental_silver_transactions": (
        incremental.incremental_silver_transactions,
        incremental.INCREMENTAL_SILVER_TRANSACTIONS_SQL,
    ),
    "upsert_silver_customers": (incremental.upsert_silver_customers, incremental.UPSERT_SILVER_CUSTOMERS_SQL),
    "categories_bought_together": (patterns.categories_bought_together, patterns.CATEGORIES_BOUGHT_TOGETHER_SQL),
    "product_journeys": (patterns.product_journeys, patterns.PRODUCT_JOURNEYS_SQL),
    "transfer_matching": (transfers.transfer_matching, transfers.TRANSFER_MATCHING_SQL),
    "circular_transfers": (transfers.circular_transfers, transfers.CIRCULAR_TRANSFERS_SQL),
    "customer_alert_cases": (cases.customer_alert_cases, cases.CUSTOMER_ALERT_CASES_SQL),
    "stream_card_sessions": (sessions.stream_card_sessions, sessions.STREAM_CARD_SESSIONS_SQL),
    "stream_card_daily_spend": (streams.stream_card_daily_spend, streams.STREAM_CARD_DAILY_SPEND_SQL),
    "stream_card_velocity_alerts": (streams.stream_card_velocity_alerts, streams.STREAM_CARD_VELOCITY_ALERTS_SQL),
    "stream_account_net_flow": (streams.stream_account_net_flow, streams.STREAM_ACCOUNT_NET_FLOW_SQL),
    "stream_ticket_latest_status": (streams.stream_ticket_latest_status, streams.STREAM_TICKET_LATEST_STATUS_SQL),
    "stream_blocked_card_purchases": (streams.stream_blocked_card_purchases, streams.STREAM_BLOCKED_CARD_PURCHASES_SQL),
}

for _name in [
    "customer_monthly_activity",
    "account_running_balance",
    "account_balance_reconciliation",
    "branch_portfolio_summary",
    "employee_headcount_by_branch",
    "loan_portfolio_by_type",
    "loan_repayment_status",
    "late_payment_rate_by_loan_type",
    "loan_amortization_schedule",
    "loan_payment_component_mismatch",
    "card_spend_by_category_month",
    "card_fraud_rate_by_card_type",
    "card_monthly_utilization",
    "customer_360",
    "ticket_resolution_stats",
    "ticket_backlog_by_month",
    "top_customers_by_volume",
    "top_card_categories_per_customer",
    "dormant_accounts",
    "large_cash_transaction_report",
    "customer_age_income_bands",
    "loans_by_credit_band",
    "customer_cohort_activity",
    "channel_mix_by_month",
    "expired_active_cards",
    "transaction_amount_outliers",
    "rolling_30d_card_spend",
    "branch_txn_volume_rollup",
    "missed_instalments",
    "loan_delinquency_buckets",
]:
    PAIRS[_name] = (getattr(reports, _name), getattr(reports, _name.upper() + "_SQL"))

for _name in [
    "account_monthly_statements",
    "account_monitoring_alerts",
    "month_close_restatement",
    "loan_vintage_defaults",
    "snapshot_change_feed",
]:
    PAIRS[_name] = (getattr(monitoring, _name), getattr(monitoring, _name.upper() + "_SQL"))

for _name in ['scan_parquet_layer', 'scan_catalog_table', 'sink_parquet_append', 'sink_table_overwrite', 'filter_required', 'filter_non_negative', 'filter_not_future', 'filter_valid_boolean', 'filter_date_order_open', 'filter_date_order_closed', 'filter_in_range', 'filter_equals', 'trim_strings', 'upper_strings', 'fill_nulls', 'cast_timestamp', 'null_out_of_range', 'map_values', 'classify_direction', 'audit_timestamp', 'dedup_by_key', 'join_customer_accounts', 'join_account_transactions', 'join_aggregates', 'agg_count', 'agg_sum', 'agg_avg', 'agg_min_max', 'agg_conditional_count', 'agg_conditional_sum', 'agg_first_last_date', 'agg_active_accounts', 'refresh_silver_table_with_function', 'refresh_gold_table']:
    PAIRS["step_" + _name] = (getattr(steps, _name), getattr(steps, _name.upper() + "_SQL"))


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    odd = os.path.join(root, "odd")
    return [os.path.join(root, "sf0.01"), odd]


@pytest.fixture(scope="module")
def connections():
    return {d: duck(d) for d in _folders()}


@pytest.mark.parametrize("folder", _folders(), ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_specification_sql(spark, connections, folder, name):
    fn, sql = PAIRS[name]
    assert_same(fn(spark, folder), connections[folder], sql)
