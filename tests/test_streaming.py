"""Streaming jobs: several micro-batches and a restart give the same final tables as one pass."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from tests.oracle import assert_same, duck
from vaultflow.plans import cases
from vaultflow.plans.current import FIRST_ROWS_SQL
from vaultflow.schemas import RAW_SCHEMAS
from vaultflow.streaming import jobs

SILVER_STREAM_SQL = f"""
SELECT card_txn_id, card_id, txn_date,
       coalesce(upper(trim(merchant_category, ' ')), 'Unknown') AS merchant_category,
       amount, is_fraud, CAST(updated_at AS TIMESTAMP) AS updated_at
FROM ({FIRST_ROWS_SQL["card_transactions"]})
WHERE card_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL AND is_fraud IS NOT NULL
  AND amount >= 0 AND txn_date <= current_date
"""


def _split_feed(src_dir: str, table: str, feed_root: str, parts: int) -> list[str]:
    """Cut a raw table into ``parts`` files in updated_at order, as a feed would deliver it."""
    data = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by("updated_at")
    step = -(-data.num_rows // parts)
    staged = []
    os.makedirs(os.path.join(feed_root, "_incoming"), exist_ok=True)
    for i in range(parts):
        path = os.path.join(feed_root, "_incoming", f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        staged.append(path)
    return staged


def _deliver(staged: list[str], feed_root: str, table: str) -> None:
    target = os.path.join(feed_root, table)
    os.makedirs(target, exist_ok=True)
    for path in staged:
        os.replace(path, os.path.join(target, os.path.basename(path)))


def test_card_stream_survives_restart(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    state = str(tmp_path / "state")
    staged = _split_feed(sf001, "card_transactions", feed, 4)
    _deliver(staged[:2], feed, "card_transactions")
    jobs.stream_card_daily_spend(spark, feed, state_dir=state, max_files_per_trigger=1)
    _deliver(staged[2:], feed, "card_transactions")
    daily = jobs.stream_card_daily_spend(spark, feed, state_dir=state, max_files_per_trigger=1)
    con = duck(sf001)
    assert_same(daily, con, jobs.STREAM_CARD_DAILY_SPEND_SQL)
    silver = jobs.stream_card_transactions_to_silver(spark, feed, state_dir=state)
    assert_same(silver.drop("silver_ingestion_time"), con, SILVER_STREAM_SQL)
    batches = spark.read.parquet(state + "/changelog").select("batch_id").distinct().count()
    assert batches == 4


def test_ticket_status_ignores_arrival_order(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    staged = _split_feed(sf001, "support_tickets", feed, 3)
    _deliver(list(reversed(staged)), feed, "support_tickets")
    latest = jobs.stream_ticket_latest_status(spark, feed, state_dir=str(tmp_path / "state"))
    assert_same(latest, duck(sf001), jobs.STREAM_TICKET_LATEST_STATUS_SQL)


def test_net_flow_matches_specification(spark, sf001, tmp_path):
    flow = jobs.stream_account_net_flow(spark, sf001, state_dir=str(tmp_path / "state"))
    assert_same(flow, duck(sf001), jobs.STREAM_ACCOUNT_NET_FLOW_SQL)


def test_continuous_stream_then_drain_agree(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    query = jobs.start_stream(spark, sf001, "card_transactions", state)
    query.processAllAvailable()
    query.stop()
    daily = jobs.stream_card_daily_spend(spark, sf001, state_dir=state)
    assert_same(daily, duck(sf001), jobs.STREAM_CARD_DAILY_SPEND_SQL)


def test_replayed_micro_batch_counts_once(spark, sf001, tmp_path):
    feed = str(tmp_path / "feed")
    state = str(tmp_path / "state")
    staged = _split_feed(sf001, "card_transactions", feed, 3)
    _deliver(staged, feed, "card_transactions")
    jobs.stream_card_daily_spend(spark, feed, state_dir=state, max_files_per_trigger=1)
    commits = sorted(os.listdir(os.path.join(state, "checkpoint", "commits")), key=lambda n: (len(n), n))
    last = [n for n in commits if n.isdigit()][-1]
    # as if the process stopped after the last batch wrote its output but before it was committed
    for name in (last, f".{last}.crc"):
        path = os.path.join(state, "checkpoint", "commits", name)
        if os.path.exists(path):
            os.remove(path)
    daily = jobs.stream_card_daily_spend(spark, feed, state_dir=state, max_files_per_trigger=1)
    assert_same(daily, duck(sf001), jobs.STREAM_CARD_DAILY_SPEND_SQL)


def test_running_streams_keep_their_tables_current(spark, sf001, tmp_path):
    """Every table is right between micro-batches and after a restart."""
    feeds = {
        "card_transactions": {
            "card_transactions": jobs.silver_purchases,
            "card_daily_spend": jobs.daily_spend,
            "card_velocity_alerts": jobs.velocity_alerts,
        },
        "transactions": {"account_net_flow": jobs.net_flow},
        "support_tickets": {"support_tickets_current": jobs.current_tickets},
    }
    specified = {
        "card_transactions": SILVER_STREAM_SQL,
        "card_daily_spend": jobs.STREAM_CARD_DAILY_SPEND_SQL,
        "card_velocity_alerts": jobs.STREAM_CARD_VELOCITY_ALERTS_SQL,
        "account_net_flow": jobs.STREAM_ACCOUNT_NET_FLOW_SQL,
        "support_tickets_current": jobs.STREAM_TICKET_LATEST_STATUS_SQL,
    }
    for table, outputs in feeds.items():
        feed, state = str(tmp_path / table / "feed"), str(tmp_path / table / "state")
        staged = _split_feed(sf001, table, feed, 3)

        def start():
            return jobs.start_stream(spark, feed, table, state, newest=table == "support_tickets", outputs=outputs)

        _deliver(staged[:1], feed, table)
        query = start()
        for arrived in (1, 2, 3):
            if arrived == 3:
                query.stop()
                query = start()
            _deliver(staged[arrived - 1 : arrived] if arrived > 1 else [], feed, table)
            query.processAllAvailable()
            con = duck(feed)
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{feed}/{table}/*.parquet')")
            for name in outputs:
                assert_same(spark.table(f"silver.{name}").drop("silver_ingestion_time"), con, specified[name])
        query.stop()


def test_late_card_changes_count_in_running_streams(spark, sf001, tmp_path):
    """Purchases are read first and cards in two parts, with a restart between them."""
    feed, state = str(tmp_path / "feed"), str(tmp_path / "state")
    _deliver(_split_feed(sf001, "card_transactions", feed, 1), feed, "card_transactions")
    cards = _split_feed(sf001, "cards", feed, 2)
    _deliver([], feed, "cards")
    for arrived in (0, 1, 2):
        _deliver(cards[arrived - 1 : arrived] if arrived else [], feed, "cards")
        queries = jobs.watch_blocked_cards(spark, feed, state)
        for query in queries:
            query.processAllAvailable()
            query.stop()
        found = spark.table("silver.blocked_card_purchases")
        if arrived == 0:
            assert found.count() == 0
    assert_same(found, duck(sf001), jobs.STREAM_BLOCKED_CARD_PURCHASES_SQL)


def test_streams_of_empty_tables_publish_empty_tables(spark, tmp_path):
    for table in ("cards", "card_transactions"):
        spark.createDataFrame([], RAW_SCHEMAS[table]).coalesce(1).write.parquet(f"{tmp_path}/{table}.parquet")
    assert jobs.stream_card_daily_spend(spark, str(tmp_path)).count() == 0
    assert jobs.stream_blocked_card_purchases(spark, str(tmp_path)).count() == 0


def test_rules_on_purchases_share_one_log(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(cases, "work_dir", lambda *_: str(tmp_path))
    alerts = cases.purchase_alerts(spark, sf001, "2024-12-31")
    assert all(rows.count() for rows in alerts.values())
    assert [p.name for p in (tmp_path / "card_transactions" / "changelog").glob("batch_id=*")] == ["batch_id=0"]
    assert not (tmp_path / "changelog").exists()
