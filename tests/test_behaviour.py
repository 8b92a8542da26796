"""Reports on customers' behaviour: estimates, forecasts and searches against exact answers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from tests.oracle import duck, rows_of_spark
from vaultflow.plans import activity, screening
from vaultflow.schemas import RAW_SCHEMAS
from vaultflow.streaming import sessions


def test_active_customers_are_close_to_the_exact_numbers(spark, sf001):
    exact = {(a, b): n for a, b, n in duck(sf001).execute(activity.ACTIVE_CUSTOMERS_ANY_PERIOD_SQL).fetchall()}
    found = {(r[0], r[1]): r[2] for r in activity.active_customers_any_period(spark, sf001).collect()}
    assert found.keys() == exact.keys() and len(exact) == 2628
    assert all(abs(found[k] - n) <= max(0.05 * n, 2 if n < 40 else 0) for k, n in exact.items())


def test_new_days_are_added_without_touching_old_months(spark, sf001, tmp_path):
    whole, grown = str(tmp_path / "whole"), str(tmp_path / "grown")
    activity.store_days(spark, sf001, whole)
    activity.store_days(spark, sf001, grown, last=dt.date(2023, 3, 10))
    old = {f for f in spark.read.parquet(grown).inputFiles() if "month=2023-03" not in f}
    activity.store_days(spark, sf001, grown, first=dt.date(2023, 3, 11))
    assert old <= set(spark.read.parquet(grown).inputFiles())
    periods = spark.createDataFrame(
        [(dt.date(2023, 3, a), dt.date(2023, b, 15)) for a in (1, 10, 11) for b in (3, 4, 12)] + [(dt.date(1990, 1, 1), dt.date(1990, 1, 2))],
        "period_start date, period_end date",
    )
    answers = [rows_of_spark(activity.active_customers_any_period(spark, "unused", periods, f)) for f in (whole, grown)]
    assert answers[0] == answers[1] and answers[0][dt.date(1990, 1, 1), dt.date(1990, 1, 2), 0] == 1


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_screening_finds_every_misspelt_name(spark):
    """Made-up people who share few birthdays, with names of 2 to 60 letters, compared with all pairs."""
    rng, day = random.Random(4), [dt.date(1980, 1, 1), dt.date(1990, 2, 2), None]
    people, entries = [], []
    for i in range(160):
        name = "".join(rng.choice("ABÉ ") for _ in range(rng.choice([2, 4, 7, 8, 12, 37, 39, 40, 41, 43, 60])))
        people.append((i, name if i % 40 else None, rng.choice(day)))
        letters = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at : at + rng.randrange(2)] = rng.choice(["", "A", "X"])
        entries.append((i, "".join(letters), people[-1][2]))
    want = Counter()
    for e, wanted, born in entries:
        for c, name, own in people:
            if born is not None and born == own and name is not None:
                d = edit_distance(wanted, name)
                if d <= 2 and 4 * d <= max(len(wanted), len(name)):
                    want[e, c, d] += 1
    found = screening.screen(
        spark, spark.createDataFrame(people, "customer_id long, name string, born date"), spark.createDataFrame(entries, "entry_id long, name string, born date")
    )
    assert len(want) > 80 and rows_of_spark(found) == want


def test_keys_of_names_need_no_shuffle(spark):
    names = spark.sql("SELECT DATE '1990-01-01' AS born, explode(array('ANNA AAAA', 'BOB', '', repeat('AB', 20))) AS name")
    keys = screening._keys(names, screening.MOVED_PARTS)
    assert "Exchange" not in keys._jdf.queryExecution().executedPlan().toString()
    assert keys.count() == keys.distinct().count() > 100


def test_late_purchases_correct_closed_sessions_after_a_restart(spark, tmp_path):
    feed, state, schema = str(tmp_path / "feed"), str(tmp_path / "state"), RAW_SCHEMAS["card_transactions"]

    def arrive(*purchases) -> list[tuple]:
        """Made-up purchases: id, day of January 2024, amount, and minute of arrival."""
        rows = [(i, 7, dt.date(2024, 1, day), "x", amount, False, dt.datetime(2024, 3, 1, 0, minute)) for i, day, amount, minute in purchases]
        table = spark.createDataFrame(rows, schema.simpleString().replace("decimal(18,2)", "double")[7:-1].replace(":", " "))
        table.select([table[f.name].cast(f.dataType) for f in schema]).coalesce(1).write.mode("append").parquet(f"{feed}/card_transactions")
        found = sessions.stream_card_sessions(spark, feed, state)
        return sorted((r.session_start.day, r.session_end.day, r.txn_count, float(r.total_amount)) for r in found.collect())

    assert arrive((1, 1, 5.0, 1), (2, 8, 1.0, 2)) == [(1, 1, 1, 5.0), (8, 8, 1, 1.0)]
    assert arrive((1, 30, 9.0, 3)) == [(1, 1, 1, 5.0), (8, 8, 1, 1.0)]  # a later version doesn't count
    assert arrive((3, 4, -2.0, 4)) == [(1, 4, 2, 3.0), (8, 8, 1, 1.0)]
    assert arrive((4, 6, 1.5, 5)) == [(1, 8, 4, 5.5)]
    assert arrive((4, 6, 0.5, 5)) == [(1, 8, 4, 4.5)]  # of two versions written at once, the smaller one counts


def test_sessions_of_many_cards_are_formed_together(spark):
    """Made-up purchase days: every card has two sessions, and a purchase between them that was taken back."""
    log = "VALUES (1, 2, 500), (4, 1, 100), (6, 1, 70), (6, -1, -70), (9, 1, 30) AS log(day, n, cents)"
    days = spark.range(50_000).withColumnRenamed("id", "card_id").crossJoin(spark.sql(f"SELECT * FROM {log}"))
    found = sessions.sessions_of(days, 3).groupBy("session_start", "session_end", "txn_count", "total_amount").count()
    assert "Pandas" not in found._jdf.queryExecution().toString()
    assert {(r[0].day, r[1].day, r[2], float(r[3]), r[4]) for r in found.collect()} == {(2, 5, 3, 6.0, 50_000), (10, 10, 1, 0.3, 50_000)}
    gone = sessions.sessions_of(spark.sql("SELECT 7L AS card_id, 1 AS day, explode(array(1L, -1L)) AS n, 0L AS cents"), 3).collect()
    assert [(r.card_id, r.session_start, r.txn_count) for r in gone] == [(7, None, 0)]
