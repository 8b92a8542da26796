"""Salted joins give exactly the rows of a plain join, whatever the hot keys.

Rows are made up for the tests.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vaultflow.operators.joins import SALT, SALTS, hot_keys, salt_large_side, salted_join, sampled_hot_keys


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.one_of(st.just(1), st.integers(0, 6), st.none()), st.integers(0, 9)), max_size=60),
    st.lists(st.tuples(st.one_of(st.integers(0, 6), st.none()), st.integers(0, 3)), max_size=10),
    st.sampled_from(["inner", "left"]),
)
def test_salted_join_equals_plain_join(spark, big_rows, small_rows, how):
    big = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(big_rows)], "id long, k long, v long")
    small = spark.createDataFrame(small_rows, "k long, w long")
    counts = big.groupBy("k").count()
    hot = hot_keys(counts.where("k is not null"), "k", "count", 4)
    got = salted_join(big, small, "k", hot, "id", how=how)
    want = big.join(small, "k", how)
    cols = sorted(want.columns)
    assert sorted(map(tuple, got.select(cols).collect()), key=repr) == sorted(
        map(tuple, want.select(cols).collect()), key=repr
    )


def test_parts_grow_with_a_key_and_rows_without_a_key_spread(spark):
    """Key 1 has a third of the rows, key 2 a sixth, and a third has none."""
    big = spark.range(60_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 3 = 1 THEN NULL WHEN id % 2 = 0 THEN 2 ELSE 100 + id END AS k"
    )
    hot = sampled_hot_keys(big, "k", "k", rows_per_task=2000, sample_fraction=0.5)
    parts = {r["k"]: r[SALTS] for r in hot.collect()}
    assert set(parts) == {1, 2} and 9 <= parts[1] <= 11 and 4 <= parts[2] <= 6
    salted = salt_large_side(big, "k", hot, "id").groupBy("k", SALT).count()
    assert salted.agg({"count": "max"}).first()[0] < 3000
    assert salted.where("k IS NULL").count() == 20_000
