"""Rows whose id is not repeated need no shuffle to be kept."""

from __future__ import annotations

from pyspark.sql import functions as F

from vaultflow.operators import dedup
from vaultflow.operators.dedup import keep_one_per_key


def test_rare_repeats_are_resolved_like_all_others(spark, tmp_path, monkeypatch):
    """The same rows are kept, though few more than those with a repeated id are compared."""
    once = spark.range(20_000).select("id", (F.col("id") % 11).alias("a"), F.lit("x").alias("b"))
    again = once.where("id % 50 = 0").selectExpr("id", "explode(array(a - 1, a, a + 3)) AS a", "CAST(NULL AS STRING) AS b")
    once.unionAll(again).write.parquet(str(tmp_path / "rows"))
    rows, order = spark.read.parquet(str(tmp_path / "rows")), [F.col("a").desc_nulls_last()]
    want, compared = keep_one_per_key(rows, ["id"], order), []

    def keep(df, *options):
        compared.append(df.count())
        return keep_one_per_key(df, *options)

    monkeypatch.setattr(dedup, "keep_one_per_key", keep)
    kept = dedup.keep_one_per_rare_key(rows, ["id"], order, min_rows=1)
    assert kept.columns == want.columns
    assert kept.count() == want.count() == 20_000
    assert kept.exceptAll(want).isEmpty()
    assert 1_600 <= compared[0] < 1_700


def test_tables_full_of_repeats_are_shuffled_whole(spark):
    rows = spark.range(3_000).select((F.col("id") % 1_000).alias("id"), F.col("id").alias("a"))
    kept = dedup.keep_one_per_rare_key(rows, ["id"], min_rows=1)
    assert sorted(map(tuple, kept.collect())) == [(i, i) for i in range(1_000)]


def test_bits_of_repeated_keys_are_looked_up_as_numbers(spark):
    """Every row looks up its bit, so what it meets there must be small."""
    rows = spark.range(-5_000, 5_000).unionAll(spark.range(-5_000, 5_000, 100))
    bits = dedup.repeated_key_bits(rows, "id")
    assert [kind for _, kind in bits.dtypes] == ["bigint", "bigint"]
    found = [(group, bit) for group, number in bits.collect() for bit in range(64) if number >> bit & 1]
    place = F.pmod(F.xxhash64("id"), F.lit(dedup.HASH_BITS))
    want = spark.range(-5_000, 5_000, 100).select(place.alias("place")).distinct().collect()
    assert sorted(group * 64 + bit for group, bit in found) == sorted(r.place for r in want)
