"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of a table makes one task do a third of the work. ``salted_join``
spreads each *hot* key of the large side over sub-keys (a hash of another
column of the row picks the sub-key) and replicates the matching rows of the
small side once per sub-key; other keys join as usual. The number of sub-keys
grows with the key's rows, so that a task gets about ROWS_PER_TASK of them at
any volume. Rows without a key match nothing; a left join spreads them over
all tasks.

At most MAX_HOT_KEYS keys are hot, so their list has a proven size bound and is
broadcast. Which keys are salted only affects speed, never the result, so
``sampled_hot_keys`` finds them from a sample of one column of the raw input,
without shuffling the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "__vf_salt"
SALTS = "__vf_salts"
ROWS_PER_TASK = 1_000_000
MAX_HOT_KEYS = 100_000


def hot_keys(counts: DataFrame, key: str, count_col: str, rows_per_task: float = ROWS_PER_TASK) -> DataFrame:
    """Keys with more rows than a task should get, and the number of parts to split each into.

    With very many rows, only keys with more than 1 / MAX_HOT_KEYS of them are split.
    """
    total = counts.agg(F.sum(count_col).alias("t")).first()["t"] or 0
    rows = F.col(count_col)
    return counts.where(rows > F.lit(max(rows_per_task, total / MAX_HOT_KEYS))).select(
        key, F.ceil(rows / F.lit(float(rows_per_task))).cast("int").alias(SALTS)
    )


def sampled_hot_keys(
    df: DataFrame,
    key: Column | str,
    name: str = "key",
    rows_per_task: int = ROWS_PER_TASK,
    sample_fraction: float = 0.02,
    seed: int = 17,
) -> DataFrame:
    """The hot keys of ``df`` with their number of parts, estimated from a row sample, as a small local table."""
    spark = df.sparkSession
    col = F.col(key) if isinstance(key, str) else key
    sample = df.select(col.alias(name)).where(F.col(name).isNotNull()).sample(False, sample_fraction, seed)
    counts = sample.groupBy(name).agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(counts, name, "n", rows_per_task * sample_fraction)
    return spark.createDataFrame([tuple(r) for r in hot.collect()], hot.schema)


def salt_large_side(big: DataFrame, key: str, hot: DataFrame, spread_by: str) -> DataFrame:
    """Add the salt column to the large side: 0 for ordinary keys, one of the key's parts for hot ones."""
    row_hash = F.xxhash64(F.col(spread_by))
    return big.join(F.broadcast(hot), key, "left").withColumn(
        SALT,
        F.when(F.col(key).isNull(), row_hash)
        .when(F.col(SALTS).isNull(), F.lit(0))
        .otherwise(F.pmod(row_hash, F.col(SALTS))),
    ).drop(SALTS)


def replicate_small_side(small: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add the salt column to the small side: one copy per part for hot keys, salt 0 otherwise."""
    return (
        small.join(F.broadcast(hot), key, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(SALTS), F.lit(1)) - F.lit(1).cast("long"))))
        .drop(SALTS)
    )


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """``big.join(small, key, how)`` with the ``hot`` keys of ``big`` spread over several tasks.

    ``hot`` comes from ``hot_keys`` or ``sampled_hot_keys``; ``spread_by`` is a
    column of ``big`` whose hash picks a row's part (use a near-unique id).
    ``how`` is 'inner' or 'left' (rows of ``big`` kept).
    """
    big_salted = salt_large_side(big, key, hot, spread_by)
    small_salted = replicate_small_side(small, key, hot)
    return big_salted.join(small_salted, [key, SALT], how).drop(SALT)
