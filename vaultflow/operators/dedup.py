"""De-duplication: keep one row per key, repeatably.

``row_number() = 1`` over a window partitioned by the key plans as one shuffle
on the key, with a map-side ``WindowGroupLimit`` that drops losing rows before
they are exchanged. Keys here are near-unique ids, so no window partition is
large; the only possible hot group, the NULL key, is filtered out first by the
callers that drop NULL keys anyway.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultflow.session import checkpoint_root

RANK_COL = "__vf_rank"
GROUP, BITS, SHARED = "__vf_group", "__vf_bits", "__vf_shared"
HASH_BITS = 2**26
LARGE_TABLE = 1_000_000
MIN_DISTINCT_SHARE = 0.8


def _tiebreak(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Every non-key column ascending, NULLs last, in schema order."""
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in set(keys)]


def keep_one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, then by the remaining columns.

    NULL keys form one group of their own, as ``dropDuplicates`` treats them.
    Exact copies of a row collapse to one.
    """
    keys = list(keys)
    window = Window.partitionBy(*keys).orderBy(*order_by, *_tiebreak(df, keys))
    return (
        df.withColumn(RANK_COL, F.row_number().over(window))
        .where(F.col(RANK_COL) == 1)
        .drop(RANK_COL)
    )


def _hash_bit(key: str) -> tuple[Column, Column]:
    """The bit that stands for a key's hash: the number of a group of 64 bits, and its position there."""
    place = F.pmod(F.xxhash64(key), F.lit(HASH_BITS))
    return F.shiftright(place, 6), (place % 64).cast("int")


def repeated_key_bits(df: DataFrame, key: str) -> DataFrame:
    """Bits at the hashes of all keys with several rows; each row of the result holds 64 bits in one number.

    So a lookup reads a number, and doesn't copy a long bitmap for every row.
    """
    group, bit = _hash_bit(key)
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    is_set = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return repeated.groupBy(group.alias(GROUP)).agg(F.bit_or(is_set).alias(BITS))


def keep_one_per_rare_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = (), min_rows: int = LARGE_TABLE
) -> DataFrame:
    """``keep_one_per_key`` for large stored tables in which few keys are repeated: only their rows are shuffled.

    The ids alone show which are repeated. Bits at the hashes of those ids, a
    million numbers at most, go to all rows. A row whose bit isn't set is the only
    one of its id and stays where it is; the others, with some that only share a
    hash, are compared. Small tables, and those where many rows repeat an id, are
    shuffled whole. ``keys`` must not be NULL.
    """
    (key,) = keys
    size = df.agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct(key, rsd=0.02).alias("ids")).first()
    if size["n"] < min_rows or size["ids"] < MIN_DISTINCT_SHARE * size["n"]:
        return keep_one_per_key(df, keys, order_by)
    checkpoint_root(df.sparkSession)
    bits = repeated_key_bits(df, key).checkpoint()
    group, bit = _hash_bit(key)
    marked = df.withColumn(GROUP, group).join(F.broadcast(bits), GROUP, "left")
    marked = marked.withColumn(SHARED, F.coalesce(F.getbit(BITS, bit) == 1, F.lit(False)))
    alone, shared = (marked.where(c).select(*df.columns) for c in (~F.col(SHARED), F.col(SHARED)))
    return alone.unionAll(keep_one_per_key(shared, keys, order_by))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()) -> DataFrame:
    """Keep one row per key (NULL keys form one group)."""
    return keep_one_per_key(df, keys, order_by)


def latest_rows(df: DataFrame, key: str, ts: str = "updated_at") -> DataFrame:
    """Current rows: non-NULL key, newest ``ts`` per key, ties to the smallest other columns."""
    return keep_one_per_key(df.where(F.col(key).isNotNull()), [key], [F.col(ts).desc_nulls_last()])


def earliest_rows(df: DataFrame, key: str, ts: str = "updated_at") -> DataFrame:
    """First-arrived rows: non-NULL key, oldest ``ts`` per key, ties to the smallest other columns."""
    return keep_one_per_key(df.where(F.col(key).isNotNull()), [key], [F.col(ts).asc_nulls_last()])
