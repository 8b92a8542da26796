"""Approximate aggregates and sampling.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), mergeable
  per partition, so the result costs one small shuffle whatever the volume.
* Quantiles use Greenwald-Khanna summaries (``percentile_approx``); with
  accuracy A the rank error is at most n/A and the answer is a real value.
* Heavy hitters come from exact counts per value, which combine before the
  shuffle, so a value that a third of all rows have costs one row per task.
* Stratified samples draw each row independently with a keyed hash of its id,
  so the same seed gives the same sample on any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultflow.session import checkpoint_root, work_dir


def heavy_hitters(df: DataFrame, column: str, threshold: float = 0.01) -> DataFrame:
    """Values holding ``threshold`` or more of the non-NULL rows: (value, approx_count, approx_share)."""
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") >= F.lit(threshold * total)).select(
        column, F.col("n").alias("approx_count"), (F.col("n") / F.lit(float(max(total, 1)))).alias("approx_share")
    )


def uniform_hash(id_col: Column | str, seed: int) -> Column:
    """A number in [0, 1) derived from an id and a seed, the same on every run and layout."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    h = F.xxhash64(F.lit(seed), c)
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))).cast("double") / F.lit(float(2**63))


def stratified_sample(df: DataFrame, id_col: str, stratum: Column, per_stratum: int, seed: int) -> DataFrame:
    """Keep each row with probability min(1, per_stratum / size of its stratum).

    The stratum sizes are written out first. Spark then knows how small they
    are and sends them to the rows, which stay where they are. The join key
    marks NULL apart from every string value.
    """
    key = F.when(stratum.isNull(), F.lit("N")).otherwise(F.concat(F.lit("V"), stratum))
    tagged = df.withColumn("stratum", stratum).withColumn("__stratum_key", key)
    folder = work_dir(df.sparkSession, "strata")
    tagged.groupBy("__stratum_key").agg(F.count(F.lit(1)).alias("__size")).write.parquet(folder)
    joined = tagged.join(df.sparkSession.read.parquet(folder), "__stratum_key")
    rate = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("__size"))
    return joined.where(uniform_hash(id_col, seed) < rate).drop("__size", "__stratum_key")
