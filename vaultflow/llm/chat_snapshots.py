"""Rendered chats, without the earlier snapshots of conversations that went on.

A service that logs a conversation after every turn leaves many rows of
conversations that are the beginning of a longer one. A running hash over the
ordered turns names every beginning. A logged conversation is dropped if its
hash is that of a proper beginning of another one; equal conversations count
once, under their smallest conv_id. What stays is rendered to one text each,
with a marker before and after every message.

Only hashes are compared; message texts move once, to be rendered. All work is
done by built-in functions. Defined results: rows without conv_id belong to no
conversation and are left out; repeated rows of a turn count once; different
rows with the same turn number are put in the order of a hash of their content;
a NULL role is rendered as "unknown" and a NULL text as empty; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.session import work_dir

PREFIX = ["n_turns", "hash_a", "hash_b"]


def _content_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("role").isNull(), F.col("text").isNull(), "role", "text")


def _messages(logged: DataFrame) -> DataFrame:
    """The needed columns, with two hashes of each message."""
    typed = logged.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string")
    )
    return typed.withColumns({"a": _content_hash(1), "b": _content_hash(2)})


def turn_prefixes(logged: DataFrame) -> DataFrame:
    """One row per beginning of each conversation: conv_id, n_turns, two running hashes, is_whole."""
    turns = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = turns.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Repeated rows are combined before the shuffle: a conversation may be logged very often.
    distinct = _messages(logged).select("conv_id", "turn", "a", "b").distinct()
    ordered = distinct.withColumn("n_turns", F.row_number().over(turns))
    # Each message is hashed with its place, so their exclusive or depends on the order.
    return ordered.select(
        "conv_id",
        "n_turns",
        F.expr("bit_xor(xxhash64(n_turns, a))").over(so_far).alias("hash_a"),
        F.expr("bit_xor(xxhash64(n_turns, b))").over(so_far).alias("hash_b"),
        F.lead("n_turns").over(turns).isNull().alias("is_whole"),
    )


def maximal_conversations(spark: SparkSession, logged: DataFrame) -> DataFrame:
    """conv_id, n_turns and copies of each conversation that is not the beginning of another one."""
    folder = work_dir(spark, "turn-prefixes")
    turn_prefixes(logged).write.parquet(folder)
    prefixes = spark.read.parquet(folder)
    whole = prefixes.where("is_whole").groupBy(*PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")
    )
    continued = prefixes.where("NOT is_whole").select(*PREFIX).distinct()
    return whole.join(continued, PREFIX, "left_anti").select("conv_id", "n_turns", "copies")


def render(messages: Column) -> Column:
    """One text from an ordered array of messages; markers inside a message are taken apart."""

    def one(message: Column) -> Column:
        text = F.regexp_replace(F.coalesce(message["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "< |$1| >")
        role = F.coalesce(message["role"], F.lit("unknown"))
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), text, F.lit("<|im_end|>\n"))

    return F.array_join(F.transform(messages, one), "")


def render_maximal(spark: SparkSession, logged: DataFrame) -> DataFrame:
    """One row per maximal conversation: conv_id, n_turns, copies, chat."""
    kept = maximal_conversations(spark, logged)
    messages = F.sort_array(F.collect_set(F.struct("turn", "a", "b", "role", "text")))
    chats = _messages(logged).join(kept.select("conv_id"), "conv_id", "left_semi")
    return kept.join(chats.groupBy("conv_id").agg(render(messages).alias("chat")), "conv_id")


def chats_of_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every maximal conversation as one training text."""
    return render_maximal(spark, spark.read.parquet(f"{sf_dir}/conversations.parquet"))
