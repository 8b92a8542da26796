"""Card sessions from the live purchase stream.

A session is a series of a card's purchases with no pause of more than a few days.
Two streams keep them:

1. Purchases. The state store holds the first version of each purchase. What a
   micro-batch changes is added up per card and day, so that a card with very many
   purchases sends one row per day.
2. Sessions. The sessions of every card with new purchases are formed anew from its
   purchase days, so a late purchase corrects them: one is extended, or two are joined
   into one. All cards of a micro-batch are handled together, not one by one.

A session is closed once its pause is over, also if the card is never used again.

Both log their output per micro-batch and overwrite a batch that is repeated after a
stop, so a restart with the same folder neither loses nor repeats a purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultflow.plans.current import FIRST_ROWS_SQL
from vaultflow.schemas import RAW_SCHEMAS
from vaultflow.session import checkpoint_root, path_exists, resolve_as_of, work_dir
from vaultflow.sources.catalog import overwrite_table
from vaultflow.streaming.first_arrival import ordering_struct, read_raw_stream

FIRST = "card_txn_id long, card_id long, txn_date date, amount decimal(18,2), sign int"
DAYS = "card_id long, day int, n long, cents long"
SESSIONS = "card_id long, session_start date, session_end date, txn_count long, total_amount decimal(28,2)"


def sessions_of(days: DataFrame, pause: int) -> DataFrame:
    """The sessions of every card from what was logged of its purchase days.

    A card whose purchases were all taken back has one row without purchases.
    """
    daily = days.groupBy("card_id", "day").agg(F.sum("n").alias("n"), F.sum("cents").alias("cents"))
    by_day = Window.partitionBy("card_id").orderBy("day")
    used = F.when(F.col("n") > 0, F.col("day"))
    before = F.last(used, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(used - before > pause, used.isNotNull())
    numbered = daily.withColumn("opens", opens.cast("int")).withColumn("session", F.sum("opens").over(by_day))
    return numbered.groupBy("card_id", "session").agg(
        F.date_from_unix_date(F.min(used)).alias("session_start"), F.date_from_unix_date(F.max(used)).alias("session_end"),
        F.sum("n").alias("txn_count"), (F.sum("cents").cast("decimal(26,0)") / 100).cast("decimal(28,2)").alias("total_amount"),
    ).drop("session")


def _write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Log a micro-batch; one that is repeated replaces its own rows."""
    writer = rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)


def log_purchase_days(spark: SparkSession, raw_root: str, state_dir: str, as_of: dt.date, max_files_per_trigger: int | None) -> None:
    """Read purchases that have arrived, and log what they change per card and day."""
    stream = read_raw_stream(spark, raw_root, "card_transactions", RAW_SCHEMAS["card_transactions"], max_files_per_trigger)
    order, columns = ordering_struct(stream, "card_txn_id")
    arrivals = stream.where("card_txn_id IS NOT NULL").select("card_txn_id", order.alias("row"), F.current_timestamp().alias("arrived"))
    firsts = arrivals.groupBy("card_txn_id").agg(
        F.min(F.struct("row", "arrived")).alias("best"), F.min("arrived").alias("seen"), F.max("arrived").alias("latest")
    )
    fields = {name: F.col(f"best.row.f{i}") for i, name in enumerate(columns)}

    def write(batch: DataFrame, batch_id: int) -> None:
        # Of the purchases in this batch, those whose first version came with it.
        new = batch.where("best.arrived = latest").select(
            "card_txn_id", *(fields[c].alias(c) for c in ("card_id", "txn_date", "amount")), F.lit(1).alias("sign"), "seen", "latest"
        ).persist()
        changes = new.drop("seen", "latest")
        corrected = new.where("seen < latest").select("card_txn_id")
        if not corrected.isEmpty():
            # Of versions written at the same moment, a smaller one came later: take the earlier choice back.
            logged = spark.read.schema(f"{FIRST}, batch_id long").parquet(f"{state_dir}/first").where(F.col("batch_id") < batch_id)
            before = logged.where("sign = 1").join(corrected, "card_txn_id").groupBy("card_txn_id").agg(
                F.max_by(F.struct("card_id", "txn_date", "amount"), "batch_id").alias("old")
            )
            changes = changes.union(before.select("card_txn_id", "old.*", F.lit(-1)))
        _write_batch(changes, f"{state_dir}/first", batch_id)
        new.unpersist()
        written = spark.read.schema(f"{FIRST}, batch_id long").parquet(f"{state_dir}/first").where(F.col("batch_id") == batch_id)
        counted = written.where(
            F.col("card_id").isNotNull() & F.col("txn_date").isNotNull() & F.col("amount").isNotNull() & (F.col("txn_date") <= F.lit(as_of))
        )
        days = counted.groupBy("card_id", F.unix_date("txn_date").alias("day")).agg(
            F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("amount") * 100).cast("long").alias("cents")
        )
        _write_batch(days, f"{state_dir}/days", batch_id)

    writer = firsts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{state_dir}/checkpoint-first")
    writer.trigger(availableNow=True).start().awaitTermination()


def log_sessions(spark: SparkSession, state_dir: str, pause: int) -> None:
    """Read logged purchase days, and log all sessions of the cards that they belong to."""
    changed = spark.readStream.schema(DAYS).option("recursiveFileLookup", "true").parquet(f"{state_dir}/days").select("card_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        days = spark.read.schema(DAYS).option("recursiveFileLookup", "true").parquet(f"{state_dir}/days")
        _write_batch(sessions_of(days.join(batch, "card_id", "left_semi"), pause), f"{state_dir}/sessions", batch_id)

    writer = changed.writeStream.foreachBatch(write).option("checkpointLocation", f"{state_dir}/checkpoint-sessions")
    writer.trigger(availableNow=True).start().awaitTermination()


def closed_sessions(log: DataFrame, pause: int) -> DataFrame:
    """Of each card, the sessions that were logged last and whose pause is over."""
    last = F.max("batch_id").over(Window.partitionBy("card_id"))
    over = F.date_add("session_end", pause + 1) <= F.current_date()
    return log.withColumn("last", last).where((F.col("batch_id") == F.col("last")) & (F.col("txn_count") > 0) & over).drop("batch_id", "last")


def stream_card_sessions(
    spark: SparkSession,
    raw_root: str,
    state_dir: str | None = None,
    as_of: dt.date | str | None = "2024-12-31",
    pause: int = 3,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in the purchases that have arrived, and publish all closed sessions as ``silver.card_sessions``.

    Purchases up to ``as_of`` count, each by the first version that arrived. A session ends with the last purchase
    before a pause of more than ``pause`` days. Run it again with the same ``state_dir`` to go on.
    """
    checkpoint_root(spark)
    folder = state_dir or work_dir(spark, "card-sessions")
    log_purchase_days(spark, raw_root, folder, resolve_as_of(as_of), max_files_per_trigger)
    if path_exists(spark, f"{folder}/days"):
        log_sessions(spark, folder, pause)
    sessions = spark.createDataFrame([], SESSIONS)
    if path_exists(spark, f"{folder}/sessions"):
        log = spark.read.schema(f"{SESSIONS}, batch_id long").parquet(f"{folder}/sessions")
        sessions = closed_sessions(log, pause)
    overwrite_table(spark, sessions, "silver.card_sessions", sessions.schema)
    return spark.table("silver.card_sessions")


# ---------------------------------------------------------------------------
# Specification SQL (DuckDB dialect): sessions of all purchases at once.
STREAM_CARD_SESSIONS_SQL = f"""
WITH counted AS (
  SELECT card_id, txn_date, amount FROM ({FIRST_ROWS_SQL["card_transactions"]})
  WHERE card_id IS NOT NULL AND txn_date <= DATE '2024-12-31' AND amount IS NOT NULL
),
marked AS (
  SELECT *, coalesce(txn_date - lag(txn_date) OVER w > 3, true) AS opens FROM counted WINDOW w AS (PARTITION BY card_id ORDER BY txn_date)
),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY card_id ORDER BY txn_date) AS s FROM marked)
SELECT card_id, min(txn_date) AS session_start, max(txn_date) AS session_end, count(*) AS txn_count, sum(amount) AS total_amount
FROM numbered GROUP BY card_id, s
"""
