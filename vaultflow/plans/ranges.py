"""Merge changed rows into a table that is stored by id range.

Ids are cut into ranges of a fixed size, and each range has a file of its own. A
merge reads and rewrites only the ranges that hold a changed id; all other files
stay in place. The new files and the merge's watermark are published in one step
(``sources.live_files``), so a merge that stopped changed nothing, and the next one
takes the same rows again.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultflow.operators.dedup import latest_rows
from vaultflow.operators.rules import add_audit_column
from vaultflow.plans.incremental import clean_current
from vaultflow.schemas import KEYS, SILVER_AUDIT, SILVER_SCHEMAS
from vaultflow.session import WorkTables, resolve_as_of, resolve_run_ts, work_dir
from vaultflow.sources.live_files import live_files, read_changes, read_files, rewrite_files
from vaultflow.sources.raw import read_raw_table

RANGE = "id_range"
# Ids per range. They are handed out in order, so a full range has about as many rows.
RANGE_IDS = 1 << 20


def _range_of(file: str) -> int | None:
    found = re.search(rf"/{RANGE}=(-?\d+)/", file)
    return int(found[1]) if found else None


def merge_newer_rows(
    spark: SparkSession,
    raw: DataFrame,
    table: str,
    folder: str,
    as_of: dt.date,
    run_ts: dt.datetime,
    until: dt.datetime | None = None,
    range_ids: int = RANGE_IDS,
) -> dict:
    """Bring the table in ``folder`` up to date with raw rows that are newer than its last merge.

    The newest version of an id wins, and an id whose newest version breaks a cleaning rule is
    removed. Returns the new watermark (microseconds) and the number of ranges rewritten.
    """
    key = KEYS[table]
    in_range = F.expr(f"{key} div {range_ids}")

    def choose(files: list[str]) -> tuple:
        marks = [change.note["watermark"] for change in read_changes(spark, folder)]
        delta = raw
        if marks:
            delta = delta.where(F.col("updated_at") > F.timestamp_micros(F.lit(marks[-1])))
        if until is not None:
            delta = delta.where(F.col("updated_at") <= F.lit(until))
        high = delta.agg(F.unix_micros(F.max("updated_at"))).first()[0]
        if high is None:
            return [], None, lambda: {"watermark": marks[-1] if marks else 0, "ranges": 0}
        changed = WorkTables(spark, "merge").save(latest_rows(delta, key), "changed")
        touched = {row[0] for row in changed.select(in_range).distinct().collect()}  # one number per file
        old = [file for file in files if _range_of(file) in touched]
        rows = add_audit_column(clean_current(changed, table, as_of, run_ts), SILVER_AUDIT, run_ts)
        if old:
            rows = read_files(spark, old).join(changed.select(key), key, "left_anti").unionByName(rows)
        by_range = rows.withColumn(RANGE, in_range).repartition(RANGE).sortWithinPartitions(RANGE, key)
        return old, by_range, lambda: {"watermark": high, "ranges": len(touched)}

    return rewrite_files(spark, folder, "merge", choose, partition_by=[RANGE], alone=True)


def read_ranges(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The merged table."""
    files, schema = live_files(spark, folder), SILVER_SCHEMAS[table]
    return read_files(spark, files).select(schema.names) if files else spark.createDataFrame([], schema)


def transactions_merged_by_range(
    spark: SparkSession,
    raw_root: str,
    folder: str | None = None,
    runs: Sequence[dt.datetime | None] = (dt.datetime(2024, 6, 30), None),
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Clean raw transactions into a table stored by id range, in one or more merges.

    ``runs`` are the times up to which each merge sees the raw layer (None: all of it). Any series of
    runs gives the rows of a single one. A job that runs every night passes the same ``folder`` and ``(None,)``.
    """
    folder, day = folder or work_dir(spark, "transactions-by-range"), resolve_as_of(as_of)
    for until in runs:
        raw = read_raw_table(spark, raw_root, "transactions")
        merge_newer_rows(spark, raw, "transactions", folder, day, resolve_run_ts(run_ts, day), until)
    return read_ranges(spark, folder, "transactions")
