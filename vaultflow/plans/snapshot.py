"""A published snapshot of the current rows of every raw table.

Reports need, per id, the newest raw version. Computing that from the raw
layer costs one full shuffle of each table per report. Publishing it once as
catalog tables bucketed and sorted by id lets every later report read current
rows directly; joins and windows on the id then find the data already
partitioned. Reports read the snapshot when given ``catalog:{database}``
instead of a raw folder.
"""

from __future__ import annotations

import math
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vaultflow.operators.dedup import latest_rows
from vaultflow.schemas import KEYS, TABLES
from vaultflow.sources.catalog import create_database, database_location, forget_table, mark_published
from vaultflow.sources.raw import read_raw_table

CATALOG_PREFIX = "catalog:"
# Target size of one bucket file, used to size the bucket count from the input.
BUCKET_BYTES = 256 * 1024 * 1024


# Fewest buckets per table, so small tables still write in parallel.
MIN_BUCKETS = 8


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    """Buckets of about BUCKET_BYTES each, from the planner's size estimate of the input."""
    if buckets:
        return buckets
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    most = int(df.sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets"))  # Spark refuses more
    return max(MIN_BUCKETS, min(most, math.ceil(size / BUCKET_BYTES)))


def publish_current_snapshot(
    spark: SparkSession,
    raw_root: str,
    database: str = "current",
    buckets: int | None = None,
    tables: tuple[str, ...] = TABLES,
    parallelism: int = 4,
) -> DataFrame:
    """Write each table's current rows to ``{database}.{table}``, bucketed by its id, one file per bucket.

    Each run writes new files and then lets the table point to them, so queries that are reading the
    snapshot finish on the one that they started with; ``sources.catalog.old_versions`` lists what can
    be removed. Returns one row per table with the number of current rows written.
    """
    create_database(spark, database)
    location = database_location(spark, database)

    def publish(table: str) -> tuple[str, int]:
        key = KEYS[table]
        current = latest_rows(read_raw_table(spark, raw_root, table), key)
        n = _bucket_count(current, buckets)
        version = uuid.uuid4().hex
        fresh = f"{database}.{table}_{version}"
        (
            current.repartition(n, key)
            .write.format("parquet")
            .bucketBy(n, key)
            .sortBy(key)
            .option("path", f"{location}/{table}.versions/{version}")
            .saveAsTable(fresh)
        )
        forget_table(spark, f"{database}.{table}")
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {database}.{table}")
        mark_published(spark, f"{location}/{table}", version)
        return table, spark.table(f"{database}.{table}").count()

    with ThreadPoolExecutor(parallelism) as pool:
        written = list(pool.map(publish, tables))
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
    )
    return spark.createDataFrame(written, schema)


def current_rows_snapshot(spark: SparkSession, raw_root: str) -> DataFrame:
    """Publish the current-rows snapshot of every raw table into the ``current`` database."""
    return publish_current_snapshot(spark, raw_root)


def is_snapshot(root: str) -> bool:
    return root.startswith(CATALOG_PREFIX)


def read_snapshot(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.table(f"{root[len(CATALOG_PREFIX):]}.{table}")


# Specification SQL (DuckDB dialect): current rows per table.
CURRENT_ROWS_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(DISTINCT {KEYS[t]}) AS BIGINT) AS row_count FROM {t}"
    for t in TABLES
)
