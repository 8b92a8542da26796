"""Catalog tables: DDL, reads and whole-table replacement.

Tables are created ``USING parquet`` with an explicit location under the
database folder, so a new session re-attaches the files an earlier one wrote.

Replacing a table never touches the files that readers may be using: the new
rows are conformed to the declared schema by column name and written to a new
folder, a version, and only then does the table point to it. Runs that overlap
each publish a complete version, and the last one stays, also for a new session:
publishing leaves a dated mark beside the versions. A query that started on an
earlier version finishes on it. ``old_versions`` lists what can be removed.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.operators.rules import add_audit_column
from vaultflow.schemas import GOLD_AUDIT, GOLD_SCHEMAS, SILVER_AUDIT, SILVER_SCHEMAS
from vaultflow.session import path_exists


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_database(spark: SparkSession, database: str) -> None:
    """CREATE DATABASE IF NOT EXISTS."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")


def database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _names(spark: SparkSession, folder: str) -> list[str]:
    """Names of all files and folders in a folder, in order; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def latest_version(spark: SparkSession, location: str) -> str | None:
    """The version of the table with this base folder that was published last."""
    marks = _names(spark, f"{location}.published")
    if marks:
        return f"{location}.versions/{marks[-1].partition('-')[2]}"
    # Versions from before there were marks are named after the time they were started.
    complete = [v for v in _names(spark, f"{location}.versions") if path_exists(spark, f"{location}.versions/{v}/_SUCCESS")]
    return f"{location}.versions/{complete[-1]}" if complete else None


def old_versions(spark: SparkSession, name: str, before: dt.datetime) -> list[str]:
    """Folders of a table's versions that were replaced before a time (UTC); no query that started since reads them.

    Versions that are still being written or were never published aren't listed.
    """
    database, table = name.split(".", 1)
    location = f"{database_location(spark, database)}/{table}"
    marks = [mark.partition("-") for mark in _names(spark, f"{location}.published")]
    limit = before.replace(tzinfo=before.tzinfo or dt.timezone.utc).timestamp() * 1e9
    return [f"{location}.versions/{version}" for (_, _, version), (replaced, _, _) in zip(marks, marks[1:]) if int(replaced) < limit]


def create_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    partition_by: tuple[str, ...] = (),
) -> None:
    """CREATE TABLE IF NOT EXISTS ... USING parquet at ``{database location}/{table}``."""
    database, table = name.split(".", 1)
    create_database(spark, database)
    if spark.catalog.tableExists(name):
        return
    location = f"{database_location(spark, database)}/{table}"
    version = latest_version(spark, location)
    if version:  # which may have been written with other columns
        location, schema = version, spark.read.parquet(version).schema
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({ddl_columns(schema)}) "
        f"USING parquet{parts} LOCATION '{location}'"
    )
    # Files an earlier session left at the location become visible again.
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {_quote(name)}")


def create_silver_table(spark: SparkSession, table: str) -> bool:
    """Create ``silver.{table}`` if missing; an unknown name creates nothing."""
    schema = SILVER_SCHEMAS.get(table)
    if schema is None:
        return False
    create_table(spark, f"silver.{table}", schema)
    return True


def create_gold_table(spark: SparkSession, table: str) -> bool:
    """Create ``gold.{table}`` if missing; an unknown name creates nothing."""
    schema = GOLD_SCHEMAS.get(table)
    if schema is None:
        return False
    create_table(spark, f"gold.{table}", schema)
    return True


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in declared order, cast to declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """``{database}.{table}`` from the catalog."""
    return spark.table(name)


def mark_published(spark: SparkSession, location: str, version: str) -> None:
    """Note that this version of the table with this base folder is the current one from now on."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{location}.published/{time.time_ns():020d}-{version}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def forget_table(spark: SparkSession, name: str) -> None:
    """Remove a table's entry from the catalog, if it has one, but none of its files."""
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} owns its files, which would be deleted with its entry in the catalog")
    spark.sql(f"DROP TABLE {_quote(name)}")


def _point_to(spark: SparkSession, name: str, location: str, schema: T.StructType) -> None:
    """Let a table read the files at ``location``, which have these columns."""
    if ddl_columns(spark.table(name).schema) == ddl_columns(schema):
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{location}'")
        return
    # Parquet tables can't change the types or the order of their columns, so the entry is made anew.
    forget_table(spark, name)
    spark.sql(f"CREATE TABLE {_quote(name)} ({ddl_columns(schema)}) USING parquet LOCATION '{location}'")


def overwrite_table(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType) -> None:
    """Publish ``df`` (conformed to ``schema``) as the table's new version; ``df`` may read the table itself.

    If the table had other columns before, it is missing from the catalog for a moment.
    """
    create_table(spark, name, schema)
    database, table = name.split(".", 1)
    location, version = f"{database_location(spark, database)}/{table}", uuid.uuid4().hex
    conform(df, schema).write.parquet(f"{location}.versions/{version}")
    mark_published(spark, location, version)
    _point_to(spark, name, f"{location}.versions/{version}", schema)
    spark.catalog.refreshTable(name)


def write_silver_table(
    spark: SparkSession, df: DataFrame, table: str, run_ts: dt.datetime
) -> DataFrame:
    """Append the audit column and replace ``silver.{table}``; returns the table.

    A whole rebuild also clears any incremental-merge watermark recorded on the
    table, since the table no longer reflects that merge history.
    """
    name = f"silver.{table}"
    overwrite_table(spark, add_audit_column(df, SILVER_AUDIT, run_ts), name, SILVER_SCHEMAS[table])
    spark.sql(
        f"ALTER TABLE {_quote(name)} UNSET TBLPROPERTIES IF EXISTS "
        "('vaultflow.merge.watermark', 'vaultflow.merge.change_log', 'vaultflow.merge.run')"
    )
    return spark.table(name)


def write_gold_table(
    spark: SparkSession, df: DataFrame, table: str, run_ts: dt.datetime
) -> DataFrame:
    """Append the audit column and replace ``gold.{table}``; returns the table."""
    name = f"gold.{table}"
    overwrite_table(spark, add_audit_column(df, GOLD_AUDIT, run_ts), name, GOLD_SCHEMAS[table])
    # The table no longer follows from the nightly merges.
    spark.sql(f"ALTER TABLE {_quote(name)} UNSET TBLPROPERTIES IF EXISTS ('vaultflow.merge.watermarks')")
    return spark.table(name)


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Column names and types of a catalog table, in order."""
    rows = [(f.name, f.dataType.simpleString()) for f in spark.table(name).schema.fields]
    return spark.createDataFrame(rows, "col_name string, data_type string")
