"""Rebuild silver tables from a raw layer whose source table has changed its columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vaultflow.operators.rules import add_audit_column
from vaultflow.plans.silver import RunContext, spec_for
from vaultflow.schemas import RAW_SCHEMAS, SILVER_AUDIT
from vaultflow.session import resolve_as_of, resolve_run_ts
from vaultflow.sources.catalog import overwrite_table
from vaultflow.sources.evolution import group_by_schema, read_groups, schema_changes
from vaultflow.sources.live_files import live_files
from vaultflow.sources.raw import parquet_layer_path


def refresh_with_changed_columns(
    spark: SparkSession,
    raw_root: str,
    table: str,
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Rebuild ``silver.{table}`` from all copies in the raw layer, whatever columns each of them has.

    The newest row of each id stays and is cleaned by the table's usual rules. Columns that
    the library doesn't know are kept as they were read, after the known ones, and types that
    grew stay wide. The raw files stay as they are. What differs from the declared columns is
    reported in ``silver.{table}_schema_changes``.
    """
    day = resolve_as_of(as_of)
    ts = resolve_run_ts(run_ts, day)
    groups = group_by_schema(spark, live_files(spark, parquet_layer_path(raw_root, table)))
    raw = read_groups(spark, groups, RAW_SCHEMAS[table])
    cleaned = add_audit_column(spec_for(table, newest_wins=True).clean(raw, RunContext(day, ts)), SILVER_AUDIT, ts)
    changes = schema_changes(spark, groups, RAW_SCHEMAS[table])
    overwrite_table(spark, changes, f"silver.{table}_schema_changes", changes.schema)
    overwrite_table(spark, cleaned, f"silver.{table}", cleaned.schema)
    return spark.table(f"silver.{table}")
