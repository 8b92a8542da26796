"""Sources and sinks of the raw layer.

A *source* is where the bank's relational tables are read from: a JDBC
database in production, or a folder of Parquet snapshots. The *raw layer*
(bronze) is a folder per table under ``{root}/bronze/{table}`` that only ever
gains files; silver jobs read every file in it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vaultflow.schemas import RAW_SCHEMAS
from vaultflow.session import path_exists
from vaultflow.sources.live_files import read_live

RAW_LAYER = "bronze"
# Characters that Spark writes as %XX in the names of partition folders.
ESCAPED = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def parquet_layer_path(root: str, table: str, layer: str = RAW_LAYER) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def read_parquet_layer(spark: SparkSession, root: str, table: str, layer: str = RAW_LAYER) -> DataFrame:
    """Every row under ``{root}/{layer}/{table}``: appended copies and batches, in the source's columns.

    Files that a compaction or erasure replaced don't count (``sources.live_files``).
    """
    return read_live(spark, parquet_layer_path(root, table, layer))


def with_batch(raw: DataFrame) -> DataFrame:
    """``raw``, as read from files, with the id of the ingest batch in the column batch_id (NULL for plain appends)."""
    batch = F.regexp_extract(F.input_file_name(), "/batch_id=([^/]+)/", 1)
    return raw.withColumn("batch_id", F.nullif(batch, F.lit("")))


def read_raw_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table kept under ``root``.

    Accepts both layouts in use: one Parquet dataset per table named
    ``{root}/{table}.parquet`` (a snapshot export), and the raw layer folder
    ``{root}/bronze/{table}`` that the ingest jobs append to.
    """
    flat = f"{root.rstrip('/')}/{table}.parquet"
    if path_exists(spark, flat):
        return spark.read.parquet(flat)
    return read_parquet_layer(spark, root, table)


@dataclass(frozen=True)
class ParquetSource:
    """Source tables exported as ``{root}/{table}.parquet``."""

    root: str

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.root.rstrip('/')}/{table}.parquet")


@dataclass(frozen=True)
class JdbcSource:
    """A relational source read over JDBC, split into parallel range reads.

    ``partitioning`` maps a table to (column, lower, upper, n): the read becomes
    n concurrent queries over strides of that key; the bounds only set the
    stride, so no row is lost outside them. Bounds given as None are taken
    from one MIN/MAX query that the database answers. Without an entry the
    read is a single task, which only suits small tables.
    """

    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    fetch_size: int = 10_000
    partitioning: dict = field(default_factory=dict)  # table -> (column, lower, upper, n)
    extra_options: dict = field(default_factory=dict)

    def connection(self) -> dict[str, str]:
        """URL and credentials, shared by every query."""
        opts = {"url": self.url}
        for name in ("user", "password", "driver"):
            if getattr(self, name) is not None:
                opts[name] = getattr(self, name)
        return opts

    def options(self, table: str, bounds: tuple | None = None) -> dict[str, str]:
        """The JDBC reader options for one table (``bounds`` overrides the configured ones)."""
        opts = {**self.connection(), "dbtable": table, "fetchsize": str(self.fetch_size)}
        part = self.partitioning.get(table)
        if part:
            column, lower, upper, n = part
            if bounds is not None:
                lower, upper = bounds
            if lower is not None and upper is not None:
                opts.update(
                    partitionColumn=column, lowerBound=str(lower), upperBound=str(upper), numPartitions=str(n)
                )
        opts.update({k: str(v) for k, v in self.extra_options.items()})
        return opts

    def bounds_query(self, table: str, column: str) -> str:
        return f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        part = self.partitioning.get(table)
        bounds = None
        if part and (part[1] is None or part[2] is None):
            row = (
                spark.read.format("jdbc")
                .options(**self.connection(), query=self.bounds_query(table, part[0]))
                .load()
                .first()
            )
            if row is not None and row["lo"] is not None:
                bounds = (row["lo"], row["hi"])
        return spark.read.format("jdbc").options(**self.options(table, bounds)).load()


def scan_jdbc(spark: SparkSession, source: JdbcSource, table: str) -> DataFrame:
    """Read a whole relational table over JDBC."""
    return source.read_table(spark, table)


def conform_raw(df: DataFrame, table: str) -> DataFrame:
    """Cast source columns to the raw table's declared types where they are known."""
    schema = RAW_SCHEMAS.get(table)
    if schema is None:
        return df
    declared = {f.name: f.dataType for f in schema.fields}
    return df.select(
        [df[c].cast(declared[c]).alias(c) if c in declared else df[c] for c in df.columns]
    )


def _write_counted(df: DataFrame, path: str, mode: str) -> int:
    """Write ``df`` and return its number of rows, counted while they are written.

    Spark shows the files of a write only once all of them are complete.
    """
    written = Observation()
    df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return written.get["rows"]


def append_parquet(df: DataFrame, root: str, table: str, layer: str = RAW_LAYER) -> int:
    """Append rows unchanged under ``{root}/{layer}/{table}``; a rerun adds another copy. Returns their number."""
    return _write_counted(df, parquet_layer_path(root, table, layer), "append")


def write_parquet_batch(
    df: DataFrame, root: str, table: str, batch_id: str, layer: str = RAW_LAYER
) -> int:
    """Write one batch of a table as ``{root}/{layer}/{table}/batch_id={B}``; returns its number of rows.

    Exactly that folder is replaced, also by an empty table, so a batch that
    stopped half-way is rewritten whole and no batch is ever held twice; other
    batches are untouched.
    """
    if not batch_id:
        raise ValueError("a batch needs a non-empty id")
    folder = ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", batch_id)
    return _write_counted(df, f"{parquet_layer_path(root, table, layer)}/batch_id={folder}", "overwrite")
