"""Per-id first (or newest) version of a change stream, kept exactly and replay-safe.

The streaming query keeps, per id, the smallest row under an ordering struct
(``updated_at`` first, then every other column ascending with NULLs last) in
Spark's state store. ``min`` over that struct is exactly "the first version to
arrive (least updated_at; ties to the smallest remaining columns)", whatever
the arrival order inside or across micro-batches; ``newest=True`` orders by
``updated_at`` descending instead.

Each micro-batch emits the ids it touched with their current minimum, and
``foreachBatch`` writes them to ``{changelog}/batch_id={N}`` with dynamic
partition overwrite: a batch replayed after a failure rewrites exactly its own
partition, so nothing is lost or counted twice. The current table is then one
aggregation over the changelog: per id the smallest (row, batch), which also
names the micro-batch that first wrote the final row.

The state holds one row per id; on a cluster use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so it lives on local disk
rather than the executor heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultflow.session import checkpoint_root, path_exists, work_dir

ORDER = "__ord"


def _field(i: int) -> str:
    return f"f{i}"


def ordering_struct(df: DataFrame, key: str, newest: bool = False) -> tuple[Column, list[str]]:
    """Struct whose minimum is the wanted version; returns it and the column order inside it."""
    cols = [c for c in df.columns if c not in (key, "updated_at")]
    ts = F.col("updated_at")
    head = (-F.unix_micros(ts)).alias("o") if newest else ts.alias("o")
    parts = [head]
    for i, c in enumerate(cols):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(_field(i)))
    parts.append(ts.alias("ts"))
    return F.struct(*parts), cols


def read_raw_stream(
    spark: SparkSession,
    raw_root: str,
    table: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A raw table as a file stream: new Parquet files are new arrivals.

    Reads ``{raw_root}/{table}.parquet`` when that is a single exported file,
    otherwise the folder ``{raw_root}/{table}`` or the raw layer folder
    ``{raw_root}/bronze/{table}``.
    """
    # Appended files and folders of batches may lie side by side.
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    root = raw_root.rstrip("/")
    jvm = spark.sparkContext._jvm
    single = jvm.org.apache.hadoop.fs.Path(f"{root}/{table}.parquet")
    fs = single.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(single) and fs.getFileStatus(single).isFile():
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root)
    if fs.exists(single):
        return reader.parquet(f"{root}/{table}.parquet")
    if path_exists(spark, f"{root}/{table}"):
        return reader.parquet(f"{root}/{table}")
    return reader.parquet(f"{root}/bronze/{table}")


def run_first_arrival(
    spark: SparkSession,
    stream: DataFrame,
    key: str,
    changelog: str,
    checkpoint: str,
    newest: bool = False,
    available_now: bool = True,
    after_batch: Callable[[], None] | None = None,
    every: str | None = None,
):
    """Start (and with ``available_now`` drain) the per-id minimum stream into ``changelog``.

    ``after_batch`` runs once a micro-batch is logged and before it is committed;
    ``every`` is the trigger interval of a running query.
    Returns the finished query, or the running query when ``available_now`` is False.
    """
    order, _ = ordering_struct(stream, key, newest)
    best = stream.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(order).alias(ORDER))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_ts", F.current_timestamp())
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(changelog)
        )
        if after_batch:
            after_batch()

    writer = (
        best.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return (writer.trigger(processingTime=every) if every else writer).start()


def _has_rows(spark: SparkSession, changelog: str) -> bool:
    """Whether a micro-batch has logged a row; those without any leave no partition."""
    if not path_exists(spark, changelog):
        return False
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(changelog)
    entries = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return any(entry.getPath().getName().startswith("batch_id=") for entry in entries)


def current_rows(
    spark: SparkSession,
    changelog: str,
    key: str,
    columns: Sequence[str],
    schema: T.StructType,
) -> DataFrame:
    """The table the stream maintains: per id its chosen row and the batch that first wrote it.

    ``columns`` are the non-key, non-``updated_at`` columns in stream order.
    Returns the key, the original columns and ``written_at`` (the batch time).
    """
    if not _has_rows(spark, changelog):
        empty = [T.StructField(f.name, f.dataType) for f in schema.fields]
        return spark.createDataFrame([], T.StructType(empty + [T.StructField("written_at", T.TimestampType())]))
    log = spark.read.parquet(changelog)
    best = log.groupBy(key).agg(
        F.min(F.struct(F.col(ORDER).alias("r"), F.col("batch_id"), F.col("batch_ts"))).alias("b")
    )
    fields = {c: F.col(f"b.r.{_field(i)}") for i, c in enumerate(columns)}
    fields["updated_at"] = F.col("b.r.ts")
    return best.select(
        *[
            (F.col(key) if f.name == key else fields[f.name]).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ],
        F.col("b.batch_ts").alias("written_at"),
    )


def stream_folders(spark: SparkSession, purpose: str, state_dir: str | None) -> tuple[str, str]:
    """(changelog, checkpoint) folders under ``state_dir`` or a fresh shared folder."""
    checkpoint_root(spark)
    base = state_dir or work_dir(spark, purpose)
    return f"{base}/changelog", f"{base}/checkpoint"
