"""Session helpers: recommended settings, the run clock and shared work folders."""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE re-plans joins at runtime (broadcasts a
# side only once its measured size is small, splits skewed partitions) and
# coalesces small shuffle partitions towards the advisory size; streaming state
# (one row per id) lives in RocksDB on local disk with changelog checkpoints;
# all time arithmetic is in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "vaultflow",
    shuffle_partitions: int | None = None,
    extra_conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The business date a run checks against; defaults to today in UTC."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of


def resolve_run_ts(run_ts: dt.datetime | str | None, as_of: dt.date) -> dt.datetime:
    """The audit timestamp of a run.

    Defaults to the start of the as_of day (UTC), the run's logical time, so a
    rerun for the same business date writes exactly the same table.
    """
    if run_ts is None:
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    if isinstance(run_ts, str):
        return dt.datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is not None:
        return run_ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return run_ts


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's ``spark.checkpoint.dir`` (the cluster's shared folder).
    Only a local session without that setting falls back to a folder beside the
    warehouse, which is then registered as the checkpoint directory, too. On a
    cluster, other machines might not see such a folder, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = _conf(spark, "spark.checkpoint.dir")
    if not configured:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class WorkTables:
    """Intermediate tables of one run, in a fresh folder under the shared checkpoint root.

    A table can be dropped once nothing reads it any more. Only tables that this
    object wrote can be, so nothing else is ever removed.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark, self._folder, self._names = spark, work_dir(spark, purpose), set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        self._names.add(name)
        return self._spark.read.parquet(path)

    def drop(self, name: str) -> None:
        self._names.remove(name)
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def drop_all(self) -> None:
        for name in [*self._names]:
            self.drop(name)


def warehouse_dir(spark: SparkSession) -> str:
    return (_conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse").rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Ask the Hadoop file system (any scheme) whether a path exists."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
