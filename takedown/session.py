"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  Shuffle partitions and memory are left to
# the cluster's own configuration.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "takedown", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables, stream progress and exports below it, so
    that a lost executor never loses work that another node still needs.
    A local-mode session (one machine, as in tests) without the setting gets
    a fresh folder of its own; a cluster session without it is an error,
    because a machine-local folder is not visible to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="takedown-"))
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


_made: set[str] = set()


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`new_work_path` named in this process, once
    nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"not a work folder of this process: {path}")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.remove(path)


def staged(df, name: str, under: str | None = None):
    """Write ``df`` once to a fresh folder below the shared folder (or to a
    folder ``name`` below ``under``) and return the table read back: later
    branches reuse it instead of recomputing it, and its lineage is cut."""
    spark = df.sparkSession
    path = f"{under}/{name}" if under else new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def staged_by(df, name: str, *keys: str, under: str | None = None):
    """As :func:`staged`, dealt out and bucketed by ``keys``, so that later joins
    and aggregations on exactly these keys need no exchange of the table.

    The catalog entry that Spark needs to write buckets is dropped at once; the
    files stay below the shared folder.
    """
    spark, table = df.sparkSession, f"{name}_{uuid.uuid4().hex[:12]}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
    dealt.format("parquet").option("path", f"{under}/{name}" if under else new_work_path(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    stored.schema  # resolves the table before its entry goes
    spark.sql(f"DROP TABLE {table}")
    return stored
