"""Session helpers: package shipping, materialisation and a local session for tests and tools."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``shelfmark`` importable in Python workers (once per Spark application).

    The package is zipped in memory and written to the session's working folder (under
    ``spark.checkpoint.dir``) through the Hadoop file system, then added with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{work_dir(spark, 'pyfiles')}/shelfmark.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` when it has fewer partitions than the cluster has cores.

    A small intake table is often one Parquet split, which would put every archive into
    one Python task.  Large inputs already arrive in many splits and are left alone, so
    this never adds a shuffle of a big table.
    """
    sc = df.sparkSession.sparkContext
    cores = sc.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once, write it as Parquet to the session's shared folder and read it back.

    This cuts the lineage: the rows are computed once, and a lost executor does not rerun the
    stages before.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_session(cores: int = 8, app: str = "shelfmark", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE, small Arrow batches)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.sql.files.maxPartitionBytes", str(64 * 1024 * 1024))
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's intermediate tables and stream checkpoints.

    It lives under the shared checkpoint directory (``spark.checkpoint.dir``).  Only a
    local-mode session without one falls back to a new folder in the machine's temp space.
    """
    import uuid

    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return f"{base.rstrip('/')}/shelfmark-{name}-{uuid.uuid4().hex}"
    if spark.sparkContext.master.startswith("local"):
        return tempfile.mkdtemp(prefix=f"shelfmark-{name}-")
    raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
