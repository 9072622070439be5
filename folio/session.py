"""Session construction and shared-storage work folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "folio", master: str | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``spark.sql.session.timeZone`` must be UTC: day and hour buckets of
    ``fetched_at`` are UTC calendar units.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage; the jobs write their
    run folders, staged versions and checkpoints below it.  Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster run needs a shared folder")
        root = tempfile.mkdtemp(prefix="folio-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, below the checkpoint root."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Existence check through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file through Hadoop, to whichever store ``path`` names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file (such as ``_SUCCESS``)."""
    write_bytes(spark, path, text.encode("utf-8"))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Read back a small marker file through Hadoop; ``None`` when it does not exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def settle(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and return a scan of it.

    Like ``checkpoint()`` this cuts the lineage and survives lost executors,
    but the table is columnar, so later steps read only the columns they use.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has few enough of them.

    A larger table is returned as it is, so that a join with it shuffles.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers on every executor.

    The package's sources are zipped in memory once per session, written
    below the checkpoint root (shared storage on a cluster) and registered
    with ``addPyFile``.  Jobs that run Python on executors (page parsing,
    document writing, Unicode normalisation) call this.
    """
    import hashlib
    import io
    import zipfile

    spark = spark or SparkSession.getActiveSession()
    if spark is None or spark.conf.get("spark.folio.shipped", "") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    sources = sorted(os.path.join(folder, name)
                     for folder, _, names in os.walk(package_dir)
                     for name in names if name.endswith(".py"))
    buffer = io.BytesIO()
    digest = hashlib.sha1()
    with zipfile.ZipFile(buffer, "w") as zf:
        for path in sources:
            with open(path, "rb") as handle:
                data = handle.read()
            digest.update(path.encode() + data)
            zf.writestr(os.path.relpath(path, os.path.dirname(package_dir)), data)
    target = f"{checkpoint_root(spark)}/pyfiles/folio-{digest.hexdigest()[:12]}.zip"
    write_bytes(spark, target, buffer.getvalue())
    spark.sparkContext.addPyFile(target)
    spark.conf.set("spark.folio.shipped", "true")
