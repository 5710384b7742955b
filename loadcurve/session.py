"""Session settings shared by every job."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Date parts, date casts and the calendar join all follow the session zone;
    every job computes in UTC unless it converts explicitly.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in a local test session, a fresh local folder
    is created and registered.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="loadcurve-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_dir(spark)}/loadcurve/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers (as ``--py-files`` does).

    Needed where Python runs on the executors (a Python data source, pandas
    functions) and the package is not installed on the cluster nodes. The
    archive is written to the shared checkpoint folder and added from there,
    once for all threads that ask for it.
    """
    with _SHIPPING:
        if id(spark.sparkContext) not in _SHIPPED:
            _ship(spark)
            _SHIPPED.add(id(spark.sparkContext))


def _ship(spark: SparkSession) -> None:
    import io
    import os
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    target = f"{work_dir(spark, 'pyfiles')}/loadcurve.zip"
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(target)
    stream = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(jvm_path, True)
    stream.write(bytearray(buffer.getvalue()))
    stream.close()
    spark.sparkContext.addPyFile(target)
