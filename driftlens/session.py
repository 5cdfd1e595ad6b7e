"""Session helpers: where jobs write intermediate and published tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by the whole cluster, as named by ``spark.checkpoint.dir``.

    Jobs that publish files or cut lineage write below it.  The setting belongs to the cluster;
    this library only reads it.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            sc.setCheckpointDir(found)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder that every executor can reach"
        )
    return found.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder.

    Every run gets its own folder, so a rerun never has to delete what an earlier one wrote.
    """
    return f"{shared_dir(spark)}/driftlens/{job}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Jobs with a Python step (page parsing, line diffs) pickle functions by module path; the
    package is zipped in memory, written below the shared folder through Hadoop's file system
    API (any scheme the cluster reads: local, HDFS, object stores) and added with ``addPyFile``,
    as ``--py-files`` would.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    archive = f"{shared_dir(spark)}/driftlens/pyfiles/{app}/driftlens.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(str(fs.makeQualified(path).toString()))
    _SHIPPED.add(app)
