"""Session construction and the shared folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in this package: adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion from real
# sizes), UTC for all date/timestamp arithmetic, Arrow for Python batches.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their output tables, stream checkpoints and lineage cuts under
    it, so every executor can reach them. It is read from the session and
    never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable path under the shared folder, e.g. for a named output table."""
    return "/".join([shared_dir(spark), "ledgerline", *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared folder for one run."""
    return job_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    Jobs that run Python on executors (workbook decoding and export, the file
    sink) call this. The package is zipped into the shared folder under a
    content hash and added with ``addPyFile`` once per application; when the
    package is already installed on the workers this is harmless.
    """
    import hashlib
    import io
    import os
    import zipfile

    from ledgerline.sources import fs

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in sorted(os.walk(pkg_dir)):
            for name in sorted(names):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                    z.writestr(zipfile.ZipInfo(arc, (2020, 1, 1, 0, 0, 0)), open(full, "rb").read())
    data = buf.getvalue()
    target = fs.qualify(job_dir(spark, "pyfiles", f"ledgerline-{hashlib.sha256(data).hexdigest()[:16]}.zip"))
    if not fs.is_file(target):
        fs.write_bytes(target, data)
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def dataset_dir(spark: SparkSession, base_dir: str, *parts: str) -> str:
    """Default output location of a job over the tables in ``base_dir``.

    Keyed by the input folder, so jobs that merge into their previous output
    never mix results computed from different inputs.
    """
    import hashlib

    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:10]
    name = base_dir.rstrip("/").rsplit("/", 1)[-1] or "root"
    return job_dir(spark, "data", f"{name}-{tag}", *parts)
