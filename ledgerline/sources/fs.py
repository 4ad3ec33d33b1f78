"""Driver-side file operations on the cluster's filesystems.

On the driver, paths are handled by Spark's own Hadoop ``FileSystem`` (same
schemes, credentials and settings as Spark's readers and writers). Where no
JVM gateway exists (a Spark Connect client), pyarrow's filesystem layer is
used instead. Executors never call this module.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def _hadoop(path: str):
    spark = SparkSession.getActiveSession()
    sc = getattr(spark, "sparkContext", None) if spark is not None else None
    jvm = getattr(sc, "_jvm", None) if sc is not None else None
    if jvm is None:
        return None, None
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def _arrow(path: str):
    return pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")


def is_dir(path: str) -> bool:
    fs, hpath = _hadoop(path)
    if fs is not None:
        return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
    afs, apath = _arrow(path)
    return afs.get_file_info(apath).type == pafs.FileType.Directory


def is_file(path: str) -> bool:
    fs, hpath = _hadoop(path)
    if fs is not None:
        return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())
    afs, apath = _arrow(path)
    return afs.get_file_info(apath).type == pafs.FileType.File


def list_names(path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    if not is_dir(path):
        return []
    fs, hpath = _hadoop(path)
    if fs is not None:
        return [s.getPath().getName() for s in fs.listStatus(hpath) if not dirs_only or s.isDirectory()]
    afs, apath = _arrow(path)
    return [i.base_name for i in afs.get_file_info(pafs.FileSelector(apath))
            if not dirs_only or i.type == pafs.FileType.Directory]


def list_files(path: str) -> list[tuple[str, int, int]]:
    """Name, modification time (ms since 1970) and length of the files directly
    under ``path`` (empty if it does not exist)."""
    if not is_dir(path):
        return []
    fs, hpath = _hadoop(path)
    if fs is not None:
        return [(s.getPath().getName(), s.getModificationTime(), s.getLen()) for s in fs.listStatus(hpath) if s.isFile()]
    afs, apath = _arrow(path)
    return [(i.base_name, i.mtime_ns // 1_000_000, i.size) for i in afs.get_file_info(pafs.FileSelector(apath))
            if i.type == pafs.FileType.File]


def write_bytes(path: str, data: bytes) -> None:
    """Create or replace the file at ``path`` with ``data``."""
    fs, hpath = _hadoop(path)
    if fs is not None:
        out = fs.create(hpath, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
        return
    afs, apath = _arrow(path)
    afs.create_dir(apath.rsplit("/", 1)[0], recursive=True)
    with afs.open_output_stream(apath) as fh:
        fh.write(data)


def qualify(path: str) -> str:
    """``path`` with the scheme and authority Spark resolves it to."""
    fs, hpath = _hadoop(path)
    if fs is not None:
        return str(fs.makeQualified(hpath).toString())
    return path if "://" in path else f"file://{path}"


def delete_tree(path: str) -> None:
    """Remove ``path`` and everything under it."""
    fs, hpath = _hadoop(path)
    if fs is not None:
        fs.delete(hpath, True)
        return
    afs, apath = _arrow(path)
    afs.delete_dir(apath)
