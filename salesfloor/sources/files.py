"""Filesystem steps through the cluster's Hadoop filesystem.

Going through Hadoop's filesystem API means the same code publishes to a local
disk, HDFS or an object store, whichever the cluster is configured for.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def list_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the plain files in a folder; empty if the folder is missing."""
    fs = _fs(spark, folder)
    p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Names of everything in a folder; empty if the folder is missing."""
    fs = _fs(spark, folder)
    p = _path(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def make_dirs(spark: SparkSession, folder: str) -> None:
    _fs(spark, folder).mkdirs(_path(spark, folder))


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` onto ``target``, replacing it in one rename.

    On HDFS this is ``FileContext``'s overwriting rename, and on a local disk
    the raw filesystem's rename (POSIX ``rename``); both are atomic, so a
    reader sees the old file or the new one, never a missing or half-written
    file.  The local checksum file Hadoop wrote beside the staged file is
    dropped first, so no ``.crc`` file follows it into the target folder.
    Object stores emulate rename by copy and delete, so there the swap is not
    atomic.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = _path(spark, source)
    dst = _path(spark, target)
    fs = dst.getFileSystem(conf)
    checksummed = jvm.java.lang.Class.forName("org.apache.hadoop.fs.ChecksumFileSystem")
    if fs.getScheme() == "file" and checksummed.isInstance(fs):
        crc = _path(spark, f"{source.rsplit('/', 1)[0]}/.{source.rsplit('/', 1)[1]}.crc")
        fs.delete(crc, False)
        raw = fs.getRawFileSystem()
        if not raw.rename(src, dst):
            raise OSError(f"could not move {source} to {target}")
        return
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst.toUri(), conf)
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(src, dst, rename_opts)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made itself (staging, scratch)."""
    _fs(spark, path).delete(_path(spark, path), True)
