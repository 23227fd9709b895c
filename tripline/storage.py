"""File-system steps on table folders, through Hadoop's FileSystem API.

The jobs only delete or rename folders they created themselves inside their
own warehouse folder (partition leaves, staging folders, journals). The
calls go through the JVM so they work on any Hadoop-compatible store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_table(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a data file or a partition folder (one listing call)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return False
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder the calling job wrote itself."""
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def rename(spark: SparkSession, source: str, target: str, new: bool = False) -> None:
    """Move a file or folder. With ``new`` the target must not exist yet."""
    fs, src = _fs(spark, source)
    jvm = spark.sparkContext._jvm
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs.mkdirs(dst.getParent())
    # A folder would be moved into an existing one.
    if new and fs.exists(dst):
        raise OSError(f"{target} exists already")
    if not fs.rename(src, dst):
        raise OSError(f"could not move {source} to {target}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder unless it exists."""
    fs, hpath = _fs(spark, path)
    fs.mkdirs(hpath)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def list_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[str]:
    """Paths of the files below ``path``, at any depth, whose name ends with ``suffix``."""
    fs, hpath = _fs(spark, path)
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        file = files.next().getPath()
        if file.getName().endswith(suffix):
            found.append(file.toString())
    return found
