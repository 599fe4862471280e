"""File-system helpers on the Hadoop FileSystem API (works for local, HDFS and object stores).

Only metadata operations run on the driver (listing, renaming, removing a
folder this run created); file contents are always written by Spark tasks.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.sql import SparkSession

from flowlake.session import run_id


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    return str(fs.makeQualified(hpath).toString())


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> list[str]:
    """Qualified paths of the files under ``folder``."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    it = fs.listFiles(hpath, recursive)
    out = []
    while it.hasNext():
        out.append(str(it.next().getPath().toString()))
    return out


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, hpath = _fs(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(hpath) if s.isDirectory()]


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def move_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a file or folder that this run made, in one step; False, and nothing changes, if ``dst`` exists."""
    jvm = spark.sparkContext._jvm
    (fs, s), (_, d) = _fs(spark, src), _fs(spark, dst)
    fs.mkdirs(d.getParent())
    try:
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(s, d, spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0))
    except Py4JJavaError:
        if fs.exists(d):
            return False
        raise
    return True


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small UTF-8 file in one step; False, and nothing changes, if ``path`` exists.

    The text is written beside the path and then renamed, so nobody ever reads a part of it.
    """
    draft = f"{path}.{run_id()}"
    fs, hpath = _fs(spark, draft)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode()))
    out.close()
    if move_new(spark, draft, path):
        return True
    fs.delete(hpath, False)
    return False


def task_client(folder: str) -> tuple[fs.FileSystem, str]:
    """A file-system client for Python tasks, which cannot call Hadoop's, and the path of ``folder`` in it.

    ``folder`` is a qualified path. Local and mounted folders, HDFS (its native client must be installed on the
    executors), S3, Google and Azure storage are known; any other scheme is an error.
    """
    scheme, _, rest = folder.rstrip("/").partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{rest.lstrip('/')}"
    authority, _, path = rest.removeprefix("//").partition("/")
    client, root = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority}/")
    return client, f"{root.rstrip('/')}/{path}"


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder that the current run created itself."""
    fs, hpath = _fs(spark, folder)
    if fs.exists(hpath):
        fs.delete(hpath, True)
