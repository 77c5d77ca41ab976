"""File operations on any Hadoop-compatible file system that Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    return _resolve_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def opened_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Yield a line iterator over a plain or compressed text file, for reading its first lines."""
    fs, hadoop_path = _resolve_path(spark, path)
    java_io = spark._jvm.java.io
    compress = spark._jvm.org.apache.hadoop.io.compress
    codec = compress.CompressionCodecFactory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        yield (
            line.removeprefix("\ufeff") + "\n" for line in iter(reader.readLine, None)
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file, such as a SQL statement."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small control file. Fails if the file already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(
    spark: SparkSession, source: str, target: str, replace: bool = False
) -> None:
    """Rename a file or directory. Fails if the target exists, unless ``replace`` is set."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    _, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
    options[0] = (
        hadoop_fs.Options.Rename.OVERWRITE if replace else hadoop_fs.Options.Rename.NONE
    )
    context = hadoop_fs.FileContext.getFileContext(
        source_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source_path, target_path, options)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def draft_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging directory, deleting it and any remaining contents on exit."""
    staging_dir = f"{parent}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an output path whose contents replace those of ``folder`` on success.

    Existing data stays readable until the write completes. It is then moved to a sibling
    ``_replaced`` directory and never deleted, so a mistyped path cannot cause data loss.
    """
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path) or not len(fs.listStatus(hadoop_path)):
        yield folder
        return
    parent = hadoop_path.getParent().toString()
    name = hadoop_path.getName()
    with draft_folder(spark, parent) as staging_dir:
        yield f"{staging_dir}/{name}"
        backup_dir = f"{parent}/_replaced/{uuid.uuid4().hex}"
        fs.mkdirs(_resolve_path(spark, backup_dir)[1])
        rename(spark, folder, f"{backup_dir}/{name}")
        rename(spark, f"{staging_dir}/{name}", folder)
