"""Small-file I/O and directory listings on any Hadoop-compatible file system configured in Spark."""

import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
    parent_dir, name = path.rsplit("/", 1)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def copy(spark: SparkSession, source: str, target: str) -> str:
    """Copy a file to a new path, possibly on another file system, and return the fully qualified target URI."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    delete_source, overwrite = False, False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *_get_filesystem_and_path(spark, source),
        fs,
        target_path,
        delete_source,
        overwrite,
        fs.getConf(),
    )
    return fs.makeQualified(target_path).toString()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or directory by path, size and modification time to detect rewrites and appends."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    n_bytes = fs.getContentSummary(hadoop_path).getLength()
    return f"{status.getPath()}:{n_bytes}:{status.getModificationTime()}"
