"""File system operations that the DataFrame API does not provide.

They use the Hadoop FileSystem API, so paths resolve as they do in Spark: local, HDFS or an object
store, with the session's credentials.
"""

from pyspark.sql import SparkSession


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths in ``folder`` that match a glob pattern."""
    file_system, path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Return the path, size and modification time (ms) of each file in ``folder``, including files Spark skips."""
    file_system, path = _get_fs_and_path(spark, folder)
    files = [status for status in file_system.listStatus(path) if status.isFile()]
    return [
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in files
    ]


def is_mounted(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is on the local file system, which on a cluster implies a shared mount."""
    file_system, _ = _get_fs_and_path(spark, location)
    return file_system.getUri().getScheme() == "file"


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a new location using buffered I/O."""
    hadoop_copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    hadoop_copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        False,
        spark._jsc.hadoopConfiguration(),
    )


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.createNewFile(path)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
