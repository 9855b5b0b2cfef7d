"""Directory operations for local file systems, HDFS and object stores."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to ``folder`` was committed."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
