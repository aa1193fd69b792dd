"""Names and moves of files on any file system that Spark can read."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def on_file_system(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def file_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """The names in a folder that match a pattern, case-sensitive and sorted."""
    files, path = on_file_system(spark, f"{folder}/{pattern}")
    return sorted(status.getPath().getName() for status in files.globStatus(path) or [])


def move(spark: SparkSession, source: str, folder: str) -> bool:
    """Move a file into a folder, which is made if missing. A file there with its name is left alone."""
    files, path = on_file_system(spark, source)
    _, target = on_file_system(spark, f"{folder}/{path.getName()}")
    files.mkdirs(target.getParent())
    return not files.exists(target) and files.rename(path, target)


def create_new(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it is there already, also when two try at the same time."""
    files, target = on_file_system(spark, path)
    files.mkdirs(target.getParent())
    try:
        return files.createNewFile(target)
    except Py4JJavaError as failure:
        if "FileAlreadyExists" in failure.java_exception.getClass().getName():
            return False
        raise
