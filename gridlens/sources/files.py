"""File utilities for any file system available through the session's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it doesn't exist."""
    file_system, jvm_path = hadoop_path(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    # Concatenate the paths in the JVM, because fetching them individually costs three Py4J calls each.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(jvm_path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def read_text(spark: SparkSession, path: str) -> str:
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.open(jvm_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, path: str, text: str, draft_path: str
) -> None:
    """Create a file atomically by writing to ``draft_path`` and renaming it. Never overwrites an existing file."""
    file_system, jvm_path = hadoop_path(spark, path)
    _, jvm_draft_path = hadoop_path(spark, draft_path)
    stream = file_system.create(jvm_draft_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(jvm_path) or not file_system.rename(jvm_draft_path, jvm_path):
        raise FileExistsError(path)
