"""Hadoop FileSystem helpers that work with any path Spark can read: local, HDFS or an object store."""

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty directory."""
    file_system, hadoop_path = resolve(spark, path)
    return (
        file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)) > 0
    )


def requires_ascii_names(spark: SparkSession, path: str) -> bool:
    """Return whether the path is local and the JVM was started without a UTF-8 locale, as is common in containers."""
    file_system, _ = resolve(spark, path)
    encoding = getattr(spark._jvm, "java.lang.System").getProperty(
        "sun.jnu.encoding", "UTF-8"
    )
    return encoding != "UTF-8" and file_system.getUri().getScheme() == "file"


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it doesn't exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or directory. The target path must not already exist."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *resolve(spark, source),
        *resolve(spark, target),
        False,
        spark._jsc.hadoopConfiguration()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it doesn't exist."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
