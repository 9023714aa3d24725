"""Hadoop FileSystem helpers for operations that Spark's readers do not expose."""

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme, as Spark reports file names."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_first_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the name of the first data file under a directory, or ``None`` if none is found."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.isDirectory(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if not (name := entry.getPath().getName()).startswith(("_", ".")):
                return (
                    name
                    if entry.isFile()
                    else find_first_data_file(spark, entry.getPath())
                )
    return None


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_flag(spark: SparkSession, path: str, value: bool) -> None:
    """Store a boolean as a one-byte or empty file, so an interrupted write reads as false."""
    write_bytes(spark, path, b"1" if value else b"")


def read_flag(spark: SparkSession, path: str) -> bool:
    """Return the value last written by ``write_flag``, or ``False`` if the file is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).getLen() > 0
