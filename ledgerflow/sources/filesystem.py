"""Utilities for listing and inspecting directories on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name, timestamp_millis, unix_millis


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str):
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return fs.globStatus(hadoop_path) or ()


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a Hadoop glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def resolve_existing_dir(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified, as Spark reports it. Raises if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no such folder: {path}")
    return fs.makeQualified(hadoop_path).toString()


def count_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths from the JVM to Python."""
    return len(df._jdf.inputFiles())


def list_files(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """List the ``path``, ``modified`` time and ``length`` of files under ``root``, opening none.

    Also includes files that Spark's readers skip: empty files and, up to ``depth`` levels deep,
    hidden files (names starting with a dot or an underscore).
    """
    scan_df = spark.read.load(literal(root), "binaryFile", recursiveFileLookup="true")
    listing_df = scan_df.select(
        "path", unix_millis("modificationTime").alias("millis"), "length"
    )
    hidden_patterns = (f"{literal(root)}/{'*/' * level}[._]*" for level in range(depth))
    hidden_statuses = [
        status for pattern in hidden_patterns for status in _glob_status(spark, pattern)
    ]
    skipped_files = [
        (status.getPath().toString(), status.getModificationTime(), status.getLen())
        for status in (*hidden_statuses, *_iter_empty_files(scan_df))
        if status.isFile()
    ]
    if skipped_files:
        listing_df = listing_df.union(
            spark.createDataFrame(skipped_files, listing_df.schema)
        ).distinct()
    return listing_df.select(
        "path", timestamp_millis("millis").alias("modified"), "length"
    )


def _iter_empty_files(scan_df: DataFrame) -> Iterator:
    """Yield the ``FileStatus`` of each empty file, which the scan lists but returns no row for."""
    spark = scan_df.sparkSession
    if scan_df.count() == count_files(scan_df):
        return
    uris = (
        _get_jvm_class(spark, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = _get_jvm_class(spark, "org.apache.spark.sql.Encoders").STRING()
    input_files_df = DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )
    for (uri,) in input_files_df.subtract(
        scan_df.select(input_file_name())
    ).toLocalIterator():
        fs, hadoop_path = _get_fs_and_path(
            spark, _get_jvm_class(spark, "java.net.URI")(uri)
        )
        status = fs.getFileStatus(hadoop_path)
        if not status.getLen():
            yield status


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file without deleting the source."""
    copy_args = (*_get_fs_and_path(spark, source), *_get_fs_and_path(spark, target))
    hadoop_conf = spark._jsc.hadoopConfiguration()
    _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").copy(
        *copy_args, False, hadoop_conf
    )


def get_dir_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_rows(spark: SparkSession, path: str) -> bool:
    """Return whether any Parquet file in a directory has a nonzero row count in its footer."""
    input_file_cls = _get_jvm_class(
        spark, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    for status in _glob_status(spark, f"{literal(path)}/*.parquet"):
        input_file = input_file_cls.fromStatus(status, spark._jsc.hadoopConfiguration())
        reader = _get_jvm_class(
            spark, "org.apache.parquet.hadoop.ParquetFileReader"
        ).open(input_file)
        row_count = reader.getRecordCount()
        reader.close()
        if row_count:
            return True
    return False


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty file, such as a marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def remove_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Intended for directories the caller has just created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
