"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: JavaObject) -> JavaObject:
    return path.getFileSystem(spark._jsc.hadoopConfiguration())


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    fs_path = hadoop_path(spark, path)
    return get_file_system(spark, fs_path), fs_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.exists(fs_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(fs_path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files and folders that match a glob, in ascending order."""
    fs, fs_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(fs_path) or ()]


def read_text(spark: SparkSession, path: str) -> str:
    fs, fs_path = _get_fs_and_path(spark, path)
    stream = fs.open(fs_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. An existing file is never overwritten."""
    fs, fs_path = _get_fs_and_path(spark, path)
    staging_path = fs_path.suffix(f".{uuid.uuid4().hex}")
    stream = fs.create(staging_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    move_into_place(spark, staging_path.toString(), path)


def move_into_place(spark: SparkSession, staging_path: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, fs_path = _get_fs_and_path(spark, path)
    fs.mkdirs(fs_path.getParent())
    if fs.exists(fs_path) or not fs.rename(hadoop_path(spark, staging_path), fs_path):
        raise FileExistsError(f"{path} was written by another job in the meantime")


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Return the number of row groups in a Parquet file, which limits its read parallelism."""
    footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), hadoop_path(spark, path)
    )
    return footer.getBlocks().size()


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Load files recursively from the path; contents are read only if the ``content`` column is used."""
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a metadata hash that changes when a file at or below the path is added, removed or rewritten."""
    fs, fs_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(fs_path)
    if status.isFile():
        metadata = (
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime(),
        )
    else:
        checksum_expr = "bit_xor(xxhash64(path, length, modificationTime))"
        metadata = tuple(
            read_binary_files(spark, path).selectExpr("count(*)", checksum_expr).first()
        )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]
