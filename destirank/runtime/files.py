"""Utilities for small files, such as markers and reports, using Spark's Hadoop FileSystem API."""

import json
import uuid

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found at or under `path`, if any, without a full listing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        file_iterator = fs.listFiles(hadoop_path, True)
        while file_iterator.hasNext():
            name = file_iterator.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: object) -> None:
    write_text(spark, path, json.dumps(content, indent=2, ensure_ascii=False) + "\n")


def read_json(spark: SparkSession, path: str):
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def signature(spark: SparkSession, path: str) -> list[int]:
    """Return the size, file count and modification time of `path`, used to detect a replaced input."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return [
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _get_filesystem_and_path(spark, source)
    if not fs.rename(source_path, _get_filesystem_and_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}.")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Use only on folders written by the current run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder under `parent` that is deleted when the application exits."""
    folder = f"{parent}/temporary-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder
