"""File listing and small-file I/O for any Hadoop-compatible file system (HDFS, S3, local)."""

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

HIDDEN_PREFIXES = ("_", ".")


class FileInfo(NamedTuple):
    path: str
    size: int
    modified: int


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_total_size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(HIDDEN_PREFIXES))


def list_data_files(spark: SparkSession, path: str) -> Iterator[FileInfo]:
    """Recursively list the data files Spark would read from a file path, directory or glob."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    pending = list(fs.globStatus(hadoop_path) or [])
    while pending:
        status = pending.pop()
        if status.isDirectory():
            children = fs.listStatus(status.getPath())
            pending += [
                c
                for c in children
                if not c.getPath().getName().startswith(HIDDEN_PREFIXES)
            ]
        else:
            yield FileInfo(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )


def fingerprint(spark: SparkSession, paths: Iterable[str], settings: Any = None) -> str:
    """Hash the settings and each file's path, size and modification time, without reading file contents."""
    listing = sorted(file for path in paths for file in list_data_files(spark, path))
    return hashlib.sha256(json.dumps([listing, settings]).encode()).hexdigest()


def first_line(spark: SparkSession, path: str) -> str | None:
    """Read only the first line of a text file, decompressing it if needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    jvm = spark._jvm
    codec_factory = getattr(
        jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(spark._jsc.hadoopConfiguration()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        if codec is not None:
            stream = codec.createInputStream(stream)
        return jvm.java.io.BufferedReader(
            jvm.java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by :func:`write_document`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"Nothing is stored at {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small value as single-line JSON via a temporary file, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, join(hadoop_path.getParent().toString(), f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path)
    try:
        stream.write(f"{json.dumps(document)}\n".encode())
    finally:
        stream.close()
    jvm = spark._jvm
    rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    getattr(jvm, "org.apache.hadoop.fs.FileUtil").rename(
        fs, temp_path, hadoop_path, options
    )


def move_children(spark: SparkSession, source: str, target: str) -> None:
    """Move the non-hidden entries of ``source``, a directory written by the caller, into ``target``."""
    for name in list_child_names(spark, source):
        fs, hadoop_path = _get_fs_and_path(spark, join(source, name))
        if not fs.rename(hadoop_path, _get_fs_and_path(spark, join(target, name))[1]):
            raise OSError(f"{name} could not be moved from {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths the caller created during this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_on_exit(spark: SparkSession, path: str) -> None:
    """Like :func:`remove`, but deferred until the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
