"""Hadoop file system utilities: existence checks, renames, small control files and staging folders.

Only `copy_file` transfers row data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


def unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex[:12]}"


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, percent-encoded URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def parent(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).getParent().toString()


def same_file_system(spark: SparkSession, first: str, second: str) -> bool:
    return (
        _resolve(spark, first)[0].getUri().equals(_resolve(spark, second)[0].getUri())
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each entry name in `folder` to its size in bytes. Returns an empty dict if the folder is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return dict(
        sorted((status.getPath().getName(), status.getLen()) for status in statuses)
    )


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the absolute paths of the files that match `pattern`."""
    fs, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in fs.globStatus(hadoop_path) or ()
        if status.isFile()
    ]


def glob_files_by_listing(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the relative paths of the files that match `pattern` under `root`, which must end with a slash.

    Folders are listed level by level, because `glob_files` fails if it encounters any name containing a colon.
    """
    fs, path_class, matches = (
        _resolve(spark, root)[0],
        _hadoop_class(spark, "Path"),
        [""],
    )
    for segment in pattern.split("/"):
        glob_filter, folders, matches = (
            _hadoop_class(spark, "GlobFilter")(segment),
            matches,
            [],
        )
        if not glob_filter.hasPattern():
            matches = [
                folder + re.sub(r"\\(.)", r"\1", segment) + "/" for folder in folders
            ]
            continue
        for folder in folders:
            if fs.isDirectory(path_class(root + folder)):
                mount_fs, path = _resolve_through_mounts(spark, root + folder)
                matches += [
                    f"{folder}{status.getPath().getName()}/"
                    for status in mount_fs.listStatus(path, glob_filter)
                ]
    return [
        name.removesuffix("/") for name in matches if fs.isFile(path_class(root + name))
    ]


class StorageUsage(NamedTuple):
    files: int
    bytes: int


def get_usage(spark: SparkSession, folder: str) -> StorageUsage:
    """Return the file count and total bytes under `folder`."""
    fs, hadoop_path = _resolve(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a schema file or a saved cutoff."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8", errors="replace")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see partial content."""
    with staging(spark, parent(spark, path)) as staging_dir:
        fs, temp_path = _resolve(spark, f"{staging_dir}/text")
        stream = fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        replace_file(spark, f"{staging_dir}/text", path)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to `target`, which must not exist and may be on another file system."""
    fs, source_path = _resolve_through_mounts(spark, source)
    conf = fs.getConf()
    if fs.getUri().getScheme() == "file":
        # The default local file system looks for a checksum file, but cannot build its path if the name has a colon.
        uri = fs.getUri()
        fs = _hadoop_class(spark, "RawLocalFileSystem")()
        fs.initialize(uri, conf)
    _hadoop_class(spark, "FileUtil").copy(
        fs, source_path, *_resolve(spark, target), False, False, conf
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to `target`, which must not exist."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename the file `source` over `target`, atomically where the file system supports it."""
    fs, target_path = _resolve(spark, target)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(target)
    if fs.getUri().getScheme() == "file":
        # Spark may ship with Hive's local file system, which does not overwrite and would leave a stale checksum.
        uri, conf = fs.getUri(), fs.getConf()
        fs = _hadoop_class(spark, "LocalFileSystem")()
        fs.initialize(uri, conf)
    source_path = _resolve(spark, source)[1]
    if fs.rename(source_path, target_path):
        return
    # HDFS and object stores need an explicit overwrite option, which requires the FileContext API.
    rename_enum = _hadoop_class(spark, "Options$Rename")
    rename_options = _java_array(spark, rename_enum, [rename_enum.OVERWRITE])
    file_context = _hadoop_class(spark, "FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(source_path, target_path, rename_options)


def replace_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename the folder `source` to `target`, keeping any existing target as a hidden backup next to it."""
    if not exists(spark, target):
        move(spark, source, target)
        return
    parent_dir, _, name = qualify_path(spark, target).rpartition("/")
    backup_dir = f"{parent_dir}/{unique_name(f'.{name}.previous')}"
    move(spark, target, backup_dir)
    try:
        move(spark, source, target)
    except BaseException:
        move(spark, backup_dir, target)
        raise


def concatenate(spark: SparkSession, first: str, others: list[str]) -> bool:
    """Append `others` to `first` without copying data. Returns False if the file system does not support concat."""
    fs, hadoop_path = _resolve(spark, first)
    path_class = _hadoop_class(spark, "Path")
    try:
        fs.concat(
            hadoop_path,
            _java_array(spark, path_class, [path_class(path) for path in others]),
        )
    except UnsupportedOperationException:
        return False
    return True


class ManagedFolder:
    """A new, uniquely named folder. These are the only paths that this library ever deletes."""

    def __init__(self, spark: SparkSession, within: str, label: str) -> None:
        self._spark = spark
        self.path = qualify_path(spark, f"{within}/{unique_name(label)}")

    def remove(self) -> None:
        fs, hadoop_path = _resolve(self._spark, self.path)
        fs.delete(hadoop_path, True)


@contextmanager
def staging(spark: SparkSession, within: str) -> Iterator[str]:
    """Yield a new staging folder for uncommitted output, and delete it recursively on exit.

    The leading underscore hides it from Spark readers while it sits next to committed data.
    """
    folder = ManagedFolder(spark, within, "_staging")
    try:
        yield folder.path
    finally:
        folder.remove()


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_through_mounts(spark: SparkSession, path: str):
    """Resolve an existing path to its underlying file system, since mount tables such as `viewfs` fail on colons."""
    fs, hadoop_path = _resolve(spark, path)
    return _resolve(spark, fs.resolvePath(hadoop_path).toString())


def _java_array(spark: SparkSession, element_class, items: list):
    array = spark.sparkContext._gateway.new_array(element_class, len(items))
    array[:] = items
    return array
