"""Read files whose names are listed in a DataFrame.

Spark's readers take paths as a Python list, treat each as a glob, skip names that start with `_` or
`.`, and fail on the first missing file. That does not suit names that arrive as data, so this module
fetches file metadata and contents on the executors. The names stay distributed, and large files are
split into byte ranges that are read in parallel. Access goes through Arrow's file systems (`file`,
`hdfs`, `s3`, `gs`, `abfs`), using credentials from the executors' environment.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, chain, compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    format_string,
    greatest,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from lakeferry import storage
from lakeferry.errors import require
from lakeferry.frames import create_local_df
from lakeferry.session import core_count, register_pickle_by_value

register_pickle_by_value(__name__)

RANGE_BYTES = 8 << 20

# Opening a file takes about as long as reading and parsing this many bytes.
_OPEN_COST_BYTES = 32 << 10
_BYTES_PER_TASK = 128 << 20
_MIN_BYTES_PER_TASK = 4 << 20
_READ_AHEAD_BYTES = 64 << 10
_OUTPUT_BATCH_BYTES = 1 << 20
_REQUESTS_IN_FLIGHT = 8

# Up to this many files, checking for a BOM on the driver is faster than launching a Spark job.
_SMALL_FILE_COUNT = 500

# Path length limits of a locally mounted file system.
_MAX_PATH_BYTES, _MAX_SEGMENT_BYTES = 4095, 255

_SCHEMES = ("file:", "hdfs:", "s3:", "gs:", "abfs:", "abfss:")
_COMPRESSED_EXTENSION_PATTERN = r"\.(gz|bz2|zst)"
_FILE_VERSION_SCHEMA = StructType().add("file_bytes", "long").add("modified_ns", "long")

FileVersion = tuple[int | None, int | None]
Block = tuple[int, bytes | None]


def add_file_metadata(
    rows: DataFrame, bucket_path: str, name_column: str = "object_name"
) -> DataFrame:
    """Add `file_bytes` and `modified_ns` for each file. Both are null for a null name or a missing file.

    Also adds `name_refused`, which is true if the storage client rejected the name. Such a file may still exist.
    """
    bucket_uri = _arrow_uri(rows.sparkSession, bucket_path)

    def add_versions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _BucketReader(bucket_uri)
        for batch in batches:
            versions = list(
                reader.overlapped(reader.version, batch[name_column].to_pylist())
            )
            for index, name in enumerate(_FILE_VERSION_SCHEMA.names):
                batch = batch.append_column(
                    name, pa.array([v and v[index] for v in versions], pa.int64())
                )
            yield batch.append_column(
                "name_refused", pa.array([v is None for v in versions], pa.bool_())
            )

    return rows.mapInArrow(
        add_versions,
        StructType([*rows.schema, *_FILE_VERSION_SCHEMA]).add(
            "name_refused", "boolean"
        ),
    )


def is_arrow_supported(spark: SparkSession, bucket_path: str) -> bool:
    """Return whether Arrow supports the file system of `bucket_path`."""
    return _arrow_uri(spark, bucket_path).startswith(_SCHEMES)


def find_files_with_bom(
    spark: SparkSession, bucket_path: str, names: list[str]
) -> list[str]:
    """Return the files that start with a UTF-8 BOM, or an empty list if Arrow does not support the file system."""
    if not is_arrow_supported(spark, bucket_path):
        return []
    bucket_uri = _arrow_uri(spark, bucket_path)

    def filter_bom_files(file_names: list[str]) -> list[str]:
        reader = _BucketReader(bucket_uri)
        return list(
            compress(
                file_names, reader.overlapped(reader.has_byte_order_mark, file_names)
            )
        )

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch([filter_bom_files(batch[0].to_pylist())], batch.schema)
            for batch in batches
        )

    if len(names) <= _SMALL_FILE_COUNT:
        return filter_bom_files(names)
    files = create_local_df(spark, list(zip(names)), "object_name string").repartition(
        core_count(spark)
    )
    return files.mapInArrow(filter_partition, files.schema).toArrow()[0].to_pylist()


def read_lines(
    files: DataFrame,
    bucket_path: str,
    tasks: int | None = None,
    *,
    keep_empty: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Explode each row from `add_file_metadata` into one row per line of its file, adding `line_text`.

    Lines are split on line feeds only, and empty lines are dropped unless `keep_empty` is set.
    Compressed files are detected by extension and read by one task each. A file that is missing, or has
    changed since its metadata was fetched, produces a null line; its other lines are then unreliable.
    """
    bucket_uri = _arrow_uri(files.sparkSession, bucket_path)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _BucketReader(bucket_uri)
        for batch in batches:
            range_columns = (
                batch.select(
                    ["object_name", "range_start", *_FILE_VERSION_SCHEMA.names]
                )
                .to_pydict()
                .values()
            )
            block_iters = (
                reader.blocks(name, (*version,), start, range_bytes)
                for name, start, *version in zip(*range_columns)
            )
            prefetched = reader.overlapped(
                lambda blocks: chain(list(islice(blocks, 2)), blocks), block_iters
            )
            indexed_blocks = (
                (row_index, data)
                for row_index, blocks in enumerate(prefetched)
                for data in blocks
                if data != b""
            )
            yield from (
                _explode_lines(batch.drop_columns("range_start"), group, keep_empty)
                for group in _batch_blocks(indexed_blocks)
            )

    is_splittable = ~col("object_name").rlike(rf"{_COMPRESSED_EXTENSION_PATTERN}\z")
    last_byte = greatest(when(is_splittable, col("file_bytes") - 1), lit(0))
    return (
        files.withColumn(
            "range_start", explode(sequence(lit(0), last_byte, lit(range_bytes)))
        )
        .repartition(tasks or core_count(files.sparkSession))
        .mapInArrow(
            read_ranges,
            StructType([*files.schema, StructField("line_text", BinaryType())]),
        )
        .withColumn("line_text", col("line_text").cast("string"))
    )


def require_unchanged_files(lines_df: DataFrame) -> DataFrame:
    """Make actions on the output of `read_lines` fail if a file is missing or changed after its metadata lookup."""
    message = format_string("%s changed while it was read", "object_name")
    return require(lines_df, col("line_text").isNotNull(), message)


def task_count_for_files(files: DataFrame) -> int:
    """Compute `task_count` for the output of `add_file_metadata`."""
    file_count, total_bytes = files.agg(count("*"), F.sum("file_bytes")).first()
    return task_count(file_count, total_bytes or 0, core_count(files.sparkSession))


def task_count(file_count: int, total_bytes: int, cores: int) -> int:
    """Return the task count for `read_lines`: one per core given enough data, and more to limit task size."""
    cost = total_bytes + file_count * _OPEN_COST_BYTES
    return max(min(cores, cost // _MIN_BYTES_PER_TASK), cost // _BYTES_PER_TASK, 1)


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub(r"^s3[an]:", "s3:", storage.to_uri(spark, path))


def _batch_blocks(found: Iterator[Block]) -> Iterator[list[Block]]:
    """Group blocks so that small files share an output batch, amortizing Arrow's per-call overhead."""
    group, size = [], 0
    for row_index, data in found:
        group.append((row_index, data))
        size += len(data or b"")
        if size >= _OUTPUT_BATCH_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def _explode_lines(
    batch: pa.RecordBatch, blocks: list[Block], keep_empty: bool
) -> pa.RecordBatch:
    """Explode the rows of `batch` into one row per line of their blocks. A None block produces one null line."""
    row_indices, contents = zip(*blocks)
    line_lists = pc.split_pattern(
        pa.array([(data or b"").removesuffix(b"\n") for data in contents], pa.binary()),
        b"\n",
    )
    lines = line_lists.values
    counts = line_lists.value_lengths().to_numpy()
    is_null = np.repeat([data is None for data in contents], counts)
    line_indices = np.flatnonzero(
        is_null | keep_empty | (pc.binary_length(lines).to_numpy() > 0)
    )
    lines = lines.take(pa.array(line_indices, mask=is_null[line_indices]))
    return batch.take(np.repeat(row_indices, counts)[line_indices]).append_column(
        "line_text", lines
    )


class _BucketReader:
    """Per-task reader for the files under a base URI."""

    def __init__(self, uri: str) -> None:
        self._system, base_path = FileSystem.from_uri(uri)
        self._prefix = base_path.rstrip("/") + "/"
        self._is_mounted = self._system.type_name == "local"

    def overlapped(self, func: Callable, items: Iterable) -> Iterator:
        """Map `func` over `items`, preserving order. Remote requests run concurrently to hide latency."""
        if self._is_mounted:
            yield from map(func, items)
            return
        with ThreadPoolExecutor(_REQUESTS_IN_FLIGHT) as pool:
            for group in batched(items, _REQUESTS_IN_FLIGHT):
                yield from pool.map(func, group)

    def version(self, name: str | None) -> FileVersion | None:
        """Return a file's (size, mtime), (None, None) if it is missing, or None if the client rejects its name."""
        if name is None or not self._can_hold(name):
            return None, None
        try:
            info = self._system.get_file_info(self._prefix + name)
        except pa.ArrowInvalid:
            return None
        return (info.size, info.mtime_ns) if info.is_file else (None, None)

    def has_byte_order_mark(self, name: str) -> bool:
        compression = (
            "detect" if re.search(rf"{_COMPRESSED_EXTENSION_PATTERN}\Z", name) else None
        )
        with self._system.open_input_stream(self._prefix + name, compression) as stream:
            return stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8

    def blocks(
        self, name: str, version: FileVersion, start: int, length: int
    ) -> Iterator[bytes | None]:
        """Yield blocks of complete lines that start in a byte range, then None if the file is missing or changed."""
        if version[0] is None:
            yield None
            return
        try:
            if re.search(rf"{_COMPRESSED_EXTENSION_PATTERN}\Z", name):
                yield from self._decompressed(name, length)
            else:
                yield self._range(name, start, start + length)
        except (OSError, pa.ArrowInvalid):
            if self.version(name) == version:
                raise
        if self.version(name) != version:
            yield None

    def _range(self, name: str, start: int, end: int) -> bytes:
        with self._system.open_input_file(self._prefix + name) as file:
            # Include the preceding byte to detect whether the range starts on a line boundary.
            offset = max(start - 1, 0)
            file.seek(offset)
            data = file.read(max(min(end, file.size()) - offset, 0))
            parts = [data.partition(b"\n")[2] if start else data]
            while parts[-1] and not parts[-1].endswith(b"\n"):
                remainder, line_feed, _ = file.read(_READ_AHEAD_BYTES).partition(b"\n")
                parts.append(remainder + line_feed)
        return b"".join(parts)

    def _decompressed(self, name: str, block_bytes: int) -> Iterator[bytes]:
        with self._system.open_input_stream(
            self._prefix + name, compression="detect"
        ) as stream:
            partial_line = b""
            while block := stream.read(block_bytes):
                complete_lines, line_feed, partial_line = (
                    partial_line + block
                ).rpartition(b"\n")
                yield complete_lines + line_feed
            yield partial_line

    def _can_hold(self, name: str) -> bool:
        """Return False for path traversal, or a name that a local file system would reject or resolve elsewhere."""
        segments = name.encode().split(b"/")
        if not self._is_mounted:
            return b".." not in segments
        has_valid_segments = all(
            part not in (b"", b".", b"..") and len(part) <= _MAX_SEGMENT_BYTES
            for part in segments
        )
        return (
            has_valid_segments
            and "\0" not in name
            and len((self._prefix + name).encode()) <= _MAX_PATH_BYTES
        )
