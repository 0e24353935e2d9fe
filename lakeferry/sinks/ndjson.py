"""Write a `line_text` column as a single file or a folder of shards.

Output is written to a staging folder next to the target and then renamed, so a failed run leaves
the previous output intact.
"""

from __future__ import annotations

import os
import shutil
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession

from lakeferry import storage
from lakeferry.errors import refusing
from lakeferry.frames import create_local_df
from lakeferry.session import register_pickle_by_value

register_pickle_by_value(__name__)

_COPY_BUFFER_BYTES = 8 << 20
_LOCAL_SCHEME = "file:"


def write_file(lines: DataFrame, path: str) -> None:
    """Write `lines` to a single UTF-8 file at `path`, in no guaranteed order. Empty input produces an empty file.

    Shards are written in parallel and then concatenated as bytes, which avoids shuffling to a single partition.
    """
    spark = lines.sparkSession
    with storage.staging(spark, storage.parent(spark, path)) as staging:
        with refusing():
            lines.select("line_text").write.text(
                f"{staging}/shards", compression="none"
            )
        storage.replace_file(spark, _merge_shards(spark, staging), path)


def write_shards(
    lines: DataFrame,
    folder: str,
    *,
    partition_by: str | None = None,
    compression: str | None = None,
) -> None:
    """Write `lines` as `part-*` files in `folder`, optionally partitioned by the `partition_by` column.

    An existing folder is kept as a hidden backup next to the new one.
    """
    spark = lines.sparkSession
    partition_columns = [partition_by] if partition_by else []
    with storage.staging(spark, storage.parent(spark, folder)) as staging:
        with refusing():
            writer = lines.select("line_text", *partition_columns).write.partitionBy(
                partition_columns
            )
            writer.text(f"{staging}/shards", compression=compression)
        storage.replace_folder(spark, f"{staging}/shards", folder)


def _merge_shards(spark: SparkSession, staging: str) -> str:
    """Merge all shards into one file using the best method the file system supports, and return its path."""
    shards = _list_shards(spark, f"{staging}/shards")
    merged_path = f"{staging}/joined"
    if not shards:
        storage.write_text(spark, merged_path, "")
        return merged_path
    first_shard, *other_shards = shards
    if not other_shards or storage.concatenate(spark, first_shard, other_shards):
        return first_shard
    if merged_path.startswith(_LOCAL_SCHEME):
        copies = [
            (shard, merged_path, offset)
            for shard, offset in zip(shards, accumulate(shards.values(), initial=0))
        ]
        create_local_df(
            spark, copies, "shard string, target string, offset long"
        ).foreach(_write_shard_at_offset)
        if storage.children(spark, staging).get("joined") != sum(shards.values()):
            raise OSError(
                f"{merged_path} is incomplete; a file: path must be a mount that all executors share"
            )
        return merged_path
    # Fall back to a single writer for stores that support neither concatenation nor writing at an offset.
    spark.read.text(storage.escape_glob(f"{staging}/shards"), lineSep="\n").coalesce(
        1
    ).write.text(merged_path, "none")
    return next(iter(_list_shards(spark, merged_path)))


def _list_shards(spark: SparkSession, folder: str) -> dict[str, int]:
    entries = storage.children(spark, folder).items()
    return {
        f"{folder}/{name}": size
        for name, size in entries
        if name.startswith("part-") and size
    }


def _write_shard_at_offset(copy: Row) -> None:
    """Copy a shard to its offset in the target file on a shared mount. Idempotent, so task retries are safe."""
    fd = os.open(
        copy.target.removeprefix(_LOCAL_SCHEME), os.O_WRONLY | os.O_CREAT, 0o666
    )
    with open(fd, "wb") as target, open(
        copy.shard.removeprefix(_LOCAL_SCHEME), "rb"
    ) as shard:
        target.seek(copy.offset)
        shutil.copyfileobj(shard, target, _COPY_BUFFER_BYTES)
