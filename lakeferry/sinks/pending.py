"""Commit protocol for appends to file-based tables, which cannot be committed in a single catalog operation.

An append is committed by a single rename that moves its staged files into a hidden folder inside the table. The files
are then moved to their final locations one by one. If that is interrupted, the next read through `Table` completes it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from lakeferry import storage

PENDING_APPENDS_FOLDER = "_appends"


def finish(
    spark: SparkSession,
    location: str,
    get_partition_folder: Callable[[tuple[str, ...]], str],
) -> None:
    """Move the files of all committed appends into the table at `location`.

    `get_partition_folder` maps a partition's `column=value` path segments to its folder.
    """

    def move_files(folder: str, partition: tuple[str, ...]) -> None:
        names = [
            name
            for name in storage.children(spark, folder)
            if "=" in name or not name.startswith(("_", "."))
        ]
        files = [name for name in names if "=" not in name]
        target = get_partition_folder(partition) if files and partition else location
        for name in files:
            try:
                storage.move(spark, f"{folder}/{name}", f"{target}/{name}")
            except OSError:
                # The writer and a reader can race to move the same file, and only one of them succeeds.
                if storage.exists(spark, f"{folder}/{name}"):
                    raise
        for name in names:
            if "=" in name:
                move_files(f"{folder}/{name}", (*partition, name))

    for append_id in storage.children(spark, f"{location}/{PENDING_APPENDS_FOLDER}"):
        move_files(f"{location}/{PENDING_APPENDS_FOLDER}/{append_id}", ())
