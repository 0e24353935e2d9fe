"""Table maintenance jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakeferry import storage
from lakeferry.operators.keyed import get_latest_rows
from lakeferry.sinks.folded import MergeOnReadTable
from lakeferry.sinks.loads import LoadTable
from lakeferry.sinks.tables import LOAD_ID, Table


def deduplicate_table(
    spark: SparkSession, table: str, *, keys: Sequence[str], version: str
) -> None:
    """Rewrite a table to remove the duplicate rows and outdated versions left by repeated appends."""
    target = Table(spark, table)
    target.rewrite(get_latest_rows(target.read(), keys, version))


def list_unreferenced_folders(spark: SparkSession, table: str) -> list[str]:
    """List a table's orphaned folders, which hold replaced data or the output of failed runs.

    Nothing is deleted. The folders are safe to delete once all jobs started before this call have finished.
    """
    deltas = MergeOnReadTable(spark, table).deltas
    target = deltas if deltas.exists() else LoadTable(spark, table)
    paths = (
        target.loads().values()
        if LOAD_ID in target.partition_columns()
        else [target.details()["Location"]]
    )
    table_root = storage.qualify_path(spark, target.home())
    referenced = {
        storage.qualify_path(spark, path)
        .removeprefix(f"{table_root}/")
        .partition("/")[0]
        for path in paths
    }
    return [
        f"{table_root}/{name}"
        for name in storage.children(spark, table_root)
        if name not in referenced and name[0] != "_"
    ]
