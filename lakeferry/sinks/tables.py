"""Catalog tables that stay intact when a write fails.

Spark's overwrite mode deletes a Parquet table before writing the new rows. This module writes to a new
folder first and then updates the table location in the catalog. Superseded folders are never deleted,
so running queries can finish and retention is left to the table owner.

Tables in another catalog or in a table format are written through their connector instead, and have
that connector's guarantees. Each table is assumed to have a single writer at a time.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakeferry import storage
from lakeferry.errors import LoadRefused, TableNotFoundError, refusing
from lakeferry.frames import create_empty_df, read_materialized
from lakeferry.functions.sql import literal, quoted
from lakeferry.schema import Schema
from lakeferry.session import new_scratch_path
from lakeferry.sinks import pending
from lakeferry.sinks.projects import resolve_dataset

# Lineage columns record each row's source. They are not part of a table's declared schema.
# The Hive metastore cannot filter on a partition column whose name starts with an underscore.
LOAD_ID = "ferry_load"
LOAD_FOLDER = "ferry_folder"
LOAD_FILE = "ferry_file"
LOAD_WINDOW = "ferry_window"
LINEAGE_COLUMNS = (LOAD_ID, LOAD_FOLDER, LOAD_FILE, LOAD_WINDOW)

# Internal columns that a stream adds while validating lines. They are never exposed in a table.
LINE_FAULT = "ferry_fault"
LINE_TEXT = "ferry_line"
RESERVED_COLUMNS = (*LINEAGE_COLUMNS, LINE_FAULT, LINE_TEXT)

_INCOMING = "_incoming_"
_OUTGOING = "_outgoing_"
_APPENDING = "_appending_"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNSAFE_PROVIDERS = ("view", "hive", "orc", "avro", "json", "csv", "xml", "text")
_TABLE_NAME = re.compile(
    r"(?:spark_catalog\.)?(?:(?P<dataset>(?:.+:|\w+\.)?\w+)\.)?(?P<table>\w+)", re.ASCII
)


def create_dataset(spark: SparkSession, dataset: str, location: str) -> None:
    """Create the database `dataset` at `location` if it does not exist."""
    name = literal(resolve_dataset(spark, dataset))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({name}) LOCATION {literal(location)}"
    )


class Table:
    """A table identified by `[[catalog.]dataset.]table`, or by `project:dataset.table` as resolved by `projects`."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        parts = _TABLE_NAME.fullmatch(name)
        if parts is None:
            raise ValueError(f"{name!r} is not a table name")
        self.spark = spark
        self.dataset = resolve_dataset(
            spark, parts["dataset"] or spark.catalog.currentDatabase()
        )
        self.short_name = parts["table"]
        self.name = f"{self.dataset}.{self.short_name}"
        self.sql_name = self._sibling("")

    @classmethod
    def named_after(cls, spark: SparkSession, dataset: str, name: str) -> Self:
        """Return the table whose name is derived from a file or folder name.

        The catalog is case-insensitive and rejects most punctuation. Names that need normalizing get
        a checksum suffix, so that `Cities` and `cities` do not collide.
        """
        normalized = re.sub("[^a-z0-9_]", "_", name.lower())
        return cls(
            spark,
            f"{dataset}.{normalized}"
            + ("" if normalized == name else f"_{zlib.crc32(name.encode()):08x}"),
        )

    @classmethod
    def all_in(cls, spark: SparkSession, dataset: str) -> list[Self]:
        """List the tables in a dataset, excluding temporary views and staging tables."""
        table_rows = spark.sql(
            f"SHOW TABLES IN IDENTIFIER({literal(resolve_dataset(spark, dataset))})"
        ).collect()
        names = [row.tableName for row in table_rows if not row.isTemporary]
        staging_prefixes = (_INCOMING, _OUTGOING, _APPENDING)
        return [
            cls(spark, f"{dataset}.{name}")
            for name in names
            if not name.startswith(staging_prefixes)
        ]

    def exists(self) -> bool:
        catalog = self.spark.catalog
        if catalog.tableExists(self.sql_name):
            return True
        if catalog.tableExists(self._sibling(_OUTGOING)) and catalog.tableExists(
            self._sibling(_INCOMING)
        ):
            # Complete a swap that is in progress, or was interrupted, between the two renames in `_new_entry`.
            self._promote_incoming()
            return True
        return False

    def read(self, *, lineage: bool = False) -> DataFrame:
        """Read the table's current rows, including the lineage columns if `lineage` is set."""
        if not self.exists():
            raise TableNotFoundError(f"table {self.name} does not exist")
        if location := self._location_of_files():
            pending.finish(self.spark, location, self._partition_folder)
        self.spark.catalog.refreshTable(self.sql_name)
        df = self.spark.table(self.sql_name)
        return df if lineage else df.drop(*LINEAGE_COLUMNS)

    def read_or_empty(self, schema: Schema) -> DataFrame:
        """Read the table, or return an empty DataFrame with `schema` if no load has created it yet."""
        return (
            self.read()
            if self.exists()
            else create_empty_df(self.spark, schema.struct_type())
        )

    def details(self) -> dict[str, str]:
        """Return the table's catalog metadata, such as `Location` and `Provider`."""
        metadata = [
            tuple(row[:2])
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name}").collect()
        ]
        return dict(metadata[metadata.index(("# Detailed Table Information", "")) :])

    def partition_columns(self) -> list[str]:
        col_names = [
            row.col_name
            for row in self.spark.sql(f"DESCRIBE {self.sql_name}").collect()
        ]
        return (
            col_names[col_names.index("# col_name") + 1 :]
            if "# col_name" in col_names
            else []
        )

    def has_connector(self) -> bool:
        """Return whether the table is backed by another catalog or a table format, rather than plain Parquet.

        Raises `LoadRefused` for views and other plain file formats, which cannot be replaced safely.
        """
        if "." in self.dataset:
            return True
        provider = (
            self.details().get("Provider", "view").lower()
            if self.exists()
            else "parquet"
        )
        if provider in _UNSAFE_PROVIDERS:
            raise LoadRefused(
                f"{self.name} is not a Parquet table, so its files cannot be exchanged"
            )
        return provider != "parquet"

    def home(self) -> str:
        """Return the table's root data folder, which contains one subfolder per write."""
        return f"{unquote(self.spark.catalog.getDatabase(self.dataset).locationUri)}/{self.short_name}.data"

    def new_folder(self) -> str:
        return f"{self.home()}/{storage.unique_name('rows')}"

    def replace(
        self,
        df: DataFrame,
        schema: StructType | None = None,
        temp_dir: str | None = None,
    ) -> None:
        """Create the table, or replace its schema and data. `schema` is the declared schema of `df`.

        If `temp_dir` is given, data is staged there so that a failed run leaves no orphan files in the table's folder.
        """
        if self.has_connector():
            with self._staged(df, temp_dir) as staged_df:
                writer = staged_df.to(schema or staged_df.schema).writeTo(self.sql_name)
                provider = self.details().get("Provider") if self.exists() else None
                (writer.using(provider) if provider else writer).createOrReplace()
            return
        folder = self.new_folder()
        if temp_dir is None:
            write_folder(df, folder)
        else:
            with storage.staging(self.spark, temp_dir) as staging_dir:
                write_folder(df, f"{staging_dir}/rows")
                transfer_folder(self.spark, df.schema, f"{staging_dir}/rows", folder)
        self._point_at(folder, schema or df.schema)

    def append(self, df: DataFrame, temp_dir: str) -> None:
        """Append rows matching the table's schema. File-based tables write the data only once; see `pending`."""
        location = self._location_of_files()
        if location is None:
            with self._staged(df, temp_dir) as staged_df:
                staged_df.write.insertInto(self.sql_name)
            return
        staging_table = self._sibling(_APPENDING)
        commit_dir = storage.ManagedFolder(
            self.spark, f"{location}/{pending.PENDING_APPENDS_FOLDER}", "rows"
        )
        is_same_fs = storage.same_file_system(self.spark, temp_dir, location)
        with storage.staging(
            self.spark, temp_dir if is_same_fs else location
        ) as staging_dir:
            # Copy the table definition so that Spark writes with the same format, partitioning and bucketing.
            self._retire(staging_table)
            self.spark.sql(
                f"CREATE TABLE {staging_table} LIKE {self.sql_name} LOCATION {literal(f'{staging_dir}/rows')}"
            )
            try:
                with refusing():
                    df.write.insertInto(staging_table)
            finally:
                self._retire(staging_table)
            storage.move(self.spark, f"{staging_dir}/rows", commit_dir.path)
        pending.finish(self.spark, location, self._partition_folder)
        self.spark.catalog.refreshTable(self.sql_name)
        commit_dir.remove()

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite all rows, preserving the schema and partitioning. `df` may be derived from the table itself."""
        if self.has_connector():
            with self._staged(df, None) as staged_df:
                staged_df.writeTo(self.sql_name).overwrite(lit(True))
            return
        schema = self.read(lineage=True).schema
        partition_cols = self.partition_columns()
        if LOAD_ID in partition_cols:
            raise LoadRefused(
                f"table {self.name} is kept in loads, which a rewrite of all rows would lose"
            )
        folder = self.new_folder()
        write_folder(df, folder, partition_cols)
        if not partition_cols:
            self._point_at(folder, schema)
            return
        with self._new_entry(schema, folder, partition_cols) as staging_table:
            self.spark.catalog.recoverPartitions(staging_table)

    def _location_of_files(self) -> str | None:
        """Return the location of a file-based table, or None for a view or connector-backed table."""
        details = {} if "." in self.dataset else self.details()
        is_file_based = details.get("Provider", "").lower() in (
            "parquet",
            *_UNSAFE_PROVIDERS,
        )
        return details.get("Location") if is_file_based else None

    def _partition_folder(self, segments: Sequence[str]) -> str:
        """Add the partition if it is missing and return its location. Existing ones may have custom locations."""
        pairs = (map(unquote, segment.split("=", 1)) for segment in segments)
        specs = (
            f"{quoted(name)} = {'NULL' if value == _NULL_PARTITION else literal(value)}"
            for name, value in pairs
        )
        partition_clause = f"PARTITION ({', '.join(specs)})"
        self.spark.sql(
            f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {partition_clause}"
        )
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self.sql_name} {partition_clause}"
        ).collect()
        return next(
            row.data_type
            for row in metadata
            if row.col_name == "Location" and "/" in row.data_type
        )

    def _point_at(self, folder: str, schema: StructType) -> None:
        """Publish an unpartitioned folder. This is atomic unless the table's schema or partitioning changes."""
        if not self.exists():
            self._create(self.sql_name, schema, folder)
        elif (
            _to_nullable_ddl(self.read(lineage=True).schema) == _to_nullable_ddl(schema)
            and not self.partition_columns()
        ):
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} SET LOCATION {literal(folder)}"
            )
            self.spark.catalog.refreshTable(self.sql_name)
        else:
            with self._new_entry(schema, folder):
                pass

    @contextmanager
    def _new_entry(
        self, schema: StructType, folder: str, partition_cols: Sequence[str] = ()
    ) -> Iterator[str]:
        """Yield a staging table for the caller to finish setting up, then swap it in under this table's name.

        The catalog cannot change schema, location and partitions atomically, so the table is built
        separately and swapped in with two renames. `exists` completes a swap interrupted between them.
        """
        incoming = self._sibling(_INCOMING)
        outgoing = self._sibling(_OUTGOING)
        table_exists = self.exists()
        self._retire(outgoing)
        self._retire(incoming)
        self._create(incoming, schema, folder, partition_cols)
        yield incoming
        if table_exists:
            self._rename(self.sql_name, outgoing)
        self._promote_incoming()
        self._retire(outgoing)

    def _create(
        self,
        table_name: str,
        schema: StructType,
        folder: str,
        partition_cols: Sequence[str] = (),
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))})"
            if partition_cols
            else ""
        )
        storage.make_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_to_nullable_ddl(schema)}) USING parquet {partition_clause} LOCATION {literal(folder)}"
        )

    def _promote_incoming(self) -> None:
        table_exists = self.spark.catalog.tableExists
        try:
            self._rename(self._sibling(_INCOMING), self.sql_name)
        except AnalysisException:
            # The writer and a reader may race on this rename, and only one of them succeeds.
            if table_exists(self._sibling(_INCOMING)) or not table_exists(
                self.sql_name
            ):
                raise

    def _retire(self, table_name: str) -> None:
        """Release a table name without deleting data. Managed tables are renamed, since DROP deletes their files."""
        if not self.spark.catalog.tableExists(table_name):
            return
        if self.spark.catalog.getTable(table_name).tableType == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {table_name}")
        else:
            self._rename(
                table_name,
                self._sibling(storage.unique_name("replaced").replace("-", "_") + "_"),
            )

    @contextmanager
    def _staged(self, df: DataFrame, temp_dir: str | None) -> Iterator[DataFrame]:
        """Materialize `df` so that validation errors surface before the connector starts writing."""
        with storage.staging(
            self.spark, temp_dir or new_scratch_path(self.spark, "table")
        ) as staging_dir:
            write_folder(df, f"{staging_dir}/rows")
            yield read_materialized(self.spark, df.schema, f"{staging_dir}/rows")

    def _rename(self, old_name: str, new_name: str) -> None:
        self.spark.sql(f"ALTER TABLE {old_name} RENAME TO {new_name}")

    def _sibling(self, prefix: str) -> str:
        return ".".join(
            map(quoted, (*self.dataset.split("."), prefix + self.short_name))
        )


def write_folder(
    df: DataFrame, folder: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write a new Parquet folder, raising `LoadRefused` if a row fails validation."""
    with refusing():
        df.write.parquet(folder, partitionBy=list(partition_cols))


def transfer_folder(
    spark: SparkSession, schema: StructType, source: str, target: str
) -> None:
    """Move staged Parquet files to `target`, or copy them in parallel if it is on another file system."""
    if storage.same_file_system(spark, source, target):
        storage.move(spark, source, target)
    else:
        read_materialized(spark, schema, source).write.parquet(target)


def _to_nullable_ddl(schema: StructType) -> str:
    return schema.toNullable().toDDL()
