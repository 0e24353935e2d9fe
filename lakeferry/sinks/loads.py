"""Tables that support incremental, idempotent loads.

Each load is one partition of a regular catalog table. Its files are written before the partition
is registered, so the load becomes visible atomically and a rerun can check the catalog to see
whether its load is already committed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from lakeferry import storage
from lakeferry.errors import LoadRefused, SchemaConflictError
from lakeferry.functions.sql import literal
from lakeferry.schema import Schema, to_field_path
from lakeferry.sinks.tables import (
    LINEAGE_COLUMNS,
    LOAD_FILE,
    LOAD_FOLDER,
    LOAD_ID,
    LOAD_WINDOW,
    RESERVED_COLUMNS,
    Table,
    write_folder,
)

Transform = Callable[[DataFrame], DataFrame]

TARGET_FILE_BYTES = 256 << 20

_LINEAGE_COLUMNS = (
    StructField(LOAD_FILE, StringType()),
    StructField(LOAD_WINDOW, TimestampType()),
    StructField(LOAD_ID, StringType()),
    StructField(LOAD_FOLDER, StringType()),
)
_PARTITIONS = (LOAD_ID, LOAD_FOLDER)
_VALID_LOAD_ID = re.compile(r"[\w.-]+", re.ASCII)


class LoadTable(Table):
    """A table partitioned by load ID and folder."""

    def loads(self, load_id: str | None = None) -> dict[str, str]:
        """Return a mapping of load ID to folder, optionally filtered to `load_id`."""
        if not self.exists():
            return {}
        partition_spec = (
            f"PARTITION ({LOAD_ID} = {literal(load_id)})" if load_id else ""
        )
        partitions = self.spark.sql(
            f"SHOW PARTITIONS {self.sql_name} {partition_spec}"
        ).collect()
        return dict(
            [unquote(part.partition("=")[2]) for part in row.partition.split("/")]
            for row in partitions
        )

    def create(self, spark_schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._create(
                self.sql_name,
                StructType([*spark_schema, *_LINEAGE_COLUMNS]),
                self.home(),
                _PARTITIONS,
            )

    def check(self, schema: Schema) -> None:
        """Validate `schema` without changing the table, raising `LoadRefused` if `declare` would."""
        self._is_declared_as(schema)

    def declare(self, schema: Schema) -> None:
        """Create the table, or evolve it to `schema` without rewriting data files.

        The data of an existing unpartitioned table becomes its initial load.
        """
        if self._is_declared_as(schema):
            return
        spark_schema = StructType([*schema.struct_type(), *_LINEAGE_COLUMNS])
        if not self.exists():
            self.create(schema.struct_type())
        elif self.partition_columns():
            self._publish(spark_schema, self.loads())
        else:
            self._publish(spark_schema, {"initial": self.details()["Location"]})

    def make_room_for(self, schema: Schema) -> None:
        """Like `declare`, but a no-op if the table has already evolved to a compatible superset of `schema`."""
        try:
            self.declare(schema)
        except SchemaConflictError:
            if not self.exists() or Schema.of(self.read().schema).conflicts_with(
                schema
            ):
                raise

    def add(self, load_id: str, df: DataFrame, *, overwrite: bool = False) -> None:
        """Write `df` as one load. If `load_id` already exists, skip the write unless `overwrite` is set."""
        load_exists = bool(self.loads(load_id))
        if load_exists and not overwrite:
            return
        folder = self.new_folder()
        write_folder(df, folder)
        if load_exists:
            self._exchange([load_id], {load_id: folder})
        else:
            self._add_partitions(self.sql_name, {load_id: folder})

    def adopt(self, load_id: str, folder: str) -> None:
        """Register the Parquet files in a folder from `new_folder` as a load, unless `load_id` already exists."""
        if not self.loads(load_id):
            self._add_partitions(self.sql_name, {load_id: folder})

    def change(self, load_ids: Collection[str], transform: Transform) -> None:
        """Rewrite the given loads with `transform`, whose input includes lineage columns. Other loads are not read."""
        if load_ids:
            self._write_loads(transform(self._rows_of(load_ids)), load_ids)

    def compact(
        self,
        is_compactable: Callable[[str], bool],
        file_bytes: int = TARGET_FILE_BYTES,
        merge: Transform | None = None,
    ) -> int:
        """Compact eligible loads with small files into one load of large files and return the number compacted.

        If `merge` is given, all eligible loads are passed through it, regardless of file size.
        """
        sizes = {
            load: storage.get_usage(self.spark, folder)
            for load, folder in self.loads().items()
            if is_compactable(load)
        }
        small_loads = {
            load: size
            for load, size in sizes.items()
            if size.bytes <= size.files * file_bytes / 4
        }
        # A load with one data file plus its success marker is already fully compacted.
        if (
            len(small_loads) < 2
            and sum(size.files for size in small_loads.values()) <= 2
            and not (merge and len(sizes) > 1)
        ):
            return 0
        selected_loads = sizes if merge else small_loads
        df = self._rows_of(selected_loads).drop(LOAD_ID)
        folder = self.new_folder()
        df = merge(df).to(df.schema) if merge else df
        file_count = math.ceil(
            sum(size.bytes for size in selected_loads.values()) / file_bytes
        )
        if file_count > 1:
            # Range-partition by load window so that queries filtering on a window can skip unrelated files.
            df = df.repartitionByRange(file_count, LOAD_WINDOW, xxhash64(*df.columns))
        write_folder(df.coalesce(max(file_count, 1)), folder)
        self._exchange(selected_loads, {storage.unique_name("compacted"): folder})
        return len(selected_loads)

    def _is_declared_as(self, schema: Schema) -> bool:
        reserved_names = [
            field.name
            for field in schema.fields
            if field.name.lower() in RESERVED_COLUMNS
        ]
        if reserved_names:
            raise SchemaConflictError(
                f"{self.name}: the column name {reserved_names[0]} is reserved"
            )
        if "." in self.dataset:
            raise LoadRefused(
                f"{self.name} is outside the session's catalog, so it cannot take loads"
            )
        if not self.exists():
            return False
        existing_df = self.read(lineage=True)
        existing_schema = Schema.of(existing_df.drop(*LINEAGE_COLUMNS).schema)
        conflicts = schema.conflicts_with(existing_schema)
        # A decimal too wide for NUMERIC could only be declared as a string, which would not match the data files.
        conflicts += [
            f"{to_field_path(chain)} is too wide"
            for chain in existing_schema.chains()
            if chain[-1].type == "BIGNUMERIC"
        ]
        if conflicts:
            raise SchemaConflictError(f"{self.name}: {'; '.join(conflicts)}")
        if LOAD_ID in existing_df.columns:
            return existing_schema == Schema.of(schema.struct_type())
        if (
            self.has_connector()
            or self.partition_columns()
            or self.details()["Type"] != "EXTERNAL"
        ):
            raise LoadRefused(
                f"{self.name} is not one external Parquet folder, so it cannot take loads"
            )
        return False

    def _rows_of(self, load_ids: Collection[str]) -> DataFrame:
        return (
            self.read(lineage=True)
            .filter(col(LOAD_ID).isin(list(load_ids)))
            .drop(LOAD_FOLDER)
        )

    def _write_loads(self, df: DataFrame, load_ids: Collection[str]) -> None:
        """Overwrite the given loads with `df`, partitioned by load ID. Loads that end up empty stay registered."""
        folder = self.new_folder()
        write_folder(df, folder, [LOAD_ID])
        self._exchange(
            load_ids, {load: f"{folder}/{LOAD_ID}={load}" for load in load_ids}
        )

    def _exchange(
        self, old_load_ids: Collection[str], new_loads: Mapping[str, str]
    ) -> None:
        retained_loads = {
            load: folder
            for load, folder in self.loads().items()
            if load not in old_load_ids
        }
        self._publish(
            self.spark.table(self.sql_name).schema, retained_loads | dict(new_loads)
        )

    def _publish(self, spark_schema: StructType, loads: Mapping[str, str]) -> None:
        with self._new_entry(spark_schema, self.home(), _PARTITIONS) as table_name:
            self._add_partitions(table_name, loads)

    def _add_partitions(self, table_name: str, loads: Mapping[str, str]) -> None:
        if not all(map(_VALID_LOAD_ID.fullmatch, loads)):
            raise ValueError(
                "a load id is made of letters, digits, dots, hyphens and underscores"
            )
        partition_specs = [
            f"PARTITION ({LOAD_ID} = '{load}', {LOAD_FOLDER} = {literal(folder)}) LOCATION {literal(folder)}"
            for load, folder in loads.items()
        ]
        if partition_specs:
            self.spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")


def get_load_ids(df: DataFrame) -> list[str]:
    """Collect the distinct load IDs in `df`. The result size is bounded by the table's partition count."""
    return [row[0] for row in df.select(LOAD_ID).distinct().collect()]
