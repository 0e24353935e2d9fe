"""Input table readers and a scratch workspace for query output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeferry.operators.routing import Watch
from lakeferry.session import configure_session, new_scratch_path
from lakeferry.sinks.tables import Table, create_dataset
from lakeferry.sources.inventory import Inventory
from lakeferry.sources.topic import Topic

LANDING_WATCH = Watch(bucket="landing", project="demo", dataset="lake")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    return Inventory(
        *(
            read_table(spark, data_dir, name)
            for name in ("bucket_objects", "object_lines", "schema_files")
        )
    )


def get_recorded_topic(data_dir: str) -> Topic:
    """Return a topic backed by the `topic_messages` table."""
    return Topic(f"{data_dir}/topic_messages.parquet")


class Workspace:
    """A new directory on shared storage and an empty dataset, used to isolate each run's output."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = new_scratch_path(spark, "run")
        self.dataset = self.folder.rpartition("/")[2].replace("-", "_")
        self.temp_dir = self.path("temp")
        create_dataset(spark, self.dataset, self.path("warehouse"))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.dataset}.{name}")
