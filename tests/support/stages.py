"""Lightweight fakes for a database, a bucket and a topic, populated with synthetic test data."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from itertools import count

from lakeferry.frames import create_local_df
from lakeferry.operators.routing import Watch
from lakeferry.queries.inputs import Workspace
from lakeferry.schema import Schema
from lakeferry.sources.topic import MESSAGE_SCHEMA, OBJECT_FINALIZE_EVENT, Topic
from lakeferry.streaming.loader import FileLoader
from lakeferry.streaming.runs import catch_up
from tests.support.compare import to_local_path, collect_rows
from tests.support.odd_tables import make_timestamp


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*arguments: object, **options: object) -> None:
    raise Stopped


def write_file(path: str, content: str | bytes) -> str:
    """Write a local file and return its path."""
    to_local_path(path).parent.mkdir(parents=True, exist_ok=True)
    to_local_path(path).write_bytes(
        content.encode() if isinstance(content, str) else content
    )
    return path


def to_ndjson(*records: dict | str) -> str:
    return "".join(
        (record if isinstance(record, str) else json.dumps(record)) + "\n"
        for record in records
    )


class LandingZone:
    """A local landing bucket with its notification topic and target dataset."""

    def __init__(self, workspace: Workspace) -> None:
        self.work, self.spark = workspace, workspace.spark
        self.watch = Watch(
            "landing", root=workspace.path("buckets/"), dataset=workspace.dataset
        )
        self.topic = Topic(workspace.path("topic"), options={"maxFilesPerTrigger": "1"})
        self._ids = count(1)

    def declare(self, table: str, **types: str) -> None:
        write_file(
            f"{self.watch.bucket_path}/schema/{table}.json",
            Schema.flat(**types).to_json(),
        )

    def upload(self, name: str, *records: dict | str) -> str:
        """Write a data file and return its object name."""
        write_file(f"{self.watch.bucket_path}/in/data/{name}.json", to_ndjson(*records))
        return f"in/data/{name}.json"

    def announce(self, *names: str, when: dt.datetime = make_timestamp(1)) -> None:
        """Publish one batch of object-finalize notifications."""
        rows = [
            (
                next(self._ids),
                when,
                OBJECT_FINALIZE_EVENT,
                json.dumps({"bucket": "landing", "name": n}),
            )
            for n in names
        ]
        create_local_df(self.spark, rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(
            self.topic.location, mode="append"
        )

    def loader(self, **options: object) -> FileLoader:
        return FileLoader(self.spark, self.watch, self.work.temp_dir, **options)

    def run(self, **options: object) -> None:
        catch_up(self.loader(**options).follow(self.topic))

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash just before it, so the micro-batch is replayed."""
        commits_dir = to_local_path(
            f"{self.work.temp_dir}/progress/{self.work.dataset}/commits"
        )
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()

    def rows(self, table: str) -> list[tuple]:
        return sorted(collect_rows(self.loader().table(table).read()), key=repr)

    def outcomes(self) -> list[str]:
        return [
            row.outcome
            for row in self.loader().ledger.read().orderBy("message_id").collect()
        ]
