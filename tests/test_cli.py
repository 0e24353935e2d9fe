from __future__ import annotations

import pytest

from lakeferry.cli import main
from lakeferry.frames import create_local_df
from lakeferry.schema import Schema
from lakeferry.sinks.tables import Table, create_dataset
from tests.support.compare import assert_rows
from tests.support.stages import LandingZone, to_ndjson, write_file


def run(spark, job: str, *flags: str, **options: str) -> None:
    main(
        [
            job,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ],
        spark,
    )


def test_invalid_line_rejects_load_unless_quarantine_is_configured(spark, work, capsys):
    table = work.table("people")
    schema_path = write_file(work.path("schema"), Schema.flat(age="INTEGER").to_json())
    pattern = write_file(
        work.path("people.json"), to_ndjson({"age": 28}, {"age": "old"})
    )
    load_options = {
        "pattern": pattern,
        "schema": schema_path,
        "table": table.name,
        "temp_dir": work.temp_dir,
    }
    with pytest.raises(SystemExit, match="refused: bad_type"):
        run(spark, "ndjson-to-table", **load_options)
    for _ in range(2):
        run(
            spark, "ndjson-to-table", **load_options, quarantine=work.table("held").name
        )
    assert table.read().count() == work.table("held").read().count() == 1
    run(spark, "list-superseded", table=table.name)
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_exported_documents_stream_into_table(spark, work):
    landing = LandingZone(work)
    landing.declare("cities", name="STRING")
    documents_df = create_local_df(
        spark,
        [("cities", "1", '{"name": "a"}')],
        "collection_path string, doc_id string, doc_json string",
    )
    documents_df.write.parquet(work.path("dump"))
    output_path = f"{landing.watch.bucket_path}/in/data/cities.json"
    run(
        spark,
        "documents-to-ndjson",
        store=work.path("dump"),
        collection="cities",
        output=output_path,
    )
    landing.announce("in/data/cities.json")
    options = {"root": landing.watch.root, "bucket": "landing", "dataset": work.dataset}
    run(
        spark,
        "stream-files-to-tables",
        "--catch-up",
        topic=landing.topic.location,
        temp_dir=work.temp_dir,
        **options,
    )
    run(spark, "compact-tables", dataset=work.dataset)
    assert landing.rows("cities") == [("a",)]


def test_streams_with_topic_column_and_project_mappings(spark, work):
    session = spark.newSession()
    landing = LandingZone(work)
    landing.declare("t", id="INTEGER")
    write_file(
        work.path("bare/1.txt"),
        to_ndjson({"bucket": "landing", "name": landing.upload("t", {"id": 1})}),
    )
    create_dataset(session, f"{work.dataset}_lake", work.path("shop"))
    options = {
        "topic": work.path("bare"),
        "topic_format": "text",
        "topic_column": "payload=value",
        "project": "shop",
    }
    options |= {
        "root": landing.watch.root,
        "bucket": "landing",
        "dataset": "lake",
        "temp_dir": work.temp_dir,
    }
    with pytest.raises(SystemExit, match="project shop is not configured"):
        run(session, "stream-files-to-tables", "--catch-up", **options)
    run(
        session,
        "stream-files-to-tables",
        "--catch-up",
        map_project=f"shop={work.dataset}_",
        **options,
    )
    assert_rows(Table(session, "shop:lake.t").read(), [(1,)])
