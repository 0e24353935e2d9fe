"""Run a job from the command line: `python -m lakeferry JOB --help`."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lakeferry.errors import LoadRefused
from lakeferry.operators.routing import Watch
from lakeferry.plans import cleanup, database, database_exports, documents, files
from lakeferry.session import session_builder
from lakeferry.sinks.projects import configure_projects
from lakeferry.sources.jdbc import Database, Query, Slices
from lakeferry.sources.text_files import read_pattern
from lakeferry.sources.topic import Topic
from lakeferry.streaming import maintenance
from lakeferry.streaming.decisions import LoadRules
from lakeferry.streaming.loader import FileLoader
from lakeferry.streaming.runs import catch_up


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job. Tables must outlive the process, so a new session uses the Hive metastore."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lakeferry").setLevel(logging.INFO)
    spark = spark or session_builder().enableHiveSupport().getOrCreate()
    configure_projects(spark, dict(options.map_project))
    try:
        options.run(spark, options)
    except LoadRefused as error:
        raise SystemExit(f"refused: {error}") from None


def jdbc_to_table(spark: SparkSession, options: Namespace) -> None:
    """Append the result of a SQL query to an existing table."""
    load_args = (spark, *_build_source(spark, options), options.table, options.temp_dir)
    if bool(options.key) != bool(options.upsert or options.changed_at):
        raise SystemExit("--key goes with --upsert or --changed-at")
    if options.upsert:
        database.upsert_query(*load_args, keys=options.key)
    elif options.changed_at:
        database.append_changes(
            *load_args, keys=options.key, changed_at=options.changed_at
        )
    else:
        database.append_query(*load_args)


def jdbc_to_ndjson(spark: SparkSession, options: Namespace) -> None:
    """Export the result of a SQL query as newline-delimited JSON."""
    database_exports.export_query(
        spark,
        *_build_source(spark, options),
        options.output,
        sharded=options.sharded,
        escape_markup=options.escape_markup,
    )


def copy_database(spark: SparkSession, options: Namespace) -> None:
    """Copy every table of a SQL database's schema into a dataset."""
    connection = _build_database(spark, options)
    database.copy_database(
        spark, connection, options.dataset, schema=options.schema, slices=options.slices
    )


def documents_to_ndjson(spark: SparkSession, options: Namespace) -> None:
    """Export one collection of a document store's dump as newline-delimited JSON."""
    store_df = spark.read.load(
        options.store, options.store_format, **dict(options.store_option)
    )
    documents.export_collection(
        store_df, options.collection, options.output, sharded=options.sharded
    )


def ndjson_to_table(spark: SparkSession, options: Namespace) -> None:
    """Create or replace a table from JSON files, checked against a schema file."""
    if options.quarantine:
        lines_df = read_pattern(spark, options.pattern)
        files.refresh_with_quarantine(
            lines_df,
            options.schema,
            options.table,
            options.quarantine,
            options.temp_dir,
        )
    else:
        files.refresh_table(
            spark, options.pattern, options.schema, options.table, options.temp_dir
        )


def stream_files_to_tables(spark: SparkSession, options: Namespace) -> None:
    """Append each announced file to the table named after it."""
    watch_args = (
        options.bucket,
        options.data_folder,
        options.schema_folder,
        options.extension,
        options.root,
    )
    watch_config = Watch(*watch_args, options.dataset, options.project)
    rules = LoadRules(
        options.window_minutes, options.line_by_line, options.once, options.event_type
    )
    schema_args = (dict(options.topic_column), options.topic_schema)
    topic = Topic(
        options.topic, options.topic_format, dict(options.topic_option), *schema_args
    )
    stream = FileLoader(spark, watch_config, options.temp_dir, rules).follow(
        topic, options.checkpoint
    )
    if options.catch_up:
        catch_up(stream)
    else:
        stream.trigger(processingTime=options.every).start().awaitTermination()


def compact_tables(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of a streamed dataset. Stop its stream first."""
    maintenance.compact_dataset(spark, options.dataset)


def list_superseded(spark: SparkSession, options: Namespace) -> None:
    """Print the folders that a table no longer uses."""
    for folder in cleanup.list_unreferenced_folders(spark, options.table):
        print(folder)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lakeferry")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(run: Callable[[SparkSession, Namespace], None]) -> ArgumentParser:
        job = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        job.set_defaults(run=run)
        _add_key_value_arg(
            job,
            "--map-project",
            "a project, and the prefix or catalog of its datasets: prod_ or prod.",
        )
        return job

    job = add_job(jdbc_to_table)
    _add_source_args(job)
    _add_table_args(job)
    job.add_argument(
        "--key", action="append", help="a column that identifies a row; may be repeated"
    )
    modes = job.add_mutually_exclusive_group()
    modes.add_argument(
        "--changed-at",
        metavar="COLUMN",
        help="append only the rows changed since the last load",
    )
    modes.add_argument(
        "--upsert",
        action="store_true",
        help="update the rows that match, and insert the rest",
    )

    job = add_job(jdbc_to_ndjson)
    _add_source_args(job)
    _add_output_args(job)
    job.add_argument(
        "--escape-markup", action="store_true", help="write <, >, &, = and ' as escapes"
    )

    job = add_job(copy_database)
    _add_database_args(job)
    job.add_argument(
        "--schema", help="the database's schema (default: that of the login)"
    )
    job.add_argument("--dataset", required=True, help="an existing [project:]dataset")

    job = add_job(documents_to_ndjson)
    job.add_argument(
        "--store",
        required=True,
        help="path of a table of collection_path, doc_id and doc_json",
    )
    job.add_argument("--store-format", default="parquet")
    _add_key_value_arg(job, "--store-option", "an option of the store's reader")
    job.add_argument("--collection", required=True)
    _add_output_args(job)

    job = add_job(ndjson_to_table)
    job.add_argument(
        "--pattern",
        required=True,
        help="the files to load; * matches within a path segment",
    )
    job.add_argument("--schema", required=True, help="path of the schema file")
    _add_table_args(job)
    job.add_argument(
        "--quarantine",
        metavar="TABLE",
        help="put unfit lines there instead of refusing the load",
    )

    _add_stream_args(add_job(stream_files_to_tables))
    add_job(compact_tables).add_argument("--dataset", required=True)
    add_job(list_superseded).add_argument("--table", required=True)
    return parser


def _add_database_args(job: ArgumentParser) -> None:
    job.add_argument(
        "--jdbc-class", required=True, help="for example org.postgresql.Driver"
    )
    job.add_argument("--url", required=True, help="JDBC connection URL")
    job.add_argument("--user")
    job.add_argument(
        "--password-variable", help="environment variable that holds the password"
    )
    _add_key_value_arg(job, "--property", "a further connection property")
    job.add_argument(
        "--key-name",
        help="the key under which the URL, user and password are encrypted",
    )
    job.add_argument(
        "--key-ring", help="path of a Parquet table of key_name and key_bytes"
    )
    job.add_argument(
        "--slices", type=int, default=8, help="connections per query (default 8)"
    )


def _add_source_args(job: ArgumentParser) -> None:
    _add_database_args(job)
    _add_key_value_arg(
        job,
        "--column-type",
        "a result column and its Spark type, such as last_login=timestamp_ntz",
    )
    job.add_argument("--query", required=True, help="SQL in the database's dialect")
    job.add_argument(
        "--slice-column", help="read ranges of this column over several connections"
    )
    job.add_argument(
        "--then-by",
        help="column that divides a very frequent value of the slice column",
    )


def _add_table_args(job: ArgumentParser) -> None:
    job.add_argument("--table", required=True, help="[project:]dataset.table")
    job.add_argument(
        "--temp-dir", required=True, help="shared folder for unpublished rows"
    )


def _add_output_args(job: ArgumentParser) -> None:
    job.add_argument("--output", required=True, help="path of the file to write")
    job.add_argument(
        "--sharded", action="store_true", help="write a folder of shards there instead"
    )


def _add_stream_args(job: ArgumentParser) -> None:
    job.add_argument("--topic", help="folder of messages, or the name of a Kafka topic")
    job.add_argument(
        "--topic-format",
        default=Topic.format,
        help="any streaming source, such as json or kafka",
    )
    _add_key_value_arg(job, "--topic-option", "an option of the stream reader")
    _add_key_value_arg(
        job,
        "--topic-column",
        "payload, message_id, publish_time or event_type, and the source's column",
    )
    job.add_argument(
        "--topic-schema", help="the source's columns and types, if it cannot tell them"
    )
    job.add_argument("--project", help="the dataset's project, which must be mapped")
    job.add_argument(
        "--root",
        default=Watch.root,
        help="what stands before the bucket's name in a path",
    )
    job.add_argument("--bucket", required=True)
    job.add_argument(
        "--data-folder",
        default=Watch.data_folder,
        help="text that a watched name contains",
    )
    job.add_argument("--schema-folder", default=Watch.schema_folder)
    job.add_argument("--extension", default=Watch.extension)
    job.add_argument(
        "--dataset", required=True, help="an existing database of the catalog"
    )
    job.add_argument(
        "--temp-dir", required=True, help="shared folder for unfinished batches"
    )
    job.add_argument(
        "--checkpoint",
        help="folder for saved progress (default: within the temporary folder)",
    )
    job.add_argument("--window-minutes", type=int, default=LoadRules.window_minutes)
    job.add_argument(
        "--line-by-line",
        action="store_true",
        help="quarantine unfit lines and load the rest",
    )
    job.add_argument(
        "--once", action="store_true", help="load each file name only once"
    )
    job.add_argument(
        "--event-type",
        action="append",
        help="load only for this event type; may be repeated",
    )
    job.add_argument(
        "--every", default="1 minute", help="time between batches (default 1 minute)"
    )
    job.add_argument(
        "--catch-up",
        action="store_true",
        help="stop when all waiting messages are handled",
    )


def _build_database(spark: SparkSession, options: Namespace) -> Database:
    if (options.key_name is None) != (options.key_ring is None):
        raise SystemExit("--key-name goes with --key-ring")
    password = (
        os.environ[options.password_variable] if options.password_variable else None
    )
    connection = Database(
        options.jdbc_class, options.url, options.user, password, dict(options.property)
    )
    return connection.unsealed(
        options.key_ring and spark.read.parquet(options.key_ring), options.key_name
    )


def _build_source(spark: SparkSession, options: Namespace) -> tuple[Database, Query]:
    slices = (
        Slices(options.slice_column, options.slices, options.then_by)
        if options.slice_column
        else None
    )
    return _build_database(spark, options), Query(
        options.query, slices, dict(options.column_type)
    )


def _add_key_value_arg(job: ArgumentParser, flag: str, description: str) -> None:
    def key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    job.add_argument(
        flag,
        action="append",
        default=[],
        type=key_value,
        metavar="KEY=VALUE",
        help=description,
    )
