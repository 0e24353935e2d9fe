"""Read documents from a document store dump.

A dump is any table with `collection_path`, `doc_id`, `doc_json` and `update_time` columns. Unlike
fetching a collection through the client, scanning a dump runs in parallel and puts no load on the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index

from lakeferry.functions.json_text import row_to_json
from lakeferry.operators.json_rows import DOCUMENT


def scan_documents(dump_df: DataFrame, collection: str | None = None) -> DataFrame:
    """Parse documents with `json_rows.DOCUMENT`, optionally filtering on the exact path `collection`.

    Rows whose `doc_json` is not a JSON object are dropped. Objects of any size or depth are accepted.
    """
    if collection is not None:
        dump_df = dump_df.filter(col("collection_path") == collection)
    return DOCUMENT.parse(with_json_text(dump_df)).filter(DOCUMENT.is_object())


def with_json_text(dump_df: DataFrame) -> DataFrame:
    """Serialize `doc_json` to a JSON string if needed. Connectors may return a struct, map or VARIANT."""
    is_string = dict(dump_df.dtypes)["doc_json"] == "string"
    return (
        dump_df
        if is_string
        else dump_df.withColumn("doc_json", row_to_json(col("doc_json")))
    )


def group_name() -> Column:
    """Return the collection group: the last path segment, shared by subcollections with the same name."""
    return substring_index("collection_path", "/", -1).alias("group_name")
