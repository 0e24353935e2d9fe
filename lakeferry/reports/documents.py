"""Field profiling and schema inference for a document store.

Each document is parsed once, then traversed breadth-first by a single expression, so the plan has no fixed nesting
depth and only per-path counts are shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    expr,
    get,
    inline,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lakeferry.errors import InvalidSchemaError
from lakeferry.frames import with_columns_no_pushdown
from lakeferry.functions import charset, json_text, sql, values
from lakeferry.functions.oversized_json import (
    JSON_TYPES,
    sanitize_surrogates,
    text_if_oversized,
    parse_object,
)
from lakeferry.schema import FIELD_NAME, MAX_NESTED_RECORDS, Field, Schema
from lakeferry.session import configure_session, register_pickle_by_value
from lakeferry.sources.documents import group_name, with_json_text

register_pickle_by_value(__name__)

# `kind` is `integer` for whole numbers that fit in 64 bits, and `number` for all other numeric values.
_VALUES_TYPE = "array<struct<value_path: string, field_path: string, array_depth: int, kind: string>>"
_NODES_TYPE = _VALUES_TYPE.replace(">>", ", value: variant>>")


def profile_fields(store: DataFrame) -> DataFrame:
    """Count values and documents per group, path and JSON type. Each array level appends `[]` to the path."""
    kind = "IF(v.kind = 'integer', 'number', v.kind)"
    values_df = with_columns_no_pushdown(
        _extract_values(store),
        all=expr(f"transform(found, v -> struct(v.value_path, {kind} AS kind))"),
    )
    # Append each document's distinct values to its full list to count both values and documents in one pass.
    exploded_values = posexplode(concat("all", array_distinct("all"))).alias(
        "place", "value"
    )
    counts = (
        values_df.select("group_name", size("all").alias("size"), exploded_values)
        .groupBy(
            "group_name", "value.value_path", col("value.kind").alias("value_kind")
        )
        .agg(
            expr("count_if(place < size) AS value_count"),
            expr("count_if(place >= size) AS doc_count"),
        )
    )
    return counts.withColumnRenamed("value_path", "field_path")


def propose_schemas(store: DataFrame) -> DataFrame:
    """Infer each field's type and mode, or MIXED if none fits all its values. Paths omit array markers."""
    return _infer_field_types(store).drop("uses")


def infer_group_schema(store: DataFrame, group: str, max_columns: int = 1000) -> Schema:
    """The proposed schema of one group's most used fields, up to `columns`, less those that cannot be declared.

    Those are MIXED fields, invalid names, names that differ only in case, and records left without fields.
    """
    inferred_fields = _infer_field_types(store.where(group_name() == group)).where(
        "'MIXED' NOT IN (field_type, field_mode)"
    )
    valid_fields = inferred_fields.where(
        col("field_path").rlike(
            rf"^{FIELD_NAME}(\.{FIELD_NAME}){{0,{MAX_NESTED_RECORDS}}}\z"
        )
    )
    case_variant_count = count("*").over(Window.partitionBy(lower("field_path")))
    ranked_fields = (
        valid_fields.withColumn("spellings", case_variant_count)
        .where("spellings = 1")
        .orderBy(desc("uses"), "field_path")
    )
    children = defaultdict(list)
    # Sort paths in descending order so that nested fields are processed before their parent record.
    for path, field_type, mode in sorted(
        ranked_fields["field_path", "field_type", "field_mode"].take(max_columns),
        reverse=True,
    ):
        parent, _, name = path.rpartition(".")
        nested_fields = (
            tuple(reversed(children[path])) if field_type == "RECORD" else ()
        )
        if nested_fields or field_type != "RECORD":
            children[parent].append(Field(name, field_type, mode, nested_fields))
    if not children[""]:
        raise InvalidSchemaError(
            f"the documents of {group} have no field that can be declared"
        )
    return Schema(tuple(reversed(children[""])))


def _infer_field_types(store: DataFrame) -> DataFrame:
    kind, depth = col("kind"), col("array_depth")
    is_outer_array = (depth == 0) & (kind == "array")
    value_type = (
        when(kind == "integer", "INTEGER")
        .when(kind == "number", "FLOAT")
        .when(kind == "object", "RECORD")
        .when(kind == "string", "STRING")
        .when(kind == "boolean", "BOOLEAN")
        .when(~is_outer_array, "MIXED")
    )
    mode = when(is_outer_array, "REPEATED").when(depth == 0, "NULLABLE")
    non_null_values = (
        _extract_values(store)
        .select("group_name", inline("found"))
        .where(kind != "null")
    )
    fields = non_null_values.groupBy("group_name", "field_path").agg(
        sort_array(collect_set(value_type)).alias("types"),
        collect_set(mode).alias("modes"),
        count("*").alias("uses"),
    )
    field_type = (
        when(size("types") <= 1, coalesce(get("types", 0), lit("STRING")))
        .when(col("types") == lit(["FLOAT", "INTEGER"]), "FLOAT")
        .otherwise("MIXED")
    )
    field_mode = when(size("modes") == 1, get("modes", 0)).otherwise("MIXED")
    return fields.withColumns(
        {"field_type": field_type, "field_mode": field_mode}
    ).drop("types", "modes")


def _extract_values(store: DataFrame) -> DataFrame:
    """Return each document's `group_name` and a `found` array with the paths and types of all its values."""
    configure_session(store.sparkSession)
    flattened_df = with_columns_no_pushdown(
        with_json_text(store).select(group_name(), "doc_json"),
        found=_flatten_json("doc_json"),
    )
    oversized_text = text_if_oversized(col("found"), col("doc_json"))
    return flattened_df.select(
        "group_name",
        coalesce("found", _flatten_oversized_json(oversized_text)).alias("found"),
    )


def _flatten_json(text: str) -> Column:
    def build_node_sql(
        value_path: str, field_path: str, array_depth: str, value: str
    ) -> str:
        return f"struct({value_path}, {field_path}, {array_depth}, {_kind_sql(value)}, {value})"

    key = charset.unmask_sql("m.key")
    member = build_node_sql(
        f"concat_ws('.', n.value_path, {key})",
        f"concat_ws('.', n.field_path, {key})",
        "0",
        "m.value",
    )
    members = f"CAST(transform(map_entries(CAST(n.value AS map<string, variant>)), m -> {member}) AS {_NODES_TYPE})"
    element = build_node_sql(
        "n.value_path || '[]'", "n.field_path", "n.array_depth + 1", "e"
    )
    elements = f"CAST(transform(CAST(n.value AS array<variant>), e -> {element}) AS {_NODES_TYPE})"
    next_level = f"flatten(transform(state.unopened, n -> IF(n.kind = 'object', {members}, {elements})))"
    visited = "concat(state.found, transform(_level, n -> struct(n.value_path, n.field_path, n.array_depth, n.kind)))"
    next_state = f"struct(filter(_level, n -> n.kind IN ('object', 'array')) AS unopened, {visited} AS found)"
    root = f"CAST(array(struct(NULL, NULL, 0, 'object', _parsed)) AS {_NODES_TYPE})"
    # The number of opening brackets is an upper bound on the nesting depth.
    traversal = rf"""aggregate(
        regexp_extract_all({text}, r'[\[{{]', 0),
        struct({root} AS unopened, CAST(array() AS {_VALUES_TYPE}) AS found),
        (state, bracket) -> IF(size(state.unopened) = 0, state, {sql.let(next_state, _level=next_level)}),
        state -> state.found
    )"""
    return expr(
        sql.let(
            f"IF(_parsed IS NULL, NULL, {traversal})",
            _parsed=json_text.parse_exact_object_sql(text),
        )
    )


def _kind_sql(value: str) -> str:
    """Build SQL for the JSON type of a `parse_exact_object_sql` value. Only scalars use the costly `schema_of_variant`."""
    literal = f"replace(string({value}), '{json_text.NUMBER_TAG}', '')"
    is_integer = sql.let(
        values.cast_value_sql("INTEGER", "_literal", "'DOUBLE'") + " IS NOT NULL",
        _literal=literal,
    )
    numeric_kind = f"IF({is_integer}, 'integer', 'number')"
    return f"""CASE
        WHEN try_cast({value} AS struct<>) IS NOT NULL THEN 'object'
        WHEN try_cast({value} AS array<struct<>>) IS NOT NULL THEN 'array'
        ELSE CASE schema_of_variant({value})
            WHEN 'STRING' THEN IF(startswith(string({value}), '{json_text.NUMBER_TAG}'), {numeric_kind}, 'string')
            WHEN 'BIGINT' THEN 'integer' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VOID' THEN 'null' ELSE {numeric_kind} END
    END"""


def _flatten_oversized_json(text: Column) -> Column:
    return_type = DataType.fromDDL(_VALUES_TYPE)
    arrow_type = to_arrow_type(return_type)

    def flatten_batch(batch: pa.Array) -> pa.Array:
        documents = (
            raw_json and parse_object(raw_json) for raw_json in batch.to_pylist()
        )
        return pa.array(
            [_flatten_document(document or {}) for document in documents], arrow_type
        )

    return arrow_udf(flatten_batch, return_type)(text)


def _flatten_document(document: dict) -> list[tuple]:
    visited = []
    stack = [(key, key, 0, value) for key, value in document.items()]
    while stack:
        value_path, field_path, depth, value = stack.pop()
        is_integer = (
            isinstance(value, Decimal)
            and -(2**63) <= value < 2**63
            and value == value.to_integral_value()
        )
        kind = "integer" if is_integer else JSON_TYPES[type(value)]
        visited.append(
            (
                sanitize_surrogates(value_path),
                sanitize_surrogates(field_path),
                depth,
                kind,
            )
        )
        if kind == "object":
            stack += [
                (f"{value_path}.{key}", f"{field_path}.{key}", 0, child)
                for key, child in value.items()
            ]
        elif kind == "array":
            stack += [
                (f"{value_path}[]", field_path, depth + 1, child) for child in value
            ]
    return visited
