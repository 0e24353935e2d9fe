"""Reference implementations that compute expected results row by row. Each is named after its query."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.support import plain


def rows_to_json(data_dir: str):
    for user in plain.read(data_dir, "db_users"):
        values = {
            name: getattr(user, name)
            for name in ("user_id", "user_name", "email", "age", "is_active", "bio")
        }
        line = json.dumps(
            plain.drop_null_fields(values), ensure_ascii=False, separators=(",", ":")
        )
        escape_pattern = "[<>&='\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]"
        yield user.user_id, re.sub(
            escape_pattern, lambda match: rf"\u{ord(match[0]):04x}", line
        )


def ndjson_sink(data_dir: str):
    return [
        (layout, *vars(row).values())
        for row in plain.read(data_dir, "documents")
        for layout in ("single", "sharded")
    ]


def orders_export_load_summary(data_dir: str):
    for status, orders in plain.group_by(
        plain.read(data_dir, "orders"), lambda order: order.o_orderstatus
    ).items():
        prices = [
            order.o_totalprice for order in orders if order.o_totalprice is not None
        ]
        rounded = [
            Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for price in prices
            if abs(price) < 1e16
        ]
        yield status, len(orders), float(sum(rounded)) if rounded else None


def orders_nested_round_trip(data_dir: str):
    items_by_order = plain.group_by(
        plain.read(data_dir, "lineitem"), lambda item: item.l_orderkey
    )
    for order in plain.read(data_dir, "orders"):
        items = [
            (item.l_linenumber, item.l_partkey, item.l_quantity, item.l_shipdate)
            for item in items_by_order[order.o_orderkey]
        ]
        yield from (
            (order.o_orderkey, order.o_orderstatus, len(items), *item)
            for item in items or [(None,) * 4]
        )


def source_target_reconcile(data_dir: str):
    source = {user.user_id: user for user in plain.read(data_dir, "db_users")}
    target = plain.group_by(plain.read(data_dir, "wh_users"), lambda user: user.user_id)

    def nan_safe_equal(left: object, right: object) -> bool:
        return left == right or all(
            isinstance(value, float) and math.isnan(value) for value in (left, right)
        )

    for user_id in source.keys() | target.keys():
        source_row, target_rows = source.get(user_id), target[user_id]
        latest = [
            row
            for row in target_rows
            if row.updated_at == max(other.updated_at for other in target_rows)
        ]
        if not target_rows or not source_row:
            finding = "deleted" if target_rows else "missing"
        elif all(
            nan_safe_equal(value, getattr(row, name))
            for row in latest
            for name, value in vars(source_row).items()
        ):
            finding = "same"
        else:
            finding = (
                "stale" if source_row.updated_at > latest[0].updated_at else "differs"
            )
        yield user_id, len(target_rows), finding


def json_to_rows(data_dir: str):
    for line in plain.read(data_dir, "object_lines"):
        row = plain.parse_object(line.line_text)
        keys = sorted(row or ())
        keys_and_types = (
            (None, None)
            if row is None
            else (",".join(keys), ",".join(plain.kind_of(row[key]) for key in keys))
        )
        yield line.object_id, line.line_no, row is not None, *keys_and_types


def _validate_table_lines(data_dir: str, table: str):
    fields = plain.schemas(data_dir)[f"schema/{table}.json"]
    for file in plain.files(data_dir):
        if table in file.object_name:
            yield from (
                ((file.object_id, line_no), plain.validate_line(text, fields))
                for line_no, text in file.numbered
            )


def apply_declared_schema(data_dir: str):
    for key, line in _validate_table_lines(data_dir, "invoices"):
        yield *key, line.fault, *(line.record.values() if line.record else [None] * 12)


def apply_nested_schema(data_dir: str):
    for key, line in _validate_table_lines(data_dir, "api_events"):
        event = line.record
        if event is None:
            yield *key, 0, line.fault, *[None] * 5
            continue
        event_values = (
            None,
            event["event_id"],
            ((event["client"] or {}).get("geo") or {}).get("country"),
            len(event["tags"]),
        )
        for span_no, span in (
            enumerate(event["spans"], 1) if event["spans"] else [(0, {})]
        ):
            yield *key, span_no, *event_values, span.get("step"), span.get("ms")


def schema_field_catalog(data_dir: str):
    def flatten_fields(path: str, fields: list, parents: list[str]):
        for field_no, field in enumerate(fields, 1):
            yield path, ".".join([*parents, field.name]), True, len(
                parents
            ), field_no, field.type, field.mode
            yield from flatten_fields(path, field.fields, [*parents, field.name])

    for path, fields in plain.schemas(data_dir).items():
        yield from (
            flatten_fields(path, fields, [])
            if fields
            else [(path, "", False, None, None, None, None)]
        )


def file_validation_report(data_dir: str):
    for name, file in plain.data_files(data_dir).items():
        invalid_count = (
            sum(line.fault is not None for line in file.judged) if file.schema else None
        )
        yield name, file.table, len(file.filled), file.verdict, invalid_count


def field_fault_counts(data_dir: str):
    files_by_fault = defaultdict(list)
    for file in plain.data_files(data_dir).values():
        for fault, path in (fault for line in file.judged for fault in line.faults):
            files_by_fault[file.table, path, fault].append(file)
    for key, files in files_by_fault.items():
        yield *key, len(files), len({file.object_id for file in files}), min(
            file.created_at for file in files
        )


def schema_change_impact(data_dir: str):
    routable = (file for file in plain.data_files(data_dir).values() if file.schema)
    for table, files in plain.group_by(routable, lambda file: file.table).items():
        proposed_schema = plain.schemas(data_dir).get(f"schema_next/{table}.json")
        if proposed_schema:
            lines = (line for file in files for line in file.judged)
            counts = Counter(
                (
                    not line.fault,
                    not plain.validate_line(line.text, proposed_schema).fault,
                )
                for line in lines
            )
            yield table, counts[True, True], counts[True, False], counts[
                False, True
            ], counts[False, False]


def exact_column_cardinality(data_dir: str):
    loadable = (
        file for file in plain.data_files(data_dir).values() if file.verdict == "ok"
    )
    for table, files in plain.group_by(loadable, lambda file: file.table).items():
        for field in files[0].schema:
            if field.type in ("STRING", "INTEGER") and field.mode != "REPEATED":
                values = [
                    line.record[field.name] for file in files for line in file.judged
                ]
                yield table, field.name, len(values) - values.count(None), len(
                    set(values) - {None}
                )


def duplicate_files(data_dir: str):
    files = sorted(
        plain.data_files(data_dir).values(),
        key=lambda file: (file.created_at, file.object_id),
    )
    for original, *duplicates in plain.group_by(
        files, lambda file: (file.table, *sorted(file.filled))
    ).values():
        yield from (
            (file.object_name, original.object_name, len(file.filled))
            for file in duplicates
            if file.filled
        )


def load_volume_trend(data_dir: str):
    files = plain.data_files(data_dir).values()
    ordinals = [file.created_at.toordinal() for file in files]
    for table, table_files in plain.group_by(files, lambda file: file.table).items():
        days = range(min(ordinals), max(ordinals) + 1)
        counts = {
            day: sum(
                len(file.filled)
                for file in table_files
                if file.created_at.toordinal() == day
            )
            for day in days
        }
        mid_day, mean = sum(days) / len(days), sum(counts.values()) / len(days)
        slope = sum((day - mid_day) * counts[day] for day in days) / (
            sum((day - mid_day) ** 2 for day in days) or 1
        )
        expected = {day: max(mean + slope * (day - mid_day), 1.0) for day in days}
        threshold = 0.5 + 2 * math.sqrt(
            sum((counts[day] - expected[day]) ** 2 for day in days) / len(days)
        )
        for day in days:
            yield table, dt.date.fromordinal(day), counts[day], expected[day], abs(
                counts[day] - expected[day]
            ) > threshold


def parse_notifications(data_dir: str):
    for message in plain.messages(data_dir):
        outcome = (
            "not_json"
            if message.fields is None
            else "missing_field" if message.name is None else "ok"
        )
        yield message.message_id, outcome, message.bucket, message.name


def filter_notifications(data_dir: str):
    for message in plain.messages(data_dir):
        if (
            message.bucket == "landing"
            and "data" in message.name
            and message.name.endswith(".json")
        ):
            yield message.message_id, message.name


def route_notifications(data_dir: str):
    for message in plain.messages(data_dir):
        if message.is_accepted:
            name = message.name
            paths = (
                f"gs://landing/{folder}/{name.split('/')[-1]}"
                for folder in ("data", "schema")
            )
            yield message.message_id, name, *paths, f"demo:lake.{plain.get_table_name(name)}", plain.is_safe(
                name
            )


def path_name_parts(data_dir: str):
    for name in {message.name for message in plain.messages(data_dir)} - {None}:
        filename = name.replace("\\", "/").split("/")[-1]
        yield name, name.rstrip("/").split("/")[-1], *(
            filename.rsplit(".", 1) if "." in filename else (filename, "")
        )


def find_route_collisions(data_dir: str):
    accepted = (message for message in plain.messages(data_dir) if message.is_accepted)
    for table, messages in plain.group_by(
        accepted, lambda message: plain.get_table_name(message.name)
    ).items():
        messages_by_root = plain.group_by(
            messages, lambda message: message.name.split("/data/")[0]
        )
        for root, group in (
            messages_by_root.items() if len(messages_by_root) > 1 else ()
        ):
            yield table, root, len({m.name for m in group}), len(group), max(
                m.publish_time for m in group
            )


def reconcile_notifications_with_files(data_dir: str):
    messages_by_name = plain.group_by(
        (m for m in plain.messages(data_dir) if m.is_accepted),
        lambda message: message.name,
    )
    files_by_name = plain.data_files(data_dir)
    for name in messages_by_name.keys() | files_by_name.keys():
        count = len(messages_by_name[name])
        finding = (
            ["unannounced", "once", "repeated"][min(count, 2)]
            if name in files_by_name
            else "missing"
        )
        duplicate_rows = (
            len(files_by_name[name].filled) * (count - 1)
            if finding == "repeated"
            else 0
        )
        yield name, count, len(
            {message.message_id for message in messages_by_name[name]}
        ), finding, duplicate_rows


def get_sorted_lags(data_dir: str) -> dict[tuple, list[int]]:
    lags = defaultdict(list)
    for message in {
        message.message_id: message for message in plain.messages(data_dir)
    }.values():
        updated = plain.convert_value(
            plain.get_string(message.fields, "updated"), "TIMESTAMP"
        )
        if message.name is not None and updated:
            lag = (message.publish_time - updated) // dt.timedelta(microseconds=1)
            lags[message.bucket, message.publish_time.date()].append(lag)
    return {key: sorted(values) for key, values in lags.items()}


def _walk_values(value: object, path: str, array_suffix: str):
    """Yield (path, value) for `value` and its descendants, appending `array_suffix` for each array level."""
    yield path, value
    if isinstance(value, dict):
        yield from (
            entry
            for key, child in value.items()
            for entry in _walk_values(child, f"{path}.{key}", array_suffix)
        )
    elif isinstance(value, list):
        yield from (
            entry
            for child in value
            for entry in _walk_values(child, path + array_suffix, array_suffix)
        )


def _walk_fields(document: dict):
    """Return (dotted path, value) for every field at any depth, including fields of objects inside arrays."""
    objects = (
        (path, value)
        for path, value in _walk_values(document, "", "")
        if isinstance(value, dict)
    )
    return [
        (f"{path}.{key}"[1:], child)
        for path, value in objects
        for key, child in value.items()
    ]


def _get_collection(data_dir: str, path: str) -> list:
    return [
        document
        for document in plain.documents(data_dir)
        if document.collection_path == path
    ]


def document_collection_scan(data_dir: str):
    for city in _get_collection(data_dir, "cities"):
        yield city.doc_id, len(city.fields), *(
            plain.get_string(city.fields, key) for key in ("name", "state", "country")
        )


def documents_to_json(data_dir: str):
    for document in plain.documents(data_dir):
        fields = plain.drop_null_fields(document.fields)
        yield document.collection_path, document.doc_id, fields, ",".join(
            sorted(fields)
        ), len(_walk_fields(fields))


def documents_to_ndjson(data_dir: str):
    for fields in (
        plain.drop_null_fields(app.fields) for app in _get_collection(data_dir, "apps")
    ):
        hook_count = (
            len(fields["hooks"]) if isinstance(fields.get("hooks"), list) else None
        )
        yield fields, ",".join(sorted(fields)), plain.get_string(
            fields, "title"
        ), hook_count


def documents_export_all(data_dir: str):
    return [
        (d.group, d.collection_path, d.doc_id, d.update_time, len(d.fields))
        for d in plain.documents(data_dir)
    ]


def documents_incremental_export(data_dir: str):
    for app in _get_collection(data_dir, "apps"):
        run_no = 1 + sum(
            app.update_time >= dt.datetime(2024, 3, day, tzinfo=dt.UTC)
            for day in (15, 22)
        )
        yield app.doc_id, run_no, plain.get_string(app.fields, "title"), len(
            plain.drop_null_fields(app.fields)
        )


def document_field_profile(data_dir: str):
    value_counts = Counter()
    document_counts = Counter()
    for document in plain.documents(data_dir):
        keys = [
            (document.group, path[1:], plain.kind_of(v))
            for path, v in _walk_values(document.fields, "", "[]")
            if path
        ]
        value_counts.update(keys)
        document_counts.update(set(keys))
    return [(*key, count, document_counts[key]) for key, count in value_counts.items()]


def document_schema_proposal(data_dir: str):
    values_by_field = defaultdict(list)
    for document in plain.documents(data_dir):
        for path, value in _walk_fields(document.fields):
            if value is not None:
                values_by_field[document.group, path].append(value)
    for key, values in values_by_field.items():
        array_count = sum(isinstance(value, list) for value in values)
        flattened = [
            item
            for value in values
            for item in (value if isinstance(value, list) else [value])
            if item is not None
        ]
        type_mapping = {
            "string": "STRING",
            "boolean": "BOOLEAN",
            "object": "RECORD",
            "array": "MIXED",
        }
        type_mapping["number"] = (
            "INTEGER" if all(map(plain.is_whole, flattened)) else "FLOAT"
        )
        json_types = set(map(plain.kind_of, flattened)) or {"string"}
        mode = (
            "REPEATED"
            if array_count == len(values)
            else "MIXED" if array_count else "NULLABLE"
        )
        yield *key, (
            type_mapping[json_types.pop()] if len(json_types) == 1 else "MIXED"
        ), mode


def documents_derived_load(data_dir: str):
    """Count non-null values per leaf field, assuming a lossless load: all fields can be declared, none are arrays."""
    districts = [
        document.fields
        for document in plain.documents(data_dir)
        if document.group == "districts"
    ]
    fields = (
        field
        for district in districts
        for field in _walk_fields(plain.drop_null_fields(district))
    )
    counts = Counter(path for path, value in fields if not isinstance(value, dict))
    counts.update({"undeclared_json": 0} if districts else {})
    return [
        ("districts", path, len(districts), count, count)
        for path, count in counts.items()
    ]
