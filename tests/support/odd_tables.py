"""Small tables of edge-case rows. All data is synthetic, including the corrupted text."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SPECIAL_CHARS_TEXT = ' "q" \\ \\u001F / <a>&=\' \x00\x0b\x1f\x7f\b\t\r\n\f \N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR} é😀 '

# Raw JSON values, each inserted into a single field of an otherwise valid record.
INVOICE_VALUES = {
    "user_id": [
        *(
            "7",
            '"007"',
            '"-7"',
            "-0",
            "1.0",
            "100.000",
            "1.2e3",
            "9.007199254740993e15",
            "0e0",
            "null",
        ),
        *(
            "9223372036854775807",
            "-9223372036854775808",
            "9223372036854775808",
            '"9223372036854775808"',
        ),
        *("1.5", "1e-1", "1e-400", "1e400", "1." + "0" * 40 + "1", "1." + "0" * 40),
        *('"1.0"', '"1e3"', '"+7"', '" 7"', '"7\\n"', '""', '"٣"', "true", "[]", "{}"),
    ],
    "total": [
        *(
            "0.0000000005",
            "-0.0000000005",
            "0.00000000049",
            '"1e-9"',
            "0E-9",
            "2e23",
            "1e-999999999",
            "1e29",
        ),
        *(
            "9" * 29 + ".9999999994",
            "9" * 29 + ".9999999995",
            "1.2345678901234567890123456789e19",
        ),
        *("9000000.0000000008e0", '"NaN"', '"1,5"', '".5"', '"1d"', "false"),
    ],
    "tax_rate": [
        '"NaN"',
        '"-Infinity"',
        '"nan"',
        '"inf"',
        '"1f"',
        '"0x1p3"',
        "5.5e-2",
        "1e400",
        "0.1234567890123456789",
    ],
    "paid": ["true", '"fAlSe"', '"t"', '"yes"', "1", '" true"'],
    "issued_on": [
        '"2024-02-29"',
        '"2023-02-29"',
        '"2024-3-7"',
        '"2024"',
        '"0000-01-01"',
        '"1582-10-10"',
        "20240307",
    ],
    "placed": [
        '"2024-03-10 02:30:00"',
        '"2024-03-07T24:00:00"',
        '"2024-03-07T23:59:60"',
        '"2024-03-07T09:05:00Z"',
    ],
    "settled_at": [
        *(
            '"2024-03-10T02:30:00"',
            '"2024-03-07 09:05:00.5-08:00"',
            '"1969-12-31T23:59:59.999999Z"',
            '"2024-03-07"',
        ),
        *(
            '"2024-03-07T09:05:00.1234567Z"',
            '"2024-03-07T09:05:00+0530"',
            '"2024-03-07T09:05:00+05:60"',
        ),
    ],
    "receipt": [
        '""',
        '"QQ=="',
        '"QQ"',
        '"Q==="',
        '"===="',
        '"QQ==\\n"',
        '"a-_b"',
        '"1234"',
        "1234",
        "true",
        '"true"',
    ],
    "memo": [
        json.dumps(SPECIAL_CHARS_TEXT),
        '"{\\"a\\":1}"',
        '"[1]"',
        "1" * 45,
        '"é"\t',
        '"\\é"',
        "-12",
        "true",
        '{"a":1}',
        "[]",
    ],
    "currency": ['"EUR"', "null", "[]"],
    "Memo": ['"x"'],
    "mémo": ['"x"'],
}
EVENT_VALUES = {
    "client": [
        "{}",
        "null",
        "5",
        '"{}"',
        "[]",
        '{"geo":{"x":null}}',
        '{"geo":[{"x":1}]}',
        '{"os":"a"}',
        '{"":{"a":1}}',
    ],
    "tags": [
        "[]",
        "null",
        '"a"',
        '["a",null]',
        '["[",1,true,""]',
        '[["a"]]',
        "{}",
        f"[{'7' * 41}]",
    ],
    "spans": [
        *(
            '[{"step":"a"},{"step":"{","ms":"2"}]',
            '[{"step":"a","ms":1},{"step":"b"},{"step":"c","ms":0.5}]',
        ),
        *(
            "[{}]",
            "[null]",
            '[5,{"step":null,"x":1},{"x":2,"ms":[]}]',
            '{"step":"a"}',
            '[{"step":{}}]',
        ),
    ],
    "zone": ['"a"'],
}
INVALID_JSON_OBJECTS = [
    *(
        "",
        " ",
        "null",
        "[{}]",
        '"{}"',
        "7",
        "{",
        '{"a":1,}',
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
    ),
    *('{"a":"\t"}', '{"a":1/**/}', "x{}", "\x0c{}"),
]
DOCUMENTS = [
    *(
        "{}",
        '{"title":null}',
        '{"a":null,"b":null,"c":1,"d":null}',
        '{"title":"a","title":null} trailing }',
    ),
    '{ "title" : "x\\":null,\\"y" ,\n "hooks" : [ null, {"url":null}, [ {"a":null,"b":2} ] ], "k,":":null" }',
    '{"hooks":["a,",":null"],"title":7,"Title":"t","":{"":1},"a.b":1,"a":{"b":1.5},"c[]":1,"c":[2,2.5]}',
    '{"n":9223372036854775807,"m":9223372036854775808,"w":1.0,"e":1e3,"x":1e400,"y":1.00000000000000000001e0}',
    '{"long":0.'
    + "123456789" * 5
    + ',"text":"1e5,","empty":[],"nulls":[null],"mixed":[1,"a"],"n":[1]}',
    json.dumps(
        {
            "title": SPECIAL_CHARS_TEXT,
            SPECIAL_CHARS_TEXT: True,
            "\N{FULLWIDTH TILDE}": 1,
            "😀": 2,
            "fields": {"doc_id": 3},
        }
    ),
    '{"~u0041":"~number:5","\\u007eu0042":["~",-0.0],"title":"\\u007Enumber:1"}',
    *('{"misspelled":01e5}', '{1e5:"key"}'),
    '{"deep":' * 120 + '{"end":null}' + "}" * 120,
    json.dumps({"title": 'a"\\' * 30_000, "hooks": [{"url": None}] * 5_000}),
    *INVALID_JSON_OBJECTS,
]
EDGE_CASE_OBJECT_NAMES = [
    *(
        "",
        "/",
        "d/x/",
        "d.x/a",
        "d/.json",
        "d/a.",
        "d\\a.b.json",
        "in/data/a.json\n",
        "in/data/../../../schema/cities.json",
    ),
    *(
        "in/data//1/u/cities.json",
        "in/data/./1/u/cities.json",
        "in/data/*/u/cities.json",
        "in/data/1/u/cities.json/x.json",
    ),
    *(
        "in/data/\x00/cities.json",
        f"in/data/{'x' * 300}/cities.json",
        "/data/cities.json",
        "a/data/b/data/cities.json",
    ),
]


def make_timestamp(day: int, hour: int = 0, micros: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.UTC) + dt.timedelta(
        microseconds=micros
    )


def write(output_dir: Path, like: str, empty: bool = False) -> None:
    """Write the edge-case tables using the table schemas in directory `like`, copying its schema files and keys."""
    tables = (
        _make_bucket_tables()
        | _make_overwrite_tables()
        | _make_database_tables()
        | {
            "store_documents": _make_document_rows(),
            "db_call_changes": _make_change_rows(),
        }
    )
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, schema),
            output_dir / f"{name}.parquet",
        )
    for name in ("schema_files", "key_ring", "sealed_values"):
        table = pq.read_table(f"{like}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if empty and name == "sealed_values" else table,
            output_dir / f"{name}.parquet",
        )


def _make_invoice_json(
    invoice_id: int, extra_fields: str = '"memo":null', revision: int = 1
) -> str:
    return f'{{"invoice_id":{invoice_id},"revision":{revision},{extra_fields}}}'


def _make_event_json(event_id: int, extra_fields: str = '"status":500') -> str:
    return f'{{"event_id":{event_id},"event_time":"2024-03-07T09:05:00+05:30",{extra_fields}}}'


def _make_bucket_tables() -> dict[str, list[dict]]:
    invoices = [
        _make_invoice_json(1, f'"{key}":{value}')
        for key, values in INVOICE_VALUES.items()
        for value in values
    ]
    events = [
        _make_event_json(1, f'"{key}":{value}')
        for key, values in EVENT_VALUES.items()
        for value in values
    ]
    valid_invoices = [
        *[_make_invoice_json(1, '"total":5')] * 2,
        _make_invoice_json(1, '"total":"x","total":7') + " trailing text",
        f"\t {_make_invoice_json(2, '"memo":' + json.dumps(SPECIAL_CHARS_TEXT, ensure_ascii=False), revision=3)}",
    ]
    valid_events = [
        _make_event_json(1),
        _make_event_json(1),
        _make_event_json(2, '"latency_ms":"NaN"'),
        *events[:2],
        *events[17:19],
    ]
    cities = ['{"name":"a"}', '{"name":"a"}', "{}", '{"name":7,"state":""}']
    contents = {
        ("landing", "in/data/1/u/invoices.json"): [
            *invoices,
            *INVALID_JSON_OBJECTS,
            "{}",
            '{"revision":"x","extra":1}',
        ],
        ("landing", "in/data/1/u/api_events.json"): events,
        ("landing", "in/data/1/u/cities.json"): ["", *cities, ""],
        ("landing", "old/data/cities.json"): cities[::-1],
        ("landing", "in/data/fewer/cities.json"): cities[1:],
        ("landing", "in/data/2/a [b] {c,d} 5%+é#?/invoices.json"): valid_invoices,
        ("landing", "in/data/2/%41/invoices.json"): [
            _make_invoice_json(2),
            _make_invoice_json(1, '"settled_at":"2024-03-01 00:00:00"'),
        ],
        ("landing", "in/data/_2/.u/api_events.json"): valid_events,
        ("landing", "in/data/3/u/api_events.json"): [
            _make_event_json(1),
            _make_event_json(3, '"zone":"z","client":{"os":"o"}'),
        ],
        ("landing", "in/data/4/u/api_events.json"): [_make_event_json(4, '"zone":"z"')],
        ("landing", "in/data/5/u/api_events.json/api_events.json"): [
            _make_event_json(5)
        ],
        ("landing", "in/data/6/u/api_events.json"): [],
        ("landing", "in/data/7/09:05/quotas.json"): [
            '{"user_id":1}',
            '{"user_id":"1","plan":""}',
        ],
        ("landing", "in/data/blank/quotas.json"): [" "],
        ("landing", "in/data/none/devices.json"): [],
        ("landing", "in/data/x\\cities.json"): cities,
        ("landing", "in/data/_x\\cities.json"): cities,
        ("landing", "in/data/_cities.json"): cities,
        ("landing", "in/data/Cities.json"): cities,
        ("landing", "in/data/hollow.json"): cities,
        ("landing", "in/data/unannounced/cities.json"): cities,
        ("landing", "in/data/unannounced/quotas.json"): cities,
        ("sandbox", "in/data/1/u/invoices.json"): valid_invoices,
        ("exports", "invoices/a [1].json"): valid_invoices,
        ("exports", "invoices/empty.json"): [],
        ("exports", "invoices/_hidden.json"): valid_invoices[:1],
        ("exports", "invoices/.json"): valid_invoices[:1],
        ("exports", "invoices/folder.json/b.json"): cities,
        ("exports", "api_events/a.json"): valid_events,
        ("exports", "cities/a.json"): cities,
        ("exports", "cities/b.json"): cities,
        ("exports", "cities/_c.json"): cities,
        ("exports", "cities/_d.json"): cities,
        ("exports", "quotas/a.json"): ['{"user_id":1}'],
        ("exports", "quotas/b.json"): ['{"user_id":1}', ""],
        ("exports", "devices/empty.json"): [],
        ("exports", "Cities/a.json"): cities,
        ("exports", "_cities/a.json"): cities,
        ("exports", "cities.v2/a.json"): cities,
        ("exports", "hollow/a.json"): cities,
        ("exports", "other/a.csv"): cities,
    }
    objects, lines, payloads = (
        [],
        [{"object_id": 999, "line_no": 1, "line_text": "{}"}],
        [],
    )
    for object_id, ((bucket, name), texts) in enumerate(contents.items()):
        created_at = (
            make_timestamp(15, micros=-1 if object_id % 2 else 0)
            if object_id
            else make_timestamp(11)
        )
        objects.append(
            {
                "object_id": object_id,
                "bucket_name": bucket,
                "object_name": name,
                "created_at": created_at,
            }
        )
        lines += [
            {"object_id": object_id, "line_no": n * 700 - 3, "line_text": text}
            for n, text in enumerate(texts)
        ]
        if "unannounced" not in name:
            payloads += [
                json.dumps(
                    {"name": name, "bucket": bucket, "updated": "2024-03-15 00:00:00"}
                )
            ] * 3
    payloads += [
        json.dumps({"name": name, "bucket": "landing", "updated": "2024-03-15"})
        for name in EDGE_CASE_OBJECT_NAMES
    ]
    payloads += [
        *INVALID_JSON_OBJECTS,
        '{"name":7,"bucket":"landing"}',
        '{"metadata":{"name":"a","bucket":"b"}}',
    ]
    payloads.append(
        '{"name":null,"name":"old\\/data/cities.json","bucket":"landing"} trailing text'
    )
    timestamps = (
        make_timestamp(15, micros=-1),
        make_timestamp(20),
        make_timestamp(21),
        make_timestamp(21, micros=-1),
        make_timestamp(15),
    )
    event_types = ("OBJECT_FINALIZE", None, "OBJECT_FINALIZE", "OBJECT_DELETE")
    messages = [
        {
            "message_id": n,
            "publish_time": timestamps[n % 5],
            "event_type": event_types[n % 4],
            "payload": payload,
        }
        for n, payload in enumerate(payloads)
    ]
    return {
        "bucket_objects": objects,
        "object_lines": lines[::-1],
        "topic_messages": messages + messages[::4],
    }


def _make_overwrite_tables() -> dict[str, list[dict]]:
    """Build version histories for a few files: malformed and valid at one timestamp, then malformed, then empty."""
    contents = [
        (make_timestamp(14), ["cut"]),
        (make_timestamp(14), [_make_invoice_json(9), ""]),
        (make_timestamp(15), ["{"]),
        (make_timestamp(22), []),
    ]
    versions, lines, messages = [], [], []
    for file, (written_at, texts) in product(
        _make_bucket_tables()["bucket_objects"][:6], contents
    ):
        version_id, payload = len(versions), json.dumps(
            {"name": file["object_name"], "bucket": file["bucket_name"]}
        )
        versions.append(
            {
                "version_id": version_id,
                "generation": version_id,
                "written_at": written_at,
                **file,
            }
        )
        lines += [
            {"version_id": version_id, "line_no": n, "line_text": text}
            for n, text in enumerate(texts)
        ]
        messages.append(
            {"message_id": -version_id, "publish_time": written_at, "payload": payload}
        )
    return {
        "object_versions": versions,
        "version_lines": lines,
        "overwrite_messages": messages + messages[::5],
    }


def _make_change_rows() -> list[dict]:
    cdc_events = [
        *(
            (2, make_timestamp(29), "delete", 0.0),
            (2, make_timestamp(29), "insert", None),
            (2, make_timestamp(30), "update", None),
        ),
        *(
            (3, make_timestamp(29), "delete", None),
            (3, make_timestamp(29, 1), "delete", None),
            (3, make_timestamp(30, micros=-1), "insert", None),
        ),
        *(
            (4, make_timestamp(29), "update", math.nan),
            (4, make_timestamp(30), "update", math.nan),
            (4, make_timestamp(30, 1), "DELETE", None),
        ),
        *(
            (5, make_timestamp(30, 2), "delete", None),
            (5, make_timestamp(29), "update", 1.5),
            (77, make_timestamp(29), "delete", None),
        ),
        *(
            (
                78,
                make_timestamp(29, n // 3, n),
                "delete" if n % 11 == 0 else "update",
                float(n // 4 % 2),
            )
            for n in range(70)
        ),
    ]
    changes = [
        {
            "change_id": n,
            "committed_at": committed_at,
            "change_kind": kind,
            "call_id": call_id,
            "latency_ms": latency,
        }
        | {
            "user_id": 1,
            "endpoint": " /A ",
            "fee": Decimal("99999999.9999"),
            "called_at": make_timestamp(call_id % 20),
        }
        for n, (call_id, committed_at, kind, latency) in enumerate(cdc_events)
    ]
    return changes[::-1] + changes[::3]


def _make_document_rows() -> list[dict]:
    cities = [
        '{"name":7,"country":"A","extra":null}',
        '{"country":"a "}',
        '{"country":true}',
        "{}",
        "{}",
        "[]",
    ]
    collections = {
        "apps": DOCUMENTS,
        "Apps": DOCUMENTS[:4],
        "x/1/apps": ['{"n":"a"}'],
        "cities": cities,
    }
    collections |= dict.fromkeys(
        ("", "a/", "007", "a b=%2F:é", "null", "_x"), ['{"a":1}']
    )
    timestamps = (
        make_timestamp(15, micros=-1),
        make_timestamp(15),
        make_timestamp(22),
        make_timestamp(28, micros=1),
    )
    return [
        {
            "collection_path": path,
            "doc_id": f'{n}","fields":',
            "doc_json": text,
            "update_time": timestamps[n % 4],
        }
        for path, texts in collections.items()
        for n, text in enumerate(texts)
    ]


def _make_database_tables() -> dict[str, list[dict]]:
    user_attributes = [
        {},
        {
            "email": "",
            "bio": "",
            "avatar": b"",
            "balance": Decimal(0),
            "score": math.nan,
            "is_active": False,
        },
        {
            "email": "7",
            "bio": SPECIAL_CHARS_TEXT,
            "avatar": bytes(range(256)),
            "score": -math.inf,
            "age": -(2**31),
        },
        {
            "balance": Decimal("-" + "9" * 20 + "." + "9" * 9),
            "bio": "é" * 40_000,
            "joined_on": dt.date(1900, 1, 1),
        },
        {
            "balance": Decimal("1e-9"),
            "last_login": dt.datetime(2024, 3, 10, 2, 30, 0, 1),
            "score": 5e-324,
        },
        {"bio": '{"a":null}'},
    ]
    users = [
        {
            "user_id": n,
            "user_name": f" U{n} ",
            "updated_at": make_timestamp(10 + n, micros=n),
            "city_id": f'{n}","fields":',
            **attrs,
        }
        for n, attrs in enumerate(user_attributes)
    ]
    warehouse_users = [
        *[users[1] | {"legacy_tier": "gold"}] * 2,
        *(
            users[2],
            users[2] | {"email": None},
            users[2] | {"updated_at": make_timestamp(1)},
        ),
        *(
            users[3],
            users[4] | {"updated_at": make_timestamp(2)},
            users[0] | {"user_id": 77},
        ),
    ]
    calls = [
        {
            "call_id": call_id,
            "user_id": user_id,
            "endpoint": " /A ",
            "called_at": make_timestamp(10, 8, -call_id % 2),
            **attrs,
        }
        for call_id, user_id, attrs in [
            (-(2**63), None, {"latency_ms": math.inf}),
            (
                2**63 - 1,
                2**63 - 1,
                {"fee": Decimal("99999999.9999"), "status_code": 500},
            ),
            (0, -(2**63), {"called_at": make_timestamp(11, micros=-1)}),
            (
                1,
                0,
                {"called_at": dt.datetime(1969, 12, 31, 23, 59, 59, 999999, dt.UTC)},
            ),
            *(
                (
                    n,
                    1,
                    {"fee": Decimal("99999999.9999"), "called_at": make_timestamp(n)},
                )
                for n in range(2, 20)
            ),
        ]
    ]
    prices = (1.005, -2.675, 0.125, math.nan, math.inf, 1e16, 9999999999999998.0, None)
    orders = [
        {
            "o_orderkey": n,
            "o_orderstatus": (None, "", SPECIAL_CHARS_TEXT, "O")[n % 4],
            "o_totalprice": price,
        }
        for n, price in enumerate(prices)
    ]
    line_item = {
        "l_orderkey": 1,
        "l_partkey": 2**63 - 1,
        "l_quantity": math.nan,
        "l_shipdate": dt.datetime(2024, 3, 10, 2, 30),
    }
    return {
        "db_users": users,
        "wh_users": warehouse_users,
        "db_api_calls": calls,
        "orders": orders,
        "lineitem": [line_item, line_item, {"l_orderkey": 2}, {"l_orderkey": 99}],
        "documents": [
            {"doc_id": 1},
            {"doc_id": 2, "text": ""},
            {"doc_id": 3, "text": SPECIAL_CHARS_TEXT, "n_chars": 0},
        ],
    }
