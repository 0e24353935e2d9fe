"""Fallback parser for the rare JSON objects that exceed Spark's parser limits.

The limits are 20 million characters per string, 50,000 per key, 1,000 digits per number and 1,000 nesting levels.
Input is parsed in Python only if Spark rejects it and it is large enough to have hit one of these limits.
Masking (see `charset`) can make the input up to six times as long.
"""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    is_valid_utf8,
    octet_length,
    regexp_replace,
    when,
)

from lakeferry.functions import charset
from lakeferry.session import register_pickle_by_value

register_pickle_by_value(__name__)

JSON_TYPES = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}

_LEAST_LONG_TOKEN, _LEAST_DEPTH_OR_DIGITS = 50_000 // 6, 1000
_DESCRIPTION_SCHEMA = "struct<compact: string, members: array<struct<key: string, kind: string, text: string, length: int>>>"
_WHITESPACE = re.compile(r"[ \t\r\n]*")
_CLOSING_BRACKETS = {dict: "}", list: "]"}


def null_if_masking_overflows(parsed: Column, text: str) -> Column:
    """Return `parsed`, or null if the column `text` would exceed a parser limit after masking."""
    may_overflow = f"octet_length({text}) >= {_LEAST_LONG_TOKEN} AND {charset.needs_masking_sql(text)}"
    return when(
        expr(
            f"NOT ({may_overflow} AND try_parse_json({charset.mask_sql(text)}) IS NULL)"
        ),
        parsed,
    )


def text_if_oversized(parsed: Column, text: Column) -> Column:
    """Return `text` if Spark failed to parse it and its size may be the cause, else null."""
    bracket_digit_count = octet_length(regexp_replace(text, r"[^\[{0-9]++", ""))
    is_large = (octet_length(text) >= _LEAST_LONG_TOKEN) | (
        bracket_digit_count >= _LEAST_DEPTH_OR_DIGITS
    )
    return when(parsed.isNull() & is_large & is_valid_utf8(text), text)


def describe(text: Column) -> Column:
    """Return a JSON object's `compact` text and its `members` sorted by key, or null for other input.

    Each member has a `key`, a JSON type (`kind`), and a `text` for strings or a `length` for arrays.
    """

    def describe_batch(texts: pa.Array) -> pa.Array:
        member_type = pa.struct(
            {
                "key": pa.string(),
                "kind": pa.string(),
                "text": pa.string(),
                "length": pa.int32(),
            }
        )
        result_type = pa.struct(
            {"compact": pa.string(), "members": pa.list_(member_type)}
        )
        return pa.array(
            [raw_json and _describe_object(raw_json) for raw_json in texts.to_pylist()],
            result_type,
        )

    return arrow_udf(describe_batch, _DESCRIPTION_SCHEMA)(text)


def parse_object(text: str) -> dict | None:
    """Parse the JSON object at the start of `text`, or return None. Numbers are exact and depth is unlimited."""
    try:
        value = _parse(text)
    except (ValueError, ArithmeticError):
        return None
    return value if isinstance(value, dict) else None


def sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _describe_object(text: str) -> dict | None:
    document = parse_object(text)
    if document is None:
        return None
    members = [
        {
            "key": sanitize_surrogates(key),
            "kind": JSON_TYPES[type(value)],
            "text": sanitize_surrogates(value) if isinstance(value, str) else None,
            "length": len(value) if isinstance(value, list) else None,
        }
        for key, value in sorted(document.items())
    ]
    return {"compact": sanitize_surrogates(_serialize(document)), "members": members}


def _parse(text: str) -> object:
    """Parse JSON with an explicit stack. Python's decoder only reads scalars, as it would recurse into containers."""
    decode = json.JSONDecoder(
        parse_float=Decimal, parse_int=Decimal, parse_constant=int
    ).raw_decode
    pos, root = 0, []
    stack = [root]

    def consume(token: str) -> bool:
        nonlocal pos
        pos = _WHITESPACE.match(text, pos).end()
        pos += (found := text.startswith(token, pos))
        return found

    def read_value() -> object:
        nonlocal pos
        if consume("{") or consume("["):
            return {} if text[pos - 1] == "{" else []
        scalar, pos = decode(text, pos)
        return scalar

    while len(stack) > 1 or not root:
        parent = stack[-1]
        if root and consume(_CLOSING_BRACKETS[type(parent)]):
            stack.pop()
            continue
        if parent and not consume(","):
            raise ValueError("a comma is missing")
        if isinstance(parent, list):
            parent.append(value := read_value())
        elif isinstance(key := read_value(), str) and consume(":"):
            parent[key] = value = read_value()
        else:
            raise ValueError("a key is missing")
        if type(value) in _CLOSING_BRACKETS:
            stack.append(value)
    return root[0]


def _serialize(document: dict) -> str:
    parts, stack = [], [("", document)]
    while stack:
        prefix, *values = stack.pop()
        parts.append(prefix)
        for value in values:
            if isinstance(value, dict):
                children = [
                    (f"{json.dumps(key, ensure_ascii=False)}:", child)
                    for key, child in value.items()
                ]
            elif isinstance(value, list):
                children = [("", child) for child in value]
            else:
                parts.append(
                    str(value)
                    if isinstance(value, Decimal)
                    else json.dumps(value, ensure_ascii=False)
                )
                continue
            parts.append("{" if isinstance(value, dict) else "[")
            stack.append((_CLOSING_BRACKETS[type(value)],))
            stack += reversed(
                [
                    ("," * bool(i) + label, child)
                    for i, (label, child) in enumerate(children)
                ]
            )
    return "".join(parts)
