"""Column expressions for parsing object storage paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    btrim,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    url_decode,
    when,
)

_TABLE_NAME = r"[A-Za-z][A-Za-z0-9_]*"


def file_name(path: Column | str) -> Column:
    """Return the last path segment, ignoring trailing slashes: `d/x/` gives `x`."""
    return substring_index(btrim(path, lit("/")), "/", -1)


def base_name(path: Column | str) -> Column:
    """Return the name after the last slash or backslash, without its extension: `d/a.b.json` gives `a.b`."""
    return regexp_replace(_last_segment(path), r"\.[^.]*+\z", "")


def extension(path: Column | str) -> Column:
    """Return the file extension, or an empty string if no dot follows the last slash or backslash."""
    return regexp_extract(_last_segment(path), r"\.([^.]*+)\z", 1)


def is_safe_name(path: Column | str) -> Column:
    """Check that an untrusted path cannot escape its bucket and that its base name is a valid table name."""
    has_path_traversal = array_contains(split(path, "/"), "..")
    return base_name(path).rlike(rf"^{_TABLE_NAME}\z") & ~has_path_traversal


def decode_uri(uri: Column) -> Column:
    """Decode a percent-encoded file URI without converting plus signs to spaces."""
    return when(
        uri.contains("%"), url_decode(replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def _last_segment(path: Column | str) -> Column:
    return substring_index(substring_index(path, "/", -1), "\\", -1)
