"""Preserve non-ASCII text when round-tripping through a VARIANT.

Spark 4.1 decodes VARIANT strings with the JVM's default charset. On Java 17 without a UTF-8
locale, which is common on cluster nodes, this silently corrupts non-ASCII characters. On those JVMs,
they are masked as ASCII before parsing and unmasked afterwards. Each executor checks its own JVM,
and only for text containing such characters, so the overhead on unaffected JVMs is negligible.

Masks start with a tilde. Literal tildes are masked too, so input can never be mistaken for a mask.
"""

from __future__ import annotations

# Replaces the backslash and `u` of a Unicode escape so that the parser does not decode its four hex digits.
_MASK = "~u"
_NEXT_ESCAPE_TO_MASK = (
    r"\G((?:[^\\]++|\\[^u]|\\u(?=00(?:[0-6]|7[^eE])))*+)\\u(?=[0-9A-Fa-f]{4})"
)
_UNLIMITED_LENGTH_OPTIONS = f"map('maxStringLen', '{2**31 - 1}')"


def needs_masking_sql(json_text: str) -> str:
    """Build a SQL predicate for JSON that needs masking: it may contain a tilde, or this JVM would corrupt it."""
    maybe_non_ascii = rf"octet_length({json_text}) > length({json_text}) OR contains({json_text}, r'\u')"
    # Appending an empty substring of the input prevents the check from being constant-folded on the driver.
    is_garbled = f"""({maybe_non_ascii}) AND string(parse_json('"é"' || left({json_text}, 0))) <> 'é'"""
    return rf"(contains({json_text}, '~') OR contains({json_text}, r'\u007') OR {is_garbled})"


def mask_sql(json_text: str) -> str:
    """Build SQL that masks JSON strings so they are safe to read from a VARIANT, preserving the structure."""

    def mask_escapes(text: str) -> str:
        return f"regexp_replace({text}, r'{_NEXT_ESCAPE_TO_MASK}', '$1{_MASK}')"

    premasked = mask_escapes(f"replace({json_text}, '~', '{_MASK}007e')")
    ascii_escaped = (
        f"to_json(array({premasked}), map('writeNonAsciiCharacterAsCodePoint', 'true'))"
    )
    masked = f"from_json({mask_escapes(ascii_escaped)}, 'array<string>', {_UNLIMITED_LENGTH_OPTIONS})[0]"
    return f"IF({needs_masking_sql(json_text)}, {masked}, {json_text})"


def unmask_sql(text: str) -> str:
    """Build SQL that restores the original characters in a string read from masked JSON."""
    restored = rf"from_json(replace(to_json(array({text})), '{_MASK}', r'\u'), 'array<string>', {_UNLIMITED_LENGTH_OPTIONS})[0]"
    return f"IF(contains({text}, '{_MASK}'), {restored}, {text})"
