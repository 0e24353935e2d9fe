"""Helpers for building SQL expressions and statements as strings."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(body: str, **bindings: str) -> str:
    """Wrap `body` in let bindings that are evaluated once, in order, and only if the expression is reached.

    Spark skips codegen for lambdas, so a large body also adds no compilation time.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
