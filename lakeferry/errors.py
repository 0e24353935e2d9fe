"""Job exceptions and the row-level assertions that raise them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import assert_true

_USER_EXCEPTION_PATTERN = re.compile(
    r"\[USER_RAISED_EXCEPTION\] (.*?) SQLSTATE: P0001", re.DOTALL
)


class LoadRefused(Exception):
    """The input failed validation, and the target was left unchanged."""


class InvalidSchemaError(LoadRefused):
    """A schema file is missing or malformed."""


class SchemaConflictError(LoadRefused):
    """A new schema would drop an existing column, change its type or tighten its constraints."""


class TableNotFoundError(LoadRefused):
    """The target table does not exist, and this job does not create it."""


def require(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Make any action on `df` fail with `message` at the first row that violates `condition`.

    The assertion is a filter because the optimizer would prune an unused column.
    """
    return df.filter(assert_true(condition, message).isNull())


@contextmanager
def refusing() -> Iterator[None]:
    """Re-raise a failed `require` assertion as `LoadRefused`, keeping only the assertion message."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        assertion_match = _USER_EXCEPTION_PATTERN.search(str(error))
        if assertion_match is None:
            raise
        raise LoadRefused(assertion_match[1]) from None
