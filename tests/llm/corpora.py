"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from lakeferry.frames import create_local_df

COLUMNS = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """row id key rank band count size shard slot score source_size target copies digest origin suspect page
    host path rule verdict best line leaf node root fingerprint dropped_lines length piece kept Weight a.b""".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: object, num_words: int, vocab_size: int = 3000) -> str:
    """Generate random text with a skewed word distribution: a few words are common and most are rare."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        f"{word_id:04d}".translate(str.maketrans(string.digits, "aeioubdklm"))[::-1]
        for word_id in word_ids
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, ties and duplicate rows and ids."""
    shared_text = generate_text("shared", 40)
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\r\n\x0b\x0c", "en", "a"),
        (4, shared_text, "en", "a"),
        (4, shared_text, "en", "a"),
        (5, shared_text.replace(" ", " \n"), None, "b"),
        (6, shared_text.upper(), "de", None),
        (None, shared_text, "en", "b"),
        (None, generate_text("no id", 30), "en", "b"),
        (7, generate_text("first of two", 30), "en", "B"),
        (7, generate_text("second of two", 30), "en", "é"),
        (
            8,
            "Éa\u00a0b\u2003c \U0001f600 \x00 <|endoftext|>  it's \u0085\n\n",
            "fr",
            "",
        ),
        (9, "one", "en", "a"),
        (-(2**63), generate_text("long", 60_000), "en", "c"),
        (2**63 - 1, "x" * 70_000, "en", "c"),
    ]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = COLUMNS
) -> DataFrame:
    return create_local_df(spark, rows, schema).coalesce(3)


def make_text_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` to `docs_df` as maps, a type that can be neither grouped nor sorted."""
    return docs_df.withColumns(
        {name: create_map(lit(name), lit(1)) for name in CONFLICTING_COLUMNS}
    )


def preserves_conflicting_columns(result_df: DataFrame, *replaced_columns: str) -> bool:
    row = result_df.first()
    return all(
        row[name] == {name: 1}
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    )


def uses_python(plan: str) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plan))
