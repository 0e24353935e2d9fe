"""Drop lines whose template recurs across documents, using a fixed-depth parse tree (based on Drain; He et al., 2017).

Lines are assigned to leaves by token count and then by leading tokens. Tokens containing a digit are masked up front.
Within a leaf, a token that is much rarer at its position than the line's other tokens also becomes a wildcard. This
uses counts over all lines instead of merging lines incrementally, so templates are independent of input order and a
large leaf does not have to be processed by a single task.

Every line is processed unless its leaf has too few lines for any template to recur. Tokens in a small leaf are
counted within one task; only tokens in large leaves are shuffled. Both paths produce the same counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    get,
    isnull,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from lakeferry.frames import with_columns_no_pushdown
from lakeferry.functions.sql import quoted
from lakeferry.llm.bloom import split_by_keys
from lakeferry.llm.columns import (
    row_key,
    collapse_whitespace,
    sanitize_text,
    unwrap_rows,
    wrap_rows,
)
from lakeferry.llm.groups import disable_broadcast
from lakeferry.llm.scratch import Materializer, materialize_result, temporary_tables

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s\d]++(?!\S)"

# If a leaf's distinct lines exceed this total size, its tokens are counted across multiple tasks.
_SMALL_LEAF_BYTES = 64 << 10


@dataclass(frozen=True)
class TemplateTree:
    """Settings for parsing lines and detecting recurring templates.

    The first `depth` tokens determine the leaf. `similarity` is the minimum fraction of tokens kept in a template.
    A template is recurring if it appears in at least `min_documents` distinct texts; duplicate texts count once.
    """

    depth: int = 2
    similarity: float = 0.7
    min_documents: int = 3

    def __post_init__(self) -> None:
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "depth must be positive, similarity within (0, 1], min_documents 2 or more"
            )


def find_recurring_templates(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each `template` that `drop_template_lines` would drop, with its distinct text count in `documents`."""
    with temporary_tables(docs, "templates") as store:
        templates, lines = _extract_templates(
            _wrap_with_key(docs, id_column, text_column), tree, store
        )
        distinct_templates = templates.select("template_id", "template").dropDuplicates(
            ["template_id"]
        )
        return materialize_result(
            distinct_templates.join(_filter_recurring(lines, tree), "template_id").drop(
                "template_id"
            ),
            "templates",
        )


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that have a recurring template, and list their zero-based line numbers in `dropped_lines`.

    Lines are split on LF and tokens on ASCII whitespace, with no length limit. Blank lines are kept. Lines in which
    every token contains a digit are compared unmasked. No rows are dropped, and texts with nothing to remove, including
    nulls, are left unchanged and are not shuffled. Ids may be null or duplicated. An existing `dropped_lines` column is
    overwritten. Empty input produces an empty result.
    """
    rows = _wrap_with_key(docs, id_column, text_column)
    with temporary_tables(docs, "templates") as store:
        _, lines = _extract_templates(rows, tree, store)
        recurring = lines.join(
            store(_filter_recurring(lines, tree)), "template_id", "left_semi"
        )
        line_numbers = sort_array(collect_set("number")).alias("dropped_lines")
        lines_to_drop = materialize_result(
            recurring.groupBy("key").agg(line_numbers), "lines"
        )

    candidates, unmatched = split_by_keys(rows, lines_to_drop, "key")
    joined = candidates.drop("text").join(
        disable_broadcast(lines_to_drop), "key", "left"
    )
    rows = joined.unionByName(unmatched.drop("text"), allowMissingColumns=True)
    original_text = col("row")[text_column]
    cleaned = rows.select(
        "row",
        when(isnull("dropped_lines"), original_text)
        .otherwise(_remove_dropped_lines(original_text))
        .alias("cleaned"),
        coalesce("dropped_lines", array()).alias("dropped_lines"),
    )
    updated_row = col("row").withField(quoted(text_column), col("cleaned"))
    return unwrap_rows(cleaned.withColumn("row", updated_row), "dropped_lines")


def _wrap_with_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return wrap_rows(
        docs, key=row_key(id_column, text_column), text=sanitize_text(text_column)
    )


def _extract_templates(
    rows: DataFrame, tree: TemplateTree, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the template of each distinct candidate line, and the occurrences of those lines."""
    lines = rows.select("key", posexplode(split("text", "\n")).alias("number", "raw"))
    lines = with_columns_no_pushdown(
        lines,
        line=_mask_digit_tokens(trim(collapse_whitespace(col("raw"))), col("raw")),
    ).filter("line <> ''")
    lines = store(lines.drop("raw").withColumn("leaf", _leaf_key(col("line"), tree)))
    frequent_leaves = store(
        lines.groupBy("leaf").count().filter(col("count") >= tree.min_documents)
    )

    # The filter keeps or drops entire leaves. False positives are counted exactly below, so they yield no template.
    candidates, _ = split_by_keys(lines, frequent_leaves, "leaf")
    candidates = store(candidates.withColumn("line_id", _hash_id("line")))
    text_counts = candidates.groupBy("line_id").agg(
        count_distinct("key.content").alias("texts")
    )
    distinct_lines = (
        candidates.select("line_id", "leaf", "line")
        .dropDuplicates(["line_id"])
        .join(text_counts, "line_id")
    )
    templates = store(_generalize(store(distinct_lines), tree, store))
    occurrences = candidates.select("key", "number", "line_id").join(
        templates.select("line_id", "template_id"), "line_id"
    )
    return templates, store(occurrences.drop("line_id"))


def _mask_digit_tokens(line: Column, raw_line: Column) -> Column:
    has_mixed_tokens = raw_line.rlike(r"\d") & raw_line.rlike(_TOKEN_WITHOUT_DIGIT)
    return when(
        has_mixed_tokens, regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD)
    ).otherwise(line)


def _leaf_key(line: Column, tree: TemplateTree) -> Column:
    num_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return xxhash64(num_spaces, substring_index(line, " ", tree.depth))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]


def _hash_id(column_name: str) -> Column:
    return unhex(md5(column_name))


def _generalize(lines: DataFrame, tree: TemplateTree, store: Materializer) -> DataFrame:
    """Derive each line's template by replacing its low-support tokens with wildcards.

    The support cutoff (`frame`) is the minimum among the top `similarity` fraction of the line's tokens, ranked by
    support within the leaf. Recurring tokens with at least half that support are kept. Lines with too few recurring
    tokens are omitted.
    """
    min_constant_tokens = ceil(F.round(col("size") * tree.similarity, 9)).cast("int")
    support_cutoff = get(
        sort_array("counts.support", asc=False), min_constant_tokens - 1
    )
    eligible_lines = with_columns_no_pushdown(
        _compute_token_support(lines, tree, store), frame=support_cutoff
    ).filter("frame > 0")
    eligible_lines = with_columns_no_pushdown(
        eligible_lines.join(disable_broadcast(lines), "line_id"),
        tokens=split("line", " "),
    )
    constant_positions = F.filter(
        "counts", lambda entry: 2 * entry["support"] >= col("frame")
    )["place"]
    variable_positions = array_except(
        sequence(lit(0), size("tokens") - 1), constant_positions
    )
    template_tokens = concat(
        transform(
            constant_positions,
            lambda pos: struct(pos.alias("place"), get("tokens", pos).alias("token")),
        ),
        transform(
            variable_positions,
            lambda pos: struct(pos.alias("place"), lit(WILDCARD).alias("token")),
        ),
    )
    templates = with_columns_no_pushdown(
        eligible_lines, template=array_join(sort_array(template_tokens)["token"], " ")
    )
    return templates.select(
        "line_id", "template", _hash_id("template").alias("template_id")
    )


def _compute_token_support(
    lines: DataFrame, tree: TemplateTree, store: Materializer
) -> DataFrame:
    """Return each line's token count (`size`), and the position and support of its recurring tokens (`counts`)."""
    leaf_sizes = lines.groupBy("leaf").agg(F.sum(octet_length("line")).alias("bytes"))
    large, small = split_by_keys(
        lines, store(leaf_sizes.filter(col("bytes") > _SMALL_LEAF_BYTES)), "leaf"
    )
    large, small = _explode_tokens(large), _explode_tokens(small.repartition("leaf"))

    has_min_support = col("support") >= tree.min_documents
    frequent_tokens = store(
        large.groupBy("field")
        .agg(F.sum("texts").alias("support"))
        .filter(has_min_support)
    )
    large = large.join(disable_broadcast(frequent_tokens), "field")
    # Including `leaf` in the keys of this window and the groupBy below avoids reshuffling the small leaves.
    small = small.withColumn(
        "support", F.sum("texts").over(Window.partitionBy("field", "leaf"))
    ).filter(has_min_support)
    counts = collect_list(struct("place", "support")).alias("counts")
    large, small = (
        tokens.groupBy("leaf", "line_id", "size").agg(counts).drop("leaf")
        for tokens in (large, small)
    )
    return large.unionByName(small)


def _explode_tokens(lines: DataFrame) -> DataFrame:
    """Explode lines into one row per token. `field` is a hash of the leaf, position and token."""
    tokenized = with_columns_no_pushdown(lines, tokens=split("line", " ")).withColumn(
        "size", size("tokens")
    )
    tokens = tokenized.select(
        "leaf", "line_id", "texts", "size", posexplode("tokens").alias("place", "token")
    )
    return tokens.withColumn("field", xxhash64("leaf", "place", "token")).drop("token")


def _filter_recurring(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    document_counts = lines.groupBy("template_id").agg(
        count_distinct("key.content").alias("documents")
    )
    return document_counts.filter(col("documents") >= tree.min_documents)


def _remove_dropped_lines(text: Column) -> Column:
    def concat_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), "dropped_lines"
        )
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    return _evaluate_once(split(text, "\n"), concat_retained_lines)
