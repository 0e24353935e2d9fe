"""Key-based operators: latest-version deduplication, upserts and nesting.

Keys may be heavily skewed. These operators avoid window ranking, which would sort a hot key in a
single task. They rely on partial aggregation before the shuffle and on Spark's skew join handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
)

from lakeferry.frames import column_named
from lakeferry.operators.columns import null_safe_equals
from lakeferry.session import core_count, configure_session

_ROWS_PER_BAND = 128
_RESULT_ROWS_PER_TASK = 1_000_000


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the distinct rows with the highest version for each key. Tied rows that differ are all kept."""
    configure_session(df.sparkSession)
    latest = (
        df.groupBy(*keys)
        .agg(F.max(version_column).alias(version_column))
        .alias("latest")
    )
    return (
        df.alias("stored")
        .join(
            latest,
            null_safe_equals("stored", "latest", [*keys, version_column]),
            "left_semi",
        )
        .distinct()
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Return `target` with `update_columns` of matched rows updated from `changes`, and unmatched changes inserted.

    Both must have the same columns, and `changes` must have one row per key. Uses a left join and an anti join
    instead of a full outer join, for which Spark cannot split skewed partitions.
    """
    configure_session(target.sparkSession)
    join_condition = null_safe_equals("stored", "changes", list(keys))
    joined = target.alias("stored").join(
        changes.withColumn("_matched", lit(True)).alias("changes"),
        join_condition,
        "left",
    )
    updated = joined.selectExpr(
        *(
            (
                f"IF(_matched, changes.`{name}`, stored.`{name}`) AS `{name}`"
                if name in update_columns
                else f"stored.`{name}`"
            )
            for name in target.columns
        )
    )
    inserted = changes.alias("changes").join(
        target.select(*keys).distinct().alias("stored"), join_condition, "left_anti"
    )
    return updated.unionByName(inserted)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key_counts: DataFrame,
    join_key: str,
    output_rows: int,
) -> DataFrame:
    """Run a salted inner join for keys skewed on both sides, where Spark's skew handling cannot predict output size.

    `key_counts` holds `left_rows` and `right_rows` for each key, and both sides need a `row_no` that is stable
    across retries. Each key's rows are split into bands, and each pair of bands forms a separate join key.
    """
    salted_keys = [join_key, "left_band", "right_band"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        num_bands, num_other_bands = (
            expr(f"{name}_rows DIV {_ROWS_PER_BAND} + 1") for name in (side, other_side)
        )
        salted = df.join(key_counts, join_key).withColumn(
            f"{side}_band", pmod("row_no", num_bands)
        )
        replicated = salted.withColumn(
            f"{other_side}_band", explode(sequence(lit(0), num_other_bands - 1))
        )
        return replicated.drop("row_no", "left_rows", "right_rows")

    num_partitions = max(
        core_count(configure_session(left.sparkSession)),
        output_rows // _RESULT_ROWS_PER_TASK,
    )
    salted_left = add_salt(left, "left", "right").repartition(
        num_partitions, *salted_keys
    )
    return salted_left.join(
        add_salt(right, "right", "left")
        .repartition(num_partitions, *salted_keys)
        .hint("merge"),
        salted_keys,
    ).drop(*salted_keys[1:])


def nest_children(
    parents: DataFrame, children: DataFrame, join_key: str, output_column: str
) -> DataFrame:
    """Add `output_column`, an array of each parent's children (empty if none). Both sides must have `join_key`.

    A parent and all its children become a single value, so the largest group must fit in executor memory.
    """
    child = struct(
        *(column_named(column) for column in children.columns if column != join_key)
    )
    children_by_key = children.groupBy(join_key).agg(
        collect_list(child).alias(output_column)
    )
    return parents.join(children_by_key, join_key, "left").withColumn(
        output_column, coalesce(output_column, array())
    )
