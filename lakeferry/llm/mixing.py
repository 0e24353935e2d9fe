"""Mix sources to target weights by Pareto order sampling (Rosén, 1997).

Each source is sampled in three steps. First, every document is repeated as many times as the whole source fits in
its target. Second, the remainder of the target gives each document an inclusion probability proportional to its
preference, and documents whose probability reaches 1 always get one more copy. Third, the others are ranked by random
odds divided by inclusion odds and selected in that order. The sample size is fixed in words, so a source deviates
from its target by at most half a document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    desc,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    row_number,
    struct,
    try_divide,
    when,
)

from lakeferry.frames import column_named, with_columns_no_pushdown
from lakeferry.llm.columns import (
    sanitize_text,
    deterministic_uniform,
    unwrap_rows,
    word_count,
    wrap_rows,
)
from lakeferry.llm.groups import join_lookup, get_shuffle_partitions
from lakeferry.llm.scratch import Materializer, materialize_result, temporary_tables

# Preferences are quantized to this many steps per doubling to keep their cardinality per source low.
_STEPS_PER_DOUBLING = 8
_PREFERENCE_RANGE = (1e-9, 1e9)


def build_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], *, source_column: str = "source"
) -> DataFrame:
    """Build a weights table by repeating `cycle` over the sources in code point order, nulls last."""
    source = column_named(source_column)
    cycle_index = (
        row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    ) % len(cycle)
    return (
        docs.select(source)
        .distinct()
        .select(source, get(array(*map(lit, cycle)), cycle_index).alias("weight"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    length_bias: float = 0.25,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and the `copies` to sample.

    `weights` contains the source column and `weight`. A budget of `volume` times the total word count is allocated to
    the sources by weight. Each target is capped at `max_copies` times the source size, and the excess is redistributed.
    A document's preference is the `preference` column, such as a quality score, times its size to the power
    `length_bias`. Each row's copy count is derived from its source's cutoff, so texts are only shuffled if there are
    too many sources to broadcast.

    Null is treated as its own source. Sources without a positive weight get no copies, nor do texts that are null or
    have no words. A null preference defaults to 1. Rows with the same id and text share a random draw and count as one
    long document at the cutoff. Output columns overwrite existing columns of the same name. Results are deterministic
    regardless of input partitioning. Empty input produces empty output.
    """
    if volume < 0 or max_copies < 1:
        raise ValueError(
            "volume must not be negative, and max_copies must be at least 1"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source = struct(column_named(source_column).alias("name"))
    random_draw = deterministic_uniform(
        column_named(id_column), sanitize_text(text_column), lit(seed)
    )
    base_preference = (
        lit(1.0)
        if preference is None
        else coalesce(preference.cast("double"), lit(1.0))
    )
    rows = wrap_rows(
        docs,
        source=source,
        draw=random_draw,
        given=base_preference,
        text=sanitize_text(text_column),
    )
    rows = with_columns_no_pushdown(rows, size=word_count(col("text")))
    rows = rows.withColumn(
        "preference",
        _quantize_preference(col("given") * F.pow("size", lit(length_bias))),
    )
    weights = weights.groupBy(source.alias("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )

    with temporary_tables(docs, "mixing") as materialize:
        doc_stats = materialize(rows.select("source", "draw", "size", "preference"))
        strata = materialize(
            doc_stats.groupBy("source", "preference").agg(F.sum("size").alias("words"))
        )
        quotas = materialize(
            _compute_quotas(
                strata, _compute_targets(strata, weights, volume, max_copies)
            )
        )
        plan = materialize_result(
            quotas.join(
                _compute_rank_cutoffs(doc_stats, quotas, materialize), "source", "left"
            ),
            "mix",
        )

    is_sampled = coalesce(
        (_inclusion_probability() >= 1) | (_log_rank() <= col("cut_off")), lit(False)
    )
    copies = (
        when(col("size") > 0, col("whole") + is_sampled.cast("int"))
        .otherwise(0)
        .cast("int")
    )
    return unwrap_rows(
        join_lookup(rows, plan, "source").withColumn("copies", copies),
        "size",
        "source_size",
        "target",
        "copies",
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated by the copy count that `plan_mix` computes with `options`."""
    row_column = "_" * (1 + max(map(len, docs.columns)))
    planned = plan_mix(docs.withColumn(row_column, struct("*")), weights, **options)
    return planned.select(inline(array_repeat(row_column, col("copies"))))


def _quantize_preference(preference: Column) -> Column:
    lower_bound, upper_bound = map(lit, _PREFERENCE_RANGE)
    steps = F.round(
        log2(least(greatest(preference, lower_bound), upper_bound))
        * _STEPS_PER_DOUBLING
    )
    return F.pow(lit(2.0), steps / _STEPS_PER_DOUBLING)


def _with_water_filling_level(
    df: DataFrame, total: Column, weight: Column, cap: Column, *group_columns: str
) -> DataFrame:
    """Add the `level` at which `least(cap, level * weight)` sums to `total` per group, or every row is capped."""
    ascending_window = Window.partitionBy(*group_columns).orderBy(
        try_divide(cap, weight), "source"
    )
    descending_window = Window.partitionBy(*group_columns).orderBy(
        try_divide(cap, weight).desc(), desc("source")
    )
    capped_total = (
        F.sum(cap).over(ascending_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    uncapped_weight = F.sum(weight).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = df.withColumn(
        "level", coalesce(try_divide(total - capped_total, uncapped_weight), lit(0.0))
    )
    return candidates.withColumn(
        "level", F.max("level").over(Window.partitionBy(*group_columns))
    )


def _compute_targets(
    strata: DataFrame, weights: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, number of full copies, and remainder in words."""
    sources = (
        strata.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .join(weights, "source", "left")
    )
    sources = sources.withColumn(
        "total", F.sum("source_size").over(Window.partitionBy()) * float(volume)
    )
    weight = greatest("weight", lit(0.0))
    cap = when(weight > 0, col("source_size") * max_copies).otherwise(0)
    target = least(cap.cast("double"), col("level") * weight)
    full_copies = coalesce(floor(try_divide(target, "source_size")), lit(0))
    remainder = target - full_copies * col("source_size")
    return _with_water_filling_level(sources, col("total"), weight, cap).select(
        "source",
        "source_size",
        target.alias("target"),
        full_copies.alias("whole"),
        remainder.alias("rest"),
    )


def _compute_quotas(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """Extend `targets` with the `level` that scales preferences to probabilities and the word `quota` to sample."""
    words = col("words")
    with_level = _with_water_filling_level(
        strata.join(targets, "source"),
        col("rest"),
        words * col("preference"),
        words,
        "source",
    )
    guaranteed_words = F.sum(when(_inclusion_probability() >= 1, words).otherwise(0))
    return with_level.groupBy(*targets.columns, "level").agg(
        (col("rest") - guaranteed_words).alias("quota")
    )


def _inclusion_probability() -> Column:
    return col("level") * col("preference")


def _log_rank() -> Column:
    """Return log(random odds / inclusion odds), or null where inclusion is certain or impossible."""

    def odds(probability: Column) -> Column:
        return probability / (1 - probability)

    return when(
        (_inclusion_probability() > 0) & (_inclusion_probability() < 1),
        log(odds(col("draw")) / odds(_inclusion_probability())),
    )


def _compute_rank_cutoffs(
    doc_stats: DataFrame, quotas: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute each source's inclusive rank cutoff. A histogram locates its band, so only that band is sorted."""
    bands_per_unit = 1 << get_shuffle_partitions(doc_stats).bit_length()
    ranked = (
        join_lookup(doc_stats, quotas, "source")
        .withColumn("rank", _log_rank())
        .filter("rank IS NOT NULL AND size > 0")
    )
    ranked = ranked.select(
        "source",
        "size",
        "quota",
        "rank",
        ceil(col("rank") * bands_per_unit).alias("band"),
    )

    def sum_preceding_words(order_column: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_column)
        ) - col("size")

    histogram = ranked.groupBy("source", "quota", "band").agg(
        F.sum("size").alias("size")
    )
    eligible_bands = histogram.withColumn(
        "room", col("quota") - sum_preceding_words("band")
    ).filter("room > 0")
    cutoff_bands = materialize(
        eligible_bands.groupBy("source").agg(
            F.max("band").alias("last_band"), F.min("room").alias("room")
        )
    )
    boundary_rows = join_lookup(ranked, cutoff_bands, "source").filter(
        "band = last_band"
    )
    ranks = boundary_rows.groupBy("source", "band", "room", "rank").agg(
        F.sum("size").alias("size")
    )
    is_closer_to_quota = sum_preceding_words("rank") + col("size") / 2 <= col("room")
    cutoff = when(is_closer_to_quota, col("rank")).otherwise(
        (col("band") - 1) / bands_per_unit
    )
    return (
        ranks.withColumn("cut_off", cutoff)
        .groupBy("source")
        .agg(F.max("cut_off").alias("cut_off"))
    )
