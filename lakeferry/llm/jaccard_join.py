"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

If two sets meet the similarity threshold, their prefixes share a shingle under any global shingle ordering. Candidate
pairs are generated from the first ordering's prefixes, filtered by the prefixes of every other ordering, and then
verified on the full sets. All orderings put rare shingles first, so boilerplate rarely appears in a prefix.

Identical sets are deduplicated, and sets with too many exclusive shingles are pruned up front. The rest are compared
with one pivot per prefix shingle, which connects a large cluster of near-duplicates in linear time. All remaining
cross-component candidates are then checked, so no edge between two components is missed.
`join_similar` does not use pivots and returns every matching pair of distinct sets with its similarity.

Shingles that occur in exactly the same sets are merged into one weighted bundle, so a passage shared by two texts
takes one row regardless of its length. Shingles and bundles are both identified by a 64-bit hash.

Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. Null texts and texts without words
match nothing. Each row is compared by its own text, even if its id is null or duplicated. Empty input produces an
empty result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrays_zip,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    forall,
    format_string,
    inline,
    least,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
    zip_with,
)

from lakeferry.frames import with_columns_no_pushdown
from lakeferry.llm.bloom import split_by_keys
from lakeferry.llm.bundles import (
    BITMAP_WORDS,
    BUNDLE_COLUMNS,
    RECORD,
    intersection_weight,
    build_set_records,
)
from lakeferry.llm.columns import row_key, sanitize_text, unwrap_rows, wrap_rows
from lakeferry.llm.components import connected_components, merge_components, with_roots
from lakeferry.llm.groups import join_lookup, disable_broadcast, get_shuffle_partitions
from lakeferry.llm.scratch import Materializer, materialize_result, temporary_tables
from lakeferry.llm.shingles import count_exclusive_shingles, set_summary, shingle_set

# Sets that share a prefix shingle are split into tiles of about this size, which are joined separately.
_TILE = 256
_SHINGLES_PER_PARTITION = 1 << 18
_PROGRESS_THRESHOLD = 0.9
_FEW_CANDIDATES = 8
_BAND_RATIO = 1.05


@dataclass(frozen=True)
class Similarity:
    """Match criteria: two texts' `width`-word shingle sets must have a Jaccard similarity of at least `threshold`."""

    width: int = 5
    threshold: float = 0.75
    orders: int = 3

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1 or self.orders < 1:
            raise ValueError(
                "width and orders must be at least 1, and threshold within (0, 1]"
            )

    def reached(self, overlap: Column, union_size: Column) -> Column:
        """Check whether `overlap / union_size` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return overlap * ratio.denominator >= union_size * ratio.numerator

    def suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Like `reached`, but take the sum of the set sizes so an expensive `overlap` is evaluated only once."""
        ratio = Fraction(self.threshold).limit_denominator()
        return (
            overlap * (ratio.denominator + ratio.numerator)
            >= size_sum * ratio.numerator
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any match."""
        ratio = Fraction(self.threshold).limit_denominator()
        return ceil(size * ratio.numerator / ratio.denominator).cast("int")


class SimilarityJoinResult(NamedTuple):
    """The result of `join_similar`. Rows with identical shingle sets share a `set_id`, which is a digest of the set.

    `members` has one row per document: its id, `set_id`, `n_shingles` and `n_links` (the number of other rows it
    matches). `set_id` is null for texts without words. `pairs` has one row per matching pair of distinct sets:
    `set_id` < `other_set_id`, their minimum ids `first_id` and `other_first_id`, the `overlap` size and `jaccard`.
    """

    members: DataFrame
    pairs: DataFrame


def join_similar(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SimilarityJoinResult:
    """Return all matching pairs of distinct shingle sets, and the set each row belongs to.

    Exact duplicates are not expanded into pairs, and other columns are ignored. A cluster of mutually similar texts
    produces a quadratic number of pairs, so use `find_near_duplicates` if you only need the clusters.
    """
    rows = _wrap_with_key(docs, id_column, text_column)
    with temporary_tables(rows, "jaccard") as store:
        summaries, sets, records = _index(rows, similarity, store)
        entries = store(_build_prefix_index(records).withColumn("root", col("node")))
        candidates = _find_cross_component_pairs(
            entries.join(store(_find_cross_component_shingles(entries)), "shingle"),
            similarity,
            store,
        )
        edges = _verify_pairs(candidates, records, similarity)

        sets = sets.withColumn("set_id", format_string("%016x%016x", "high", "low"))
        for join_key, alias in {"node": "a", "other": "b"}.items():
            edges = edges.join(
                sets.select(
                    col("node").alias(join_key),
                    struct("set_id", "id", "rows").alias(alias),
                ),
                join_key,
            )
        edges = store(
            edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b", "overlap", "jaccard"
            )
        )
        pairs = edges.select(
            "a.set_id", "b.set_id", "a.id", "b.id", "overlap", "jaccard"
        )
        pairs = pairs.toDF(
            "set_id", "other_set_id", "first_id", "other_first_id", "overlap", "jaccard"
        )

        endpoints = edges.selectExpr(
            "stack(2, a.set_id, b.rows, b.set_id, a.rows) AS (set_id, partners)"
        )
        set_stats = sets.join(
            endpoints.groupBy("set_id").agg(F.sum("partners").alias("partners")),
            "set_id",
            "left",
        )
        members = summaries.join(
            store(set_stats), ["high", "low", "size"], "left"
        ).select(
            col("key.id").alias(id_column),
            "set_id",
            col("size").alias("n_shingles"),
            expr("coalesce(rows - 1, 0) + coalesce(partners, 0)").alias("n_links"),
        )
        return SimilarityJoinResult(
            materialize_result(members, "members"), materialize_result(pairs, "pairs")
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `component_size` of each input row. Other columns are ignored.

    `component_id` is the minimum id (nulls last) in the row's connected component of the similarity graph.
    """
    members = _assign_components(
        _wrap_with_key(docs, id_column, text_column), similarity
    )
    return members.select(
        col("key.id").alias(id_column), "n_shingles", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per connected component, choosing one with the minimum id. All columns are preserved."""
    rows = _wrap_with_key(docs, id_column, text_column)
    members = _assign_components(rows, similarity).filter("component_size > 1")
    assignments = materialize_result(
        members.selectExpr(
            "key", "root", "key.id <=> component_id AS leads"
        ).distinct(),
        "groups",
    )
    candidates, unmatched = split_by_keys(rows.drop("text"), assignments, "key")
    false_positives = candidates.join(assignments, "key", "left_anti")
    representatives = (
        candidates.join(assignments.filter("leads"), "key")
        .groupBy("root")
        .agg(min_by("row", "key").alias("row"))
    )
    return unwrap_rows(
        unmatched.select("row")
        .union(false_positives.select("row"))
        .union(representatives.select("row"))
    )


def _wrap_with_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return wrap_rows(
        docs, key=row_key(id_column, text_column), text=sanitize_text(text_column)
    )


def _index(
    rows: DataFrame, similarity: Similarity, store: Materializer
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row set summaries, the distinct sets with their `node` ids, and `_records` for the candidate sets."""
    summaries = rows.select(
        "key", set_summary(col("text"), similarity.width).alias("set")
    )
    summaries = store(
        summaries.select("key", "set.*", monotonically_increasing_id().alias("serial"))
    )
    sets = summaries.filter("size > 0").groupBy("high", "low", "size")
    min_aggs = [
        F.min("serial").alias("node"),
        F.min("key.id").alias("id"),
        F.min("key").alias("model"),
    ]
    sets = store(sets.agg(*min_aggs, F.count("*").alias("rows")))
    return (
        summaries,
        sets,
        _records(
            _get_candidate_sets(rows, summaries, sets, similarity, store),
            similarity,
            store,
        ),
    )


def _assign_components(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's `key`, shingle count and component assignment. `root` is the component's minimum node id."""
    with temporary_tables(rows, "jaccard") as store:
        summaries, sets, records = _index(rows, similarity, store)
        components = _find_components(records, similarity, store)

        sets = store(with_roots(sets, components))
        component_stats = sets.groupBy("root").agg(
            F.min("id").alias("component_id"), F.sum("rows").alias("component_size")
        )
        clustered_sets = store(
            join_lookup(
                sets, store(component_stats.filter("component_size > 1")), "root"
            ).filter("component_size > 1")
        )
        members = summaries.join(
            clustered_sets, ["high", "low", "size"], "left"
        ).select(
            "key",
            "root",
            col("size").alias("n_shingles"),
            coalesce("component_id", "key.id").alias("component_id"),
            coalesce("component_size", lit(1)).alias("component_size"),
        )
        return materialize_result(members, "components")


def _get_candidate_sets(
    rows: DataFrame,
    summaries: DataFrame,
    sets: DataFrame,
    similarity: Similarity,
    store: Materializer,
) -> DataFrame:
    """Return the `shingles` of each `node` that shares enough of them with other sets to possibly match.

    Shingles are computed from one representative row per set, whose key is in `model`.
    """
    (total_shingles,) = sets.agg(coalesce(F.sum("size"), lit(0))).first()
    duplicates = summaries.join(
        sets.filter("rows > 1"), ["high", "low", "size"]
    ).filter("key <> model")
    duplicates = store(duplicates.select("key").distinct())
    candidates, unmatched = split_by_keys(rows.select("key", "text"), duplicates, "key")
    representatives = unmatched.union(candidates.join(duplicates, "key", "left_anti"))

    exclusive_counts = count_exclusive_shingles(
        representatives.select("text"),
        similarity.width,
        total_shingles,
        get_shuffle_partitions(rows),
    )
    shared_count = col("size") - coalesce("private", lit(0))
    nodes = sets.join(exclusive_counts, "high", "left").filter(
        similarity.reached(shared_count, col("size"))
    )
    node_keys = store(nodes.select("node", col("model").alias("key")))
    candidates, _ = split_by_keys(rows.select("key", "text"), node_keys, "key")
    texts = candidates.dropDuplicates(["key"]).join(node_keys, "key")
    return store(
        texts.select(
            "node", shingle_set(col("text"), similarity.width).alias("shingles")
        )
    )


def _records(sets: DataFrame, similarity: Similarity, store: Materializer) -> DataFrame:
    """Build a record per `node`: `size`, exclusive shingle count (`own`), `shared` bundles, `bitmap` and prefixes.

    Shingles exclusive to one set sort first in every ordering and cannot match, so they only shorten the prefixes.
    A bundle's shingles are contiguous in every ordering.
    """
    sets_with_size = sets.withColumn("size", F.size("shingles").cast("long"))
    shingles = sets_with_size.select(
        "node", "size", explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("count"), bit_xor(xxhash64("node")).alias("owners")
    )
    bundles = shingle_stats.filter("count > 1").groupBy("owners", "count")
    bundles = store(
        bundles.agg(
            F.min("shingle").alias("shingle"), F.count("*").alias("weight")
        ).drop("owners")
    )

    (total_shingles,) = bundles.agg(expr("coalesce(sum(count * weight), 0)")).first()
    partition_id = pmod(
        xxhash64("node"),
        lit(
            max(
                total_shingles // _SHINGLES_PER_PARTITION,
                4 * get_shuffle_partitions(sets),
            )
        ),
    )
    candidates, _ = split_by_keys(shingles, bundles, "shingle")
    node_bundles = candidates.join(bundles, "shingle").withColumn(
        "least_overlap", similarity.least_overlap(col("size"))
    )
    partitions = node_bundles.select(
        *BUNDLE_COLUMNS, partition_id.alias("part")
    ).groupBy("part")
    num_orderings = similarity.orders
    return store(
        partitions.applyInArrow(
            lambda rows: build_set_records(rows, num_orderings), RECORD
        ).filter(F.size("first") > 0)
    )


def _build_prefix_index(records: DataFrame) -> DataFrame:
    """Explode each set's first prefix into one row per bundle, keyed by `shingle`.

    `own` is the set's exclusive shingle count, and `rest` is the size of the suffix starting at that bundle.
    """
    entries = records.select(
        "node", "size", "bitmap", "own", inline(arrays_zip("first", "rests"))
    )
    return entries.withColumnsRenamed({"first": "shingle", "rests": "rest"})


def _find_components(
    records: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Find the connected components of the similarity graph over `records`.

    A shingle's initial pivot is the set with the lowest fraction of rarer shingles. Exclusive shingles alone are a weak
    signal, since edits recur in a large corpus. If many of a shingle's sets remain outside its largest component, they
    are compared with random pivots drawn from among them until progress stalls. A set that still has many candidates in
    one component is checked against the best one first, since a single match makes the other checks redundant.
    """
    entries = _build_prefix_index(records)
    checked_pairs = store(
        _pairs_with_pivots(
            entries, expr("struct(-rest / size, own / size)"), similarity, store
        )
    )
    components = connected_components(
        _verified(checked_pairs, records, similarity), store
    )
    backlog = math.inf
    for attempt in count():
        labeled_entries = store(with_roots(entries, components))
        cross_shingles = store(_find_cross_component_shingles(labeled_entries))
        hot_shingles = cross_shingles.filter(col("outsiders") > _TILE)
        prev_backlog, (backlog,) = backlog, hot_shingles.agg(F.sum("outsiders")).first()
        if not backlog or backlog > _PROGRESS_THRESHOLD * prev_backlog:
            break
        unmerged_entries = labeled_entries.join(hot_shingles, "shingle").filter(
            "root <> largest"
        )
        pairs = _pairs_with_pivots(
            unmerged_entries, xxhash64("node", lit(attempt)), similarity, store
        )
        edges = store(_verified(pairs, records, similarity))
        if edges.isEmpty():
            break
        components = merge_components(components, edges, store)
    pending_pairs = _find_cross_component_pairs(
        labeled_entries.join(cross_shingles, "shingle"), similarity, store
    )
    pending_pairs = store(
        pending_pairs.join(checked_pairs, ["node", "other"], "left_anti")
    )
    candidate_aggs = max_by("other", "bound").alias("other"), F.count("*").alias(
        "count"
    )
    best_pairs = store(
        pending_pairs.groupBy("node", "other_root")
        .agg(*candidate_aggs)
        .filter(col("count") > _FEW_CANDIDATES)
    )
    if not best_pairs.isEmpty():
        components = merge_components(
            components, store(_verified(best_pairs, records, similarity)), store
        )
        pending_pairs = _filter_unconnected_pairs(pending_pairs, components)
    edges = store(_verified(pending_pairs, records, similarity))
    return components if edges.isEmpty() else merge_components(components, edges, store)


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the pairs whose nodes are in different components."""
    swapped = with_roots(pairs, components).selectExpr(
        "other AS node", "node AS other", "root AS other_root"
    )
    return with_roots(swapped, components).filter("root <> other_root")


def _pairs_with_pivots(
    entries: DataFrame, order: Column, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Pair each `node` with the pivot (`other`) of each of its prefix shingles: the shingle's first set by `order`."""
    ranked = entries.select(
        "shingle",
        struct(order.alias("order"), "node", "size", "own", "rest").alias("a"),
    )
    pivots = ranked.groupBy("shingle").agg(F.min("a").alias("b"))
    pairs = ranked.join(disable_broadcast(store(pivots)), "shingle").filter(
        _may_meet_threshold(similarity, lit(0))
    )
    return (
        pairs.selectExpr("a.node", "b.node AS other").filter("node <> other").distinct()
    )


def _overlap_upper_bound(min_difference: Column) -> Column:
    """Bound the overlap of entries `a` and `b`, whose sets differ in at least `min_difference` non-exclusive shingles.

    At their first common shingle, the overlap of two sets cannot exceed the suffix size (`rest`) of either.
    """
    return least(
        "a.rest",
        "b.rest",
        shiftright(expr("a.size + b.size - a.own - b.own") - min_difference, 1),
    )


def _may_meet_threshold(similarity: Similarity, min_difference: Column) -> Column:
    return similarity.suffices(
        _overlap_upper_bound(min_difference), col("a.size") + col("b.size")
    )


def _find_cross_component_shingles(entries: DataFrame) -> DataFrame:
    """Find prefix shingles that span components, with the `largest` component and the number of sets outside it."""
    shingles = entries.groupBy("shingle", "root").count().groupBy("shingle")
    return shingles.agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    ).filter("outsiders > 0")


def _meetings(
    entries: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Self-join entries on shingle into cross-component pairs `a` and `b`, with bitmaps in `bits0`, `bits1`, etc.

    At least one side of a pair is outside the shingle's largest component, so that component is never self-joined.
    Entries are bucketed by set size, and `a` probes only buckets that could hold a match. One side of every match is
    `early`: its `rest` is large enough to match a set of its own size. As a result, variants of one template that fall
    below the threshold generate no pairs.
    """
    bucket_keys = ["shingle", "band", "early"]
    size = col("size")
    suffix_size = col("rest")
    bitmap_columns = {f"bits{i}": col("bitmap")[i] for i in range(BITMAP_WORDS)}
    bucket_columns = {
        "band": floor(log(_BAND_RATIO, size)),
        "early": similarity.suffices(suffix_size, 2 * size),
    }
    entries = store(
        entries.withColumns(bitmap_columns | bucket_columns).drop("bitmap", "outsiders")
    )
    num_tiles = ceil(F.count("*") / _TILE).alias("tiles")
    buckets = entries.groupBy(*bucket_keys).agg(
        F.min(size).alias("least_size"),
        F.max(suffix_size).alias("most_rest"),
        num_tiles,
    )
    buckets = disable_broadcast(store(buckets))

    unmerged_entries = (
        entries.filter("root <> largest")
        .drop("band")
        .withColumnRenamed("early", "comes_early")
    )
    may_match = similarity.suffices(
        least(suffix_size, "most_rest"), size + col("least_size")
    )
    probes = unmerged_entries.join(buckets, "shingle").filter(
        may_match & expr("comes_early OR early")
    )
    probes = probes.withColumn(
        "tile", explode(sequence(lit(0).cast("long"), col("tiles") - 1))
    )
    tiled = entries.join(buckets, bucket_keys).withColumn(
        "tile", pmod(xxhash64("node"), "tiles")
    )

    # Tiles are small but expensive to join, so Spark's size-based partitioning would produce too few tasks.
    probes, tiled = (
        side.repartition(get_shuffle_partitions(entries), *bucket_keys, "tile")
        for side in (probes, tiled)
    )
    pairs = probes.alias("a").join(
        disable_broadcast(tiled).alias("b"), [*bucket_keys, "tile"]
    )
    return pairs.filter("b.root = b.largest OR a.root < b.root")


def _find_cross_component_pairs(
    entries: DataFrame, similarity: Similarity, store: Materializer
) -> DataFrame:
    """Find cross-component pairs that share a prefix shingle, pruning those whose overlap `bound` is too low.

    The Hamming distance of two bitmaps is a lower bound on their sets' symmetric difference (Sandes et al., 2020).
    """
    hamming_distance = expr(
        " + ".join(f"bit_count(a.bits{i} ^ b.bits{i})" for i in range(BITMAP_WORDS))
    )
    pairs = _meetings(entries, similarity, store).filter(
        _may_meet_threshold(similarity, hamming_distance)
    )
    pair_keys = (
        col("a.node").alias("node"),
        col("b.node").alias("other"),
        col("b.root").alias("other_root"),
    )
    return pairs.groupBy(*pair_keys).agg(
        F.max(_overlap_upper_bound(hamming_distance) / expr("a.size + b.size")).alias(
            "bound"
        )
    )


def _verified(
    pairs: DataFrame, records: DataFrame, similarity: Similarity
) -> DataFrame:
    return _verify_pairs(pairs, records, similarity).select("node", "other")


def _verify_pairs(
    pairs: DataFrame, records: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the pairs whose prefixes overlap under all remaining orderings and whose full sets meet the threshold."""
    fields = struct("size", "shared", "weights", "prefixes")
    pairs = pairs.select("node", "other").join(
        disable_broadcast(records.select("node", fields.alias("a"))), "node"
    )
    pairs = pairs.join(
        disable_broadcast(
            records.select(col("node").alias("other"), fields.alias("b"))
        ),
        "other",
    )
    prefixes_overlap = forall(
        zip_with("a.prefixes", "b.prefixes", arrays_overlap),
        lambda has_overlap: has_overlap,
    )
    overlap = intersection_weight(col("a.shared"), col("a.weights"), col("b.shared"))
    union_size = col("a.size") + col("b.size") - col("overlap")
    edges = with_columns_no_pushdown(
        pairs.filter(prefixes_overlap), overlap=overlap
    ).filter(similarity.reached(col("overlap"), union_size))
    return edges.select(
        "node", "other", "overlap", (col("overlap") / union_size).alias("jaccard")
    )
