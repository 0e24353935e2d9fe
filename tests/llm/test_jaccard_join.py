from __future__ import annotations

import random
from itertools import combinations, pairwise, permutations

import pytest

from lakeferry.llm import jaccard_join, queries
from lakeferry.llm.components import connected_components
from lakeferry.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    find_near_duplicates,
    join_similar,
)
from lakeferry.llm.scratch import temporary_tables
from tests.llm import corpora
from tests.support.compare import assert_matches_sql, assert_rows


def shingles(text: str | None, width: int) -> frozenset[tuple]:
    words = corpora.tokenize(text)
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_clusters(
    rows: list[tuple], similarity: Similarity = Similarity()
) -> list[tuple]:
    shingle_sets, clusters = [shingles(row[1], similarity.width) for row in rows], [
        {n} for n in range(len(rows))
    ]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            j not in clusters[i]
            and left
            and len(left & right) >= similarity.threshold * len(left | right)
        ):
            merged = clusters[i] | clusters[j]
            clusters = [
                merged if n in merged else cluster for n, cluster in enumerate(clusters)
            ]
    min_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingle_set), min_id, len(cluster))
        for row, shingle_set, min_id, cluster in zip(
            rows, shingle_sets, min_ids, clusters
        )
    ]


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by applying one or two edits to earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        corpora.generate_text(f"{seed} {n}", rng.randrange(2, 70), 40).split()
        for n in range(25)
    ]
    for _ in range(500):
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(4)] = rng.choice(texts)[
                : rng.randrange(7)
            ]
        texts.append(words)
    return rng.sample(list(map(" ".join, texts)), len(texts))


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_copies(spark, sample_dir), queries.NEAR_DUPLICATES_SQL, sample_dir
    )


@pytest.mark.parametrize(
    "similarity",
    [Similarity(), Similarity(2, 0.875, 5), Similarity(4, 0.5, 1)],
    ids=str,
)
def test_clusters_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "_TILE", 4)
    texts = generate_near_duplicates(similarity.width)
    expected = brute_force_clusters(list(enumerate(texts)), similarity)
    assert_rows(
        find_near_duplicates(corpora.make_text_df(spark, texts), similarity), expected
    )


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(2, 0.5, 4)], ids=str)
def test_join_returns_all_similar_pairs_and_match_counts_per_row(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard_join, "_TILE", 4)
    rows = [
        *corpora.make_edge_case_rows(),
        *(
            (n, text, "en", "a")
            for n, text in enumerate(generate_near_duplicates(1), 100)
        ),
    ]
    members_df, pairs_df = join_similar(
        corpora.add_conflicting_columns(corpora.table(spark, rows)), similarity
    )

    def is_similar(left: frozenset, right: frozenset) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= similarity.threshold * (
            len(left) + len(right) - overlap
        )

    doc_shingles = [(row[0], shingles(row[1], similarity.width)) for row in rows]
    expected = [
        (
            doc_id,
            len(left),
            sum(is_similar(left, right) for _, right in doc_shingles) - bool(left),
        )
        for doc_id, left in doc_shingles
    ]
    assert_rows(members_df["doc_id", "n_shingles", "n_links"], expected)

    first_ids = {shingle_set: doc_id for doc_id, shingle_set in reversed(doc_shingles)}
    expected_pairs = [
        (
            first_ids[left],
            first_ids[right],
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in permutations(first_ids, 2)
        if is_similar(left, right)
    ]
    forward_df = pairs_df["first_id", "other_first_id", "overlap", "jaccard"]
    assert len(expected_pairs) > 200
    assert_rows(
        forward_df.union(pairs_df["other_first_id", "first_id", "overlap", "jaccard"]),
        expected_pairs,
    )
    set_ids = {row.doc_id: row.set_id for row in members_df.collect()}
    for pair in pairs_df.collect():
        assert (
            set_ids[pair.first_id]
            == pair.set_id
            < pair.other_set_id
            == set_ids[pair.other_first_id]
        )


def test_edge_cases_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(104)]
    words_by_id = {
        30: words[:104],
        31: words[:79],
        32: words[:3],
        33: words[:4],
        34: words[26:],
        35: words[:3],
    }
    rows = [
        *corpora.make_edge_case_rows(),
        *(
            (doc_id, " ".join(doc_words), "en", "a")
            for doc_id, doc_words in words_by_id.items()
        ),
    ]
    docs_df = corpora.add_conflicting_columns(corpora.table(spark, rows))
    expected = brute_force_clusters(rows)
    assert [component_id for _, _, component_id, _ in expected[-6:]] == [
        30,
        30,
        32,
        33,
        34,
        32,
    ]
    assert_rows(find_near_duplicates(docs_df), expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        deduped_df.columns == docs_df.columns
        and corpora.preserves_conflicting_columns(deduped_df)
    )
    assert_rows(
        deduped_df[docs_df.columns[:4]],
        {row for row, result in zip(rows, expected) if result[0] == result[2]},
    )


@pytest.mark.parametrize("misleading", [False, True])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    spark, monkeypatch, misleading
):
    original_verify = jaccard_join._verified
    comparison_counts = []

    def count_and_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    words = corpora.generate_text("template", 120).split()
    texts = [
        " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]])
        for n in range(3000)
    ]
    # An excerpt has no unique shingle, so it is chosen as an initial pivot even though it matches no other text.
    excerpts = sorted(
        {" ".join(words[start : start + 5]) for start in range(116 * misleading)}
    )
    clusters_df = find_near_duplicates(
        corpora.make_text_df(spark, texts + excerpts)
    ).filter("component_size > 1")
    assert_rows(clusters_df["component_id", "component_size"].distinct(), [(0, 3000)])
    assert sum(comparison_counts) < 10 * len(texts)


def test_recurring_template_edits_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    words = corpora.generate_text("form", 200).split()

    def edit_template(num_edits: int, prefix: str) -> str:
        edit_positions = rng.sample(range(5, 195, 5), num_edits)
        return " ".join(
            f"{prefix}-{i}" if i in edit_positions else word
            for i, word in enumerate(words)
        )

    # Texts with four edits match those with one edit; texts with seven fall just below the threshold.
    texts = [edit_template(4, f"common{n % 3}") for n in range(300)]
    texts += [
        edit_template(num_edits, f"own{num_edits}-{n}")
        for num_edits in (1, 7)
        for n in range(200)
    ]
    original_verify = jaccard_join._verified
    comparison_counts = []

    def count_and_verify(pairs_df, *args):
        comparison_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    assert_rows(
        find_near_duplicates(corpora.make_text_df(spark, texts)),
        brute_force_clusters(list(enumerate(texts))),
    )
    assert sum(comparison_counts) < 10 * len(texts)


def test_texts_just_below_threshold_produce_no_candidate_pairs(spark, monkeypatch):
    generate_candidates = jaccard_join._meetings
    candidate_counts = []

    def generate_and_count(*args):
        pairs_df = generate_candidates(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_meetings", generate_and_count)
    texts = [
        " ".join(
            [corpora.generate_text("form", 84), *(f"field{n}-{i}" for i in range(20))]
        )
        for n in range(500)
    ]
    assert_rows(
        find_near_duplicates(corpora.make_text_df(spark, texts)),
        [(n, 100, n, 1) for n in range(500)],
    )
    assert candidate_counts == [0]


def test_clusters_match_brute_force_when_top_candidates_are_verified_first(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "_FEW_CANDIDATES", 0)
    get_pivot_pairs = jaccard_join._pairs_with_pivots
    monkeypatch.setattr(
        jaccard_join,
        "_pairs_with_pivots",
        lambda *args: get_pivot_pairs(*args).filter("node % 3 = 0"),
    )
    texts = generate_near_duplicates(7)
    assert_rows(
        find_near_duplicates(corpora.make_text_df(spark, texts)),
        brute_force_clusters(list(enumerate(texts))),
    )


def test_empty_table(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
    assert [df.count() for df in join_similar(no_docs)] == [0, 0]


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(200), 200)
    edges_df = corpora.table(
        spark,
        [*pairwise(path), *((999, n) for n in range(500, 999)), (7, 7)],
        "a long, b long",
    )
    with temporary_tables(edges_df, "components") as store:
        expected = [
            *((n, 0) for n in range(1, 200)),
            *((n, 500) for n in range(501, 1000)),
        ]
        assert_rows(connected_components(edges_df, store), expected)
