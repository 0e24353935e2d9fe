from __future__ import annotations

import random

import numpy as np
import pytest

from lakeferry.llm.lbfgs import minimize
from lakeferry.llm.url_filter import Rule, apply_rules, filter_urls, train_url_model
from tests.llm import corpora
from tests.support.compare import assert_rows, get_physical_plan

RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
]
LONG_PATH = "/" + "é" * 100_000

# Synthetic URLs.
CASES = [
    (
        "https://WWW.Example.com/en/A?x=/de/",
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/#x",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://awww.example.com/en/#x",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("x://É.org:80/a\nb://c.com/", "É.org:80", "/a\nb://c.com/", None, None),
    (f"://com{LONG_PATH}", "com", LONG_PATH, "com/", "allow"),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_labelled_urls(spark, seed: int):
    """Generate synthetic URLs, labelled as blocked if the host contains "casino" or the path contains "pills"."""
    rng, rows = random.Random(seed), []
    for n in range(500):
        site, page = corpora.generate_text(f"{seed} {n}", 2).split()
        host_word, path_word = (
            rng.choice(["casino", "pills", "news", "garden", "maps"]) for _ in range(2)
        )
        rows.append(
            (
                f"https://{site}-{host_word}.test/{path_word}/{page}",
                host_word == "casino" or path_word == "pills",
            )
        )
    rows += [(None, False), ("https://unlabelled.test/", None)]
    return corpora.table(spark, rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(make_labelled_urls(spark, 1), max_examples=400)


def test_applies_longest_matching_rule_and_falls_back_to_model(spark, model):
    pages = corpora.add_conflicting_columns(
        corpora.table(spark, [case[:1] for case in CASES], "url string")
    )
    assert_rows(
        apply_rules(pages, RULES)["url", "host", "path", "rule", "verdict"], CASES
    )
    result = filter_urls(pages, RULES, model)
    rule_verdicts = {case[0]: case[4] for case in CASES}
    for row in result.collect():
        assert (
            row.verdict
            == (rule_verdicts[row.url] or ("block" if row.score > 0.5 else "allow"))
            and 0 <= row.score <= 1
        )
    assert corpora.preserves_conflicting_columns(
        result, "host", "path", "rule", "verdict", "score"
    )
    assert not corpora.uses_python(
        get_physical_plan(result)
    ) and "Exchange" not in get_physical_plan(result)


def test_held_out_accuracy(spark, model):
    assert (
        filter_urls(make_labelled_urls(spark, 2), [], model)
        .filter("blocked <> (verdict = 'block')")
        .count()
        <= 5
    )


def test_allows_all_urls_without_training_examples(spark):
    examples = make_labelled_urls(spark, 1)
    untrained = train_url_model(examples.limit(0))
    assert_rows(
        filter_urls(examples, [], untrained)["verdict", "score"].distinct(),
        [("allow", 0.5)],
    )
    assert filter_urls(examples.limit(0), RULES, untrained).count() == 0


def test_optimizer_converges_on_ill_conditioned_quadratic():
    scales = np.geomspace(0.1, 30, 6)
    optimum = np.arange(6.0)
    solution = minimize(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(6),
        60,
    )
    assert solution == pytest.approx(optimum, abs=1e-3)
