"""Filter URLs with explicit rules, falling back to logistic regression on hashed character n-grams.

Features, gradients and scores are DataFrame expressions. Only the fixed-length weight vector leaves the cluster.
"""

from __future__ import annotations

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    explode,
    from_json,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from lakeferry.frames import column_named, with_columns_no_pushdown
from lakeferry.llm.columns import sanitize_text, unwrap_rows, wrap_rows
from lakeferry.llm.lbfgs import minimize
from lakeferry.llm.scratch import temporary_tables

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)


class Rule(NamedTuple):
    """An `allow` or `block` rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: Sequence[float]

    def block_probability(self, host: Column, path: Column) -> Column:
        return _sigmoid(
            _margin(_hash_features(host, path, len(self.weights) - 1), self.weights)
        )


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], *, url_column: str = "url"
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` and its `verdict`. The last two are null if no rule matches.

    The longest match takes precedence, and ties go to `block`. The host follows the first `://` and is
    ASCII-lowercased. A null URL, or one without `://`, has an empty host and path. Output columns overwrite existing
    columns of the same name.
    """
    return unwrap_rows(
        _match_rules(pages, rules, url_column), "host", "path", "rule", "verdict"
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, *, url_column: str = "url"
) -> DataFrame:
    """Like `apply_rules`, but also add the model's `score` and block unmatched URLs that score above 0.5.

    Each row is classified independently on its full host and path, without a shuffle, so duplicate rows get the
    same verdict.
    """
    score = model.block_probability(col("host"), col("path"))
    scored = with_columns_no_pushdown(
        _match_rules(pages, rules, url_column), score=score
    )
    verdict = coalesce("verdict", when(col("score") > 0.5, "block").otherwise("allow"))
    return unwrap_rows(
        scored.withColumn("verdict", verdict),
        "host",
        "path",
        "rule",
        "verdict",
        "score",
    )


def train_url_model(
    labelled_urls: DataFrame,
    *,
    url_column: str = "url",
    label_column: str = "blocked",
    max_examples: int = 10_000,
    num_buckets: int = 1 << 14,
    l2_penalty: float = 1e-4,
    steps: int = 20,
) -> UrlModel:
    """Train the model on URLs with a boolean or 0/1 label, minimizing L2-regularized log loss with L-BFGS.

    At most `max_examples` distinct examples are sampled by hash. Duplicates count once, and examples with a null
    label are dropped. With no examples, every score is 0.5, so everything is allowed.
    """
    host, path = _extract_host_and_path(url_column)
    label = column_named(label_column).cast("boolean").cast("double")
    examples = (
        labelled_urls.select(
            host.alias("host"), path.alias("path"), label.alias("label")
        )
        .dropna()
        .distinct()
    )
    sample = examples.orderBy(xxhash64(*examples.columns), *examples.columns).limit(
        max_examples
    )
    with temporary_tables(labelled_urls, "urls") as materialize:
        train_df = materialize(
            sample.select(
                _hash_features(col("host"), col("path"), num_buckets).alias("features"),
                "label",
            )
        )
        count = max(train_df.count(), 1)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = _loss_and_gradient(train_df, weights)
            return (
                loss / count + l2_penalty * (weights @ weights) / 2,
                gradient / count + l2_penalty * weights,
            )

        return UrlModel(minimize(objective, np.zeros(num_buckets + 1), steps).tolist())


def _extract_host_and_path(url_column: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(sanitize_text(url_column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _match_rules(pages: DataFrame, rules: Sequence[Rule], url_column: str) -> DataFrame:
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is allow or block")
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block", rule),
    )
    rule_array = _large_literal(
        [rule._asdict() for rule in sorted_rules],
        "array<struct<verdict:string,host:string,path:string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return host_matches & col("path").startswith(rule["path"])

    host, path = _extract_host_and_path(url_column)
    matched = wrap_rows(pages, host=host, path=path).withColumn(
        "best", get(F.filter(rule_array, matches_url), 0)
    )
    return matched.withColumns(
        {"rule": concat("best.host", "best.path"), "verdict": col("best.verdict")}
    )


def _hash_features(host: Column, path: Column, num_buckets: int) -> Column:
    """Return the distinct hash buckets of host and path n-grams (with boundary markers), plus the intercept bucket."""

    def hash_ngrams(name: str, part: Column, length: int) -> Column:
        ngrams = regexp_extract_all(
            concat(lit("^"), part, lit("$")), lit(f"(?s)(?=(.{{{length}}})).")
        )
        return transform(
            ngrams, lambda ngram: pmod(F.hash(lit(name), ngram), lit(num_buckets))
        )

    parts = {"host": host, "path": path}
    ngram_buckets = [
        hash_ngrams(name, part, length)
        for name, part in parts.items()
        for length in _NGRAM_LENGTHS
    ]
    return array_distinct(concat(*ngram_buckets, array(lit(num_buckets))))


def _margin(features: Column, weights: Sequence[float]) -> Column:
    """Return the dot product of the weights and the L2-normalized feature vector."""
    weight_array = _large_literal(list(weights), "array<double>")

    def accumulate(acc: Column, bucket: Column) -> Column:
        return array(acc[0] + weight_array[bucket], acc[1] + 1)

    return aggregate(
        features,
        array(lit(0.0), lit(0.0)),
        accumulate,
        lambda acc: acc[0] / sqrt(acc[1]),
    )


def _loss_and_gradient(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    margin = col("margin")
    label = col("label")
    num_features = size("features")
    loss = greatest(margin, lit(0.0)) - margin * label + log1p(exp(-F.abs(margin)))
    scored = with_columns_no_pushdown(
        examples, margin=_margin(col("features"), weights.tolist())
    )
    contributions = scored.withColumns(
        {
            "loss": loss / num_features,
            "slope": (_sigmoid(margin) - label) / sqrt(num_features),
        }
    )
    by_bucket = contributions.select(
        explode("features").alias("bucket"), "loss", "slope"
    ).groupBy("bucket")
    losses = np.zeros_like(weights)
    gradient = np.zeros_like(weights)
    for bucket, bucket_loss, bucket_gradient in by_bucket.sum(
        "loss", "slope"
    ).collect():
        losses[bucket], gradient[bucket] = bucket_loss, bucket_gradient
    return losses.sum(), gradient


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + exp(-margin))


def _large_literal(value: object, data_type: str) -> Column:
    """Build a large literal with a single JVM call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)
