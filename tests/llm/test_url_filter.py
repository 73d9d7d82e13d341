"""Tests for URL filtering. All hosts and labels are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from fundmill.llm.corpus import balanced_sample
from fundmill.llm.url_filter import (
    DEFAULT_RULES,
    UrlModel,
    UrlRule,
    filter_pages,
    classify_urls,
    train_url_model,
)
from tests.comparing import values
from tests.llm.texts import prose, with_conflicting_columns

PAGES = "page_id long, url string"
LABELS = "url string, blocked boolean"
BLOCK_ALL_MODEL = UrlModel([1.0, 1.0])


def test_uses_longest_matching_rule_and_falls_back_to_model(frame):
    rules = [
        UrlRule("allow", "org"),
        UrlRule("block", "a.org", "/x"),
        UrlRule("allow", "org", "/x/y"),
    ]
    cases = [
        ("http://A.Org/X?q=/x", "a.org", "/X", "org/", "allow"),
        ("https://www.a.org/xyz#/", "www.a.org", "/xyz", "a.org/x", "block"),
        ("https://a.org/x/y", "a.org", "/x/y", "a.org/x", "block"),
        ("https://aa.org/x", "aa.org", "/x", "org/", "allow"),
        ("x://org/\n://b.net/", "org", "/\n://b.net/", "org/", "allow"),
        ("http://a.org", "a.org", "", None, "block"),
        ("http://a.org:80/", "a.org:80", "/", None, "block"),
        ("http://É.borg?/", "É.borg", "", None, "block"),
        (
            "http://n.net/" + "long" * 20_000,
            "n.net",
            "/" + "long" * 20_000,
            None,
            "block",
        ),
        ("a.org/x", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages_df = frame(
        PAGES,
        [
            (None, None),
            (None, None),
            *((page_id, case[0]) for page_id, case in enumerate(cases)),
        ],
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "path", "rule", "features"),
        rules,
        BLOCK_ALL_MODEL,
    )
    expected = [(None, *cases[-1][1:])] * 2 + [
        (page_id, *case[1:]) for page_id, case in enumerate(cases)
    ]
    assert values(classified_df.drop("block_probability")) == expected


def test_model_generalizes_to_unseen_hosts_and_paths(frame):
    rng = random.Random(9)

    def make_example(i):
        site, page, keyword = *prose(rng, 2), rng.choice(
            ["jackpot", "megadeal"] if i % 8 == 0 else ["", "news"]
        )
        return (
            rng.choice(
                [
                    f"https://{site}{keyword}.test/{page}",
                    f"https://{site}.test/{keyword}-{page}",
                ]
            ),
            i % 8 == 0,
        )

    model = train_url_model(
        frame(LABELS, [*map(make_example, range(1600)), (None, True), ("x", None)]),
        max_examples=400,
    )
    holdout_df = frame(
        PAGES, [(page_id, make_example(page_id)[0]) for page_id in range(800)]
    )
    is_correct = values(
        classify_urls(holdout_df, [], model), "(verdict = 'block') = (page_id % 8 = 0)"
    )
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_empty_tables(frame):
    untrained_model = train_url_model(frame(LABELS, []))
    assert values(
        classify_urls(frame(PAGES, [(1, "http://a.test/")]), [], untrained_model),
        "verdict",
    ) == ["allow"]
    assert values(classify_urls(frame(PAGES, []), [], untrained_model)) == []


def test_balanced_sample_is_bounded_and_keeps_all_minority_class_rows(spark):
    labeled_df = spark.range(10_000).selectExpr(
        "id", "CASE WHEN id < 20 THEN 'rare' WHEN id > 99 THEN string(id % 2) END AS y"
    )
    label_counts = dict(
        values(balanced_sample(labeled_df, "y", ["id"], 420).groupBy("y").count())
    )
    assert sum(label_counts.values()) <= 420 and label_counts == {
        "rare": 20,
        **dict.fromkeys("01", pytest.approx(200, abs=40)),
    }


def test_verdicts_match_rules_and_dense_logistic_regression(frame):
    def char_ngrams(host, path):
        padded_parts = {"host": f"^{host}$", "path": f"^{path}$"}
        return [
            (part, t[i : i + n])
            for part, t in padded_parts.items()
            for n in (3, 4, 5)
            for i in range(len(t) - n + 1)
        ]

    hosts = [
        "example.org",
        "www.example.org",
        "example.com",
        "win-big.com",
        "win-cash.net",
        "daily.net",
        "win-now.io",
    ]
    pages = list(product(hosts, ["", "/es/a", "/en/12", "/en/2", "/fr/", "/de/x"]))
    ngrams_df = frame(
        "part string, gram string",
        {gram for page in pages for gram in char_ngrams(*page)},
    )
    buckets = {
        (part, gram): n
        for part, gram, n in values(ngrams_df, "*", "1 + pmod(hash(part, gram), 8191)")
    }
    counts = np.array(
        [
            np.bincount([0, *map(buckets.get, char_ngrams(*page))], minlength=8192)
            for page in pages
        ]
    )
    features = counts / counts.sum(axis=1, keepdims=True) ** 0.5
    labels = np.array(["win" in h for h, _ in pages[:36]])
    sample_weights = np.where(labels, 0.5 / labels.sum(), 0.5 / (~labels).sum())
    weights = lookahead = np.zeros(8192)
    for step in range(25):
        errors = 1 / (1 + np.exp(-features[:36] @ lookahead)) - labels
        new_weights = (
            lookahead
            - (features[:36].T @ (sample_weights * errors) + 1e-4 * lookahead) / 0.2501
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    probabilities = 1 / (1 + np.exp(-features @ weights))

    urls = [f"https://{host}{path}" for host, path in pages]
    actual = values(
        filter_pages(
            frame(PAGES, enumerate(urls)), frame(LABELS, zip(urls, labels.tolist()))
        )
    )
    assert [row[-1] for row in actual] == pytest.approx(
        probabilities, abs=1e-3
    ) and probabilities[36:].min() > 0.5
    for (_, host, path, *rule_and_verdict, _), probability in zip(
        actual, probabilities, strict=True
    ):
        matching_rules = [
            r
            for r in DEFAULT_RULES
            if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
        ]
        rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
        assert rule_and_verdict == (
            [rule.name, rule.verdict]
            if rule
            else [None, "block" if probability > 0.5 else "allow"]
        )
