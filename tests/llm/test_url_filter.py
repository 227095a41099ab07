"""Tests for URL classification: rule matching, model scores and URLs that match no rule."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import concat, lit, pmod, xxhash64

from starword.llm import joins, queries
from starword.llm.url_filter import ALLOW, BLOCK, Rule, _select_threshold, classify_urls
from tests.llm.corpus import write_table
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string"


def train_reference_scorer(labels_by_url: dict[str, str]):
    def extract_ngrams(url: str) -> list[tuple[list[str], str]]:
        padded = f"\x02\x02\x02\x02{url}\x03"
        positions = range(4, len(padded))
        return [([padded[i - n : i] for n in range(5)], padded[i]) for i in positions]

    ngram_counts = {ALLOW: defaultdict(Counter), BLOCK: defaultdict(Counter)}
    for url, label in labels_by_url.items():
        for contexts, char in extract_ngrams(url):
            for context in contexts:
                ngram_counts[label][context][char] += 1

    def log_prob(label: str, contexts: list[str], char: str) -> float:
        prob = 1 / 256
        for context in contexts:
            counts = ngram_counts[label][context]
            if (
                counts
                and sum(model[context].total() for model in ngram_counts.values()) >= 5
            ):
                prob = (counts[char] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        return math.log(prob)

    return lambda url: fmean(
        log_prob(ALLOW, *ngram) - log_prob(BLOCK, *ngram)
        for ngram in extract_ngrams(url)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    cases = [
        (
            "https://A.Example.NET/en/X?q=/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("x://net/", "net", "/", "net/", BLOCK),
        (
            "://\xc4.org/fr/\U0001f600\n://b",
            "\xc4.org",
            "/fr/\U0001f600\n://b",
            "org/fr/",
            ALLOW,
        ),
        ("http://example.net?/en/", "example.net", "", None, None),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, None),
        ("http://planet/" + "a" * 100_000, "planet", "/" + "a" * 100_000, None, None),
        *[(url, "", "", None, None) for url in ("example.net/en/", "", None, None)],
    ]
    rows = [(page_id, case[0]) for page_id, case in enumerate(cases)]
    classified_df = queries.url_verdicts(
        spark, write_table(tmp_path, rows * 2, "pages", PAGE_SCHEMA)
    )
    assert not re.search(
        "Python|Pandas|Arrow|NestedLoop|Cartesian", get_physical_plan(classified_df)
    )
    actual = classified_df.collect()
    assert {row.verdict for row in actual} == {ALLOW, BLOCK}
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert_same_rows(
        [(*row[:4], row.rule and row.verdict) for row in actual], expected * 2
    )


@pytest.mark.usefixtures("no_broadcast")
def test_scores_match_reference_model_and_generalize_to_unmatched_hosts(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FREQUENT_KEYS", 20)
    rng = random.Random(1)
    topics = {
        ALLOW: ["science", "history", "library"],
        BLOCK: ["casino", "jackpot", "pills"],
    }

    def generate_urls(host: str, label: str, count: int) -> list[tuple[str, str]]:
        paths = ["-".join(rng.choices(topics[label], k=3)) for _ in range(count)]
        return [
            (f"https://{host}/{path}/{rng.randrange(999)}", label) for path in paths
        ]

    rows = generate_urls("a.test", ALLOW, 300) + generate_urls("b.test", BLOCK, 60) * 3
    rows += generate_urls("c.test", ALLOW, 50) + generate_urls("c.test", BLOCK, 50)
    rules = [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "b.test", "")]
    classified_df = classify_urls(
        create_df(spark, rows, "url string, label string"), rules
    )
    fold = pmod(xxhash64(concat("host", "path")), lit(5))
    actual = classified_df.withColumn("fold", fold).collect()
    scorer = train_reference_scorer(
        {row.host + row.path: row.label for row in actual if row.rule and row.fold}
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.score == pytest.approx(scorer(row.host + row.path), abs=1e-8)
        assert row.verdict == row.label


def test_threshold_best_separates_held_out_labels(spark):
    def compute_threshold(
        block_scores: list[float], allow_scores: list[float]
    ) -> float:
        rows = [(score, BLOCK) for score in block_scores] + [
            (score, ALLOW) for score in allow_scores
        ]
        return _select_threshold(create_df(spark, rows, "score double, label string"))

    assert compute_threshold([0.1, 0.5], [0.2, 0.9, 1.0, 50.0]) == 0.502
    assert compute_threshold([-1.0], [1.0]) == compute_threshold([], [-1.0, 1.0]) == 0


def test_unmatched_urls_are_allowed_with_only_block_rules(spark):
    pages_df = create_df(
        spark, [("a://x/", 1), ("a://y/", 2)], "url string, Verdict int"
    )
    classified_df = classify_urls(pages_df, [Rule(BLOCK, "x", "/")])
    assert classified_df.columns == ["url", "verdict", "host", "path", "rule", "score"]
    expected = [
        ("a://x/", BLOCK, "x", "/", "x/", 0.0),
        ("a://y/", ALLOW, "y", "/", None, 0.0),
    ]
    assert sorted(collect_tuples(classified_df)) == expected
