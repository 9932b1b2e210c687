"""Tests for URL rules and the language models that classify unmatched URLs. All URLs are fictional."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from siltworks.llm import url_filter
from siltworks.llm.jobs import URL_RULES
from siltworks.llm.url_filter import (
    UrlModelSettings,
    fit_url_model,
    classify_urls,
    url_key,
)
from siltworks.llm.url_rules import ALLOW, BLOCK, Rule
from siltworks.runtime import materialize, create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, get_query_plan, collect_rows

EXPECTED_URL_DECISIONS = {
    "https://Example.COM/en/a?b=/c#d": (
        "example.com",
        "/en/a",
        "example.com/en/",
        BLOCK,
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://wwww.example.com/en/x\ny": (
        "wwww.example.com",
        "/en/x\ny",
        "example.com/en/",
        BLOCK,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "://net/fr/://a.com/": ("net", "/fr/://a.com/", "net/fr/", BLOCK),
    "http://a.net/es/"
    + "x" * 50_000: ("a.net", "/es/" + "x" * 50_000, "net/es/", BLOCK),
    "http://example.com?x=/en/": ("example.com", "", None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None),
    "http://É\U0001f600.net/es": ("É\U0001f600.net", "/es", None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string").coalesce(2)
    )


def generate_url_path(rng, is_spam):
    words = (
        ["casino", "win", "xxx", "pills", "free"]
        if is_spam
        else ["news", "science", "article", "wiki", "free"]
    )
    return "-".join(rng.choices(words, k=3)) + f"/{rng.randrange(10**4)}"


def mean_log_probability(url, training_urls, order):
    def extract_ngrams(text):
        padded = "\x02" * order + text + "\x03"
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context, total = defaultdict(Counter), 0
    for context, character in (
        ngram for text in training_urls for ngram in extract_ngrams(text)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][character] += 1
    for context, character in extract_ngrams(url):
        probability = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in range(order, -1, -1))
        ):
            probability = (counts[character] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_applies_longest_matching_rule_and_classifies_all_edge_cases(spark):
    rows = [
        *enumerate(EXPECTED_URL_DECISIONS),
        *enumerate(EXPECTED_URL_DECISIONS),
        (None, None),
    ]
    classified_df = classify_urls(pages(spark, rows), URL_RULES)
    actual = collect_rows(classified_df)
    assert Counter(row[: 5 if row[3] else 4] for row in actual) == Counter(
        (page_id, *EXPECTED_URL_DECISIONS[url]) for page_id, url in rows
    )
    assert all(
        verdict in (ALLOW, BLOCK) and 0 <= probability <= 1
        for *_, verdict, probability in actual
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(classified_df)
    )


def test_log_ratios_match_reference_witten_bell_model(spark):
    rng = random.Random(0)
    settings = UrlModelSettings(order=3, calibrate_on=10**9, broadcast_grams=10)
    examples = {generate_url_path(rng, i % 3 == 0): i % 3 == 0 for i in range(40)}
    model = fit_url_model(
        create_small_dataframe(spark, examples.items(), "url string, rejected boolean"),
        settings,
    )
    urls = ["", "casino-news/1", "ünseen\U0001f600", *list(examples)[:3]]
    urls_df = create_small_dataframe(spark, zip(urls), "url string").withColumn(
        "url_key", url_key(F.col("url"))
    )
    actual = dict(
        collect_rows(
            urls_df.join(model.log_ratios(urls_df), "url_key").select(
                "url", "log_ratio"
            )
        )
    )

    accepted, rejected = (
        [url for url in examples if examples[url] == label] for label in (False, True)
    )
    expected = {
        url: mean_log_probability(url, rejected, 3)
        - mean_log_probability(url, accepted, 3)
        for url in urls
    }
    assert actual == pytest.approx(expected, abs=1e-4)


def test_unmatched_urls_are_classified_by_language_model(spark):
    rng = random.Random(1)
    rules = [Rule(ALLOW, "a.test"), Rule(BLOCK, "b.test")]
    matched = [
        (-1, f"https://{'ab'[is_spam]}.test/{generate_url_path(rng, is_spam)}")
        for is_spam in [False, True] * 150
    ]
    unmatched = [
        (int(is_spam), f"https://c.test/{generate_url_path(rng, is_spam)}")
        for is_spam in [False, True] * 50
    ]
    classified_df = (
        classify_urls(pages(spark, matched + unmatched), rules)
        .where("rule IS NULL")
        .select("page_id", "verdict")
    )
    assert (
        sum(
            (verdict == BLOCK) == is_spam
            for is_spam, verdict in collect_rows(classified_df)
        )
        >= 95
    )


def test_all_urls_are_allowed_without_training_examples(spark):
    assert_rows_equal(
        classify_urls(pages(spark, [(1, "a://b/c")]), []),
        [(1, "b", "/c", None, ALLOW, 0.5)],
    )
    assert_rows_equal(classify_urls(pages(spark, []), URL_RULES), [])


def test_only_most_frequent_ngrams_are_broadcast_regardless_of_size_estimates(
    spark, monkeypatch
):
    pages_df = pages(
        spark, [(i, f"https://a.{('com', 'net')[i % 2]}/es/{i}") for i in range(60)]
    )
    plans = []
    original_collect = type(pages_df).collect

    def collect_and_record_plan(df):
        rows = original_collect(df)
        plans.append(get_query_plan(df))
        return rows

    def materialize_and_record_plan(df):
        collect_and_record_plan(df)
        return materialize(df)

    monkeypatch.setattr(type(pages_df), "collect", collect_and_record_plan)
    monkeypatch.setattr(url_filter, "materialize", materialize_and_record_plan)
    assert (
        len(
            classify_urls(
                pages_df, URL_RULES, settings=UrlModelSettings(broadcast_grams=10)
            ).collect()
        )
        == 60
    )

    broadcast_sources = re.findall(
        r"- BroadcastExchange .*\n(?:.* (?:Filter|Project) .*\n)*(.*)", "".join(plans)
    )
    assert broadcast_sources
    assert [
        source
        for source in broadcast_sources
        if "TakeOrderedAndProject(limit=10," not in source
    ] == []
