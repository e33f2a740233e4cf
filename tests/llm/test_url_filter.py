import math
from collections import Counter, defaultdict

import pytest
import xxhash

from salesmart.llm.queries import URL_FILTER
from salesmart.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter, classify_urls
from tests.helpers import LARGE_DATA_CONF, settings
from tests.llm.corpus import generate_text, make_df_from_ddl, with_conflicting_columns

# All URLs in this module are synthetic test data.
LISTS = UrlFilter([Rule(ALLOW, "good.test"), Rule(BLOCK, "evil.test")], order=3)


def pages(spark, urls):
    return make_df_from_ddl(spark, "page_id long, url string", enumerate(urls))


def article(number, domain):
    return f"https://{generate_text(number, 1)}.{domain}/library/{generate_text(number, 2).replace(' ', '_')}.html"


def spam(number, domain):
    return f"http://win-{number * 7919}.{domain}/casino?bonus={number * 104729}"


def extract_char_ngrams(url):
    padded = f"\x02\x02\x02{url}\x03"
    return [padded[start : start + 4] for start in range(len(url) + 1)]


def fit_witten_bell(urls):
    counts_by_context = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_char_ngrams(url)):
        for start in range(4):
            counts_by_context[ngram[start:3]][ngram[3]] += 1

    def log_prob(ngram):
        prob = 1 / 256
        for counts in filter(
            None, (counts_by_context[ngram[start:3]] for start in (3, 2, 1, 0))
        ):
            prob = (counts[ngram[3]] + len(counts) * prob) / (
                counts.total() + len(counts)
            )
        return math.log(prob)

    return log_prob


def test_unmatched_urls_are_classified_by_smoothed_log_likelihood_ratio(spark):
    allowed_urls = [article(n, "good.test") for n in range(80)]
    blocked_urls = [spam(n, "evil.test") for n in range(80)]
    unmatched_urls = [
        make_url(n, "other.test")
        for make_url in (article, spam)
        for n in range(100, 130)
    ]
    urls = [*unmatched_urls, *allowed_urls, *blocked_urls, *blocked_urls[:1] * 100]

    with settings(spark, LARGE_DATA_CONF):
        results = sorted(classify_urls(pages(spark, urls), LISTS).collect())

    allow_model, block_model = (
        fit_witten_bell(
            {url for url in class_urls if xxhash.xxh64_intdigest(url.encode(), 42) % 4}
        )
        for class_urls in (allowed_urls, blocked_urls)
    )
    expected = [
        sum(
            allow_model(ngram) - block_model(ngram)
            for ngram in extract_char_ngrams(url)
        )
        / (len(url) + 1)
        for url in urls
    ]
    assert [row.log_ratio for row in results] == pytest.approx(expected)
    assert [(row.rule, row.verdict) for row in results[:60]] == [(None, ALLOW)] * 30 + [
        (None, BLOCK)
    ] * 30


def test_url_parsing_and_longest_rule_match_handle_edge_cases(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x=/en/",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "https://example.org/en/17#top",
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("a://com/de/b://org/", "com", "/de/b://org/", "com/de/", BLOCK),
        (
            "a://É.com/fr/\n" + "é" * 50_000,
            "É.com",
            "/fr/\n" + "é" * 50_000,
            "com/fr/",
            ALLOW,
        ),
        ("https://example.org?/es/", "example.org", "", None, None),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, None),
        ("example.org/es/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = with_conflicting_columns(
        make_df_from_ddl(
            spark, "page_id long, url string", [(None, case[0]) for case in cases * 2]
        )
    )

    results = classify_urls(pages_df, URL_FILTER).collect()

    actual = Counter(
        (row.host, row.path, row.rule, row.rule and row.verdict) for row in results
    )
    assert actual == Counter(case[1:] for case in cases * 2)
    assert {row.verdict for row in results} == {ALLOW, BLOCK}


def test_urls_are_allowed_when_no_rules_are_configured(spark):
    (row,) = classify_urls(
        pages(spark, [spam(1, "evil.test")]), UrlFilter([], order=1)
    ).collect()
    assert (row.verdict, row.log_ratio, row.allow_probability) == (ALLOW, 0.0, 0.5)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), URL_FILTER).isEmpty()
