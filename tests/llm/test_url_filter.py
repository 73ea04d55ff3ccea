"""URL filtering: rules take precedence, and a tree model classifies the rest. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stallkeeper.llm import queries
from stallkeeper.llm.url_filter import (
    SPAM_WORDS,
    UrlRule,
    classify_urls,
    label_urls,
    lexical_features,
    match_rules,
    train_url_model,
)
from tests.llm.corpus import VOCABULARY, collect_by_id, make_df, reference_margin
from tests.shop import records, values

URL_RULE_CASES = {
    "https://shop.com/": ("shop.com", "/", "com/", "allow"),
    "https://shop.com?next=/en/": ("shop.com", "", None, None),
    "http://Blog.EXAMPLE.com/en/a?b#c": (
        "blog.example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "x://net/fr/\nhttp://com/": ("net", "/fr/\nhttp://com/", "net/fr/", "block"),
    "://É.net/es": ("É.net", "/es", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def make_labelled_url(rng):
    if rng.random() < 0.6:
        return (
            f"https://{rng.choice(VOCABULARY)}.test/{'/'.join(rng.sample(VOCABULARY, 2))}.html",
            "allow",
        )
    host = rng.choice(VOCABULARY)
    path = "/".join(rng.sample(VOCABULARY, 2))
    bad_urls = [
        f"{host}.invalid/{path}.html",
        f"{host}.test/{path}.exe",
        f"{rng.getrandbits(40):x}.test/?a=1&b=2&c=3",
    ]
    return f"https://{rng.choice(bad_urls)}", "block"


def test_longest_matching_rule_takes_precedence(spark):
    matched_df = match_rules(pages(spark, URL_RULE_CASES), queries.URL_RULES)
    assert collect_by_id(
        matched_df, "host", "path", "rule", "verdict", key="page_id"
    ) == list(URL_RULE_CASES.values())


def test_lexical_features_match_expected_values(spark):
    url = "http://a-1.b.test/x/%20é/?p=1&q=22#z&z"
    features = (
        feature.alias(name) for name, feature in lexical_features(col("url")).items()
    )
    actual, empty = records(pages(spark, [url, ""]).select(*features))
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    expected = {
        "length": 38,
        "host_depth": 3,
        "path_depth": 2,
        "host_hyphens": 1,
        "escapes": 1,
        "digit_ratio": 6 / 38,
        "parameters": 2,
        "entropy": -sum(p * math.log2(p) for p in char_probabilities),
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected) and set(
        empty.values()
    ) == {0}


def test_model_classifies_held_out_urls_unless_a_rule_matches(spark, large_data_plans):
    rng = random.Random(4)
    examples = [make_labelled_url(rng) for _ in range(800)]
    model = train_url_model(
        make_df(
            spark,
            "url string, verdict string",
            [*examples[:600], (None, None), ("x", "?")],
        )
    )
    urls, verdicts = zip(
        *examples[600:], ("https://trusted.invalid/a/b.exe", "allow"), strict=True
    )
    classified_df = classify_urls(
        pages(spark, urls), [UrlRule("allow", "trusted.invalid", "/")], model
    )
    assert collect_by_id(classified_df, "verdict", key="page_id") == list(verdicts)


def test_without_training_labels_urls_are_allowed_unless_blocked_by_a_rule(spark):
    pages_df = pages(
        spark, [None, "http://a.net/es/", "http://a.org/" + "é1/" * 50_000]
    )
    classified_df = classify_urls(
        pages_df,
        queries.URL_RULES,
        train_url_model(label_urls(pages_df, queries.URL_RULES)),
    )
    assert collect_by_id(classified_df, "verdict", key="page_id") == [
        "allow",
        "block",
        "allow",
    ]


def test_model_blocks_only_spam_hosts_in_sample_corpus(spark, sample_corpus):
    predictions = values(
        queries.url_verdicts(spark, sample_corpus).filter("rule IS NULL"),
        "host",
        "verdict",
    )
    assert all(
        (verdict == "block") == any(word in host for word in SPAM_WORDS)
        for host, verdict in predictions
    )
    assert {verdict for _, verdict in predictions} == {"allow", "block"}


def test_rule_order_breaks_ties_between_equal_length_rules(spark):
    rules = [UrlRule("block", "a.test", "/"), UrlRule("allow", "test", "/x/")]
    page_df = pages(spark, ["http://a.test/x/"])
    assert [
        values(match_rules(page_df, order), "verdict") for order in (rules, rules[::-1])
    ] == [["block"], ["allow"]]


def test_suffix_unique_to_one_host_does_not_leak_its_label(spark):
    rng = random.Random(1)
    hosts = [
        ("".join(rng.sample("bcdefgijklmnoqruvwyz", 6)), rng.choice(["allow", "block"]))
        for _ in range(60)
    ]
    examples = [
        (f"http://a.{suffix}/{page}", verdict)
        for suffix, verdict in hosts
        for page in "ABCDEFGH"
    ]
    model = train_url_model(make_df(spark, "url string, verdict string", examples))
    host_suffix_rate_index = len(lexical_features(col("url")))
    assert f"feature={host_suffix_rate_index}," not in repr(model.trees)


def reference_features(url, get_suffix_stats):
    host, path, query = re.search(r"://([^/?#]*)([^?#]*)\??([^#]*)", url).groups()

    def entropy(text):
        return -sum(
            count / len(text) * math.log2(count / len(text))
            for count in Counter(text).values()
        )

    lengths = (
        len(part)
        for part in (url, host, path, host.split("."), re.findall("[^/]+", path))
    )
    digit_ratios = (sum(map(str.isdigit, text)) / len(text) for text in (url, host))
    char_features = (
        host.count("-"),
        url.count("%"),
        *digit_ratios,
        entropy(url),
        entropy(host),
    )
    spam_word_count = len(set(re.findall("[a-z]+", host)) & set(SPAM_WORDS))
    extension = "".join(re.findall(r"\.(\w{1,8})$", path))
    suffix_features = (
        *get_suffix_stats(f"-1 host {host.split('.')[-1]}"),
        *get_suffix_stats(f"-1 file {extension}"),
    )
    return [
        *lengths,
        *char_features,
        len(re.findall("[^&]+", query)),
        len(query),
        spam_word_count,
        *suffix_features,
    ]


def test_sample_model_ignores_hyphens_and_scores_match_reference_implementation(
    spark, sample_corpus
):
    crawl_df = queries.read_table(spark, sample_corpus, "pages")
    model = train_url_model(label_urls(crawl_df, queries.URL_RULES))
    unseen_df = pages(spark, ["https://www.uni-town.test/", "http://casino.test/poker"])
    assert collect_by_id(
        classify_urls(unseen_df, [], model), "verdict", key="page_id"
    ) == ["allow", "block"]

    suffix_stats = dict(values(model.suffixes))
    urls = collect_by_id(crawl_df, "url", key="page_id")
    features = (
        reference_features(
            url, lambda suffix: suffix_stats.get(suffix, [model.block_rate, 0])
        )
        for url in urls
    )
    expected = [
        1 / (1 + math.exp(-reference_margin(model.trees, vector)))
        for vector in features
    ]
    assert collect_by_id(
        queries.url_verdicts(spark, sample_corpus), "block_score", key="page_id"
    ) == pytest.approx(expected)
