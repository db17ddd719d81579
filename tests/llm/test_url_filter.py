"""Test URL rules and language models against a pure-Python reference. All sites are fictional."""

import math
import random
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    preserves_conflicting_columns,
    read_rows,
)
from wiredesk.llm import url_filter
from wiredesk.llm.queries import URL_RULES, url_verdicts
from wiredesk.llm.url_filter import (
    UrlModel,
    UrlRule,
    apply_rules,
    filter_urls,
    fit_url_model,
)
from wiredesk.sources.scratch import scratch_scope

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/no-scheme",
    "://",
    "HTTP://WWW.Example.ORG/es/A?x=/en/1#y",
    "https://example.org",
    "https://example.org?/es/",
    "https://notexample.org/es/",
    "https://example.org/ES/",
    "https://example.org:8080/es/",
    "https://org/",
    "https://a.example.org/en/12\n3",
    "view?from=https://É.com/de/🌧://x.org/",
    "https://long.net/" + "🌧ab" * 20_000,
]
WORDS_BY_LABEL = {
    False: "library science garden history recipes weather school museum journal".split(),
    True: "casino pills jackpot xxx betting cheap winner bonus crypto".split(),
}


def generate_labelled_urls(count, seed):
    """Yield (url, label) pairs built from each class's vocabulary, with 10% label noise."""
    rng = random.Random(seed)
    for _ in range(count):
        is_spam = rng.random() < 0.3
        host, path = (
            "-".join(rng.sample(WORDS_BY_LABEL[is_spam], 2)) for _ in range(2)
        )
        yield f"https://{host}.test/{path}/{rng.randrange(999)}", is_spam != (
            rng.random() < 0.1
        )


def create_urls_df(spark, rows):
    extra_cols = (
        lit(name).alias(name)
        for name in [*CONFLICTING_COLUMNS, "text", "digest", "gram"]
    )
    return (
        spark.createDataFrame(rows, "url string, bad boolean")
        .coalesce(2)
        .select("*", *extra_cols)
    )


def reference_rule_verdict(url):
    after_scheme = (url or "").partition("://")[2]
    host, slash, path = re.split("[?#]", after_scheme)[0].partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in URL_RULES
        if (host == rule.host or host.endswith("." + rule.host))
        and path.startswith(rule.path)
    ]
    rule, verdict = max(
        matching_rules, key=lambda match: len(match[0]), default=(None, None)
    )
    return {"url": url, "host": host, "path": path, "rule": rule, "verdict": verdict}


def normalize_url(url):
    return (url or "").encode().lower().decode()


def steps(text, order):
    padded = "\x02" * order + text + "\x03"
    for pos in range(order, len(padded)):
        yield [padded[pos - size : pos] for size in range(order + 1)], padded[pos]


def reference_log_ratio(examples, order, min_context):
    ngram_counts = {False: defaultdict(Counter), True: defaultdict(Counter)}
    for text, label in {
        (normalize_url(url), label) for url, label in examples if label is not None
    }:
        for contexts, character in steps(text, order):
            for context in contexts:
                ngram_counts[label][context][character] += 1
    vocab_size = len(ngram_counts[False][""] | ngram_counts[True][""]) + 1
    class_sizes = {
        label: contexts[""].total() for label, contexts in ngram_counts.items()
    }

    def probability(label, contexts, character):
        result = 1 / vocab_size
        scale = min(class_sizes.values()) / class_sizes[label]
        for counts in map(ngram_counts[label].__getitem__, contexts):
            if (total := scale * counts.total()) >= min_context:
                result = (scale * counts[character] + len(counts) * result) / (
                    total + len(counts)
                )
        return result

    return lambda url: fmean(
        math.log(probability(False, *step) / probability(True, *step))
        for step in steps(normalize_url(url), order)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    result_df = apply_rules(
        create_urls_df(spark, [(url, None) for url in EDGE_CASE_URLS]), URL_RULES
    )
    assert_rows(
        result_df.select("url", "host", "path", "rule", "verdict"),
        map(reference_rule_verdict, EDGE_CASE_URLS),
    )


def test_rule_order_breaks_length_ties(spark):
    urls_df = create_urls_df(spark, [("https://a.test/bcd", None)])
    rules = [UrlRule("block", "test", "/bc"), UrlRule("allow", "a.test", "/")]
    verdicts = [
        apply_rules(urls_df, rule_list).first().verdict
        for rule_list in (rules, rules[::-1], [])
    ]
    assert verdicts == ["block", "allow", None]


@pytest.mark.parametrize(
    ("order", "min_context", "common_grams"), [(5, 3, 200_000), (2, 1, 300)]
)
def test_log_ratios_match_reference(
    spark, monkeypatch, order, min_context, common_grams
):
    monkeypatch.setattr(url_filter, "MAX_COMMON_GRAMS", common_grams)
    examples = [
        *generate_labelled_urls(200, 1),
        *zip(EDGE_CASE_URLS, [True, False, None] * 4),
    ]
    examples += [("https://hot.test/", True)] * 100 + [("https://HOT.test/", False)]
    model = fit_url_model(
        create_urls_df(spark, examples), "bad", order=order, min_context=min_context
    )
    test_examples = [
        *generate_labelled_urls(50, 2),
        *examples,
        (EDGE_CASE_URLS[-1], None),
    ]
    rows = collect_rows(model.score(create_urls_df(spark, test_examples)))
    assert Counter((row["url"], row["bad"]) for row in rows) == Counter(test_examples)
    expected = reference_log_ratio(examples, order, min_context)
    for row in rows:
        assert row["log_ratio"] == pytest.approx(expected(row["url"]), abs=1e-8)
    assert preserves_conflicting_columns(rows)


def test_classifies_unseen_urls_with_calibrated_scores(spark):
    model = fit_url_model(
        create_urls_df(spark, list(generate_labelled_urls(20_000, 1))), "bad"
    )
    rows = collect_rows(
        filter_urls(
            create_urls_df(spark, list(generate_labelled_urls(2000, 2))), [], model
        )
    )
    assert fmean((row["verdict"] == "block") == row["bad"] for row in rows) > 0.88
    for verdict in ("allow", "block"):
        verdict_rows = [row for row in rows if row["verdict"] == verdict]
        predicted_rate, observed_rate = (
            fmean(row[name] for row in verdict_rows) for name in ("block_score", "bad")
        )
        assert predicted_rate == pytest.approx(observed_rate, abs=0.05)


def test_saved_model_reproduces_scores_after_scratch_cleanup(spark, tmp_path):
    test_df = create_urls_df(spark, list(generate_labelled_urls(50, 2))).select("url")
    with scratch_scope(spark):
        model = fit_url_model(
            create_urls_df(spark, list(generate_labelled_urls(300, 1))), "bad", order=2
        )
        expected = collect_rows(model.score(test_df))
        model.save(str(tmp_path))
    assert (model.slope, model.intercept) != (1.0, 0.0)
    assert_rows(UrlModel.load(spark, str(tmp_path)).score(test_df), expected)


def test_allows_all_urls_with_neutral_score_without_training_data(spark):
    urls_df = create_urls_df(
        spark, [(url, None) for url in EDGE_CASE_URLS[:6]]
    ).withColumn("Verdict", lit(1))
    rows = collect_rows(filter_urls(urls_df, []))
    assert [(row["block_score"], row["verdict"]) for row in rows] == [
        (0.5, "allow")
    ] * 6


def test_url_verdicts_applies_rules_and_generalizes_to_other_hosts(spark, samples):
    expected_by_id = {
        row["page_id"]: reference_rule_verdict(row["url"])
        for row in read_rows(samples / "sf0.1", "pages")
    }
    rows = collect_rows(url_verdicts(spark, str(samples / "sf0.1")))
    assert sorted(row["page_id"] for row in rows) == sorted(expected_by_id)
    blocked_by_prefix = defaultdict(list)
    for row in rows:
        expected = expected_by_id[row["page_id"]]
        assert all(row[name] == expected[name] for name in ("host", "path", "rule"))
        model_verdict = "block" if row["block_score"] > 0.5 else "allow"
        assert row["verdict"] == (expected["verdict"] or model_verdict)
        if not row["rule"]:
            blocked_by_prefix[row["path"][:4]].append(row["verdict"] == "block")
    assert (
        fmean(blocked_by_prefix["/fr/"]) < 0.2 < 0.5 < fmean(blocked_by_prefix["/es/"])
    )
