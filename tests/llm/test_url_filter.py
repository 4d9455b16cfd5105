"""Tests for URL classification and rule mining. All URLs are synthetic."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from eventstate.llm.queries import URL_LIST
from eventstate.llm.url_filter import RuleMiningConfig, classify_urls, mine_rules
from eventstate.sources.tables import create_dataframe
from tests.comparing import assert_rows, physical_plan
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns


def make_entries_df(spark, rows=URL_LIST):
    return create_dataframe(spark, rows, "host string, path string, verdict string")


def make_pages_df(spark, urls):
    return create_dataframe(spark, enumerate(urls), "page_id long, url string")


def make_labels_df(spark, rows):
    return create_dataframe(spark, rows, "url string, verdict string")


def test_longest_matching_entry_determines_verdict(any_spark):
    long_host = "a." * 50_000 + "net"
    cases = [
        ("http://a.com/x?y#z", "a.com", "/x", "com/", "allow"),
        (
            "https://M.Example.COM/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://M.Example.COM/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://net/es/\n", "net", "/es/\n", "net/es/", "block"),
        ("http://Ä.com?u=http://b.net/es/", "Ä.com", "", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (f"ftp://{long_host}/fr/", long_host, "/fr/", "net/fr/", "block"),
        *((url, "", "", None, "allow") for url in (None, "", "a.net/es/", "://")),
    ]
    pages_df = with_colliding_columns(
        make_pages_df(any_spark, [case[0] for case in cases])
    )
    entries_df = make_entries_df(
        any_spark, [*URL_LIST, (None, "/", "block"), ("net", "/es/", "allow")]
    )
    classified_df = classify_urls(pages_df, entries_df, make_labels_df(any_spark, []))
    assert_rows(classified_df.select("url", "host", "path", "rule", "verdict"), cases)
    assert_colliding_columns_preserved(classified_df.collect())
    assert "Python" not in physical_plan(classified_df)


def test_mined_rules_match_brute_force(spark):
    rng, rows = Random(1), []
    for i in range(300):
        words = rng.sample("abcdef", 3)
        is_blocked = {"a", "b"} <= set(words) or rng.random() < 0.03
        rows.append(
            (
                words,
                f"http://h{i}/{'/'.join(words)}",
                "block" if is_blocked else "allow",
            )
        )
    candidates = {}
    for tokens in (
        itemset for size in (1, 2, 3) for itemset in combinations("abcdef", size)
    ):
        verdicts = [verdict for words, _, verdict in rows if set(tokens) <= set(words)]
        for verdict in set(verdicts):
            if (support := verdicts.count(verdict)) >= 15 and support / len(
                verdicts
            ) >= 0.9:
                candidates[tokens, verdict] = support, support / len(verdicts)
    expected = [
        ([f"path:{token}" for token in tokens], verdict, *metrics)
        for (tokens, verdict), metrics in candidates.items()
        if not any(
            set(subset) < set(tokens)
            and subset_verdict == verdict
            and confidence >= metrics[1]
            for (subset, subset_verdict), (_, confidence) in candidates.items()
        )
    ]
    labels_df = make_labels_df(
        spark, [row[1:] for row in rows + rows[:9]] + [(None, "block"), ("x", None)]
    )
    rules_df = mine_rules(labels_df, RuleMiningConfig(min_support=0.05)).rows
    assert_rows(
        rules_df.select("antecedent", "verdict", "support", "confidence"), expected
    )


def test_mined_rules_classify_unlisted_urls(spark):
    sites = {"casino.org/bonus": "block", "casino.org": "allow", "a.org/bonus": "allow"}
    labels_df = make_labels_df(
        spark, [(f"http://{s}/{n}", sites[s]) for n, s in enumerate([*sites] * 9)]
    )
    urls = [
        "http://casino.new.org/bonus",
        "http://casino.org/history",
        "http://casino.com/bonus",
    ]
    rows = classify_urls(
        make_pages_df(spark, urls), make_entries_df(spark), labels_df
    ).collect()
    assert [row.verdict for row in rows] == ["block", "allow", "allow"]
    assert (rows[0].mined_rule, rows[0].confidence) == ("host:casino, path:bonus", 1)


def test_mining_handles_urls_with_many_shared_tokens(spark):
    shared_path = "/".join(f"t{i}" for i in range(60))
    labels_df = make_labels_df(
        spark, [(f"http://h{i}/{shared_path}", "block") for i in range(10)]
    )
    expected = [([f"path:t{i}"], "block", 10) for i in range(60)]
    assert_rows(
        mine_rules(labels_df).rows.select("antecedent", "verdict", "support"), expected
    )


def test_high_confidence_tracking_tokens_do_not_mask_multi_token_rule(spark):
    tracking_params = "&".join(f"t{i}" for i in range(40))
    sites = {
        f"casino/bonus?{tracking_params}": "block",
        "casino/news?": "allow",
        "shop/bonus?": "allow",
    }
    labels_df = make_labels_df(
        spark, [(f"http://{s}&{n}", sites[s]) for n, s in enumerate([*sites] * 9)]
    )
    row = classify_urls(
        make_pages_df(spark, ["http://casino/bonus"]), make_entries_df(spark), labels_df
    ).first()
    assert (row.verdict, row.mined_rule) == ("block", "host:casino, path:bonus")


def test_mined_rules_match_brute_force_for_mixed_url_lengths(any_spark):
    def subsets(words):
        return (
            subset
            for size in range(len(words))
            for subset in combinations(words, size + 1)
        )

    rng = Random(2)
    rows = []
    itemset_counts = Counter()
    supports = Counter()
    for i in range(120):
        words = set(rng.sample("abcdefghijk", rng.choice([2, 4, 6, 9, 10])))
        words |= {
            correlated_word for word, correlated_word in ("ax", "by") if word in words
        }
        is_blocked = {"a", "b", "c"} <= words or rng.random() < 0.05
        if i < 12:
            words, is_blocked = {"p", "q"}, True
        verdict = "block" if is_blocked else "allow"
        rows.append((f"http://h{i}/{'/'.join(sorted(words))}", verdict))
        itemset_counts.update(subsets(sorted(words)))
        supports.update((subset, verdict) for subset in subsets(sorted(words)))
    confidences = {
        rule: count / itemset_counts[rule[0]]
        for rule, count in supports.items()
        if count >= 12
    }
    expected = [
        (
            [f"path:{word}" for word in words],
            verdict,
            supports[words, verdict],
            confidence,
        )
        for (words, verdict), confidence in confidences.items()
        if confidence >= 0.9
        and all(
            confidences[subset, verdict] < confidence
            for subset in subsets(words)
            if subset != words
        )
    ]
    assert max(len(rule[0]) for rule in expected) > 3
    rules_df = mine_rules(
        make_labels_df(any_spark, rows), RuleMiningConfig(min_count=12)
    ).rows
    assert_rows(
        rules_df.select("antecedent", "verdict", "support", "confidence"), expected
    )


def test_empty_tables(spark):
    assert (
        classify_urls(make_pages_df(spark, []), make_entries_df(spark, [])).collect()
        == []
    )
