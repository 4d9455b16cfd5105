"""Allow or block pages by URL, using only built-in functions and Spark's FP-growth.

A curated allow/block list takes precedence. Unmatched URLs fall back to association rules: token
combinations mined from labelled URLs, such as ``host:casino, path:bonus -> block``.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstate.functions.columns import unique_column_name
from eventstate.llm.documents import tokenize_words
from eventstate.operators.joins import lookup_join
from eventstate.sources.scratch import Staged

ALLOW, BLOCK = "allow", "block"
ADDED_COLUMNS = ["host", "path", "rule", "verdict", "mined_rule", "confidence"]
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_LABEL_PREFIX = "verdict="
_MAX_TOKEN_LENGTH = 64


@dataclass(frozen=True)
class RuleMiningConfig:
    """Thresholds for association rule mining.

    A rule must meet ``min_support`` (a fraction of the labelled URLs), ``min_count`` (a number of
    them) and ``min_confidence``.

    FP-growth enumerates every subset of a frequent basket, so baskets longer than ``basket_tokens``
    are mined level-wise instead. This setting affects only performance, not the resulting rules.
    """

    min_support: float = 0.01
    min_count: int = 3
    min_confidence: float = 0.9
    basket_tokens: int = 8


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path``, parsed from ``url`` after the first ``://``.

    Both are empty for a null URL or one without ``://``.
    """
    return pages.withColumns(
        {"host": _lower_ascii(_extract_url_part(1)), "path": _extract_url_part(2)}
    )


def classify_urls(
    pages: DataFrame,
    url_list: DataFrame,
    labelled_urls: DataFrame | None = None,
    config: RuleMiningConfig = RuleMiningConfig(),
) -> DataFrame:
    """Add ``host``, ``path``, ``verdict`` and the matching rules to every row, keeping duplicates.

    ``url_list`` has a ``host``, ``path`` and ``verdict`` per entry; see :func:`match_url_list`. The
    best matching entry sets the verdict and is recorded in ``rule``. Otherwise the
    highest-confidence ``mined_rule`` applies. Unmatched, null and malformed URLs are allowed. Rules
    are mined from the ``url`` and ``verdict`` columns of ``labelled_urls``, which defaults to the
    pages matched by the list.
    """
    join_key = unique_column_name("_url", pages)
    with (
        Staged(pages.select("url").distinct().withColumn(join_key, _url_key())) as urls,
        Staged(match_url_list(urls.rows, url_list)) as list_matches,
        mine_rules(
            list_matches.rows if labelled_urls is None else labelled_urls, config
        ) as rules,
    ):
        best_rule = F.max(
            F.struct("confidence", "support", "verdict", "antecedent")
        ).alias("best")
        rule_matches = _match_rules(urls.rows, rules).groupBy(join_key).agg(best_rule)
        matches = list_matches.rows.withColumn(join_key, _url_key()).join(
            rule_matches, join_key, "full"
        )
        verdict = F.coalesce("verdict", "best.verdict").alias("verdict")
        mined_rule = F.array_join("best.antecedent", ", ").alias("mined_rule")
        verdicts = Staged(
            matches.select(join_key, "rule", verdict, mined_rule, "best.confidence")
        )
    keyed_pages = with_host_and_path(pages.drop(*ADDED_COLUMNS)).withColumn(
        join_key, _url_key()
    )
    classified = lookup_join(
        keyed_pages, verdicts.rows, [join_key], "left", verdicts.size
    )
    return classified.withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW))).drop(
        join_key
    )


def match_url_list(urls: DataFrame, url_list: DataFrame) -> DataFrame:
    """Return each distinct matching ``url`` with its best list entry (``rule``) and ``verdict``.

    An entry matches its host and all subdomains, by path prefix. The longest entry takes
    precedence; ties prefer the longer host, then block over allow. Entries with a null field or an
    empty host are ignored.
    """
    entries = url_list.dropna(subset=["host", "path", "verdict"]).filter("host != ''")
    entries = entries.select(
        _lower_ascii("host").alias("domain"), F.expr("path prefix"), "verdict"
    )
    entry_count, max_depth = entries.agg(
        F.count("*"), F.max(F.size(F.split("domain", r"\.")))
    ).first()
    # No entry has more than ``max_depth`` domain labels, so longer host suffixes can be skipped.
    suffixes = [
        F.substring_index("host", ".", -depth)
        for depth in range(1, (max_depth or 1) + 1)
    ]
    domains = F.explode(F.array_distinct(F.array(*suffixes)))
    hosts = with_host_and_path(urls.select("url")).withColumn("domain", domains)
    matches = lookup_join(hosts, entries, ["domain"], size=entry_count).filter(
        "startswith(path, prefix)"
    )
    rule = F.concat("domain", "prefix")
    best = F.max(
        F.struct(F.length(rule), F.length("domain"), "verdict", rule.alias("rule"))
    )
    return (
        matches.groupBy("url")
        .agg(best.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def mine_rules(
    labelled_urls: DataFrame, config: RuleMiningConfig = RuleMiningConfig()
) -> Staged:
    """Mine association rules from ``url`` and ``verdict`` pairs, ignoring duplicates and nulls.

    Each rule has an ``antecedent``, ``verdict``, ``support`` count, ``confidence`` and its rarest
    ``token``, which is the index key. A rule is pruned if a proper subset of its antecedent gives
    the same verdict with at least the same confidence. All URL tokens are considered and antecedent
    length is unbounded, so the cost grows with the number of frequent itemsets.
    """
    examples = (
        labelled_urls.select("url", F.col("verdict").alias("label")).dropna().distinct()
    )
    support = F.expr("count_if(label = verdict)")
    metrics = support.alias("support"), (support / F.count("*")).alias("confidence")
    with Staged(examples) as urls:
        min_count = max(math.ceil(config.min_support * urls.size), config.min_count)
        is_strong = (F.col("support") >= min_count) & (
            F.col("confidence") >= config.min_confidence
        )
        frequent_tokens = _find_frequent_tokens(urls.rows, min_count)
        with _generate_candidate_rules(
            urls.rows, frequent_tokens, min_count, config
        ) as candidates:
            matches = _match_rules(urls.rows, candidates).groupBy(
                "token", "antecedent", "verdict"
            )
            strong_rules = Staged(matches.agg(*metrics).filter(is_strong))
    with frequent_tokens, strong_rules:
        probes = strong_rules.rows.selectExpr(
            "antecedent tokens", "verdict label", "confidence reached"
        )
        redundant_rules = _lookup_rules(probes, strong_rules).filter(
            "verdict = label AND confidence >= reached AND size(antecedent) < size(tokens)"
        )
        redundant_keys = redundant_rules.selectExpr("tokens AS antecedent", "verdict")
        with Staged(
            strong_rules.rows.join(
                redundant_keys, ["antecedent", "verdict"], "left_anti"
            )
        ) as minimal_rules:
            return Staged(
                _build_rule_index(
                    _expand_rule_items(
                        minimal_rules.rows.drop("token"), frequent_tokens
                    ),
                    frequent_tokens,
                )
            )


def _find_frequent_tokens(urls: DataFrame, min_count: int) -> Staged:
    """Return each ``token`` with at least ``min_count`` ``uses``, and its canonical ``item``.

    Tokens that occur in exactly the same URLs, as identified by a 128-bit digest, are
    interchangeable in a rule and redundant together. The smallest one represents the group.
    """
    tokens = urls.select("url", "label", F.explode(_tokenize_url()).alias("token"))
    hashes = (F.bit_xor(F.xxhash64(F.lit(seed), "url", "label")) for seed in range(2))
    usage = tokens.groupBy("token").agg(
        F.count("*").alias("uses"), F.array(*hashes).alias("urls")
    )
    item = F.min("token").over(Window.partitionBy("uses", "urls")).alias("item")
    return Staged(
        usage.filter(F.col("uses") >= min_count).select("token", "uses", item)
    )


def _generate_candidate_rules(
    urls: DataFrame, frequent_tokens: Staged, min_count: int, config: RuleMiningConfig
) -> Staged:
    """Generate candidate (itemset, verdict) pairs that include every qualifying rule.

    FP-growth finds the rules supported only by short baskets. Any other rule occurs in a long
    basket and is found by the level-wise search.
    """
    is_long = F.size("items") > config.basket_tokens
    with ExitStack() as stack:
        enter_context = stack.enter_context
        baskets = enter_context(
            Staged(_build_baskets(urls, frequent_tokens).withColumn("is_long", is_long))
        ).rows
        rules = _mine_frequent_itemsets(baskets.filter("NOT is_long"), min_count)
        for level in map(enter_context, _iter_apriori_levels(baskets, min_count)):
            is_confident = (
                F.expr("support / (support + against)") >= config.min_confidence
            )
            rules = rules.union(
                level.rows.filter(is_confident).select("antecedent", "verdict")
            )
        return Staged(_build_rule_index(rules, frequent_tokens))


def _build_baskets(urls: DataFrame, frequent_tokens: Staged) -> DataFrame:
    """Build one basket per labelled URL, with its ``label`` and sorted ``items``."""
    tokens = urls.select("url", "label", F.explode(_tokenize_url()).alias("token"))
    url_items = lookup_join(
        tokens,
        frequent_tokens.rows.filter("token = item"),
        ["token"],
        size=frequent_tokens.size,
    )
    items = F.sort_array(F.collect_list("item")).alias("items")
    return url_items.groupBy("url", "label").agg(items).drop("url")


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Run FP-growth to find itemsets that occur with a verdict at least ``min_count`` times."""
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    labelled_baskets = baskets.selectExpr(
        f"array_append(items, '{_LABEL_PREFIX}' || label) AS items"
    )
    itemsets = FPGrowth(minSupport=min_support).fit(labelled_baskets).freqItemsets
    rules = itemsets.selectExpr(
        f"sort_array(filter(items, item -> NOT startswith(item, '{_LABEL_PREFIX}'))) AS antecedent",
        f"explode(filter(items, item -> startswith(item, '{_LABEL_PREFIX}'))) AS label",
    )
    return rules.select(
        "antecedent", F.substr("label", F.lit(len(_LABEL_PREFIX) + 1)).alias("verdict")
    )


def _iter_apriori_levels(baskets: DataFrame, min_count: int) -> Iterator[Staged]:
    """Yield the frequent itemsets supported by a long basket, by increasing size as in Apriori.

    Each item must exclude at least one counterexample to the verdict. Otherwise the itemset and all
    its supersets are at least as confident without that item, so they can be pruned.
    """
    basket_counts = baskets.groupBy("items", "label", "is_long").count()
    occurrences = basket_counts.selectExpr("*", "0 AS passed", "string(NULL) AS joined")
    next_items_expr = "posexplode(slice(items, passed + 1, size(items))) AS (at, item)"
    extend_exprs = "passed + at + 1 AS passed", "concat_ws(' ', joined, item) AS joined"
    level = None
    while level is None or level.size:
        occurrences = occurrences.selectExpr("*", next_items_expr).selectExpr(
            *basket_counts.columns, *extend_exprs
        )
        itemsets = _count_support(occurrences, min_count)
        level = Staged(
            itemsets if level is None else _prune_redundant_itemsets(itemsets, level)
        )
        yield level
        extendable = level.rows.filter("against > 0").select("joined")
        occurrences = lookup_join(
            occurrences, extendable, ["joined"], "left_semi", level.size
        )


def _count_support(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Count ``support`` and counterexamples (``against``) for frequent itemsets of long baskets."""
    by_label = occurrences.groupBy("joined", F.col("label").alias("verdict")).agg(
        F.sum("count").alias("support"), F.max("is_long").alias("is_long")
    )
    counterexamples = F.sum("support").over(Window.partitionBy("joined")) - F.col(
        "support"
    )
    counts = by_label.withColumns(
        {"against": counterexamples, "antecedent": F.split("joined", " ")}
    )
    return counts.filter(F.col("is_long") & (F.col("support") >= min_count)).drop(
        "is_long"
    )


def _prune_redundant_itemsets(itemsets: DataFrame, prev_level: Staged) -> DataFrame:
    """Keep the itemsets for which removing any one item increases the counterexample count."""
    subsets_expr = (
        "transform(antecedent, item -> concat_ws(' ', array_remove(antecedent, item)))"
    )
    probes = itemsets.selectExpr("*", f"explode({subsets_expr}) AS part")
    subsets = prev_level.rows.selectExpr(
        "joined AS part", "verdict", "against AS against_part"
    )
    matches = lookup_join(probes, subsets, ["part", "verdict"], size=prev_level.size)
    essential_item_counts = (
        matches.filter("against_part > against").groupBy(*itemsets.columns).count()
    )
    return essential_item_counts.filter("count = size(antecedent)").drop("count")


def _expand_rule_items(rules: DataFrame, frequent_tokens: Staged) -> DataFrame:
    """Expand each rule into the Cartesian product of the tokens that its items represent."""
    tokens_by_item = frequent_tokens.rows.groupBy("item").agg(
        F.collect_list("token").alias("tokens")
    )
    items = rules.withColumn("item", F.explode("antecedent"))
    rule_tokens = lookup_join(
        items, tokens_by_item, ["item"], size=frequent_tokens.size
    )
    expanded = rule_tokens.groupBy(*rules.columns).agg(
        F.collect_list("tokens").alias("choices")
    )
    max_items = rules.agg(F.max(F.size("antecedent"))).first()[0] or 1
    token_cols = [f"token_{i}" for i in range(max_items)]
    for i, name in enumerate(token_cols):
        expanded = expanded.withColumn(name, F.explode_outer(F.get("choices", i)))
    antecedent = F.sort_array(F.array_compact(F.array(*token_cols)))
    return expanded.withColumn("antecedent", antecedent).select(*rules.columns)


def _build_rule_index(rules: DataFrame, frequent_tokens: Staged) -> DataFrame:
    """Index each distinct rule by the rarest ``token`` in its antecedent."""
    tokens = rules.withColumn("token", F.explode("antecedent"))
    token_counts = lookup_join(
        tokens, frequent_tokens.rows, ["token"], size=frequent_tokens.size
    )
    rarest_token = F.min(F.struct("uses", "token"))["token"].alias("token")
    return token_counts.groupBy(*rules.columns).agg(rarest_token)


def _match_rules(urls: DataFrame, rules: Staged) -> DataFrame:
    return _lookup_rules(urls.withColumn("tokens", _tokenize_url()), rules)


def _lookup_rules(df: DataFrame, rules: Staged) -> DataFrame:
    """Join each row to the rules whose antecedent is in its ``tokens``, via the inverted index."""
    probes = df.withColumn("token", F.explode("tokens"))
    candidates = lookup_join(probes, rules.rows, ["token"], size=rules.size)
    return candidates.filter("size(array_except(antecedent, tokens)) = 0")


def _tokenize_url() -> Column:
    """Split a URL into distinct tokens prefixed with their URL part, hashing very long words."""

    def tokenize_part(group_index: int, part_name: str) -> Column:
        def to_token(word: Column) -> Column:
            value = F.when(
                F.length(word) > _MAX_TOKEN_LENGTH, F.sha2(word, 256)
            ).otherwise(word)
            return F.concat(F.lit(f"{part_name}:"), value)

        return F.transform(tokenize_words(_extract_url_part(group_index)), to_token)

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def _extract_url_part(group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract("url", _URL_PARTS_PATTERN, group_index), F.lit("")
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _url_key() -> Column:
    """Hash the URL to a fixed-width join key, so the row count bounds the broadcast size."""
    return F.unhex(F.sha2("url", 256))
