from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from eventstate.llm import sketches
from eventstate.llm.sketches import as_text, containment, estimate_jaccard, sketch
from eventstate.sources.tables import create_dataframe
from tests.comparing import assert_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    mutate_words,
    with_colliding_columns,
)


def shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def compute_similarities(spark, pairs, scale=sketches.SCALE):
    df = create_dataframe(spark, pairs, "one string, other string")
    df = df.withColumns({name: sketch(F.col(name), scale=scale) for name in df.columns})
    return df.select(estimate_jaccard(df.one, df.other), containment(df.one, df.other))


def test_full_sketch_is_exact_and_scaled_sketch_is_within_tolerance(spark):
    rng = Random(1)
    text = random_text(rng, 4_000)
    pairs = [
        (text, mutate_words(rng, text, num_edits)) for num_edits in (0, 50, 400, 2_000)
    ]
    shingle_sets = [(shingles(left), shingles(right)) for left, right in pairs]
    exact = [(len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets]
    assert compute_similarities(spark, pairs, scale=1).collect() == exact
    assert compute_similarities(spark, pairs).collect() == [
        pytest.approx(row, abs=0.07) for row in exact
    ]


def test_containment_detects_passage_at_end_of_much_longer_text(spark):
    rng = Random(2)
    passage = random_text(rng, 150)
    similarities_df = compute_similarities(
        spark, [(passage, f"{random_text(rng, 150_000)} {passage.upper()}")]
    )
    assert similarities_df.first() == (pytest.approx(0.001, abs=0.001), 1.0)
    assert "Python" not in physical_plan(similarities_df)


def test_sketches_merge_and_rescale(spark):
    words = random_text(Random(3), 1_000).split()
    full_text, head, tail = (
        F.lit(" ".join(part)) for part in (words, words[:504], words[500:])
    )
    direct_and_merged = sketch(full_text), sketches.merge(sketch(head), sketch(tail))
    unscaled = sketch(full_text, scale=1)
    rescaled = sketches.rescale(sketch(full_text, scale=2), 8)
    *scaled, all_hashes = (
        spark.range(1).select(*direct_and_merged, rescaled, unscaled).first()
    )
    assert scaled == [[value for value in all_hashes if value < 2**60]] * 3


def test_handles_edge_case_texts(spark):
    assert set(
        compute_similarities(
            spark, zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS, strict=True)
        ).collect()
    ) == {(1, 1)}
    assert compute_similarities(
        spark, [(None, "a b"), ("a b", "")], scale=1
    ).collect() == [(0, 0), (0, 0)]
    docs = documents(spark, enumerate([None, "", "a b"]))
    serialized_df = docs.select(as_text(sketch(docs.text, scale=1)))
    assert [len(row[0]) for row in serialized_df.collect()] == [0, 0, 16]


def test_short_and_wordless_texts_match_only_their_duplicates(spark):
    texts = [random_text(Random(seed), 3) for seed in range(40)] + ["?!", "*** ***", ""]
    assert set(compute_similarities(spark, pairwise(texts)).collect()) == {(0, 0)}
    assert set(
        compute_similarities(spark, zip(texts, texts, strict=True)).collect()
    ) == {(1, 1)}


def test_merged_sketch_contains_its_short_source_texts(spark):
    docs = documents(
        spark, [(seed, random_text(Random(seed), 3)) for seed in range(40)]
    )
    docs = docs.withColumn("sketch", sketch(docs.text))
    containment_df = sketches.estimate_containment(
        docs, sketches.merge_all(docs.filter("doc_id < 20"))
    )
    assert_rows(containment_df, [(seed, int(seed < 20)) for seed in range(40)])


def test_estimates_document_containment_in_merged_sketch(any_spark):
    text_a, text_b, text_c = (random_text(Random(seed), 300) for seed in range(3))

    def make_sketch_df(rows):
        return with_colliding_columns(documents(any_spark, rows)).withColumn(
            "sketch", sketch(F.col("text"))
        )

    merged = sketches.merge_all(make_sketch_df([(1, text_a), (2, text_b), (2, text_b)]))
    docs = make_sketch_df(
        [(1, text_a), (1, text_a), (None, text_b), (3, text_c), (4, None)]
    )
    assert_rows(
        sketches.estimate_containment(docs, merged), [(1, 1), (None, 1), (3, 0), (4, 0)]
    )
    assert (
        sketches.estimate_containment(
            make_sketch_df([]), sketches.merge_all(make_sketch_df([]))
        ).collect()
        == []
    )
