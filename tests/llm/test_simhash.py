from __future__ import annotations

import re
from random import Random

import pytest
from xxhash import xxh64_intdigest

from eventstate.llm.simhash import (
    drop_near_duplicates,
    build_key_masks,
    cluster_fingerprints,
    simhash_components,
)
from eventstate.sources.scratch import Staged
from eventstate.sources.tables import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    brute_force_components,
    random_text,
    mutate_words,
    with_colliding_columns,
)


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def is_close(one: int, other: int) -> bool:
    return ((one ^ other) % 2**64).bit_count() <= 4


def random_bit_mask(rng: Random, num_bits: int) -> int:
    return sum(1 << bit for bit in rng.sample(range(64), num_bits))


def test_components_match_brute_force(spark):
    rng = Random(1)
    base_text = random_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 70_000),
        "A b C",
        "a\tB\nc",
        *[base_text] * 20,
    ]
    texts += [mutate_words(rng, base_text, rng.randint(1, 6)) for _ in range(50)]
    fingerprints = list(map(fingerprint, texts))
    actual = simhash_components(
        with_colliding_columns(documents(spark, enumerate(texts)))
    ).collect()
    expected = zip(
        range(len(texts)),
        fingerprints,
        brute_force_components(fingerprints, is_close),
        strict=True,
    )
    assert_rows([(row[0], row[1] % 2**64, row[2]) for row in actual], expected)


def test_clustering_matches_brute_force_with_skewed_buckets(tiled_spark):
    rng = Random(2)
    centres = [rng.getrandbits(64) for _ in range(3)]
    fingerprints = {
        rng.choice(centres) ^ random_bit_mask(rng, rng.randint(2, 5))
        for _ in range(500)
    }
    nodes = sorted(bits - 2**63 for bits in fingerprints)
    nodes_df = create_dataframe(
        tiled_spark, [(node, 1) for node in nodes], "node long, copies long"
    )
    roots = brute_force_components(nodes, is_close)
    expected = [(nodes[i], nodes[root]) for i, root in enumerate(roots) if root != i]
    assert_rows(cluster_fingerprints(Staged(nodes_df)).rows, expected)


@pytest.mark.parametrize("fingerprints", [0, 10**3, 10**6, 10**11])
@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_pairs_within_hamming_distance_share_a_bucket_key(fingerprints, distance):
    rng = Random(3)
    masks = build_key_masks(fingerprints, distance)
    for flipped_bits in (random_bit_mask(rng, distance) for _ in range(500)):
        assert any(not flipped_bits & mask for mask in masks)


def test_key_width_scales_with_corpus_size():
    assert min(mask.bit_count() for mask in build_key_masks(10**10, 4)) >= 35


def test_keeps_one_row_per_near_duplicate_cluster(any_spark):
    text_a, text_b, text_c = (random_text(Random(seed), 50) for seed in range(3))
    rows = [
        (5, text_a),
        (2, text_a.upper()),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (1, text_c),
    ]
    docs = with_colliding_columns(documents(any_spark, [*rows, (8, None), (9, "")]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    actual = deduplicated_df.collect()
    assert_rows(
        [row[:2] for row in actual],
        [(2, text_a.upper()), (7, text_b), (None, text_c), (8, None)],
    )
    assert_colliding_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(documents(spark, [])).collect() == []
