"""Near-duplicate document detection using SimHash fingerprints and pigeonhole blocking."""

from __future__ import annotations

import math
from functools import partial
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventstate.functions.columns import unique_column_name
from eventstate.llm.documents import document_key
from eventstate.llm.linking import (
    SimilarityPredicate,
    cluster_near_duplicates,
    find_shared_buckets,
    with_cluster_root,
)
from eventstate.llm.workers import map_texts
from eventstate.operators.joins import lookup_join
from eventstate.sources.scratch import Staged

FINGERPRINT_BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_KEY_MASKS = 256
_SHINGLE_BATCH_SIZE = 1 << 16


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of each document's full text.

    Text is split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, counting duplicates. Text shorter than ``shingle_words``
    words forms a single shingle; null, empty or blank text has a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return docs.withColumn("fingerprint", map_texts(docs, compute_fingerprints, "long"))


def simhash_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, with no false
    negatives. ``component_id`` is the smallest id in the connected component, and is null only if
    all its ids are null. Texts without words are linked like any other, and duplicate rows are
    preserved.
    """
    clustered, representatives = _find_components(docs, shingle_words, max_distance)
    joined = lookup_join(
        clustered, representatives.rows, ["root"], "left", representatives.size
    )
    return joined.selectExpr(
        "doc.doc_id",
        "node AS fingerprint",
        "coalesce(first_id, doc.doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`simhash_components` component.

    The row with the smallest id is kept, nulls first. Ties are broken by a hash of the text.
    """
    clustered, representatives = _find_components(docs, shingle_words, max_distance)
    with representatives:
        joined = lookup_join(
            clustered, representatives.rows, ["root"], size=representatives.size
        )
        doc_counts = joined.groupBy("doc", F.expr("doc = first AS is_first")).count()
        duplicates = Staged(doc_counts.filter("NOT is_first OR count > 1"))
    key_col = unique_column_name("_doc", docs)
    keyed_docs = docs.withColumn(key_col, document_key())
    duplicate_keys = duplicates.rows.withColumnRenamed("doc", key_col)
    deduplicated = lookup_join(
        keyed_docs,
        duplicate_keys.select(key_col),
        [key_col],
        "left_anti",
        duplicates.size,
    )
    repeated_keys = duplicate_keys.filter("is_first").select(key_col)
    if num_repeated := repeated_keys.count():
        restored = lookup_join(
            keyed_docs, repeated_keys, [key_col], "left_semi", num_repeated
        ).dropDuplicates([key_col])
        deduplicated = deduplicated.union(restored)
    return deduplicated.drop(key_col)


def cluster_fingerprints(nodes: Staged, max_distance: int = MAX_DISTANCE) -> Staged:
    """Run :func:`cluster_near_duplicates` on distinct fingerprints (``node`` and ``copies``)."""
    bucket_exprs = (
        f"xxhash64({idx}, node & {_to_signed_int64(mask)}L)"
        for idx, mask in enumerate(build_key_masks(nodes.size, max_distance))
    )

    def is_within_distance(left: Column, right: Column) -> Column:
        return F.bit_count(left.bitwiseXOR(right)) <= max_distance

    with find_shared_buckets(
        nodes.rows.selectExpr("*", f"array({', '.join(bucket_exprs)}) buckets")
    ) as members:
        return cluster_near_duplicates(
            members, SimilarityPredicate(F.col("node"), is_within_distance)
        )


def build_key_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks so that any two fingerprints within ``max_distance`` match on at least one.

    When fingerprints are split into ``n`` blocks, such a pair matches on at least
    ``n - max_distance`` of them. Each combination of that many blocks forms a blocking key. More
    blocks give more keys but longer ones, so this uses the fewest that make collisions between
    unrelated fingerprints rare, subject to ``MAX_KEY_MASKS``.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits, not {max_distance}"
        )
    num_blocks = max_distance + 1
    while (
        FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
        < num_fingerprints.bit_length() + 2
        and math.comb(num_blocks + 1, max_distance) <= MAX_KEY_MASKS
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, Staged]:
    """Return ``doc``, ``node`` and ``root`` per row, and each multi-row cluster's representative."""
    fingerprinted = with_fingerprint(docs.select("doc_id", "text"), shingle_words)
    fingerprints = Staged(
        fingerprinted.select(
            document_key().alias("doc"), F.col("fingerprint").alias("node")
        )
    )
    with Staged(
        fingerprints.rows.groupBy("node").agg(F.count("*").alias("copies"))
    ) as nodes:
        clustered = with_cluster_root(
            fingerprints.rows, cluster_fingerprints(nodes, max_distance)
        )
    representatives = clustered.groupBy("root").agg(
        F.min("doc").alias("first"),
        F.min("doc.doc_id").alias("first_id"),
        F.count("*").alias("n"),
    )
    return clustered, Staged(representatives.filter("n > 1").drop("n"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    hashes = map(partial(xxh64_intdigest, seed=SEED), shingles)
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(batch)
    return int.from_bytes(np.packbits(votes > 0), signed=True)


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
