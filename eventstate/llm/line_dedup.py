"""Corpus-wide exact and near-duplicate line removal, using only built-in Spark functions.

Exact duplicates are collapsed first. Each distinct line then gets a MinHash signature of its
character shingles, lines that share an LSH band are verified by exact Jaccard similarity, and
union-find clusters the matches. One line is kept per connected component.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.functions.columns import unique_column_name
from eventstate.llm.documents import document_key
from eventstate.llm.linking import (
    SimilarityPredicate,
    cluster_near_duplicates,
    find_shared_buckets,
    with_cluster_root,
)
from eventstate.operators.joins import lookup_join
from eventstate.settings import tuned
from eventstate.sources.scratch import Staged

# The signatures have more groups per task than Spark's fast aggregation map holds by default.
_FAST_MAP_BITS = ("spark.sql.codegen.aggregate.fastHashMap.capacityBit", "20")
# A line gets additional signatures until together they cover this many distinct shingles.
_TARGET_SHINGLE_COUNT = 48
# Fast path: for most lines, a few probes of this length near the start confirm the target is met.
_PROBE_CHARS = 3
_PROBED_WINDOWS = 72
# Most other lines reach the target within this many windows; the rest need a full count.
_INITIAL_WINDOWS = 56
_MAX_DRAWS = 6
_BITMAP_WORDS = 32
_WHITESPACE_CHARS = " \t\r\f\v"


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard similarity and MinHash LSH settings for near-duplicate lines.

    Two lines match if the similarity of their ``shingle_chars``-character shingle sets is at least
    ``threshold``. A shorter line counts as one shingle. A pair with similarity J becomes a
    candidate with a probability of about ``1 - (1 - J**band_rows)**bands``: by default 0.995 at
    0.8, and 0.9999 at 0.88.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 10
    band_rows: int = 4

    def __post_init__(self):
        if (
            min(self.shingle_chars, self.bands, self.band_rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                f"Sizes must be positive and the threshold within (0, 1]: {self}"
            )

    def form(self) -> Column:
        """Return a struct of the distinct shingle hashes of ``line`` and its ``bitmap`` words."""
        offsets_sql, hash_sql = self._windows()
        hashes_sql = f"transform({offsets_sql}, at -> {hash_sql})"
        shingles_sql = (
            f"transform(array(encode(line, 'UTF-32')), wide -> {hashes_sql})[0]"
        )
        # Non-nullable fields keep the generated comparison code small enough for the JIT.
        words = (
            F.expr(f"coalesce(bitmap[{i}], 0) AS word_{i}")
            for i in range(_BITMAP_WORDS)
        )
        return F.struct(
            F.expr(f"coalesce(array_distinct({shingles_sql}), array()) AS shingles"),
            *words,
        )

    def bitmaps(self, lines_df: DataFrame) -> DataFrame:
        """Build a ``bitmap`` per ``node`` by hashing each shingle of its ``line`` to a bit."""
        offsets_sql, hash_sql = self._windows()
        shingles_df = (
            lines_df.selectExpr("node", "encode(line, 'UTF-32') AS wide")
            .selectExpr("*", f"explode({offsets_sql}) AS at")
            .selectExpr("node", f"int({hash_sql} & {64 * _BITMAP_WORDS - 1}) AS bit")
        )
        grouped = shingles_df.groupBy("node", F.expr("shiftright(bit, 6) AS word"))
        words_df = grouped.agg(F.expr("bit_or(shiftleft(1L, bit & 63)) AS bits"))
        ordered_words = (
            F.expr(f"bit_or(if(word = {word}, bits, 0))")
            for word in range(_BITMAP_WORDS)
        )
        return words_df.groupBy("node").agg(F.array(*ordered_words).alias("bitmap"))

    def is_reached(self, left: Column, right: Column) -> Column:
        """Return whether two lines, given as :meth:`form` structs, meet the Jaccard threshold.

        Each differing bitmap bit implies a shingle that only one line has. This prunes most
        dissimilar pairs, with no false negatives, before their shingles are compared
        (Sandes, Teodoro and Melo, 2020). Integer arithmetic keeps the threshold exact.
        """
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )
        sizes = [F.size(line["shingles"]).cast("long") for line in (left, right)]

        def meets_threshold(diff_count: Column) -> Column:
            return diff_count * (denominator + numerator) <= sum(sizes) * (
                denominator - numerator
            )

        xor_words = (
            left[f"word_{i}"].bitwiseXOR(right[f"word_{i}"])
            for i in range(_BITMAP_WORDS)
        )
        # Near-duplicates have a small set difference, cheaper to build than the intersection.
        overlap = sizes[0] - F.size(F.array_except(left["shingles"], right["shingles"]))
        size_filter = F.least(*sizes) * denominator >= F.greatest(*sizes) * numerator
        return (
            size_filter
            & meets_threshold(sum(map(F.bit_count, xor_words)))
            & meets_threshold(sum(sizes) - 2 * overlap)
        )

    def proven_shingles(self) -> str:
        """Return SQL for a lower bound on the distinct shingle count of ``wide``, a UTF-16 line.

        If a short substring has no earlier occurrence in the line, neither does any window that
        contains it. One search therefore accounts for several distinct shingles without hashing.
        """
        probe_chars = min(_PROBE_CHARS, self.shingle_chars)
        stride = self.shingle_chars - probe_chars + 1
        offsets_sql = f"sequence({2 * stride - 1}, {2 * max(_PROBED_WINDOWS, stride)}, {2 * stride})"
        in_bounds = f"at + {2 * self.shingle_chars - 1} <= length(wide)"
        prefix_sql = f"substring(wide, 1, at + {2 * probe_chars - 3})"
        is_new = f"NOT contains({prefix_sql}, substring(wide, at, {2 * probe_chars}))"
        return f"{stride} * size(filter({offsets_sql}, at -> {in_bounds} AND {is_new}))"

    def _windows(self) -> tuple[str, str]:
        """Return SQL for the shingle offsets in ``wide`` and for the shingle hash at offset ``at``.

        ``wide`` is the line in UTF-32. The fixed width allows slicing without scanning the line.
        """
        shingle_bytes = 4 * self.shingle_chars
        offsets_sql = f"sequence(1, greatest(length(wide) - {shingle_bytes - 1}, 1), 4)"
        return offsets_sql, f"xxhash64(substring(wide, at, {shingle_bytes}))"


def dedup_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    removed_column: str = "removed_lines",
) -> DataFrame:
    """Deduplicate lines, keeping the first in each cluster of direct or transitive matches.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by position. Every
    row is returned with its remaining ``text`` and, in ``removed_column``, the zero-based positions
    of its removed lines. Blank lines and null or empty texts are preserved; a text with every line
    removed becomes empty. Lines are never truncated for comparison. Rows with the same id and text
    count as one document and get the same result; other rows sharing an id are ordered by a hash.

    Lines and shingles are identified by 64-bit hashes. With a trillion distinct lines, collisions
    cause about one in forty million to be treated as a duplicate.
    """
    lines_df = _lines(docs)
    with tuned(docs.sparkSession, *_FAST_MAP_BITS):
        signatures = Staged(_compute_band_keys(lines_df, similarity))
    with signatures:
        members = find_shared_buckets(signatures.rows)
        candidates = _find_candidate_lines(lines_df, signatures.rows, members.rows)
    texts_df = (
        candidates.rows.filter("line IS NOT NULL")
        .select("node", "line")
        .dropDuplicates(["node"])
    )
    with tuned(docs.sparkSession, *_FAST_MAP_BITS):
        contents = Staged(
            texts_df.join(similarity.bitmaps(texts_df).hint("merge"), "node")
        )
    with members, contents:
        predicate = SimilarityPredicate(
            similarity.form(), similarity.is_reached, contents.rows
        )
        clusters = cluster_near_duplicates(members, predicate)
    with candidates, clusters:
        duplicates = _find_duplicate_positions(
            with_cluster_root(candidates.rows.drop("line"), clusters)
        )
    return _drop_lines(docs, duplicates, removed_column)


def _lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line: ``doc``, ``position``, ``line`` and its hash, ``node``."""
    texts_df = docs.select(
        document_key().alias("doc"), F.make_valid_utf8("text").alias("text")
    )
    lines_df = texts_df.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    return lines_df.filter(F.ltrim("line", F.lit(_WHITESPACE_CHARS)) != "").withColumn(
        "node", F.xxhash64("line")
    )


def _compute_band_keys(lines_df: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each distinct line's ``node``, count (``copies``) and LSH band keys (``buckets``).

    As in one-permutation hashing, shingles are hashed into bins. Each bin keeps ``band_rows``
    minima, so a shingle updates only those. Each minimum is reduced to a few bits, as in b-bit
    MinHash. A band takes one minimum each from consecutive bins, skipping the empty bins of short
    or repetitive lines with few distinct shingles. The bands of such a line are highly correlated
    and tend to miss together, so the line gets several independently seeded signatures, one per
    row.
    """
    bands = range(similarity.bands)
    rows = range(similarity.band_rows)
    shingle_bytes = 2 * similarity.shingle_chars
    distinct_df = lines_df.groupBy("node").agg(
        F.count("*").alias("copies"),
        F.encode(F.first("line"), "UTF-16LE").alias("wide"),
    )
    last_offset = f"greatest(length(wide) - {shingle_bytes - 1}, 1)"

    def count_shingles_sql(end: int | str) -> str:
        hashes_sql = f"transform(sequence(1, {end}, 2), at -> xxhash64(substring(wide, at, {shingle_bytes})))"
        return f"size(array_distinct({hashes_sql}))"

    prefix_end = 2 * _INITIAL_WINDOWS
    prefix_meets_target = f"{last_offset} > {prefix_end} AND {count_shingles_sql(prefix_end)} > {_TARGET_SHINGLE_COUNT}"
    meets_target = f"{similarity.proven_shingles()} > {_TARGET_SHINGLE_COUNT} OR ({prefix_meets_target})"
    required_seeds = f"least({_TARGET_SHINGLE_COUNT} DIV {count_shingles_sql(last_offset)} + 1, {_MAX_DRAWS})"
    # Wrap the line in a single-element array so it is read once, not copied for every window.
    num_seeds = (
        f"transform(array(wide), wide -> if({meets_target}, 1, {required_seeds}))[0]"
    )
    shingles_df = (
        distinct_df.selectExpr("*", f"explode(sequence(1, int({num_seeds}))) AS draw")
        .selectExpr("*", f"explode(sequence(1, {last_offset}, 2)) AS at")
        .selectExpr(
            "node",
            "copies",
            "draw",
            f"xxhash64(draw, substring(wide, at, {shingle_bytes})) hash",
        )
    )
    # The hashes are random, so XOR masks with different high bits give independent orderings.
    masks = ((row << 64) // len(rows) - (1 << 63) for row in rows)
    minima = (f"xxhash64(min(hash ^ {mask}L))" for mask in masks)
    # Encode the seed in the bin ID, since each extra grouping column adds a per-shingle cost.
    bin_id = F.expr(
        f"shiftright((draw * 65536 + (hash & 65535)) * {len(bands)}, 16) AS part"
    )
    # Both aggregations reuse the partitioning by node, so shingles are never shuffled.
    bins_df = shingles_df.groupBy("node", "copies", bin_id).agg(
        _splice_bits(minima).alias("minima")
    )
    ordered_bins = (
        F.expr(f"max(if(part % {len(bands)} = {band}, minima, -1))") for band in bands
    )
    non_empty_bins = F.array_remove(F.array(*ordered_bins), -1).alias("parts")
    signatures_df = bins_df.groupBy(
        "node", "copies", F.expr(f"part DIV {len(bands)}")
    ).agg(non_empty_bins)
    band_keys = (
        _splice_bits(f"parts[{band + row} % size(parts)]" for row in rows)
        for band in bands
    )
    return signatures_df.select(
        "node", "copies", F.array_distinct(F.array(*band_keys)).alias("buckets")
    )


def _splice_bits(values: Iterable[str]) -> Column:
    """Combine one bit range from each value into a non-negative long, lowest bits first."""
    values = list(values)
    width = 63 // len(values)
    fields = (
        f"({value} & {(1 << width) - 1 << width * i}L)"
        for i, value in enumerate(values)
    )
    return F.expr(" | ".join(fields))


def _find_candidate_lines(
    lines_df: DataFrame, signatures_df: DataFrame, members_df: DataFrame
) -> Staged:
    """Locate lines with an exact duplicate or an LSH candidate; only the latter keep their text."""
    exact_duplicates_df = signatures_df.filter("copies > 1").select(
        "node", F.lit(False).alias("is_candidate")
    )
    flagged_df = exact_duplicates_df.union(members_df.select("node", F.lit(True)))
    with Staged(
        flagged_df.groupBy("node").agg(F.max("is_candidate").alias("is_candidate"))
    ) as nodes:
        matched_df = lookup_join(lines_df, nodes.rows, ["node"], size=nodes.size)
        text = F.when(F.col("is_candidate"), F.col("line")).alias("line")
        return Staged(matched_df.select("doc", "position", "node", text))


def _find_duplicate_positions(occurrences_df: DataFrame) -> Staged:
    """Return the line ``positions`` to drop per ``doc``: all but the first line of each cluster."""
    first_df = occurrences_df.groupBy("root").agg(
        F.min(F.struct("doc", "position")).alias("first")
    )
    retained_df = first_df.selectExpr("first.doc", "first.position AS kept")
    combined_df = occurrences_df.select("doc", "position").unionByName(
        retained_df, allowMissingColumns=True
    )
    duplicate_positions = F.sort_array(
        F.array_except(F.collect_set("position"), F.collect_set("kept"))
    )
    return Staged(
        combined_df.groupBy("doc")
        .agg(duplicate_positions.alias("positions"))
        .filter("size(positions) > 0")
    )


def _drop_lines(docs: DataFrame, duplicates: Staged, removed_column: str) -> DataFrame:
    join_key = unique_column_name("_doc", docs)
    # Count lines rather than documents to bound the broadcast size in bytes.
    num_removed = duplicates.rows.selectExpr(
        "coalesce(sum(size(positions)), 0)"
    ).first()[0]
    keyed_df = docs.drop(removed_column).withColumn(join_key, document_key())
    joined_df = lookup_join(
        keyed_df,
        duplicates.rows.toDF(join_key, removed_column),
        [join_key],
        "left",
        num_removed,
    )

    def rebuild_text(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_column
        )
        return F.array_join(
            F.transform(retained_positions, lambda position: F.get(lines, position)),
            "\n",
        )

    # A single-element array ensures the text is split once, even if a later filter inlines this.
    deduped_text = F.transform(
        F.array(F.split(F.make_valid_utf8("text"), "\n")), rebuild_text
    )[0]
    text = F.when(F.isnotnull(removed_column), deduped_text).otherwise(F.col("text"))
    return joined_df.withColumns(
        {"text": text, removed_column: F.coalesce(removed_column, F.array())}
    ).drop(join_key)
