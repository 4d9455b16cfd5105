"""Document fingerprints that keep every shingle hash below a fixed share of the hash range.

Unlike a sketch of a fixed size, such a *scaled* sketch grows with its text, and a shingle is kept
or not wherever it stands. So a sketch of several texts is the union of theirs, and the share of a
short text that lies in a huge one can be read from the two. Only built-in functions are used.

A text with a few shingles may have none below the threshold. It keeps its lowest hash all the same,
or it would look like a copy of every other such text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventstate.llm.documents import tokenize_words
from eventstate.operators.joins import lookup_join

SHINGLE_WORDS = 5
SCALE = 8
_HASH_RANGE = 1 << 63


def sketch(
    text: Column, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE
) -> Column:
    """The ascending distinct hashes, in the lowest ``1 / scale`` of their range, of all shingles.

    Words are lower-cased runs of letters and digits. A text with fewer words than a shingle, or
    with nothing but symbols, is one shingle. Only a null, empty or blank text has an empty sketch.
    """
    if min(shingle_words, scale) < 1:
        raise ValueError("The shingle length and the scale must be positive")

    def of_words(words: Column) -> Column:
        def shingle_hash(start: Column) -> Column:
            return _hash(F.slice(words, start, shingle_words))

        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        )
        hashes = F.when(F.size(words) > 0, F.transform(starts, shingle_hash))
        return hashes.when(text.rlike(r"\S"), F.array(_hash(text))).otherwise(F.array())

    return rescale(
        _evaluate_once(
            F.transform(tokenize_words(text), lambda w: F.xxhash64(w)), of_words
        ),
        scale,
    )


def rescale(hashes: Column, scale: int) -> Column:
    """The sketch as it would be at a larger ``scale``."""

    def kept(every: Column) -> Column:
        below = F.filter(every, lambda value: value <= (_HASH_RANGE - 1) // scale)
        return F.sort_array(
            F.array_union(below, F.array_compact(F.array(F.array_min(every))))
        )

    return _evaluate_once(hashes, kept)


def merge(one: Column, other: Column) -> Column:
    """The sketch of the shingles of both. Until rescaled, it keeps the lowest hash of each."""
    return F.sort_array(F.array_union(one, other))


def as_text(hashes: Column) -> Column:
    """A sketch as 16 hex digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too.

    An empty ``part`` shows nothing: it gives 1 if ``whole`` is empty as well, and otherwise 0.
    """
    share = F.try_divide(F.size(F.array_intersect(part, whole)), F.size(part))
    return F.coalesce(share, (F.size(whole) == 0).cast("double"))


def estimate_jaccard(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity; 1 for equal sketches, empty ones included."""
    share = F.try_divide(
        F.size(F.array_intersect(one, other)), F.size(F.array_union(one, other))
    )
    return F.coalesce(share, F.lit(1.0))


def merge_all(sketched: DataFrame, *group: str) -> DataFrame:
    """The merged ``sketch`` of each group or of all rows, as one row per ``hash``.

    As rows, it can be as large as a corpus. Null is a group like any other.
    """
    return sketched.select(*group, F.explode("sketch").alias("hash")).distinct()


def estimate_containment(sketched: DataFrame, merged: DataFrame) -> DataFrame:
    """For each ``doc_id``, the ``containment`` of its ``sketch`` in one from :func:`merge_all`.

    Rows that share an id, also a null one, are pooled. An empty sketch has containment 0.
    """
    hashes = sketched.select("doc_id", F.explode_outer("sketch").alias("hash"))
    known = merged.select("hash", F.lit(True).alias("is_known")).distinct()
    share = F.coalesce(F.try_divide(F.count("is_known"), F.count("hash")), F.lit(0.0))
    found = lookup_join(hashes, known, ["hash"], "left")
    return found.groupBy("doc_id").agg(share.alias("containment"))


def _hash(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 1)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``. As the one element of an array, it is computed once, not once per use."""
    return F.transform(F.array(value), use)[0]
