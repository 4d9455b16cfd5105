"""Word- and document-level language identification, with support for code-switched text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventstate.functions.columns import unique_column_name
from eventstate.llm.crf import WordCrf, WordBatch
from eventstate.llm.documents import document_sample_key
from eventstate.llm.workers import map_texts, lengths_to_offsets

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# A lexicon word must occur at least once per this many bytes of its language, so few words qualify.
LEXICON_SPACING = 200_000
_CHAINS = 192
_CHAIN_WORDS = 32
_SWITCH_CHANCE = 1 / 16
# Limit the batch size: tagging uses tens of bytes of memory per byte of text.
_SLICE_BYTES = 1 << 20
_SPAN_SCHEMA = "struct<start: int, end: int, lang: string>"
_PREDICTION_SCHEMA = (
    f"struct<lang_pred: string, score: double, spans: array<{_SPAN_SCHEMA}>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained CRF tagger and its mapping from label index to language."""

    languages: list[str]
    crf: WordCrf

    def tag(self, texts: pa.Array) -> pa.StructArray:
        words = WordBatch.of(texts.fill_null("").to_pylist())
        marginals = self.crf.marginals(words.spellings, words.counts)
        offsets = lengths_to_offsets(words.counts)
        has_words = words.counts > 0
        lang_codes = pa.array(self.languages)

        expected_counts = np.zeros((len(texts), len(lang_codes)))
        expected_counts[has_words] = np.add.reduceat(
            marginals, offsets[:-1][has_words], dtype=np.float64
        )
        lang_pred = lang_codes.take(
            pa.array(expected_counts.argmax(axis=1), mask=~has_words)
        )
        lang_pred = lang_pred.fill_null(UNDETERMINED)
        score = np.minimum(expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1)
        score[np.asarray(lang_pred) == UNDETERMINED] = 0

        labels = marginals.argmax(axis=1)
        span_bounds = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
        char_bounds = words.starts[span_bounds[:-1]], words.ends[span_bounds[1:] - 1]
        fields = [
            *(bound.astype(np.int32) for bound in char_bounds),
            lang_codes.take(labels[span_bounds[:-1]]),
        ]
        flat_spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        spans = pa.ListArray.from_arrays(
            np.searchsorted(span_bounds, offsets).astype(np.int32), flat_spans
        )
        return pa.StructArray.from_arrays(
            [lang_pred, score, spans], ["lang_pred", "score", "spans"]
        )


def train_language_model(
    docs: DataFrame,
    sample_docs: int = 500,
    excerpt_chars: int = 2_000,
    lexicon_words: int = 1_000,
    steps: int = 80,
) -> LanguageModel:
    """Train a tagger on ``text`` and ``lang``, skipping rows with a null in either or no letters.

    Each language's lexicon holds its top ``lexicon_words`` words that meet a minimum frequency over
    all documents. The CRF is fitted on a bounded sample: up to ``sample_docs`` excerpts of
    ``excerpt_chars`` characters per language. These are spliced into synthetic code-switched
    sequences so that transitions can be learned from document-level labels. Without training
    data, the model always predicts ``und``.
    """
    labelled_df = docs.select("doc_id", "text", F.col("lang").cast("string")).filter(
        F.isnotnull("lang") & F.col("text").rlike(r"\pL")
    )
    stats_df = labelled_df.groupBy("lang").agg(
        F.count("*"), F.sum(F.octet_length("text"))
    )
    totals = stats_df.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The documents have more than {MAX_LANGUAGES} values of lang")
    if not totals:
        return LanguageModel([UNDETERMINED], WordCrf([[]]))
    languages, doc_counts, byte_counts = map(list, zip(*totals, strict=True))

    def lookup_by_language(values: list[int]) -> Column:
        return F.map_from_arrays(F.lit(languages), F.lit(values))[F.col("lang")]

    sampled_df = labelled_df.filter(
        document_sample_key() <= 2 * sample_docs / lookup_by_language(doc_counts)
    )
    start = (
        F.pmod(
            F.hash("text"), F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
        )
        + 1
    )
    excerpt = F.make_valid_utf8(F.substring("text", start, excerpt_chars))
    excerpts = _leading(sampled_df, [document_sample_key()], sample_docs, excerpt)

    word = F.explode(F.regexp_extract_all("text", F.lit(r"[\pL\pM]+"), 0)).alias("word")
    counts_df = (
        labelled_df.select("lang", word)
        .groupBy("lang", F.lower("word").alias("word"))
        .count()
    )
    frequent_df = counts_df.filter(
        F.col("count") >= lookup_by_language(byte_counts) / LEXICON_SPACING
    )
    lexicons = _leading(
        frequent_df, [F.desc("count"), F.asc("word")], lexicon_words, F.col("word")
    )

    words = WordBatch.of(
        [text for language in languages for text in excerpts[language]]
    )
    sample_sizes = [len(excerpts[language]) for language in languages]
    batches = _sample_code_switched_sequences(
        words, np.repeat(np.arange(len(languages)), sample_sizes), steps
    )
    return LanguageModel(
        languages, WordCrf([lexicons[language] for language in languages]).fit(batches)
    )


def tag_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` columns, using the full text as the only input.

    ``lang_pred`` is the language with the highest expected fraction of words, with ties broken
    alphabetically, and ``score`` is that fraction. ``spans`` are runs of same-language words, as
    zero-based, end-exclusive code point offsets. Null text or text with no letters gets ``und``
    with score 0.
    """
    tags_col = unique_column_name("_tags", docs)
    tagged_df = docs.withColumn(
        tags_col, map_texts(docs, model.tag, _PREDICTION_SCHEMA, _SLICE_BYTES)
    )
    fields = {name: F.col(tags_col)[name] for name in ("lang_pred", "score", "spans")}
    return tagged_df.withColumns(fields).drop(tags_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unmodified, in which a known language scores at least ``min_score``.

    An untrained model cannot score text, so it only drops texts with no letters.
    """
    if model.languages == [UNDETERMINED]:
        return docs.filter(F.col("text").rlike(r"\pL"))
    score = map_texts(
        docs, lambda texts: model.tag(texts).field("score"), "double", _SLICE_BYTES
    )
    return docs.filter(score >= max(min_score, np.finfo(float).tiny))


def _leading(
    df: DataFrame, order_by: list[Column], limit: int, value: Column
) -> dict[str, list]:
    """Collect ``value`` from the top ``limit`` rows per language. Assumes bounded group sizes."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    top_df = df.withColumn("rank", rank).filter(F.col("rank") <= limit)
    values_by_language: dict[str, list] = defaultdict(list)
    for language, _, text in sorted(top_df.select("lang", "rank", value).collect()):
        values_by_language[language].append(text)
    return values_by_language


def _sample_code_switched_sequences(
    words: WordBatch, labels: np.ndarray, num_batches: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of labelled word sequences, read consecutively with occasional random jumps."""
    rng = np.random.default_rng(0)
    labels = np.repeat(labels, words.counts)
    batch_size = _CHAINS * _CHAIN_WORDS
    for _ in range(num_batches if len(labels) else 0):
        jumps = rng.integers(len(labels), size=batch_size) * (
            rng.random(batch_size) < _SWITCH_CHANCE
        )
        indices = np.cumsum(jumps + 1) % len(labels)
        yield words.spellings.take(indices), labels[indices].reshape(
            _CHAINS, _CHAIN_WORDS
        )
