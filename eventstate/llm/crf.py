"""A linear-chain conditional random field (CRF) over words, vectorized across sequences."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventstate.llm.workers import lengths_to_offsets

FEATURE_BITS = 18
MAX_NGRAM_LENGTH = 4
LEARNING_RATE = 0.1
WEIGHT_DECAY = 1e-5
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Sparse features as parallel arrays of word indices and feature ids.
Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, where a word is a run of letters and their combining marks."""

    spellings: pa.Array  # lowercased, UTF-32 encoded
    starts: np.ndarray  # code point offsets within each word's source text
    ends: np.ndarray
    counts: np.ndarray  # number of words per text

    @classmethod
    def of(cls, texts: Sequence[str]) -> WordBatch:
        to_lower, is_letter = _build_letter_tables()
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), "<u4"
        )
        lowercased = to_lower[code_points]
        boundaries = np.flatnonzero(np.diff(lowercased > 0)) + 1
        word_runs = 2 * np.flatnonzero(
            np.maximum.reduceat(is_letter[code_points], boundaries[::2])
        )
        buffers = [
            None,
            pa.py_buffer(4 * np.append(boundaries, len(code_points))),
            pa.py_buffer(lowercased),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries), buffers).take(
            word_runs
        )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        counts = np.diff(np.searchsorted(boundaries[word_runs], text_offsets))
        text_starts = np.repeat(text_offsets[:-1], counts)
        return cls(
            words,
            boundaries[word_runs] - text_starts,
            boundaries[word_runs + 1] - text_starts,
            counts,
        )


class WordCrf:
    """A word tagger using affix, character n-gram and lexicon features plus label transitions.

    There is one label per lexicon. The model size is fixed at ``2**FEATURE_BITS`` hashed feature
    weights per label.
    """

    def __init__(self, lexicons: Sequence[Sequence[str]]):
        self._lexicons = [WordBatch.of(lexicon).spellings for lexicon in lexicons]
        num_labels = len(lexicons)
        self.weights = np.zeros(
            (num_labels, (1 << FEATURE_BITS) + num_labels), np.float32
        )
        self.transitions = np.zeros((num_labels, num_labels), np.float32)

    def marginals(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal label probabilities for each word of the concatenated sequences."""
        encoded = words.dictionary_encode()
        scores = self._scores(
            self._features(encoded.dictionary), len(encoded.dictionary)
        )
        return forward_backward(scores[encoded.indices], lengths, self.transitions)[0]

    def fit(self, batches: Iterable[tuple[pa.Array, np.ndarray]]) -> WordCrf:
        """Maximize conditional likelihood with AdaGrad; batch labels have one row per sequence."""
        parameters = [self.weights, self.transitions]
        accumulators = [np.full_like(param, 1e-6) for param in parameters]
        for words, labels in batches:
            grads = self._gradients(words, labels)
            for param, accumulator, grad in zip(
                parameters, accumulators, grads, strict=True
            ):
                grad = grad / labels.size - WEIGHT_DECAY * param
                accumulator += grad**2
                param += LEARNING_RATE * grad / np.sqrt(accumulator)
        return self

    def _gradients(self, words: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the feature and transition gradients as observed minus expected counts."""
        encoded = words.dictionary_encode()
        word_indices, feature_ids = map(
            np.concatenate, zip(*self._features(encoded.dictionary), strict=True)
        )
        scores = self._scores([(word_indices, feature_ids)], len(encoded.dictionary))[
            encoded.indices
        ]
        lengths = np.full(len(labels), labels.shape[1])
        marginals, expected_transitions = forward_backward(
            scores, lengths, self.transitions
        )
        weight_grads = np.empty_like(self.weights)
        transition_grads = -expected_transitions
        for label, expected in enumerate(marginals.T):
            errors = np.bincount(encoded.indices, (labels.ravel() == label) - expected)
            weight_grads[label] = np.bincount(
                feature_ids, errors[word_indices], weight_grads.shape[1]
            )
        np.add.at(transition_grads, (labels[:, :-1], labels[:, 1:]), 1)
        return [weight_grads, transition_grads]

    def _scores(self, features: Iterable[Features], num_words: int) -> np.ndarray:
        """Compute emission scores per word and label, shifted so each word's maximum is zero."""
        scores = np.zeros((len(self.weights), num_words), np.float32)
        for word_indices, feature_ids in features:
            for label, weights in enumerate(self.weights):
                scores[label] += np.bincount(
                    word_indices, weights[feature_ids], num_words
                )
        return np.ascontiguousarray((scores - scores.max(axis=0)).T)

    def _features(self, words: pa.Array) -> Iterator[Features]:
        lengths = pc.binary_length(words).to_numpy() // 4
        offsets = lengths_to_offsets(lengths)
        code_points = np.frombuffer(words.buffers()[2], "<u4", offsets[-1])
        word_indices = np.repeat(np.arange(len(words)), lengths)
        char_positions = np.arange(len(code_points)) - offsets[word_indices]
        ngram_hashes = np.zeros(len(code_points), np.uint64)
        for size in range(1, MAX_NGRAM_LENGTH + 1):
            ngram_hashes = (
                np.roll(ngram_hashes, 1) + code_points
            ) * _FIBONACCI_HASH_MULTIPLIER
            eligible_words = np.flatnonzero(lengths >= size)
            ngram_ends = np.flatnonzero(char_positions >= size - 1)
            prefix_ends = offsets[eligible_words] + size - 1
            suffix_ends = offsets[eligible_words + 1] - 1
            for feature_type, ends in enumerate([ngram_ends, prefix_ends, suffix_ends]):
                hashed = (
                    ngram_hashes[ends] + np.uint64(feature_type)
                ) * _FIBONACCI_HASH_MULTIPLIER >> np.uint64(64 - FEATURE_BITS)
                yield word_indices[ends], hashed.view(np.int64)
        for label, lexicon in enumerate(self._lexicons):
            matches = np.flatnonzero(pc.is_in(words, lexicon))
            yield matches, np.full(len(matches), (1 << FEATURE_BITS) + label)


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label marginals and expected transition counts.

    ``scores`` holds the concatenated sequences, with each row's maximum near zero. Rows are
    reordered into time-major order, longest sequence first, so that a single matrix product
    advances every sequence by one step.
    """
    starts = lengths_to_offsets(lengths)[:-1][np.argsort(-lengths, kind="stable")]
    batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
    offsets = lengths_to_offsets(batch_sizes)
    position = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    order = starts[np.arange(len(scores)) - offsets[position]] + position
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in zip(
            *(offsets[shift:].tolist() for shift in range(3)), strict=False
        )
    ]

    factors = np.exp(transitions)
    ones = np.ones((len(transitions), 1), scores.dtype)
    beliefs = np.exp(scores[order])
    initial_beliefs = beliefs[: np.count_nonzero(lengths)]
    initial_beliefs /= initial_beliefs @ ones
    for previous, current in steps:
        forward = (beliefs[previous] @ factors) * beliefs[current]
        beliefs[current] = forward / (forward @ ones)
    # Backward pass: smooth each forward belief with evidence from the rest of its sequence.
    pair_weights = np.zeros_like(factors)
    for previous, current in reversed(steps):
        backward = beliefs[current] / (beliefs[previous] @ factors)
        pair_weights += beliefs[previous].T @ backward
        beliefs[previous] *= backward @ factors.T
    marginals = np.empty_like(beliefs)
    marginals[order] = beliefs
    return marginals, pair_weights * factors


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lowercase and is-letter lookup tables, indexed by code point.

    The lowercase table holds zero for anything that is not a letter or mark.
    """
    to_lower = np.zeros(sys.maxunicode + 1, "<u4")
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code_point, char in enumerate(map(chr, range(sys.maxunicode + 1))):
        if unicodedata.category(char)[0] in "LM":
            to_lower[code_point], is_letter[code_point] = (
                ord(char.lower()[0]),
                char.isalpha(),
            )
    return to_lower, is_letter
