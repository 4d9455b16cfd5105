"""Token ids of documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from eventstate.llm.workers import map_texts, lengths_to_offsets

WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_CHARS = 64
_CHUNK_TYPE = pa.struct(
    {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Each document's token ids, closed by ``end_id``, in pieces of at most ``capacity``.

    Only a longer document is cut, and only its first piece can be short. A row has ``doc_id``,
    ``piece`` (from 0), ``start``, ``length`` and the ``ids`` as little-endian 32-bit numbers. A
    null or empty text is just ``end_id``. Every input row is cut by itself, whatever its id; its
    other columns are left out. ``tokenizer_path`` is a ``tokenizers`` file, read once and shipped.
    """
    definition = Path(tokenizer_path).read_bytes()

    def cut(ids: np.ndarray) -> list[tuple]:
        closed = np.append(ids, end_id).astype("<u4")
        bounds = pairwise([0, *reversed(range(len(closed), 0, -capacity))])
        return [
            (n, at, end - at, closed[at:end].tobytes())
            for n, (at, end) in enumerate(bounds)
        ]

    def pieces(texts: pa.Array) -> pa.Array:
        ids = _encoder(definition).ids(
            texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        )
        return pa.array(map(cut, ids), pa.list_(_CHUNK_TYPE))

    kind = "array<struct<piece: int, start: long, length: long, ids: binary>>"
    return docs.select("doc_id", F.inline_outer(map_texts(docs, pieces, kind)))


class CachedWordEncoder:
    """Encodes texts word by word, and each of the last ``CACHED_WORDS`` words only once.

    Given UTF-8 bytes, ``may_cut`` says for each gap between two whether the tokens on its sides
    are independent. A word is what lies between such gaps; ``encode`` gives the ids of many.
    """

    def __init__(
        self,
        may_cut: Callable[[np.ndarray], np.ndarray],
        encode: Callable[[list[str]], Iterable[list[int]]],
    ):
        self._may_cut = may_cut
        self._encode = encode
        self._known: dict[str, bytes] = {}

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        bounds = lengths_to_offsets([len(text) for text in texts])
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[1:-1] = self._may_cut(np.frombuffer(data, np.uint8))
        is_cut[bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = pa.LargeStringArray.from_buffers(
            len(cuts) - 1, *map(pa.py_buffer, (cuts, data))
        )
        words = words.dictionary_encode()
        distinct = self._packed_ids(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        _, offsets, packed = (
            pa.array(distinct, pa.large_binary()).take(words.indices).buffers()
        )
        ends = np.frombuffer(offsets, np.int64)[np.searchsorted(cuts, bounds)] // 4
        ids = np.frombuffer(packed, np.int32, ends[-1])
        return [ids[start:end] for start, end in pairwise(ends)]

    def _packed_ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > WORD_CACHE_SIZE:
            self._known.clear()
        packed = list(map(self._known.get, words))
        missing = [at for at, ids in enumerate(packed) if ids is None]
        for at, ids in zip(
            missing, self._encode([words[at] for at in missing]), strict=True
        ):
            packed[at] = array("i", ids).tobytes()
            if len(words[at]) <= MAX_CACHED_WORD_CHARS:
                self._known[words[at]] = packed[at]
        return packed


@lru_cache(maxsize=1)
def _encoder(definition: bytes) -> CachedWordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[str]) -> Iterable[list[int]]:
        for some in batched(words, 1024):
            encodings = tokenizer.encode_batch_fast(
                list(some), add_special_tokens=False
            )
            yield from (encoding.ids for encoding in encodings)

    return CachedWordEncoder(
        (
            _find_word_boundaries
            if _supports_word_splitting(tokenizer)
            else lambda _: False
        ),
        encode,
    )


def _supports_word_splitting(tokenizer: Tokenizer) -> bool:
    """Whether it is a plain byte-level tokenizer, no token of which spans :func:`_word_ends`."""
    splitter = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and not any(
            token.rstrip or token.single_word or re.search(r"[\s.,]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Gaps between a visible character and white space, or a letter and a stop or comma."""
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)  # U+00C0 to U+07FF
    is_letter = (before | 0x20 >= ord("a")) & (before | 0x20 <= ord("z"))
    spaced = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    return spaced | is_letter & ((after == ord(".")) | (after == ord(",")))
