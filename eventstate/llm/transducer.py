"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

The model compiles to a cascade:

1. the *normaliser*, a deterministic longest-match rewriter;
2. the *pieces*, a character trie whose final states emit a piece and return to the start state;
3. the *byte fallback*, an arc from the start state for any out-of-vocabulary character;
4. for a BPE model, a *merge order* acceptor whose state is the last emitted piece.

A unigram piece's weight is its negative log-probability. BPE scores are ranks and cannot be summed
meaningfully. However, a sequence is the BPE encoding if and only if merging preserves every pair
of adjacent pieces, so the acceptor assigns weight zero to those transitions and infinity to all
others. In both cases, the encoding is the shortest path through the input composed with the
cascade. States are built lazily.

A user-defined piece, such as a turn marker, passes through the normaliser unchanged and is always
emitted as a single token. Overlaps are resolved by leftmost-longest match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from heapq import heappop, heappush
from itertools import batched, pairwise
from math import inf

import numpy as np
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

SPACE_MARK = "▁"
_TERMINAL_KEY = ""
_PieceType = ModelProto.SentencePiece


class Normaliser:
    """Apply a model's character and whitespace normalisation. The output uses plain spaces."""

    def __init__(self, model: ModelProto):
        self._spec = model.normalizer_spec
        self._rules: dict[str, str] = {}
        if self._spec.precompiled_charsmap:
            normaliser = SentencePieceNormalizer(model_proto=model.SerializeToString())
            self._rules = dict(normaliser.decompile())
        self._longest = max(map(len, self._rules), default=1)
        # A character that cannot continue any rule resets the rewriter to its start state.
        continuation = _char_class_pattern(
            char for source in self._rules for char in source[1:]
        )
        single_char = _char_class_pattern(
            source for source in self._rules if len(source) == 1
        )
        user_defined = _longest_match_pattern(
            p.piece for p in model.pieces if p.type == _PieceType.USER_DEFINED
        )
        self._stretches = re.compile(
            f"({user_defined})|.?{continuation}+|{single_char}", re.DOTALL
        )

    def __call__(self, text: str) -> str:
        is_empty = not text
        if self._rules:
            text = self._stretches.sub(self._rewrite, text)
        if self._spec.remove_extra_whitespaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(" " + SPACE_MARK)
            is_empty = not text
        prefix = " " if self._spec.add_dummy_prefix and not is_empty else ""
        return prefix + text.replace(SPACE_MARK, " ")

    def _rewrite(self, match: re.Match) -> str:
        if match[1]:
            return match[1]
        segment, start, output = match[0], 0, []
        while start < len(segment):
            source = segment[start : start + self._longest]
            while len(source) > 1 and source not in self._rules:
                source = source[:-1]
            output.append(self._rules.get(source, source))
            start += len(source)
        return "".join(output)


class PieceTransducer:
    """The cascade for a unigram or BPE model with byte fallback."""

    def __init__(self, model_bytes: bytes):
        model = _validate_model(ModelProto.FromString(model_bytes))
        self.normalise = Normaliser(model)
        self._is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._ids: dict[str, int] = {}
        self._costs: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._user_ids: dict[str, int] = {}
        # Decoding table: the inverse transducer has one state, with an arc per id that emits
        # these bytes.
        self.surfaces = [b""] * len(model.pieces)
        for piece_id, piece in enumerate(model.pieces):
            text = piece.piece.replace(SPACE_MARK, " ")
            if piece.type == _PieceType.NORMAL:
                self._ids[text], self._costs[text] = piece_id, -piece.score
                self.surfaces[piece_id] = text.encode()
            elif piece.type == _PieceType.USER_DEFINED:
                self._user_ids[text], self.surfaces[piece_id] = piece_id, text.encode()
            elif piece.type == _PieceType.BYTE:
                self.surfaces[piece_id] = bytes.fromhex(text[3:-1])
                self._byte_ids[self.surfaces[piece_id][0]] = piece_id
            elif piece.type == _PieceType.UNKNOWN:
                self.unknown_id = piece_id
                self.surfaces[piece_id] = model.trainer_spec.unk_surface.encode()
        # Ids whose leading space is the normaliser's dummy prefix when they start a text.
        has_prefix = model.normalizer_spec.add_dummy_prefix
        vocab = self._ids | self._user_ids
        self.spaced_ids = {
            i for text, i in vocab.items() if has_prefix and text[0] == " "
        }
        self._user_pieces = re.compile(f"({_longest_match_pattern(self._user_ids)})")

        self._start: dict = {}
        for text, cost in self._costs.items():
            state = self._start
            for char in text:
                state = state.setdefault(char, {})
            state[_TERMINAL_KEY] = 0.0 if self._is_bpe else cost
        self._fallback_weight = 0.0 if self._is_bpe else max(self._costs.values()) + 10
        self._may_follow = lru_cache(1 << 18)(self._survive_merging)

    def may_cut(self) -> np.ndarray:
        """Return a lookup table of the byte pairs between which normalised text can be split.

        A split is safe if every path passes through the start state between the two bytes.
        """
        table = np.ones((256, 256), bool)
        vocab = self._ids | self._user_ids
        table[:, 0x80:0xC0] = False
        for pair in {pair for text in vocab for pair in pairwise(text.encode())}:
            table[pair] = False
        return table

    def shortest_path(self, text: str) -> list[int]:
        """Return the token ids on the minimum-weight path through normalised text."""
        if not self._user_ids:
            return self._search(text)
        first, *rest = self._user_pieces.split(text)
        ids = self._search(first)
        for piece, segment in batched(rest, 2):
            ids += [self._user_ids[piece], *self._search(segment)]
        return ids

    def _search(self, text: str) -> list[int]:
        """The lightest path through a text without user-defined pieces, by Dijkstra's algorithm.

        A position is reached with only one last piece, since a prefix has only one BPE encoding.
        """
        backpointers, heap = {0: ""}, []
        weight, pos = 0.0, 0
        while pos < len(text):
            if text[pos] not in self._ids:
                heappush(heap, (weight + self._fallback_weight, -pos - 1, pos))
            state, end = self._start, pos
            while end < len(text) and (state := state.get(text[end])):
                end += 1
                if _TERMINAL_KEY in state:
                    heappush(heap, (weight + state[_TERMINAL_KEY], -end, pos))
            while pos in backpointers:
                weight, neg_end, start = heappop(heap)
                piece = text[start:-neg_end]
                if not self._is_bpe or self._may_follow(backpointers[start], piece):
                    pos = -neg_end
            backpointers[pos] = piece

        ids = []
        while piece := backpointers[pos]:
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            pos -= len(piece)
        return ids[::-1]

    def _survive_merging(self, prev_piece: str, piece: str) -> bool:
        """Check whether running BPE on two concatenated pieces yields the same two pieces."""
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            ranks = [
                self._costs.get(left + right, inf) for left, right in pairwise(symbols)
            ]
            if (best_rank := min(ranks)) == inf:
                break
            i = ranks.index(best_rank)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])


def _validate_model(model: ModelProto) -> ModelProto:
    spec = model.trainer_spec
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or not spec.byte_fallback
    ):
        raise ValueError(
            "Only unigram and BPE models with byte fallback can be compiled"
        )
    if spec.treat_whitespace_as_suffix or not model.normalizer_spec.escape_whitespaces:
        raise ValueError(
            "Only models that mark a space at the start of a piece can be compiled"
        )
    if any(piece.type == _PieceType.UNUSED for piece in model.pieces):
        raise ValueError("Models with unused pieces cannot be compiled")
    return model


def _longest_match_pattern(texts: Iterable[str]) -> str:
    return "|".join(map(re.escape, sorted(texts, key=len, reverse=True))) or "(?!)"


def _char_class_pattern(chars: Iterable[str]) -> str:
    unique_chars = "".join(sorted(set(chars)))
    return f"[{re.escape(unique_chars)}]" if unique_chars else r"[^\s\S]"
