from __future__ import annotations

from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

from eventstate.llm.queries import PIECE_MODEL, read
from eventstate.llm.sentence_pieces import decode_pieces, encode_pieces
from eventstate.llm.tokens import resolve_tokenizer_path
from eventstate.llm.transducer import PieceTransducer
from eventstate.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)

TEXTS = st.text(
    st.sampled_from("  \nabehnst.,1é▁ﬁ\u0301¨Ａ") | st.characters(codec="utf-8")
)


def add_user_pieces(model: ModelProto) -> None:
    for text in ["<turn>", "<turn>>", "\n", "\n\n", "▁1", "1a", "ﬁ1", "ＡＡ"]:
        model.pieces.add(piece=text, type=ModelProto.SentencePiece.USER_DEFINED)


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(
    scope="module", params=["bpe", "normalising", "user-defined", "unigram"]
)
def both(request, model_path):
    """Return (variant, transducer, reference processor) for the model or a synthetic variant."""
    model = ModelProto.FromString(Path(model_path).read_bytes())
    if request.param in ("normalising", "user-defined"):
        rules = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_normalizer_spec()
        charsmap = NormalizerSpec.FromString(rules).precompiled_charsmap
        model.normalizer_spec.precompiled_charsmap = charsmap
        model.normalizer_spec.remove_extra_whitespaces = True
    if request.param == "user-defined":
        add_user_pieces(model)
    if request.param == "unigram":
        model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, Random(0)
        for piece in model.pieces:
            piece.score = -rng.randrange(256, 1024) / 64
    model_bytes = model.SerializeToString()
    return (
        request.param,
        PieceTransducer(model_bytes),
        SentencePieceProcessor(model_proto=model_bytes),
    )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(text=TEXTS)
def test_shortest_path_matches_sentencepiece_encoding(both, text):
    variant, transducer, reference = both
    actual = transducer.shortest_path(transducer.normalise(text))
    expected = reference.encode(text)
    if (
        variant == "unigram"
    ):  # Paths can tie: reordering the same pieces gives the same score.
        assert reference.decode(actual) == reference.decode(expected)
        assert sum(map(reference.get_score, actual)) == sum(
            map(reference.get_score, expected)
        )
    else:
        assert actual == expected


def test_encodes_and_decodes_dataframe(spark, data_dir, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    texts = [row.text for row in read(spark, data_dir, "documents").take(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " " * 1_001,
        "a" * 20_001,
        random_text(Random(1), 30_000),
    ]
    encoded = encode_pieces(
        with_colliding_columns(documents(spark, [(None, t) for t in texts])), model_path
    )
    rows = decode_pieces(encoded, model_path).collect()
    assert_colliding_columns_preserved(rows)
    for text, row in zip(texts, rows, strict=True):
        if text is None:
            assert row.piece_ids is row.text is row.round_trips is None
        else:
            assert row.piece_ids == reference.encode(text)
            assert (row.text, row.round_trips) == (
                text.replace("▁", " "),
                "▁" not in text,
            )


def test_user_defined_pieces_are_not_split_and_round_trip(spark, model_path, tmp_path):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    path = tmp_path / "own.model"
    add_user_pieces(model)
    path.write_bytes(model.SerializeToString())
    reference = SentencePieceProcessor(model_file=str(path))
    texts = ["<turn>", "a<turn>>b <turn><turn", "1a 1a1a", "one\n\n\ntwo\n", "ＡＡＡ"]
    rows = encode_pieces(documents(spark, enumerate(texts)), str(path)).collect()
    assert [row.piece_ids for row in rows] == list(map(reference.encode, texts))
    assert all(row.round_trips for row in rows)


def test_decodes_arbitrary_and_invalid_ids(spark, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    rng = Random(2)
    id_lists = [
        [rng.randrange(400) for _ in range(rng.randrange(6))] for _ in range(300)
    ]
    ids_df = create_dataframe(
        spark, zip([*id_lists, [None, -1, 10**6]]), "piece_ids array<int>"
    )
    texts = [row.text for row in decode_pieces(ids_df, model_path).collect()]
    assert texts == [reference.decode(ids) for ids in [*id_lists, [0, 0, 0]]]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "")]])
def test_empty_or_null_input_produces_no_pieces(spark, model_path, rows):
    actual = encode_pieces(documents(spark, rows), model_path).collect()
    assert [row.piece_ids or None for row in actual] == [None] * len(rows)


def test_rejects_model_without_byte_fallback(model_path):
    model = ModelProto.FromString(Path(model_path).read_bytes())
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        PieceTransducer(model.SerializeToString())
