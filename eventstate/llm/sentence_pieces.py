"""SentencePiece encoding and decoding for DataFrames, built on :mod:`.transducer`.

The model file is read once, shipped with the job and compiled once per Python worker.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstate.functions.columns import unique_column_name
from eventstate.llm.tokens import CachedWordEncoder
from eventstate.llm.transducer import PieceTransducer
from eventstate.llm.workers import map_texts, lengths_to_offsets, ship_library


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add each full text's ``piece_ids``, and ``round_trips``: whether they decode to that text.

    The round trip fails if normalisation changes the text or the text contains the model's
    whitespace marker. Empty text yields no ids, and null text yields nulls. Rows are encoded
    independently.
    """
    model = _read_model(model_path)

    def encode(texts: pa.Array) -> pa.Array:
        codec = _get_codec(model)
        ids = codec.encode(texts)
        fields = [ids, pc.equal(codec.decode(ids), texts)]
        return pa.StructArray.from_arrays(fields, ["piece_ids", "round_trips"])

    encoded_col = unique_column_name("_encoded", docs)
    return_type = "struct<piece_ids: array<int>, round_trips: boolean>"
    fields = {name: F.col(encoded_col)[name] for name in ("piece_ids", "round_trips")}
    return (
        docs.withColumn(encoded_col, map_texts(docs, encode, return_type))
        .withColumns(fields)
        .drop(encoded_col)
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column; a null list yields null.

    Control pieces produce no output, and null or out-of-vocabulary ids decode as the unknown piece.
    Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = _read_model(model_path)
    ship_library(df.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        return _get_codec(model).decode(ids)

    return df.withColumn("text", F.arrow_udf(decode, "string")("piece_ids"))


class _Codec:
    """Batch encoder and decoder that applies the transducer to Arrow arrays."""

    def __init__(self, model: bytes):
        self._machine = transducer = PieceTransducer(model)
        self._surfaces = pa.array(transducer.surfaces)
        can_split = transducer.may_cut().ravel()
        self._encoder = CachedWordEncoder(
            lambda data: can_split[data[:-1].astype(np.uint16) << 8 | data[1:]],
            lambda words: map(transducer.shortest_path, words),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [
            self._machine.normalise(text or "").encode() for text in texts.to_pylist()
        ]
        ids = self._encoder.ids(normalised)
        offsets = lengths_to_offsets([len(row_ids) for row_ids in ids]).astype(np.int32)
        flat_ids = np.concatenate([np.empty(0, np.int32), *ids])
        return pa.ListArray.from_arrays(offsets, flat_ids, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        transducer = self._machine
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0)
        ).astype(np.int32)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, transducer.unknown_id
        )
        surfaces = pa.ListArray.from_arrays(
            offsets, self._surfaces.take(ids), mask=id_lists.is_null()
        )
        texts = []
        for start, text_bytes in zip(
            offsets, pc.binary_join(surfaces, b"").to_pylist(), strict=False
        ):
            visible_ids = (
                piece_id for piece_id in ids[start:] if transducer.surfaces[piece_id]
            )
            if text_bytes and next(visible_ids) in transducer.spaced_ids:
                text_bytes = text_bytes[1:]
            texts.append(text_bytes if text_bytes is None else _decode_utf8(text_bytes))
        return pa.array(texts, pa.string())


@lru_cache(maxsize=1)
def _get_codec(model: bytes) -> _Codec:
    return _Codec(model)


def _read_model(path: str) -> bytes:
    """Read the model file and validate that it compiles."""
    model = Path(path).read_bytes()
    _get_codec(model)
    return model


def _decode_utf8(text_bytes: bytes) -> str:
    try:
        return text_bytes.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]", "\ufffd", text_bytes.decode(errors="surrogateescape")
        )
