from __future__ import annotations

from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from eventstate.llm.packing import assemble_sequences
from eventstate.llm.queries import BYTE_TOKENIZER, EOS_TOKEN_ID
from eventstate.llm.tokens import resolve_tokenizer_path
from eventstate.sources.scratch import Staged
from eventstate.sources.tables import create_dataframe
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    clean_texts = [random_text(rng, 100) for _ in range(9)] + [random_text(rng, 40_000)]
    rewrapped = clean_texts[0].replace(" ", "\n", 50)
    texts = {
        10: None,
        11: "1234 !?",
        12: clean_texts[1],
        13: f"{clean_texts[2]} x\nan ending",
        14: rewrapped,
    }
    texts |= dict(enumerate(clean_texts))
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, text and len(text))
        for doc_id, text in texts.items()
    ]
    docs = with_colliding_columns(create_dataframe(spark, [*rows, rows[-2]], SCHEMA))

    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{10, 11}, {12}, {14}], strict=False
    ):
        output_df = Staged(stage(spark, docs, str(tmp_path))).rows
        assert output_df.dtypes == docs.dtypes
        input_ids, output_ids = (
            {row.doc_id for row in df.collect()} for df in (docs, output_df)
        )
        assert input_ids - output_ids == dropped_ids
        docs = output_df
    final_rows = sorted(docs.collect(), key=lambda row: row.doc_id)
    assert [row.text for row in final_rows] == [*clean_texts, "an ending"]
    assert all(row.n_chars == len(row.text) for row in final_rows)
    assert_colliding_columns_preserved(final_rows)
    packed = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)).collect()
    assert {row.doc_id for row in packed} == output_ids


def test_last_stage_output_decodes_to_original_texts(spark, tmp_path):
    texts = [random_text(Random(num_words), num_words) for num_words in (5, 20, 900)]
    _, last_stage = corpus_pipeline.STAGES[-1]
    packed = last_stage(spark, documents(spark, enumerate(texts)), str(tmp_path))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    tokens_by_doc = [[] for _ in texts]
    for piece in sorted(packed.collect(), key=lambda row: row.piece):
        tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert [token_ids.pop() for token_ids in tokens_by_doc] == [EOS_TOKEN_ID] * len(
        texts
    )
    assert (
        Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER)).decode_batch(
            tokens_by_doc
        )
        == texts
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_dataframe(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
