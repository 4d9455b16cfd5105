from __future__ import annotations

from collections import defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventstate.llm.packing import (
    best_fit_decreasing,
    lower_bound,
    pack_sequences,
    assemble_sequences,
)
from eventstate.llm.queries import BYTE_TOKENIZER
from eventstate.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from eventstate.sources.tables import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    random_text,
    with_colliding_columns,
)


def optimal_sequence_count(lengths: list[int], capacity: int) -> int:
    """Brute-force the minimum sequence count; next-fit is optimal for some item order."""

    def count_next_fit_bins(order: tuple) -> int:
        count = remaining = 0
        for length in order:
            if length > remaining:
                count, remaining = count + 1, capacity
            remaining -= length
        return count

    return min(map(count_next_fit_bins, permutations(lengths)))


def count_sequences(rows: list, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(lengths=st.lists(st.integers(1, 30), max_size=6))
def test_optimum_is_between_lower_bound_and_best_fit_count(lengths):
    items_pdf = pd.DataFrame({"item": range(len(lengths)), "length": lengths})
    num_sequences = best_fit_decreasing(items_pdf, 30)["sequence_id"].nunique()
    assert (
        sum(lengths) / 30
        <= lower_bound(lengths, 30)
        <= optimal_sequence_count(lengths, 30)
        <= num_sequences
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound([34] * 100, 100) == 50
    assert lower_bound([80] * 10 + [25] * 8, 100) == 12


def test_exchanges_reduce_sequence_count_and_report_correct_partition_stats(any_spark):
    rng = Random(1)
    pieces = create_dataframe(
        any_spark, [(rng.randint(10, 70),) for _ in range(900)], "length long"
    )
    baseline, exchanged = (
        pack_sequences(pieces, 100, 60, exchanges).collect() for exchanges in (0, 2)
    )
    assert len(exchanged) == 900
    assert count_sequences(exchanged, 100) < count_sequences(baseline, 100)
    for partition in {row.partition for row in exchanged}:
        rows = [row for row in exchanged if row.partition == partition]
        expected_stats = count_sequences(rows, 100), lower_bound(
            [row.length for row in rows], 100
        )
        assert {(row.partition_sequences, row.partition_bound) for row in rows} == {
            expected_stats
        }


def test_rows_with_invalid_lengths_are_left_unassigned(spark):
    lengths = [None, -1, 0, 11, 10, 10, 5, 5, 5]
    rows = pack_sequences(
        with_colliding_columns(create_dataframe(spark, zip(lengths), "length int")), 10
    ).collect()
    assert_colliding_columns_preserved(rows)
    assert {row.length for row in rows if row.sequence_id is None} == {None, -1, 0, 11}
    assert (
        count_sequences([row for row in rows if row.sequence_id is not None], 10) == 4
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_chunks_match_full_text_tokenization(spark, name):
    rng = Random(2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    fragments = [*"  \n\r\t.,'sab1é\u00a0\u0085\u2003日", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, random_text(rng, 30_000)),
        (0, texts[0]),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids) % 16 or 16, len(ids) + 1, 16)
        for piece, end in enumerate(ends):
            start = max(end - 16, 0)
            content = np.array(ids[start:end], "<u4").tobytes()
            expected.append((doc_id, piece, start, end - start, content))
    docs = with_colliding_columns(documents(spark, rows))
    assert_rows(tokenize_and_chunk(docs, resolve_tokenizer_path(name), 16, 2), expected)


@pytest.mark.parametrize("texts", [[], [None], ["a b c", "d", None, "e f g h i j"]])
def test_assembled_sequences_contain_each_chunk_at_its_offset(spark, texts):
    pieces = tokenize_and_chunk(
        documents(spark, enumerate(texts)), resolve_tokenizer_path(BYTE_TOKENIZER), 4, 2
    )
    packed = pack_sequences(pieces, 4)
    contents = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    rows = packed.collect()
    assert {row.doc_id for row in rows} == set(range(len(texts)))
    assert all(
        contents[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )
