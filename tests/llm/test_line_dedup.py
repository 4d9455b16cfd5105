from __future__ import annotations

from itertools import batched
from random import Random

import pytest
from pyspark.sql import functions as F

from eventstate.llm.line_dedup import LineSimilarity, dedup_lines
from eventstate.sources.tables import create_dataframe
from tests.comparing import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    brute_force_components,
    random_text,
    mutate_words,
    with_colliding_columns,
)


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def test_keeps_first_line_of_each_connected_component(tiled_spark):
    rng = Random(1)
    lines = [random_text(rng, 12) for _ in range(30)] + ["the same footer"] * 60
    for base_line in (random_text(rng, 40), random_text(rng, 30, "äö😀日本語αβγδ")):
        lines += [mutate_words(rng, base_line, rng.randint(0, 4)) for _ in range(40)]
    for _ in range(12):
        lines.append(mutate_words(rng, lines[-1], 1))
    rng.shuffle(lines)
    roots = brute_force_components(
        list(map(shingles, lines)), lambda a, b: jaccard(a, b) >= 0.8
    )
    starts = range(0, len(lines), 7)

    docs = documents(
        tiled_spark, [(start, "\n".join(lines[start : start + 7])) for start in starts]
    )
    for row in dedup_lines(docs, LineSimilarity(bands=24)).collect():
        line_indices = range(row.doc_id, min(row.doc_id + 7, len(lines)))
        assert row.removed_lines == [
            i - row.doc_id for i in line_indices if roots[i] != i
        ]
        assert row.text == "\n".join(lines[i] for i in line_indices if roots[i] == i)


def test_default_bands_find_pairs_just_above_the_threshold_and_none_below(spark):
    rng, above, below = Random(2), [], []
    while min(len(above), len(below)) < 600:
        line = random_text(rng, rng.randint(12, 80))
        variant = mutate_words(rng, line, rng.randint(1, 5))
        similarity = jaccard(shingles(line), shingles(variant))
        if 0.75 <= similarity < 0.85:
            (above if similarity >= 0.8 else below).append(f"{line}\n{variant}")
    rows = dedup_lines(documents(spark, enumerate(above + below))).collect()
    deduplicated_ids = [row.doc_id for row in rows if row.removed_lines]
    assert max(deduplicated_ids) < len(above)
    assert len(deduplicated_ids) >= 0.99 * len(above)


def test_bitmap_filter_has_no_false_negatives(spark):
    rng, similarity = Random(5), LineSimilarity()
    lines = []
    for num_words in [3, 10, 40, 200, 2_000] * 30:
        lines.append(random_text(rng, num_words, "abcdeéß日😀"))
        lines.append(
            mutate_words(rng, lines[-1], round(num_words * rng.uniform(0.03, 0.08)))
        )
    lines_df = create_dataframe(spark, enumerate(lines), "node long, line string")
    forms_df = lines_df.join(similarity.bitmaps(lines_df), "node").withColumn(
        "form", similarity.form()
    )
    is_similar = similarity.is_reached(
        F.min_by("form", "node"), F.max_by("form", "node")
    )
    actual_df = forms_df.groupBy(F.expr("node DIV 2")).agg(is_similar)
    expected = [jaccard(*map(shingles, pair)) >= 0.8 for pair in batched(lines, 2)]
    assert sorted(actual_df.collect()) == list(enumerate(expected))
    assert 30 < sum(expected) < 130


def test_detects_shortest_possible_near_duplicates(spark):
    rng = Random(4)
    lines = [
        random_text(rng, 9)[:length] for length in (11, 15, 19) for _ in range(200)
    ]
    texts = [f"{line}\n{line}{'123'[: (len(line) - 7) // 4]}" for line in lines]
    rows = dedup_lines(documents(spark, enumerate(texts))).collect()
    assert sum(row.removed_lines == [1] for row in rows) >= 0.99 * len(texts)


def test_detects_near_duplicates_of_long_repetitive_lines(spark):
    rng, texts = Random(6), []
    for period in (4, 8, 12) * 200:
        line = "".join(chr(rng.randrange(0x4E00, 0x9FA0)) for _ in range(period)) * 30
        variant = line + "123"[: period // 4]
        assert jaccard(shingles(line), shingles(variant)) == 0.8
        texts.append(f"{line}\n{variant}")
    rows = dedup_lines(documents(spark, enumerate(texts))).collect()
    assert sum(row.removed_lines == [1] for row in rows) >= 0.99 * len(texts)


@pytest.mark.parametrize("chars", [1, 3, 8, 100])
def test_shingle_lower_bound_holds_and_is_high_for_typical_lines(spark, chars):
    rng = Random(7)
    typical_lines = [random_text(rng, 30) for _ in range(50)]
    patterns = [random_text(rng, 60, "abcd日😀")[:period] for period in range(1, 90)]
    lines = typical_lines + patterns + [pattern * 20 for pattern in patterns]
    utf16_lines = [line.encode("utf-16-le") for line in lines]
    lines_df = create_dataframe(spark, zip(utf16_lines), "wide binary")
    lower_bounds = [
        row[0]
        for row in lines_df.selectExpr(
            LineSimilarity(chars).proven_shingles()
        ).collect()
    ]
    for line, bound in zip(utf16_lines, lower_bounds, strict=True):
        starts = range(0, max(len(line) - 2 * chars + 1, 1), 2)
        assert bound <= len({line[start : start + 2 * chars] for start in starts})
    assert chars != 8 or min(lower_bounds[: len(typical_lines)]) > 48


def test_handles_edge_case_rows(spark):
    long_line = random_text(Random(3), 60_000)
    cases = [
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "no id", "no id"),
        (20, "no id\n\n\nok\nok\n", "\n\nok\n"),
        (21, "twice\ntwice", "twice"),
        (21, "twice\ntwice", "twice"),
        (21, "ok\nsame id, other text", "same id, other text"),
        (22, long_line, long_line),
        (23, long_line + " and more", ""),
        (
            24,
            "abcdefghijk\nabcdefghijkl",
            "abcdefghijk",
        ),  # 4 of 5 shingles shared: Jaccard is exactly 0.8.
        (25, "row\n" * 50_000, "row\n"),
        (26, "-=" * 10 + "\n" + "-=" * 200_000, "-=" * 10),
    ]
    result = dedup_lines(
        with_colliding_columns(documents(spark, [case[:2] for case in cases]))
    )
    rows = result.filter("text IS NULL OR length(text) >= 0").collect()
    assert [(row.doc_id, row.text) for row in rows] == [case[::2] for case in cases]
    assert_colliding_columns_preserved(rows)
    assert "Python" not in physical_plan(result)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        LineSimilarity(threshold=0)
