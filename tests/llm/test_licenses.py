from __future__ import annotations

from random import Random

import numpy as np
import pytest

from eventstate.llm.license_templates import FAMILIES
from eventstate.llm.licenses import (
    calibrate,
    detect_document_licenses,
    scan_licenses,
    train_license_model,
)
from eventstate.llm.queries import read
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
)

# Synthetic test statements, worded differently from the templates. They do not grant any license.
LICENSE_STATEMENTS = {
    "This library comes to you under the MIT licence.": "MIT",
    "Our code is published under the Apache License 2.0, see below.": "Apache",
    "You may share it under the GNU General Public License v3 or later.": "GPL",
    "It is covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is offered under the GNU Affero General Public License.": "AGPL",
    "Photo: CC BY 4.0": "CC-BY",
    "Text and images are shared under CC BY-NC 4.0.": "CC-BY-NC",
    "Content is available under Creative Commons Attribution-ShareAlike 3.0.": "CC-BY-SA",
    "Copyright 2020 Nobody Ltd. ALL RIGHTS RESERVED": "proprietary",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that these conditions are met:": "BSD",
}
NON_MATCHING_TEXTS = [
    "Licensed under the Frobnitz License, Version 2.0.",
    "A fishing license is needed on the lake.",
    "She went to MIT and later worked on Apache Spark.",
    "Er kam mit dem Rad, und alle Plätze sind reserviert.",
]


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return train_license_model(read(spark, data_dir, "documents"))


def test_classifies_unseen_statements_without_false_positives(spark, model):
    texts = [*LICENSE_STATEMENTS, *NON_MATCHING_TEXTS, *EDGE_CASE_TEXTS]
    rows = detect_document_licenses(
        with_colliding_columns(documents(spark, enumerate(texts))), model
    ).collect()
    assert len(rows) == len(texts)
    actual = {texts[row.doc_id]: row.licenses for row in rows if row.licenses}
    assert actual == {text: [family] for text, family in LICENSE_STATEMENTS.items()}
    for finding in (finding for row in rows for finding in row.findings):
        assert 0 <= finding.unknown_probability <= finding.probability <= 1


def test_detects_all_families_in_paragraph_and_ignores_nested_matches(spark, model):
    # Synthetic test statements. They do not grant any license.
    expected = {
        "Dual licensed under the MIT License or the Apache License 2.0.": [
            "Apache",
            "MIT",
        ],
        "All rights reserved. Licensed under the Apache License 2.0.": [
            "Apache",
            "proprietary",
        ],
        "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-2.0": [
            "GPL",
            "MIT",
        ],
        "Text under CC BY 4.0, photos under CC BY-NC 4.0.": ["CC-BY", "CC-BY-NC"],
        "Text under CC BY-SA 4.0, photos under CC BY-NC 4.0.": ["CC-BY-NC", "CC-BY-SA"],
        "Text under CC BY-NC 4.0, photos under CC BY-NC 3.0.": ["CC-BY-NC"],
        f"{FAMILIES['LGPL'].notices[0]}. {FAMILIES['GPL'].notices[0]}.": [
            "GPL",
            "LGPL",
        ],
    }
    for name, family in FAMILIES.items():
        statements = (f"Licensed under {alias}" for alias in family.names)
        expected |= {text: [name] for text in (*statements, *family.notices)}
    texts = list(expected)
    rows = detect_document_licenses(documents(spark, enumerate(texts)), model).collect()
    assert {texts[row.doc_id]: row.licenses for row in rows} == expected


def test_detects_all_license_statements_in_corpus(spark, data_dir, model):
    family_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General Public License": "GPL",
    }
    family_by_phrase |= {"CC BY-NC": "CC-BY-NC", "All rights reserved": "proprietary"}
    docs = read(spark, data_dir, "documents")
    rows = detect_document_licenses(docs, model).join(docs, "doc_id").collect()
    assert any(row.licenses for row in rows)
    for row in rows:
        assert row.licenses == sorted(
            name for phrase, name in family_by_phrase.items() if phrase in row.text
        )


def test_scans_long_texts_fully_and_preserves_duplicate_rows(spark, model):
    text = f"All rights reserved.\n{random_text(Random(1), 100_000)} Released under the MIT License."
    rows = scan_licenses(documents(spark, [(None, text)] * 2), model).collect()
    assert [row[:3] for row in rows] == [(None, 0, "proprietary"), (None, 1, "MIT")] * 2


def test_training_and_detection_handle_empty_corpus(spark):
    empty_df = documents(spark, [])
    assert (
        detect_document_licenses(empty_df, train_license_model(empty_df)).collect()
        == []
    )


def test_calibration_corrects_overconfidence_and_unknown_class_bias():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4_000, 3))
    labels = (scores + rng.gumbel(size=scores.shape)).argmax(axis=1)
    assert calibrate(labels, 2 * scores - [1.5, 0, 0]) == pytest.approx(
        (2, 1.5), abs=0.4
    )
