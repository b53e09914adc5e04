"""Tests for licence classification on notice wordings not seen in training. All documents are synthetic."""

import random
import re

import pytest

from courtside.llm.licences import licence_notices, scan_licences, train_licences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import get_final_plan, collect_sorted

NOTICES = {
    "Our tool is offered to you under the MIT License.": "MIT",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\n"
    "documentation files, to deal in the Software without restriction.": "MIT",
    "THIS LIBRARY IS DISTRIBUTED UNDER THE APACHE LICENSE, VERSION 2.0.": "Apache",
    "# SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "You can share it under the GNU General Public License, version 3.": "GPL",
    "You can share it under the GNU Lesser General Public License, version 3.": "LGPL",
    "Photos are available under CC BY-SA 4.0.": "CC-BY-SA",
    "Photos are available under CC BY-NC 4.0.": "CC-BY-NC",
    "© 2020 Example Press. All rights reserved.": "proprietary",
    "This font is licensed under the Frobnitz Community License.": "unknown",
    "Her brother studied at MIT and flew an Apache helicopter.": "none",
    "I renewed my driving license at the town hall.": "none",
    "Wir fahren mit dem Zug.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 30, "mit der und ka lo") for _ in range(100)),
    ]
    return train_licences(with_clashing_columns(documents(spark, enumerate(texts))))


def test_classifies_notices_by_family_without_false_positives(spark, model):
    filler = random_text(random.Random(1), 20)
    docs = documents(
        spark, enumerate(f"{filler}.\n{notice}\n\n{filler}." for notice in NOTICES)
    )
    scanned = scan_licences(docs, model)
    assert (
        dict(
            zip(
                NOTICES,
                (
                    licence
                    for _, licence in collect_sorted(scanned, "doc_id", "licence")
                ),
            )
        )
        == NOTICES
    )
    assert not re.search("Python|Pandas|InArrow", get_final_plan(scanned))


def test_finds_all_notices_in_long_document(spark, model):
    text = (
        "Released under the MIT License.\n"
        + "Kalo mi nu.\n" * 20_000
        + "Licensed under CC BY-NC 4.0."
    )
    docs = documents(spark, [(1, text)])
    assert collect_sorted(
        licence_notices(docs, model), "paragraph", "family", "text"
    ) == [
        (0, "MIT", "Released under the MIT License"),
        (20_001, "CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ]
    assert collect_sorted(scan_licences(docs, model), "families", "n_notices") == [
        (["CC-BY-NC", "MIT"], 2)
    ]


@pytest.mark.parametrize(
    "doubt", [{"templates": {"MIT": [["other", "words"]]}}, {"least_probability": 1.0}]
)
def test_prediction_must_match_template_and_meet_calibrated_threshold(
    spark, model, doubt
):
    assert 0 < model.least_probability < 1
    notices = licence_notices(
        documents(spark, [(1, "Released under the MIT License.")]),
        model._replace(**doubt),
    )
    assert collect_sorted(notices, "predicted", "family") == [("MIT", "unknown")]


def test_edge_case_rows_have_no_licence(spark, model):
    docs = with_clashing_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, None)])
    )
    assert (
        collect_sorted(scan_licences(docs, model).drop("doc_id"))
        == [("none", None, None, [], 0)] * docs.count()
    )


def test_training_and_scanning_handle_empty_input(spark):
    empty_docs = documents(spark, [])
    assert scan_licences(empty_docs, train_licences(empty_docs)).isEmpty()
