"""Test the licence classifier on held-out notices. The documents are synthetic."""

import textwrap

import pytest

from beatwatch.llm import licences, queries
from beatwatch.llm.licence_texts import TEMPLATES
from tests.llm.corpora import create_documents_df, make_edge_case_rows, generate_text

HELD_OUT = {
    "Copyright 2020 A. Writer. RELEASED UNDER THE MIT LICENCE, see the file COPYING.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it': "Apache",
    "Everything here is distributed under the BSD 3-Clause License, as before.": "BSD",
    "The tool is licensed under the GNU General Public License, version 2 or later.": "GPL",
    "Our code is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Photo by the author, licensed under CC BY 4.0": "CC-BY",
    "Content licensed under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "Lecture notes, licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "© 2021 Example Press — all rights reserved": "proprietary",
    "The shop is licensed under the rules of the county.": "unknown",
    "Released under the Imaginary License.": "unknown",
    "She studied at MIT, and the license for her patent is free of charge.": "unknown",
    "Human rights are not reserved for all who have money.": "unknown",
}


@pytest.fixture(scope="module")
def model(odd_docs):
    return licences.train_licence_model(odd_docs, max_background=300)


def test_classifies_held_out_notices_and_all_templates(spark, model):
    cases = HELD_OUT | {
        text: family for family, texts in TEMPLATES.items() for text in texts
    }
    texts = [
        f"{generate_text(i)}\n{notice}\n{generate_text(-i, 20)}"
        for i, notice in enumerate(cases)
    ]
    result_df = licences.scan_licences(
        create_documents_df(spark, enumerate(texts)), model
    ).orderBy("doc_id")
    assert dict(zip(cases, (row.licence for row in result_df.collect()))) == cases


def test_confirms_notice_wrapped_across_comment_lines(spark, model):
    families = ("MIT", "BSD", "GPL", "LGPL", "AGPL", "Apache", "MPL", "CC-BY-NC")
    cases = [
        (family, textwrap.indent(textwrap.fill(TEMPLATES[family][-1], width), prefix))
        for family in families
        for width, prefix in ((50, "# "), (72, " * "))
    ]
    cases.append(("unknown", textwrap.fill(" ".join(list(HELD_OUT)[-4:]), 60)))
    texts = [
        f"{generate_text(i)}\n{notice}\n\n{generate_text(-i, 20)}"
        for i, (_, notice) in enumerate(cases)
    ]
    docs = create_documents_df(spark, enumerate(texts))
    actual = licences.scan_licences(docs, model).orderBy("doc_id").collect()
    assert [row.licence for row in actual] == [family for family, _ in cases]
    single_line_notices_df = licences.find_notices(docs, model).filter("confirmed")
    assert single_line_notices_df.count() < len(families)


def test_partial_notice_is_predicted_but_not_confirmed(spark, model):
    text = "the GNU Affero General\nAll rights reserved.\n\nReleased under the MIT License."
    docs = create_documents_df(spark, [(1, text)])
    notices = licences.find_notices(docs, model).orderBy("paragraph").collect()
    assert [(row.paragraph, row.family, row.confirmed) for row in notices] == [
        (0, "AGPL", False),
        (1, "proprietary", True),
        (3, "MIT", True),
    ]
    assert all(0.8 < row.probability < 1 for row in notices[1:])
    row = licences.scan_licences(docs, model).first()
    assert (row.families, row.unconfirmed) == (["MIT", "proprietary"], ["AGPL"])


def test_detects_all_sample_notices_without_false_positives(spark, small_data, sample):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    result_df = queries.document_licences(spark, small_data)
    rows = result_df.join(sample("documents"), "doc_id").collect()
    assert len(rows) == sample("documents").count() and any(
        row.families for row in rows
    )
    for row in rows:
        assert row.families == [
            family for family, marker in markers.items() if marker in row.text
        ]


def test_detects_trailing_notice_in_edge_case_rows(spark, model, as_if_huge):
    rows = [
        (id, text and f"{text}\nAll rights reserved.")
        for id, text, _ in make_edge_case_rows()
    ]
    result_df = licences.scan_licences(create_documents_df(spark, rows), model).select(
        "doc_id", "licence"
    )
    expected = [(id, "proprietary" if text else "unknown") for id, text in rows]
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_empty_input_trains_model_and_returns_no_rows(no_docs):
    assert (
        licences.scan_licences(no_docs, licences.train_licence_model(no_docs)).collect()
        == []
    )
