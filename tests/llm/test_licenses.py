"""The licence classifier. The notices here are made up for the tests, and worded unlike its training examples."""

from __future__ import annotations

import textwrap

import pytest

from shoptrail.llm import queries
from shoptrail.llm.license_texts import LICENSE_NOTICES
from shoptrail.llm.licenses import scan_licenses, train_license_model
from tests.compare import executed_plan
from tests.llm.corpora import (
    collect_sorted_by_id,
    collect_and_check_edge_cases,
    make_empty_corpus,
    make_edge_case_df,
    generate_text,
    make_documents_df,
)

HELD_OUT = {
    "The widget library is made available under the MIT License.": "mit",
    "Copyright 2021 Example Corp. All rights reserved. Licensed under the MIT license.": "mit",
    "Everything here is offered under the Apache License 2.0.": "apache",
    "You may use it under a BSD 3-Clause license.": "bsd",
    "Our code is covered by the GNU General Public License, version 3 or later.": "gpl",
    "Linking is allowed under the GNU Lesser General Public License.": "lgpl",
    "The server is published under the GNU Affero General Public License v3.": "agpl",
    "Subject to the Mozilla Public License 2.0.": "mpl",
    "Photos are shared under CC BY 4.0.": "cc-by",
    "Articles may be reused under CC BY-SA 3.0.": "cc-by-sa",
    "THIS BOOK IS LICENSED UNDER CC BY-NC 2.5.": "cc-by-nc",
    "© 2019 Example Press, all rights reserved.": "proprietary",
    "He lost his fishing license under unclear circumstances.": "unknown",
    "Researchers at MIT released a new version.": "unknown",
    "The general public was not informed.": "unknown",
    "All tables are reserved.": "unknown",
    "Licensed under the Frobnicate Community Terms.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(make_edge_case_df(spark), variants=6)


def test_classifies_held_out_notices(spark, model):
    rows = collect_sorted_by_id(
        scan_licenses(make_documents_df(spark, HELD_OUT), model)
    )
    assert {row.text: row.license_family for row in rows} == HELD_OUT


def test_classifies_each_paragraph_regardless_of_position(spark, model):
    header = textwrap.fill(
        LICENSE_NOTICES["lgpl"][0], 60, initial_indent=" * ", subsequent_indent=" * "
    )
    body = [generate_text(30, seed) + "." for seed in range(3000)]
    (row,) = scan_licenses(
        make_documents_df(spark, ["\n".join(["All rights reserved.", *body, header])]),
        model,
    ).collect()
    assert (row.license_family, row.license_families) == (
        "lgpl",
        ["lgpl", "proprietary"],
    )
    assert [(finding.paragraph, finding.similarity) for finding in row.findings] == [
        (0, 1.0),
        (3001, 1.0),
    ]
    assert all(0.5 <= finding.probability <= 1 for finding in row.findings)


def test_prediction_requires_min_template_similarity(spark, model):
    scrambled_df = make_documents_df(spark, ["Licensed under the license MIT."])
    assert (
        scan_licenses(scrambled_df, model, min_similarity=0).first().license_family
        == "mit"
    )
    assert scan_licenses(scrambled_df, model).first().license_family == "unknown"


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_folder, model):
    plan = executed_plan(
        scan_licenses(queries.read_documents(spark, sample_folder), model)
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_sample_corpus_licenses_match_text_markers(spark, sample_folder):
    markers = {
        "apache": "Apache",
        "cc-by-nc": "BY-NC",
        "gpl": "GNU",
        "mit": "MIT License",
        "proprietary": "All rights",
    }
    scanned_df = queries.license_scan(spark, sample_folder).join(
        queries.read_documents(spark, sample_folder), "doc_id"
    )
    for row in scanned_df.collect():
        assert row.license_families == ",".join(
            family for family, marker in markers.items() if marker in row.text
        )


def test_edge_case_rows(spark, model):
    rows = collect_and_check_edge_cases(
        scan_licenses(make_edge_case_df(spark, "findings", "LICENSE_FAMILY"), model)
    )
    assert all(row[-3:] == ("unknown", [], []) for row in rows)


def test_training_on_empty_corpus_returns_usable_model(spark):
    model = train_license_model(make_empty_corpus(spark), variants=3)
    assert scan_licenses(make_empty_corpus(spark), model).collect() == []
    assert (
        scan_licenses(
            make_documents_df(spark, ["Licensed under the ISC License."]), model
        )
        .first()
        .license_family
        == "isc"
    )
