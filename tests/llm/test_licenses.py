"""Test that the license classifier identifies held-out notices and rejects hard negatives."""

import re

import pytest

from reelrank.llm.licenses import UNKNOWN_LICENSE, fit_license_model, scan_licenses
from reelrank.llm.tables import read_table
from tests.llm.corpus import make_edge_case_documents, generate_prose
from tests.support import get_physical_plan

# Synthetic examples; none appears in the training set.
HELD_OUT_EXAMPLES = {
    "The library is released under the MIT licence, see the file.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this "
    'software and associated documentation\n# files (the "Software"), to deal in it': "MIT",
    "LICENSED | UNDER | THE | APACHE | LICENSE, | VERSION | 2.0": "Apache",
    "Our tool is distributed under the terms of the GNU General Public License v3.": "GPL",
    "This library is free software; you can redistribute it and/or\nmodify it under the terms of "
    "the GNU Lesser General Public\nLicense as published by the Free Software Foundation.": "LGPL",
    "The server code is available under the GNU Affero General Public License v3": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": "BSD",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": "CC-BY-SA",
    "Photo by Ann, licensed under CC BY 2.0.": "CC-BY",
    "These pictures are licensed under CC BY-NC 3.0": "CC-BY-NC",
    "Copyright 2020 Example Ltd. All Rights Reserved.": "proprietary",
    "My fishing license expired, so the trout was released.": UNKNOWN_LICENSE,
    "Er kommt mit dem Rad und mit Gepäck.": UNKNOWN_LICENSE,
    "We reserved a table and talked about voting rights.": UNKNOWN_LICENSE,
    "Apache helicopters flew under the bridge.": UNKNOWN_LICENSE,
    "The general said that the public may use the software.": UNKNOWN_LICENSE,
    "Licensed under the Lighthouse Keepers License.": UNKNOWN_LICENSE,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(spark)


def test_classifies_held_out_notices_at_end_of_document(model, documents):
    rows = [
        (n, f"{generate_prose(n, 200)}\n{notice}")
        for n, notice in enumerate(HELD_OUT_EXAMPLES)
    ]
    results = scan_licenses(documents(rows), model).orderBy("doc_id").collect()
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (row.license for row in results), strict=True))
        == HELD_OUT_EXAMPLES
    )
    for notice in (notice for row in results for notice in row.notices):
        assert 0 < notice.probability <= 1 - notice.unknown_probability <= 1


def test_classifies_paragraphs_independently_and_finds_no_notices_in_edge_cases(
    model, documents
):
    multi_license_text = (
        "Released under the MIT License.\nPlain words\n\nAll rights reserved."
    )
    rows = [
        (1, multi_license_text),
        (1, multi_license_text),
        (None, multi_license_text),
        *make_edge_case_documents(),
    ]
    results = scan_licenses(documents(rows), model).collect()
    notices = sorted(
        [(n.paragraph, n.family, n.confirmed) for n in row.notices] for row in results
    )
    expected = [(0, "MIT", True), (2, "proprietary", True)]
    assert notices == [[]] * len(make_edge_case_documents()) + [expected] * 3
    assert scan_licenses(documents([]), model).isEmpty()


def test_prediction_without_similar_template_is_unconfirmed(model, documents):
    fragment = "We argued about the Mozilla Public License"
    (row,) = scan_licenses(documents([(1, fragment)]), model).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("MPL", False)
    ]
    assert row.license == UNKNOWN_LICENSE


def test_scans_sample_documents_without_python_udfs(model, spark, small_folder):
    sample_df = read_table(spark, small_folder, "documents")
    licenses_df = scan_licenses(sample_df, model)
    for row in licenses_df.join(sample_df, "doc_id").collect():
        has_notice = re.search(
            r"(?i)(licensed|released)\W+under|rights\W+reserved", row.text
        )
        assert (row.license != UNKNOWN_LICENSE) == bool(has_notice)
    assert not re.search("Python|Arrow|Pandas|RDD", get_physical_plan(licenses_df))
