"""Tests for the licence scan on held-out wording. All notices and copyright holders are synthetic."""

import random

import pytest

from latelane.llm import licenses
from tests.llm.support import documents, random_text
from tests.support import assert_rows, executed_plan, read_rows

HELD_OUT = {
    "Tidewidget is released under the MIT license; see the file COPYING.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and "
    "associated documentation\n# files (the 'Software'), to deal in the Software without restriction.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "(c) 2031 Acme Gears, licensed under the Apache License 2.0": "Apache",
    "The tool is distributed under the BSD 2-Clause license.": "BSD",
    "This plugin is licensed under the GNU General Public License version 2 or later.": "GPL",
    "Our parser is licensed under the GNU Lesser General Public License 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Files here are licensed under the Mozilla Public License 1.1.": "MPL",
    "Photo by a visitor, licensed under CC BY 2.0.": "CC-BY",
    "This map is licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 3.0 License.": "CC-BY-NC",
    "The cartoon is LICENSED UNDER CC BY-ND 2.5.": "CC-BY-ND",
    "This work is dedicated to the public domain by its maker.": "public-domain",
    "© 2031 Acme Gears. All Rights Reserved": "proprietary",
    "Er kommt mit dem Rad.": None,
    "Her fishing license was released by the public office.": None,
    "The rights of tenants are a general concern.": None,
    "An Apache helicopter flew under the bridge.": None,
    "This theme is licensed under the Eclipse Public License.": None,
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.LicenseModel.fit(licenses.generate_notice_examples(spark))


def families(model, docs):
    return {
        row.doc_id: row.families
        for row in licenses.aggregate_by_document(docs, model.scan(docs)).collect()
    }


def test_classifies_held_out_notices(spark, model):
    actual = families(model, documents(spark, enumerate(HELD_OUT)))
    assert {
        text: next(iter(actual[doc_id]), None) for doc_id, text in enumerate(HELD_OUT)
    } == HELD_OUT


def test_informal_mention_is_predicted_but_not_confirmed(spark, model):
    [finding] = model.scan(
        documents(spark, [(1, "I would pick the GNU Affero one, the AGPL.")])
    ).collect()
    assert (finding.family, finding.confirmed) == ("AGPL", False)


def test_probabilities_are_calibrated_on_unseen_examples(spark, model):
    unseen = (
        licenses.generate_notice_examples(spark, 48)
        .subtract(licenses.generate_notice_examples(spark))
        .collect()
    )
    findings = model.scan(
        documents(spark, enumerate(row.text for row in unseen)), min_probability=0
    ).collect()
    accuracy = sum(row.family == unseen[row.doc_id].family for row in findings) / len(
        findings
    )
    assert accuracy > 0.95
    assert sum(row.probability for row in findings) / len(findings) == pytest.approx(
        accuracy, abs=0.03
    )


def test_handles_edge_case_rows(spark, model):
    notice = "Released under the MIT License."
    long_text = f"{random_text(random.Random(1), 200_000)}.\nAll rights reserved.\r\n\r\n{notice}"
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n"),
        (4, long_text),
        (5, notice),
        (5, notice),
        (None, notice),
    ]
    docs = documents(
        spark, rows, clashing="family words grams paragraph weights probability"
    )
    findings = model.scan(docs).collect()
    expected = [(4, 1, "proprietary"), (4, 2, "MIT"), (5, 0, "MIT"), (None, 0, "MIT")]
    assert_rows((row[:3] for row in findings), expected)
    assert (
        len({round(row.probability, 9) for row in findings if row.family == "MIT"}) == 1
    )
    assert families(model, docs) == {
        1: [],
        2: [],
        3: [],
        4: ["MIT", "proprietary"],
        5: ["MIT"],
        None: ["MIT"],
    }
    assert families(model, documents(spark, [])) == {}


def test_scans_sample_entirely_in_jvm(spark, model, sample):
    family_by_phrase = {
        "Apache Lic": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU G": "GPL",
        "MIT L": "MIT",
        "All righ": "proprietary",
    }
    expected = {
        row["doc_id"]: [
            family
            for phrase, family in family_by_phrase.items()
            if phrase in row["text"]
        ]
        for row in read_rows(sample, "documents")
    }
    docs = spark.read.parquet(f"{sample}/documents.parquet")
    actual = families(model, docs)
    # Allow a few mismatches because some notices are corrupted in near-duplicate documents.
    assert (
        sum(actual[doc_id] != labels for doc_id, labels in expected.items())
        <= 2
        < sum(map(len, expected.values()))
    )
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "UDF", "RDD")
        if keyword in executed_plan(model.scan(docs))
    ]
