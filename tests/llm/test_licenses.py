"""Test license notice detection against a naive word search, and SPDX expression evaluation.

The notices and tags in these texts are synthetic; none of them applies to this file.
"""

import re

import pytest

from hearthline.llm import queries
from hearthline.llm.license_terms import (
    LicenseCategory,
    evaluate_spdx_expression,
    to_postfix,
)
from hearthline.llm.licenses import scan_licenses
from tests.llm.corpora import documents, lower, read_table_rows
from tests.support import collect_sorted_rows

BASE = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
TAG = "SPDX-License-Identifier"


def test_base_notices_match_naive_search(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.license_findings(spark, corpus_dir).collect()
    }
    for doc in read_table_rows(corpus_dir):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(doc["text"]))
        matches = {
            start: label
            for phrase, label in BASE.items()
            for start in range(len(words))
            if words[start : start + phrase.count(" ") + 1] == phrase.split()
        }
        row, labels = rows_by_id.pop(doc["doc_id"]), sorted(set(matches.values()))
        position_range = (min(matches, default=None), max(matches, default=None))
        assert row[1:6] == (len(words), len(matches), *position_range, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert not rows_by_id


def test_tags_and_notices_determine_license_category(spark):
    cases = [
        (None, [], None, 0.0),
        ("émit license, mit licensed, mit\xa0license", [], None, 0.0),
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc"], "restricted", 0.8),
        ("the GNU Lesser General\n * Public License", ["lgpl"], "weak_copyleft", 0.8),
        ("MIT License. All rights reserved.", ["mit", "proprietary"], "reserved", 0.8),
        (
            f"é /* {TAG}: (GPL-2.0+ OR MIT) */\nor else",
            ["gpl", "mit"],
            "permissive",
            1.0,
        ),
        (f"{TAG}: MIT {TAG}: GPL-3.0-or-later", ["gpl", "mit"], "copyleft", 1.0),
        (f"{TAG}: MIT AND\nISC", ["unknown"], "unknown", 0.3),
        (TAG, ["unknown"], "unknown", 0.3),
    ]
    findings_df = scan_licenses(
        documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    actual = collect_sorted_rows(findings_df, "doc_id", "labels", "terms", "score")
    assert actual == [(n, *case[1:]) for n, case in enumerate(cases)]


def test_reports_all_match_positions_in_long_duplicate_rows(spark):
    rows = [(None, "mit license " * 20_000)] * 2
    positions = collect_sorted_rows(
        scan_licenses(documents(spark, rows)), "doc_id", "matches.word"
    )
    assert positions == [(None, list(range(0, 40_000, 2)))] * 2


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("A or B AND C with D or (E or F) and G") == (
        "a b c d with and or e f or g and or".split()
    )


@pytest.mark.parametrize(
    ("expression", "terms"),
    [
        ("MIT OR GPL-3.0-only AND CC-BY-NC-SA-4.0", LicenseCategory.PERMISSIVE),
        ("(MIT OR GPL-3.0-only) AND CC-BY-NC-SA-4.0", LicenseCategory.RESTRICTED),
        (
            "GPL-2.0 WITH Classpath-exception-2.0 AND Apache-2.0",
            LicenseCategory.WEAK_COPYLEFT,
        ),
        ("LicenseRef-own AND MIT -->", LicenseCategory.UNKNOWN),
        ("MITNFA", LicenseCategory.UNKNOWN),
        pytest.param(
            "(" * 5000 + "CC0-1.0" + ")" * 5000,
            LicenseCategory.PUBLIC_DOMAIN,
            id="deep",
        ),
    ],
)
def test_evaluates_spdx_expressions(expression, terms):
    assert evaluate_spdx_expression(expression).terms == terms


@pytest.mark.parametrize(
    "text", ["", "OR MIT", "(MIT", "MIT AND ()", "(A OR B) WITH C"]
)
def test_rejects_malformed_spdx_expressions(text):
    with pytest.raises(ValueError):
        evaluate_spdx_expression(text)
