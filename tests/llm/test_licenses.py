"""Tests for license detection rules, using handwritten notices."""

import random
import re

import pyarrow.parquet as pq
import pytest

from aerostrata.llm import queries
from aerostrata.llm.licenses import Scanner, parse_rules, scan_licenses, standard_rules
from tests.llm.support import (
    arrow_documents,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)

SCANNER = Scanner(standard_rules())
NOTICES = {
    "Released under the MIT Licence.": ["mit"],
    "Ich gehe mit Lizenz zum Angeln, license to thrill.": [],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "see http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Lesser General Public License, version 2": ["lgpl-2.0"],
    "the GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl-2.0-or-later"
    ],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "all-rights-reserved",
    ],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "This is not licensed under the GPL.": [],
    "Tous droits réservés": ["all-rights-reserved"],
}


def scan_labels(scanner: Scanner, text: str) -> list[str]:
    return [
        label for _, _, label, _, base in scanner.scan(text.encode())[1] if not base
    ]


@pytest.mark.parametrize("notice", NOTICES)
def test_most_specific_rule_takes_precedence(notice):
    assert scan_labels(SCANNER, notice) == NOTICES[notice]


def test_resolves_priority_containment_and_ties():
    low_priority_rules = parse_rules(
        "long: a b c\ninner: b c\ntwin: a b c\nside: c d\nhidden: e f", 1, 0.5
    )
    scanner = Scanner(low_priority_rules + parse_rules("top: f", 2, 0.9))

    assert scan_labels(scanner, "a b c d e f b c") == ["long", "side", "top", "inner"]


def test_keywords_include_only_required_words():
    (rule,) = parse_rules("x: the (new |old )?open [ab] terms? of (use|sale) act", 1, 1)

    assert rule.keywords == {b"the", b"of", b"act"}
    assert len(standard_rules()) > 250
    with pytest.raises(ValueError, match="groups"):
        parse_rules("x: this one|that one", 1, 1)


def test_base_phrases_match_brute_force(spark, tmp_path):
    fragments = [
        "MIT",
        "mit license",
        "Apache_",
        "license",
        "licence",
        "general public",
        "é",
        "2",
    ]
    fragments += ["not licensed under", " ", " ", " ", "\n", "-", "\x7f", " "]
    rows = [
        (i, "".join(random.Random(i).choices(fragments, k=i % 90))) for i in range(400)
    ]
    rows += [(400, "General Public License, " * 20_000), (401, None)]
    pq.write_table(arrow_documents(rows), tmp_path / "documents.parquet")
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }

    results_by_id = {
        row.doc_id: row for row in queries.license_scan(spark, str(tmp_path)).collect()
    }

    for doc_id, text in rows:
        lowercase_text = (text or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_text)
        matches = {
            pos: label
            for label, phrase in phrases.items()
            for pos in range(len(words))
            if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        row, expected_labels = results_by_id[doc_id], set(matches.values())
        assert row[1:6] == (
            len(words),
            len(matches),
            *match_bounds,
            ",".join(sorted(expected_labels)),
        )
        assert expected_labels <= set(row.labels.split(",")) and (
            0 < row.score <= 1
        ) == bool(row.labels)


def test_edge_case_rows_pass_through(spark):
    results = scan_licenses(
        with_clashing_columns(documents(spark, make_edge_case_rows()))
    ).collect()

    assert [row.licenses.detections for row in results] == [[]] * len(
        make_edge_case_rows()
    )
    assert_extra_columns_preserved(results, "licenses")
    assert scan_licenses(documents(spark, [])).collect() == []
