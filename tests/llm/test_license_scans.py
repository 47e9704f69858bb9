"""Tests for license signature rules, keyword prefilters and the resolution of overlapping detections."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from caretally.llm.license_rules import TIERS, load_builtin_signatures, parse_signatures
from caretally.llm.license_scans import scan_licenses
from tests.llm.support import alphanumeric_words
from tests.support import get_executed_plan, collect_sorted_rows

LICENSES_BY_NOTICE = {
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "(cc) by": ["cc-by"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License v3.0, or GPLv2": ["agpl-3.0", "gpl-2.0"],
    "# SPDX-License-Identifier: MIT-0": ["mit-0"],
    "see http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "Released under the MIT License. All\n  rights -- RESERVED": ["mit", "reserved"],
    "This is not licensed under the Apache License 2.0": [],
    "Tous droits réservés.": ["reserved"],
    "Kaffee mit Milch, acc by, cc bye, écc by, all rights reservedé": [],
}


def resolve_reference_matches(text):
    normalized_text = " ".join(alphanumeric_words(text))
    detections = []
    for rule_index, rule in enumerate(load_builtin_signatures()):
        for match in re.finditer(
            rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized_text
        ):
            start = normalized_text.count(" ", 0, match.start())
            detections.append(
                (
                    start,
                    start + match[0].count(" ") + 1,
                    rule_index,
                    TIERS[rule.tier][0],
                )
            )

    def suppresses(other, current):
        if other[3] != current[3]:
            return (
                other[3] > current[3]
                and other[0] < current[1]
                and current[0] < other[1]
            )
        return (
            other[0] <= current[0]
            and current[1] <= other[1]
            and (other[:2] != current[:2] or other[2] < current[2])
        )

    return sorted(
        (*current[:3], any(suppresses(other, current) for other in detections))
        for current in detections
    )


def test_reports_most_specific_license(documents):
    scanned_df = scan_licenses(documents(LICENSES_BY_NOTICE))
    assert (
        dict(collect_sorted_rows(scanned_df, "text", "licenses")) == LICENSES_BY_NOTICE
    )
    assert scanned_df.where(
        "(score > 0) <> (size(licenses) > 0) OR score > 1"
    ).isEmpty()
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(scanned_df))


def test_prefilter_and_bounded_search_match_brute_force(documents):
    rng = random.Random(0)
    texts = [
        " ".join(
            rng.choices(
                [*LICENSES_BY_NOTICE, "gnu", "not covered by", "version 3"], k=12
            )
        )
        for _ in range(40)
    ]
    for text, detections in collect_sorted_rows(
        scan_licenses(documents(texts)), "text", "detections"
    ):
        assert [
            (d.start, d.end, d.number, d.suppressed) for d in detections
        ] == resolve_reference_matches(text)


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(st.data())
def test_every_match_contains_a_rule_keyword(data):
    for rule in load_builtin_signatures():
        match = data.draw(
            st.from_regex(rule.pattern.replace(r"\S+", "x"), fullmatch=True)
        )
        assert set(rule.keywords) & set(match.split()), rule


def test_supports_custom_rules(documents):
    rules = parse_signatures(
        "[name]\nhouse  house  house LICENSE\ntwin  house  house LICENSE"
    )
    assert collect_sorted_rows(
        scan_licenses(documents(["Our House Licence"]), rules), "licenses"
    ) == [(["house"],)]
    with pytest.raises(ValueError, match="none of the tiers"):
        parse_signatures("house  house  house LICENSE")
