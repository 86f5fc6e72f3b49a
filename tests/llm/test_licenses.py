"""Tests for license scanning against known notices and a brute-force scan of every rule at every word."""

import random
import re

import pytest

from tallyframe.llm.license_rules import BASE_PHRASES, RULES, LicenseRule
from tallyframe.llm.licenses import scan_licenses
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.texts import EDGE_CASE_TEXTS, alphanumeric_words, make_random_words

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache", "apache-2.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 3": [
        "gpl",
        "gpl-3.0",
    ],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU Affero General Public License": ["agpl"],
    "SPDX-License-Identifier: BSD-3-Clause OR GPL-2.0+": ["bsd-3-clause", "gpl-2.0"],
    "LGPLv2.1 or GPLv3": ["gpl-3.0", "lgpl-2.1"],
    "CC BY-NC-SA 4.0": ["cc-by", "cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-NoDerivatives": ["cc-by-nd"],
    "see https://www.gnu.org/licenses/lgpl.html": ["lgpl"],
    "Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this software": [
        "mit"
    ],
    "Tous droits réservés.": ["proprietary"],
    "Er kam mit Lizenz, cc bye, an apache helicopter, submit license": [],
}


def brute_force_license_scan(text):
    words, candidates = alphanumeric_words(text), []
    windows = [" ".join(words[pos : pos + 30]) + " " for pos in range(len(words))]
    compiled_rules = [
        (re.compile(f"(?:{rule.pattern}) "), rule)
        for rule in sorted(RULES, key=lambda rule: -rule.priority)
    ]
    for pos, window in enumerate(windows):
        matches = [
            (match, rule)
            for pattern, rule in compiled_rules
            if (match := pattern.match(window))
        ]
        candidates += [
            (pos, pos + m[0].count(" "), rule.label, rule.priority, rule.confidence)
            for m, rule in matches[:1]
        ]
    detections = [
        (start, stop, label, priority, confidence)
        for start, stop, label, priority, confidence in candidates
        if not any(
            (other_start < stop and start < other_stop and other_priority > priority)
            or (
                other_start < start
                and stop <= other_stop
                and other_priority == priority
            )
            for other_start, other_stop, _, other_priority, _ in candidates
        )
    ]
    base_matches = [
        (pos, label)
        for pos, window in enumerate(windows)
        for phrase, label in BASE_PHRASES.items()
        if window.startswith(phrase + " ")
    ]
    return (
        len(words),
        base_matches,
        detections,
        max((detection[-1] for detection in detections), default=0.0),
    )


def test_labels_known_license_notices(corpus):
    actual = scan_licenses(corpus(list(enumerate(NOTICES))))
    assert_rows_equal(actual.select("doc_id", "labels"), enumerate(NOTICES.values()))
    assert not any(
        keyword in get_physical_plan(actual)
        for keyword in ("Exchange", "Python", "Arrow", "Pandas")
    )


def test_keyword_prefilter_and_overlap_suppression_match_brute_force(corpus):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choice([*NOTICES, "gnu", "cc", "x y"]) for _ in range(12))
        for _ in range(20)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "cc by " * 100]),
        (0, texts[0]),
        (None, texts[1]),
    ]
    actual = scan_licenses(corpus(rows)).drop("labels")
    assert_rows_equal(
        actual, [(doc_id, *brute_force_license_scan(text)) for doc_id, text in rows]
    )


def test_priority_and_containment_with_custom_rules(corpus):
    rules = [
        LicenseRule("outer", "a b c", 1, 0.5),
        LicenseRule("inner", "b c", 1, 0.9),
        LicenseRule("strong", r"c \d", 2, 0.7),
    ]
    docs = corpus(
        [
            (1, "a b c"),
            (2, "b c"),
            (3, "a b c 7"),
            (4, " ".join(make_random_words(0, 100_000)) + " b c"),
        ]
    )
    actual = scan_licenses(docs, rules, {}).select("doc_id", "labels", "score")
    assert_rows_equal(
        actual,
        [
            (1, ["outer"], 0.5),
            (2, ["inner"], 0.9),
            (3, ["strong"], 0.7),
            (4, ["inner"], 0.9),
        ],
    )


def test_handles_empty_corpus_and_rejects_rule_without_keyword(corpus):
    assert_rows_equal(scan_licenses(corpus([])), [])
    with pytest.raises(ValueError, match="plain lower-case word"):
        scan_licenses(corpus([]), [LicenseRule("any", "licen[sc]e", 1, 0.5)])


def test_matches_forty_word_rules_and_phrases(corpus):
    words = [f"w{i}" for i in range(40)]
    rules = [
        LicenseRule("long", "w0 (?:[^ ]+ ){1,38}w39", 2, 0.9),
        LicenseRule("inner", "w38 w39", 1, 0.5),
    ]
    actual = scan_licenses(
        corpus([(1, " ".join(words))]), rules, {" ".join(words): "base"}
    )
    assert_rows_equal(actual.select("labels"), [(["base", "long"],)])


@pytest.mark.parametrize(
    ("pattern", "words"),
    [
        ("a", 1),
        ("a (?:b c|d)? ?e+", 4),
        (r"a (\d+\s(x )?){0,3}\p{L}+", 8),
        ("a .{2}[ -]\\(", 5),
    ],
)
def test_max_words_is_derived_from_rule_pattern(pattern, words):
    assert LicenseRule("any", pattern, 1, 0.5).max_words == words


@pytest.mark.parametrize("pattern", ["a .*", "a (?:b )+c", "a (b|c d){2,}"])
def test_rejects_rule_with_unbounded_word_count(corpus, pattern):
    with pytest.raises(ValueError, match="bounded number of words"):
        scan_licenses(corpus([]), [LicenseRule("any", pattern, 1, 0.5)])


def make_minimal_match(pattern):
    """Build a string matching ``pattern`` by dropping optional groups and taking each first alternative."""
    text = pattern.replace("[sc]", "s")
    while group := re.search(
        r"\(\?:([^()|]*)[^()]*\)(\?|\{0,\d+\})?(?:\{1,\d+\})?", text
    ):
        text = (
            text[: group.start()] + ("" if group[2] else group[1]) + text[group.end() :]
        )
    return text.replace("?", "")


def test_every_rule_labels_its_minimal_match(corpus):
    texts = [make_minimal_match(rule.pattern) for rule in RULES]
    assert all(
        re.fullmatch(rule.pattern, text)
        for rule, text in zip(RULES, texts, strict=True)
    )
    actual = scan_licenses(corpus(list(enumerate(texts)))).select(
        "doc_id", "detections.label"
    )
    assert_rows_equal(
        actual, [(doc_id, [rule.label]) for doc_id, rule in enumerate(RULES)]
    )
