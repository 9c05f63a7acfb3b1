"""Test license detection on known statements and against running every rule on every text."""

import random
import re

import pytest
from hypothesis import find
from hypothesis import strategies as st

from freshet.llm.license_rules import RULES, parse_rules
from freshet.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_text,
    uses_python_udf,
    with_clashing_columns,
)

LICENSE_STATEMENTS = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "Er kam mit dem Zug.": [],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa"],
    "under the GNU General Public License, version 3.": ["gpl-3.0"],
    "the GNU Lesser General Public\n * License v2.1": ["lgpl-2.1"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Copyright (c) 2020 Someone. ALL RIGHTS RESERVED.": ["copyright", "reserved"],
    "This photograph is not in the public domain.": ["not-public-domain"],
    "Dual: BSD 3-Clause License or GPLv3. Tous droits réservés": [
        "bsd-3-clause",
        "gpl-3.0",
        "reserved",
    ],
}


def reference_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_phrases(text: str | None) -> list[tuple[int, str]]:
    words = reference_words(text)
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def plain_detections(text: str) -> list[tuple]:
    normalized_text, spans = " ".join(reference_words(text)), []
    for priority, rule in enumerate(RULES):
        for match in re.finditer(
            rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", normalized_text
        ):
            start = normalized_text.count(" ", 0, match.start())
            spans.append((start, start + len(match[0].split(" ")), priority))

    def suppresses_by_containment(a: tuple, b: tuple) -> bool:
        return a[0] <= b[0] and b[1] <= a[1] and (a[:2] != b[:2] or a[2] < b[2])

    def suppresses_by_priority(a: tuple, b: tuple) -> bool:
        return a[0] < b[1] and b[0] < a[1] and a[2] < b[2]

    for suppresses in (suppresses_by_containment, suppresses_by_priority):
        spans = [b for b in spans if not any(suppresses(a, b) for a in spans)]
    return sorted(
        (start, end, RULES[n].label, RULES[n].confidence) for start, end, n in spans
    )


@pytest.fixture(scope="module")
def examples() -> list[str]:
    """Generate one matching text for each rule."""
    alphabet = "abcdefghijklmnopqrstuvwxyz0123456789 éêóú’©"
    strategies = (
        st.from_regex(rule.pattern, fullmatch=True, alphabet=alphabet) for rule in RULES
    )
    return [find(strategy, bool) for strategy in strategies]


def test_detects_known_license_statements(spark):
    scanned_df = scan_licenses(documents(spark, list(LICENSE_STATEMENTS)))
    assert collect_by_doc_id(scanned_df, "detections.label") == dict(
        enumerate(LICENSE_STATEMENTS.values())
    )
    assert not uses_python_udf(scanned_df)


def test_prefiltering_and_suppression_match_exhaustive_scan(spark, examples):
    rng = random.Random(1)
    mixed_texts = [
        " ".join(rng.sample(examples[n : n + 12], 5)) for n in range(len(examples) - 12)
    ]
    texts = [*examples, *(text.title().replace(" ", ", ") for text in mixed_texts)]
    detections = collect_by_doc_id(scan_licenses(documents(spark, texts)), "detections")
    assert detections == dict(enumerate(map(plain_detections, texts)))
    assert len(RULES) > 200 and all(detections[n] for n in range(len(examples)))


def test_containment_takes_precedence_over_priority(spark):
    rules = parse_rules(
        "inner; tag; b; b\nfirst; hint; c; c d\nwide; name; b; a b c\nsame; name; b; a b c\n"
    )
    scanned_df = scan_licenses(
        documents(spark, ["a b c", "a b c d", "b, b", "ab c"]), rules
    )
    labels = collect_by_doc_id(scanned_df, "detections.label")
    assert labels == {0: ["wide"], 1: ["first"], 2: ["inner", "inner"], 3: []}


def test_phrase_matching_handles_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC_BY cc cc-by\nby; écc by, cc by, cc byé, General\tPublic[License]",
        "all rİghts reserved, all rights reserved2",
        random_text(1, 100_000) + " all rights reserved" * 20_000,
    ]
    rows = [*enumerate(texts), (7, texts[7]), (None, "cc by")]
    scanned_df = scan_licenses(
        with_clashing_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    )
    actual = (
        scanned_df.select("doc_id", "n_words", "phrases").orderBy("doc_id").collect()
    )
    assert actual == [
        (doc_id, len(reference_words(text)), reference_phrases(text))
        for doc_id, text in [(None, "cc by"), *enumerate(texts)]
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
