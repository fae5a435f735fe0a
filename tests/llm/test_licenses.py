"""Test license detection on known notices and against brute-force rule matching."""

import random
import re

import pytest

from crestline.llm.license_rules import RULES, LicenseRule
from crestline.llm.licenses import SIGNATURE_WORDS, scan_licenses
from crestline.llm.queries import license_notices
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    numbered,
)

# These notices are test data only and do not grant any license.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "GNU General Public\nLicense, version 3": ["gpl-3.0"],
    "GNU General Public License as published by the Free Software Foundation; either version 2 of"
    " the License, or (at your option) any later version.": ["gpl-2.0-or-later"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "SPDX-License-Identifier: AGPL-3.0-only": ["agpl-3.0"],
    "SPDX-License-Identifier: MIT OR BSD-3-Clause": ["mit", "bsd-3-clause"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": [
        "cc-by-nc-sa"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font": [
        "ofl"
    ],
    "This file is not licensed under the MIT License.": ["disclaimed"],
    "Copyright (c) 2020 Ann. Tous droits réservés.": [
        "copyright",
        "all-rights-reserved",
    ],
    "Er kam mit Apache, aber ohne cc. Summit license, mit licenses.": [],
}


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def detect_licenses_brute_force(text):
    words = split_words(text)
    patterns = [re.compile(f"(?:{rule.pattern})(?![^ ])") for rule in RULES]
    matches = [
        (start, start + match[0].count(" ") + 1, rule_index)
        for start in range(len(words))
        for context in [" ".join(words[start : start + SIGNATURE_WORDS])]
        for rule_index, pattern in enumerate(patterns)
        if (match := pattern.match(context))
    ]

    def suppresses(a, b):
        priority_diff = RULES[a[2]].priority - RULES[b[2]].priority
        if priority_diff:
            return priority_diff > 0 and a[0] < b[1] and b[0] < a[1]
        return a[2] < b[2] if a[:2] == b[:2] else a[0] <= b[0] and b[1] <= a[1]

    return [
        (
            *match,
            rule.label,
            rule.confidence,
            rule.base,
            any(suppresses(m, match) for m in matches),
        )
        for match in sorted(matches)
        for rule in [RULES[match[2]]]
    ]


def test_each_notice_gets_its_most_specific_label(spark):
    result_df = scan_licenses(create_documents_df(spark, enumerate(NOTICES)))
    unsuppressed_df = result_df.selectExpr(
        "doc_id", "filter(detections, d -> NOT d.suppressed).label"
    )
    assert_rows_equal(unsuppressed_df, enumerate(NOTICES.values()))


def test_detections_and_suppression_match_brute_force(spark):
    rng = random.Random(8)
    phrases = [
        *NOTICES,
        *(re.sub(r"\(.*?\)\??|\[(.).*?\]", r"\1", r.pattern) for r in RULES),
    ]
    texts = numbered(
        [*(" ".join(rng.choices(phrases, k=8)) for _ in range(200)), *EDGE_CASE_TEXTS]
    )
    expected = [
        (id_, len(split_words(text)), detect_licenses_brute_force(text))
        for id_, text in texts.items()
    ]
    assert len({detection[2] for row in expected for detection in row[2]}) > 200
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, [*texts.items()] * 2)), expected
    )


def test_base_phrases_are_reported_even_when_suppressed(spark, tmp_path):
    long_text = "word " * 300_000 + "MIT_License"
    rows = [
        (1, "cc BY-SA, cc by; not licensed under the Apache License"),
        (2, long_text),
        (3, None),
    ]
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (1, 11, 3, 0, 9, "apache,cc-by", "apache,cc-by,cc-by-sa,disclaimed", 0.9),
        (2, 300_002, 1, 300_000, 300_000, "mit", "mit", 0.8),
        (3, 0, 0, None, None, "", "", 0.0),
    ]
    assert_rows_equal(license_notices(spark, str(tmp_path)), expected)


def test_rule_requires_literal_keyword():
    with pytest.raises(ValueError, match="literal word"):
        LicenseRule("gpl", "l?gpl", priority=1, confidence=0.5)
