"""Tests for licence detection on notices as they appear in real files."""

import re

from tallyband.llm import queries
from tallyband.llm.licence_rules import SENTENCE_PATTERNS
from tallyband.llm.licences import scan_licences
from tallyband.sources.tables import load_table
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import documents

BSD_GRANT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NAME = " * 3. Neither the name of Acme Inc. nor others may be used to endorse or promote\n * products derived from this software.\n"
MIT_PERMISSION_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software, to deal in it.\n\n"
MIT_CONDITION = "The above copyright notice and this permission notice shall be included in all copies.\n\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
GNU_NOTICE_TEMPLATE = """# you can redistribute it and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation; {}."""

CASES = [
    (
        "Copyright Acme. All rights reserved.\n"
        + BSD_GRANT
        + BSD_SOURCE
        + BSD_BINARY
        + BSD_NAME,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_GRANT + BSD_SOURCE.replace("1.", "-") + BSD_BINARY + WARRANTY_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (BSD_BINARY + BSD_SOURCE + BSD_GRANT, [], "unrecognised"),
    (MIT_PERMISSION_GRANT + MIT_CONDITION + WARRANTY_DISCLAIMER, ["MIT"], "permissive"),
    (MIT_PERMISSION_GRANT + WARRANTY_DISCLAIMER, ["MIT-0"], "permissive"),
    (MIT_PERMISSION_GRANT + "One. Two. Three. " + MIT_CONDITION, [], "unrecognised"),
    (
        GNU_NOTICE_TEMPLATE.format(
            "",
            "either version 2 of the License, or\n# (at your option) any later version",
        ),
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser ", "version 2.1"),
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    (
        "Distributed under GPLv3. Released under the MIT licence!",
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"], "permissive"),
    (
        "// SPDX-License-Identifier: GPL-3.0-or-later\nint main() {}",
        ["GPL-3.0-or-later"],
        "copyleft",
    ),
    (
        "This Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "a | b\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License",
        ["CC-BY-NC-SA-3.0"],
        "non-commercial",
    ),
    ("Released under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("Released under _MIT_.", ["MIT"], "permissive"),
    ("Distributed under the terms of the MPL 2.0.", ["MPL-2.0"], "copyleft"),
    ("Photo under CC BY-SA", ["CC-BY-SA"], "copyleft"),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public-domain",
    ),
    ("ALL RIGHTS\r\nRESERVED", [], "proprietary"),
    ("This file is not licensed under the MIT License.", [], "none"),
    (
        "They discussed the MIT License and got a driving licence under MIT supervision.",
        [],
        "none",
    ),
    (
        "Some words. " * 20_000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("", [], "none"),
    (None, [], "none"),
]

SAMPLE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
}


def test_detects_licences_from_ordered_sentences(spark):
    doc_ids = [None, 1, 1, *range(3, len(CASES))]
    result_df = scan_licences(
        documents(spark, [(doc_id, case[0]) for doc_id, case in zip(doc_ids, CASES)])
    )
    assert_same_rows(
        result_df.drop("sentences"),
        [(doc_id, *case[1:]) for doc_id, case in zip(doc_ids, CASES)],
    )
    assert scan_licences(documents(spark, [])).isEmpty()


def expand_minimal_phrases(pattern: str) -> set[str]:
    """Expand a regex into one phrase per combination of alternatives, omitting optional groups and lookarounds."""
    group_match = re.search(r"\((\?<?[!=])?([^()]*)\)(\?)?", pattern)
    if not group_match:
        return {pattern.replace("\\", "")}
    alternatives = (
        [""] if group_match[1] or group_match[3] else group_match[2].split("|")
    )
    prefix = pattern[: group_match.start()]
    suffix = pattern[group_match.end() :]
    return {
        phrase
        for alternative in alternatives
        for phrase in expand_minimal_phrases(prefix + alternative + suffix)
    }


def test_keyword_prefilter_accepts_all_known_sentences(spark, monkeypatch):
    notices = [
        (name, text)
        for name, pattern in SENTENCE_PATTERNS.items()
        for phrase in sorted(expand_minimal_phrases(pattern))
        for text in (phrase, phrase.upper().replace(" ", "_"))
    ]
    input_df = documents(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(notices)]
    )
    results = sorted(scan_licences(input_df).collect())
    assert [
        text
        for (name, text), row in zip(notices, results, strict=True)
        if name not in row.sentences
    ] == []
    monkeypatch.setattr("tallyband.llm.licences.CUES", "")
    assert sorted(scan_licences(input_df).collect()) == results


def test_query_detects_notices_in_sample_data(spark, medium_dir):
    rows = collect_sorted_rows(
        load_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            [licence for notice, licence in SAMPLE_NOTICES.items() if notice in text],
        )
        for doc_id, text in rows
    ]
    assert sum(bool(licences) for _, licences in expected) > 10
    assert_same_rows(
        queries.licence_scan(spark, medium_dir).select("doc_id", "licences"), expected
    )
