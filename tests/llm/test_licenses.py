"""Test license notice detection. The copyright holders in the notices are fictitious."""

import re

import pytest

from newsrisk.llm.license_rules import (
    FALLBACK_RULES,
    LICENSE_NAME_PATTERNS,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)
from newsrisk.llm.licenses import scan_licenses
from newsrisk.llm.queries import license_notices
from tests.helpers import get_physical_plan, table, collect_tuples
from tests.llm import brute_force
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, create_documents_df

BSD_START = """/* Copyright (c) 2020 Example Co. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation.
"""
ENDORSEMENT = """ * 3. The name of Example Co. may not be used to endorse or promote products
 *    derived from this software without specific prior written permission.
"""
WARRANTY_DISCLAIMER = """ * THIS SOFTWARE IS PROVIDED BY THE AUTHOR ``AS IS'' AND ANY WARRANTIES ARE DISCLAIMED.
 * IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY DAMAGES.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person obtaining a\n# copy of this software.\n"
MIT_CONDITION = "# The above copyright notice and this permission notice shall be included in all copies.\n"
GPL_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""
GFDL_NOTICE = """Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
Documentation License, Version 1.3 or any later version published by the Free Software Foundation."""
ZLIB_GRANT = "Permission is granted to anyone to use this software for any purpose, including commercial applications."
ZLIB_START = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
be held liable for any damages arising from the use of this software.
"""
BOOST = """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software,
subject to the following:
The copyright notices in the Software and this entire statement must be included in all copies.
"""

CASES = {
    "Released under the MIT License.": ["MIT"],
    "Some text\nRELEASED  UNDER THE MIT LICENCE\nmore text": ["MIT"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under the GPLv2 or later.": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1-only"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "Name: tool\nLicense: BSD-3-Clause": ["BSD-3-Clause"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0. It is short.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike licence.": ["CC-BY-SA"],
    "Shared under CC BY-SA 2.5.": ["CC-BY-SA-2.5"],
    "The contents of this file are subject to the Mozilla Public License Version 1.1.": [
        "MPL-1.1"
    ],
    "This program is made available under the terms of the Eclipse Public License v1.0.": [
        "EPL-1.0"
    ],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "# SPDX-License-Identifier: Artistic-2.0": ["Artistic-2.0"],
    "The film was released under artistic control of its cast.": [],
    "This license establishes the terms under which a given free software Package may be copied.": [
        "Artistic-2.0"
    ],
    GFDL_NOTICE: ["GFDL-1.3-or-later"],
    GFDL_NOTICE.replace("1.3 or any later version", "1.2"): ["GFDL-1.2-only"],
    ZLIB_START + ZLIB_GRANT: ["Zlib"],
    ZLIB_GRANT: [],
    BOOST + WARRANTY_DISCLAIMER: ["BSL-1.0"],
    "All rights reserved.": ["all-rights-reserved"],
    GPL_NOTICE: ["GPL-3.0-or-later"],
    GPL_NOTICE.replace(", either version 3", "; either version 2"): [
        "GPL-2.0-or-later"
    ],
    BSD_START + WARRANTY_DISCLAIMER: ["BSD-2-Clause"],
    BSD_START + ENDORSEMENT + WARRANTY_DISCLAIMER: ["BSD-3-Clause"],
    BSD_START
    + " * 3. Redistribution for profit is forbidden.\n"
    + WARRANTY_DISCLAIMER: ["all-rights-reserved"],
    MIT_GRANT + "Enjoy.\n" + MIT_CONDITION + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_CONDITION + MIT_GRANT: [],
    "This is not licensed under the MIT License.": [],
    "SPDX-License-Identifier: Apache-2.0 AND GPL-3.0-only": [
        "GPL-3.0-only",
        "Apache-2.0",
    ],
    "SPDX-License-Identifier: (MPL-2.0 OR GPL-2.0-only) AND GPL-3.0+": [
        "GPL-3.0-or-later",
        "GPL-2.0-only",
        "MPL-2.0",
    ],
    "SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
    "License: GPLv3+": ["GPL-3.0-or-later"],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "# SPDX-License-Identifier: MIT\nimport os": ["MIT"],
    "SPDX-License-Identifier: Unlicense": ["Unlicense"],
    "Dual licensed under MIT and GPL.": ["GPL", "MIT"],
    "This code isn't licensed under the MIT License.": [],
    "It may not be distributed under the GPL.": [],
    "The report was published under MIT supervision.": [],
    "Licensed under the GPL, see section 3.": ["GPL"],
    "Released under the BSD license.": ["BSD"],
    "She lost her driving licence at MIT. Human rights matter.": [],
    f"{LONG_TEXT}\nReleased under the MIT License.": ["MIT"],
}


@pytest.fixture(scope="module")
def found(spark) -> dict[str, list[str]]:
    rows = collect_tuples(
        scan_licenses(create_documents_df(spark, enumerate(CASES))),
        "doc_id",
        "licenses",
    )
    return {text: licenses for text, (_, licenses) in zip(CASES, rows, strict=True)}


@pytest.mark.parametrize("text", CASES, ids=lambda text: f"{text[:20]}...{len(text)}")
def test_detects_expected_licenses(found, text):
    assert found[text] == CASES[text] == brute_force.detect_licenses(text)


def test_rules_reference_only_known_sentence_ids():
    referenced_ids = {
        token.removesuffix("?")
        for rule in (*LICENSE_RULES, *FALLBACK_RULES)
        for token in rule.sentences.split()
    }
    known_ids = {
        *SENTENCE_PATTERNS,
        *(f"names-{name}" for name in LICENSE_NAME_PATTERNS),
        "or-later",
    }
    assert all(re.fullmatch(r"v\d\.\d", token) for token in referenced_ids - known_ids)


def test_handles_edge_case_rows(odd_docs, no_docs):
    assert collect_tuples(scan_licenses(odd_docs).drop("doc_id")) == [
        ([], [], None)
    ] * len(EDGE_CASE_ROWS)
    assert scan_licenses(no_docs).count() == 0


def test_scans_sample_data_without_python_udfs_or_shuffle(spark, data_dir):
    notices_df = license_notices(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(notices_df))
    expected_ids = {
        row["doc_id"]
        for row in table(data_dir, "documents")
        if re.search("icense|rights", row["text"])
    }
    assert {
        doc_id for (doc_id,) in collect_tuples(notices_df.dropna(), "doc_id")
    } == expected_ids
    expected_rows = [
        (row["doc_id"], ",".join(brute_force.detect_licenses(row["text"])))
        for row in table(data_dir, "documents")
    ]
    assert collect_tuples(notices_df, "doc_id", "licenses") == sorted(expected_rows)
