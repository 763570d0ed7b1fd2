"""Tests for license detection on notices and abridged licenses. Copyright holders are fictional."""

import re

from starloom.llm.license_catalog import DEFAULT_CATALOG, LicenseCatalog, LicenseRule
from starloom.llm.licenses import scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_adds_columns,
    collect_by_doc_id,
    make_documents_df,
    make_long_text,
    get_executed_plan,
)

MIT_GRANT = """Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, to deal in it, subject to the following conditions:
#
"""
MIT_NOTICE = """# The above copyright notice and this permission notice shall be
# included in all copies.
"""
WARRANTY_DISCLAIMER = (
    '# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.\n'
)
BSD_CLAUSES = [
    "/* Copyright 1999 Example, Inc. All rights reserved.\n *\n",
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that these conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. All advertising materials mentioning features or use of this software must say so.\n",
    " * 4. No name may be used to endorse or promote products\n * derived from this software.\n",
]
GNU_NOTICE_TEMPLATE = """You can redistribute it under the terms of the GNU {}General Public License as
published by the Free Software Foundation; either version {} of the License, or (at
your option) any later version."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted"""
APACHE_HEADER = """    Apache License
  Version 2.0, January 2004

TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"""
LGPL_TITLE = "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\n"
VERBATIM_COPY_NOTICE = """Everyone is permitted to copy and distribute verbatim copies
of this license document, but changing it is not allowed."""

LICENSE_CASES = {
    "Words.\nReleased under the MIT License.": ["MIT"],
    "Licensed under the Apache Licence, Version 2.0.": ["Apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Shared under a Creative Commons Attribution-ShareAlike 3.0 licence": [
        "CC-BY-SA-3.0"
    ],
    "It is under CC-BY-NC-ND": ["CC-BY-NC-ND"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: MIT\nimport this or that": ["MIT"],
    "/* SPDX-License-Identifier: GPL-2.0+ */\nint main": ["GPL-2.0-or-later"],
    "# SPDX-License-Identifier: (MIT OR Apache-2.0) AND Zlib": [
        "MIT",
        "Apache-2.0",
        "Zlib",
    ],
    "SPDX-License-Identifier: GPL-2.0 WITH Some-exception OR MIT-0": [
        "GPL-2.0-only",
        "MIT-0",
    ],
    " or ISC\nSPDX-License-Identifier: 0BSD\nor MIT": ["0BSD"],
    "License: GPLv3": ["GPL-3.0-only"],
    "License: LGPLv2.1+": ["LGPL-2.1-or-later"],
    "This work is subject to CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Use is governed by the GPL v3.": ["GPL-3.0-only"],
    "Under the GNU Free Documentation License, Version 1.3 or any later": [
        "GFDL-1.3-or-later"
    ],
    APACHE_HEADER: ["Apache-2.0"],
    LGPL_TITLE + VERBATIM_COPY_NOTICE: ["LGPL-3.0-only"],
    LGPL_TITLE: [],
    "This is subject to the terms of the Mozilla Public\n * License, v. 2.0.": [
        "MPL-2.0"
    ],
    "ALL RIGHTS RESERVED\nCode under the MIT license": ["All-Rights-Reserved", "MIT"],
    "Under the MIT License. Again: under the MIT License.": ["MIT"],
    GNU_NOTICE_TEMPLATE.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    GNU_NOTICE_TEMPLATE.format("", "2"): ["GPL-2.0-or-later"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    ISC + ".": ["0BSD"],
    ISC
    + ", provided that the above copyright notice and this permission notice appear.": [
        "ISC"
    ],
    "".join(BSD_CLAUSES): ["BSD-4-Clause"],
    "".join(BSD_CLAUSES[:4] + BSD_CLAUSES[5:]): ["BSD-3-Clause"],
    "".join(BSD_CLAUSES[:4]): ["BSD-2-Clause"],
    "".join([*BSD_CLAUSES[1:3], "One. Two.\n", BSD_CLAUSES[3]]): ["BSD-2-Clause"],
    "".join([*BSD_CLAUSES[1:3], "One. Two. Three.\n", BSD_CLAUSES[3]]): [],
    "".join(reversed(BSD_CLAUSES[1:4])): [],
    "This is not released under the MIT License.": [],
    "The MIT License and the Apache License 2.0 were discussed under a tree.": [],
    "The cat under mit der Maus.": [],
}


def test_detects_expected_licenses(spark):
    actual = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, list(LICENSE_CASES))), "licenses"
    )
    assert dict(zip(LICENSE_CASES, actual)) == LICENSE_CASES


def test_selects_most_restrictive_license_and_lists_unused_sentences(spark):
    texts = [
        "Under the MIT License. Under CC BY-NC 4.0. Under CC BY-NC-SA 4.0. Under the LGPL.",
        MIT_NOTICE + MIT_GRANT,
    ]
    scanned = scan_licenses(make_documents_df(spark, texts))
    assert collect_by_doc_id(scanned, "license", "terms") == [
        ("CC-BY-NC-4.0", "non_commercial"),
        (None, None),
    ]
    assert collect_by_doc_id(scanned, "license_sentences")[1] == [
        "mit-notice",
        "mit-grant",
    ]


def test_edge_case_texts_have_no_license_and_long_text_is_fully_scanned(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "under\n" * 50_000,
        make_long_text() + " All rights reserved.",
    ]
    *edge_case_rows, long_text_row = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts)), "licenses", "license", "terms"
    )
    assert edge_case_rows == [([], None, None)] * (len(texts) - 1)
    assert long_text_row == (["All-Rights-Reserved"], "All-Rights-Reserved", "reserved")


def test_custom_catalog_gives_precedence_to_earlier_rules(spark):
    rules = [
        LicenseRule("Round", "copyleft", "take give"),
        LicenseRule("Gift", "permissive", "take thank?"),
    ]
    sentences = {"take": "take a beer", "give": "buy a beer", "thank": "toast the beer"}
    df = make_documents_df(
        spark, ["Take a beer! Buy a beer! Take a beer.", "Buy a beer."]
    )
    scanned = scan_licenses(df, catalog=LicenseCatalog(sentences, rules, ["beer"]))
    assert collect_by_doc_id(scanned, "licenses") == [["Round", "Gift"], []]


def test_default_rules_reference_only_known_sentences():
    referenced = {
        name.rstrip("?")
        for rule in DEFAULT_CATALOG.rules
        for name in rule.sentences.split()
    }
    assert referenced == DEFAULT_CATALOG.sentences.keys() - {"denial"}


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_executed_plan(scan_licenses(make_documents_df(spark, ["x"]))),
    )


def test_preserves_other_columns_and_handles_empty_input(spark):
    assert_adds_columns(spark, scan_licenses)
