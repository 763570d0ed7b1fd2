"""Default sentence patterns and rules for license detection.

Patterns are regular expressions over normalized sentences: lowercased, with "licence" replaced by
"license" and every run of characters other than ASCII letters and digits replaced by one space.
Licenses are named by their SPDX identifiers where available.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


@dataclass(frozen=True)
class LicenseRule:
    """Maps a sequence of sentence IDs to a license. A ``?`` suffix marks an optional sentence."""

    license: str
    terms: str
    sentences: str


@dataclass(frozen=True)
class LicenseCatalog:
    """Sentence patterns keyed by ID, and license rules. In both, earlier entries take precedence.

    IDs consist of letters, digits, dots and hyphens. Every known sentence must contain one of the
    lowercase keywords in ``cues``, since texts and sentences without one are skipped.
    """

    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]
    cues: Sequence[str]


# Distinctive phrases that identify the sentences of full license texts.
_CLAUSE_PATTERNS = {
    "denial": r"(?:not|never|no longer) (?:be |been )?\w+ under",
    "rights-reserved": "all rights reserved",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "isc-notice": "provided that the above copyright notice and this permission notice appear",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification "
    "are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-terms": "terms and conditions for use reproduction and distribution",
    "gnu-verbatim": "everyone is permitted to copy and distribute verbatim copies of this license",
    "psf-parties": "this license agreement is between the python software foundation",
    "psf-grant": "psf hereby grants licensee a nonexclusive royalty free world wide license",
    "no-warranty": "software is provided as is without warranty of any kind",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?:dedicated to|placed in|released into|work is in) the public domain",
    "or-later": "or (?:at your option )?(?:any )?later",
}

# The phrase that precedes the license name in a one-sentence notice.
_NOTICE_PATTERN = (
    "(?:under|subject to|governed by|license(?: identifier)?) "
    "(?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
)
_VERSION_PREFIX_PATTERN = "(?:version |v ?)?"

# License ID -> (pattern for its name in a notice, license category).
_NAMED_LICENSES = {
    "MIT-0": ("mit 0|mit no attribution", "permissive"),
    "MIT": ("mit (?:style )?license|mit(?= *$| copyright)", "permissive"),
    "Apache-2.0": (
        f"apache (?:software )?(?:license )?{_VERSION_PREFIX_PATTERN}2(?: 0)?",
        "permissive",
    ),
    "BSD-2-Clause": ("bsd 2 clause|2 clause bsd|simplified bsd", "permissive"),
    "BSD-3-Clause": ("bsd 3 clause|3 clause bsd|new bsd|modified bsd", "permissive"),
    "ISC": ("isc license|isc(?= *$| copyright)", "permissive"),
    "0BSD": ("0bsd|zero clause bsd", "permissive"),
    "Zlib": ("zlib license|zlib(?= *$| copyright)", "permissive"),
    "BSL-1.0": (
        f"(?:boost software license|bsl) {_VERSION_PREFIX_PATTERN}1 0",
        "permissive",
    ),
    "Artistic-2.0": (
        f"artistic (?:license )?{_VERSION_PREFIX_PATTERN}2(?: 0)?",
        "copyleft",
    ),
    "MPL-1.1": (
        f"(?:mozilla public license|mpl) {_VERSION_PREFIX_PATTERN}1 1",
        "copyleft",
    ),
    "MPL-2.0": (
        f"(?:mozilla public license|mpl) {_VERSION_PREFIX_PATTERN}2(?: 0)?",
        "copyleft",
    ),
    "EPL-1.0": (
        f"(?:eclipse public license|epl) {_VERSION_PREFIX_PATTERN}1(?: 0)?",
        "copyleft",
    ),
    "EPL-2.0": (
        f"(?:eclipse public license|epl) {_VERSION_PREFIX_PATTERN}2(?: 0)?",
        "copyleft",
    ),
    "CC0-1.0": ("(?:creative commons )?cc0|creative commons zero", "public_domain"),
    "Unlicense": ("unlicense", "public_domain"),
}

# GNU license family -> (full name pattern, versions).
_GNU_LICENSES = {
    "AGPL": ("affero general public license", ["3.0"]),
    "LGPL": ("(?:lesser|library) general public license", ["3.0", "2.1", "2.0"]),
    "GPL": ("general public license", ["3.0", "2.0", "1.0"]),
    "GFDL": ("free documentation license", ["1.3", "1.2"]),
}
_DATE_PATTERN = r"(?:\d\d? )?[a-z]+ \d{4}"

# Creative Commons licenses, longest first, and the patterns for their conditions.
_CC_LICENSES = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("4.0", "3.0", "2.0")
_CC_CONDITION_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": r"(?:nd|no ?deriv\w+)",
    "SA": "(?:sa|share ?alike)",
}

# Treat a copyright line's "All rights reserved" as part of the license text that follows it.
_FULL_TEXT_RULES = [
    LicenseRule(name, "permissive", f"rights-reserved? {sentences}")
    for name, sentences in {
        "BSD-4-Clause": "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement",
        "BSD-3-Clause": "bsd-grant bsd-source bsd-binary bsd-endorsement",
        "BSD-2-Clause": "bsd-grant bsd-source bsd-binary",
        "MIT": "mit-grant mit-notice no-warranty?",
        "MIT-0": "mit-grant no-warranty",
        "ISC": "isc-grant isc-notice",
        "0BSD": "isc-grant",
        "Zlib": "zlib-grant zlib-origin",
        "Apache-2.0": "apache-title apache-terms",
        "PSF-2.0": "psf-parties psf-grant",
    }.items()
]
_FALLBACK_RULES = [
    LicenseRule("Unlicense", "public_domain", "unlicense-grant"),
    LicenseRule("Public-Domain", "public_domain", "public-domain"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights-reserved"),
]

_PREFILTER_KEYWORDS = (
    "licen",
    "under",
    "subject",
    "governed",
    "right",
    "permission",
    "distribution",
    "advertising",
    "endorse",
    "misrepresented",
    "warranty",
    "domain",
)


def _build_default_catalog() -> LicenseCatalog:
    sentences = dict(_CLAUSE_PATTERNS)
    rules = list(_FULL_TEXT_RULES)

    def register_notice(name: str, pattern: str) -> str:
        sentence_id = f"{name.lower()}-named"
        sentences[sentence_id] = f"{_NOTICE_PATTERN}(?:{pattern})"
        return sentence_id

    for name, (pattern, category) in _NAMED_LICENSES.items():
        rules.append(LicenseRule(name, category, register_notice(name, pattern)))

    for family, (full_name, versions) in _GNU_LICENSES.items():
        short_name = family.lower()
        title = f"(?:gnu )?(?:{full_name}(?: {short_name})?|{short_name})"
        publisher = "(?: as published by the free software foundation)?(?: either)?"
        for version in versions:
            version_pattern = version.replace(".0", "(?: 0)?").replace(".", " ")
            notice_id = register_notice(
                f"{family}-{version}",
                f"{title}{publisher} ?{_VERSION_PREFIX_PATTERN}{version_pattern}",
            )
            rules.append(
                LicenseRule(
                    f"{family}-{version}-or-later", "copyleft", f"{notice_id} or-later"
                )
            )
            rules.append(LicenseRule(f"{family}-{version}-only", "copyleft", notice_id))
            heading_id = f"{short_name}-{version}-title"
            sentences[heading_id] = (
                f"gnu {full_name} version {version_pattern} {_DATE_PATTERN}"
            )
            rules.append(
                LicenseRule(
                    f"{family}-{version}-only", "copyleft", f"{heading_id} gnu-verbatim"
                )
            )
        rules.append(LicenseRule(family, "copyleft", register_notice(family, title)))

    for variant, category in _CC_LICENSES.items():
        title = " ".join(
            [
                "(?:creative commons|cc)",
                *(_CC_CONDITION_PATTERNS[c] for c in variant.split("-")),
            ]
        )
        for version in _CC_VERSIONS:
            name, pattern = (
                f"CC-{variant}-{version}",
                f"{title} {_VERSION_PREFIX_PATTERN}{version.replace('.', ' ')}",
            )
            rules.append(LicenseRule(name, category, register_notice(name, pattern)))
        rules.append(
            LicenseRule(
                f"CC-{variant}", category, register_notice(f"CC-{variant}", title)
            )
        )

    return LicenseCatalog(sentences, rules + _FALLBACK_RULES, _PREFILTER_KEYWORDS)


DEFAULT_CATALOG = _build_default_catalog()
