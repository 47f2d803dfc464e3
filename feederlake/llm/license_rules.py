"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Sentence patterns are regular expressions over normalised text: lowercase letters and digits with
single spaces between words, so "Version 2.0" becomes "version 2 0". The wording comes from the
public licence texts and the notices recommended by their stewards.
"""

from enum import StrEnum
from typing import NamedTuple


class LicenseTerms(StrEnum):
    """Categories of licence terms, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = "public_domain"
    PERMISSIVE = "permissive"
    WEAK_COPYLEFT = "weak_copyleft"
    COPYLEFT = "copyleft"
    NO_DERIVATIVES = "no_derivatives"
    NON_COMMERCIAL = "non_commercial"
    RESERVED = "reserved"


class LicenseRule(NamedTuple):
    """Matches a licence when ``sentences`` occur consecutively. ``?`` marks optional sentences."""

    license: str
    terms: LicenseTerms
    sentences: str


# Prefilter: every known sentence contains one of these stems, so text without any is skipped.
CUE_KEYWORDS = tuple(
    "licen right permi distribut warrant liable domain commons advertising gpl cc0 under "
    "covered governed subject endorse".split()
)

# Sentences from licence texts and notices.
_CLAUSE_PATTERNS = {
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice (?:\\w+ ){0,4}shall be included",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any",
    "ISC_NOTICE": "copyright notice and this permission notice appear in all copies",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "to endorse or promote products derived from this software without",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose including",
    "BOOST_GRANT": "permission is hereby granted free of charge to any person or organization",
    "UNLICENSE": "free and unencumbered software released into the public domain",
    "DEDICATION": "(?:released|placed|dedicated) (?:in|to|into) the public domain",
    "NO_WARRANTY": "as is (?:\\w+ ){0,8}warrant(?:y|ies)|without any warranty",
    "NO_LIABILITY": "in no event (?:\\w+ ){1,12}liable",
    "RIGHTS_RESERVED": "all rights reserved",
}

# Matches the grant phrase that precedes a licence name, such as "licensed under".
_GRANT_REGEX = (
    "(?<!not )(?<!never )(?:"
    "(?:licensed|released|distributed|published|available|provided|modify it) (?:\\w+ ){0,3}?under|"
    "(?:covered|governed) by|subject to the terms of|spdx license identifier"
    ") (?:\\w+ ){0,12}?"
)


def _version_regex(version: str) -> str:
    return f"(?:version |v ?)?{version.removesuffix('.0').replace('.', ' ')}(?: 0)?"


def _generate_gnu_notices(
    license_id: str, title_prefix: str, terms: LicenseTerms, *versions: str
):
    name_regex = f"(?:gnu {title_prefix}general public license|{license_id.lower()})"
    for version in versions:
        versioned_regex = f"{name_regex}(?: ?|(?: \\w+){{1,9}}? (?=v)){_version_regex(version)}(?! \\d )"
        or_later_regex = f"{versioned_regex} (?:of the license )?or (?:at your option )?(?:any )?later"
        yield f"{license_id}-{version}-or-later", terms, or_later_regex
        yield f"{license_id}-{version}-only", terms, versioned_regex
    yield f"{license_id}-{versions[-1]}-or-later", terms, name_regex


def _generate_creative_commons_notices():
    element_patterns = {
        "NC": "(?:nc|non ?commercial)",
        "ND": "(?:nd|no ?deriv\\w*(?: works)?)",
        "SA": "(?:sa|share ?alike)",
    }
    terms_by_variant = {
        "NC-ND": LicenseTerms.NON_COMMERCIAL,
        "NC-SA": LicenseTerms.NON_COMMERCIAL,
        "NC": LicenseTerms.NON_COMMERCIAL,
        "ND": LicenseTerms.NO_DERIVATIVES,
        "SA": LicenseTerms.COPYLEFT,
        "": LicenseTerms.PERMISSIVE,
    }
    for variant, terms in terms_by_variant.items():
        variant_patterns = [
            element_patterns[element] for element in variant.split("-") if element
        ]
        name_regex = " ".join(
            ["(?:cc by|creative commons (?:attribution|by))", *variant_patterns]
        )
        license_id = f"CC-BY-{variant}".rstrip("-")
        for version in ("4.0", "3.0", "2.5", "2.0"):
            yield f"{license_id}-{version}", terms, f"{name_regex} (?:license )?{_version_regex(version)}"
        yield f"LicenseRef-{license_id}", terms, name_regex


# Licences granted by name, grouped by family. The first match within a family wins.
_NOTICES = (
    [*_generate_gnu_notices("AGPL", "affero ", LicenseTerms.COPYLEFT, "3.0")],
    [
        *_generate_gnu_notices(
            "LGPL",
            "(?:lesser|library) ",
            LicenseTerms.WEAK_COPYLEFT,
            "3.0",
            "2.1",
            "2.0",
        )
    ],
    [*_generate_gnu_notices("GPL", "", LicenseTerms.COPYLEFT, "3.0", "2.0", "1.0")],
    [*_generate_creative_commons_notices()],
    [("CC0-1.0", LicenseTerms.PUBLIC_DOMAIN, "cc0|creative commons zero")],
    [
        (
            "Apache-2.0",
            LicenseTerms.PERMISSIVE,
            f"apache (?:software )?(?:license )?{_version_regex('2.0')}",
        )
    ],
    [("MIT", LicenseTerms.PERMISSIVE, "mit(?= license| or | and | $)")],
    [("ISC", LicenseTerms.PERMISSIVE, "isc(?= license| $)")],
    [
        (
            "BSD-3-Clause",
            LicenseTerms.PERMISSIVE,
            "bsd 3 clause|(?:3 clause|new|modified) bsd",
        ),
        (
            "BSD-2-Clause",
            LicenseTerms.PERMISSIVE,
            "bsd 2 clause|(?:2 clause|simplified) bsd",
        ),
    ],
    [
        (
            "MPL-2.0",
            LicenseTerms.WEAK_COPYLEFT,
            f"(?:mozilla public license|mpl) {_version_regex('2.0')}",
        )
    ],
    [
        (
            "EPL-2.0",
            LicenseTerms.WEAK_COPYLEFT,
            f"(?:eclipse public license|epl) {_version_regex('2.0')}",
        )
    ],
    [
        (
            "GFDL-1.1-or-later",
            LicenseTerms.COPYLEFT,
            "gnu free documentation license|gfdl",
        )
    ],
)

# Groups of (identifier, pattern) pairs. A sentence is tagged with the first match in each group.
SENTENCE_PATTERNS = (
    *([(name, pattern)] for name, pattern in _CLAUSE_PATTERNS.items()),
    *(
        [
            (f"GRANTS_{license_id}", f"{_GRANT_REGEX}(?:{name_regex})")
            for license_id, _, name_regex in family
        ]
        for family in _NOTICES
    ),
)

# Rules are applied in order, and each consumes the sentences it matches. An "all rights reserved"
# sentence directly before a licence is treated as part of that licence.
LICENSE_RULES = (
    *(
        LicenseRule(license_id, terms, f"RIGHTS_RESERVED? {sentences}")
        for license_id, terms, sentences in (
            (
                "BSD-4-Clause",
                LicenseTerms.PERMISSIVE,
                "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSEMENT",
            ),
            (
                "BSD-3-Clause",
                LicenseTerms.PERMISSIVE,
                "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT",
            ),
            (
                "BSD-2-Clause",
                LicenseTerms.PERMISSIVE,
                "BSD_GRANT BSD_SOURCE BSD_BINARY",
            ),
            ("MIT", LicenseTerms.PERMISSIVE, "MIT_GRANT MIT_NOTICE"),
            ("MIT-0", LicenseTerms.PERMISSIVE, "MIT_GRANT NO_WARRANTY"),
            ("ISC", LicenseTerms.PERMISSIVE, "ISC_GRANT ISC_NOTICE"),
            ("0BSD", LicenseTerms.PERMISSIVE, "ISC_GRANT NO_WARRANTY"),
            ("BSL-1.0", LicenseTerms.PERMISSIVE, "BOOST_GRANT NO_WARRANTY"),
            ("Zlib", LicenseTerms.PERMISSIVE, "NO_WARRANTY NO_LIABILITY ZLIB_GRANT"),
            ("Unlicense", LicenseTerms.PUBLIC_DOMAIN, "UNLICENSE DEDICATION?"),
            *dict.fromkeys(
                (license_id, terms, f"GRANTS_{license_id}")
                for family in _NOTICES
                for license_id, terms, _ in family
            ),
        )
    ),
    LicenseRule("LicenseRef-Public-Domain", LicenseTerms.PUBLIC_DOMAIN, "DEDICATION"),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved", LicenseTerms.RESERVED, "RIGHTS_RESERVED"
    ),
)
