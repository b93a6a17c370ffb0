"""Patterns for known licence sentences, and the rules that map sentence sequences to licences.

Patterns are Java regular expressions applied to a normalised sentence: lower case, "licence" spelled "license", and
each run of punctuation and whitespace collapsed to one space, so "CC BY-NC 4.0" becomes "cc by nc 4 0". A plus sign
after a version becomes "or later".
"""

from typing import NamedTuple

# Prefilter: sentences without any of these stems are skipped. Every known licence sentence contains one.
LEGAL_STEMS = (
    "licen[sc]",
    "copyright",
    "©",
    "rights",
    "warrant",
    "liable",
    "permission",
    "redistribut",
    r"advertising\W+materials",
    r"(?:ed|able)\W+under",
    r"public\W+domain",
    r"creative\W*commons",
    r"cc\W*(?:by|0)\b",
)

# Prefixes that introduce licence names: a grant in prose, or a field such as "License:" or an SPDX tag.
GRANT_PATTERN = (
    r"\b(?:(?<!(?:not|never|no longer|n t) (?:be |been |yet )?)"
    "(?:licensed|released|distributed|available|provided|published|shared|modify (?:it|this document)) under"
    "|subject to) (?:either (?:of )?)?(?:the terms (?:and conditions )?of )?"
)
LICENSE_FIELD_PATTERN = "^license |spdx license identifier "
# Separator between multiple licence names.
CONJUNCTION_PATTERN = " (?:and or|and|or)(?! (?:at your option )?(?:any )?later) (?:at your option )?(?:under )?"

_CREATIVE_COMMONS_LICENSES = {
    "CC-BY-NC-ND": ("by nc nd", "attribution non ?commercial no ?deriv\\w*"),
    "CC-BY-NC-SA": ("by nc sa", "attribution non ?commercial share ?alike"),
    "CC-BY-NC": ("by nc", "attribution non ?commercial"),
    "CC-BY-ND": ("by nd", "attribution no ?deriv\\w*"),
    "CC-BY-SA": ("by sa", "attribution share ?alike"),
    "CC-BY": ("by", "attribution"),
}
_GNU_LICENSES = {
    "AGPL": ("affero general public", ("3.0",)),
    "LGPL": ("(?:lesser|library) general public", ("3.0", "2.1", "2.0")),
    "GPL": ("general public", ("3.0", "2.0", "1.0")),
    "GFDL": ("free documentation", ("1.3", "1.2", "1.1")),
}
# Known versions of the non-GNU licence families.
_LICENSE_VERSIONS = {
    **dict.fromkeys(_CREATIVE_COMMONS_LICENSES, ("4.0", "3.0", "2.5", "2.0")),
    "MPL": ("2.0", "1.1"),
    "EPL": ("2.0", "1.0"),
    "Artistic": ("2.0", "1.0"),
    "Apache": ("2.0", "1.1"),
}

SENTENCE_PATTERNS = {
    "copyright": r"(?:copyright (?:c )?|© ?)\d{4}",
    "all-rights-reserved": "all rights reserved",
    "public-domain": "(?<!not )(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-condition": "the above copyright notice and this permission notice (?:\\w+ ){0,4}shall be included in all",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "boost-condition": "the copyright notices in the software and this entire statement",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "lgpl-3-opening": "lesser general public license incorporates the terms and conditions of version 3",
    "artistic-1-opening": "state the conditions under which a package may be copied such that the copyright holder",
    "artistic-2-opening": "this license establishes the terms under which a given free software package may be copied",
    "unlicense-grant": "this is free and unencumbered software released",
    "as-is": "is provided (?:by (?:\\w+ ){1,12})?as is",
    "no-liability": "in no event (?:shall|will) (?:\\w+ ){1,12}be (?:held )?liable",
}

# Order matters: the first matching pattern wins and produces the sentence ID "names-<key>".
LICENSE_NAME_PATTERNS = {
    "MIT-0": "mit 0|mit no attribution",
    "MIT": "mit",
    "ISC": "isc",
    "Apache": "apache",
    "MPL": "mozilla public license|mpl",
    "EPL": "eclipse public license|epl",
    "Artistic": "artistic",
    "Boost": "boost software license|bsl(?= 1 0)",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "BSD-4": "bsd 4 clause|4 clause bsd|original bsd",
    "BSD-3": "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "BSD-2": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD": "bsd",
    "CC0": "cc ?0|creative commons (?:zero|cc0)",
    **{
        name: f"cc {abbrev}|creative commons {full_name}"
        for name, (abbrev, full_name) in _CREATIVE_COMMONS_LICENSES.items()
    },
    **{
        name: f"(?:gnu )?(?:{full_name} license|{name.lower()})"
        for name, (full_name, _) in _GNU_LICENSES.items()
    },
}
# These names have other meanings, so in prose they only count when followed by a version or a licence keyword.
AMBIGUOUS_NAME_PATTERN = r"(?:mit|isc|apache|mpl|epl|artistic|zlib|bsd)(?! ?v?\d| version| (?:software |style )?license| no attribution)"
# A version must directly follow the licence name, with only standard boilerplate allowed in between.
VERSION_PATTERN = (
    r"(?: software)?(?: license)?(?: \w?gpl| gfdl| [me]pl)?(?: as published by the free software foundation)?"
    r"(?: either)? ?(?:version |v ?)?(\d)(?: (\d))?\b((?: of the license)? or (?:at your option )?(?:any )?later)?"
)


class LicenseRule(NamedTuple):
    """A licence and the consecutive sentence IDs that identify it. A trailing ``?`` marks an ID as optional."""

    license: str
    sentences: str


# Rules consume the sentences they match, so more specific rules must come first.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-endorsement as-is no-liability?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "bsd-grant bsd-source bsd-binary bsd-endorsement as-is no-liability?",
    ),
    LicenseRule("BSD-2-Clause", "bsd-grant bsd-source bsd-binary as-is no-liability?"),
    LicenseRule("MIT", "mit-grant mit-condition as-is? no-liability?"),
    LicenseRule("MIT-0", "mit-grant as-is no-liability?"),
    LicenseRule("ISC", "isc-grant as-is no-liability?"),
    LicenseRule("BSL-1.0", "boost-grant boost-condition as-is? no-liability?"),
    LicenseRule("Zlib", "as-is no-liability zlib-grant"),
    LicenseRule("Unlicense", "unlicense-grant public-domain"),
    LicenseRule("LGPL-3.0-only", "lgpl-3-opening"),
    LicenseRule("Artistic-1.0", "artistic-1-opening"),
    LicenseRule("Artistic-2.0", "artistic-2-opening"),
    *(
        LicenseRule(
            f"{name}-{version}-{suffix}", f"names-{name} v{version} {or_later_id}"
        )
        for name, (_, versions) in _GNU_LICENSES.items()
        for version in versions
        for suffix, or_later_id in (("or-later", "or-later"), ("only", ""))
    ),
    *(LicenseRule(name, f"names-{name}") for name in _GNU_LICENSES),
    *(
        LicenseRule(f"{name}-{version}", f"names-{name} v{version}")
        for name, versions in _LICENSE_VERSIONS.items()
        for version in versions
    ),
    *(LicenseRule(name, f"names-{name}") for name in _LICENSE_VERSIONS),
    LicenseRule("BSL-1.0", "names-Boost"),
    LicenseRule("Zlib", "names-Zlib"),
    *(
        LicenseRule(f"BSD-{clauses}-Clause", f"names-BSD-{clauses}")
        for clauses in "432"
    ),
    *(
        LicenseRule(name, f"names-{name}")
        for name in ("BSD", "MIT", "MIT-0", "ISC", "Unlicense")
    ),
    LicenseRule("CC0-1.0", "names-CC0"),
    LicenseRule("public-domain", "public-domain"),
)

# Licence texts also start with "all rights reserved", so this applies only when no other rule matches.
FALLBACK_RULES = (LicenseRule("all-rights-reserved", "all-rights-reserved"),)
