"""Patterns for the licence scanner: licence names, licence sentences, and the rules that combine them.

Patterns apply to normalised sentences: lower case, "license" spelt with an s, and all punctuation
replaced by single spaces, except for plus signs and the dots in version numbers.
"""

# A sentence with none of these terms is treated as ordinary prose.
LEGAL_TERMS_PATTERN = (
    "licen[sc]|copyright|permission|warrant|liab|redistribut|reserved|domain|endorse|acknowledg"
    "|misrepresent|notice|evil|gpl|cc0|commons|under|commercial|military|profit|product includes"
)

# Phrases that grant the licences named after them. A link to a Creative Commons deed also counts.
_GRANT_VERB = "(?:licensed|released|distributed|available|published|provided|offered|modify (?:it|this document))"
GRANT_PATTERN = (
    f"(?:{_GRANT_VERB}(?: to you)? under|licenses this file to you under|subject to the terms of"
    "|of this file are subject to|governed by|spdx license identifier|^license|creativecommons org)"
)

# A grant is ignored if it is negated, applied only in the past, or refers to another work.
_NEGATION = r"(?:not|never|no longer|cannot|\w*n t|neither|nor|previously|formerly|originally|used to)"
_FILLER_WORD = r"(?:be|been|being|is|was|it|to|yet|ever|now|any|longer|at present|made|meant|or|(?!only)\w+ly|\w+ed)"
_NEGATED_SUBJECT = r"(?:no (?:part|portion)s?|none|nothing)(?: \w+){0,5} (?:is|are|be)"
_OTHER_WORK = "with (?:an?|other) (?:software|works?|code|programs?)(?: (?:that|which) (?:is|are))?"
DENIAL_PATTERN = rf"\b(?:{_NEGATION}(?: {_FILLER_WORD}){{0,6}}|{_NEGATED_SUBJECT}|{_OTHER_WORK}) {GRANT_PATTERN}\b"

# Usage restrictions, which apply wherever they occur in a text: prohibited uses and "non-commercial only" clauses.
_RESTRICTED_USE = r"(?<!non )(?:(?:commercial|military)(?: \w+){0,2} (?:uses?|purposes?|products?)|commercially|for profit)"
_PROHIBITION_SUFFIX = "(?:forbidden|prohibited|not (?:allowed|permitted))"
_PROHIBITION_PREFIX = (
    "(?:(?:may|must|shall|can|do) ?not|not for|no|except(?: for)?|forbidden|prohibited)"
)
RESTRICTION_PATTERN = (
    rf"\b(?:{_RESTRICTED_USE}(?: \w+){{0,6}} {_PROHIBITION_SUFFIX}|{_PROHIBITION_PREFIX}(?: \w+){{0,6}} {_RESTRICTED_USE}|commons clause"
    r"|only for non ?commercial|non ?commercial(?: \w+){0,3} only)\b"
)


def _version_number_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"


def _version_pattern(version: str) -> str:
    prefix = "(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version| ?v)? ?"
    return prefix + _version_number_pattern(version)


def _gnu_name_pattern(name: str, version: str) -> str:
    return f"(?:{name}{_version_pattern(version)}|version {_version_number_pattern(version)} of the (?:gnu )?{name})"


_GNU_FAMILIES = {
    "AGPL": ("(?:agpl|affero general public license)", ["3.0"]),
    "LGPL": (
        "(?:lgpl|(?:lesser|library) general public license)",
        ["2.0", "2.1", "3.0"],
    ),
    "GPL": ("(?:gpl|general public license)", ["1.0", "2.0", "3.0"]),
    "GFDL": ("(?:gfdl|free documentation license)", ["1.2", "1.3"]),
}
_GNU_VERSIONS = {
    f"{family}-{version}": _gnu_name_pattern(name, version)
    for family, (name, versions) in _GNU_FAMILIES.items()
    for version in versions
}
_OR_LATER = r"(?:\+|(?: of the license)? or(?: at your option)?(?: any)? later)"

_CC_ATTRIBUTION = (
    "(?:cc by|creative commons attribution|(?<=creativecommons org )licenses by)"
)
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"
_CC_VARIANTS = {
    "BY-NC-SA": _NC + _SA,
    "BY-NC-ND": _NC + _ND,
    "BY-NC": _NC,
    "BY-SA": _SA,
    "BY-ND": _ND,
    "BY": "",
}

# Name patterns by SPDX identifier. Order matters: a name must precede any name that it contains, and an
# unversioned family must follow its versions.
LICENCE_NAME_PATTERNS = {
    **{
        f"{licence}-{scope}": name + suffix
        for licence, name in _GNU_VERSIONS.items()
        for scope, suffix in (("or-later", _OR_LATER), ("only", "(?: only)?"))
    },
    **{family: name for family, (name, _) in _GNU_FAMILIES.items()},
    **{
        f"CC-{variant}-{version}": _CC_ATTRIBUTION + suffix + _version_pattern(version)
        for variant, suffix in _CC_VARIANTS.items()
        for version in ("2.0", "3.0", "4.0")
    },
    **{
        f"CC-{variant}": _CC_ATTRIBUTION + suffix
        for variant, suffix in _CC_VARIANTS.items()
    },
    "CC0-1.0": "(?:cc0|creative commons zero|publicdomain zero)",
    "Apache-2.0": "apache(?: software)?" + _version_pattern("2.0"),
    "MPL-1.1": "(?:mpl|mozilla public)" + _version_pattern("1.1"),
    "MPL-2.0": "(?:mpl|mozilla public)" + _version_pattern("2.0"),
    "EPL-2.0": "(?:epl|eclipse public)" + _version_pattern("2.0"),
    "BSL-1.0": "(?:bsl|boost software)" + _version_pattern("1.0"),
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3 clause|new|revised) bsd)",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "MIT-0": "mit (?:0|no attribution)",
    "MIT": "mit",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
}

# Maps lowercase SPDX tag values, including the deprecated GNU identifiers, to canonical identifiers.
SPDX_TAG_TO_LICENCE = {
    **{licence.lower(): licence for licence in LICENCE_NAME_PATTERNS},
    **{licence.lower(): f"{licence}-only" for licence in _GNU_VERSIONS},
    **{f"{licence.lower()}+": f"{licence}-or-later" for licence in _GNU_VERSIONS},
}

# Key phrases that identify the sentences of licence texts. The first matching pattern labels a sentence.
SENTENCE_PATTERNS = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "copyright notice and this permission notice.{0,40} shall be included in all copies",
    "json_use": "software shall be used for good not evil",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_credit": "^this product includes software (?:developed|written) by",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "isc_grant": "this software for any purpose with or without fee is hereby granted provided that the above",
    "free_grant": "this software for any purpose with or without fee is hereby granted$",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_thanks": "an acknowledge?ment in the product documentation would be appreciated",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "zlib_notice": "this notice may not be removed or altered from any source distribution",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "unlicense_terms": "in jurisdictions that recognize copyright laws|dedication to be an overt act",
    "public_domain": r"\bthis \w+ (?:is|has been) (?:hereby )?(?:placed|released|dedicated) \w+ the public domain",
    "apache_title": r"^apache license version 2\.0 january 2004",
    "apache_definition": "^license shall mean the terms and conditions for use reproduction and distribution",
    **{
        f"title:{licence}": rf"^gnu {name} (?:\d+ )?[a-z]+ \d{{4}}$"
        for licence, name in _GNU_VERSIONS.items()
    },
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "gnu_sample": "each file should have at least the copyright line|put the following copyright and license notices",
    "psf_parties": "this license agreement is between the python software foundation",
    "psf_grant": "psf hereby grants licensee a nonexclusive",
    "artistic_intent": "the intent of this document is to state the conditions under which a package may be copied",
    "no_warranty": r"\bas is\b.{0,80} warrant|without any warranty",
    "no_liability": r"in no event (?:shall|will) .{0,120}\bliable",
    "full_text": "(?:obtain|received) a copy of the .{0,40}license|^see the .{0,40}license|if a copy of the mpl",
    "reserved": r"\ball rights reserved\b",
    "copyright": r"^copyright (?:c )?\d{4}|^copyright c\b",
}

# Each licence with its sequence of sentence identifiers; "?" marks an optional sentence. Rules are
# applied in order and consume their matches, so a rule must precede any rule that it contains. Within
# a licence, no other text may follow a required sentence unless "..." allows it.
LICENCE_RULES = [
    (
        "BSD-4-Clause",
        "reserved? bsd_grant bsd_source bsd_binary bsd_advertising bsd_credit? bsd_endorsement no_warranty",
    ),
    (
        "BSD-3-Clause",
        "reserved? bsd_grant bsd_source bsd_binary bsd_endorsement no_warranty",
    ),
    ("BSD-2-Clause", "reserved? bsd_grant bsd_source bsd_binary no_warranty"),
    ("JSON", "reserved? mit_grant mit_notice json_use no_warranty"),
    ("MIT", "reserved? mit_grant mit_notice no_warranty"),
    ("MIT-0", "reserved? mit_grant no_warranty"),
    ("ISC", "reserved? isc_grant no_warranty"),
    ("0BSD", "reserved? free_grant no_warranty"),
    (
        "Zlib",
        "reserved? no_warranty? no_liability? zlib_grant zlib_origin zlib_thanks zlib_altered zlib_notice",
    ),
    (
        "Zlib",
        "reserved? no_warranty? no_liability? zlib_grant zlib_origin zlib_altered zlib_notice",
    ),
    ("Unlicense", "unlicense_grant"),
    ("Public-Domain", "public_domain"),
    ("Apache-2.0", "reserved? apache_title ... apache_definition"),
    ("PSF-2.0", "reserved? psf_parties ... psf_grant"),
    ("Artistic-1.0", "artistic_intent"),
    *[
        (licence, f"reserved? title:{licence} ... copyright? gnu_verbatim")
        for licence in _GNU_VERSIONS
    ],
    # The sample notice at the end of a GNU licence is part of its text and is not an "or later" grant.
    *[
        (licence, f"gnu_sample ... copyright? grants:{licence}-or-later")
        for licence in _GNU_VERSIONS
    ],
    # "*" is a wildcard for the licence named in a grant.
    ("*", "reserved? grants:*"),
    ("All-Rights-Reserved", "reserved"),
]
