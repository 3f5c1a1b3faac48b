"""Sentence patterns found in licence notices, and rules that map sentence sequences to licences."""

from collections.abc import Mapping
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseRule:
    """Rule that matches a licence when ``sentences`` appear in order with no other known sentence between them."""

    license: str
    category: str
    sentences: tuple[str, ...]


@dataclass(frozen=True)
class LicenseCatalog:
    """Keywords, sentence patterns and rules used for licence detection.

    ``sentences`` maps sentence ids to regexes over normalised sentences: lowercased, with punctuation other than dots
    in version numbers collapsed to single spaces, and with "licence" spelled "license". A sentence must contain a
    keyword from ``cues`` to be considered. ``rules`` are applied in order, and each consumes the sentences it matches.
    """

    cues: tuple[str, ...]
    sentences: Mapping[str, str]
    rules: tuple[LicenseRule, ...]


# Substrings that flag a sentence as legal text.
_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "warrant",
    "permission",
    "redistribut",
    "domain",
    "under",
)

# Web pages often declare a Creative Commons licence with only a link.
_CC_DOMAIN = "creativecommons org"

# Matches the start of a sentence or tag that grants a licence, unless it is negated.
_GRANT_PATTERN = (
    r"(?:(?<!not )(?<!not be )(?<!never )(?<!longer )(?<!n t )"
    r"(?:(?:re)?licensed|released|distributed|published|available|provided|shared|modify it) under"
    r"|(?:subject to|governed by)(?= .{0,80}license)|spdx license identifier|^license)(?: .{0,120}?)? "
)


def _version_pattern(version: str) -> str:
    return rf"(?: version | v | v| |v)?{version.replace('.', '[.]')}(?:[.]0)?(?![.0-9])"


def _versioned_license_pattern(name: str, version: str) -> str:
    return f"(?:{name}{_version_pattern(version)}|version{_version_pattern(version)} of the {name})"


def _unversioned_license_pattern(name: str, versions: tuple[str, ...]) -> str:
    """Build a regex matching a licence family name with no known version before it or shortly after it."""
    guards = [
        f"(?<!version{_version_pattern(version)} of the )(?!.{{0,80}}?{_versioned_license_pattern(name, version)})"
        for version in versions
    ]
    return f"(?={name}){''.join(guards)}{name}"


def _gnu_pattern(abbreviation: str, variant: str) -> str:
    return rf"(?:{abbreviation}|gnu {variant}general public license(?: as published by .{{0,40}}?(?= version))?)"


def _creative_commons_pattern(short_suffix: str, long_suffix: str = "") -> str:
    modifiers = "nc|nd|sa|non ?commercial|no ?deriv[a-z]*|share ?alike"
    return rf"(?:(?:cc|{_CC_DOMAIN} licenses) by{short_suffix}|creative commons attribution{long_suffix})(?! (?:{modifiers})\b)"


_GPL = _gnu_pattern("gpl", "")
_LGPL = _gnu_pattern("lgpl", "(?:lesser|library) ")
_AGPL = _gnu_pattern("agpl", "affero ")
_CC_VERSIONS = ("2", "2.5", "3", "4")
_APACHE = "apache(?: software)?(?: license)?"
_MOZILLA = "(?:mpl|mozilla public license)"

# Licence families as (SPDX prefix, category, name pattern, versions).
_FAMILIES = (
    ("Apache", "permissive", _APACHE, ("1.1", "2")),
    ("AGPL", "copyleft", _AGPL, ("3",)),
    ("GPL", "copyleft", _GPL, ("2", "3")),
    ("LGPL", "weak-copyleft", _LGPL, ("2", "2.1", "3")),
    ("GFDL", "copyleft", "(?:gfdl|gnu free documentation license)", ("1.2", "1.3")),
    ("MPL", "weak-copyleft", _MOZILLA, ("1.1", "2")),
    ("EPL", "weak-copyleft", "(?:epl|eclipse public license)", ("1", "2")),
    ("BSL", "permissive", "boost software license", ("1",)),
    ("MIT", "permissive", "mit", ()),
    ("ISC", "permissive", "isc", ()),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)", ()),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
        (),
    ),
    ("Unlicense", "public-domain", "unlicense", ()),
    (
        "CC0-1.0",
        "public-domain",
        f"(?:cc0|creative commons zero|{_CC_DOMAIN} publicdomain zero)",
        (),
    ),
    ("CC-BY", "permissive", _creative_commons_pattern(""), _CC_VERSIONS),
    (
        "CC-BY-SA",
        "copyleft",
        _creative_commons_pattern(" sa", " share ?alike"),
        _CC_VERSIONS,
    ),
    (
        "CC-BY-ND",
        "no-derivatives",
        _creative_commons_pattern(" nd", " no ?deriv[a-z]*"),
        _CC_VERSIONS,
    ),
    (
        "CC-BY-NC",
        "non-commercial",
        _creative_commons_pattern(" nc", " non ?commercial"),
        _CC_VERSIONS,
    ),
    (
        "CC-BY-NC-SA",
        "non-commercial",
        _creative_commons_pattern(" nc sa", " non ?commercial share ?alike"),
        _CC_VERSIONS,
    ),
    (
        "CC-BY-NC-ND",
        "non-commercial",
        _creative_commons_pattern(" nc nd", " non ?commercial no ?deriv[a-z]*"),
        _CC_VERSIONS,
    ),
)

# Clauses from licence texts that do not mention the licence by name.
_CLAUSES = {
    "copyright": r"copyright (?:c )?[0-9]{4}",
    "rights-reserved": "all rights reserved",
    "public-domain": "(?:dedicated to|released into|placed in|this (?:work|file|software) is in) the public domain",
    "free-of-charge": "permission is hereby granted free of charge to any person obtaining a copy",
    "include-notice": "the above copyright notice and this permission notice .{0,40}shall be included",
    "any-purpose": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "notice-in-copies": "provided that the above copyright notice and this permission notice appear in all copies",
    "redistribution": "redistribution and use in source and binary forms with or without modification are permitted",
    "source-notice": "redistributions of source code must retain",
    "binary-notice": "redistributions in binary form must reproduce",
    "no-endorsement": "be used to endorse or promote products derived from this software without specific prior",
    "unencumbered": "this is free and unencumbered software",
    "as-is": "(?:provided|distributed) .{0,60}as is",
    "no-warranty": "without any warranty",
}

# Order matters: longer sequences must precede the shorter ones they contain.
_TEXT_RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("redistribution", "source-notice", "binary-notice", "no-endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        ("redistribution", "source-notice", "binary-notice"),
    ),
    LicenseRule(
        "BSD-1-Clause", "permissive", ("redistribution", "source-notice", "as-is")
    ),
    LicenseRule("MIT", "permissive", ("free-of-charge", "include-notice")),
    LicenseRule("MIT-0", "permissive", ("free-of-charge", "as-is")),
    LicenseRule("ISC", "permissive", ("any-purpose", "notice-in-copies")),
    LicenseRule("0BSD", "permissive", ("any-purpose", "as-is")),
    LicenseRule("Unlicense", "public-domain", ("unencumbered", "public-domain")),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", ("public-domain",)),
)


def _build_common_catalog() -> LicenseCatalog:
    sentences = dict(_CLAUSES)
    rules = list(_TEXT_RULES)
    for spdx_prefix, category, name, versions in _FAMILIES:
        grants = {
            f"{spdx_prefix}-{float(version)}": _versioned_license_pattern(name, version)
            for version in versions
        }
        for license_id, pattern in {
            **grants,
            spdx_prefix: _unversioned_license_pattern(name, versions),
        }.items():
            sentences[f"grant-{license_id}"] = (
                f"(?:{_GRANT_PATTERN}|(?={_CC_DOMAIN})){pattern}"
            )
            rules.append(LicenseRule(license_id, category, (f"grant-{license_id}",)))
    # Between a copyright line and a licence, "All rights reserved" is boilerplate belonging to that licence's notice.
    notice_rules = [
        LicenseRule(
            rule.license,
            rule.category,
            ("copyright", "rights-reserved", *rule.sentences),
        )
        for rule in rules
    ]
    proprietary_rule = LicenseRule(
        "LicenseRef-All-Rights-Reserved", "proprietary", ("rights-reserved",)
    )
    return LicenseCatalog(
        _KEYWORDS, sentences, (*notice_rules, *rules, proprietary_rule)
    )


COMMON_LICENSES = _build_common_catalog()
