"""Patterns for known licence sentences, and the rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower case, American spelling, and all
punctuation replaced by single spaces, except for the dots in version numbers. Their wording comes
from the public licence texts and their standard notices.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

UNKNOWN = "unknown"

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    UNKNOWN,
    "restricted",
    "proprietary",
)

# A sentence is legal text if it contains one of these (ignoring case) or matches a known pattern.
KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "©",
    "rights",
    "permission",
    "warrant",
    "distribut",
    "released",
    "domain",
    "commons",
    "liable",
    "advertising",
    "altered",
    "misrepresented",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
)

# Cues are only a performance prefilter, applied to lower-case text before normalisation. Any
# sentence that matches a standard pattern but has no keyword also matches one of these.
_WORD_SEPARATOR = r"[^\p{L}\p{N}]+"
CUES = (
    r"under(?![\p{L}\p{N}])",
    *(f"{word}{_WORD_SEPARATOR}by" for word in ("governed", "covered", "cc")),
    f"subject{_WORD_SEPARATOR}to",
    f"as{_WORD_SEPARATOR}is",
    f"copy{_WORD_SEPARATOR}of",
    "endorse",
)


class Rule(NamedTuple):
    """Assigns ``licence`` when ``sentences`` occur in order with no other legal text between them.

    A rule without a licence only affects the category. A ``fallback`` rule applies only if no other
    rule assigns the document a licence.
    """

    licence: str | None
    category: str
    sentences: tuple[str, ...]
    fallback: bool = False


@dataclass(frozen=True)
class RuleSet:
    """Sentence patterns keyed by ID, and ordered rules that consume the sentences they match.

    A sentence that matches several patterns gets all their IDs, in definition order. If it matches
    any of the ``overrides``, it gets only the ID of the first matching override. A sentence without
    a keyword is checked only if it matches one of the ``cues``; the default cue matches everything.
    """

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[Rule, ...]
    cues: tuple[str, ...] = ("",)
    overrides: dict[str, str] = field(default_factory=dict)


_GRANT = (
    r"\b(?:(?:licensed|released|distributed|published|available|provided|offered|shared|modify it)"
    r"(?: \S+){0,4}? under|governed by|covered by|subject to|spdx license identifier|^license)"
)

_GNU = {
    "AGPL": r"(?:affero general public license|agpl)",
    "LGPL": r"(?:(?:lesser|library) general public license|lgpl)",
    "GPL": r"(?:(?<!affero )(?<!lesser )(?<!library )general public license|gpl)",
}
_GNU_VERSIONS = {"AGPL": ("3.0",), "LGPL": ("2.0", "2.1", "3.0"), "GPL": ("2.0", "3.0")}

_CC = r"(?:cc by|creative commons attribution)"
_CC_TERMS = {
    "NC": r"(?:nc|non ?commercial)",
    "SA": r"(?:sa|share ?alike)",
    "ND": r"(?:nd|no ?deriv\w*)",
}
_CC_CATEGORIES = {
    (): "permissive",
    ("SA",): "copyleft",
    ("ND",): "restricted",
    ("NC",): "restricted",
    ("NC", "SA"): "restricted",
    ("NC", "ND"): "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _grant_pattern(name_pattern: str) -> str:
    """Build a regex for a sentence that grants the named licence rather than just mentioning it."""
    return rf"{_GRANT} (?:\S+ ){{0,12}}?{name_pattern}"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    digits = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    publisher = r"(?:as published by the free software foundation )?"
    return rf" ?{publisher}(?:either )?(?:version |v ?)?{digits}(?![.\d])"


def _creative_commons_pattern(terms: tuple[str, ...]) -> str:
    any_term = "|".join(_CC_TERMS.values())
    return rf"{' '.join([_CC, *map(_CC_TERMS.get, terms)])}\b(?! (?:{any_term})\b)"


_NAME_END = r"(?: license| or | and | with |$)"

# Licences identified by name in a single sentence, mapped to (category, name pattern).
_NAMED_LICENCES = {
    "MIT": ("permissive", rf"mit\b(?: style)?{_NAME_END}"),
    "Apache-2.0": (
        "permissive",
        rf"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
    ),
    "BSD-3-Clause": (
        "permissive",
        r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    ),
    "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "ISC": ("permissive", rf"isc{_NAME_END}"),
    "Zlib": ("permissive", rf"zlib{_NAME_END}"),
    "BSL-1.0": (
        "permissive",
        rf"(?:boost software license|bsl){_version_pattern('1.0')}",
    ),
    "MPL-1.1": (
        "copyleft",
        rf"(?:mozilla public license|mpl){_version_pattern('1.1')}",
    ),
    "MPL-2.0": (
        "copyleft",
        rf"(?:mozilla public license|mpl){_version_pattern('2.0')}",
    ),
    "EPL-2.0": (
        "copyleft",
        rf"(?:eclipse public license|epl){_version_pattern('2.0')}",
    ),
    "CC0-1.0": ("public_domain", r"(?:cc0|creative commons zero)\b"),
    "Unlicense": ("public_domain", r"unlicense\b"),
}

# Sentences from common notices and from licences that are quoted in full.
_BOILERPLATE_PATTERNS = {
    "copyright": r"\bcopyright (?:c |copyright )*\d{4}",
    "all-rights": r"\ball rights reserved\b",
    "public-domain": r"\b(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "unencumbered": r"free and unencumbered software released into the public domain",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": r"copyright notice and this permission notice .{0,40}shall be included in all",
    "isc-permission": r"permission to use copy modify and (?:or )?distribute this software for any "
    r"purpose with or without fee is hereby granted provided that",
    "bsd-permission": r"redistribution and use in source and binary forms with or without",
    "bsd-source": r"redistributions of source code must retain the",
    "bsd-binary": r"redistributions in binary form must reproduce the",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "zlib-altered": r"altered source versions must be plainly marked as such",
    "zlib-notice": r"this notice may not be removed or altered from any source distribution",
    "verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license",
    "no-warranty": r"\b(?:provided (?:\S+ ){0,8}?as is|without any warranty|on an as is basis)\b",
    "no-liability": r"\bin no event (?:shall|will) .{0,80}?\bliable\b",
    "where-to-read": r"(?:may obtain|should have received) a copy of the|\bsee the .{0,40}license",
}

# Licences too long to match sentence by sentence, mapped to (category, heading pattern).
_HEADINGS = {
    "Apache-2.0": ("permissive", r"^apache license version 2\.0 january 2004"),
    "CC0-1.0": ("public_domain", r"^cc0 1\.0 universal$"),
    "MPL-1.1": ("copyleft", r"^mozilla public license version 1\.1$"),
    "MPL-2.0": ("copyleft", r"^mozilla public license version 2\.0$"),
}

# Verb negations ("not") apply over a short word window, subject negations ("none") a longer one.
_NEGATION = (
    r"\b(?:(?:not|never|cannot|\w+n t|no longer)(?: \S+){0,3}?"
    r"|(?:no|none|nothing|neither)(?: \S+){0,12}?)"
)

# Sentence subjects that refer to only part of the document.
_PARTIAL_SCOPE = (
    r"\b(?:portions?|parts?|some|sections?|chapters?|excerpts?|cover|photo(?:graph)?s?|images?"
    r"|pictures?|illustrations?|figures?|maps?|logos?|icons?|fonts?|music)(?: \S+){0,10}?"
)

# Sentences in a licence text that refer to other works or licences.
_CROSS_REFERENCES = (
    "permission to link or combine any covered work with a work licensed under",
    "most gnu software including some libraries is covered by",
    "gnu gpl refers to version",
)

_BOILERPLATE_RULES = (
    Rule(None, UNKNOWN, ("denial",)),
    Rule(None, UNKNOWN, ("spdx-unknown",)),
    Rule("MIT", "permissive", ("mit-permission", "mit-notice", "no-warranty")),
    Rule("ISC", "permissive", ("isc-permission", "no-warranty")),
    Rule(
        "BSD-4-Clause",
        "permissive",
        (
            "bsd-permission",
            "bsd-source",
            "bsd-binary",
            "bsd-advertising",
            "bsd-endorsement",
        ),
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        ("bsd-permission", "bsd-source", "bsd-binary", "no-warranty"),
    ),
    Rule(
        "Zlib",
        "permissive",
        ("zlib-permission", "zlib-origin", "zlib-altered", "zlib-notice"),
    ),
    Rule("Unlicense", "public_domain", ("public-domain", "unencumbered")),
    Rule("Public-Domain", "public_domain", ("public-domain",)),
    Rule("All-Rights-Reserved", "proprietary", ("all-rights",), fallback=True),
)


def _build_standard_rules() -> RuleSet:
    patterns = {
        name: _grant_pattern(pattern) for name, (_, pattern) in _NAMED_LICENCES.items()
    }
    rules = [
        Rule(name, category, (name,)) for name, (category, _) in _NAMED_LICENCES.items()
    ]

    for family, name in _GNU.items():
        patterns[family] = _grant_pattern(rf"{name}(?![a-uw-z])")
        for version in _GNU_VERSIONS[family]:
            licence_id = f"{family}-{version}"
            patterns[licence_id] = _grant_pattern(name + _version_pattern(version))
            patterns[f"{licence_id}-text"] = (
                rf"^gnu {name}{_version_pattern(version)} (?:\d+ )?[a-z]+ \d{{4}}"
            )
            rules.append(
                Rule(
                    licence_id,
                    "copyleft",
                    (f"{licence_id}-text", "copyright", "verbatim"),
                )
            )
            rules.append(
                Rule(
                    f"{licence_id}-or-later",
                    "copyleft",
                    (family, licence_id, "or-later"),
                )
            )
            rules.append(Rule(f"{licence_id}-only", "copyleft", (family, licence_id)))
        rules.append(Rule(family, "copyleft", (family,)))
    # Match licence versions only: "needs Python 3 or later" must not widen the preceding grant.
    or_later = r"\d (?:of the license )?or (?:at your option )?(?:any )?later\b"
    patterns["or-later"] = rf"^(?=.*(?:licens|gpl)).*{or_later}"

    for terms, category in _CC_CATEGORIES.items():
        family, name = "-".join(["CC-BY", *terms]), _creative_commons_pattern(terms)
        patterns[family] = rf"{_grant_pattern(name)}|^{name} \d\.\d$"
        for version in _CC_VERSIONS:
            rules.append(
                Rule(f"{family}-{version}", category, (family, f"cc-{version}"))
            )
        rules.append(Rule(family, category, (family,)))
    for version in _CC_VERSIONS:
        patterns[f"cc-{version}"] = (
            rf"\b{_CC}(?: [a-z]+){{0,6}}?{_version_pattern(version)}"
        )

    for name, (category, heading) in _HEADINGS.items():
        patterns[f"{name}-text"] = heading
        rules.append(Rule(name, category, (f"{name}-text",)))

    rules = [*_BOILERPLATE_RULES, *rules]
    patterns |= _BOILERPLATE_PATTERNS | {"spdx-unknown": _unknown_spdx_pattern(rules)}
    return RuleSet(KEYWORDS, patterns, tuple(rules), CUES, _override_patterns())


def _unknown_spdx_pattern(rules: list[Rule]) -> str:
    """Build a regex for an SPDX line containing a term that no rule covers.

    Any ``WITH`` exception is accepted, since exceptions only grant additional permissions.
    """
    names = sorted(
        {rule.licence.lower().replace("-", " ") for rule in rules if rule.licence}
    )
    term = rf"(?:{'|'.join(names)})(?: or later)?(?: with (?:\S+ ){{1,3}}?exception(?: [\d.]+)?)?"
    return rf"^spdx license identifier (?!{term}(?: (?:and|or) {term})*$)"


def _override_patterns() -> dict[str, str]:
    """Build regexes for sentences that name a licence without granting it for the whole document.

    A partial grant of a copyleft or restricted licence still counts, since its conditions apply to
    anyone who uses the whole document.
    """
    restrictive = [
        name for category, name in _NAMED_LICENCES.values() if category == "copyleft"
    ]
    restrictive += [*_GNU.values(), rf"{_CC} (?:{'|'.join(_CC_TERMS.values())})\b"]
    names = "|".join(
        [*(name for _, name in _NAMED_LICENCES.values()), *_GNU.values(), _CC]
    )
    grant = rf"(?:{_grant_pattern(f'(?:{names})')}|(?:in|into|to) the public domain)"
    return {
        "cross-reference": "|".join(_CROSS_REFERENCES),
        "denial": rf"{_NEGATION} {grant}",
        "partial-grant": rf"^(?!.*(?:{'|'.join(restrictive)}))(?:\S+ ){{0,2}}?{_PARTIAL_SCOPE} {grant}",
    }


STANDARD_RULES = _build_standard_rules()
