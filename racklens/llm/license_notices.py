"""License family definitions for the scanner: names, boilerplate and normalization rules."""

from dataclasses import dataclass

UNKNOWN = "unknown"

# License categories, ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "share-alike", "restricted", "proprietary")


@dataclass(frozen=True)
class LicenseFamily:
    """The category and matching templates of a license family.

    `names` identify a license unambiguously, `homonyms` can also refer to other things, and
    `wordings` declare the family without naming it. Every notice contains one of the `keywords`.
    """

    category: str
    keywords: tuple[str, ...]
    names: tuple[str, ...] = ()
    homonyms: tuple[str, ...] = ()
    wordings: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        """Return all templates. A notice must approximately contain at least one of them."""
        return [*self.names, *self.homonyms, *self.wordings]


_PURPOSE = r"(?:academic|educational|evaluation|internal|personal|private|research)"
_ONLY_FOR_PURPOSE = (
    rf"\b(?:only|solely)\s+for(?:\s+{_PURPOSE}){{1,3}}(?:\s+(?:use|purposes?))?\b"
    rf"|\b(?:for\s+)?{_PURPOSE}\s+(?:use|purposes)\s+only\b"
)

# Regex replacements applied in order to lowercased text, giving each term a canonical spelling.
NORMALIZATION_RULES = (
    (r"licence", "license"),
    (r"creative[^a-z]?commons(?:\.org/licenses)?", "cc"),
    (r"\bcc[^a-z0-9]?(?:0|zero)\b", "cczero"),
    (r"\bcommons[^a-z]{1,3}clause\b", "commonsclause"),
    (_ONLY_FOR_PURPOSE, "limiteduse"),
    (
        r"commercial (?:or|and) non-?commercial|non-?commercial (?:or|and) commercial",
        "any",
    ),
    (r"\b(?:non|no|not for)[^a-z]{0,3}commercial(?:ly)?", " noncommercial "),
    (r"\bnon?[^a-z]{0,3}deriv[a-z]*(?: works?\b)?", " noderivatives "),
    (r"share[^a-z]{0,3}alike", " sharealike "),
    (r"\battribution\b", "by"),
    (r"\b(by|cc|sa|nd)[^a-z]{1,8}nc\b", "$1 noncommercial"),
    (r"\b(by|cc|noncommercial)[^a-z]{1,8}nd\b", "$1 noderivatives"),
    (r"\b(by|cc|noncommercial)[^a-z]{1,8}sa\b", "$1 sharealike"),
    (r"n['’]t\b|\b(?:cannot|neither|never|no longer|none|nothing)\b", " not "),
    (r"v(?=[0-9])|\b(?:an?|the|v|version|clause|international|unported)\b", " "),
)

# Text containing any of these terms after normalization is never reported as more permissive
# than `restricted`.
RESTRICTIONS = ("noncommercial", "noderivatives", "commonsclause", "limiteduse")

# Patterns that capture any declared license name in group 1: a capitalized name after a phrase such
# as "under the", or an operand of an SPDX expression. Only text containing `LICENSE_MARKER` matches.
_SEPARATOR = r"[\s/*#]{1,9}"
LICENSE_NAME_PATTERNS = (
    rf"\b(?:under|subject to|governed by){_SEPARATOR}(?:(?:the|terms|of|an?){_SEPARATOR}){{0,4}}"
    rf"((?:[A-Z0-9][\w.+-]{{0,30}}{_SEPARATOR}){{1,6}}[Ll]icen[cs]e)\b",
    r"(?:SPDX-License-Identifier:|\G(?!\A)(?: WITH [\w.+-]+)?\)* (?:AND|OR))[ (]+([\w.+-]+)",
)
LICENSE_MARKER = "icen"


def _creative_commons_family(category: str, *terms: str) -> LicenseFamily:
    names = [f"Creative Commons Attribution-{term}" for term in terms]
    names += [f"Attribution-{term}" for term in terms if term]
    return LicenseFamily(
        category, ("cc", "commons", "creativecommons", "attribution"), tuple(names)
    )


def _gnu_family(name: str, acronym: str) -> LicenseFamily:
    return LicenseFamily(
        "share-alike",
        ("general public", acronym),
        (f"GNU {name}", f"GNU {acronym}", acronym),
    )


# Well-known names and boilerplate sentences of common licenses.
FAMILIES = {
    "AGPL": _gnu_family("Affero General Public License", "AGPL"),
    "Apache": LicenseFamily(
        "permissive", ("apache",), ("Apache Software License",), ("Apache",)
    ),
    "BSD": LicenseFamily(
        "permissive",
        ("bsd", "redistribution"),
        ("New BSD", "Simplified BSD"),
        ("BSD",),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
        ),
    ),
    "CC-BY": _creative_commons_family("permissive", ""),
    "CC-BY-NC": _creative_commons_family(
        "restricted",
        "NonCommercial",
        "NonCommercial-NoDerivatives",
        "NonCommercial-ShareAlike",
    ),
    "CC-BY-ND": _creative_commons_family("restricted", "NoDerivatives"),
    "CC-BY-SA": _creative_commons_family("share-alike", "ShareAlike"),
    "EPL": LicenseFamily(
        "share-alike", ("eclipse public", "epl"), ("Eclipse Public License",), ("EPL",)
    ),
    "GFDL": LicenseFamily(
        "share-alike",
        ("free documentation", "gfdl"),
        ("GNU Free Documentation License", "GFDL"),
    ),
    "GPL": _gnu_family("General Public License", "GPL"),
    "ISC": LicenseFamily(
        "permissive",
        ("isc", "hereby"),
        homonyms=("ISC",),
        wordings=(
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted.",
        ),
    ),
    "LGPL": _gnu_family("Lesser General Public License", "LGPL"),
    "Limited-Use": LicenseFamily(
        "restricted",
        ("use only", "purposes only", "only for", "solely for"),
        wordings=(
            "Research use only.",
            "It may be used only for academic purposes.",
            "This material is provided for evaluation purposes only.",
            "Free for private use only.",
        ),
    ),
    "MIT": LicenseFamily(
        "permissive",
        ("mit", "expat", "hereby"),
        ("Expat License",),
        ("MIT",),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy.",
        ),
    ),
    "MPL": LicenseFamily(
        "share-alike", ("mozilla", "mpl"), ("Mozilla Public License",), ("MPL",)
    ),
    "Non-Commercial": LicenseFamily(
        "restricted",
        (
            "commercial",
            "commercially",
            "noncommercial",
            "noderivs",
            "noderivatives",
            "derivatives",
        ),
        wordings=(
            "For non-commercial use only.",
            "For non-commercial purposes only.",
            "Free for personal and non-commercial use.",
            "Commercial use is prohibited.",
            "It may not be used for commercial purposes.",
        ),
    ),
    "ODbL": LicenseFamily(
        "share-alike", ("open database", "odbl"), ("Open Database License", "ODbL")
    ),
    "Proprietary": LicenseFamily(
        "proprietary",
        ("reserved", "proprietary", "unauthorized", "reproduced"),
        wordings=(
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
    "Public-Domain": LicenseFamily(
        "public-domain",
        ("cc", "commons", "unlicense", "public domain"),
        ("CC0", "CC0 Universal", "Unlicense"),
        wordings=(
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "This work is in the public domain.",
            "Released into the public domain.",
        ),
    ),
    "Source-Available": LicenseFamily(
        "restricted",
        ("business source", "busl", "commons", "elastic", "side public", "sspl"),
        (
            "Business Source License",
            "BUSL",
            "Commons Clause",
            "Server Side Public License",
            "SSPL",
        ),
        ("Elastic",),
    ),
}
