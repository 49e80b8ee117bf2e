"""Generate labelled training sentences for licence notice detection from templates."""

import random
from collections.abc import Iterator, Mapping
from itertools import cycle, product
from typing import NamedTuple

from racklens.llm.license_notices import LicenseFamily

# Synthetic templates that declare one licence (`{0}`) or two (`{0}` and `{1}`).
POSITIVE_TEMPLATES = (
    "{granted} {0}.",
    "{word} {granted} {0} {word}.",
    "{work} is {granted} {0}.",
    "{work} is {granted} {0} {word}.",
    "{work} was {granted} {0}.",
    "{work} has been {granted} {0}.",
    "{work} may be {granted} {0}.",
    "{work} is {word} {granted} {0}.",
    "{work} is licensed to you under the terms of {0}.",
    "{work} is licensed with {0}.",
    "{work} is {0} licensed.",
    "{work} is dual-licensed under {0} and {1}.",
    "Licensed under either of {0} or {1}, at your option.",
    'Licensed under {0} (the "License")',
    "{work} is open source and {granted} {0}.",
    "{work} is {granted} {0}, without any warranty.",
    "{work} is provided as is under {0}.",
    "{work} is freely {granted} {0}.",
    "{work} is {granted} {0} or {1}.",
    "{work} falls under {0}.",
    "{granted} {0} with no warranty of any kind.",
    "{work} is {granted} {0} and {word}.",
    "{work} is {granted} {0} or any later version.",
    "{work} is under {0}.",
    "All files in this repository are under {0}.",
    "Contributions are accepted and {granted} {0}.",
    "Distributed under {0}, see the file COPYING for more information.",
    "This is an open access article {granted} {0}, which permits use in any "
    "medium, provided the original work is properly cited.",
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "{0} as published by the Free Software Foundation.",
    "You may copy, share and adapt it under the conditions of {0}.",
    "{work} may be reused according to the terms of {0}.",
    "{work} can be used in accordance with {0}.",
    "You may not use this file except in compliance with {0}.",
    "Except where otherwise noted, content on this site is {granted} {0}.",
    "Unless stated otherwise, our articles are {granted} {0}.",
    "{work} is subject to the terms of {0}.",
    "Reuse of the images is subject to {0}.",
    "{work} is covered by {0}.",
    "{work} is governed by {0}.",
    "Copying and distribution are governed by {0}, which is included in the file COPYING.",
    "{work} is protected by {0}.",
    "{work} uses {0}.",
    "{work} carries {0}.",
    "{0} applies to this work.",
    "We release our code and data under {0}.",
    "The authors license this file to you under {0}.",
    "I, the copyright holder, hereby publish it under {0}.",
    "Copyright by the authors, used under {0}.",
    "Reproduced by permission under {0}.",
    "You should have received a copy of {0} along with this program.",
    "License: {0}",
    "License: {0}, {1}",
    "The license of this project is {0}.",
    "SPDX-License-Identifier: {0}",
    "SPDX-License-Identifier: {0}-only",
    "SPDX-License-Identifier: {0}-or-later",
    "SPDX-License-Identifier: {0} OR {1}",
)

# Titles and captions, which count as declarations only if the licence name is unambiguous.
CAPTION_TEMPLATES = (
    "{0}",
    "{0} ({0})",
    "{0} Copyright (c)",
    "Photo: {word}, {0}",
    "Image by {word} ({0})",
)

# Synthetic templates that negate a licence or only mention it.
NEGATIVE_TEMPLATES = (
    "{work} is not {granted} {0} or {1}.",
    "{work} is not {granted} {0}.",
    "{work} is not {granted} {0}.",
    "{work} is not under {0}.",
    "{work} is not covered by {0}.",
    "{work} is not subject to {0}.",
    "{work} is not {0} licensed.",
    "{work} isn't {granted} {0}.",
    "{work} is no longer {granted} {0}.",
    "{work} is no longer {granted} {0}.",
    "{work} was never {granted} {0}.",
    "{work} has never been {granted} {0}.",
    "{work} cannot be {granted} {0}.",
    "{work} may not be redistributed under the terms of {0}.",
    "{work} is licensed under neither {0} nor {1}.",
    "None of these files are {granted} {0}.",
    "Nothing here is {granted} {0}.",
    "The logos aren't {granted} {0}.",
    "We do not release the data under {0}.",
    "We can't license it under {0}.",
    "{0} does not apply to this work.",
    "{work} was formerly {granted} {0}.",
    "Is it {granted} {0}?",
    "{word} {granted} {0}?",
    "If {word} {granted} {0} {word}.",
    "{word} whether {word} {granted} {0}.",
    "{word} might be {granted} {0}.",
    "{word} should be {granted} {0}.",
    "Can I sell software that is {granted} {0}?",
    "What is the difference between {0} and {1}?",
    "Why choose {0}?",
    "If a library is {granted} {0}, you must keep its notice.",
    "If it were {granted} {0}, more people would use it.",
    "Check whether the package is {granted} {0}.",
    "When you publish under {0}, others can build on your work.",
    "Many projects are {granted} {0}.",
    "Most of the packages that we studied were {granted} {0}.",
    "They should consider publishing it under {0}.",
    "The company might release it under {0} next year.",
    "{0} is a popular choice among developers.",
    "{0} is one of the oldest free software licenses.",
    "{0} is compatible with {1}.",
    "{0} is shorter than {1}.",
    "{0} was written by lawyers and first published years ago.",
    "{0} has been tested in court.",
    "{0} requires that changes are marked.",
    "{0} allows reuse in other products.",
    "{0} {word} {word}.",
    "{word} {0} {word}.",
    "{word} {0}.",
    "{word} {0} and {1}.",
    "Unlike {0}, {1} has a section on patents.",
    "This article explains the terms of {0}.",
    "This chapter compares {0} with {1}.",
    "A short history of {0}",
    "A guide to {0} for beginners",
    "Frequently asked questions about {0}",
    "The talk was about {0}.",
    "Critics say that {0} is too complicated.",
    "The court ruled that the vendor had violated {0}.",
    "We analysed how often authors choose {0}.",
    "We discussed {0} at our meeting.",
    "I prefer {0} over {1}.",
    "I have read {0} twice.",
    "Our lawyers recommend {0}.",
    "Licenses such as {0} and {1} are widely used.",
    "Examples of open licenses include {0} and {1}.",
    "There are several versions of {0}.",
    "Students learn about {0} in this course.",
)

# Synthetic sentences that contain a keyword but neither name nor declare a licence family.
HARD_NEGATIVES = (
    "All seats are reserved.",
    "Some rights reserved.",
    "These rights are reserved to the states.",
    "The minister is hereby granted leave.",
    "Creative Commons is a nonprofit organization.",
    "The bill was passed by the House of Commons.",
    "The attribution of the painting is disputed.",
    "Please cc me on the reply.",
    "The general public may visit free of charge.",
    "The facts have been in the public domain for years.",
    "Books enter the public domain when their copyright expires.",
    "They called for a redistribution of wealth in all forms.",
    "The device uses a proprietary connector.",
    "The error could not be reproduced without the patch.",
    "Unauthorized persons were seen in the building.",
    "It is a non-commercial radio station.",
    "The building is now in commercial use.",
    "Mozilla has released a new browser to the public.",
)

# Placeholder for words outside the template vocabulary. Like them, it is excluded from features.
UNKNOWN_WORD = "xxx"

# Values for the `{work}` and `{granted}` placeholders.
_WORKS = (
    "This work",
    "This software",
    "The content",
    "It",
    "This xxx",
    "Our xxx",
    "xxx",
    "xxx",
)
_VERBS = (
    "licensed",
    "released",
    "distributed",
    "published",
    "offered",
    "provided",
    "shared",
)
_GRANT_PHRASES = [
    f"{verb} under{terms}"
    for verb in (*_VERBS, "available", "made available")
    for terms in ("", "", " the terms of")
]

# Stop words used as padding around a notice.
_FILLER_WORDS = (
    *"and are as at by for from in is it of on that this to was with".split(),
    UNKNOWN_WORD,
)

_PER_FRAME, _PER_SENTENCE = 24, 12


class Example(NamedTuple):
    """A training sentence with its template index, declaration label and licence families."""

    text: str
    frame: int | None
    declares: bool
    families: list[str]


def generate_examples(families: Mapping[str, LicenseFamily]) -> Iterator[Example]:
    """Generate examples deterministically, padding half of those that allow surrounding text."""
    rng = random.Random(0)
    unambiguous = [
        (key, name) for key, family in families.items() for name in family.names
    ]
    ambiguous = [
        (key, name) for key, family in families.items() for name in family.homonyms
    ]
    unambiguous += [(key, f"{name} License") for key, name in ambiguous]
    # Cycle through the pools so every template gets both unambiguous and ambiguous names.
    name_pools = cycle(
        [cycle(names) for names in (unambiguous, unambiguous, ambiguous) if names]
    )

    def render_template(template: str, name: tuple[str, str]) -> tuple[str, list[str]]:
        licenses = [name, *rng.sample(unambiguous + ambiguous, "{1}" in template)]
        slots = {
            "work": rng.choice(_WORKS),
            "granted": rng.choice(_GRANT_PHRASES),
            "word": UNKNOWN_WORD,
        }
        text = template.format(*(license_name for _, license_name in licenses), **slots)
        return text.replace(" is ", rng.choice([" is ", " are "])), [
            key for key, _ in licenses
        ]

    def add_filler_words(text: str, variant: int) -> str:
        if variant % 2:
            return text
        prefix, suffix = (
            rng.sample(_FILLER_WORDS, rng.randint(0, 6)) for _ in range(2)
        )
        separator = [UNKNOWN_WORD] * (variant % 4 == 0)
        return " ".join([*prefix, *separator, text, *separator, *suffix])

    templates = [
        (t, t in POSITIVE_TEMPLATES)
        for t in (*POSITIVE_TEMPLATES, *NEGATIVE_TEMPLATES)
        if unambiguous
    ]
    for template_index, (template, declares) in enumerate(templates):
        for variant in range(_PER_FRAME):
            text, family_keys = render_template(template, next(next(name_pools)))
            yield Example(
                add_filler_words(text, variant), template_index, declares, family_keys
            )
    for declares, names in (True, unambiguous), (False, ambiguous):
        for name, template in product(names, CAPTION_TEMPLATES):
            text, family_keys = render_template(template, name)
            yield Example(text, None, declares, family_keys)
    notices = [
        (text, [key]) for key, family in families.items() for text in family.wordings
    ]
    for text, family_keys in notices + [(text, []) for text in HARD_NEGATIVES]:
        for variant in range(_PER_SENTENCE):
            yield Example(
                add_filler_words(text, variant), None, bool(family_keys), family_keys
            )
