"""Known licence sentences, and the rules that map sentence sequences to licences."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Licence categories, ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


@dataclass(frozen=True)
class Rule:
    """Matches a licence if ``sentences`` occur in order, separated by at most ``max_gap`` unknown sentences each."""

    licence: str
    category: str
    sentences: Sequence[str]
    max_gap: int = 1


@dataclass(frozen=True)
class Catalogue:
    """Sentence variants by id, matching rules and lowercase prefilter stems. Every variant must contain a stem."""

    sentences: Mapping[str, Sequence[str]]
    rules: Sequence[Rule]
    stems: Sequence[str]

    def __post_init__(self) -> None:
        for rule in self.rules:
            if (
                rule.category not in CATEGORIES
                or not rule.sentences
                or not set(rule.sentences) <= set(self.sentences)
            ):
                raise ValueError(
                    f"The rule for {rule.licence} has an unknown category or sentence"
                )
        for variants in self.sentences.values():
            for variant in variants:
                if not any(stem in variant.lower() for stem in self.stems):
                    raise ValueError(
                        f"No stem occurs in {variant!r}, so it would never be looked for"
                    )


ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each SPDX identifier to its category and the aliases used in licence notices.
_LICENCES = {
    "MIT": ("permissive", "Expat"),
    "ISC": ("permissive",),
    "Zlib": ("permissive",),
    "Apache-2.0": ("permissive", "Apache Software License 2.0"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD", "Modified BSD"),
    "BSL-1.0": ("permissive", "Boost Software License 1.0"),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0"),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "Unlicense": ("public_domain",),
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal", "Creative Commons Zero"),
}
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", "2.0", "3.0"),
    "LGPL": ("GNU Lesser General Public License", "2.1", "3.0"),
    "AGPL": ("GNU Affero General Public License", "3.0"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no_derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non_commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non_commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non_commercial", "Attribution-NonCommercial-NoDerivatives"),
}

# Sentences from the official licence texts and standard headers.
_TEXTS = {
    "reserved": "All rights reserved.",
    "mit.grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "mit.keep_notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software."
    ),
    "isc.grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "bsd.grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "bsd.source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer."
    ),
    "bsd.binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution."
    ),
    "bsd.no_endorsement": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission."
    ),
    "bsd.no_warranty": (
        'This software is provided by the copyright holders and contributors "as is" and any express or implied '
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed."
    ),
    "apache.grant": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "mpl.grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense.grant": "This is free and unencumbered software released into the public domain.",
}
_TEXT_RULES = (
    Rule(ALL_RIGHTS_RESERVED, "proprietary", ["reserved"]),
    Rule("MIT", "permissive", ["mit.grant", "mit.keep_notice"]),
    Rule("ISC", "permissive", ["isc.grant"]),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ["bsd.grant", "bsd.source", "bsd.binary", "bsd.no_endorsement"],
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        ["bsd.grant", "bsd.source", "bsd.binary", "bsd.no_warranty"],
        max_gap=0,
    ),
    Rule("Apache-2.0", "permissive", ["apache.grant"]),
    Rule("MPL-2.0", "copyleft", ["mpl.grant"]),
    Rule("Unlicense", "public_domain", ["unlicense.grant"]),
)
_GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {title} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
    "later version."
)


def standard_catalogue() -> Catalogue:
    """Build a catalogue of texts, one-line notices and SPDX tags for common software and Creative Commons licences."""
    sentences = {sentence_id: [text] for sentence_id, text in _TEXTS.items()}
    rules = list(_TEXT_RULES)
    licences = dict(_LICENCES)
    for family, (title, *versions) in _GNU_FAMILIES.items():
        for version in versions:
            licence, aliases = f"{family}-{version}", (
                f"{title} {version}",
                f"GNU {family} {version}",
            )
            licences[licence] = ("copyleft", f"{licence}-only", *aliases)
            licences[f"{licence}-or-later"] = (
                "copyleft",
                *(f"{name} or later" for name in aliases),
            )
            sentences[f"{licence.lower()}.grant"] = [
                _GNU_GRANT.format(title=title, version=version)
            ]
            rules.append(
                Rule(f"{licence}-or-later", "copyleft", [f"{licence.lower()}.grant"])
            )
    for terms, (category, title) in _CREATIVE_COMMONS_TERMS.items():
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            name = f"Creative Commons {title} {version}"
            licences[f"CC-{terms}-{version}"] = (
                category,
                name,
                f"{name} {jurisdiction}",
            )
    for licence, (category, *aliases) in licences.items():
        sentences[f"{licence.lower()}.notice"] = [
            f"Licensed under {name}." for name in (licence, *aliases)
        ]
        rules.append(Rule(licence, category, [f"{licence.lower()}.notice"]))
    return Catalogue(
        sentences, rules, stems=("licen", "under", "right", "software", "redistribut")
    )
