"""Tests for licence detection. All copyright holders and projects are fictional."""

import textwrap

import pytest

from linewise.llm.licences.catalogue import (
    ALL_RIGHTS_RESERVED,
    Catalogue,
    Rule,
    standard_catalogue,
)
from linewise.llm.licences.scanner import with_licences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_prose,
    with_clashing_columns,
)

LICENCE_CATALOGUE = standard_catalogue()


def get_licence_sentence(name):
    return LICENCE_CATALOGUE.sentences[name][0]


def make_comment_header(*paragraphs, margin=" * ", width=60):
    """Format paragraphs as a line-wrapped comment block."""
    return f"\n{margin}\n".join(
        textwrap.indent(textwrap.fill(text, width), margin) for text in paragraphs
    )


def make_bsd_licence(*clauses):
    numbered_clauses = [
        f"{number}. {get_licence_sentence(f'bsd.{name}')}"
        for number, name in enumerate(clauses, 1)
    ]
    notice = "Copyright (c) 2020 Acme. All rights reserved."
    disclaimer = get_licence_sentence("bsd.no_warranty").upper()
    text = make_comment_header(
        notice, get_licence_sentence("bsd.grant"), *numbered_clauses, disclaimer
    )
    return text.replace("the copyright holder nor", "Acme Widgets nor")


CASES = {
    f"{generate_prose(1)}\nReleased under the MIT License.": (["MIT"], "permissive"),
    "no full stop here\nLicensed under the Apache License, Version 2.0.\nmore": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    "Widgets is distributed under the terms of the GPLv2 licence.": (
        ["GPL-2.0"],
        "copyleft",
    ),
    "LICENSED UNDER CC BY-NC 4.0. Licensed under CC BY 4.0!": (
        ["CC-BY-4.0", "CC-BY-NC-4.0"],
        "non_commercial",
    ),
    f"{generate_prose(2)} All rights reserved.": ([ALL_RIGHTS_RESERVED], "proprietary"),
    "Copyright Acme\n"
    + make_comment_header(
        get_licence_sentence("mit.grant"),
        get_licence_sentence("mit.keep_notice"),
        margin="",
    ): (["MIT"], "permissive"),
    make_comment_header(
        get_licence_sentence("mit.keep_notice"), get_licence_sentence("mit.grant")
    ): ([], None),
    make_comment_header(
        get_licence_sentence("mit.grant"),
        "One.",
        "Two.",
        get_licence_sentence("mit.keep_notice"),
    ): ([], None),
    make_bsd_licence("source", "binary", "no_endorsement"): (
        ["BSD-3-Clause", ALL_RIGHTS_RESERVED],
        "permissive",
    ),
    make_bsd_licence("source", "binary"): (
        ["BSD-2-Clause", ALL_RIGHTS_RESERVED],
        "permissive",
    ),
    "This work is not licensed under the MIT License.": ([], None),
    "We discussed whether the MIT License suits us. Licensed under CC BY-NC 9.0.": (
        [],
        None,
    ),
    EDGE_CASE_TEXTS[-1] + "\nReleased under the ISC License.": (["ISC"], "permissive"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], None)),
}


def test_detects_notices_and_headers_without_false_positives(spark):
    scanned_df = with_licences(
        with_clashing_columns(make_documents_df(spark, [*CASES, *CASES]))
    )
    assert_extra_columns_preserved(scanned_df, "licences")
    rows = sorted(scanned_df.select("doc_id", "licences", "licence_category").collect())
    assert [row[1:] for row in rows] == [*CASES.values()] * 2


def test_every_rule_matches_regardless_of_line_wrapping(spark):
    cases = [
        (rule, width)
        for rule in LICENCE_CATALOGUE.rules
        for width in (25, 47, 72, 1000)
    ]
    texts = [
        make_comment_header(
            *map(get_licence_sentence, rule.sentences), margin="// ", width=width
        )
        for rule, width in cases
    ]
    for row in with_licences(make_documents_df(spark, texts)).collect():
        rule, _ = cases[row.doc_id]
        assert [tuple(sentence) for sentence in row.licence_sentences] == list(
            enumerate(rule.sentences, 1)
        )
        assert [tuple(match) for match in row.licence_matches] == [
            (rule.licence, rule.category, 1)
        ]


def test_supports_custom_catalogue(spark):
    sentences = {"look": ["You may look at this."], "touch": ["You may not touch it."]}
    catalogue = Catalogue(
        sentences, [Rule("Museum", "proprietary", ["look", "touch"])], stems=["may"]
    )
    documents_df = make_documents_df(
        spark, ["Hello. YOU MAY LOOK AT THIS! Really. You may not touch it"]
    )
    row = with_licences(documents_df, catalogue).first()
    assert [tuple(match) for match in row.licence_matches] == [
        ("Museum", "proprietary", 2)
    ]
    with pytest.raises(ValueError, match="No stem"):
        Catalogue(sentences, [], stems=["look"])
