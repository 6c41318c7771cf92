"""Split text into sentences, look up their ids, and match the id sequences against licence rules.

Every step is a per-row column expression, so a scan needs no Python UDFs or shuffles.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.columns import unique_column_name, sanitize_utf8
from linewise.llm.licences.catalogue import (
    CATEGORIES,
    ALL_RIGHTS_RESERVED,
    Catalogue,
    Rule,
    standard_catalogue,
)

_NOT_WORD = r"[^\p{L}\p{N}]"
# Comment markers, bullets and indentation at the start of a line.
_MARGIN = r"[^\p{L}\p{N}\n]{0,40}+"
_SENTENCE_END = rf"""(?:(?<!\b[vV])\.|[!?])["')\]*]{{0,3}}(?=\s)|\n(?={_MARGIN}\n)"""
_GRANT_VERB_PATTERN = (
    "(?:licensed|released|distributed|published|provided|(?:made )?available)"
)

# Regex replacements, applied in order, that reduce variants of a lowercase sentence to a canonical form.
_NORMALISATION_RULES = (
    (r"https?://\S+", " "),
    (r"(?<=\d)\.0\b", ""),
    (rf"{_NOT_WORD}+", " "),
    (r"licenc(?=e)", "licens"),
    (r"^ (?:\d{1,2} )?(?:spdx license identifier|license) ", " licensed under "),
    (rf"^ (?:\S+ ){{1,5}}?(?:is|are) (?={_GRANT_VERB_PATTERN} under )", " "),
    (rf"^ {_GRANT_VERB_PATTERN} under ", " licensed under "),
    (r" (?:the |an? )?terms of(?= )| (?:the|an?|license|version|v)(?= )", ""),
    (r"(?<= |gpl)v(?=\d)", " "),
    (r" neither name of .{1,200}? nor ", " neither name of holder nor "),
    (r" provided by .{1,200}? as is ", " provided by holder as is "),
    (r"^ this (?:library|file) is free ", " this program is free "),
    (r"^ \d{1,2} | {2}", " "),
)

# Each sentence is encoded as one character: "_" if it is unknown, otherwise a Unicode private use code point.
_UNKNOWN_SYMBOL = "_"
_FIRST_SYMBOL = 0xE000


def with_licences(
    documents: DataFrame, catalogue: Catalogue | None = None
) -> DataFrame:
    """Detect licences in the full ``text`` of each document and add these columns:

    - ``licence_sentences``: the 1-based ``sentence`` number and ``id`` of each known sentence;
    - ``licence_matches``: the ``licence``, ``category`` and ``first_sentence`` of each matching rule;
    - ``licences``: the sorted licence identifiers;
    - ``licence_category``: the most restrictive category, or null.

    "All rights reserved" precedes many open licences, so it sets the category only if nothing else matches.
    Null and empty texts produce empty arrays. Each row is scanned independently.
    """
    catalogue = catalogue or standard_catalogue()
    symbols = {
        sentence_id: chr(_FIRST_SYMBOL + index)
        for index, sentence_id in enumerate(catalogue.sentences)
    }
    lookup = _build_sentence_lookup(documents.sparkSession, catalogue, symbols)
    encoded_column = unique_column_name(documents, "spelling")
    text = sanitize_utf8("text")
    # Most texts contain none of the stems, so this prefilter lets them skip sentence splitting.
    has_stem = F.exists(
        F.array(F.lower(text)),
        lambda lower: reduce(or_, map(lower.contains, catalogue.stems)),
    )
    encoded = F.array_join(
        F.transform(
            _split_sentences(text, catalogue),
            lambda sentence: _lookup_symbol(sentence, lookup),
        ),
        "",
    )
    documents = documents.withColumn(
        encoded_column, F.when(has_stem, encoded).otherwise("")
    )

    match_columns = {
        "licence_sentences": _decode_sentence_ids(F.col(encoded_column), symbols),
        "licence_matches": F.array_compact(
            F.array(
                *[
                    _match_rule(F.col(encoded_column), r, symbols)
                    for r in catalogue.rules
                ]
            )
        ),
    }
    matches = F.col("licence_matches")
    grants = F.filter(matches, lambda match: match["licence"] != ALL_RIGHTS_RESERVED)
    summary_columns = {
        "licences": F.array_sort(F.array_distinct(matches["licence"])),
        "licence_category": F.coalesce(
            _strictest_category(grants), _strictest_category(matches)
        ),
    }
    return (
        documents.withColumns(match_columns)
        .withColumns(summary_columns)
        .drop(encoded_column)
    )


def normalise_sentence(sentence: Column) -> Column:
    """Lowercase a sentence and strip punctuation, articles, URLs, list numbers and copyright holder names."""
    padded = F.concat(F.lit(" "), F.lower(sentence), F.lit(" "))
    return F.trim(
        reduce(
            lambda text, rule: F.regexp_replace(text, *rule),
            _NORMALISATION_RULES,
            padded,
        )
    )


def _build_sentence_lookup(
    spark: SparkSession, catalogue: Catalogue, symbols: dict[str, str]
) -> Column:
    """Build a map from normalised catalogue sentences to symbols, using the same normalisation as for documents."""
    sentence_ids, texts = zip(
        *[
            (sentence_id, text)
            for sentence_id, variants in catalogue.sentences.items()
            for text in variants
        ]
    )
    (normalised_texts,) = (
        spark.range(1, numPartitions=1)
        .select(F.transform(F.lit(list(texts)), normalise_sentence))
        .first()
    )
    lookup: dict[str, str] = {}
    for sentence_id, normalised in zip(sentence_ids, normalised_texts):
        if lookup.setdefault(normalised, symbols[sentence_id]) != symbols[sentence_id]:
            raise ValueError(f"Two sentences of the catalogue read {normalised!r}")
    return F.map_from_arrays(F.lit(list(lookup)), F.lit(list(lookup.values())))


def _split_sentences(text: Column, catalogue: Catalogue) -> Column:
    """Split text into sentences.

    A single newline may just be a line wrap, so it is a boundary only before the capitalised start of a known sentence.
    """
    all_variants = [
        variant.lower()
        for variants in catalogue.sentences.values()
        for variant in variants
    ]
    prefixes = {" ".join(re.findall(r"\w+", variant)[:2]) for variant in all_variants}
    prefixes |= {
        "released under",
        "distributed under",
        "spdx license",
        "this work",
        "this file",
        "this library",
    }
    prefix_pattern = "|".join(
        sorted(prefix.replace(" ", r"\W{1,20}") for prefix in prefixes)
    )
    newline_boundary = rf"\n(?={_MARGIN}(?:\d{{1,2}}[.)]\s+)?(?=\p{{Lu}})(?i:{prefix_pattern}|licen[cs]e(?=:))\b)"
    segments = F.split(
        text, rf"{_SENTENCE_END}|{newline_boundary}|:(?<=conditions:|met:)"
    )
    return F.filter(segments, lambda segment: segment.rlike(r"\p{L}"))


def _lookup_symbol(sentence: Column, lookup: Column) -> Column:
    """Look up the symbol for a sentence.

    Falls back to the first line, because a notice without a full stop merges with the line after it.
    """
    first_line = F.regexp_extract(sentence, r"[\p{L}\p{N}].*", 0)
    first_line_symbol = F.when(
        sentence.contains("\n"),
        F.try_element_at(lookup, normalise_sentence(first_line)),
    )
    return F.coalesce(
        F.try_element_at(lookup, normalise_sentence(sentence)),
        first_line_symbol,
        F.lit(_UNKNOWN_SYMBOL),
    )


def _decode_sentence_ids(encoded: Column, symbols: dict[str, str]) -> Column:
    sentence_ids = F.lit(list(symbols))

    def decode_symbol(symbol: Column, index: Column) -> Column:
        sentence_id = F.get(sentence_ids, F.ascii(symbol) - _FIRST_SYMBOL)
        return F.when(
            sentence_id.isNotNull(),
            F.struct((index + 1).alias("sentence"), sentence_id.alias("id")),
        )

    return F.array_compact(F.transform(F.split(encoded, ""), decode_symbol))


def _match_rule(encoded: Column, rule: Rule, symbols: dict[str, str]) -> Column:
    pattern = f"{_UNKNOWN_SYMBOL}{{0,{rule.max_gap}}}".join(
        symbols[sentence_id] for sentence_id in rule.sentences
    )
    position = F.regexp_instr(encoded, F.lit(pattern))
    rule_fields = [
        F.lit(rule.licence).alias("licence"),
        F.lit(rule.category).alias("category"),
    ]
    match = F.struct(*rule_fields, position.alias("first_sentence"))
    return F.when(position > 0, match)


def _strictest_category(matches: Column) -> Column:
    categories = F.lit(list(CATEGORIES))
    max_rank = F.array_max(
        F.transform(
            matches, lambda match: F.array_position(categories, match["category"])
        )
    )
    return F.get(categories, (max_rank - 1).cast("int"))
