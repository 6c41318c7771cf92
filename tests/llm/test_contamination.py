"""Tests for phrase search against a brute-force scan, and for contamination rule edge cases."""

import re
from random import Random

import pytest

from linewise.llm.contamination.benchmarks import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from linewise.llm.contamination.index import PositionalIndex
from linewise.llm.contamination.search import QUERY_BLOCK_BYTES, search
from linewise.llm.joins import MAX_BROADCAST_ROWS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_extra_columns_preserved,
    make_documents_df,
    table,
    with_clashing_columns,
    generate_words,
)
from tests.support.compare import assert_same_rows
from tests.support.inputs import override_limits

RNG = Random(4)
SMALL_VOCAB_TEXTS = [
    "".join(RNG.choices(["a ", "B,", "c_", "É ", "d\n"], [5, 4, 3, 1, 1], k=n % 40))
    for n in range(90)
]
TEXTS = [*EDGE_CASE_TEXTS[:-1], *SMALL_VOCAB_TEXTS]
PHRASES = [
    *[RNG.choices(["a", "b", "c", "É", "d"], k=RNG.randint(1, 6)) for _ in range(40)],
    ["a", "absent"],
    [],
]

BENCHMARK_ITEM = generate_words(1, 20)


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_phrase_matches(tokens, phrase, slop):
    def contains_phrase(start, end):
        remaining = iter(tokens[start:end])
        return all(word in remaining for word in phrase)

    spans = [
        (start, start + len(phrase) + extra)
        for start in range(len(tokens))
        for extra in range(slop + 1)
    ]
    matches = [
        (start, end)
        for start, end in spans
        if end <= len(tokens) and contains_phrase(start, end)
    ]
    return [
        (start, end)
        for start, end in matches
        if not contains_phrase(start + 1, end) and not contains_phrase(start, end - 1)
    ]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "postings")
    PositionalIndex.build(make_documents_df(spark, TEXTS), path, segment_bytes=300)
    return PositionalIndex.load(spark, path)


def test_index_contains_all_document_tokens(index):
    postings = index.table.collect()
    indexed_terms = [
        term
        for *_, term in sorted(
            (row.segment, pos, row.term) for row in postings for pos in row.positions
        )
    ]
    documents = sorted(index.documents().collect())
    assert indexed_terms == [
        word for row in documents for word in reference_tokenize(TEXTS[row.doc_id])
    ]
    assert sorted(row[2:] for row in documents) == [
        (n, len(reference_tokenize(text))) for n, text in enumerate(TEXTS)
    ]
    assert len({row.segment for row in postings}) > 10


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 2000), (1, 10**6), (4, 10**6)])
def test_search_matches_brute_force_scan(spark, index, slop, block_bytes):
    rows = [*enumerate(PHRASES), (0, PHRASES[0]), (99, None)]
    phrases = spark.createDataFrame(rows, "phrase_id int, words array<string>")
    with override_limits(spark, {QUERY_BLOCK_BYTES: block_bytes}):
        actual = search(index, phrases, slop).select(
            "doc_id", "phrase_id", "start", "end"
        )
    expected = [
        (doc_id, str(phrase_id), *match)
        for doc_id, text in enumerate(TEXTS)
        for phrase_id, phrase in enumerate(PHRASES)
        for match in reference_phrase_matches(reference_tokenize(text), phrase, slop)
    ]
    assert len(expected) > 500
    assert_same_rows(actual, expected)


def test_search_does_not_collect_phrases_to_driver(spark, index, monkeypatch):
    def fail_on_collect(*_):
        raise AssertionError("The phrases left the executors")

    phrases = spark.createDataFrame(
        list(enumerate(PHRASES)), "phrase_id int, words array<string>"
    )
    with monkeypatch.context() as patch, override_limits(
        spark, {QUERY_BLOCK_BYTES: 1000, MAX_BROADCAST_ROWS: 1}
    ):
        for name in ("collect", "toArrow", "toLocalIterator", "toPandas"):
            patch.setattr(type(phrases), name, fail_on_collect)
        actual = search(index, phrases).select("doc_id", "phrase_id", "start", "end")
    expected = [
        (doc_id, str(phrase_id), *match)
        for doc_id, text in enumerate(TEXTS)
        for phrase_id, phrase in enumerate(PHRASES)
        for match in reference_phrase_matches(reference_tokenize(text), phrase, 0)
    ]
    assert_same_rows(actual, expected)


def test_contamination_rule_edge_cases(spark):
    quote = " ".join(BENCHMARK_ITEM[:13])
    filler = generate_words(2, 300)
    items = [
        (10, " ".join(BENCHMARK_ITEM)),
        (9, quote),
        (9, quote),
        (3, "Short; item"),
        (None, "nameless item"),
        (4, "?"),
        (5,),
    ]
    uppercase_quote = ", ".join(BENCHMARK_ITEM[1:]).upper()
    cases = {
        " ".join([quote, *filler[:247]]): (260, 13, True, ["10", "9"], [(0, 13)]),
        " ".join([*filler[:248], quote]): (261, 13, False, ["10", "9"], [(248, 261)]),
        " ".join(BENCHMARK_ITEM[:12]): (12, 0, False, [], []),
        " ".join(BENCHMARK_ITEM[12:]): (8, 0, False, [], []),
        f"x {uppercase_quote} short item x short-ITEM": (
            25,
            23,
            True,
            ["10", "3"],
            [(1, 22), (23, 25)],
        ),
        "a nameless item": (3, 2, True, [], [(1, 3)]),
        None: (0, 0, False, [], []),
        f"{EDGE_CASE_TEXTS[-1]} {quote}": (
            60_013,
            13,
            False,
            ["10", "9"],
            [(60_000, 60_013)],
        ),
    }
    report = find_contamination(
        make_documents_df(spark, cases).coalesce(1), table(spark, "benchmark", items)
    )
    assert [row[1:] for row in sorted(report.collect())] == list(cases.values())


def test_drop_contaminated_handles_duplicate_ids_and_inserted_words(spark):
    padded = " ".join([*BENCHMARK_ITEM[:10], "um", "er", *BENCHMARK_ITEM[10:]])
    rows = [
        (1, padded),
        (1, padded),
        (1, "clean"),
        (None, padded),
        (None, "clean"),
        (2, None),
    ]
    documents = with_clashing_columns(table(spark, "documents", rows))
    benchmark = table(spark, "benchmark", [(1, " ".join(BENCHMARK_ITEM))])
    decontaminated = drop_contaminated(documents, benchmark, ContaminationRule(slop=2))
    assert_extra_columns_preserved(decontaminated)
    assert_same_rows(
        decontaminated.select("doc_id", "text"),
        [(1, "clean"), (None, "clean"), (2, None)],
    )
