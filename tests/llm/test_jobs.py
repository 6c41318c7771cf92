"""Tests for the corpus jobs on sample data, empty tables and edge-case rows."""

import re

import pytest
from pyspark.sql import functions as F

from linewise.llm import jobs, jobs_sql
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    SCHEMAS,
    generate_low_quality_text,
    generate_prose,
    table,
    write_corpus,
)
from tests.support.compare import assert_matches_sql, assert_same_rows, run_duckdb_query

LEADING_COLUMNS = {
    jobs.extract_main_text: "page_id bigint, url string, text string, n_chars bigint",
    jobs.shard_documents: "doc_id bigint, text string",
    jobs.group_near_duplicates: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.judge_repetition: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean",
    jobs.scan_secrets: "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
    "spans string",
    jobs.score_quality: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.identify_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.report_contamination: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
    "contaminated boolean",
    jobs.scan_licences: "doc_id bigint, n_licences bigint, licences string",
    jobs.mix_sources: "doc_id bigint, text string",
}
SQL_BY_JOB = {
    jobs.group_near_duplicates: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.judge_repetition: jobs_sql.REPETITION,
    jobs.report_contamination: jobs_sql.CONTAMINATION,
}


@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, job):
    result_df = job(spark, write_corpus(tmp_path))
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(LEADING_COLUMNS[job])
    assert result_df.collect() == []


@pytest.fixture(scope="module")
def odd_dirs(spark, tmp_path_factory):
    """Write the edge-case rows twice: as is, and reversed and repartitioned with extra columns whose names clash."""
    texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_prose, range(20)),
        *map(generate_low_quality_text, range(9)),
        generate_prose(0),
        f"{generate_prose(1)} All rights reserved.",
    ]
    documents = [
        (n, text, ("en", "de", None)[n % 3], ("src1", None)[n % 2])
        for n, text in enumerate(texts)
    ]
    urls = ("https://example.com/a", "no address", None)
    tables = {
        "documents": [*documents, (None, generate_prose("nameless"), "en")],
        "pages": [
            (n, urls[n % 3], text and f"<div class=post><p>{text}</div>")
            for n, text in enumerate(texts)
        ],
        "labels": [(3, None), (None, 1), *[(n, int(9 <= n < 29)) for n in range(38)]],
        "benchmark": [
            (1, None),
            (2, ""),
            (None, generate_prose(4, 20)),
            (3, generate_prose(5, 20)),
        ],
    }
    tables = {name: [*rows, rows[-1], ()] for name, rows in tables.items()}
    output_columns = re.findall(r"(\w+) \w+", ",".join(LEADING_COLUMNS.values()))
    column_names = {
        *CLASHING_NAMES,
        *output_columns,
        *(name for schema in SCHEMAS.values() for name in schema.names),
    }
    repartitioned_dir = tmp_path_factory.mktemp("scattered")
    for name, rows in tables.items():
        extra_columns = dict.fromkeys(
            sorted(column_names - set(SCHEMAS[name].names)), F.lit("mine")
        )
        table(spark, name, rows[::-1]).withColumns(extra_columns).repartition(
            3
        ).write.parquet(f"{repartitioned_dir}/{name}.parquet")
    return write_corpus(tmp_path_factory.mktemp("plain"), **tables), str(
        repartitioned_dir
    )


@pytest.mark.parametrize("job", LEADING_COLUMNS)
def test_edge_case_results_are_independent_of_file_layout_and_extra_columns(
    spark, odd_dirs, job
):
    baseline_df, repartitioned_df = (job(spark, data_dir) for data_dir in odd_dirs)
    expected = baseline_df.toArrow()
    assert len(expected) > 10
    assert_same_rows(repartitioned_df.select(baseline_df.columns), expected)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, SQL_BY_JOB[job])


@pytest.mark.parametrize(
    ("job", "truth", "is_right"),
    [
        (jobs.score_quality, "labels", "predicted = quality"),
        (jobs.identify_languages, "documents", "lang_pred = lang"),
    ],
)
def test_model_accuracy_on_held_out_documents(spark, sample_dir, job, truth, is_right):
    held_out_df = (
        job(spark, sample_dir)
        .filter("held_out")
        .join(jobs.read_corpus_table(spark, sample_dir, truth), "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", f"avg(int({is_right}))"
    ).first()
    assert count > 10 and accuracy >= 0.9


def test_secret_counts_and_digests(spark, sample_dir):
    scanned_df = jobs.scan_secrets(spark, sample_dir).filter(
        "n_crf > 0 or base_sha256 = sha2(spans, 256)"
    )
    query = (
        "SELECT doc_id, len(regexp_extract_all(text, '[0-9a-f]{24,}')) FROM documents"
    )
    assert_same_rows(
        scanned_df.select("doc_id", "n_hex"), run_duckdb_query(sample_dir, query)
    )


@pytest.mark.parametrize(
    ("job", "python_steps"),
    [
        (jobs.judge_repetition, 1),
        (jobs.extract_main_text, 1),
        (jobs.scan_licences, 0),
        (jobs.mix_sources, 0),
    ],
)
def test_plan_has_no_shuffle_and_at_most_one_python_udf(
    spark, sample_dir, capsys, job, python_steps
):
    job(spark, sample_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert len(set(re.findall(r"pythonUDF\d+#\d+", plan))) == python_steps
