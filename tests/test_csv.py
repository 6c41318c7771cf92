"""Tests that CSV parsing gives the same results regardless of how the input is partitioned."""

import csv
import io

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linewise.runtime import limits
from linewise.runtime.scratch import materialize, materialize_measured
from linewise.sources import csv_feed, csv_records
from linewise.sources.archives import read_text_blocks
from linewise.sources.csv_feed import UnreadableFeedError, read_feed
from linewise.sources.csv_files import read_written_csv, write_csv
from linewise.sources.csv_records import (
    LINE_KEY,
    UnreadableCsvError,
    parse_lines,
    read_csv,
)
from tests.support.compare import assert_same_rows
from tests.support.inputs import override_spark_conf, override_limits, make_zip_bytes

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

RECORD_CASES = {
    "a carriage return in quotes": ("a,b", '1,"x\ry"\n', ("1", "x\ry")),
    "stray quotes around a line break": (
        "a,b,c,d",
        '1,5" g,"two\nlines",7" h\n',
        ("1", '5" g', "two\nlines", '7" h'),
    ),
    "one blank": ("a", " \n", (" ",)),
    "empty lines in and between records": (
        "a,b",
        '1,"a\n""b"",\n\nc"\r\n\r\n',
        ("1", 'a\n"b",\n\nc'),
    ),
    "a header of two lines": ('\n"a\nb",c', "1\n", ("1", None)),
}


@pytest.mark.parametrize("split_bytes", [13, 1 << 20])
@pytest.mark.parametrize("case", RECORD_CASES)
def test_parsed_records_are_independent_of_split_size(
    spark, tmp_path, case, split_bytes
):
    header, record, expected = RECORD_CASES[case]
    (tmp_path / "table.txt").write_bytes(f"\ufeff{header}\n{record * 4}".encode())
    with override_spark_conf(spark, {MAX_PARTITION_BYTES_KEY: split_bytes}):
        df = read_csv(spark, str(tmp_path / "table.txt"))
    assert df.columns == next(filter(None, csv.reader(io.StringIO(header))))
    assert_same_rows(df, [expected] * 4)


CSV_TOKENS = st.sampled_from(['"', '"', ",", ",", "\n", "\r\n", "a", " ", "é"])
CSV_BODIES = st.lists(CSV_TOKENS, max_size=30).map(
    lambda tokens: "".join(tokens).rstrip("\r\n")
)


@settings(
    max_examples=2,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(st.lists(CSV_BODIES, min_size=80, max_size=80, unique=True), st.integers(1, 3))
def test_parse_lines_matches_stdlib_csv_reader(spark, bodies, block_lines):
    lines = [
        (file_id, line_number // block_lines, line_number, line)
        for file_id, body in enumerate(bodies)
        for line_number, line in enumerate(f"a,b,c\n{body}".split("\n"))
    ]
    df = parse_lines(materialize(spark.createDataFrame(lines, [*LINE_KEY, "line"])))
    records = [
        record
        for body in bodies
        for record in csv.reader(io.StringIO(body, newline=""))
        if record
    ]
    assert_same_rows(
        df, [[field or None for field in [*record, "", ""][:3]] for record in records]
    )


@pytest.mark.parametrize("block_lines", [7, 1_000])
def test_header_detection_skips_leading_empty_lines(spark, block_lines):
    lines_by_file = {
        "late": [*["", "\r"] * 150, "a,b", "1,", "", "a,b", "1,"],
        "early": ["a,b\r", ",2"],
        "header only": ["", "a,b"],
        "empty": ["", "\r"],
    }
    lines = [
        (file_name, line_number // block_lines, line_number % block_lines, line)
        for file_name, file_lines in lines_by_file.items()
        for line_number, line in enumerate(file_lines)
    ]
    lines_df = materialize(spark.createDataFrame(lines[::-1], [*LINE_KEY, "line"]))
    assert_same_rows(
        parse_lines(lines_df), [("1", None), ("a", "b"), ("1", None), (None, "2")]
    )
    assert parse_lines(lines_df.filter("file = 'empty'")) is None


def test_header_detection_does_not_sort(spark, tmp_path, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    (tmp_path / "table.txt").write_text("a,b\n1,2\n")
    monkeypatch.setattr(csv_records, "materialize", explain_and_materialize)
    assert_same_rows(read_csv(spark, str(tmp_path / "table.txt")), [("1", "2")])
    plans = capsys.readouterr().out
    assert "HashAggregate" in plans and "Sort" not in plans


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    for header in ("a,b", "b,a"):
        (tmp_path / f"{header[0]}.csv").write_text(header)
    with pytest.raises(UnreadableCsvError):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("columns", [["a"], ["a", "b"]])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, columns):
    texts = [
        " x ",
        " ",
        '"q"',
        'a\\"b',
        "end\\",
        "a,b",
        "007",
        "NA",
        "#",
        "é",
        None,
        "a\rb",
        "a\r\nb",
        '"\n\n"',
        "\n",
    ]
    rows = [(text,) * len(columns) for text in texts]
    path = str(tmp_path / "table")
    write_csv(spark.createDataFrame(rows, columns), path)
    assert_same_rows(read_written_csv(spark, path, columns), rows)
    assert_same_rows(read_csv(spark, path), rows)


def test_decompresses_one_zip_member_per_task_without_loading_archive(spark, tmp_path):
    path = tmp_path / "a feed.zip"
    path.write_bytes(make_zip_bytes({f"{name}.txt": f"{name}\n1\n" for name in "abc"}))
    with override_spark_conf(spark, {"spark.sql.sources.binaryFile.maxLength": 10}):
        blocks = (
            read_text_blocks(spark, str(path))
            .filter(F.isnotnull("file"))
            .select("file", "text", F.spark_partition_id())
        )
        assert_same_rows(
            blocks,
            [
                (f"{name}.txt", f"{name}\n1", partition)
                for partition, name in enumerate("abc")
            ],
        )


@pytest.mark.parametrize("member", ["b.txt", "notes.md"])
def test_rejects_archive_with_corrupt_member(spark, tmp_path, member):
    # The corruption is synthetic.
    (tmp_path / "feed.zip").write_bytes(
        make_zip_bytes({"a.txt": "a\n1\n", member: "sound"}).replace(b"sound", b"wrong")
    )
    with pytest.raises(UnreadableFeedError):
        read_feed(spark, str(tmp_path / "feed.zip"))


def test_reads_zip_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "feed.zip").write_bytes(make_zip_bytes({"a.txt": "a\n1\n"}))
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.feeds.link./in", tmp_path.as_uri()
    )
    assert_same_rows(read_feed(spark, "viewfs://feeds/in/feed.zip")["a"], [("1",)])


def test_single_zip_member_is_parsed_across_partitions(spark, tmp_path):
    rows = [
        (f"t{i}", 2_000_000_000 + i, "two\r\nlines" if i % 7 else None)
        for i in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("\ufefftrip_id", "stop_sequence", "stop_headsign"), *rows]
    )
    (tmp_path / "feed.zip").write_bytes(
        make_zip_bytes({"stop_times.txt": buffer.getvalue()})
    )
    with override_limits(spark, {limits.TEXT_BLOCK_BYTES: 200}):
        calls = read_feed(spark, str(tmp_path / "feed.zip"))["stop_times"]
    assert_same_rows(calls, rows)
    assert calls.select(F.spark_partition_id()).distinct().count() > 1


def test_zip_lines_are_materialized_without_sorting(spark, tmp_path, monkeypatch):
    plans = []

    def explain_and_materialize(lines, measure, folder):
        lines.limit(0).write.partitionBy(folder).saveAsTable(
            "zip_lines", path=str(tmp_path / "lines")
        )
        plans.append(
            spark.sql(
                "EXPLAIN INSERT INTO zip_lines BY NAME SELECT * FROM {lines}",
                lines=lines,
            )
            .first()
            .plan
        )
        spark.sql("DROP TABLE zip_lines")
        return materialize_measured(lines, measure, folder)

    (tmp_path / "feed.zip").write_bytes(make_zip_bytes({"a.txt": "a\n1\n"}))
    monkeypatch.setattr(csv_feed, "materialize_measured", explain_and_materialize)
    assert_same_rows(read_feed(spark, str(tmp_path / "feed.zip"))["a"], [("1",)])
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]


def test_task_handles_more_zip_members_than_open_file_limit(
    spark, tmp_path, monkeypatch
):
    members = {
        f"{name}.txt": "a,b\n" + f'{name},\n\n,"two\nlines"\n' * 30 for name in "xyz"
    }
    (tmp_path / "feed.zip").write_bytes(make_zip_bytes(members | {"empty.txt": ""}))
    monkeypatch.setattr(csv_feed, "_OPEN_MEMBERS", 2)
    with override_limits(spark, {limits.TEXT_BLOCK_BYTES: 20}):
        feed = read_feed(spark, str(tmp_path / "feed.zip"))
    assert sorted(feed) == ["x", "y", "z"]
    for name, df in feed.items():
        assert_same_rows(df, [(name, None), (None, "two\nlines")] * 30)


@pytest.mark.parametrize("split_bytes", [5_000, 1 << 20])
def test_rematerializes_only_lines_near_multiline_record(
    spark, tmp_path, monkeypatch, split_bytes
):
    records = [(str(i), 'say "hi", twice' if i % 7 else "plain") for i in range(10_000)]
    records[4_000] = ("long", "\n".join(["looks,like a record"] * 1_000))
    with open(tmp_path / "table.txt", "w", newline="") as file:
        csv.writer(file).writerows([("a", "b"), *records])
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(csv_records, "materialize", materialize_and_count)
    with override_spark_conf(spark, {MAX_PARTITION_BYTES_KEY: split_bytes}):
        parsed_df = read_csv(spark, str(tmp_path / "table.txt"))
    assert_same_rows(parsed_df, records)
    assert row_counts[0] == 11_000 and max(row_counts[1:]) < 2_000
