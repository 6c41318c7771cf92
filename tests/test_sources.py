"""Tests for CSV feeds, feed archives and job output stores."""

import csv
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from linewise.operators import archive_cleaning
from linewise.plans import exports
from linewise.plans.archives import (
    clean_feed_archives,
    clean_with_missing_words,
    load_feed_archives,
)
from linewise.plans.exports_sql import AGENCY_FEED_SIZES
from linewise.plans.feeds import build_store, load_csv_feed
from linewise.plans.quality import quarantine_bad_calls
from linewise.plans.routes import route_from_store
from linewise.sources import archives, csv_feed, named_files
from linewise.sources.keyed_table import KeyedTable
from linewise.sources.named_files import write_named_files
from linewise.sources.schemas import FEED_TABLES
from linewise.sources.store import MissingTableError, Store
from linewise.sources.tables import read_parquet_feed, read_table
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.inputs import monday_timestamp, write_tables, make_zip_bytes
from tests.support.plain_archives import to_iso_date, get_reference_archive_jobs

ZIP_MEMBERS = {
    "stops.txt": 'stop_lat,stop_name,stop_id,zone.id\n1.5,NA,007,z\nnorth,"two\nlines", x \n',
    "stop_times.txt": "trip_id,departure_time,arrival_time\nt,25:00:00,\n",
    "trips.txt": "trip_id,direction_id\n",
    "routes.txt": "",
    "notes.md": "no table",
}


@pytest.fixture(params=["folder", "zip"])
def feed_path(request, tmp_path):
    if request.param == "zip":
        (tmp_path / "feed.zip").write_bytes(make_zip_bytes(ZIP_MEMBERS))
        return str(tmp_path / "feed.zip")
    for name, text in ZIP_MEMBERS.items():
        (tmp_path / name).write_text(text)
    return str(tmp_path)


def test_read_feed_assigns_types_by_column_name(spark, feed_path):
    feed = csv_feed.read_feed(spark, feed_path)
    assert feed.keys() == {"stops", "stop_times", "trips"}
    assert feed["trips"].dtypes == [("trip_id", "string"), ("direction_id", "int")]
    assert_same_rows(
        feed["stops"], [(1.5, "NA", "007", "z"), (None, "two\nlines", " x ", None)]
    )
    na_as_null_df = csv_feed.read_feed(spark, feed_path, missing_words=["NA"])["stops"]
    assert_same_rows(na_as_null_df.select("stop_name"), [(None,), ("two\nlines",)])


def test_load_csv_feed_profiles_stored_columns(spark, feed_path):
    column_profiles = {
        row[:2]: row[2:] for row in collect_rows(load_csv_feed(spark, feed_path))
    }
    assert column_profiles["stops", "stop_id"] == ("string", 2, 0, 2, 6)
    assert column_profiles["stops", "stop_lat"] == ("double", 2, 1, 1, None)
    assert column_profiles["stop_times", "departure_time_sec"] == (
        "bigint",
        1,
        0,
        1,
        None,
    )
    assert column_profiles["trips", "trip_id"] == ("string", 0, 0, 0, 0)


def test_read_feed_raises_on_missing_or_corrupt_feed(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_feed.read_feed(spark, str(tmp_path / "feed.zip"))
    # Truncate the archive to simulate corruption.
    (tmp_path / "feed.zip").write_bytes(make_zip_bytes(ZIP_MEMBERS)[:-20])
    with pytest.raises(csv_feed.UnreadableFeedError):
        csv_feed.read_feed(spark, str(tmp_path / "feed.zip"))


def get_cleaned_tables(data_dir):
    tables = {}
    for archive in get_reference_archive_jobs(data_dir).archives:
        for name, (header, rows) in archive.tables.items():
            date_indices = [
                index for index, column in enumerate(header) if "date" in column.lower()
            ]
            cleaned = [
                [
                    (to_iso_date(text) if i in date_indices else text) or ""
                    for i, text in enumerate(row)
                ]
                for row in rows
            ]
            tables[str(archive.archive_id), name.replace(".txt", "_cleaned.csv")] = [
                header,
                *cleaned,
            ]
    return tables


def read_written_tables(directory):
    tables = {}
    for path in directory.glob("*/*"):
        with path.open(encoding="utf-8", newline="") as file:
            tables[path.parent.name, unquote(path.name)] = list(csv.reader(file))
    return tables


def test_cleaning_overwrites_stale_output_and_prevents_path_traversal(
    spark, dirty_dir, tmp_path
):
    output_dir = tmp_path / "deep" / "out put"
    (output_dir / "cleaned" / "99").mkdir(parents=True)
    (output_dir / "cleaned" / "99" / "stale_cleaned.csv").write_text(
        "left by an earlier run"
    )
    clean_feed_archives(spark, dirty_dir, str(output_dir))
    assert read_written_tables(output_dir / "cleaned") == get_cleaned_tables(dirty_dir)
    assert {path.parent.parent for path in tmp_path.rglob("*.csv")} == {
        output_dir / "cleaned"
    }
    high_missing_df = (
        Store(spark, str(output_dir))
        .read("high_missing")
        .filter("archive_id = 0 AND member = 'feed_info.txt'")
    )
    assert_same_rows(
        high_missing_df.select("column_name", "missing_pct"), [("note", 50.0)]
    )


def test_results_are_independent_of_chunk_size(spark, dirty_dir, tmp_path):
    chunks = archives.unpack_archives(
        read_table(spark, dirty_dir, "feed_archives"), chunk_rows=1
    )
    report = archive_cleaning.cleaning_report(archive_cleaning.profile_columns(chunks))
    assert_same_rows(
        report, get_reference_archive_jobs(dirty_dir).clean_feed_archives()
    )
    text_chunks = archive_cleaning.cleaned_text(
        archive_cleaning.nullify_missing_words(chunks)
    )
    write_named_files(text_chunks, Store(spark, str(tmp_path)), "files")
    assert read_written_tables(tmp_path / "files") == get_cleaned_tables(dirty_dir)


def test_unsafe_names_map_to_distinct_files_under_output_dir(spark, tmp_path):
    # These unsafe file names are synthetic test inputs.
    names = ["..", "/etc/x", "é" * 300 + "a", "é" * 300 + "b", "a.gz", "", "_SUCCESS"]
    chunks = spark.createDataFrame(
        [(["..", name], name, name) for name in names], ["names", "text", "note"]
    )
    manifest = write_named_files(chunks, Store(spark, str(tmp_path)), "files").collect()
    root = tmp_path / "files"
    assert {row.note: (root / row.path).read_text("utf-8") for row in manifest} == {
        name: name for name in names
    }
    assert all((root / row.path).resolve().parent.parent == root for row in manifest)


def test_write_task_limits_in_memory_batch_size(spark, tmp_path, monkeypatch):
    oversized_count = spark.sparkContext.accumulator(0)
    original_runs = named_files._runs

    def runs_spy(batches):
        return original_runs(
            oversized_count.add(int(batch.nbytes > 4 << 20)) or batch
            for batch in batches
        )

    monkeypatch.setattr(named_files, "_runs", runs_spy)
    chunks = spark.range(0, 200, 1, 1).selectExpr(
        "array('d', 'f') AS names", "space(100000) AS text", "id AS note"
    )
    write_named_files(chunks, Store(spark, str(tmp_path)), "files")
    assert (oversized_count.value, (tmp_path / "files" / "d" / "f").stat().st_size) == (
        0,
        20_000_000,
    )


def test_cleaning_unpacks_each_archive_once(spark, dirty_dir, monkeypatch):
    open_count = spark.sparkContext.accumulator(0)
    original_open = archives._open_if_intact
    monkeypatch.setattr(
        archives,
        "_open_if_intact",
        lambda content: open_count.add(1) or original_open(content),
    )
    clean_feed_archives(spark, dirty_dir).collect()
    assert (
        open_count.value
        == read_table(spark, dirty_dir, "feed_archives")
        .filter("zip_bytes IS NOT NULL")
        .count()
    )


def test_na_values_are_nullified_before_profiling_and_date_parsing(spark, tmp_path):
    members = {
        "stops.txt": 'NA,start_date\nNA,"N/A",NULL\nna,20240230\n NA\nNone,20240229\n',
        "routes.txt": "a\n",
    }
    data_dir = write_tables(
        tmp_path,
        {
            "feed_archives": [
                (1, "a", monday_timestamp(), make_zip_bytes(members)),
                (2, "a", monday_timestamp()),
            ]
        },
    )
    assert_same_rows(
        clean_with_missing_words(spark, data_dir, f"{data_dir}/out"),
        [
            (1, "stops.txt", 1, "NA", 2, 50.0, True, 2),
            (1, "stops.txt", 2, "start_date", 1, 50.0, True, 3),
            (1, "routes.txt", 1, "a", 0, None, False, 0),
        ],
    )
    assert (
        tmp_path / "out/cleaned/1/stops_cleaned.csv"
    ).read_text() == "NA,start_date\n,\nna,\n NA,\n,2024-02-29\n"


def test_routing_ignores_stale_table_from_previous_feed(spark, tmp_path):
    tables = {
        "stops": [("A",), ("B",)],
        "transfers": [("A", "B", 2, 240)],
        "journey_requests": [(1, None, "A", "B")],
    }
    data_dir = write_tables(tmp_path, tables)
    store = Store(spark, str(tmp_path / "store"))
    feed = read_parquet_feed(spark, data_dir)
    requests = read_table(spark, data_dir, "journey_requests")
    for expected in (("ok", 240), ("no_path", None)):
        build_store(feed, store)
        assert_same_rows(
            route_from_store(store, requests)[0].select("status", "total_sec"),
            [expected],
        )
        feed.pop("transfers", None)


def test_export_writes_self_contained_feeds_and_prevents_path_traversal(
    spark, tmp_path, monkeypatch
):
    # These unsafe agency names are synthetic test inputs.
    stop_times = [(f"t{i % 2}", "P1", i, None, None, ' "x",\r\ny\r') for i in range(12)]
    tables = {
        "routes": [("r0", "../.."), ("r1", "_a=b"), ("r2", ""), ("r3", None)],
        "trips": [("t0", "r0"), ("t0", "r0"), ("t1", "r0"), ("t1", "r1")],
        "stop_times": stop_times,
        "stops": [
            ("P1", None, 1.5, None, 0, "S"),
            ("P2", None, None, None, 0, "S"),
            ("S",),
            ("elsewhere",),
        ],
        "transfers": [("P1", "S"), ("P1", "elsewhere")],
    }
    data_dir = write_tables(tmp_path, tables)
    output_dir = tmp_path / "deep" / "out"
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 5)
    assert_matches_sql(
        exports.export_agency_feeds(spark, data_dir, str(output_dir)),
        data_dir,
        AGENCY_FEED_SIZES,
    )
    assert {path.parents[2] for path in tmp_path.rglob("*.csv")} == {
        output_dir / "feeds"
    }
    feed = csv_feed.read_feed(spark, str(output_dir / "feeds" / "%2E.%2F.."))
    assert (
        feed.keys() == set(FEED_TABLES)
        and len(list(output_dir.glob("feeds/%2E*/stop_times.txt/*.csv"))) == 3
    )
    assert_same_rows(feed["stop_times"].drop("pickup_type"), stop_times)


def test_load_archives_preserves_extra_columns_and_reports_unreadable_archives(
    spark, dirty_dir, tmp_path
):
    load_feed_archives(spark, dirty_dir, str(tmp_path))
    assert "trip_segments" in Store(spark, str(tmp_path)).register_views()
    zones = spark.sql(
        "SELECT archive_id, extra_columns['zone'] FROM stops WHERE stop_lat = 0.5"
    )
    assert_same_rows(zones, [(0, "z"), (7, "z")])
    assert_same_rows(
        spark.table("unreadable_archives"),
        [(3, "missing"), *[(n, "corrupt") for n in (4, 5, 6)]],
    )


def test_union_of_accepted_and_quarantined_stop_times_equals_input(
    spark, dirty_dir, tmp_path
):
    quarantine_bad_calls(spark, dirty_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    combined_df = store.read("accepted_calls").union(
        store.read("quarantined_calls").drop("reason")
    )
    assert_same_rows(combined_df, read_table(spark, dirty_dir, "stop_times"))


def test_read_raises_missing_table_after_failed_write(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        store.write(
            "half",
            spark.range(1).select(F.raise_error("stopped").cast("int").alias("value")),
        )
    with pytest.raises(MissingTableError, match="no table 'half'"):
        store.read("half")


def test_keyed_table_handles_upserts_deletes_and_replays(spark, tmp_path):
    table = KeyedTable(Store(spark, str(tmp_path)), ("key",), max_change_sets=2)

    def make_df(*rows):
        return spark.createDataFrame(list(rows), "key string, value int")

    table.update(make_df(("a", 1), ("a", 1), ("b", 2), ("c", 3)))
    table.update(make_df(("b", 4), ("b", 5)), cleared=make_df(("c", 0)))
    for _ in range(2):
        table.update(make_df(("c", 6)), revision=2)
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 4), ("b", 5), ("c", 6)])
    assert_same_rows(table.read(before=2), [("a", 1), ("a", 1), ("b", 4), ("b", 5)])

    table.update(make_df(("d", 7)), cleared=make_df(("b", 0)))
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("c", 6), ("d", 7)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
