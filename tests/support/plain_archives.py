"""In-memory reference implementations of the archive jobs, processing one archive at a time."""

import csv
import io
import re
import zipfile
import zlib
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime
from functools import cache
from itertools import pairwise
from statistics import fmean

from linewise.sources.schemas import STORED_TABLES
from tests.support.compare import run_duckdb_query
from tests.support.plain_routes import Graph


def parse_int(text):
    return (
        int(text) if re.fullmatch(r"\s*[+-]?\d{1,9}\s*", text or "", re.ASCII) else None
    )


def parse_float(text):
    return (
        float(text)
        if re.fullmatch(
            r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "", re.ASCII
        )
        else None
    )


def parse_time_seconds(text):
    fields = [parse_int(field) for field in (text or "").split(":")[:3]]
    return (
        None
        if len(fields) < 3 or None in fields
        else (fields[0] * 60 + fields[1]) * 60 + fields[2]
    )


def to_iso_date(text):
    match = re.fullmatch(r"(\d{4})(\d\d)(\d\d)", text or "", re.ASCII)
    try:
        return match and date(*map(int, match.groups())).isoformat()
    except ValueError:
        return None


def build_segments(stop_times, trips):
    """``(from_stop_id, to_stop_id, duration_sec)`` per segment."""
    by_trip = defaultdict(list)
    for row in stop_times:
        times = parse_time_seconds(row.get("arrival_time")), parse_time_seconds(
            row.get("departure_time")
        )
        by_trip[row.get("trip_id")].append(
            (parse_int(row.get("stop_sequence")), *times, row.get("stop_id"))
        )
    by_trip.pop(None, None)
    return [
        (start[3], end[3], None if None in (end[1], start[2]) else end[1] - start[2])
        for trip in trips
        for start, end in pairwise(
            sorted(by_trip[trip.get("trip_id")], key=_nulls_first_key)
        )
        if end[3] is not None
    ]


def _nulls_first_key(call):
    return [(value is not None, value) for value in call]


def _drop_nulls(values):
    return [value for value in values if value is not None]


@dataclass
class Archive:
    archive_id: int
    feed_name: str
    published_at: datetime
    content: bytes | None

    def __post_init__(self):
        self.files, self.tables, self.problem = (
            {},
            {},
            "missing" if self.content is None else None,
        )
        try:
            with zipfile.ZipFile(io.BytesIO(self.content)) as archive:
                self.files = {
                    name: archive.read(name)
                    for name in archive.namelist()
                    if not name.endswith("/")
                }
        except (zipfile.BadZipFile, zlib.error):
            self.problem = self.problem or "corrupt"
        for name, data in self.files.items():
            if name.endswith(".txt"):
                records = [
                    row
                    for row in csv.reader(
                        io.StringIO(data.decode("utf-8-sig"), newline="")
                    )
                    if row
                ]
                if records:
                    column_count = len(records[0])
                    padded_rows = [
                        (row + [""] * column_count)[:column_count]
                        for row in records[1:]
                    ]
                    self.tables[name] = records[0], [
                        [field or None for field in row] for row in padded_rows
                    ]

    @property
    def age(self):
        return self.published_at, self.archive_id

    def rows(self, table):
        header, rows = self.tables.get(f"{table}.txt", ((), ()))
        return [dict(zip(header, row, strict=True)) for row in rows]

    def segments(self):
        if {"stop_times.txt", "trips.txt"} <= self.tables.keys():
            return build_segments(self.rows("stop_times"), self.rows("trips"))
        return None

    def rides(self):
        durations = defaultdict(list)
        for src, dst, duration in self.segments():
            durations[src, dst].append(duration)
        return {
            pair: min(_drop_nulls(values), default=None)
            for pair, values in durations.items()
            if None not in pair
        }


class ReferenceArchiveJobs:
    """Reference archive jobs. Each method yields the expected rows for the job of the same name."""

    def __init__(self, data_dir):
        self.archives = [
            Archive(*row) for row in run_duckdb_query(data_dir, "FROM feed_archives")
        ]
        self.archives.sort(key=lambda archive: archive.age)
        self.feeds = defaultdict(list)
        for archive in self.archives:
            self.feeds[archive.feed_name].append(archive)

    def archive_members(self):
        for archive in self.archives:
            if archive.problem:
                yield archive.archive_id, None, archive.problem, None, None, None
            for name, data in archive.files.items():
                header, rows = archive.tables.get(name, (None, None))
                status = (
                    "table"
                    if header
                    else "empty" if name.endswith(".txt") else "ignored"
                )
                yield archive.archive_id, name, status, len(
                    data
                ), header, header and len(rows)

    def archive_stops(self):
        for archive in self.archives:
            for stop in archive.rows("stops"):
                coordinates = parse_float(stop.get("stop_lat")), parse_float(
                    stop.get("stop_lon")
                )
                yield archive.archive_id, stop.get("stop_id"), stop.get(
                    "stop_name"
                ), *coordinates, stop.get("stop_desc")

    def archive_missing_profile(self):
        for archive in self.archives:
            for name, (header, rows) in archive.tables.items():
                for index, column in enumerate(header):
                    null_count = sum(row[index] is None for row in rows)
                    null_pct = 100 * null_count / len(rows) if rows else None
                    yield archive.archive_id, name, index + 1, column, null_count, null_pct, 10 * null_count > len(
                        rows
                    )

    def clean_feed_archives(self):
        for archive_id, name, status, *_ in self.archive_members():
            if status in ("missing", "corrupt", "empty"):
                yield archive_id, name, status, *[None] * 7
        for archive in self.archives:
            for name, (header, rows) in archive.tables.items():
                columns = [
                    (column, _drop_nulls(row[index] for row in rows))
                    for index, column in enumerate(header)
                ]
                sparse_columns = [
                    column
                    for column, values in columns
                    if 10 * (len(rows) - len(values)) > len(rows)
                ]
                date_columns = [
                    (column, values)
                    for column, values in columns
                    if "date" in column.lower()
                ]
                dates = [
                    to_iso_date(value) for _, values in date_columns for value in values
                ]
                date_range = min(_drop_nulls(dates), default=None), max(
                    _drop_nulls(dates), default=None
                )
                summary = (
                    name.replace(".txt", "_cleaned.csv"),
                    len(rows),
                    sparse_columns,
                    [column for column, _ in date_columns],
                )
                yield archive.archive_id, name, "cleaned", *summary, dates.count(
                    None
                ), *date_range

    def load_feed_archives(self):
        for archive in self.archives:
            tables = {
                table: archive.rows(table)
                for table in STORED_TABLES
                if f"{table}.txt" in archive.tables
            }
            times = {
                "stop_times": [
                    parse_time_seconds(row.get("arrival_time"))
                    for row in archive.rows("stop_times")
                ]
            }
            if (segments := archive.segments()) is not None:
                tables["trip_segments"], times["trip_segments"] = segments, [
                    segment[2] for segment in segments
                ]
            for table, rows in tables.items():
                non_null_times = _drop_nulls(times.get(table, ()))
                yield archive.archive_id, table, len(rows), (
                    sum(non_null_times) if non_null_times else None
                )

    def route_feed_archives(self):
        for archive in self.archives:
            if archive.segments() is None:
                continue
            rides, transfer_times = archive.rides(), defaultdict(list)
            nodes = {
                *_drop_nulls(stop.get("stop_id") for stop in archive.rows("stops"))
            }.union(*rides)
            for transfer in archive.rows("transfers"):
                pair = transfer.get("from_stop_id"), transfer.get("to_stop_id")
                if len(nodes.intersection(pair)) == 2:
                    transfer_times[pair].append(
                        max(parse_int(transfer.get("min_transfer_time")) or 0, 0) or 180
                    )
            edges = rides | {
                pair: min(durations) for pair, durations in transfer_times.items()
            }
            graph = Graph(edges)
            times = [
                cost
                for node in nodes
                for cost, hops, _ in graph.routes_from(node).values()
                if hops
            ]
            stats = (
                len(times),
                fmean(times) if times else None,
                max(times, default=None),
            )
            yield archive.archive_id, archive.feed_name, len(nodes), len(edges), *stats

    def feed_version_changes(self):
        for feed, archives in self.feeds.items():
            for previous, current in pairwise(
                archive for archive in archives if archive.segments() is not None
            ):
                old, new = previous.rides(), current.rides()
                for pair in {pair for pair, _ in old.items() ^ new.items()}:
                    change_type = (
                        "added"
                        if pair not in old
                        else "removed" if pair not in new else "retimed"
                    )
                    yield current.archive_id, *pair, feed, previous.archive_id, change_type, old.get(
                        pair
                    ), new.get(
                        pair
                    )

    def refresh_feed_store(self):
        for feed, archives in self.feeds.items():
            latest_by_table = {
                table: archive
                for archive in archives
                for table in STORED_TABLES
                if f"{table}.txt" in archive.tables
            }
            for table, archive in latest_by_table.items():
                yield feed, table, archive.archive_id, len(archive.rows(table))
            if {"stop_times", "trips"} <= latest_by_table.keys():
                segments = build_segments(
                    latest_by_table["stop_times"].rows("stop_times"),
                    latest_by_table["trips"].rows("trips"),
                )
                yield feed, "trip_segments", None, len(segments)

    def feed_status(self):
        for feed, archives in self.feeds.items():
            readable_archives = [archive for archive in archives if not archive.problem]
            latest_summary = None, None, None
            if readable_archives:
                latest = readable_archives[-1]
                segments = readable_archives[-1].segments()
                latest_summary = (
                    latest.archive_id,
                    latest.published_at,
                    None if segments is None else len(segments),
                )
            yield feed, len(archives), len(archives) - len(
                readable_archives
            ), *latest_summary


get_reference_archive_jobs = cache(ReferenceArchiveJobs)
