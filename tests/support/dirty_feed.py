"""Generate a small feed with many data quality issues. All rows and defects are synthetic."""

import random

from tests.support.inputs import format_gtfs_time, monday_timestamp, make_zip_bytes

# Towns near the antimeridian, at the north pole and at (0, 0). Only the first two are connected to the hub.
TOWNS = {"A": (-17.0, 179.996), "É": (89.998, 20.0), "00": (0.0, 0.0)}
STATIONS_PER_TOWN = 6
EDGE_CASE_TIMES = (
    None,
    "",
    "tbd",
    "08:05",
    "08:05:00.5",
    " 8:05:00",
    "+08:05:00",
    "07:65:00",
    "08:05:00:00",
    "-1:00:00",
)
SERVICES = ("WEEK", "WEEK", "WEEK", "DAILY", "EXTRA", "BROKEN", "UNKNOWN")


def make_dirty_tables(seed):
    """Return all input tables as lists of tuples, keyed by table name."""
    rng = random.Random(seed)
    stops = _stops(rng)
    trips, stop_times = _make_timetable(rng)
    stop_ids = (
        [stop[0] for stop in stops]
        + [stop_time[1] for stop_time in stop_times[::3]]
        + ["nowhere", "hub"]
    )
    return {
        "stops": stops,
        "routes": [
            (f"{town}{line}", town if line else None, 'a,"b"\r\nc ')
            for town in TOWNS
            for line in range(2)
        ],
        "trips": _corrupt_rows(rng, trips, keep=(0,)),
        "stop_times": _corrupt_rows(rng, stop_times, keep=(0, 2)),
        "transfers": _corrupt_rows(rng, _make_transfers(rng), keep=()),
        "calendar": [
            ("WEEK", 1, 1, 1, 1, 1, 0, 0, "20240219", "20240228"),
            ("WEEK", 1, None, 1, 0, 1, 0, 2, "20240226", "20240310"),
            *[("DAILY", 1, 1, 1, 1, 1, 1, 1, "20240225", "20240229")] * 2,
            ("BROKEN", 1, 1, 1, 1, 1, 1, 1, "20240301", "20240201"),
            ("BROKEN", 1, 1, 1, 1, 1, 1, 1, "20230229", "2024-03-01"),
            ("BROKEN", 1, 1, 1, 1, 1, 1, 1, "", None),
        ],
        "calendar_dates": [
            *[("EXTRA", "20240227", 1)] * 2,
            ("EXTRA", "20240226", 1),
            ("EXTRA", "20240226", 2),
            ("EXTRA", "99991231", 1),
            ("WEEK", "20240227", 2),
            ("WEEK", "20240226", 1),
            ("DAILY", "20240226", None),
            ("DAILY", "2024226", 2),
        ],
        "journey_requests": _corrupt_rows(
            rng, _make_requests(rng, stop_ids), keep=(0,)
        ),
        "stop_time_updates": _corrupt_rows(
            rng, _make_updates(rng, stop_times), keep=(0, 1)
        ),
        "feed_archives": _make_archives(),
    }


def _corrupt_rows(rng, rows, keep):
    """Randomly null values outside the ``keep`` column indices, duplicate some rows, and shuffle the result."""
    rows = [
        tuple(
            None if i not in keep and rng.random() < 0.03 else v
            for i, v in enumerate(row)
        )
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 25)
    return rng.sample(rows, len(rows))


def _stops(rng):
    stops = [
        ("HUB", "Hub", 0.0, 0.0, None),
        ("far", "NA", 91.0, 0.0, 0),
        ("nan", "", float("nan"), 1.0, 0, "lost"),
    ]
    for town, (lat, lon) in TOWNS.items():
        for index in range(STATIONS_PER_TOWN):
            station = f"{town}{index}"
            station_lon = (lon + 0.002 * index + 180) % 360 - 180
            stops += [
                (station, f' "{station}"', lat, station_lon, 1),
                (f"{station}E", None, lat, None, 2, station),
            ]
            for suffix in "NS"[: 1 if station == "A4" else 2]:
                platform_lat = lat + rng.random() / 1e3
                location_type = rng.choice([0, None])
                stops.append(
                    (
                        station + suffix,
                        station,
                        platform_lat,
                        station_lon,
                        location_type,
                        station,
                    )
                )
    return stops


def _make_timetable(rng):
    trips = [("no calls", "A0", "WEEK", 0)]
    stop_times = [("no trip", "A0N", 1, "08:00:00", "08:00:00")]
    for index in range(150):
        town, direction, trip_id = (
            rng.choice(list(TOWNS)),
            rng.randrange(2),
            f"t{index}",
        )
        stations = sorted(
            rng.sample(range(STATIONS_PER_TOWN), rng.choice([1, 4, 6, 6])),
            reverse=bool(direction),
        )
        stops = [f"{town}{station}{'NS'[direction]}" for station in stations]
        if index % 5 == 0:
            stops = rng.choice(
                [
                    ["A0S", "HUB", "É0N"],
                    ["É0S", "HUB", "A0N"],
                    ["HUB", "spur", "HUB", "trap "],
                ]
            )
        route_id = f"{town}{rng.randrange(3)}"
        trips += [
            (trip_id, route_id, rng.choice(SERVICES), direction)
            for _ in range(1 + (index % 11 == 0))
        ]
        current_sec = rng.choice([7, 8, 17, 23, 24]) * 3600 + 300 * rng.randrange(12)
        sequence = 0
        for stop in stops:
            times = [
                current_sec,
                current_sec := current_sec + rng.choice([0, 0, 0, 30]),
            ]
            time_strings = [
                (
                    rng.choice(EDGE_CASE_TIMES)
                    if rng.random() < 0.02
                    else format_gtfs_time(time)
                )
                for time in times
            ]
            time_strings = ["", None] if rng.random() < 0.06 else time_strings
            stop_times.append(
                (
                    trip_id,
                    stop,
                    sequence,
                    *time_strings,
                    None,
                    rng.choice([0] * 12 + [1]),
                )
            )
            current_sec += rng.choices(
                [60, 120, 180, 0, 3600, -60], [30, 40, 30, 1, 1, 0.5]
            )[0]
            sequence += rng.choices([1, 10, 0], [20, 5, 1])[0]
    return trips, stop_times


def _make_transfers(rng):
    stop_pairs = [("A1N", "A2N"), ("A4S", "A4N"), ("A2N", "A2N"), ("A2N", "nowhere")]
    stop_pairs += [("A1", "A2"), ("É3", "É3"), ("001", "002S")]
    for town in TOWNS:
        for index in (0, 2, 5):
            stop_pairs += [
                (f"{town}{index}N", f"{town}{index}S"),
                (f"{town}{index}S", f"{town}{index}N"),
            ]
    return [
        (*pair, 2, rng.choice([0, -5, 60, 120, 240]))
        for pair in stop_pairs + stop_pairs[::4]
    ]


def _make_requests(rng, stop_ids):
    requests = []
    for request_id in range(300):
        origin = rng.choice(stop_ids)
        nearby_stops = [stop_id for stop_id in stop_ids if stop_id[0] == origin[0]]
        timestamp = monday_timestamp(
            days=rng.randrange(3),
            hours=rng.choice([0, 7, 8, 17, 23]),
            seconds=rng.uniform(0, 3600),
        )
        requests.append(
            (
                request_id,
                timestamp,
                origin,
                rng.choice(nearby_stops if request_id % 3 else stop_ids),
            )
        )
    return [
        *requests,
        (300, monday_timestamp(), "nowhere", "nowhere"),
        (301, monday_timestamp(), "far", "far"),
    ]


def _make_updates(rng, stop_times):
    updates = []
    for update_id, (trip_id, stop, sequence, arrival, *_) in enumerate(
        rng.choices(stop_times[:150], k=80)
    ):
        operation = rng.choice(["upsert", "upsert", "delete", "UPSERT"])
        values = (
            rng.choice([stop, stop, "new stop"]),
            arrival,
            rng.choice([arrival, "tbd"]),
        )
        updates.append(
            (
                update_id,
                monday_timestamp(hours=rng.randrange(3)),
                operation,
                trip_id,
                sequence + update_id % 7 // 6,
                *values,
            )
        )
    return updates


def _make_archives():
    stops = "\ufeffstop_lon,stop_id,stop_name,stop_lat,zone\r\n"
    stops += '1e1,007," NA, ""x""\r\ny", +.5 ,z\r\n\r\n"40,7",NA\r\n,,,n/a,,surplus\r\n1,007\r\n'
    trips = "trip_id,route_id,direction_id\nt,r,x\nt,q,1\n,r,0\nu,,\n"
    header = "stop_sequence,trip_id,stop_id,arrival_time,departure_time\n"
    stop_times_v1 = (
        header + "10,t,NA,8:02:00,8:02:00\n 2 ,t,007,8:00:00,8:00:00\n1.0,t,z,bad\n"
    )
    stop_times_v1 += "1,,a\n2,,b\n1,u,NA,,9:00:00\n2,u,q,8:00:00"
    stop_times_v2 = (
        header + "1,t,007,8:00:00,8:00:00\n2,t,NA,8:03:00,8:03:00\n3,t,new,8:03:00,\n"
    )
    extra_members = {
        "transfers.txt": "from_stop_id,to_stop_id,min_transfer_time\nNA,007,0\nNA,007,200\nq,z,5\nq,gone,5\nq,q,1\n",
        "feed_info.txt": 'Feed_End_DATE,last_updated,note\n99991231,today,"a,b"\n20230229,00010101,\n',
        "one_column.txt": 'date\n""\n20240229\nnever\n',
        "../../escape.txt": "a\n1\n",
        "old/": "",
        "old/stops.txt": "stop_id\nancient\n",
        "routes.txt": "\n\r\n",
        "NOTICE.TXT": "not a table",
    }
    full_archive = make_zip_bytes(
        {
            "stops.txt": stops,
            "trips.txt": trips,
            "stop_times.txt": stop_times_v1,
            **extra_members,
        }
    )
    archives = [
        ("a", 2, full_archive),
        (
            "a",
            3,
            make_zip_bytes(
                {
                    "trips.txt": trips,
                    "stop_times.txt": stop_times_v2,
                    "transfers.txt": "from_stop_id,to_stop_id\n",
                }
            ),
        ),
        ("b", 1, make_zip_bytes({"stop_times.txt": stop_times_v1})),
        ("c", 1, None),
        ("c", 2, b"no zip at all"),
        ("a", 9, full_archive[:-30]),
        ("a", 9, full_archive.replace(b"not a table", b"now damaged")),
        ("a", 1, full_archive),
        ("b", 1, make_zip_bytes({"trips.txt": trips})),
        (
            "a",
            3,
            make_zip_bytes({"trips.txt": "trip_id\n", "stop_times.txt": stop_times_v2}),
        ),
        ("d", 1, make_zip_bytes({})),
    ]
    return [
        (archive_id, feed, monday_timestamp(days=day), content)
        for archive_id, (feed, day, content) in enumerate(archives)
    ]
