"""A small dataset in which nearly every row is an edge case.

All data is synthetic, and much of the text is deliberately malformed.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from meterline.functions.records import RECORD_HEADER
from meterline.sources.datasets import TABLE_SCHEMAS
from tests.samples import (
    RAW_HEADER,
    make_arrow_table,
    at,
    make_raw_line,
    make_stored_trip,
)

BOM = "\N{BYTE ORDER MARK}"
NAN, INFINITY = float("nan"), float("inf")

IDS = [
    "41",
    "041",
    " 41",
    "41 ",
    "",
    "9",
    "10",
    "é",
    "未知",
    "😀",
    "\uffee",
    '"1"',
    "a\\b",
    "{x}",
    "null",
    "z" * 400,
]
METER_TIMES = [
    *(
        "2024-02-29 23:59:59",
        "2023-02-29 00:00:00",
        "2024-02-30 00:00:00",
        "2024-03-05 24:00:00",
    ),
    *(
        "2024-03-05 07:04:60",
        "2024-3-5 7:4:9",
        "2024-03-00 07:04:09",
        "2024-13-01 00:00:00",
        "2024-00-99 99:99:99",
    ),
    *(
        "2024-03-05 07:04:09.5",
        "2024-03-05 07:04:091",
        " 2024-03-05 07:04:09",
        "2024-03-05 07:04:09 ",
    ),
    *(
        "2024-03-05T07:04:09",
        "2024-03-05",
        "",
        "٢٠٢٤-03-05 07:04:09",
        "0000-01-01 00:00:00",
        "9999-13-01 00:00:00",
    ),
    *(
        "1969-12-31 23:59:30",
        "1901-06-01 12:00:00",
        "2090-01-01 00:00:00",
        "2024-03-05 07:07:57",
    ),
    *(
        "2024-03-05 07:09:56",
        "2024-03-05 07:10:27",
        "2024-03-10 02:30:00",
        "2024-11-03 01:30:00",
    ),
]
NUMBERS = [
    *(
        ".6",
        "7.",
        "+3.4",
        "1E1",
        " 2.5 ",
        "-0.0",
        "0",
        "-3.45",
        "1e-5",
        "0.001",
        "1e7",
        "9999999",
        "123456789",
    ),
    *(
        "3e38",
        "1e39",
        "1e-60",
        "1e999",
        "NaN",
        "Infinity",
        "1f",
        "0x10",
        "1_0",
        ".",
        "",
        "\t1",
        "1 1",
        "١",
        "e5",
    ),
]
VOLUMES = [
    *(
        "1,234",
        " 87 ",
        "+5",
        "-1,456",
        ",7,",
        "007",
        "0",
        "12.5",
        "1 250",
        "",
        None,
        "n/a",
        "1e3",
        "\t4",
        "５",
    ),
    *(
        'say "9"',
        "9223372036854775808",
        "x\n2024/1/1 8:00,5\ny",
        "5\n",
        "5\r",
        "\\",
        "#3",
        "5\0",
        "\0" + "6",
    ),
]
HOURLY_TIMES = [
    *(
        "2024/02/07 09:00",
        "2024/2/7 9:5",
        "2024/2/7 24:00",
        "2024/2/30 9:00",
        "2024/2/7 9:60",
        " 2024/2/7 9:00",
    ),
    *(
        "2024/2/7 9:00\n",
        "2024/2/7 9:00:00",
        "2024-2-7 9:00",
        "24/2/7 9:00",
        "1969/12/31 23:30",
        "Hourly",
        "",
        None,
    ),
    *("#2024/2/7 9:00", BOM + "2024/2/7 9:00"),
]
OBJECT_KEYS = [
    *(
        "plain.csv",
        "Plain.csv",
        "a",
        "a/b [1] {x}*.csv",
        "_hidden/.file",
        "50% + more=ü 未.csv.gz",
        "../up:1?#",
        "",
    ),
    "long/" + "k" * 300,
]


def write_dataset(folder: Path, tables: dict[str, list]) -> Path:
    """Write each table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return folder


def build_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    trips = _make_stored_trips(rng)
    return {
        "trip_file_lines": _make_file_lines(rng),
        "trip_messages": _make_topic_messages(
            rng,
            [
                *_make_raw_lines(),
                None,
                make_raw_line() + "\r",
                make_raw_line(vendor="a\nb"),
            ]
            * 2,
        ),
        "stored_trips": trips,
        "output_messages": _make_topic_messages(rng, _make_output_values(trips)),
        "committed_offsets": _make_commits(),
        "index_documents": _make_index_documents(rng, trips),
        "document_updates": _make_document_updates(rng),
        "hourly_volumes": _make_hourly_cells(rng),
        "forecast_requests": [
            (
                request_id,
                rng.choice([None, 99, *range(10)]),
                rng.choice([None, 13, 0, -1, 2**31 - 1]),
            )
            for request_id in range(60)
        ],
    }


def _make_raw_lines() -> list[str]:
    nine_fields = ",".join(make_raw_line().split(",")[:9])
    return [
        *(
            RAW_HEADER,
            RAW_HEADER.lower(),
            RAW_HEADER[:20],
            BOM + RAW_HEADER,
            BOM + make_raw_line(),
            "",
            ",",
            "," * 17,
        ),
        *(
            nine_fields,
            nine_fields.rpartition(",")[0],
            make_raw_line() + ",more",
            make_raw_line().replace(",", ";"),
        ),
        *(
            make_raw_line(flag="VendorID"),
            make_raw_line(origin="xVendorIDx"),
            make_raw_line(distance="1,5"),
            make_raw_line() + "9" * 9_000,
        ),
        *(make_raw_line(pickup=time) for time in METER_TIMES),
        *(make_raw_line(dropoff=time) for time in METER_TIMES),
        *(make_raw_line(distance=number) for number in NUMBERS),
        *(make_raw_line(vendor=raw_id, origin=raw_id) for raw_id in IDS),
        *(make_raw_line(destination=raw_id) for raw_id in IDS),
        make_raw_line(pickup="2024-03-10 01:45:00", dropoff="2024-03-10 03:05:00"),
        *(
            make_raw_line("1", f"{day} 23:50:00", f"{day} 23:54:59")
            for day in ("0001-01-01", "1582-10-10", "9999-12-31")
        ),
        make_raw_line(pickup="2024-3-5 7:4:9", distance="far"),
        make_raw_line(pickup="2024-03-05 07:10:27", distance="0"),
    ]


def _make_file_lines(rng: random.Random) -> list[tuple]:
    lines = _make_raw_lines()
    files = {key: rng.sample(lines, 25) for key in OBJECT_KEYS}
    files["all.csv"] = lines[::2]
    files["clean.csv"] = [
        BOM + RAW_HEADER,
        make_raw_line(),
        make_raw_line(),
        make_raw_line("new", "2031-01-01 00:00:00"),
    ]
    files["copy of clean.csv"] = files["clean.csv"]
    files["marked.csv"] = [BOM + make_raw_line()]
    files["header only.csv"] = [RAW_HEADER]
    files["blank.csv"] = [""]
    return [
        (key, 2 * i + 1, text)
        for key, texts in files.items()
        for i, text in enumerate(texts)
    ]


def _make_topic_messages(rng: random.Random, values: list[str | None]) -> list[tuple]:
    """Build messages that arrive on, just before and just after session, grace period and day boundaries."""
    base_times = [
        at("2024-03-05 10:00:00"),
        at("2024-03-11 00:00:00"),
        at("1969-12-31 23:59:59.5"),
    ]
    deltas = [
        timedelta(minutes=30 * step, microseconds=jitter)
        for step in range(-2, 6)
        for jitter in (0, 0, -1, 1)
    ]
    rows = []
    for i, value in enumerate(values):
        base_time = (
            base_times[2]
            if i % 41 == 40 and i < len(values) // 2
            else base_times[2 * i // len(values)]
        )
        partition_and_offset = (rng.choice([-1, 0, 1, 2, 2**40]), 2**33 + 3 * i)
        rows.append(
            (
                *partition_and_offset,
                base_time + rng.choice(deltas),
                rng.choice([None, "k"]),
                value,
            )
        )
    return [*rows, (7, 5, at("2024-03-12 00:00:00"), None, values[-1])]


def _make_stored_trips(rng: random.Random) -> list[dict]:
    trips = []
    for _ in range(700):
        pickup = at("2024-02-18 00:00:00") + timedelta(
            minutes=10 * rng.randrange(1_600)
        )
        minutes = rng.choice([1, 2, 5, 10, 10, 20, 60, 180])
        trips.append(
            make_stored_trip(
                vendor_id=rng.choice(["1", "2", "", None]),
                pickup_ts=pickup,
                dropoff_ts=pickup + timedelta(minutes=minutes),
                trip_minutes=minutes,
                distance=minutes / 4,
                avg_speed=15.0,
                pickup_location_id=rng.choice(IDS[:11]),
                dropoff_location_id=rng.choice(IDS),
                ingest_ts=int(pickup.timestamp())
                + 60 * minutes
                + rng.choice([-1, 0, 7, 3_600, 3_601, 10**7]),
            )
        )
    edge_values = {
        "pickup_ts": [
            None,
            at("1969-12-31 23:59:59.5"),
            at("2024-02-05 07:04:57.000001"),
            at("2090-01-01 00:00:00"),
        ],
        "dropoff_ts": [
            None,
            at("1969-12-31 23:59:59.5"),
            at("2024-02-05 07:04:09"),
            at("2090-01-01 00:00:00"),
        ],
        "trip_minutes": [None, 0, -1, 181, 2**31 - 1],
        "distance": [None, NAN, INFINITY, -INFINITY, 0.0, -0.0, 100.0, 100.5, -2.0],
        "avg_speed": [None, NAN, INFINITY, -0.0, 0.0, 100.0, 100.5],
        "pickup_location_id": [None, *IDS],
        "dropoff_location_id": [None, "41"],
        "vendor_id": ["line\nbreak", "nul\0"],
        "ingest_ts": [0, -1],
    }
    edge_cases = [
        make_stored_trip(**{column: value})
        for column, values in edge_values.items()
        for value in values
    ]
    for day in ("0001-01-01", "1582-10-10", "9999-12-31"):
        edge_cases.append(
            make_stored_trip(
                pickup_ts=at(f"{day} 23:50:00"), dropoff_ts=at(f"{day} 23:54:59")
            )
        )
    return (
        trips
        + edge_cases * 2
        + [
            trip | {"ingest_ts": trip["ingest_ts"] + 86_400}
            for trip in trips[:20] + edge_cases
        ]
    )


def _make_output_values(trips: list[dict]) -> list[str | None]:
    def to_csv(trip: dict, **overrides: str) -> str:
        times = {
            column: f"{trip[column]:%a %b %d %H:%M:%S UTC %Y}"
            for column in ("pickup_ts", "dropoff_ts")
        }
        return ",".join(
            str(value) for value in list((trip | times | overrides).values())[:8]
        )

    valid_trip = make_stored_trip()
    times = [
        *(
            "Sun Feb 05 07:04:09 UTC 2024",
            "Xyz Feb 05 07:04:09 UTC 2024",
            "Mon Feb 30 07:04:09 UTC 2024",
        ),
        *(
            "Mon feb 05 07:04:09 UTC 2024",
            "Mon Feb 5 07:04:09 UTC 2024",
            "Mon Feb 05 07:04:09 EST 2024",
            "",
        ),
    ]
    return [
        *(
            None,
            "",
            " ",
            RECORD_HEADER,
            RECORD_HEADER + " ",
            "ping",
            '"quoted, once"',
            BOM + to_csv(valid_trip),
        ),
        *(
            to_csv(valid_trip) + ",9",
            to_csv(valid_trip) + "\r",
            to_csv(valid_trip, vendor_id="a\nb"),
            to_csv(valid_trip),
            to_csv(valid_trip),
        ),
        *(to_csv(valid_trip, pickup_ts=time) for time in times),
        *(
            to_csv(valid_trip, trip_minutes=text)
            for text in ("-3", "+3", "2147483648", "4.0", "")
        ),
        *(to_csv(valid_trip, distance=number) for number in NUMBERS),
        *(to_csv(trip) for trip in trips[:60]),
    ]


def _make_commits() -> list[tuple]:
    early = at("2024-03-05 10:00:00")
    late = at("2024-03-05 11:00:00")
    return [
        *((0, 2**33 + 200, early), (0, 2**33 + 90, late), (0, 2**33 + 90, late)),
        *(
            (1, 2**33 + 30, late),
            (1, 2**33 + 120, late),
            (2, 17, late),
            (7, 6, late),
            (8, 1, late),
        ),
    ]


def _make_index_documents(rng: random.Random, trips: list[dict]) -> list[tuple]:
    def to_json(trip: dict, **overrides) -> str:
        keys = [
            "vendorID",
            "puDT",
            "doDT",
            "diffDT",
            "distance",
            "avgSpeed",
            "puLID",
            "doLID",
            "ts",
        ]
        values = dict(zip(keys, trip.values(), strict=True)) | overrides
        return json.dumps(
            values,
            default=lambda time: f"{time:%Y-%m-%dT%H:%M:%SZ}",
            ensure_ascii=rng.random() < 0.5,
        )

    valid_trip = make_stored_trip()
    edge_values = {
        "vendorID": [2, True, None, {"a": 1}, [], '{"a":1}', "[", " 2 "],
        "puDT": [
            "2024-02-30T07:04:09Z",
            "2024-02-05T07:04:09",
            "2024-02-05T07:04:09.0Z",
            5,
            "1901-01-01T00:00:00Z",
        ],
        "diffDT": ["17", "+17", 2**31, 4.5, 4.0, "x", [4]],
        "distance": ["1.5", 3, 1e39, "NaN", False, {"miles": 1}],
        "puLID": [41, ["41"], None],
        "ts": [2**63, -5, "1e3"],
        "extra": [{"puLID": 7, "ts": 0}],
    }
    payloads = [
        *(
            None,
            "",
            "{}",
            "[]",
            "null",
            "7",
            '"text"',
            f"[{to_json(valid_trip)}]",
            f" \n{to_json(valid_trip)}\t",
        ),
        *(
            to_json(valid_trip)[:-1],
            to_json(valid_trip) + "x",
            to_json(valid_trip) * 2,
            to_json(valid_trip) + "}",
        ),
        *(
            to_json(valid_trip).lower(),
            to_json(valid_trip).replace('"', "'"),
            to_json(valid_trip) + ',"seal":1}',
        ),
        *(
            to_json(valid_trip) + ',"more":1',
            to_json(valid_trip) + ',{"seal":1}]}',
            to_json(valid_trip) + "," + to_json(valid_trip),
        ),
        *(
            to_json(valid_trip, puLID=location_id).replace("puLID", "pu\\u004cID")
            for location_id in ("41", 41)
        ),
        *(
            to_json(valid_trip, **{key: value})
            for key, values in edge_values.items()
            for value in values
        ),
        *(to_json(trip) for trip in trips[30:120]),
    ]
    indexes = [
        "trip_info_20240219",
        "trip_info_20240220",
        "trip_info_20240205",
        "",
        "007",
        "A/b=c",
        "n" * 300,
    ]
    return [
        (indexes[i % 7], f"id{i // 7}", rng.randint(1, 3), payload)
        for i, payload in enumerate(payloads)
    ]


def _make_document_updates(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice(["trip_info_20240219", "", "7", "007", "new"]),
            rng.choice(["id0", "id0", "id1", "ID1", "id2", "id3", "", None]),
            rng.choice([None, -1, 1, 2, 2, 3]),
            rng.choice([None, "", "{}", "~", "\uffee", "😀"]),
        )
        for _ in range(200)
    ]


def _make_hourly_cells(rng: random.Random) -> list[tuple]:
    def make_series(
        series_id: int, hours, volume_fn, start: str = "2024-02-05 00:00:00"
    ) -> list[tuple]:
        times = [at(start) + timedelta(hours=hour) for hour in hours]
        return [
            (
                series_id,
                f"{t.year}/{t.month}/{t.day} {t.hour}:00",
                f"{volume_fn(t.hour):,}",
            )
            for t in times
        ]

    def sample_noisy_volume(hour: int) -> int:
        return (500 - 3 * (hour - 14) ** 2 + rng.randint(0, 30)) * rng.choice(
            [1] * 30 + [9, 100]
        )

    return [
        *make_series(
            0,
            [hour for hour in range(1_200) if rng.random() < 0.7],
            sample_noisy_volume,
        ),
        *make_series(1, range(72), lambda hour: 5),
        *make_series(2, range(9, 200, 24), sample_noisy_volume),
        *make_series(3, range(72), lambda hour: 1_000_000 + 70_001 * hour),
        *make_series(4, [8], sample_noisy_volume),
        *make_series(5, [8, 9, 9, 13, 13], sample_noisy_volume),
        *make_series(6, range(60), sample_noisy_volume, start="1969-12-30 20:00:00"),
        *((7, "2024/2/7 9:00", volume) for volume in VOLUMES),
        *((7, time, "12") for time in HOURLY_TIMES),
        *((8, None, None), (8, "Hourly", "Trading volume"), (8, "", "")),
    ]
