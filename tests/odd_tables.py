"""Small edge-case tables with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the email addresses and the corrupted text.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tempolake import model

FEEDS = (
    *model.STAR,
    model.LANDING,
    model.CONTACTS,
    model.USER_DELETES,
    model.PLAY_DELETES,
)
LOADS = (-1, 2, 10)

USER_IDS = [-5, 0, 1, 2, 3, 4, 5, 6, 7, 2**63 - 1]
TRACK_IDS = [-(2**63), 1, 2, 3, 4, 5, 6, 7, 46]
ARTIST_IDS = [1, 2, 3, 4, 5, 6, 7]
STREAM_IDS = [*range(260), -(2**62), 2**62]
DATE_KEYS = [20251229, 20251230, 20251231, 20260101, 20260308, 0]
NAMES = ["a--b-", "straße ﬁn ı", " padded ", "", "   ", "en–dash", "😀'\"\t", None]
SUBSCRIPTION_TYPES = ["Basic", "Basic", "basic", "Plus", "", None]
COUNTRIES = ["Aland", "Aland", "Åland", None]
DEVICES = ["Phone", "Phone", "phone", "Phone ", "", None]
DAYS = [
    date(2025, 11, 1),
    date(2025, 12, 29),
    date(2025, 12, 31),
    date(2026, 3, 8),
    None,
]

# Timestamps near year boundaries, the queries' default dates, and the hour skipped by a
# daylight saving time (DST) transition.
BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2025, 12, 1),
    datetime(2025, 12, 28, 19, 30),
    datetime(2025, 12, 31, 19, 30),
    datetime(2026, 1, 1),
    datetime(2026, 2, 9),
    datetime(2026, 3, 8, 2, 0),
]
HALF_HOUR = timedelta(minutes=30)
TICK = timedelta(microseconds=1)
OFFSETS = [
    HALF_HOUR * steps + TICK * ticks
    for steps in (0, 1, 2, 48)
    for ticks in (-1, 0, 0, 1)
]

NUMERIC_STRINGS = [
    "7",
    " 7 ",
    "+7",
    "-0",
    "007",
    "2147483647",
    "2147483648",
    "9" * 20,
    "12.5",
    "1e3",
]
NUMERIC_STRINGS += ["", " ", "7\n", "\t7", "١٢", "n/a", "+", None, *["42"] * 20]
TIMESTAMP_STRINGS = [
    " 2026-03-08 02:30:00.123456 ",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
    "9999-12-31 23:59:59.999999",
    "0000-01-01 00:00:00",
    "2025-02-29 00:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01 23:59:60",
    "2025-01-01T00:00:00",
    "2025-01-01 00:00:00.1234567",
    "2025-01-01 00:00:00\n",
    "2025-01-01",
    "",
    None,
    *["2024-02-29 12:00:00.5"] * 8,
]
EMAIL_ADDRESSES = [f"user{number}@example.org" for number in range(25)]
EMAIL_ADDRESSES += [
    " USER1@Example.ORG\r\n",
    "user2@example.org\n",
    "user3@example.org\n\n",
    "",
    None,
]
EMAIL_ADDRESSES += [
    "k@example.org",
    "\N{KELVIN SIGN}@example.org",
    "a@b.c",
    "a..b@c..de",
]


def rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table. Star schema rows with the same key and load are identical."""
    rng = random.Random(seed)

    def sample_values(*pools):
        return tuple(rng.choice(pool) for pool in pools)

    def get_timestamps(load_no):
        """Return candidate timestamps. Later loads add newer ones but also include late arrivals."""
        base_times = BASE_TIMESTAMPS[: 3 + 2 * LOADS.index(load_no)]
        return [
            base_time + offset for base_time in base_times for offset in OFFSETS
        ] + [None] * 4

    def make_change_log(keys, make_values, loads=LOADS, fraction=0.6):
        return [
            row
            for load_no in loads
            for key in rng.sample(keys, int(len(keys) * fraction))
            for row in [(key, *make_values(load_no), load_no)]
            * rng.choice([1, 1, 1, 3])
        ]

    def get_change_times(load_no):
        return get_timestamps(load_no)[1::8] + [None]

    user_ids = [*USER_IDS, 1, 1, 1, 99, None]
    track_ids = [*TRACK_IDS, 99, None]
    track_durations = [0, 149, 150, 300, 301, None]
    listen_durations = [-1, 0, 29, 30, 150, 2**31 - 1, None]
    play_pools = (
        user_ids,
        track_ids,
        [*DATE_KEYS, 99, None],
        listen_durations,
        DEVICES,
    )
    track_pools = (NAMES, [*ARTIST_IDS, 99, None], NAMES, track_durations, DAYS)
    clients = [
        None,
        {"os_name": None, "locale_tag": None},
        {"os_name": "os", "locale_tag": None},
    ]
    landing_pools = (
        user_ids,
        track_ids,
        NUMERIC_STRINGS,
        NUMERIC_STRINGS,
        [*DEVICES, "😀" * 60],
        TIMESTAMP_STRINGS,
    )
    added_column_pools = (["1.0", "", None], clients, [None, [], [None], ["b", "a"]])
    return {
        "dim_user": make_change_log(
            [*USER_IDS, None],
            lambda n: sample_values(
                NAMES, COUNTRIES, SUBSCRIPTION_TYPES, DAYS, DAYS, get_change_times(n)
            ),
        ),
        "dim_artist": make_change_log(
            [*ARTIST_IDS, None],
            lambda n: sample_values(NAMES, NAMES, COUNTRIES, get_change_times(n)),
            LOADS[1:],
        ),
        "dim_track": make_change_log(
            TRACK_IDS,
            lambda n: sample_values(*track_pools, get_change_times(n)),
            fraction=0.8,
        ),
        "dim_date": make_change_log(
            DATE_KEYS,
            lambda n: sample_values(DAYS, [1], [1, None], [2026], NAMES),
            LOADS[::2],
        ),
        "fact_stream": make_change_log(
            STREAM_IDS, lambda n: sample_values(*play_pools, get_timestamps(n))
        ),
        "stream_landing": make_change_log(
            [*range(80), None],
            lambda n: sample_values(*landing_pools)
            + (sample_values(*added_column_pools) if n > 0 else (None,) * 3),
        ),
        "user_contact": [
            (number, *sample_values([*range(45), None], EMAIL_ADDRESSES))
            for number in range(70)
        ],
        "user_delete": make_change_log(
            [*USER_IDS, 99],
            lambda n: sample_values(get_change_times(10)),
            (2, 5),
            fraction=0.4,
        ),
        "stream_delete": make_change_log(
            STREAM_IDS, lambda n: sample_values(get_timestamps(n)), fraction=0.2
        ),
    }


def write(output_dir: Path, reference_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table using its schema in `reference_dir`. Those not in `tables` are empty."""
    for feed in FEEDS:
        filename = f"{feed.name}.parquet"
        schema = pq.read_schema(reference_dir / filename)
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(feed.name, [])
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), output_dir / filename)
    return str(output_dir)
