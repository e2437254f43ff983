"""Generate small, edge-case-heavy standard tables. All names, URLs and bodies are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tallytide.sources.dataset import TABLES
from tests.rows import INT64_MAX, make_arrow_table, at

HOSTS = ["hub-amber", "hub-birch", "", "Hub-Amber ", "узел", "￮", "🧪" * 200]
METRICS = ["cpu_pct", "mem_mb", "net_kb", "queue_len", "temp_c", "CPU_PCT"]
GROUPS = [
    *["checkout"] * 6,
    *[
        "Checkout",
        " checkout\t",
        "café",
        "café",
        "cafe",
        "",
        " ",
        None,
        "~",
        "7",
        "null",
    ],
    *['a "quoted"\\\nname', "📦" * 200, "x" * 200 + " ", "￮", '{"ts": 1}'],
]
COUNTS = [
    *range(-2, 12),
    None,
    2**31 - 1,
    2**31,
    -(2**31),
    -(2**31) - 1,
    INT64_MAX,
    -INT64_MAX - 1,
]
TIME_ZONES = [
    "UTC",
    None,
    "Europe/Berlin",
    "America/New_York",
    "Asia/Kathmandu",
    "Australia/Lord_Howe",
]
INVALID_TIME_ZONES = [
    "europe/berlin",
    "+03:00",
    "CET",
    "Atlantis/Harbour",
    "",
    "Europe/Berlin ",
]

# Timestamps at which job behaviour changes: period boundaries, midnights and DST transitions.
BOUNDARY_TIMESTAMPS = [
    at(text)
    for text in (
        "2024-10-27 01:00",
        "2024-11-03 06:00",
        "2024-12-01 00:00+03",
        "2024-12-25 00:00",
        "2024-12-30 00:00+03",
        "2025-01-01 00:00+03",
        "2025-01-01 10:00+03",
        "2025-01-01 10:30+03",
        "2025-01-02 00:00+03",
        "2025-01-02 10:00+03",
    )
]
FACT_BOUNDARY_SECONDS = [1754475000, 1754478000, 1754870400, 1754946000, 1755510000]

MICROSECOND = timedelta(microseconds=1)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    samples = _random_samples(rng)
    return {
        "metric_samples": samples,
        "metric_uploads": [
            _random_upload(rng, line_id, samples) for line_id in range(400)
        ],
        "report_requests": [
            _random_report_request(rng, request_id) for request_id in range(200)
        ],
        "source_facts": _add_duplicates_and_shuffle(
            rng, [_random_fact(rng) for _ in range(900)]
        ),
        "api_sources": [_random_source(rng, source_id) for source_id in range(8)],
        "api_responses": [
            _random_response(rng, response_id)
            for response_id in rng.sample(range(999), 400)
        ],
        "rollup_requests": [
            _random_rollup_request(rng, request_id) for request_id in range(60)
        ],
        "stored_rollups": _add_duplicates_and_shuffle(
            rng, [_random_stored_rollup(rng) for _ in range(250)]
        ),
        "fact_arrivals": [
            _random_arrival(rng, arrival_id) for arrival_id in range(500)
        ],
    }


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(rows, TABLES[name]), folder / f"{name}.parquet")
    return str(folder)


def _add_duplicates_and_shuffle(rng: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 30
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: Random) -> datetime:
    offset_minutes = rng.choice(
        [0, 0, 1, 5, 6, 15, 16, 30, 60, 120, -1, -30, -60, -120]
    )
    jitter_micros = rng.choice([0, 0, 0, 1, -1, rng.randrange(60_000_000)])
    return (
        rng.choice(BOUNDARY_TIMESTAMPS)
        + timedelta(minutes=offset_minutes)
        + jitter_micros * MICROSECOND
    )


def _random_samples(rng: Random) -> list[tuple]:
    def random_host() -> str:
        return rng.choice([*HOSTS, *HOSTS[:1] * 5])

    def random_value() -> int | None:
        return rng.choice(
            [None, -1, 0, 89, 90, 90, 95, 100, 100, 700, rng.randrange(100)]
        )

    rows = [
        (_random_timestamp(rng), random_host(), rng.choice(METRICS), random_value())
        for _ in range(1500)
    ]
    extremes = [INT64_MAX, INT64_MAX, INT64_MAX - 1, -INT64_MAX - 1, 0, None]
    for metric in ("quota_bytes", "net_kb"):
        rows += [
            (_random_timestamp(rng), "giant", metric, rng.choice(extremes))
            for _ in range(40)
        ]
    rows += [
        (BOUNDARY_TIMESTAMPS[6] + n * MICROSECOND, "giant", "x", rng.choice(extremes))
        for n in range(15)
    ]
    for _ in range(400):
        burst_ts = BOUNDARY_TIMESTAMPS[8] + timedelta(seconds=rng.randrange(-600, 600))
        rows.append(
            (burst_ts, "hub-amber", "cpu_pct", rng.choice([50] + [*range(90, 101)] * 6))
        )
    for hour in range(24 * 8):
        ts = at("2024-12-23 00:10") + timedelta(hours=hour)
        rows += [
            (ts, "hub-birch", "mem_mb", rng.randrange(50) + 200 * (hour > 70)),
            (ts, "hub-birch", "disk_mb", 1000 + 3 * hour + rng.randrange(9)),
            (ts, "flat", "mem_mb", 512),
            (ts, "flat", "disk_mb", 77),
        ]
    rows.append((at("1969-12-31 23:59:59.5"), "old", "cpu_pct", 1))
    rows.append((BOUNDARY_TIMESTAMPS[0], "mute", "cpu_pct", None))
    return _add_duplicates_and_shuffle(rng, rows)


def _random_upload(rng: Random, line_id: int, samples: list[tuple]) -> tuple:
    ts, host, metric, value = rng.choice(samples[:90])
    offset_minutes, suffix = rng.choice(
        [(180, ""), (180, "+03"), (330, "+05:30"), (-959, " -1559")]
    )
    local_ts = ts.astimezone(timezone(timedelta(minutes=offset_minutes))).replace(
        tzinfo=None
    )
    ts_text = f"{local_ts}{suffix}"
    malformed = [
        None,
        "",
        ts_text[:12],
        f" {ts_text}",
        f"{ts_text}\n",
        ts_text.replace(" ", "T", 1),
    ]
    malformed += [f"{local_ts}+16", f"{local_ts}Z"]
    malformed += ["2023-02-29 10:00:00", "2024-12-01 24:00:00", "2024-12-01 10:00:60"]
    return (
        line_id,
        ts
        + timedelta(hours=rng.choice([-1, 1, 1, 50]))
        + rng.choice([0, 1]) * MICROSECOND,
        rng.choice(malformed) if rng.random() < 0.15 else ts_text,
        rng.choice([host] * 12 + [None, "x" * 200 + " ", "new"]),
        rng.choice([metric] * 12 + [None, "m" * 201]),
        rng.choice([value, None, 5, INT64_MAX]),
    )


def _random_report_request(rng: Random, request_id: int) -> tuple:
    start = _random_timestamp(rng)
    duration_micros = rng.choice(
        [0, 1, 59e6, 3600e6, 9000e6, 86400e6, 744 * 3600e6, 744 * 3600e6 + 1, -1]
    )
    hosts = rng.choices([*HOSTS, *HOSTS[:1] * 3, "giant", "old", "nobody", None], k=3)
    report_types = ["top_values", "hourly_sum", "hourly_increment", "daily_min_max"]
    return (
        request_id,
        rng.choice(report_types * 5 + [None, "Top_Values"]),
        rng.choice([hosts] * 8 + [None, []]),
        rng.choice([*METRICS, "quota_bytes", None]),
        rng.choice([start] * 6 + [None, at("1950-01-01 00:00")]),
        rng.choice(
            [start + int(duration_micros) * MICROSECOND] * 4
            + [None, _random_timestamp(rng)]
        ),
        rng.choice(TIME_ZONES * 5 + INVALID_TIME_ZONES),
        rng.choice([None, -1, 0, 1, 2, 5, 40]),
        rng.choice([None, "min", "max", "max", "MAX"]),
    )


def _random_epoch_second(rng: Random) -> int:
    return rng.choice(FACT_BOUNDARY_SECONDS) + rng.choice(
        [0, 0, -1, 1, 899, 900, 3599, 3600, -604800]
    )


def _random_fact(rng: Random) -> tuple:
    edge_timestamps = [
        None,
        0,
        -1,
        -86401,
        10**10 - 1,
        10**10,
        1754475000000,
        INT64_MAX,
        -INT64_MAX - 1,
    ]
    ts = (
        rng.choice(edge_timestamps) if rng.random() < 0.1 else _random_epoch_second(rng)
    )
    count = rng.choice(COUNTS) if rng.random() < 0.3 else rng.randrange(4)
    return ts, rng.choice(GROUPS), count


def _random_arrival(rng: Random, arrival_id: int) -> tuple:
    hour_start = rng.choice(FACT_BOUNDARY_SECONDS) // 3600 * 3600
    arrived_at = datetime.fromtimestamp(
        hour_start + rng.choice([0, 3600, 3610, 7200, 90000]), timezone.utc
    )
    return arrival_id, arrived_at - rng.choice([0, 1]) * MICROSECOND, *_random_fact(rng)


def _random_bounds(rng: Random) -> tuple:
    bounds = sorted(
        [_random_epoch_second(rng), _random_epoch_second(rng)],
        reverse=rng.random() < 0.1,
    )
    return tuple(None if rng.random() < 0.15 else bound for bound in bounds)


def _random_source(rng: Random, source_id: int) -> tuple:
    url = f"https://source-{source_id}.invalid/counts" if source_id else None
    return (
        source_id,
        f"source {source_id}",
        url,
        *((None, None) if source_id < 2 else _random_bounds(rng)),
    )


def _random_payload_element(rng: Random) -> object:
    fact = dict(zip(("ts", "group_name", "cnt"), _random_fact(rng)))
    if rng.random() < 0.2:
        field_name = rng.choice(["ts", "group_name", "cnt", "Cnt", "", "~ts", "a.b"])
        fact[field_name] = rng.choice(
            ["5", 5, 5.0, 1e20, 2**63, True, None, [1], {"cnt": 1}]
        )
    if rng.random() < 0.05:
        del fact[rng.choice(["ts", "group_name", "cnt"])]
    return rng.choice([fact] * 30 + [None, 3, [fact], {}, json.dumps(fact)])


def _random_response(rng: Random, response_id: int) -> tuple:
    elements = [_random_payload_element(rng) for _ in range(rng.choice([0, 1, 3, 12]))]
    body = json.dumps(
        elements, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )
    invalid_bodies = [
        None,
        "",
        "null",
        "7",
        '"[]"',
        "<html>",
        body[:-1],
        f"{body}]",
        f"{body},{body}",
    ]
    invalid_bodies += [
        f"{body} x",
        '{"ts": 1754475000, "group_name": "lone", "cnt": 1}',
        "[{'cnt': 1}]",
    ]
    source_id = rng.choice([0, 1, 1, 1, 1, 2, 3, 4, 5, 99])
    start = rng.choice(FACT_BOUNDARY_SECONDS) + rng.choice([0, 0, 900, 1000])
    return (
        response_id,
        source_id,
        at("2025-08-06 23:58") + timedelta(seconds=rng.randrange(30) * 10),
        *(
            _random_bounds(rng)
            if source_id % 2 == 0 and response_id % 2
            else (start, start + 900)
        ),
        rng.choice([200] * 12 + [299, 300, 199, 500, None, None]),
        rng.choice([None, 1000, rng.randrange(1000), rng.randrange(1000)]),
        (
            rng.choice(invalid_bodies)
            if rng.random() < 0.2
            else rng.choice([body, f"\n {body}\t"])
        ),
    )


def _random_rollup_request(rng: Random, request_id: int) -> tuple:
    batch = [
        rng.choice([_random_fact(rng)] * 9 + [None])
        for _ in range(rng.choice([0, 1, 25]))
    ]
    return request_id, rng.choice([batch] * 9 + [None]), *_random_bounds(rng)


def _random_stored_rollup(rng: Random) -> tuple:
    start = datetime.fromtimestamp(_random_epoch_second(rng), timezone.utc)
    start += rng.choice([0, 0, 0, 0, 1, -1]) * MICROSECOND
    duration = timedelta(
        seconds=rng.choice([0, 1, 900, 3599, 3600, 3600, 3600, 90000, -1, 0.5])
    )
    valid_groups = [name for name in GROUPS if name is not None and len(name) <= 200]
    group = rng.choice([*valid_groups, "without facts"])
    return start, start + duration, group, rng.choice([0, 1, 2, 3, -5, 2**31 - 1])
