"""A small synthetic dataset of edge cases that the shared dataset barely exercises.

It covers large gaps between days and windows, requests on window boundaries and at midnight, fractional
seconds, a skewed IP address, a heavily duplicated record, and nulls in every nullable field.
"""

import json
import random
from datetime import date, timedelta

from hitloom import schemas
from hitloom.sources.dataset import TABLE_SCHEMAS
from tests.builders import at, log_line, message, request, write_parquet

_WINDOWS = [
    *["2023-12-31 23:55", "2024-01-01 00:00", "2024-01-03 12:00", "2024-01-05 07:30"],
    *["2024-03-09 23:45", "2024-03-09 23:50"] * 2,
    *["2024-03-09 23:55", "2024-03-10 00:00"] * 15,
    # This hour falls in the daylight saving gap of the test session's time zone.
    *["2024-03-10 02:00", "2024-03-10 02:30", "2024-03-10 03:00", "2024-03-11 00:00"]
    * 2,
]
_FIELD_VALUES = {
    "ip": ["198.51.100.7"] * 5
    + [
        "10.0.0.1",
        "172.16.4.4",
        "172.20.0.1",
        "::1",
        "ｚ.example",
        "😀.example",
        "",
        None,
    ],
    "method": ["GET", "GET", "get", "NULL", "", None],
    "url": [
        "/",
        "/a",
        "/a?x=1",
        "/A#top",
        "/ｚ",
        "/😀",
        "/é/e\u0301",
        "/p/1/",
        "/p/22",
        "//",
        "a",
        "NULL",
        "",
        None,
    ],
    "status": [200] * 4 + [0, 101, 299, 300, 399, 400, 404, 410, 500, 999, None],
    "bytes": [0, 1, 100, 2500, 5_000_000_000, None],
    "referrer": [
        "-",
        "",
        None,
        "https://shop.example/a?q",
        "https://shop.example/",
        "HTTP://É.Org:80",
        "x://",
        "y",
    ],
    "user_agent": [
        "Chrome Safari",
        "Firefox",
        "Safari",
        "a-bot",
        "A-Bot",
        "100%_(",
        "",
        None,
    ],
}

# Deliberately malformed or unusual log lines, payloads and JSON bodies.
_EDGE_CASE_LINES = [
    "",
    " \t\u00a0",
    "server restarting",
    f"\t{log_line('2024-03-10 00:01')}\r",
    log_line("2024-03-10 00:02").replace("10/Mar", "31/Feb"),
    log_line("2024-03-10 00:03").replace("+0000", "-0330"),
    log_line("2024-03-10 00:03").replace("+0000", "+1801"),
    log_line("2024-03-10 00:04").replace("GET /a HTTP/1.1", ""),
    log_line("2024-02-02 10:00", bytes=10**30),
    log_line("2024-03-10 00:04", bytes="-", user_agent="a\rb\u2028c"),
]
_EDGE_CASE_PAYLOADS = [
    None,
    b"\xff\xfe",
    log_line("2024-03-10 00:04").encode().replace(b"/a", b"/\xe2\x82"),
]
_EDGE_CASE_JSON_BODIES = [
    None,
    "",
    "[]",
    '{"timestamp": "2024-03-1',
    '{"timestamp": "2024-03-10T03:30:00+03:30", "status": "5"}',
]

_RULES = [
    ("user_agent", "Safari", "Apple"),
    ("user_agent", "Chrome", "Google"),
    ("user_agent", "%_(", "Odd"),
    ("user_agent", "", "Empty"),
    ("ip", None, "Null"),
    ("ip", "172.", "Office"),
    ("ip", "172.16.", "Shadowed"),
    ("ip", ".example", "Suffix"),
    ("url", "/", "Elsewhere"),
]
_INCIDENTS = [
    ("2023-12-01 00:00", "2024-01-01 00:00"),
    ("2024-03-09 23:52", "2024-03-10 00:00:01"),
    ("00:00", None),
]


def _build_tables():
    rng = random.Random(7)

    def random_timestamp():
        return at(rng.choice(_WINDOWS)) + timedelta(
            seconds=rng.choice([0, 0, 1, 150, 299, 299.999999])
        )

    def random_record(record_id):
        event_time = random_timestamp()
        lag = timedelta(seconds=rng.choice([-0.0015, 0, 0, 1, 2, 600, 601, 90_000]))
        fields = {name: rng.choice(options) for name, options in _FIELD_VALUES.items()}
        return request(
            record_id=record_id,
            timestamp=event_time if record_id % 20 else None,
            received_at=event_time + lag,
            **fields,
        )

    def random_log_line():
        fields = {
            name: rng.choice([value for value in options if value])
            for name, options in _FIELD_VALUES.items()
        }
        return log_line(timestamp=random_timestamp(), **fields)

    def make_message(index, payload):
        # Partitions have widely spaced starting offsets, so an offset range is filled across several batches.
        partition = index % 3
        broker_time = at("00:00") + timedelta(seconds=index // 2)
        offset = partition * 9_000 + index // 3 + index // 30 * 2_500
        return message(
            offset, payload, msg_partition=partition, broker_time=broker_time
        )

    unique_records = [random_record(record_id) for record_id in range(300)]
    lines = [random_log_line() for _ in range(200)] + _EDGE_CASE_LINES
    raw_logs_by_key = {
        (row["timestamp"], row["ip"]): {**row, "day_bucket": row["timestamp"].date()}
        for row in unique_records[:100]
        + [random_record(record_id) for record_id in range(50)]
        if row["timestamp"] and row["ip"] is not None
    }
    messages = [
        make_message(index, payload)
        for index, payload in enumerate(lines + _EDGE_CASE_PAYLOADS)
    ]
    json_bodies = [
        json.dumps({name: row[name] for name in schemas.RECORD.names}, default=str)
        for row in unique_records
    ]
    return {
        "log_records": unique_records
        + unique_records[:30]
        + [request("2024-03-10 00:00:01", record_id=-1)] * 160,
        "log_messages": [*messages, message(90_000, None, broker_time=at("01:00"))],
        "access_lines": [
            {"line_id": n, "file_name": f"{n % 2}.log", "line": line}
            for n, line in enumerate(lines)
        ],
        "json_records": [
            {"json_id": n, "body": body}
            for n, body in enumerate(json_bodies + _EDGE_CASE_JSON_BODIES)
        ],
        "raw_logs": raw_logs_by_key.values(),
        "client_labels": [
            {"ip": ip, "is_automated": is_automated, "reviewed_on": date(2024, 3, day)}
            for ip, is_automated, day in [
                ("10.0.0.1", True, 1),
                ("::1", False, 1),
                ("", None, 1),
                ("172.16.4.4", True, 2),
            ]
        ],
        "incidents": [
            {"incident_id": n, "started_at": at(start), "ended_at": end and at(end)}
            for n, (start, end) in enumerate(_INCIDENTS)
        ],
        "class_rules": [
            dict(zip(schemas.CLASS_RULE.names, (n, *rule)))
            for n, rule in enumerate(_RULES)
        ],
    }


def write_dataset(output_dir):
    """Write each table to ``output_dir`` as a Parquet file."""
    for name, rows in _build_tables().items():
        write_parquet(output_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
