"""Tests for the log parser. All lines are synthetic, and many are intentionally malformed."""

import random
import re
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from hitloom import schemas
from hitloom.functions import log_format
from hitloom.operators import parsing
from tests.builders import at, make_lines_df, log_line, message, request, table, values

TIME = "01/Jan/2024:00:00:05 +0000"
LINE = log_line("00:00:05")
RECORD = {name: request("00:00:05")[name] for name in schemas.RECORD.names}

# Each case is (input line, expected fields that differ from RECORD).
VALID_CASES = {
    "plain": (LINE, {}),
    "further fields": (LINE + ' "extra" 0.003', {}),
    "two lines run together": (LINE + log_line("09:00"), {}),
    "white space around": (f"\t\u00a0 {LINE}\r", {}),
    "host name": (LINE.replace("203.0.113.9", "hôte.example"), {"ip": "hôte.example"}),
    "escaped quote ends the agent": (
        LINE.replace("curl/8.5", r"a \"b\" c"),
        {"user_agent": "a \\"},
    ),
    "quote inside the referrer": (LINE.replace('"-"', '"a"b"'), {"referrer": 'a"b'}),
    "line breaks other than LF": (
        LINE.replace("curl/8.5", "a\u2028\r\x85b"),
        {"user_agent": "a\u2028\r\x85b"},
    ),
    "replacement syntax": (LINE.replace("/a", r"/$1\0"), {"url": r"/$1\0"}),
    "very long URL": (LINE.replace("/a", "/a" * 200_000), {"url": "/a" * 200_000}),
    "empty request": (
        LINE.replace("GET /a HTTP/1.1", ""),
        dict.fromkeys(["method", "url", "protocol"], "NULL"),
    ),
    "no size": (LINE.replace(" 100 ", " - "), {"bytes": 0}),
    "size beyond 32 bits": (
        LINE.replace(" 100 ", " 3000000000 "),
        {"bytes": 3_000_000_000},
    ),
    "size beyond 64 bits": (LINE.replace(" 100 ", f" {2**63} "), {"bytes": None}),
    "unpadded time": (LINE.replace(TIME, "1/jAN/2024:0:0:5"), {}),
    "offset is ignored": (LINE.replace("+0000", "+0330"), {}),
    "ISO time": (
        LINE.replace(TIME, "2024-01-01T05:00:00+02:00"),
        {"timestamp": at("03:00")},
    ),
    "ISO time behind UTC": (
        LINE.replace(TIME, "2024-01-01T05:00-0030"),
        {"timestamp": at("05:30")},
    ),
    "ISO time with a fraction": (
        LINE.replace(TIME, "2024-01-01 05:00:00.25Z"),
        {"timestamp": at("05:00:00.25")},
    ),
    "ISO time without separators": (
        LINE.replace(TIME, "20240229T231206Z"),
        {"timestamp": at("2024-02-29 23:12:06")},
    ),
    "ISO time with a comma": (
        LINE.replace(TIME, "2024-01-01T23:12:06,5+03:30"),
        {"timestamp": at("19:42:06.5")},
    ),
    "ISO date": (LINE.replace(TIME, "2024-01-01"), {"timestamp": at("00:00")}),
}
INVALID_TIMESTAMPS = [
    "",
    "12:30:00",
    "2024",
    "31/Feb/2024:00:00:05",
    "29/Feb/2023:00:00:05",
    "01/Foo/2024:00:00:05",
    "01/Jan/2024:24:00:00",
    "01/Jan/2024:23:59:60",
    "01/Jan/2024:00:00:05+0000",
    "01/Jan/0000:00:00:05",
    "2024-13-01T00:00:00",
]
INVALID_CASES = {
    "user name": (LINE.replace("- -", "- alice"), parsing.NO_MATCH),
    "dash for a request": (LINE.replace("GET /a HTTP/1.1", "-"), parsing.NO_MATCH),
    "request of four words": (LINE.replace("/a", "/a b"), parsing.NO_MATCH),
    "no-break space in the URL": (LINE.replace("/a", "/a\u00a0b"), parsing.NO_MATCH),
    "status of four digits": (LINE.replace(" 200 ", " 2000 "), parsing.NO_MATCH),
    "status in other digits": (LINE.replace(" 200 ", " ٢٠٠ "), parsing.NO_MATCH),
    "cut line": (LINE[:-1], parsing.NO_MATCH),
    "line feed in the agent": (LINE.replace("curl", "cu\nrl"), parsing.NO_MATCH),
    "prefix": (f"junk {LINE}", parsing.NO_MATCH),
    "null": (None, parsing.NO_MATCH),
    "blank": (" \t\u3000", parsing.BLANK),
    **{
        f"time [{time}]": (LINE.replace(TIME, time), parsing.BAD_TIME)
        for time in INVALID_TIMESTAMPS
    },
}
TEXTS = [text for text, _ in (VALID_CASES | INVALID_CASES).values()]


@pytest.fixture(scope="module")
def inspected(spark):
    df = parsing.inspect_lines(make_lines_df(spark, TEXTS)).withColumn(
        "record", log_format.parse_log_record(col("line"))
    )
    return {row.line: row for row in df.collect()}


@pytest.mark.parametrize("case", VALID_CASES)
def test_valid_line_parses_to_expected_record(inspected, case):
    line, overrides = VALID_CASES[case]
    row = inspected[line]
    assert row.outcome == parsing.PARSED
    assert (
        {name: row[name] for name in RECORD}
        == row.record.asDict()
        == RECORD | overrides
    )


@pytest.mark.parametrize("case", INVALID_CASES)
def test_invalid_line_reports_rejection_reason(inspected, case):
    line, outcome = INVALID_CASES[case]
    row = inspected[line]
    assert (row.outcome, row.timestamp, row.record) == (outcome, None, None)


def test_apply_offset_uses_only_valid_utc_offsets(spark):
    cases = {
        "+0330": "2023-12-31 20:30:05",
        "-0030": "00:30:05",
        "-1800": "18:00:05",
        **dict.fromkeys(["+1801", "+0060", "+03:30", "+03300", "UTC"], "00:00:05"),
    }
    parsed_df = parsing.parse_lines(
        make_lines_df(spark, (LINE.replace("+0000", offset) for offset in cases)),
        apply_offset=True,
    )
    expected = [
        (line_id, at(time), at(time).date())
        for line_id, time in enumerate(cases.values())
    ]
    assert values(parsed_df, "line_id", "timestamp", "day_bucket") == expected


def test_messages_are_parsed_without_stripping_whitespace(spark):
    messages_df = table(
        spark,
        schemas.MESSAGE,
        [message(0, LINE), message(1, f" {LINE}"), message(2, None)],
    )
    assert values(parsing.parse_messages(messages_df), "msg_offset") == [0]


def test_split_line_matches_python_regex_on_fuzzed_lines(spark):
    rng = random.Random(1)

    def make_fuzzed_line():
        characters = list(LINE)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(characters))
            characters[pos : pos + rng.randint(0, 1)] = rng.choice(
                ["", " ", '"', '" "', "]", "\n", "é", "7"]
            )
        return "".join(characters)

    def extract_groups(line):
        match = re.match(log_format.LINE_PATTERN, line.strip())
        return list(match.groups("")) if match else [""] * len(log_format.LINE_GROUPS)

    df = make_lines_df(spark, (make_fuzzed_line() for _ in range(3000))).select(
        "line", log_format.split_line(col("line"))
    )
    assert [line for line, parts in df.collect() if parts != extract_groups(line)] == []


_WORD = st.text(
    st.characters(exclude_categories=("C", "Z"), exclude_characters='"'), min_size=1
)
_QUOTED = st.text(st.characters(exclude_categories=("Cs",), exclude_characters='"\n'))
_RECORDS = st.fixed_dictionaries(
    {
        **dict.fromkeys(["ip", "method", "url", "protocol"], _WORD),
        **dict.fromkeys(["referrer", "user_agent"], _QUOTED),
        "timestamp": st.datetimes(datetime(1900, 1, 1)).map(
            lambda time: time.replace(microsecond=0)
        ),
        "status": st.integers(0, 999),
        "bytes": st.integers(0, 2**63 - 1),
    }
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(_RECORDS, min_size=5, max_size=30))
def test_format_and_parse_round_trip(spark, originals):
    parsed = parsing.parse_lines(
        make_lines_df(spark, (log_line(**fields) for fields in originals))
    ).collect()
    assert [{name: row[name] for name in RECORD} for row in sorted(parsed)] == originals


def test_invalid_utf8_is_replaced_per_unicode_recommendation(spark):
    rng = random.Random(2)
    boundary_bytes = bytes.fromhex(
        "00 41 7f 80 8f 90 9f a0 bd bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    payloads = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5000)
    ]
    decoded_df = parsing.decode_messages(
        table(spark, schemas.MESSAGE, map(message, range(len(payloads)), payloads))
    )
    lines = [payload.decode(errors="replace") for payload in payloads]
    expected = [(n, line, line.encode() != payloads[n]) for n, line in enumerate(lines)]
    assert values(decoded_df, "msg_offset", "line", "was_repaired") == expected
