"""Tests for JSON import and export. All bodies are synthetic, and many are intentionally malformed."""

import json

import pytest

from hitloom import schemas
from hitloom.jobs import bulk_loads
from hitloom.operators import json_records
from hitloom.plans import ingest
from hitloom.sources.dataset import read_records
from hitloom.stores import raw
from tests.builders import at, records, request, table, values

TIMESTAMP_FIELD = '"timestamp": "2024-01-01 08:05:09"'

# JSON members that follow a valid timestamp, mapped to the expected parsed fields. All other fields are null.
VALID_CASES = {
    '"status": 200, "bytes": 3000000000': {"status": 200, "bytes": 3_000_000_000},
    '"status": "200", "bytes": 1.0, "ip": "a"': {"ip": "a"},
    f'"status": {2**31}, "bytes": {2**63}, "ip": "a"': {"ip": "a"},
    '"status": {"a": [1]}, "bytes": 1e2, "ip": "a"': {"ip": "a"},
    '"IP": "a", "url": null, "extra": {"ip": "b"}': {},
    '"ip": 7, "method": true, "url": {"a": [1, "b"]}': {
        "ip": "7",
        "method": "true",
        "url": '{"a":[1,"b"]}',
    },
    r'"url": "\/é😀\n"': {"url": "/é😀\n"},
    '"ip": "a", "ip": "b", "status": 200, "status": "x"': {"ip": "b"},
    '"ip": 12345678901234567890.123456789': {"ip": "12345678901234567890.123456789"},
    r'"url": [-0.10, {"2\", 3]": 1e400 }], "status": -7': {
        "url": r'[-0.10,{"2\", 3]":1e400}]',
        "status": -7,
    },
    f'"status": {{"a": {{"b": 1, "b": 2}}, "ip": "inner"}}, {TIMESTAMP_FIELD}': {},
    '"timestamp": "20240101T001000Z"': {"timestamp": at("00:10")},
    '"timestamp": "2024-01-01T00:10:00+01:00"': {"timestamp": at("2023-12-31 23:10")},
}
INVALID_CASES = [
    None,
    "",
    "null",
    "{}",
    f"{{{TIMESTAMP_FIELD}",
    f"[{{{TIMESTAMP_FIELD}}}]",
    f"{{{TIMESTAMP_FIELD}}} junk",
    f"{{{TIMESTAMP_FIELD}}},null] junk",
    f'{{{TIMESTAMP_FIELD}}},{{"ip": "<0>"}}] junk',
    f"{{{TIMESTAMP_FIELD}, 1: 2}}",
    f'{{{TIMESTAMP_FIELD}, "status": 0200}}',
    '{"timestamp": 20240101}',
    f"{{{TIMESTAMP_FIELD}}},{{{TIMESTAMP_FIELD}}}",
    f"{{{TIMESTAMP_FIELD}}}".replace('"', "'"),
    '{"timestamp": "08:05:09"}',
    '{"timestamp": 1704096309}',
    '{"timestamp": "2024-02-30 08:05:09"}',
]


@pytest.fixture(scope="module")
def imported(spark):
    bodies = [
        f"{{{TIMESTAMP_FIELD}, {members}}}" for members in VALID_CASES
    ] + INVALID_CASES
    bodies_df = table(
        spark,
        schemas.JSON_BODY,
        ({"json_id": n, "body": body} for n, body in enumerate(bodies)),
    )
    return {
        bodies[row.json_id]: row
        for row in json_records.from_json_bodies(bodies_df).collect()
    }


@pytest.mark.parametrize("members", VALID_CASES)
def test_invalid_field_does_not_affect_other_fields(imported, members):
    row = imported[f"{{{TIMESTAMP_FIELD}, {members}}}"]
    fields = {name: row[name] for name in schemas.RECORD.names if row[name] is not None}
    assert fields == {"timestamp": at("08:05:09"), **VALID_CASES[members]}


@pytest.mark.parametrize("body", INVALID_CASES)
def test_invalid_body_is_dropped(imported, body):
    assert body not in imported


def test_exported_bodies_contain_all_fields_in_schema_order(spark, dataset):
    expected = [
        (row.record_id, [(name, row[name]) for name in schemas.RECORD.names])
        for row in read_records(spark, dataset)
        .filter("timestamp IS NOT NULL")
        .orderBy("record_id")
        .collect()
    ]
    for _, members in expected:
        members[1] = ("timestamp", f"{members[1][1]:%Y-%m-%d %H:%M:%S}")
    exported = values(ingest.export_json_records(spark, dataset))
    assert [
        (record_id, list(json.loads(body).items())) for record_id, body in exported
    ] == expected


def test_json_lines_round_trip(spark, tmp_path):
    edge_case = request(
        "00:01",
        url='/"\\\n\r\t',
        user_agent="\u2028😀",
        method="NULL",
        ip=None,
        bytes=None,
    )
    source_df = records(spark, [request(), edge_case])
    bulk_loads.export_json_lines(source_df, str(tmp_path / "json"))
    bulk_loads.import_json_lines(spark, str(tmp_path / "json"), tmp_path / "table")
    stored_df = raw.record_table(spark, tmp_path / "table").read()
    assert values(stored_df, *schemas.RECORD.names) == values(
        source_df, *schemas.RECORD.names
    )
