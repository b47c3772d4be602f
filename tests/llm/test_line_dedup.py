"""Test boilerplate removal based on per-site line frequency."""

import pytest
from pyspark.sql.functions import lit

from hitloom.llm import queries, queries_sql
from hitloom.llm.dataset import read_table
from hitloom.llm.line_dedup import BoilerplateRule, drop_boilerplate
from hitloom.operators import skew
from tests.builders import values
from tests.llm.builders import frame, run_duckdb_sql

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_boilerplate_removal_matches_reference_sql(spark, data_dir):
    expected = run_duckdb_sql(
        queries_sql.TEXTS_WITHOUT_BOILERPLATE, read_table(spark, data_dir, "documents")
    )
    assert values(queries.texts_without_boilerplate(spark, data_dir)) == expected
    assert 0 < sum(row[-1] > 0 for row in expected) < len(expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_drops_lines_by_per_site_document_frequency(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    # On site "a", "menu" appears on four of six pages and "half" on three, exactly at the threshold.
    cases = [
        ("a", "menu\nhalf\n\nown\nown\nown\nown", "half\n\nown\nown\nown\nown"),
        ("a", " menu\r\nhalf\n\nmenu", "half\n"),
        ("a", "half\n\nmenu\nMenu", "half\n\nMenu"),
        ("a", "menu\n", ""),
        ("a", "", ""),
        ("a", None, None),
        *[("small", "menu", "menu")] * 2,
        *[(None, "menu", "menu")] * 3,
    ]
    pages = frame(
        spark, PAGES_SCHEMA, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)]
    )
    conflicting_cols = dict.fromkeys(
        ["site", "_kept", "_boilerplate", "_salt", "n_lines"], lit("mine")
    )
    cleaned = drop_boilerplate(
        pages.withColumns(conflicting_cols), rule=BoilerplateRule(max_ratio=0.5)
    )
    assert cleaned.columns == [*pages.columns, *conflicting_cols, "n_dropped_lines"]
    assert values(cleaned, "doc_id", "text", "_kept") == [
        (doc_id, case[2], "mine") for doc_id, case in enumerate(cases)
    ]
    counts = [
        row[1:] for row in values(cleaned, "doc_id", "n_lines", "n_dropped_lines")
    ]
    assert counts[:6] == [(7, 1), (4, 2), (4, 1), (2, 1), (1, 0), (0, 0)]


def test_counts_duplicate_rows_as_pages_and_processes_long_pages_in_full(spark):
    long_text = "\n".join(f"line {i}" for i in range(50_000))
    cleaned = drop_boilerplate(
        frame(
            spark,
            PAGES_SCHEMA,
            [
                (1, "a", long_text),
                (1, "a", long_text),
                (None, "a", f"{long_text}\nend"),
            ],
        )
    )
    assert values(cleaned, "text", "n_dropped_lines") == [
        ("", 50_000),
        ("", 50_000),
        ("end", 50_000),
    ]


def test_keeps_heavily_duplicated_text_when_count_copies_is_false(spark):
    texts = ["menu\ncopied"] * 50 + ["menu\none", "menu\ntwo"]
    pages = frame(
        spark, PAGES_SCHEMA, [(doc_id, "a", text) for doc_id, text in enumerate(texts)]
    )
    cleaned = drop_boilerplate(pages, rule=BoilerplateRule(count_copies=False))
    assert values(cleaned, "text") == ["copied"] * 50 + ["one", "two"]


def test_empty_input_returns_no_rows(spark):
    assert values(drop_boilerplate(frame(spark, PAGES_SCHEMA, []))) == []
