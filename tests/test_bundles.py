"""Tests that stores pack wide rows into bundles and read them back unchanged."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, size

from hitloom import schemas
from hitloom.operators import metrics, report
from hitloom.operators.bundles import BUNDLE, BUNDLE_ROWS, bundle_rows, unbundle_rows
from hitloom.stores.search import FolderIndex, IndexOptions
from hitloom.stores.tables import ParquetTable
from hitloom.streaming.live_report import LiveReport
from tests.builders import records, request, table, values

SCHEMA = schemas.struct(shelf=schemas.LONG, name=schemas.STRING, amount=schemas.LONG)
BUNDLED_COLUMNS = ("name", "amount")


def make_stock_df(spark, *rows):
    return table(spark, SCHEMA, (dict(zip(SCHEMA.names, row)) for row in rows))


def make_varied_requests():
    edge_cases = [
        request(url=None),
        request(method=None, ip="10.0.0.1"),
        request("00:05", user_agent="Firefox"),
    ]
    return [request(url=f"/{i}", bytes=i) for i in range(1000)] + edge_cases


def build_unbundled_report(requests_df):
    return report.with_window_trends(
        report.build_report_parts(metrics.classify(requests_df))
    )


def values_per_row(directory, row_count):
    footers = [pq.read_metadata(path) for path in directory.rglob("*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return (
        sum(
            group.column(i).num_values
            for group in row_groups
            for i in range(group.num_columns)
        )
        / row_count
    )


def test_bundles_are_bounded_and_preserve_nulls_and_duplicates(spark):
    df = make_stock_df(
        spark,
        *[(1, "nail", 5)] * (BUNDLE_ROWS + 1),
        (1, None, None),
        (None, None, None),
    )
    bundled_df = bundle_rows(df, BUNDLED_COLUMNS)
    assert values(bundled_df, size(BUNDLE)) == [1, 2, BUNDLE_ROWS]
    assert values(unbundle_rows(bundled_df), *SCHEMA.names) == values(df)


def test_table_reads_and_rewrites_mixed_plain_and_bundled_files(spark, tmp_path):
    store = ParquetTable(
        spark, tmp_path, SCHEMA, {"shelf": col("shelf")}, bundled=BUNDLED_COLUMNS
    )
    store.append(make_stock_df(spark, (1, "bolt", 1)))
    assert (
        store.append(
            bundle_rows(
                make_stock_df(spark, (1, "nail", 2), (1, None, 3)), BUNDLED_COLUMNS
            )
        ).rows
        == 2
    )
    assert store.rewrite_partitions(store.read()).rows == 3
    assert values(store.read()) == [(1, None, 3), (1, "bolt", 1), (1, "nail", 2)]


def test_live_report_stores_all_rows_without_duplicating_shared_columns(
    spark, tmp_path
):
    requests_df = records(spark, make_varied_requests())
    live_report = LiveReport(spark, str(tmp_path))
    write_result = live_report.add(requests_df, 0)
    expected = values(build_unbundled_report(requests_df))
    assert values(live_report.read()) == expected and write_result.rows == len(expected)
    assert (
        len(report.PATH_COLUMNS)
        < values_per_row(tmp_path / "report", write_result.rows)
        < 6
    )


@pytest.mark.parametrize(
    "document_id", [("timestamp",), ("window_start", "method"), ("timestamp", "path")]
)
def test_index_ranks_only_candidate_document_rows(
    spark, tmp_path, monkeypatch, document_id
):
    row_counts = []
    original_update = FolderIndex.update

    def counting_update(index, df, former_windows):
        row_counts.append(df.count())
        return original_update(index, df, former_windows)

    monkeypatch.setattr(FolderIndex, "update", counting_update)
    options = IndexOptions(document_id)
    live_report = LiveReport(
        spark,
        str(tmp_path / "store"),
        index=str(tmp_path / "index"),
        index_options=options,
    )
    write_result = live_report.add(records(spark, make_varied_requests()), 0)
    assert values(live_report.index.read()) == values(
        schemas.conform_to_schema(
            options.documents(live_report.read()), schemas.DOCUMENT
        )
    )
    assert sum(row_counts) <= write_result.rows / (1 if "path" in document_id else 10)
