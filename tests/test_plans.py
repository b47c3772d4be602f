"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from hitloom.operators import metrics, raw_keys, report
from hitloom.plans.catalog import QUERIES
from hitloom.sources.dataset import read_records
from hitloom.stores.metrics import window_day_partitioning
from tests.builders import values

# Maximum number of input scans allowed for each lazily evaluated query.
EXPECTED_SCAN_COUNTS = {
    "parse_access_lines": 1,
    "import_json_records": 1,
    "topic_offset_gaps": 1,
    "spike_flags": 1,
    "spike_episodes": 1,
    "dashboard_rollup": 1,
    "visitor_sessions": 1,
    "custom_class_metrics": 1,
    # One scan for each of the four breakdowns; the totals are materialized beforehand.
    "wide_report": 4,
    "report_row_trends": 4,
}


def get_final_plan_lines(plan):
    """Yield the lines of an explained plan, skipping the initial AQE plans of the query and its subqueries."""
    initial_plan_depth = float("inf")
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else float("inf")
            yield line


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that runs a named query and returns its final plan after adaptive execution."""

    def get_final_plan(name):
        result_df = QUERIES[name](spark, awkward_dir)
        result_df.collect()
        result_df.explain()
        return "\n".join(get_final_plan_lines(capsys.readouterr().out))

    return get_final_plan


@pytest.mark.parametrize("name", EXPECTED_SCAN_COUNTS)
def test_query_avoids_slow_operators_and_redundant_scans(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert (
        0
        < plan.count("FileScan")
        - len(re.findall(r"FileScan parquet \[[^]]*request_count", plan))
        <= EXPECTED_SCAN_COUNTS[name]
    )


def test_scan_prunes_columns_and_pushes_down_filters(plan_of):
    plan = plan_of("method_metrics")
    assert (
        "ReadSchema: struct<timestamp:timestamp_ntz,method:string,bytes:bigint>" in plan
    )
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan


def test_report_reads_each_long_text_column_once(plan_of):
    columns = ",".join(re.findall("ReadSchema: (.*)", plan_of("wide_report")))
    assert [
        columns.count(f"{name}:") for name in ("url", "user_agent", "referrer")
    ] == [1, 1, 0]


def test_partitioning_report_by_day_adds_no_shuffle_or_sort(spark, awkward_dir, capsys):
    parts = report.build_report_parts(
        metrics.classify(read_records(spark, awkward_dir))
    )
    report.with_window_trends(
        parts, filed_by=window_day_partitioning()
    ).sortWithinPartitions("day_bucket").explain()
    plan_after_join, join_node, _ = capsys.readouterr().out.partition(
        "SortMergeJoin [day_bucket"
    )
    assert join_node and not re.search("Sort|Exchange", plan_after_join)


def test_parser_evaluates_regex_once_per_line(plan_of):
    assert plan_of("parse_access_lines").count("regexp_replace(line") == 1


@pytest.mark.parametrize("name", ["latest_request_per_key", "top_clients_per_day"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .*, Partial", plan_of(name))


def test_skewed_window_is_distributed_across_tasks(spark):
    requests_df = spark.range(30_000).selectExpr(
        "timestamp_ntz'2024-01-01' + if(id < 20000, 0, id % 100) * INTERVAL 5 MINUTES AS timestamp",
        "'/' || least(id, 20000) AS url",
        *(
            "'GET' AS method",
            "'a' AS ip",
            "'b' AS user_agent",
            "200 AS status",
            "id AS bytes",
        ),
    )
    report_df = report.wide_report(
        report.build_report_parts(metrics.classify(requests_df))
    )
    rows_per_task = values(
        report_df.select(spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    assert sum(rows_per_task) == 20_100 and max(rows_per_task) < 5_000


def make_duplicated_feed(spark, seconds_expr):
    """Build 8,000 records for one client, each appearing twice, with timestamps offset by the SQL ``seconds_expr``."""
    return spark.range(16_000).selectExpr(
        "id % 8000 AS record_id",
        f"timestamp_ntz'2024-01-01' + ({seconds_expr}) * INTERVAL 1 SECOND AS timestamp",
        *(
            "timestamp_ntz'2024-01-02' AS received_at",
            "'a' AS ip",
            "500 AS status",
            "10L AS bytes",
        ),
    )


def test_key_collision_summary_shuffles_unskewed_records_once(spark, capsys):
    raw_keys.summarize_key_collisions(
        make_duplicated_feed(spark, "record_id div 2")
    ).explain()
    assert re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out) == [
        "day_bucket",
        "timestamp",
    ]


def test_skewed_key_is_not_ranked_in_single_task(spark):
    feed_df = make_duplicated_feed(spark, "if(record_id < 1600, 0, record_id)")
    skewed_df = feed_df.where(raw_keys.is_in_skewed_partition(feed_df))
    assert (
        skewed_df.where("record_id < 1600").count() == 3_200
        and skewed_df.count() < 8_000
    )
    assert values(raw_keys.summarize_key_collisions(feed_df).drop("day_bucket")) == [
        (8_000, 6_401, 1, 1_599, 15_990, 1_599)
    ]


def test_reconciliation_drops_long_text_and_limits_groups_before_shuffle(
    spark, awkward_dir, capsys
):
    QUERIES["reconcile_raw_logs"](spark, awkward_dir).explain("formatted")
    plan = capsys.readouterr().out
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert len(shuffle_inputs) == 3 and not re.search(
        "url|referrer|user_agent", " ".join(shuffle_inputs)
    )
    assert "row_number(), 1, Partial" in plan
