"""Tests for request classification with the built-in lists and with rule tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from hitloom import schemas
from hitloom.functions import requests
from hitloom.operators import class_rules, skew
from hitloom.session import session_options
from hitloom.sources.dataset import read_records, read_table
from tests.builders import table, values

TEXT_CASES = {
    requests.url_path: {
        **dict.fromkeys(["/a/b", "/a/b?x=1#y", "/a/b#top?x"], "a/b"),
        **dict.fromkeys(["/", "/?x=1", "", "NULL", "http://example.com/a"], ""),
        "//A%20b/": "/A%20b/",
        None: None,
    },
    requests.browser_type: {
        "Safari/537.36 Chrome/120.0": "Chrome",
        "Chrome/120.0 (examplebot)": "Chrome",
        "Firefox/121.0": "Firefox",
        "Version/17.0 Safari/605.1": "Safari",
        "examplebot/1.0": "Bot",
        **dict.fromkeys(["ExampleBot/2.0", "chrome", "", None], "Other"),
    },
    requests.ip_class: {
        **dict.fromkeys(
            ["10.0.0.1", "192.168.1.1", "172.16.0.1", "10.example"], "Internal"
        ),
        **dict.fromkeys(
            ["172.20.0.1", "100.64.0.1", "127.0.0.1", "::1", " 10.0.0.1", None],
            "External",
        ),
    },
    requests.referrer_host: {
        "HTTPS://WWW.Example.com:8080/a": "www.example.com",
        "http://É.example?q": "É.example",
        **dict.fromkeys(["", "-", None], "(direct)"),
        **dict.fromkeys(
            ["example.com", "http:///a", "android-app://a", " http://a"], "(invalid)"
        ),
    },
    requests.path_terms: {
        "Red-shoes/RED_42.html": ["red", "shoes", "42", "html"],
        "CAFE\u0301/CAFÉ": ["cafe\u0301", "café"],
        "": [],
    },
}
STATUS_CASES = {
    requests.is_success: {0: True, 101: True, 299: True, 300: False, None: False},
    requests.is_error: {399: False, 400: True, 999: True, None: False},
    requests.status_class: {
        99: "other",
        100: "1xx",
        404: "4xx",
        599: "5xx",
        600: "other",
        None: "other",
    },
}


@pytest.mark.parametrize("function", [*TEXT_CASES, *STATUS_CASES])
def test_classifier(spark, function):
    cases = (TEXT_CASES | STATUS_CASES)[function]
    schema = schemas.struct(
        value=schemas.STRING if function in TEXT_CASES else schemas.INT
    )
    input_df = table(spark, schema, ({"value": value} for value in cases))
    assert dict(input_df.select("value", function(col("value"))).collect()) == cases


def test_joined_rules_match_inlined_rules(spark, dataset):
    df = read_records(spark, dataset).select("ip", "user_agent")
    rules_df = read_table(spark, dataset, "class_rules")
    inlined_df = class_rules.with_classes(df, rules_df)
    joined_df = class_rules.with_classes(df, rules_df, 0)
    assert values(joined_df, *inlined_df.columns) == values(inlined_df)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_skewed_client_is_classified_across_partitions(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    clients_df = spark.range(8000, numPartitions=8).selectExpr(
        "id", "if(id % 10 > 0, 'busy', string(id)) AS ip"
    )
    rules = [
        {"rule_id": 1, "field_name": name, "needle": "bu", "class_name": "B"}
        for name in ("user_agent", "ip")
    ]
    unoptimized_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_options(spark, unoptimized_conf):
        rules_df = table(spark, schemas.CLASS_RULE, rules)
        classified_df = class_rules.with_classes(
            clients_df.withColumn("user_agent", col("ip")), rules_df, 0
        )
        rows = values(
            classified_df.select(
                "user_agent_class", "ip_class", spark_partition_id().alias("task")
            )
        )
    assert Counter(row[:2] for row in rows) == {
        ("B", "B"): 7200,
        ("Other", "External"): 800,
    }
    assert max(Counter(row[2] for row in rows).values()) < 2000
