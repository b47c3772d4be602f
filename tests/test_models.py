"""Tests for iterative algorithms and ML models, checked against brute-force results or held-out labels."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql.functions import col

from hitloom import schemas
from hitloom.models import (
    automated_clients,
    baseline,
    forecast,
    incidents,
    page_rank,
    routes,
    segments,
)
from hitloom.plans import models
from hitloom.sources.dataset import read_records, read_table
from tests.builders import at, records, request, table, values

WINDOW = timedelta(minutes=5)


def roc_auc(rows, label):
    held_out = [row for row in rows if row.data_split == "test"]
    positives, negatives = (
        np.array([row.score for row in held_out if row[label] is value])
        for value in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def scores_by_key(rows, key):
    return {row[key]: row.score for row in rows}


def stationary_distribution(edges):
    """Compute the stationary distribution of the PageRank random walk by solving its linear system."""
    pages = sorted({page for source, target, _ in edges for page in (source, target)})
    counts = np.zeros((len(pages), len(pages)))
    for source, target, count in edges:
        counts[pages.index(source), pages.index(target)] = count
    counts[counts.sum(axis=1) == 0] = 1
    link_probs = 0.85 * counts / counts.sum(axis=1, keepdims=True)
    return dict(
        zip(
            pages,
            np.linalg.solve(
                np.eye(len(pages)) - link_probs.T,
                np.full(len(pages), 0.15 / len(pages)),
            ),
        )
    )


def test_page_importance_matches_stationary_distribution(spark, dataset):
    transition_counts = Counter()
    for row in (
        read_records(spark, dataset)
        .dropna(subset=["timestamp", "status", "url", "referrer"])
        .collect()
    ):
        matches = re.match(r"https://shop\.example/([^?#]*)", row.referrer), re.match(
            "/([^?#]*)", row.url
        )
        if row.status < 300 and all(matches):
            transition_counts[matches[0][1], matches[1][1]] += 1
    edges = [
        (src, dst, count)
        for (src, dst), count in transition_counts.items()
        if src != dst and "." not in src + dst
    ]
    actual = dict(values(models.page_importance(spark, dataset), "path", "importance"))
    assert actual == pytest.approx(stationary_distribution(edges), rel=1e-7)


def test_slicing_outgoing_links_does_not_change_page_rank(spark):
    rng = random.Random(4)
    links = {("hub", f"p{n}") for n in range(12)} | {
        (f"p{n}", f"p{rng.randrange(n + 1, 14)}") for n in range(9)
    }
    edges = [
        (*link, rng.randint(1, 9))
        for link in sorted(links | {("p3", "hub"), ("entry", "hub")})
    ]
    schema = schemas.struct(
        source=schemas.STRING, target=schemas.STRING, moves=schemas.LONG
    )
    edges_df = table(spark, schema, (dict(zip(schema.names, edge)) for edge in edges))
    ranked = {
        row.path: row
        for row in page_rank.rank_pages(edges_df, links_per_slice=4).collect()
    }
    assert {path: row.importance for path, row in ranked.items()} == pytest.approx(
        stationary_distribution(edges), abs=1e-9
    )
    weighted_degrees = [
        sum(edge[2] for edge in edges if edge[side] == "hub") for side in (0, 1)
    ]
    assert [ranked["hub"].moves_out, ranked["hub"].moves_in] == weighted_degrees


def test_counts_only_successful_same_site_page_transitions(spark):
    def transition(referrer, url, **fields):
        return request(referrer=f"https://site.example{referrer}", url=url, **fields)

    counted = [transition("/?q=a.b", "/a#top"), transition("/", "/a")]
    ignored = [
        transition("/a", "/a?x"),
        transition("/a", "/b.css"),
        transition("/a", "/b", status=301),
        transition(".org/a", "/b"),
    ]
    assert values(
        page_rank.count_page_transitions(
            records(spark, counted + ignored), "https://site.example"
        )
    ) == [("", "a", 2)]


def test_failure_impact_weights_error_rate_by_page_importance(spark):
    schema = schemas.struct(path=schemas.STRING, importance=schemas.DOUBLE)
    ranks_df = table(
        spark,
        schema,
        [{"path": "", "importance": 0.5}, {"path": "sound", "importance": 0.5}],
    )
    home = [request(url="/?a", status=status) for status in (200, 301, None, 503)]
    others = [request(url=url, status=500) for url in ("/unranked", "NULL", None)] + [
        request(url="/sound")
    ]
    impact_df = page_rank.compute_failure_impact(
        records(spark, [*home, *others, request(None, url="/", status=500)]), ranks_df
    )
    assert values(impact_df, "path", "error_rate", "impact") == [("", 0.25, 0.125)]


def clip(counts):
    """Apply 3-sigma clipping and return each window's count, final mean and stddev, and iteration that clipped it."""
    inliers, clipped_at = dict(counts), {}
    while True:
        mean, std = fmean(inliers.values()), pstdev(inliers.values())
        outliers = [
            start for start, count in inliers.items() if abs(count - mean) > 3 * std
        ]
        if not outliers:
            return {
                start: pytest.approx((count, mean, std, clipped_at.get(start)))
                for start, count in counts.items()
            }
        clipped_at |= dict.fromkeys(outliers, max(clipped_at.values(), default=0) + 1)
        inliers = {
            start: count for start, count in inliers.items() if start not in clipped_at
        }


def test_baseline_matches_reference_sigma_clipping(spark, dataset):
    counts_by_hour = defaultdict(Counter)
    for timestamp in filter(None, values(read_records(spark, dataset), "timestamp")):
        counts_by_hour[timestamp.hour][
            timestamp - (timestamp - at("00:00")) % WINDOW
        ] += 1
    actual = {
        row[0]: row[1:]
        for row in values(models.clipped_traffic_baseline(spark, dataset))
    }
    assert actual == {
        start: result
        for counts in counts_by_hour.values()
        for start, result in clip(counts).items()
    }


def test_large_outlier_masks_smaller_outlier_for_one_iteration(spark):
    counts = [100_000, 500] + [10] * 20
    rows = [
        {"window_start": at("00:00") + timedelta(days=n), "request_count": count}
        for n, count in enumerate(counts)
    ]
    clipped = values(baseline.sigma_clipped_baseline(table(spark, schemas.LOAD, rows)))
    assert [row[1:] for row in clipped[:3]] == [
        (100_000, 10, 0, 1),
        (500, 10, 0, 2),
        (10, 10, 0, None),
    ]


def test_window_at_exactly_three_sigma_is_not_clipped(spark):
    rows = [
        {"window_start": at("00:00") + n * WINDOW, "request_count": 11 if n == 0 else 1}
        for n in range(10)
    ]
    clipped_df = baseline.sigma_clipped_baseline(table(spark, schemas.LOAD, rows))
    assert {row[2:] for row in values(clipped_df)} == {(2.0, 3.0, None)}


@pytest.fixture(scope="module")
def scored_clients(spark, data_dir):
    return models.automated_client_model(spark, data_dir).collect()


def test_client_model_classifies_held_out_clients(spark, data_dir, scored_clients):
    request_counts = Counter(
        values(read_records(spark, data_dir).dropna(subset=["ip", "timestamp"]), "ip")
    )
    labels = {
        row.ip: row for row in read_table(spark, data_dir, "client_labels").collect()
    }
    latest_day = max(row.reviewed_on for row in labels.values())
    splits = {
        ip: "test" if day == latest_day else "train"
        for ip, label, day in labels.values()
        if label is not None
    }
    expected = sorted(
        (ip, count, splits.get(ip, "unlabelled"))
        for ip, count in request_counts.items()
    )
    assert (
        sorted((row.ip, row.request_count, row.data_split) for row in scored_clients)
        == expected
    )
    assert all(0 <= row.score <= 1 for row in scored_clients)
    assert roc_auc(scored_clients, "is_automated") >= 0.75


def test_held_out_labels_do_not_leak_into_client_scores(
    spark, data_dir, scored_clients
):
    labels_df = read_table(spark, data_dir, "client_labels")
    is_held_out = col("reviewed_on") == max(values(labels_df, "reviewed_on"))
    flipped_df = labels_df.withColumn(
        "is_automated", col("is_automated") != is_held_out
    )
    rescored = automated_clients.score_clients(
        read_records(spark, data_dir), flipped_df
    ).collect()
    assert scores_by_key(rescored, "ip") == pytest.approx(
        scores_by_key(scored_clients, "ip"), abs=1e-12
    )


def test_single_class_training_set_yields_neutral_scores(spark):
    labels = [
        {
            "ip": ip,
            "is_automated": ip != "c",
            "reviewed_on": date(2024, 1, ord(ip) - 96),
        }
        for ip in "abc"
    ]
    requests_df = records(
        spark,
        [
            request(ip="a"),
            request(ip="b", status=404),
            request(ip="c"),
            request(ip="d"),
        ],
    )
    scored_df = automated_clients.score_clients(
        requests_df, table(spark, schemas.CLIENT_LABEL, labels)
    )
    assert values(scored_df, "score") == [0.5] * 4


@pytest.fixture(scope="module")
def scored_windows(spark, data_dir):
    return models.incident_window_model(spark, data_dir).collect()


def assert_labels_correct(windows, incidents_df):
    intervals = values(incidents_df.dropna(subset="ended_at"), "started_at", "ended_at")
    test_days = sorted({row.window_start.date() for row in windows})[-2:]
    for start, _, is_incident, data_split, score in windows:
        assert is_incident == any(
            started_at < start + WINDOW and ended_at > start
            for started_at, ended_at in intervals
        )
        assert data_split == ("test" if start.date() in test_days else "train")
        assert 0 <= score <= 1


def test_incident_model_classifies_held_out_windows(spark, data_dir, scored_windows):
    assert_labels_correct(scored_windows, read_table(spark, data_dir, "incidents"))
    assert roc_auc(scored_windows, "is_incident") >= 0.75


def test_window_labels_ignore_adjacent_and_open_ended_incidents(spark, awkward_dir):
    windows = models.incident_window_model(spark, awkward_dir).collect()
    assert_labels_correct(windows, read_table(spark, awkward_dir, "incidents"))


def test_future_records_and_held_out_labels_do_not_leak_into_window_scores(
    spark, data_dir, scored_windows
):
    last_start = max(row.window_start for row in scored_windows)
    errors_df = records(spark, [request(str(last_start), status=500)] * 500)
    incident = {
        "incident_id": -1,
        "started_at": last_start - 100 * WINDOW,
        "ended_at": last_start,
    }
    incidents_df = read_table(spark, data_dir, "incidents").unionByName(
        table(spark, schemas.INCIDENT, [incident])
    )
    rescored = incidents.score_windows(
        read_records(spark, data_dir).unionByName(errors_df), incidents_df
    ).collect()
    before = scores_by_key(scored_windows, "window_start")
    after = scores_by_key(rescored, "window_start")
    assert after.pop(last_start) > before.pop(last_start)
    assert after == pytest.approx(before, abs=1e-9)


def test_forecast_outperforms_historical_hourly_mean(spark, data_dir):
    daily_counts = Counter(
        ts.date() for ts in values(read_records(spark, data_dir), "timestamp") if ts
    )
    hourly_mean = (
        fmean(count for day, count in daily_counts.items() if day < max(daily_counts))
        / 24
    )
    _, actual, predicted = map(
        np.array, zip(*values(models.traffic_forecast(spark, data_dir)))
    )
    assert np.abs(actual - predicted).mean() < np.abs(actual - hourly_mean).mean()


def test_forecast_without_history_is_zero(spark):
    forecast_df = forecast.forecast_last_day(records(spark, [request("10:00")] * 3))
    assert values(forecast_df, "actual_requests", "forecast_requests") == [
        (0, 0)
    ] * 23 + [(3, 0)]


def test_segments_explain_most_client_feature_variance(spark, data_dir):
    clients_pdf = models.client_segments(spark, data_dir).toPandas()
    features = clients_pdf[list(segments.FEATURES)]
    residuals = features - features.groupby(clients_pdf.segment_id).transform("mean")
    assert (residuals**2).sum().sum() <= 0.4 * (
        (features - features.mean()) ** 2
    ).sum().sum()
    assert set(clients_pdf.segment_id) == set(range(5))
    assert clients_pdf.groupby(list(segments.FEATURES)).segment_id.nunique().max() == 1


def test_client_profiles_match_reference_implementation(spark, awkward_dir):
    rows_by_ip = defaultdict(list)
    for row in (
        read_records(spark, awkward_dir).dropna(subset=["ip", "timestamp"]).collect()
    ):
        rows_by_ip[row.ip].append(row)

    def compute_profile(rows):
        error_count = sum((row.status or 0) >= 400 for row in rows)
        direct_count = sum(row.referrer in (None, "", "-") for row in rows)
        distinct_url_count = len({row.url for row in rows} - {None})
        return (
            len(rows),
            error_count / len(rows),
            direct_count / len(rows),
            distinct_url_count / len(rows),
        )

    actual = {
        row[0]: row[1:-1] for row in values(models.client_segments(spark, awkward_dir))
    }
    assert actual == {ip: compute_profile(rows) for ip, rows in rows_by_ip.items()}


def test_handles_fewer_distinct_profiles_than_segments(spark):
    scanner_requests = [
        request(ip="c", status=404, url=None),
        request(ip="c", referrer="x"),
    ]
    clients_df = segments.segment_clients(
        records(spark, [request(ip="a"), request(ip="b"), *scanner_requests])
    )
    assert values(clients_df) == [
        ("a", 1, 0, 1, 1, 0),
        ("b", 1, 0, 1, 1, 0),
        ("c", 2, 0.5, 0.5, 0.5, 1),
    ]


def test_inferred_templates_match_source_routes(spark):
    names = [f"name-{letter}" for letter in "abcdefghijkl"]
    route_urls = {
        "": ["/"],
        "help/returns": ["/help/returns", "/Help/Returns/"],
        "help/shipping": ["/help/shipping?x=1"],
        "order/{id}": ["/order/7", "/order/123e4567-e89b-12d3-a456-426614174000"],
        "img/{id}.png": ["/img/0123456789abcdef.png"],
        "files/{slug}.pdf": [f"/files/{name}.pdf" for name in names],
        "users/{slug}/posts/{slug}": [
            f"/users/{name}/posts/by-{name}" for name in names
        ],
    }
    df = records(
        spark,
        [request(url=url) for urls in route_urls.values() for url in urls * 2]
        + [request(url=None)],
    )
    expected = sorted(
        (template, len(urls), 2 * len(urls)) for template, urls in route_urls.items()
    )
    assert (
        values(routes.template_summary(df), "template", "path_count", "request_count")
        == expected
    )


def test_templates_preserve_frequent_endpoints_and_collapse_rare_and_deep_paths(spark):
    endpoints = [f"api/v1/{name}" for name in "abcdefgh"]
    paths = [
        *endpoints * 500,
        "api/v1/stray",
        *(f"my-post-number-{n}" for n in range(500)),
        *["about"] * 50,
    ]
    paths += [f"tag/name-{n}" for n in range(40)] + ["tag/all"] * 20
    paths += [f"category{'/x' * 3}", f"category{'/y' * 900}", "category/a/b/a/b/a/b"]
    summary_df = routes.template_summary(
        records(spark, [request(url=f"/{path}") for path in paths])
    )
    others = {
        "api/v1/{slug}": 1,
        "{slug}": 500,
        "about": 50,
        "tag/{slug}": 40,
        "tag/all": 20,
        "category/{rest}": 3,
    }
    assert (
        dict(values(summary_df, "template", "request_count"))
        == dict.fromkeys(endpoints, 500) | others
    )


def test_templates_have_low_cardinality_and_cover_all_requests(spark, data_dir):
    templates = models.url_templates(spark, data_dir).collect()
    total_requests = (
        read_records(spark, data_dir).dropna(subset=["timestamp", "url"]).count()
    )
    assert sum(row.request_count for row in templates) == total_requests
    assert len(templates) * 20 < sum(row.path_count for row in templates)


def test_route_metrics_use_templates_learned_from_all_windows(spark):
    early = [
        request(url=f"/tag/{name}", bytes=size)
        for name, size in (("a", 10), ("a", 20), ("b", None))
    ]
    late = [
        request("00:05", url="/tag/c", status=404),
        request("00:05", url=None),
        request(None, url="/tag/d"),
    ]
    assert values(routes.by_template(records(spark, early + late), max_spread=2)) == [
        (at("00:00"), "tag/{slug}", 2, 3, 0, 15),
        (at("00:05"), "tag/{slug}", 1, 1, 1, 100),
    ]
