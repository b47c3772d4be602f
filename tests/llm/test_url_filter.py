"""Test URL rules and block propagation through redirects and canonical links. All sites and pages are synthetic."""

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from hitloom.llm import queries, urls
from hitloom.llm.url_filter import classify_pages
from hitloom.operators import skew
from tests.builders import values
from tests.llm.builders import frame, uses_python_workers, read_table_rows

PAGES_SCHEMA = "page_id long, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"


def reference_rule_match(url, rules):
    """Return the host, path, matching rule and verdict for a URL, assuming it has no aliases."""
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), rule[2] == "allow"),
        default=None,
    )
    return (
        (host, path, best_rule[0] + best_rule[1], best_rule[2])
        if best_rule
        else (host, path, None, "allow")
    )


def make_canonical_html(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def test_dataset_verdicts_match_brute_force_reference(spark, data_dir):
    verdicts = queries.url_verdicts(spark, data_dir)
    expected = [
        (row["page_id"], *reference_rule_match(row["url"], queries.URL_RULES))
        for row in read_table_rows(data_dir, "pages")
    ]
    assert values(verdicts.drop("blocked_by")) == sorted(expected)
    assert not uses_python_workers(verdicts)


def test_handles_edge_case_urls_rules_and_rows(spark):
    rules = [*queries.URL_RULES, ("a.net", "/", "block"), ("net", "/xy", "allow")]
    rules += [("b.net", "", "block"), ("org", "/", "block")]
    page_urls = [
        None,
        "",
        "example.org/es/",
        "HTTP://WWW.Example.ORG/es/1?x#y",
        "x://example.org",
    ]
    page_urls += [
        "x://example.org/ES/",
        "x://notexample.org/es/",
        "x://a.com?u=x://b.com/de/",
        "x://É.com/de/\n",
    ]
    page_urls += ["x://a.net/xy", "x://a.net/x"]
    page_urls += ["x://b.net", "://", f"x://{'a.' * 50_000}com/de/{'b' * 500_000}"]
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(page_urls)] * 2,
    )
    rules_df = frame(
        spark,
        RULES_SCHEMA,
        [*rules, (None, "/", "block"), ("com", "/", None), ("B.NET", None, "block")],
    )
    verdicts = classify_pages(
        pages.withColumns(dict.fromkeys(["host", "rule", "suffix"], lit("mine"))),
        rules_df,
    )
    expected = [
        (page_id, *reference_rule_match(url, rules))
        for page_id, url in enumerate(page_urls)
        for _ in range(2)
    ]
    assert values(verdicts.drop("blocked_by")) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    blocked_url = "bad.test/page"
    long_html = "<p>text</p>" * 100_000
    ignored_html = f"<!-- {make_canonical_html('//' + blocked_url)} --><script>{make_canonical_html('//' + blocked_url)}</script>"
    cases = [
        (
            "https://mirror.test/a#top",
            long_html + make_canonical_html("http://BAD.test/page"),
            "block",
            blocked_url,
        ),
        (
            "https://mirror.test/x/b",
            "<META content='0; URL=../a' HTTP-EQUIV=Refresh>",
            "block",
            blocked_url,
        ),
        ("https://short.test", None, "block", blocked_url),
        (
            "https://good.test/copy",
            make_canonical_html("//mirror.test/a"),
            "allow",
            None,
        ),
        (
            "https://other.test/copy",
            make_canonical_html("https://good.test/copy"),
            "block",
            blocked_url,
        ),
        (
            "https://bad.test/own",
            make_canonical_html("https://target.test/"),
            "block",
            None,
        ),
        ("https://target.test/", "", "block", "bad.test/own"),
        ("https://mirror.test/a?other", make_canonical_html("/clean"), "allow", None),
        ("https://quiet.test/", ignored_html, "allow", None),
        (None, make_canonical_html("https://bad.test/page"), "allow", None),
    ]
    pages = frame(
        spark,
        PAGES_SCHEMA,
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
    )
    rules = frame(
        spark, RULES_SCHEMA, [("bad.test", "/", "block"), ("good.test", "/", "allow")]
    )
    redirects = [
        ("http://short.test/", "http://uncrawled.test/"),
        ("http://uncrawled.test/", "http://mirror.test/x/b"),
    ]
    verdicts = classify_pages(
        pages,
        rules,
        frame(spark, "source string, target string", [*redirects, (None, None)]),
    )
    assert values(verdicts, "page_id", "verdict", "blocked_by") == [
        (page_id, *case[2:]) for page_id, case in enumerate(cases)
    ]


def test_resolves_hrefs_per_rfc_3986(spark):
    hrefs = [
        "g",
        "./g/",
        "/g",
        "//other.test/g",
        "?y",
        "#s",
        "..",
        "../g?a=../b",
        "../../../g",
        "g/.",
    ]
    bases = ("http://site.test/b/c/d?q#f", "https://site.test")
    cases = [(base, href, urljoin(base, href)) for base in bases for href in hrefs]
    # urljoin deviates from the RFC here: it keeps dot segments when the href points to another host.
    cases += [
        (bases[0], "http://x.test/a/../b", "http://x.test/b"),
        (bases[0], "mailto:a@x.test", None),
    ]
    df = frame(spark, "base string, href string, url string", cases)
    assert values(
        df.withColumn("url", urls.resolve_url(col("href"), col("base")))
    ) == sorted(cases)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        values(
            classify_pages(
                frame(spark, PAGES_SCHEMA, []), frame(spark, RULES_SCHEMA, [])
            )
        )
        == []
    )
