"""Classify URLs with allow/block rules and propagate blocks to each URL's aliases.

Redirects and canonical links indicate that two URLs refer to the same page. Alias groups are the connected
components of that graph and may include URLs that were never crawled. No Python runs on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from hitloom.functions.columns import alias_columns
from hitloom.llm.components import connected_components
from hitloom.llm.urls import (
    extract_aliases,
    resolve_url,
    url_address,
    url_host,
    url_path,
)
from hitloom.operators.skew import join_lookup, with_group_aggregates
from hitloom.workspace import new_scratch_path, materialize, temporary_folder


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked based on its ``url`` and ``html``.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_by``.

    A rule (``host``, ``path``, ``verdict``: allow or block) matches by path prefix on its host and all
    subdomains. The longest match wins, and ties resolve to allow. A page with no matching rule is blocked if
    a rule blocks one of its aliases; ``blocked_by`` holds the first such address in sort order.
    An explicit allow takes precedence but does not propagate, since any site could otherwise unblock its
    aliases by linking to an allowed page. ``redirects`` adds a crawler's ``source`` and ``target`` URLs.

    A URL that is null or has no ``://`` has an empty host and path and is allowed. Null HTML yields no
    aliases, and HTML is never truncated. Duplicate pages are preserved. Rules without a host or a known
    verdict are ignored, and a null rule path matches every path. Extra columns are ignored, and empty input
    produces empty output.
    """
    rule_index = _RuleIndex(rules)
    blocked_aliases = _find_blocked_aliases(
        build_alias_edges(pages, redirects), rule_index
    )

    def classify_urls(distinct_urls: DataFrame) -> DataFrame:
        parsed_urls = distinct_urls.select(
            "*",
            *alias_columns(
                host=url_host("url"), path=url_path("url"), address=url_address("url")
            ),
        )
        return join_lookup(
            rule_index.with_rule(parsed_urls), blocked_aliases, ["address"], ["url"]
        )

    page_urls = pages.select("page_id", *alias_columns(url="coalesce(url, '')"))
    classified = with_group_aggregates(
        page_urls, ["url"], ["page_id"], refine=classify_urls
    )
    verdict = "coalesce(verdict, if(blocked_by IS NULL, 'allow', 'block'))"
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        *alias_columns(
            verdict=verdict, blocked_by="if(rule IS NULL, blocked_by, NULL)"
        ),
    )


def build_alias_edges(
    pages: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return (``source``, ``target``) pairs of addresses that refer to the same page."""
    alias_hrefs = pages.select("url", explode(extract_aliases("html")).alias("href"))
    links = alias_hrefs.select(
        *alias_columns(source="url", target=resolve_url(col("href"), col("url")))
    )
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    return links.select(
        *alias_columns(source=url_address("source"), target=url_address("target"))
    )


class _RuleIndex:
    """An index for matching URLs against arbitrarily large rule sets using equi-joins."""

    def __init__(self, rules: DataFrame) -> None:
        folder = new_scratch_path(rules.sparkSession, "rules")
        host = url_host(concat(lit("://"), "host"))
        valid_rules = rules.select(
            *alias_columns(suffix=host, prefix="coalesce(path, '')", verdict="verdict")
        )
        valid_rules = valid_rules.filter(
            "suffix != '' AND verdict IN ('allow', 'block')"
        )
        merged_rules = valid_rules.groupBy("suffix", "prefix").agg(
            *alias_columns(allows="bool_or(verdict = 'allow')")
        )
        self._rules = materialize(merged_rules, f"{folder}/rules")
        prefix_lengths = self._rules.groupBy("suffix").agg(
            *alias_columns(lengths=collect_set(length("prefix")))
        )
        self._lengths = materialize(prefix_lengths, f"{folder}/lengths")
        self._most_labels = (
            self._lengths.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
        )

    def with_rule(self, urls: DataFrame) -> DataFrame:
        """Return the distinct rows with the best ``rule`` and ``verdict`` for their ``host`` and ``path``.

        Both columns are null if no rule matches. For each host suffix, look up the prefix lengths used by
        its rules, then join on the path truncated to each length.
        """
        suffixes = array(
            *(
                substring_index("host", ".", -num_labels)
                for num_labels in range(1, self._most_labels + 1)
            )
        )
        probes = urls.withColumn("suffix", explode(array_distinct(suffixes)))
        probes = join_lookup(probes, self._lengths, ["suffix"], urls.columns)
        probes = probes.withColumn("length", explode_outer("lengths")).withColumn(
            "prefix", left("path", "length")
        )
        matches = join_lookup(
            probes.drop("lengths"), self._rules, ["suffix", "prefix"], urls.columns
        )
        rule = concat("suffix", "prefix").alias("rule")
        best_rule = F.max(
            when(col("allows").isNotNull(), struct(length(rule), "allows", rule))
        )
        verdict = (
            "CASE WHEN best.allows THEN 'allow' WHEN NOT best.allows THEN 'block' END"
        )
        best_matches = matches.groupBy(*urls.columns).agg(best_rule.alias("best"))
        return best_matches.select(
            *urls.columns, *alias_columns(rule="best.rule", verdict=verdict)
        )


def _find_blocked_aliases(edges: DataFrame, rule_index: _RuleIndex) -> DataFrame:
    """Return each ``address`` whose connected component contains an address blocked by a rule.

    ``blocked_by`` is the component's first blocked address in sort order.
    """
    with temporary_folder(edges.sparkSession, "aliases") as folder:
        non_root_members = connected_components(edges, f"{folder}/components").toDF(
            "address", "component"
        )
        members = non_root_members.union(
            non_root_members.select("component", "component")
            .toDF("address", "component")
            .distinct()
        )
        url = concat(lit("://"), "address")
        classified = rule_index.with_rule(
            members.withColumns({"host": url_host(url), "path": url_path(url)})
        )
        blocked_components = (
            classified.filter("verdict = 'block'")
            .groupBy("component")
            .agg(*alias_columns(blocked_by=F.min("address")))
        )
        blocked_members = with_group_aggregates(
            members,
            ["component"],
            ["address"],
            refine=lambda components: components.join(blocked_components, "component"),
        )
        return materialize(blocked_members.select("address", "blocked_by"))
