"""Learn route templates such as ``product/{id}/{slug}`` from raw paths.

A site has few routes but an unbounded number of paths, so templates keep metrics low-cardinality and readable.
Segments are parameterised in two ways. Numbers and hashes are matched by regex, giving a normalised path
(``shape``). Slugs are inferred from the distribution of requests over segments with the same prefix
and path depth. Only proportions matter, so scaling up the same traffic gives the same templates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

from hitloom.functions import measures
from hitloom.functions.columns import alias_columns
from hitloom.functions.text import ascii_lower
from hitloom.operators import metrics
from hitloom.operators.skew import join_lookup, with_group_aggregates
from hitloom.settings import DEFAULTS, Settings
from hitloom.workspace import materialize, temporary_folder

ID_PLACEHOLDER = "{id}"
SLUG_PLACEHOLDER = "{slug}"
REST_PLACEHOLDER = "{rest}"

MAX_DEPTH = 6
MAX_PERPLEXITY = 9.0
# A segment with at most this share of its position's requests is rare and is always parameterised.
_RARE_SEGMENT_SHARE = 0.005

# Matches a whole segment that is a number, a UUID or a long hexadecimal hash, ignoring any file extension.
_UUID_PATTERN = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_HASH_PATTERN = "(?=[a-f]*[0-9])[0-9a-f]{12,}"
_ID_SEGMENT_PATTERN = (
    rf"(?<![^/])(?:[0-9]+|{_UUID_PATTERN}|{_HASH_PATTERN})(?=(?:\.[a-z0-9]+)?(?:/|\z))"
)
# Truncates a path after its first segment if it is too deep, or from a run of three identical segments.
_DEEP_OR_REPEATED_PATH_PATTERN = (
    rf"(?s)\A([^/]*+)(?:/[^/]*+){{{MAX_DEPTH}}}.*|/([^/]++)/\2/\2(?:/.*|\z)"
)
_EXTENSION_PATTERN = r"(?<=.)\.[a-z][a-z0-9]{0,4}\z"

_TRAFFIC_COLUMNS = ("path_count", "request_count", "error_count", "avg_bytes")


def normalize_path(path: Column) -> Column:
    """Lowercase a path, trim its slashes, and replace IDs and overly deep or repeating suffixes with placeholders."""
    truncated = regexp_replace(
        btrim(ascii_lower(path), lit("/")),
        _DEEP_OR_REPEATED_PATH_PATTERN,
        f"$1/{REST_PLACEHOLDER}",
    )
    return regexp_replace(truncated, _ID_SEGMENT_PATTERN, ID_PLACEHOLDER)


def learn_templates(
    shapes: DataFrame,
    max_spread: float = MAX_PERPLEXITY,
    output_path: str | None = None,
) -> DataFrame:
    """Infer a ``template`` for each distinct ``shape`` using ``request_count``, and store it at ``output_path``.

    A position is a parameter if the perplexity of its request distribution exceeds ``max_spread``. Even then,
    segments with a request share above ``1 / max_spread`` stay literal. First segments (site sections)
    stay literal unless they are rare. A parameterised file name keeps its extension.

    Positions are processed left to right, since parameterising one can reveal high cardinality in the next, as in
    ``users/{slug}/posts/{slug}``.
    """
    with temporary_folder(shapes.sparkSession, "routes") as folder:
        routes = shapes.groupBy("shape").agg(
            *alias_columns(requests="sum(request_count)", segments="split(shape, '/')")
        )
        routes = materialize(routes, f"{folder}/shapes")
        for index in range(routes.agg(F.max(size("segments"))).first()[0] or 0):
            context = xxhash64(size("segments"), F.slice("segments", 1, index))
            keyed_routes = routes.withColumns(
                {"context": context, "segment": get("segments", index)}
            )
            literals = materialize(
                _find_literal_segments(keyed_routes, max_spread if index else math.inf),
                f"{folder}/literals-{index}",
            )
            flagged_routes = join_lookup(
                keyed_routes, literals, ["context", "segment"], ["shape"]
            )
            parameterized = flagged_routes.select(
                "shape", "requests", _parameterize_segment(index).alias("segments")
            )
            routes = materialize(parameterized, f"{folder}/routes-{index}")
        return materialize(
            routes.select("shape", array_join("segments", "/").alias("template")),
            output_path,
        )


def _find_literal_segments(keyed_routes: DataFrame, max_spread: float) -> DataFrame:
    """Return the segments that stay literal in each context. ``spread`` is the perplexity, exp(entropy)."""
    segments = (
        keyed_routes.filter("segment IS NOT NULL")
        .groupBy("context", "segment")
        .agg(*alias_columns(requests="sum(requests)"))
    )
    context_aggs = alias_columns(
        total="sum(requests)",
        spread="sum(requests) / exp(sum(requests * ln(requests)) / sum(requests))",
    )
    min_share = when(col("spread") > max_spread, 1 / max_spread).otherwise(
        _RARE_SEGMENT_SHARE
    )
    segment_stats = with_group_aggregates(
        segments, ["context"], ["segment"], context_aggs
    )
    return segment_stats.filter(expr("requests / total") > min_share).selectExpr(
        "context", "segment", "true AS stays"
    )


def _parameterize_segment(index: int) -> Column:
    def replace_segment(segment: Column, position: Column) -> Column:
        should_keep = (
            (position != index)
            | isnotnull("stays")
            | segment.startswith(ID_PLACEHOLDER)
            | segment.isin("", REST_PLACEHOLDER)
        )
        return when(should_keep, segment).otherwise(
            concat(
                lit(SLUG_PLACEHOLDER), regexp_extract(segment, _EXTENSION_PATTERN, 0)
            )
        )

    return transform("segments", replace_segment)


def template_summary(
    records: DataFrame, max_spread: float = MAX_PERPLEXITY
) -> DataFrame:
    """Return the path count, traffic metrics and most requested path for each learned template."""
    templates = _aggregate_template_traffic(records, DEFAULTS, max_spread)
    return templates.select(
        "template", *_TRAFFIC_COLUMNS, col("busiest.path").alias("example_path")
    )


def by_template(
    records: DataFrame,
    settings: Settings = DEFAULTS,
    max_spread: float = MAX_PERPLEXITY,
) -> DataFrame:
    """Aggregate traffic by window and learned template, avoiding the long tail of per-path metrics."""
    templates = _aggregate_template_traffic(
        records, settings, max_spread, "window_start"
    )
    return templates.select("window_start", "template", *_TRAFFIC_COLUMNS)


def _aggregate_template_traffic(
    records: DataFrame, settings: Settings, max_spread: float, *group_cols: str
) -> DataFrame:
    merge_aggs = alias_columns(
        **measures.MERGE_AGGS, path_count="sum(path_count)", busiest="min(busiest)"
    )
    paths = (
        metrics.classify(records.filter(isnotnull("url")), settings, ["path"])
        .groupBy(*group_cols, "path")
        .agg(
            *alias_columns(
                **measures.PARTIAL_AGGS,
                path_count="1",
                busiest=f"struct(-{measures.REQUEST_COUNT} AS rank, path)",
            )
        )
    )
    with temporary_folder(records.sparkSession, "templates") as folder:
        # A route with millions of IDs collapses to one shape, with one row per combination of ``group_cols``.
        shapes = paths.groupBy(
            *group_cols, normalize_path(col("path")).alias("shape")
        ).agg(*merge_aggs)
        shapes = materialize(shapes, f"{folder}/shapes")
        templates = learn_templates(shapes, max_spread, f"{folder}/templates")
        return materialize(
            shapes.join(templates, "shape")
            .groupBy(*group_cols, "template")
            .agg(*merge_aggs)
        )
