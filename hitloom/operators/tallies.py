"""Partial aggregates of requests that can be merged across batches into an exact report.

Means, distinct visitor counts and percentiles can't be merged, but sums, IP sets and size histograms can.
Each partial aggregate covers one window and one value of one facet: path, browser class, method,
IP address or response size. Every request is counted once per facet. IPs and sizes account for most
of the rows, and the report only needs their request counts, so their other measures are left empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitloom.functions import measures
from hitloom.functions.columns import alias_columns, null_to_zero
from hitloom.operators import metrics
from hitloom.operators.report import ReportParts
from hitloom.settings import DEFAULTS, Settings

_MEASURED_FACETS = ("path", "browser_type", "method")
_SIZE_FACET = "bytes"

# Width in bytes of the buckets used to rank response sizes.
_SIZE_BUCKET_WIDTH = 4096

_MEAN_BYTES = "try_divide(double(exact_bytes), sized_count)"

# Equivalent to ``measures.EXACT_BYTES``, but sums three bit ranges separately to avoid per-row decimal arithmetic.
_EXACT_BYTES = f"""CAST(
    CAST(sum(shiftright(bytes, 42)) AS decimal(19, 0)) * {2**42}
    + CAST(sum(shiftright(bytes, 21) & {2**21 - 1}) AS decimal(19, 0)) * {2**21}
    + sum(bytes & {2**21 - 1})
AS decimal(38, 0))"""


def compute_partial_aggregates(
    classified_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute partial aggregates in a single pass over the output of :func:`hitloom.operators.metrics.classify`."""
    facet_rows = [
        f"'{name}', {name}, NULL, timestamp, status, bytes" for name in _MEASURED_FACETS
    ]
    facet_rows += [
        "'ip', ip, NULL, NULL, NULL, NULL",
        f"'{_SIZE_FACET}', NULL, bytes, NULL, NULL, NULL",
    ]
    unpivot_expr = f"stack({len(facet_rows)}, {', '.join(facet_rows)}) AS (facet, text, size, timestamp, status, bytes)"
    return (
        classified_df.selectExpr(*by, "window_start", unpivot_expr)
        .groupBy(*by, "window_start", "facet", "text", "size")
        .agg(*alias_columns(**{**measures.PARTIAL_AGGS, "exact_bytes": _EXACT_BYTES}))
    )


def combine(sums: DataFrame) -> DataFrame:
    """Merge partial aggregates, grouping by all non-measure columns."""
    keys = [name for name in sums.columns if name not in measures.PARTIAL_AGGS]
    return sums.groupBy(*keys).agg(
        *alias_columns(
            **{name: measures.MERGE_AGGS[name] for name in measures.PARTIAL_AGGS}
        )
    )


def window_totals(partials_df: DataFrame) -> DataFrame:
    """Compute per-window traffic totals, without visitor counts, from the lowest-cardinality facet."""
    return (
        _select_facet(partials_df, "browser_type")
        .groupBy("window_start")
        .agg(*alias_columns(**measures.MERGE_AGGS))
    )


def report_parts_from_aggregates(
    partials_df: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> ReportParts:
    """Build report parts from partial aggregates, which must already be merged (see :func:`combine`)."""
    keys = [*by, "window_start"]

    def build_breakdown(name: str, **columns: str) -> DataFrame:
        return _select_facet(partials_df, name).select(
            *keys, name, *alias_columns(**columns)
        )

    by_ip_class = metrics.with_dimensions(
        _select_facet(partials_df, "ip"), settings, ["ip_class"]
    ).groupBy(*keys, "ip_class")
    breakdowns = {
        "path": build_breakdown(
            "path",
            path_hits="request_count",
            path_avg_bytes=_MEAN_BYTES,
            path_errors="error_count",
        ),
        "browser_type": build_breakdown(
            "browser_type",
            browser_requests="request_count",
            browser_avg_bytes=_MEAN_BYTES,
        ),
        "ip_class": by_ip_class.agg(
            *alias_columns(ip_requests="sum(request_count)", unique_ips="count(ip)")
        ),
        "method": build_breakdown(
            "method", method_count="request_count", method_avg_bytes=_MEAN_BYTES
        ),
    }
    return ReportParts(
        _totals_with_percentiles(partials_df, keys), breakdowns, settings, by
    )


def _select_facet(partials_df: DataFrame, name: str) -> DataFrame:
    return partials_df.filter(f"facet = '{name}'").withColumnRenamed(
        "size" if name == _SIZE_FACET else "text", name
    )


def _totals_with_percentiles(partials_df: DataFrame, keys: list[str]) -> DataFrame:
    """Compute per-window totals with exact percentiles from the response size histogram.

    A size's rank is its rank within its bucket plus the counts of all lower buckets, so no task has to
    sort the entire histogram of a high-traffic window.
    """
    sizes_df = _select_facet(partials_df, _SIZE_FACET).filter("bytes IS NOT NULL")
    histogram_df = sizes_df.selectExpr(
        *keys,
        "bytes",
        "request_count AS hits",
        f"nvl(bytes div {_SIZE_BUCKET_WIDTH}, 0) AS band",
    )
    hit_count = F.sum("hits")
    window_spec = Window.partitionBy(*keys)
    preceding_frame = window_spec.orderBy("band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = alias_columns(
        below=null_to_zero(F.sum(hit_count).over(preceding_frame)),
        all_ranks=F.sum(hit_count).over(window_spec),
    )
    buckets_df = histogram_df.groupBy(*keys, "band").agg(*offsets)
    percentile_filter = "(below + within) * 100 >= all_ranks * {}"
    size_aggs = alias_columns(
        p95_response_size=f"min(bytes) FILTER (WHERE {percentile_filter.format(95)})",
        p99_response_size=f"min(bytes) FILTER (WHERE {percentile_filter.format(99)})",
        max_response_size="max(bytes)",
        min_response_size="min(bytes)",
    )
    return (
        histogram_df.withColumn(
            "within", hit_count.over(Window.partitionBy(*keys, "band").orderBy("bytes"))
        )
        .join(buckets_df, [*keys, "band"], "left")
        .unionByName(
            _select_facet(partials_df, "browser_type"), allowMissingColumns=True
        )
        .groupBy(*keys)
        .agg(*alias_columns(**measures.MERGE_AGGS), *size_aggs)
    )
