"""Windowed metrics, overall and by dimension.

Every aggregation takes records and ignores those with a null timestamp. Empty windows produce no
rows. ``by`` lists additional grouping columns, such as a server or a batch.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hitloom.functions import measures, requests
from hitloom.functions.columns import alias_columns
from hitloom.operators.windows import with_window, with_window_end
from hitloom.settings import DEFAULTS, Settings

DIMENSIONS = ("path", "browser_type", "ip_class", "method")


def dimension(name: str, settings: Settings = DEFAULTS) -> Column:
    """Return the column expression for one of the ``DIMENSIONS``."""
    match name:
        case "path":
            return requests.url_path(col("url"))
        case "browser_type":
            return requests.browser_type(col("user_agent"), settings.browser_rules)
        case "ip_class":
            return requests.ip_class(col("ip"), settings.internal_prefixes)
        case "method":
            return col("method")
    raise ValueError(f"dimension must be one of {DIMENSIONS}, got {name!r}")


def with_dimensions(
    records: DataFrame,
    settings: Settings = DEFAULTS,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add the ``dimensions`` columns to all records, including those with a null timestamp."""
    return records.withColumns({name: dimension(name, settings) for name in dimensions})


def classify(
    records: DataFrame,
    settings: Settings = DEFAULTS,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Add the ``dimensions`` columns and ``window_start``."""
    return with_window(with_dimensions(records, settings, dimensions), settings.window)


def aggregate_per_window(
    records: DataFrame,
    aggregates: Mapping[str, Column | str],
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
    dimensions: Sequence[str] = (),
) -> DataFrame:
    """Compute the named ``aggregates``, grouped by the ``by`` columns, window and ``dimensions``."""
    grouped = classify(records, settings, dimensions).groupBy(
        *by, "window_start", *dimensions
    )
    return with_window_end(grouped.agg(*alias_columns(**aggregates)), settings.window)


def traffic(
    records: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute requests, bytes, errors, successes, unique visitors and the latest event time per window."""
    return aggregate_per_window(records, measures.TRAFFIC_AGGS, settings, by)


def load(
    records: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the subset of :func:`traffic` used for trends. It has no distinct count, so it supports streaming."""
    return aggregate_per_window(records, measures.LOAD_AGGS, settings, by)


def by_path(
    records: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute hits, mean response size and errors per window and URL path."""
    return aggregate_per_window(records, measures.PATH_AGGS, settings, by, ["path"])


def by_browser(
    records: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the request count and mean response size per window and browser type."""
    return aggregate_per_window(
        records, measures.BROWSER_AGGS, settings, by, ["browser_type"]
    )


def by_ip_class(
    records: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Count requests and distinct IP addresses per window and IP class."""
    return aggregate_per_window(
        records, measures.IP_CLASS_AGGS, settings, by, ["ip_class"]
    )


def by_method(
    records: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the request count and mean response size per window and HTTP method."""
    return aggregate_per_window(records, measures.METHOD_AGGS, settings, by, ["method"])


def response_sizes(
    records: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the p95, p99, minimum and maximum response size per window."""
    return aggregate_per_window(records, measures.SIZE_AGGS, settings, by)


def window_summary(
    records: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Join :func:`traffic` and :func:`response_sizes` into one row per window.

    They are aggregated separately because combining percentiles with a distinct count would make
    Spark build and shuffle a percentile sketch for every visitor.
    """
    size_metrics = response_sizes(records, settings, by).drop("window_end")
    return traffic(records, settings, by).join(size_metrics, [*by, "window_start"])


def joint_breakdown(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute additive measures per window for each observed combination of the four dimensions."""
    additive_aggs = alias_columns(
        request_count=measures.REQUEST_COUNT,
        total_bytes=measures.TOTAL_BYTES,
        error_count=measures.ERROR_COUNT,
        success_count=measures.SUCCESS_COUNT,
    )
    return (
        classify(records, settings)
        .groupBy("window_start", *DIMENSIONS)
        .agg(*additive_aggs)
    )
