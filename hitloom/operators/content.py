"""Content and referrer metrics: paths, site sections, path terms and referrers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    substring_index,
    try_divide,
)

from hitloom.functions import measures, requests
from hitloom.functions.columns import alias_columns
from hitloom.functions.measures import (
    EARLIEST_TIME,
    ERROR_COUNT,
    LATEST_TIME,
    MEAN_BYTES,
    REQUEST_COUNT,
    UNIQUE_VISITORS,
)
from hitloom.operators.ordering import top_n_per_group
from hitloom.operators.skew import join_lookup
from hitloom.operators.windows import with_day_bucket
from hitloom.settings import DEFAULTS, Settings
from hitloom.workspace import materialize

MISSING_STATUSES = (404, 410)


def with_day_and_path(records: DataFrame) -> DataFrame:
    """Add ``day_bucket`` and ``path``, dropping records with a null timestamp."""
    return with_day_bucket(records).withColumn("path", requests.url_path(col("url")))


def top_paths(records: DataFrame, top: int = 20) -> DataFrame:
    """Return the most requested paths per day, breaking ties by path in ascending order.

    Counting distinct visitors for every path would shuffle nearly every request, so paths are
    ranked first and a second pass counts visitors for the top paths only.
    """
    key_cols = ["day_bucket", "path"]
    hits = with_day_and_path(records.filter(isnotnull("url")))
    path_counts = hits.groupBy(*key_cols).agg(*alias_columns(path_hits=REQUEST_COUNT))
    top_ranked_paths = top_n_per_group(
        path_counts, ["day_bucket"], [desc("path_hits"), "path"], top, "path_rank"
    )
    return (
        join_lookup(
            hits, materialize(top_ranked_paths), key_cols, ["timestamp", "ip"], "inner"
        )
        .groupBy("day_bucket", "path_rank", "path", "path_hits")
        .agg(
            *alias_columns(
                path_errors=ERROR_COUNT,
                path_avg_bytes=MEAN_BYTES,
                unique_visitors=UNIQUE_VISITORS,
            )
        )
    )


def size_percentiles(records: DataFrame) -> DataFrame:
    """Compute the p50, p95, p99 and maximum response size per path, ignoring null sizes."""
    percentiles = measures.percentile_exprs(
        "bytes", p50_response_size=0.5, p95_response_size=0.95, p99_response_size=0.99
    )
    return (
        with_day_and_path(records.filter(isnotnull("bytes")))
        .groupBy("path")
        .agg(
            *alias_columns(
                sized_requests=REQUEST_COUNT,
                **percentiles,
                max_response_size="max(bytes)"
            )
        )
    )


def crawler_load(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the bot share of daily traffic per site section (the first path segment)."""
    is_bot = requests.browser_type(col("user_agent"), settings.browser_rules) == "Bot"
    traffic_aggs = alias_columns(
        request_count=REQUEST_COUNT,
        bot_requests="count_if(is_bot)",
        total_bytes=measures.sum_or_zero("bytes"),
        bot_bytes=measures.sum_or_zero("if(is_bot, bytes, 0)"),
    )
    return (
        with_day_and_path(records)
        .withColumn("is_bot", is_bot)
        .groupBy("day_bucket", substring_index("path", "/", 1).alias("site_section"))
        .agg(*traffic_aggs)
        .withColumn("bot_share", try_divide("bot_requests", "request_count"))
    )


def build_term_index(records: DataFrame) -> DataFrame:
    """Count paths, hits and errors per path term. Each distinct path is tokenized only once."""
    return (
        with_day_and_path(records)
        .groupBy("path")
        .agg(*alias_columns(hit_count=REQUEST_COUNT, error_count=ERROR_COUNT))
        .withColumn("term", explode(requests.path_terms(col("path"))))
        .groupBy("term")
        .agg(
            *alias_columns(
                path_count="count(*)", **measures.sum_exprs("hit_count", "error_count")
            )
        )
    )


def by_referrer_host(records: DataFrame) -> DataFrame:
    """Count requests, errors and unique visitors per day and referrer host."""
    return (
        with_day_bucket(records)
        .groupBy(
            "day_bucket", requests.referrer_host(col("referrer")).alias("referrer_host")
        )
        .agg(
            *alias_columns(
                request_count=REQUEST_COUNT,
                error_count=ERROR_COUNT,
                unique_visitors=UNIQUE_VISITORS,
            )
        )
    )


def broken_links(records: DataFrame) -> DataFrame:
    """Return hits, unique visitors and first/last seen times per referring page and missing path."""
    referrer = col("referrer")
    is_broken_link = (
        col("status").isin(*MISSING_STATUSES)
        & isnotnull("url")
        & ~requests.is_direct(referrer)
    )
    return (
        with_day_and_path(records.filter(is_broken_link))
        .groupBy(requests.strip_query(referrer).alias("source_page"), "path")
        .agg(
            *alias_columns(
                hit_count=REQUEST_COUNT,
                unique_visitors=UNIQUE_VISITORS,
                first_seen=EARLIEST_TIME,
                last_seen=LATEST_TIME,
            )
        )
    )
