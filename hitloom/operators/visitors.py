"""Visitor metrics. Visitors are identified by IP address, so one gateway may account for much of the traffic.

To handle this skew, every operator pre-aggregates requests on the map side, so the reduce task for
an IP receives partial aggregates, never raw rows.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lag,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from hitloom.functions import measures, requests
from hitloom.functions.columns import null_to_false, alias_columns
from hitloom.functions.measures import ERROR_COUNT, EXACT_BYTES, REQUEST_COUNT
from hitloom.functions.times import HOUR
from hitloom.operators.ordering import top_n_per_group
from hitloom.operators.raw_keys import filter_complete_keys
from hitloom.operators.windows import with_hour, with_window
from hitloom.settings import DEFAULTS, Settings

# HyperLogLog sketches have 2 ** SKETCH_BITS registers: at most 16 KiB, with a standard error of 0.8%.
SKETCH_BITS = 14


def top_clients(
    records: DataFrame, settings: Settings = DEFAULTS, top: int = 20
) -> DataFrame:
    """Return the ``top`` clients by bandwidth for each day, breaking ties by ascending IP."""
    clients_df = (
        filter_complete_keys(records)
        .groupBy("day_bucket", "ip")
        .agg(
            *alias_columns(
                total_bytes=measures.sum_or_zero("bytes"),
                request_count=REQUEST_COUNT,
                error_count=ERROR_COUNT,
            )
        )
    )
    ip_class = requests.ip_class(col("ip"), settings.internal_prefixes).alias(
        "ip_class"
    )
    return top_n_per_group(
        clients_df, ["day_bucket"], [desc("total_bytes"), "ip"], top, "client_rank"
    ).select(
        "day_bucket",
        "client_rank",
        "ip",
        ip_class,
        "total_bytes",
        "request_count",
        "error_count",
    )


def sessions(
    records: DataFrame, silence: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each visitor's requests, ending a session after an inactivity gap longer than ``silence``.

    Requests in one tumbling window of that length always share a session, so they are pre-aggregated.
    With the default gap, even the busiest IP has at most 48 rows per day to sort.
    """
    request = struct("timestamp", "record_id", "url")
    count_aggs = {"request_count": REQUEST_COUNT, "error_count": ERROR_COUNT}
    slots_df = (
        with_window(filter_complete_keys(records), silence, name="slot")
        .groupBy("ip", "slot")
        .agg(
            *alias_columns(
                opening=F.min(request),
                closing=F.max(request),
                exact_bytes=EXACT_BYTES,
                **count_aggs,
            )
        )
    )
    window_spec = Window.partitionBy("ip").orderBy("slot")
    is_new_session = null_to_false(
        col("opening.timestamp") - lag("closing.timestamp").over(window_spec)
        > lit(silence)
    )
    session_aggs = alias_columns(
        session_start="min(opening).timestamp",
        session_end="max(closing).timestamp",
        **measures.sum_exprs(*count_aggs),
        total_bytes=measures.MERGE_AGGS["total_bytes"],
        entry_url="min(opening).url",
        exit_url="max(closing).url",
    )
    sessionized_df = slots_df.withColumn(
        "session", count_if(is_new_session).over(window_spec)
    )
    return sessionized_df.groupBy("ip", "session").agg(*session_aggs).drop("session")


def count_new_and_returning(records: DataFrame) -> DataFrame:
    """Count daily visitors: unique, new, returning (seen on any earlier day) and retained (seen the previous day)."""
    count_aggs = alias_columns(
        unique_visitors="count(*)",
        new_visitors="count_if(last_visit IS NULL)",
        returning_visitors="count(last_visit)",
        retained_visitors="count_if(datediff(day_bucket, last_visit) = 1)",
    )
    return (
        filter_complete_keys(records)
        .select("ip", "day_bucket")
        .distinct()
        .withColumn(
            "last_visit",
            lag("day_bucket").over(Window.partitionBy("ip").orderBy("day_bucket")),
        )
        .groupBy("day_bucket")
        .agg(*count_aggs)
    )


def find_heavy_hitters(records: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return the (IP, path) pairs with more than ``1 / one_in`` of all requests, and their ``hits``.

    Most pairs occur once or twice, so counting all of them would shuffle nearly every request.
    The first pass counts only a fixed number of hash buckets. A heavy pair must fall in a heavy
    bucket, so the second pass counts only the pairs in those buckets (Fang et al., "Computing Iceberg
    Queries Efficiently", 1998). The result is exact.
    """
    bucket_bits = (16 * one_in).bit_length()
    pairs_df = (
        filter_complete_keys(records.filter(isnotnull("url")))
        .select("ip", requests.url_path(col("url")).alias("path"))
        .withColumn(
            "bucket", shiftrightunsigned(xxhash64("ip", "path"), 64 - bucket_bits)
        )
    )
    is_heavy = col("hits") * one_in > col("total")
    buckets_df = pairs_df.groupBy("bucket").agg(*alias_columns(hits=REQUEST_COUNT))
    # Fewer than ``one_in`` buckets can exceed the threshold, which bounds the broadcast size.
    heavy_buckets_df = buckets_df.withColumn(
        "total", buckets_df.agg(F.sum("hits")).scalar()
    ).filter(is_heavy)
    return (
        pairs_df.join(broadcast(heavy_buckets_df.drop("hits")), "bucket")
        .groupBy("ip", "path", "total")
        .agg(*alias_columns(hits=REQUEST_COUNT))
        .filter(is_heavy)
        .drop("total")
    )


def visitor_sketch() -> Column:
    """Return a HyperLogLog aggregate of distinct IPs. IPs are hashed first so that empty strings are counted."""
    return hll_sketch_agg(when(isnotnull("ip"), xxhash64("ip")), SKETCH_BITS)


def build_hourly_sketches(records: DataFrame) -> DataFrame:
    """Compute the request count and a mergeable ``visitor_sketch`` for each hour."""
    by_hour = with_hour(records).groupBy("hour_start")
    return by_hour.agg(
        *alias_columns(request_count=REQUEST_COUNT, visitor_sketch=visitor_sketch())
    )


def estimate_rolling_visitors(sketches_df: DataFrame, hours: int = 24) -> DataFrame:
    """Estimate distinct visitors for each hour with a sketch, and for the trailing ``hours`` clock hours including it."""
    is_current_hour = col("age") == 0
    return (
        sketches_df.withColumn("age", explode(sequence(lit(0), lit(hours - 1))))
        .groupBy((col("hour_start") + col("age") * lit(HOUR)).alias("hour_start"))
        .agg(
            F.max(when(is_current_hour, col("request_count"))).alias("request_count"),
            F.max(when(is_current_hour, hll_sketch_estimate("visitor_sketch"))).alias(
                "approx_visitors_1h"
            ),
            hll_sketch_estimate(hll_union_agg("visitor_sketch")).alias(
                f"approx_visitors_{hours}h"
            ),
        )
        .filter(isnotnull("request_count"))
    )
