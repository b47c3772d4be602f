"""Deduplication and reconciliation of received records on the raw store's primary key.

The store keeps one row per day, timestamp and IP, so requests from the same client in the same second
overwrite each other. These operators deduplicate on that key, measure the data loss and reconcile feed and store.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dense_rank,
    desc,
    isnotnull,
    lit,
    octet_length,
    pmod,
    rank,
    row_number,
    sha2,
    struct,
    unhex,
)

from hitloom import schemas
from hitloom.functions.columns import null_to_false, alias_columns
from hitloom.functions.measures import (
    ERROR_COUNT,
    EXACT_BYTES,
    REQUEST_COUNT,
    try_cast_long,
    sum_exprs,
)
from hitloom.functions.requests import is_error
from hitloom.operators.ordering import latest_per_key
from hitloom.operators.windows import with_day_bucket
from hitloom.session import get_shuffle_partitions

# The timestamp comes first because Spark's sort resolves most comparisons on the first column alone.
RAW_KEY = ("timestamp", "ip", "day_bucket")
ARRIVAL_ORDER = ("received_at", "record_id")

# ``day_bucket`` is derived from the timestamp, so it doesn't need to be shuffled.
_TIMESTAMP_IP_COLUMNS = ("timestamp", "ip")
_ARRIVAL_AND_RESPONSE_COLUMNS = (*ARRIVAL_ORDER, "status", "bytes")
# A partition is skewed if its row count exceeds this multiple of the mean.
_MAX_LOAD_FACTOR = 1.5


def filter_complete_keys(records: DataFrame) -> DataFrame:
    """Keep records with a non-null timestamp and IP, and add ``day_bucket``."""
    return with_day_bucket(records).filter(isnotnull("ip"))


def deduplicate_by_raw_key(records: DataFrame) -> DataFrame:
    """Return the most recently received record for each raw key."""
    return latest_per_key(filter_complete_keys(records), RAW_KEY, ARRIVAL_ORDER)


def is_in_skewed_partition(records: DataFrame) -> Column:
    """Return a predicate for records that a shuffle by key would put in a skewed partition. Eagerly scans the keys once."""
    num_partitions = get_shuffle_partitions(records.sparkSession)
    partition_id = pmod(F.hash(*_TIMESTAMP_IP_COLUMNS), lit(num_partitions))
    partition_sizes = dict(records.groupBy(partition_id).count().collect())
    skew_threshold = _MAX_LOAD_FACTOR * sum(partition_sizes.values()) / num_partitions
    return partition_id.isin(
        [
            partition
            for partition, row_count in partition_sizes.items()
            if row_count > skew_threshold
        ]
    )


def _collision_stats_by_ranking(records: DataFrame) -> DataFrame:
    """Compute per-record collision stats with a single shuffle that sends all records for a key to one task."""
    recency_window = Window.partitionBy(*_TIMESTAMP_IP_COLUMNS).orderBy(
        *map(desc, _ARRIVAL_AND_RESPONSE_COLUMNS)
    )
    rank_cols = alias_columns(
        recency=dense_rank().over(recency_window),
        # Exact duplicates share a rank, so only the first has a row number equal to its rank.
        is_first_copy=row_number().over(recency_window) == rank().over(recency_window),
    )
    stat_cols = alias_columns(
        record_count="1",
        key_count="int(recency = 1)",
        collided_keys="int(recency = 2)",
        lost_bytes="if(recency > 1, bytes, NULL)",
        lost_errors=null_to_false((col("recency") > 1) & is_error(col("status"))).cast(
            "int"
        ),
    )
    return (
        records.select("*", *rank_cols)
        .filter("is_first_copy")
        .select("timestamp", *stat_cols)
    )


def _collision_stats_by_aggregation(records: DataFrame) -> DataFrame:
    """Compute per-key collision stats with two shuffles that spread hot keys across all tasks."""
    latest_record = F.max(struct(*_ARRIVAL_AND_RESPONSE_COLUMNS))
    key_totals = (
        records.distinct()
        .groupBy(*_TIMESTAMP_IP_COLUMNS)
        .agg(
            *alias_columns(
                records=REQUEST_COUNT,
                exact_bytes=EXACT_BYTES,
                errors=ERROR_COUNT,
                survivor=latest_record,
            )
        )
    )
    stat_cols = alias_columns(
        record_count="records",
        key_count="1",
        collided_keys="int(records > 1)",
        lost_bytes="exact_bytes - coalesce(survivor.bytes, 0)",
        lost_errors=col("errors")
        - null_to_false(is_error(col("survivor.status"))).cast("int"),
    )
    return key_totals.select("timestamp", *stat_cols)


def summarize_key_collisions(records: DataFrame) -> DataFrame:
    """Summarize the records, bytes and errors lost to key collisions per day. Replayed duplicates count once.

    Partition sizes are measured first, so only records in skewed partitions incur a second shuffle.
    """
    keyed_records = filter_complete_keys(records).select(
        *_TIMESTAMP_IP_COLUMNS, *_ARRIVAL_AND_RESPONSE_COLUMNS
    )
    is_skewed = is_in_skewed_partition(keyed_records)
    stats = _collision_stats_by_ranking(keyed_records.filter(~is_skewed)).unionByName(
        _collision_stats_by_aggregation(keyed_records.filter(is_skewed))
    )
    daily_aggs = alias_columns(
        **sum_exprs("record_count", "key_count", "collided_keys"),
        lost_records="sum(record_count - key_count)",
        lost_bytes=try_cast_long("coalesce(sum(lost_bytes), 0)"),
        lost_errors="sum(lost_errors)",
    )
    return with_day_bucket(stats).groupBy("day_bucket").agg(*daily_aggs)


def _hash_non_key_fields() -> Column:
    """Return the SHA-256 hash of a record's non-key fields. The result is never null."""
    string_values = [
        col(name).cast("string") for name in schemas.RECORD.names if name not in RAW_KEY
    ]
    # Length prefixes encode field boundaries and nulls, so different records never serialize to the same bytes.
    lengths = [coalesce(octet_length(value), lit(-1)) for value in string_values]
    return unhex(sha2(concat_ws(",", *lengths, *string_values), 256))


def reconcile(records: DataFrame, stored_records: DataFrame) -> DataFrame:
    """Count feed-only, store-only, matching and mismatched rows per day, joining on the raw key.

    Rows are compared by hash to keep long strings out of sorts and shuffles. Those strings are
    client-controlled, so a full SHA-256 is used for collision resistance.
    """
    comparison_aggs = alias_columns(
        only_in_feed="count_if(kept IS NULL)",
        only_in_store="count_if(fed IS NULL)",
        equal_rows="count_if(fed = kept)",
        different_rows="count_if(fed != kept)",
    )
    return (
        deduplicate_by_raw_key(records.withColumn("fed", _hash_non_key_fields()))
        .select(*RAW_KEY, "fed")
        .join(
            stored_records.select(*RAW_KEY, _hash_non_key_fields().alias("kept")),
            list(RAW_KEY),
            "full",
        )
        .groupBy("day_bucket")
        .agg(*comparison_aggs)
    )
