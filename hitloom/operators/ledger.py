"""Per-batch audit statistics for a topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hitloom import schemas
from hitloom.functions.columns import alias_columns
from hitloom.functions.measures import EARLIEST_TIME, LATEST_TIME, sum_exprs
from hitloom.operators.metrics import DIMENSIONS
from hitloom.operators.windows import with_window
from hitloom.settings import DEFAULTS, Settings

_KEY_SCHEMA = schemas.struct(
    batch_id=schemas.LONG,
    window_start=schemas.TIMESTAMP_NTZ,
    dimension=schemas.STRING,
    value=schemas.STRING,
)
COUNTS_SCHEMA = schemas.struct(
    _KEY_SCHEMA,
    message_count=schemas.LONG,
    record_count=schemas.LONG,
    first_time=schemas.TIMESTAMP_NTZ,
    last_time=schemas.TIMESTAMP_NTZ,
)
_TIME_RANGE_AGGREGATES = {
    "first_time": "min(first_time)",
    "last_time": "max(last_time)",
}
_MERGE_AGGREGATES = {
    **sum_exprs("message_count", "record_count"),
    **_TIME_RANGE_AGGREGATES,
}


def count_messages(messages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate messages into ``COUNTS_SCHEMA`` rows, counting each message once per dimension column."""
    # Rejected messages have a null timestamp. They go in an arbitrary window and don't add to its record count.
    timestamped_messages = messages.withColumn(
        "filed_at", expr("coalesce(timestamp, TIMESTAMP_NTZ '1970-01-01')")
    )
    count_aggs = alias_columns(
        message_count="count(*)", record_count="count(timestamp)"
    )
    return (
        with_window(timestamped_messages, settings.window, time="filed_at")
        .unpivot(
            ["batch_id", "window_start", "timestamp"],
            list(DIMENSIONS),
            "dimension",
            "value",
        )
        .groupBy(*_KEY_SCHEMA.names)
        .agg(
            *count_aggs, *alias_columns(first_time=EARLIEST_TIME, last_time=LATEST_TIME)
        )
    )


def combine(counts: DataFrame) -> DataFrame:
    """Merge partial message counts into one row per key."""
    return counts.groupBy(*_KEY_SCHEMA.names).agg(*alias_columns(**_MERGE_AGGREGATES))


def build_batch_ledger(counts: DataFrame) -> DataFrame:
    """Aggregate merged counts into one ledger row per ``batch_id``.

    The wide report's row count is derived from the product of its dimension cardinalities, without building the report.
    """
    count_aggs = {
        name: f"sum({name}) FILTER (WHERE dimension = 'method')"
        for name in ("message_count", "record_count")
    }
    cardinality_product = " * ".join(
        f"count_if(dimension = '{name}' AND record_count > 0)" for name in DIMENSIONS
    )
    report_size_aggs = alias_columns(
        window_count="count_if(combinations > 0)", report_rows="sum(combinations)"
    )
    return (
        counts.groupBy("batch_id", "window_start")
        .agg(
            *alias_columns(
                **count_aggs, **_TIME_RANGE_AGGREGATES, combinations=cardinality_product
            )
        )
        .groupBy("batch_id")
        .agg(
            *alias_columns(
                **_MERGE_AGGREGATES, rejected_count="sum(message_count - record_count)"
            ),
            *report_size_aggs,
        )
        .select(*schemas.LEDGER.names)
    )
