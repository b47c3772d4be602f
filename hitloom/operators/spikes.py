"""Derive alerts, spike episodes and their top contributors from flagged windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
)

from hitloom.functions import measures
from hitloom.functions.columns import null_to_false, alias_columns
from hitloom.functions.times import start_of_day
from hitloom.operators import metrics, trends
from hitloom.operators.ordering import top_n_per_group
from hitloom.operators.skew import join_lookup
from hitloom.settings import DEFAULTS, Settings
from hitloom.workspace import materialize


def build_alert_states(
    flagged_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per window and spike kind with the observed value, threshold and ``is_standing`` flag."""
    states = [
        struct(
            *alias_columns(
                kind=lit(kind),
                observed=observed,
                threshold=threshold,
                is_standing=col(f"is_{kind}_spike"),
            )
        )
        for kind, (observed, threshold) in trends.spike_thresholds(settings).items()
    ]
    return flagged_df.select("window_start", "window_end", inline(array(*states)))


def find_episodes(flagged_df: DataFrame) -> DataFrame:
    """Merge consecutive flagged windows into episodes for each spike kind (gaps and islands).

    Runs are found within each day first; only those that start or end at midnight are merged across days.
    ``total_bytes`` is null if all sizes are null or the sum overflows 64 bits.
    """
    kinds = array(*(when(col(f"is_{kind}_spike"), kind) for kind in trends.SPIKE_KINDS))
    spike_windows_df = flagged_df.select(
        explode(array_compact(kinds)).alias("kind"),
        *alias_columns(
            episode_start=col("window_start"),
            episode_end=col("window_end"),
            window_count=lit(1),
        ),
        "request_count",
        "error_count",
        *alias_columns(
            total_bytes=measures.DECIMAL_TOTAL_BYTES, peak_requests="request_count"
        ),
    )
    start = col("episode_start")
    end = col("episode_end")
    daily_runs_df = _merge_adjacent_runs(spike_windows_df, start_of_day(start))
    at_midnight = (start == start_of_day(start)) | (end == start_of_day(end))
    runs_df = daily_runs_df.filter(~at_midnight).unionByName(
        _merge_adjacent_runs(daily_runs_df.filter(at_midnight))
    )
    return runs_df.withColumn(
        "total_bytes", expr(measures.try_cast_long("total_bytes"))
    )


def _merge_adjacent_runs(
    runs_df: DataFrame, partition_expr: Column | None = None
) -> DataFrame:
    partition_cols = ["kind"]
    if partition_expr is not None:
        runs_df = runs_df.withColumn("_within", partition_expr)
        partition_cols = ["kind", "_within"]
    window_spec = Window.partitionBy(*partition_cols).orderBy("episode_start")
    is_contiguous = null_to_false(
        lag("episode_end").over(window_spec) == col("episode_start")
    )
    episode_aggs = alias_columns(
        episode_start="min(episode_start)",
        episode_end="max(episode_end)",
        **measures.sum_exprs(
            "window_count", "request_count", "error_count", "total_bytes"
        ),
        peak_requests="max(peak_requests)",
    )
    numbered_df = runs_df.withColumn(
        "_episode", count_if(~is_contiguous).over(window_spec)
    )
    return (
        numbered_df.groupBy(*partition_cols, "_episode")
        .agg(*episode_aggs)
        .drop("_within", "_episode")
    )


def _get_spike_records(
    records: DataFrame, kind: str, total_col: str, settings: Settings
) -> DataFrame:
    """Return the classified records in spike windows, each with its window's ``total_col`` as ``_total``.

    The spike windows are materialized and their size is measured first. If they fit in a broadcast,
    all other records are filtered out during the scan instead of being shuffled.
    """
    spike_windows_df = trends.flagged_windows(records, settings).filter(
        f"is_{kind}_spike"
    )
    totals_df = materialize(
        spike_windows_df.select("window_start", col(total_col).alias("_total"))
    )
    return join_lookup(
        metrics.classify(records, settings),
        totals_df,
        ["window_start"],
        ["timestamp", "ip"],
        "inner",
    )


def top_clients_per_traffic_spike(
    records: DataFrame, settings: Settings = DEFAULTS, top: int = 5
) -> DataFrame:
    """Return the ``top`` clients for each traffic spike, with their share of the window's requests."""
    clients_df = (
        _get_spike_records(records, "traffic", "request_count", settings)
        .filter(col("ip").isNotNull())
        .groupBy("window_start", "_total", "ip")
        .agg(*alias_columns(client_requests=measures.REQUEST_COUNT))
    )
    ranked_df = top_n_per_group(
        clients_df,
        ["window_start"],
        [desc("client_requests"), "ip"],
        top,
        "client_rank",
    )
    share = (col("client_requests") / col("_total")).alias("request_share")
    return ranked_df.select(
        "window_start", "client_rank", "ip", "client_requests", share
    )


def top_paths_per_error_spike(
    records: DataFrame, settings: Settings = DEFAULTS, top: int = 5
) -> DataFrame:
    """Return the ``top`` failing paths for each error spike, with their share of the window's errors."""
    paths_df = (
        _get_spike_records(records, "error", "error_count", settings)
        .groupBy("window_start", "_total", "path")
        .agg(
            *alias_columns(
                path_hits=measures.REQUEST_COUNT, path_errors=measures.ERROR_COUNT
            )
        )
        .filter(col("path_errors") > 0)
    )
    ranked_df = top_n_per_group(
        paths_df, ["window_start"], [desc("path_errors"), "path"], top, "path_rank"
    )
    share = (col("path_errors") / col("_total")).alias("error_share")
    return ranked_df.select(
        "window_start", "path_rank", "path", "path_hits", "path_errors", share
    )
