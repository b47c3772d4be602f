"""Detect incident windows with a model trained on the incident log instead of fixed thresholds."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from hitloom.functions import measures
from hitloom.functions.columns import alias_columns
from hitloom.models.logistic import fit_logistic_regression
from hitloom.operators import metrics
from hitloom.operators.trends import with_series_lookback
from hitloom.settings import DEFAULTS, Settings
from hitloom.workspace import materialize

# Metrics that respond to request floods, outages and bulk downloads.
_SIGNALS = {
    "requests": measures.REQUEST_COUNT,
    "requests_per_visitor": f"{measures.REQUEST_COUNT} / ({measures.UNIQUE_VISITORS} + 1)",
    "errors": measures.ERROR_COUNT,
    "server_errors": "count_if(status BETWEEN 500 AND 599)",
    "bytes_sent": "double(sum(CAST(greatest(bytes, 0) AS decimal(38, 0))))",
    "large_responses": "count_if(bytes > 1000000)",
}


def with_incident_label(windows: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``is_incident``, true if a closed incident overlaps the window. The range join is binned by date."""
    day = col("window_start").cast("date")
    date_range = windows.agg(
        struct(*alias_columns(first=F.min(day), last=F.max(day)))
    ).scalar()
    endpoints = [col(name).cast("date") for name in ("started_at", "ended_at")]
    overlap_bounds = {
        "first": greatest(least(*endpoints), "span.first"),
        "last": least(greatest(*endpoints), "span.last"),
    }
    incident_days = (
        incidents.filter(isnotnull("ended_at"))
        .withColumn("span", date_range)
        .withColumns(overlap_bounds)
        .filter(col("first") <= col("last"))
        .select(
            "started_at",
            "ended_at",
            explode(sequence("first", "last")).alias("incident_day"),
        )
    )
    overlaps = (col("started_at") < col("window_end")) & (
        col("ended_at") > col("window_start")
    )
    incident_windows = windows.join(
        incident_days, (day == col("incident_day")) & overlaps, "left_semi"
    )
    labels = incident_windows.select("window_start", lit(True).alias("is_incident"))
    return windows.join(labels, "window_start", "left").fillna({"is_incident": False})


def score_windows(
    records: DataFrame,
    incidents: DataFrame,
    settings: Settings = DEFAULTS,
    lookback: int = 24,
    test_days: int = 2,
) -> DataFrame:
    """Return each window's label, ``data_split`` and ``score``, the predicted probability of an incident.

    Each feature measures how far a signal exceeds its median over the previous ``lookback`` windows, so
    there is no lookahead and it is also valid for live scoring. The last ``test_days`` dates are held out.
    """
    # Log differences are ratios, so the features are comparable across daytime and night-time traffic levels.
    signals = {name: f"log1p({expr})" for name, expr in _SIGNALS.items()}

    def build_excess_features(window_spec: WindowSpec) -> dict[str, Column]:
        def excess_over_median(name: str) -> Column:
            previous_values = sort_array(
                collect_list(name).over(window_spec.rowsBetween(-lookback, -1))
            )
            median = get(previous_values, shiftright(size(previous_values), 1))
            return greatest(col(name) - median, lit(0.0))

        return {f"excess_{name}": excess_over_median(name) for name in signals}

    series = metrics.aggregate_per_window(
        records, {"request_count": measures.REQUEST_COUNT, **signals}, settings
    )
    windows = materialize(with_series_lookback(series, build_excess_features, lookback))
    day = col("window_start").cast("date").alias("day")
    holdout_dates = [
        row.day
        for row in windows.select(day).distinct().orderBy(desc("day")).take(test_days)
    ]
    split = when(day.isin(holdout_dates), "test").otherwise("train")
    labelled = with_incident_label(windows, incidents).withColumn("data_split", split)
    feature_cols = [f"excess_{name}" for name in signals]
    score = fit_logistic_regression(
        labelled.filter(col("data_split") == "train"), "is_incident", feature_cols
    )
    return labelled.select(
        "window_start",
        "request_count",
        "is_incident",
        "data_split",
        score.alias("score"),
    )
