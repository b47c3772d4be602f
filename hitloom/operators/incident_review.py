"""Traffic impact and spike detection delay for logged incidents."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    explode,
    to_date,
    when,
)

from hitloom.functions import measures
from hitloom.functions.columns import null_to_false, alias_columns
from hitloom.functions.requests import is_error
from hitloom.functions.times import intervals_between
from hitloom.operators import trends
from hitloom.operators.skew import join_lookup
from hitloom.operators.windows import with_day_bucket
from hitloom.settings import DEFAULTS, Settings
from hitloom.workspace import materialize


def review_incidents(
    records: DataFrame, incidents: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute requests, errors, visitors with errors, bytes and detection delays for each incident.

    An incident covers the half-open interval ``[started_at, ended_at)``; a null end means it is ongoing.
    Each ``<kind>_delay_seconds`` is the time from the incident start to the end of the first overlapping window
    with that spike flag, which is when an alert could have fired. It is null if no such window exists.
    """
    windows = materialize(
        trends.flagged_windows(records, settings).withColumn(
            "day_bucket", to_date("window_start")
        )
    )
    incident_days = materialize(_explode_incident_days(incidents, windows))

    requests = with_day_bucket(records).select(
        "day_bucket", "timestamp", "ip", "status", "bytes"
    )
    count_aggs = {
        "request_count": measures.REQUEST_COUNT,
        "error_count": measures.ERROR_COUNT,
        "affected_visitors": count_distinct(when(is_error(col("status")), col("ip"))),
    }
    impact = (
        join_lookup(
            requests, incident_days, ["day_bucket"], ["timestamp", "ip"], "inner"
        )
        .filter((col("timestamp") >= col("started_at")) & _is_before_end("timestamp"))
        .groupBy("incident_id")
        .agg(
            *alias_columns(
                **count_aggs, total_bytes=measures.try_cast_long(measures.EXACT_BYTES)
            )
        )
    )

    delay_seconds = intervals_between(
        col("started_at"), col("window_end"), timedelta(seconds=1)
    )
    delay_aggs = {
        f"{kind}_delay_seconds": F.min(when(col(f"is_{kind}_spike"), delay_seconds))
        for kind in trends.SPIKE_KINDS
    }
    detection_delays = (
        windows.join(incident_days, "day_bucket")
        .filter(
            (col("window_end") > col("started_at")) & _is_before_end("window_start")
        )
        .groupBy("incident_id")
        .agg(*alias_columns(**delay_aggs))
    )
    incidents_with_impact = incidents.select("incident_id", "kind").join(
        impact, "incident_id", "left"
    )
    return incidents_with_impact.fillna(0, list(count_aggs)).join(
        detection_delays, "incident_id", "left"
    )


def _is_before_end(time_col: str) -> Column:
    return ~null_to_false(col(time_col) >= col("ended_at"))


def _explode_incident_days(incidents: DataFrame, windows: DataFrame) -> DataFrame:
    """Explode each incident into one row per overlapping day with traffic, turning the range join into an equi-join."""
    first_day = to_date("started_at")
    last_day = to_date("ended_at")
    overlapping_days = F.filter(
        "days", lambda day: (day >= first_day) & ~null_to_false(day > last_day)
    )
    return (
        incidents.filter(_is_before_end("started_at"))
        .withColumn("days", windows.agg(collect_set("day_bucket")).scalar())
        .select(
            "incident_id",
            "started_at",
            "ended_at",
            explode(overlapping_days).alias("day_bucket"),
        )
    )
