"""Estimate baseline traffic for each hour of the day using sigma clipping."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, nullif, transform

from hitloom.functions.columns import typed_literal, alias_columns
from hitloom.workspace import materialize


@dataclass(frozen=True)
class _Moments:
    """Count, sum and sum of squares of an integer sample, kept exact to avoid rounding errors at the bounds."""

    count: int
    total: int
    squares: int

    @property
    def _scatter(self) -> int:
        return self.count * self.squares - self.total**2

    def summary(self) -> dict[str, float]:
        return {
            "mean": self.total / self.count,
            "stddev": math.sqrt(self._scatter) / self.count,
        }

    def within(self, num_stddevs: int) -> tuple[int, int]:
        """Return the inclusive integer bounds within ``num_stddevs`` standard deviations of the mean."""
        scaled_margin = math.isqrt(num_stddevs**2 * self._scatter)
        return (
            -((scaled_margin - self.total) // self.count),
            (self.total + scaled_margin) // self.count,
        )


def sigma_clipped_baseline(series: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Return each window with its hour-of-day baseline and the round in which it was clipped, if any.

    Each round permanently excludes windows more than ``num_stddevs`` standard deviations from the mean
    of the remaining windows, until no outliers are left. Inliers always fall in a contiguous range of counts,
    so each round is a single aggregation into 24 rows and only the per-hour bounds carry over.
    """
    windows = materialize(series.select("window_start", "request_count"))
    hour = F.hour("window_start")
    count = col("request_count")
    exact_count = count.cast("decimal(18, 0)")
    bounds_by_hour: list[list[dict[str, int]]] = [[] for _ in range(24)]

    def get_outlier_round() -> Column:
        round_bounds = typed_literal(
            bounds_by_hour, "array<array<struct<low: bigint, high: bigint>>>"
        )[hour]
        is_outside = transform(
            round_bounds, lambda bounds: ~count.between(bounds["low"], bounds["high"])
        )
        return nullif(array_position(is_outside, True), lit(0)).cast("int")

    baselines: list[dict[str, float] | None] = [None] * 24
    has_outliers = True
    while has_outliers:
        has_outliers = False
        inliers_by_hour = windows.filter(get_outlier_round().isNull()).groupBy(hour)
        stats = inliers_by_hour.agg(
            F.min(count),
            F.max(count),
            F.count("*"),
            F.sum(count),
            F.sum(exact_count * exact_count),
        )
        for hour_of_day, min_count, max_count, *sums in stats.collect():
            moments = _Moments(*map(int, sums))
            baselines[hour_of_day] = moments.summary()
            low, high = moments.within(num_stddevs)
            if min_count < low or max_count > high:
                bounds_by_hour[hour_of_day].append({"low": low, "high": high})
                has_outliers = True

    baseline = typed_literal(baselines, "array<struct<mean: double, stddev: double>>")[
        hour
    ]
    return windows.select(
        "*",
        *alias_columns(
            baseline_mean=baseline["mean"],
            baseline_stddev=baseline["stddev"],
            outlier_round=get_outlier_round(),
        )
    )
