"""Build the wide report, which combines all metric families in one denormalized table.

Each window contains the Cartesian product of its paths, browser classes, network classes and
methods, whether or not they occurred together. Summing a measure over the report therefore
overcounts; use :func:`hitloom.operators.metrics.joint_breakdown` for additive measures.

The report is many times larger than its parts. All metrics, including trends, are computed on the
parts and the fan-out happens in the last stage, so report rows are never shuffled.

Partitioned writes need no extra sort either. When a table's partitioning is passed as ``filed_by``,
the report includes the partition columns and each task emits rows already sorted by them.

Write cost grows with the number of values, and most values repeat across adjacent rows. For storage,
rows that differ only in their ``PATH_COLUMNS`` can therefore be nested into bundles.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    struct,
)

from hitloom import schemas
from hitloom.functions import measures
from hitloom.functions.columns import first_match, alias_columns
from hitloom.operators.bundles import BUNDLE, bundle_rows
from hitloom.operators.metrics import DIMENSIONS
from hitloom.operators.ordering import top_n_per_group
from hitloom.operators.trends import with_trends
from hitloom.operators.windows import with_window_end
from hitloom.session import get_shuffle_partitions
from hitloom.settings import DEFAULTS, Settings
from hitloom.workspace import materialize

Partitioning = Mapping[str, Column]

REPORT_KEY = ("window_start", *DIMENSIONS)
PATH_COLUMNS = tuple(schemas.REPORT_PARTS["path"].names)

# Maximum fraction of a task's traffic in one fan-out slice. Smaller slices would only produce more files.
_SLICE_TASK_FRACTION = 1 / 8

_TOTALS = {
    **measures.LOAD_AGGS,
    "success_count": measures.SUCCESS_COUNT,
    "timestamp": measures.LATEST_TIME,
    **measures.SIZE_AGGS,
}
_BREAKDOWNS = {
    "path": measures.PATH_AGGS,
    "browser_type": measures.BROWSER_AGGS,
    "ip_class": measures.IP_CLASS_AGGS,
    "method": measures.METHOD_AGGS,
}


@dataclass(frozen=True)
class ReportParts:
    """The small aggregate tables that are joined to build a report.

    Attributes:
        totals: One row per window.
        breakdowns: For each of the four dimensions, one row per window and dimension value.
        settings: Windowing and spike detection settings.
        by: Additional grouping columns, present in all tables, that identify separate reports.
    """

    totals: DataFrame
    breakdowns: Mapping[str, DataFrame]
    settings: Settings = DEFAULTS
    by: Sequence[str] = ()

    @property
    def key(self) -> list[str]:
        """The columns that identify a window."""
        return [*self.by, "window_start"]


def build_report_parts(
    classified_df: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
    *,
    trends_only: bool = False,
) -> ReportParts:
    """Aggregate the output of :func:`hitloom.operators.metrics.classify` into report parts.

    Each part reads only the request columns it needs. ``trends_only`` omits the measures that
    trends don't use, which avoids computing percentile sketches and distinct visitor counts.
    """
    keys = [*by, "window_start"]
    # Joins would add this filter to only some uses of a part, and Spark only reuses identical subplans.
    requests_df = classified_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in keys)
    )

    def build_breakdown(dimension: str) -> DataFrame:
        if trends_only:
            return requests_df.select(*keys, dimension).distinct()
        return requests_df.groupBy(*keys, dimension).agg(
            *alias_columns(**_BREAKDOWNS[dimension])
        )

    totals_df = requests_df.groupBy(*keys).agg(
        *alias_columns(**(measures.LOAD_AGGS if trends_only else _TOTALS))
    )
    return ReportParts(
        totals_df, {name: build_breakdown(name) for name in DIMENSIONS}, settings, by
    )


def materialize_totals(parts: ReportParts) -> ReportParts:
    """Materialize the totals, which are read both to partition the report and to populate it."""
    return replace(parts, totals=materialize(parts.totals))


def stack_parts(parts: ReportParts) -> DataFrame:
    """Union all parts into one table for storage, with ``part`` as the discriminator column."""
    part_dfs = {"totals": parts.totals, **parts.breakdowns}
    columns = {
        name: [*parts.key, lit(name).alias("part"), *schema.names]
        for name, schema in schemas.REPORT_PARTS.items()
    }
    return _union_by_name(*(part_dfs[name].select(*columns[name]) for name in columns))


def unstack_parts(
    df: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> ReportParts:
    """Split the output of :func:`stack_parts` back into report parts."""
    part_dfs = {
        name: df.filter(col("part") == name).select(*by, "window_start", *schema.names)
        for name, schema in schemas.REPORT_PARTS.items()
    }
    return ReportParts(part_dfs.pop("totals"), part_dfs, settings, by)


def wide_report(parts: ReportParts) -> DataFrame:
    """Build the 26-column report."""
    return _select_report_columns(
        _expand_profiles(parts, _build_window_profiles(parts), {}), *parts.by
    )


def with_window_trends(
    parts: ReportParts,
    history: DataFrame | None = None,
    filed_by: Partitioning | None = None,
    *,
    in_bundles: bool = False,
) -> DataFrame:
    """Build the 32-column report with moving averages and spike flags shared by all rows of a window.

    ``history`` holds totals for other windows, which contribute to the averages but produce no output rows.
    With ``in_bundles``, rows are nested as described in :mod:`hitloom.operators.bundles`.
    """
    series_df = (
        _build_window_profiles(parts)
        if history is None
        else _union_by_name(_build_window_profiles(parts), history)
    )
    report_df = _expand_profiles(
        parts,
        with_trends(series_df, parts.settings, parts.by),
        filed_by or {},
        in_bundles,
    )
    return _select_report_columns(report_df, *(filed_by or {}), *parts.by)


def with_row_trends(
    parts: ReportParts, filed_by: Partitioning | None = None
) -> DataFrame:
    """Build the 32-column report with moving averages over report rows ordered by ``REPORT_KEY``.

    The averaged measures are constant within a window, so only its first ``frame`` rows can have
    different averages, and later rows repeat the last of those. The averages are computed on
    these leading rows only and looked up during the fan-out.
    """
    trend_struct = struct("_position", *DIMENSIONS, *schemas.TRENDS.names)
    profiles_df = (
        _build_leading_rows(parts)
        .withColumns({name: col(f"_{name}.{name}") for name in DIMENSIONS})
        .withColumn(
            "_leading",
            sort_array(collect_list(trend_struct).over(Window.partitionBy(*parts.key))),
        )
        .filter("_position = 0")
        .drop("_position", *DIMENSIONS, *schemas.TRENDS.names)
    )
    last_index = parts.settings.frame - 1
    conditions = (
        " AND ".join(f"{name} <=> get(_leading, {i}).{name}" for name in DIMENSIONS)
        for i in range(last_index)
    )
    position = first_match(
        ((expr(condition), i) for i, condition in enumerate(conditions)), last_index
    )
    trend_cols = alias_columns(
        **{name: f"get(_leading, _position).{name}" for name in schemas.TRENDS.names}
    )
    report_df = (
        _expand_profiles(parts, profiles_df, filed_by or {})
        .withColumn("_position", position)
        .select("*", *trend_cols)
    )
    return _select_report_columns(report_df, *(filed_by or {}), *parts.by)


def first_row_per_window(parts: ReportParts) -> DataFrame:
    """Return each window's first row of :func:`with_row_trends` without building the full report."""
    first_rows_df = _build_leading_rows(parts).filter("_position = 0")
    return _select_report_columns(
        first_rows_df.select("*", *(f"_{name}.*" for name in DIMENSIONS)), *parts.by
    )


def _select_report_columns(df: DataFrame, *leading_cols: str) -> DataFrame:
    existing_cols = set(df.columns)
    return df.select(
        *leading_cols,
        *(
            name
            for name in (*schemas.TRENDED_REPORT.names, BUNDLE)
            if name in existing_cols
        ),
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _build_window_profiles(
    parts: ReportParts, **limited_breakdowns: DataFrame
) -> DataFrame:
    """Return each window's totals with a sorted ``<dimension>_list`` of its browser and network classes.

    The classification rules bound the size of these arrays. Paths and methods have unbounded cardinality,
    so they are collected only when ``limited_breakdowns`` supplies a few rows per window.
    """

    def get_value_columns(df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in parts.key]

    breakdowns = {
        name: parts.breakdowns[name] for name in ("browser_type", "ip_class")
    } | limited_breakdowns
    struct_dfs = (
        df.select(*parts.key, struct(*get_value_columns(df)).alias(name))
        for name, df in breakdowns.items()
    )
    aggs = {name: f"max({name})" for name in get_value_columns(parts.totals)}
    aggs |= {f"{name}_list": f"sort_array(collect_list({name}))" for name in breakdowns}
    if "unique_ips" in breakdowns["ip_class"].columns:
        # Each IP belongs to one network class, so the per-class distinct counts sum to the window's.
        aggs["unique_visitors"] = "sum(ip_class.unique_ips)"
    profiles_df = (
        _union_by_name(parts.totals, *struct_dfs)
        .groupBy(*parts.key)
        .agg(*alias_columns(**aggs))
    )
    return with_window_end(profiles_df, parts.settings.window)


def _expand_profiles(
    parts: ReportParts,
    profiles_df: DataFrame,
    filed_by: Partitioning,
    in_bundles: bool = False,
) -> DataFrame:
    """Expand each window profile to every combination of its paths, methods and classes.

    A single window may hold most of the paths. To handle this skew, a window's paths are salted into
    slices in proportion to its share of requests, and its profile is replicated to each slice.
    """
    num_partitions = get_shuffle_partitions(profiles_df.sparkSession)
    join_keys = [*filed_by, *parts.key, "_slice"]
    request_share = (
        col("request_count") / parts.totals.agg(F.sum("request_count")).scalar()
    )
    num_slices = ceil(request_share * (num_partitions / _SLICE_TASK_FRACTION)).alias(
        "_slices"
    )
    # The broadcast is bounded: fewer than num_partitions / _SLICE_TASK_FRACTION windows can have multiple slices.
    hot_windows_df = broadcast(
        parts.totals.select(*parts.key, num_slices).filter("_slices > 1")
    )

    def assign_slices(df: DataFrame, slice_expr: str) -> DataFrame:
        joined_df = df.join(hot_windows_df, parts.key, "left").withColumns(
            {**filed_by, "_slices": expr("nvl(_slices, 1)")}
        )
        return joined_df.selectExpr("*", f"{slice_expr} AS _slice")

    paths_df = assign_slices(parts.breakdowns["path"], "pmod(xxhash64(path), _slices)")
    if in_bundles:
        paths_df = bundle_rows(
            paths_df.repartition(num_partitions, *join_keys), PATH_COLUMNS
        )
    methods_df = assign_slices(
        parts.breakdowns["method"], "explode(sequence(0L, _slices - 1))"
    )
    # Repartition explicitly: Spark would size tasks by their input, which is much smaller than their output.
    replicated_df = (
        profiles_df.join(methods_df, parts.key)
        .repartition(num_partitions, *join_keys)
        .select("*", inline("ip_class_list"))
    )
    browser_cols = inline("browser_type_list")
    if filed_by:
        # Exploding after the join is faster, but Spark would lose track of the join's output ordering.
        return paths_df.join(
            replicated_df.select("*", browser_cols).hint("merge"), join_keys
        )
    return paths_df.join(replicated_df.hint("merge"), join_keys).select(
        "*", browser_cols
    )


def _build_leading_rows(parts: ReportParts) -> DataFrame:
    """Replicate each window's profile once for each of its first ``frame`` report rows.

    Each row has its ``_position``, a ``_<dimension>`` struct per breakdown, and its row-level trends.
    """
    frame_size = parts.settings.frame
    limited_breakdowns = {
        name: top_n_per_group(
            parts.breakdowns[name], parts.key, [name], frame_size, "_rank"
        ).drop("_rank")
        for name in ("path", "method")
    }
    # Convert the position to array indices in row-major order: the last dimension varies fastest.
    dimension_exprs, stride = {}, "1"
    for name in reversed(DIMENSIONS):
        dimension_exprs[f"_{name}"] = (
            f"{name}_list[int(_position div ({stride})) % size({name}_list)]"
        )
        stride += f" * size({name}_list)"
    leading_df = (
        _build_window_profiles(parts, **limited_breakdowns)
        .selectExpr(
            "*", f"explode(sequence(0, least({stride}, {frame_size}) - 1)) AS _position"
        )
        .select("*", *alias_columns(**dimension_exprs))
    )
    return with_trends(leading_df, parts.settings, parts.by, then_by=["_position"])
