"""Spark SQL aggregate expressions for request metrics.

Pass them to :func:`hitloom.functions.columns.alias_columns`:
``grouped.agg(*alias_columns(hits=REQUEST_COUNT, **SIZE_AGGS))``.
"""

from hitloom.functions.requests import FIRST_ERROR_STATUS, FIRST_REDIRECT_STATUS

# The rank error of an approximate percentile over n values is at most n / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 20_000

REQUEST_COUNT = "count(*)"
ERROR_COUNT = f"count_if(status >= {FIRST_ERROR_STATUS})"
SUCCESS_COUNT = f"count_if(status < {FIRST_REDIRECT_STATUS})"
MEAN_BYTES = "avg(bytes)"
# A single line can report any 64-bit size. Totals are null on overflow; intermediate sums use exact decimals.
TOTAL_BYTES = "try_sum(bytes)"
EXACT_BYTES = "sum(CAST(bytes AS decimal(38, 0)))"
EARLIEST_TIME = "min(timestamp)"
LATEST_TIME = "max(timestamp)"
# Exact distinct count. Spark shuffles by grouping key and IP, so a skewed group is spread across all tasks.
UNIQUE_VISITORS = "count(DISTINCT ip)"


def percentile_exprs(column: str, **quantiles: float) -> dict[str, str]:
    """Build named percentile expressions that share one mergeable sketch. Each returns a value from the group."""
    sketch = f"percentile_approx({column}, array({', '.join(map(str, quantiles.values()))}), {PERCENTILE_ACCURACY})"
    return {name: f"{sketch}[{index}]" for index, name in enumerate(quantiles)}


def sum_exprs(*columns: str) -> dict[str, str]:
    """Build a sum expression for each column, keyed by column name."""
    return {name: f"sum({name})" for name in columns}


def try_cast_long(total_expr: str) -> str:
    """Cast an exact total to a 64-bit integer, returning null on overflow."""
    return f"try_cast({total_expr} AS bigint)"


def sum_or_zero(size_expr: str) -> str:
    """Sum a size expression, treating nulls as 0 and returning null on 64-bit overflow."""
    return f"try_sum(coalesce({size_expr}, 0))"


# Aggregates for each metric family, keyed by output column.
LOAD_AGGS = {
    "request_count": REQUEST_COUNT,
    "avg_bytes": MEAN_BYTES,
    "total_bytes": TOTAL_BYTES,
    "error_count": ERROR_COUNT,
}
TRAFFIC_AGGS = {
    **LOAD_AGGS,
    "success_count": SUCCESS_COUNT,
    "unique_visitors": UNIQUE_VISITORS,
    "timestamp": LATEST_TIME,
}
PATH_AGGS = {
    "path_hits": REQUEST_COUNT,
    "path_avg_bytes": MEAN_BYTES,
    "path_errors": ERROR_COUNT,
}
BROWSER_AGGS = {"browser_requests": REQUEST_COUNT, "browser_avg_bytes": MEAN_BYTES}
IP_CLASS_AGGS = {"ip_requests": REQUEST_COUNT, "unique_ips": UNIQUE_VISITORS}
METHOD_AGGS = {"method_count": REQUEST_COUNT, "method_avg_bytes": MEAN_BYTES}
SIZE_AGGS = {
    **percentile_exprs("bytes", p95_response_size=0.95, p99_response_size=0.99),
    "max_response_size": "max(bytes)",
    "min_response_size": "min(bytes)",
}

# Partial traffic aggregates, and the aggregates that merge them across groups.
PARTIAL_AGGS = {
    "request_count": REQUEST_COUNT,
    "sized_count": "count(bytes)",
    "exact_bytes": EXACT_BYTES,
    "error_count": ERROR_COUNT,
    "success_count": SUCCESS_COUNT,
    "timestamp": LATEST_TIME,
}
MERGE_AGGS = {
    **sum_exprs(
        "request_count", "sized_count", "exact_bytes", "error_count", "success_count"
    ),
    "total_bytes": try_cast_long("sum(exact_bytes)"),
    "timestamp": LATEST_TIME,
    "avg_bytes": "try_divide(double(sum(exact_bytes)), sum(sized_count))",
}

# Scalar expression: a window's total bytes as a decimal for further aggregation. A total that is null because
# it overflowed counts as 2 ** 64, so any sum that includes it also overflows when cast to bigint.
DECIMAL_TOTAL_BYTES = f"coalesce(CAST(total_bytes AS decimal(38, 0)), if(avg_bytes IS NULL, NULL, {2**64}))"

# Scalar expression: the fraction of failed requests in an already aggregated row.
ERROR_RATE = "try_divide(error_count, request_count)"
