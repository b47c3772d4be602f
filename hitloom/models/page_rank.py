"""Rank a site's pages by visitor transitions between them (Page et al., "The PageRank Citation Ranking").

A random walk either follows an outgoing link or teleports to a random page. Teleportation is memoryless,
so a page's stationary probability is proportional to its expected visits when one walk starts on
every page and each ends at its first teleport. Counting those visits needs no global aggregation between
iterations, so many iterations run in one Spark job, with one shuffle each.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit

from hitloom.functions import measures, requests
from hitloom.functions.columns import floor_div, alias_columns
from hitloom.workspace import materialize, temporary_folder

# After this many iterations, materialize the state to truncate the lineage, then check convergence.
_ITERATIONS_PER_JOB = 10


def count_page_transitions(records: DataFrame, site: str) -> DataFrame:
    """Count successful transitions (``moves``) from each ``source`` page of the site to a different ``target`` page."""
    source = requests.extract_path_after(col("referrer"), f"{site}/")
    target = requests.extract_path_after(col("url"), "/")
    return (
        records.filter(isnotnull("timestamp") & requests.is_success(col("status")))
        .select(*alias_columns(source=source, target=target))
        .filter(
            "source != target AND NOT contains(source, '.') AND NOT contains(target, '.')"
        )
        .groupBy("source", "target")
        .agg(*alias_columns(moves=measures.REQUEST_COUNT))
    )


def rank_pages(
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    links_per_slice: int = 1_000_000,
) -> DataFrame:
    """Return each page's transition counts and ``importance``, its stationary probability (PageRank).

    Args:
        transitions: The result of :func:`count_page_transitions`.
        damping: The probability of following an outgoing link, if the page has one.
        tolerance: An upper bound on the L1 error of the importance scores.
        links_per_slice: Pages with more outgoing links than this are split across tasks to reduce skew.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            f"damping must lie between 0 and 1 and tolerance above 0, got {damping} and {tolerance}"
        )
    with temporary_folder(transitions.sparkSession, "page-rank") as folder:
        transitions = materialize(transitions, f"{folder}/moves")
        pages = materialize(
            _aggregate_pages(transitions, links_per_slice), f"{folder}/pages"
        )
        links = materialize(_links(transitions, pages, damping), f"{folder}/links")
        is_salted = not pages.filter("slices > 1").isEmpty()

        state = pages.select(
            "path", "slices", *alias_columns(walkers=lit(1.0), visits=lit(0.0))
        )
        error, job_count = float("inf"), 0
        while error > tolerance:
            for _ in range(_ITERATIONS_PER_JOB):
                state = _run_iteration(state, links, is_salted)
            job_count += 1
            state = materialize(state, f"{folder}/walk-{job_count}")
            ranks, error = _estimate_ranks(state, damping)
        return materialize(pages.join(ranks, "path").drop("slices"))


def compute_failure_impact(records: DataFrame, ranks: DataFrame) -> DataFrame:
    """Compute ``impact`` (importance times error rate) for the pages from :func:`rank_pages` that had errors.

    Impact is the fraction of all random walk steps that end in an error on that page.
    """
    error_pages = (
        records.filter(isnotnull("timestamp"))
        .groupBy(requests.extract_path_after(col("url"), "/").alias("path"))
        .agg(
            *alias_columns(
                request_count=measures.REQUEST_COUNT, error_count=measures.ERROR_COUNT
            )
        )
        .filter("error_count > 0")
    )
    impact_cols = alias_columns(
        error_rate=measures.ERROR_RATE, impact=f"importance * {measures.ERROR_RATE}"
    )
    return error_pages.join(ranks.select("path", "importance"), "path").select(
        "*", *impact_cols
    )


def _aggregate_pages(transitions: DataFrame, links_per_slice: int) -> DataFrame:
    endpoints = transitions.selectExpr(
        "stack(2, source, 0L, moves, target, moves, 0L) AS (path, moves_in, moves_out)"
    )
    num_slices = floor_div(count_if(col("moves_out") > 0), links_per_slice) + 1
    return endpoints.groupBy("path").agg(
        *alias_columns(**measures.sum_exprs("moves_in", "moves_out"), slices=num_slices)
    )


def _links(transitions: DataFrame, pages: DataFrame, damping: float) -> DataFrame:
    """Build the links with their damped transition probability (``chance``).

    Each page also gets a self-loop with a null probability to carry its state between iterations.
    """
    probability = damping * col("moves") / col("moves_out")
    weighted_links = (
        transitions.withColumnRenamed("source", "path")
        .join(pages, "path")
        .select(
            "path",
            "target",
            *alias_columns(slice="pmod(hash(target), slices)", chance=probability),
        )
    )
    return weighted_links.unionByName(
        pages.select("path", *alias_columns(target="path", slice="0L")),
        allowMissingColumns=True,
    )


def _run_iteration(state: DataFrame, links: DataFrame, is_salted: bool) -> DataFrame:
    """Add each page's residual mass (``walkers``) to its ``visits`` and propagate it along outgoing links."""
    join_keys = ["path"]
    if is_salted:
        state = state.selectExpr("*", "explode(sequence(0L, slices - 1)) AS slice")
        join_keys = ["path", "slice"]
    state_exprs = {
        "slices": "slices",
        "visits": "visits + walkers",
        "walkers_before": "walkers",
    }
    self_loop_aggs = {
        name: f"max({expr}) FILTER (WHERE chance IS NULL)"
        for name, expr in state_exprs.items()
    }
    return (
        links.join(state.hint("shuffle_hash"), join_keys)
        .groupBy(*alias_columns(path="target"))
        .agg(
            *alias_columns(
                **self_loop_aggs, walkers="coalesce(sum(walkers * chance), 0)"
            )
        )
    )


def _estimate_ranks(state: DataFrame, damping: float) -> tuple[DataFrame, float]:
    """Return importance scores extrapolated from the current state, and an upper bound on their L1 error.

    The distribution of residual mass converges long before the mass reaches zero. From then on it
    decays by a constant factor per iteration, so the remaining visits form a geometric series.
    """
    visits, mass, previous_mass = state.agg(
        *alias_columns(**measures.sum_exprs("visits", "walkers", "walkers_before"))
    ).first()
    if not mass:
        return (
            state.select(
                "path", *alias_columns(importance=col("visits") / (visits or 1.0))
            ),
            0.0,
        )
    decay = mass / previous_mass
    total_visits = visits + mass / (1 - decay)
    (l1_deviation,) = state.agg(
        F.sum(F.abs(col("walkers") - col("walkers_before") * decay))
    ).first()
    importance = (col("visits") + col("walkers") / (1 - decay)) / total_visits
    error = 2 * damping * l1_deviation / ((1 - damping) * (1 - decay) * total_visits)
    return state.select("path", *alias_columns(importance=importance)), error
