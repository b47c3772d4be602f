"""Remove boilerplate: lines that appear on a large fraction of a site's pages.

Only 64-bit line hashes are counted and shuffled. The number of boilerplate lines per site is bounded by its
mean lines per page divided by ``max_ratio``, regardless of page count, so the list can be joined to every page.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_size,
    btrim,
    call_function,
    ceil,
    col,
    collect_list,
    explode_outer,
    get,
    lit,
    log2,
    sequence,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from hitloom.functions.columns import (
    null_to_false,
    let,
    alias_columns,
    null_to_zero,
    unique_column_name,
)
from hitloom.operators.skew import join_lookup
from hitloom.workspace import materialize, temporary_folder

_WHITESPACE = " \t\r\x0b\x0c"


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a line as boilerplate within a site.

    Attributes:
        max_ratio: The line must appear on more than this fraction of the site's pages.
        min_pages: The line must appear on at least this many pages, so small sites don't lose all their text.
        count_copies: Whether pages with the same lines are counted separately. Disable this for a corpus that
            isn't deduplicated yet, or a heavily duplicated text becomes boilerplate and every copy is removed.
    """

    max_ratio: float = 0.02
    min_pages: int = 3
    count_copies: bool = True


def find_boilerplate_lines(
    pages: DataFrame, site: str = "source", rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Return ``site``, ``line_hash``, ``pages`` and ``ratio`` for the lines that :func:`drop_boilerplate` removes."""
    hashes = array_distinct(transform(split("text", "\n"), _line_hash))
    hashed_pages = pages.select(*alias_columns(site=col(site), hashes=hashes)).filter(
        "site IS NOT NULL"
    )
    with temporary_folder(pages.sparkSession, "boilerplate") as folder:
        if not rule.count_copies:
            hashed_pages = materialize(hashed_pages.distinct(), f"{folder}/pages")
        site_totals = materialize(
            hashed_pages.groupBy("site").agg(*alias_columns(site_pages="count(*)")),
            f"{folder}/totals",
        )
        lines = hashed_pages.select(
            "site", explode_outer("hashes").alias("line_hash")
        ).filter("line_hash IS NOT NULL")
        line_counts = lines.groupBy("site", "line_hash").agg(
            *alias_columns(pages="count(*)")
        )
        line_ratios = join_lookup(
            line_counts.filter(col("pages") >= rule.min_pages),
            site_totals,
            ["site"],
            ["line_hash"],
            "inner",
        )
        line_ratios = line_ratios.select(
            "site", "line_hash", "pages", *alias_columns(ratio="pages / site_pages")
        )
        return materialize(line_ratios.filter(col("ratio") > rule.max_ratio))


def drop_boilerplate(
    pages: DataFrame, site: str = "source", rule: BoilerplateRule = BoilerplateRule()
) -> DataFrame:
    """Remove each site's boilerplate lines from its pages.

    ``pages`` must have ``doc_id``, ``text`` and the column named by ``site``, such as a host. Lines are split
    on line feeds and compared with surrounding ASCII whitespace trimmed; retained lines are unchanged. Adds
    ``n_lines`` and ``n_dropped_lines``, replacing any columns with those names. Other columns pass through.

    By default every row counts as a page, including duplicates, and a line counts once per page. Blank lines
    and lines exactly at ``max_ratio`` are kept. Null text stays null and has zero lines; pages with a null
    site are left unchanged. Texts are never truncated, and empty input produces empty output.
    """
    boilerplate_col = unique_column_name(pages, "boilerplate")
    kept_lines_col = unique_column_name(pages, "kept")
    site_boilerplate = find_boilerplate_lines(pages, site, rule).groupBy(
        col("site").alias(site)
    )
    site_boilerplate = site_boilerplate.agg(
        sort_array(collect_list("line_hash")).alias(boilerplate_col)
    )

    def should_keep(line: Column) -> Column:
        return ~null_to_false(
            let(
                _line_hash(line),
                lambda line_hash: _in_sorted_array(line_hash, col(boilerplate_col)),
            )
        )

    lines = split("text", "\n")
    filtered = join_lookup(pages, site_boilerplate, [site], ["doc_id"]).withColumn(
        kept_lines_col, F.filter(lines, should_keep)
    )
    n_lines = null_to_zero(array_size(lines))
    count_columns = {
        "n_lines": n_lines,
        "n_dropped_lines": n_lines - null_to_zero(array_size(kept_lines_col)),
    }
    cleaned = filtered.withColumns(
        {**count_columns, "text": array_join(kept_lines_col, "\n")}
    )
    return cleaned.to(
        pages.withColumns(
            dict.fromkeys(count_columns, lit(0).cast("long"))
        ).schema.toNullable()
    )


def _line_hash(line: Column) -> Column:
    """Hash the trimmed line, or return null if it is blank."""
    return let(
        btrim(line, lit(_WHITESPACE)),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )


def _in_sorted_array(value: Column, sorted_array: Column) -> Column:
    """Test membership by binary search, avoiding quadratic cost on long pages and lists. Null if either input is null."""
    exponents = sequence(
        ceil(log2(array_size(sorted_array))).cast("int"), lit(0), lit(-1)
    )

    def advance(index: Column, exponent: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, next_index) <= value, next_index).otherwise(index)

    return get(sorted_array, aggregate(exponents, lit(0), advance)) == value
