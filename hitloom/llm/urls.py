"""Column expressions for parsing URLs and extracting a page's alias URLs from its HTML."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)

from hitloom.functions.columns import first_match, let
from hitloom.functions.text import ascii_lower

_IGNORED_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|textarea)\b.*?(?:</\1|\z)"
)


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``. Empty without ``://``."""
    return ascii_lower(_extract_after_scheme(url, "([^/?#]*)"))


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_after_scheme(url, "[^/?#]*([^?#]*)")


def url_address(url: Column | str) -> Column:
    """Normalise a URL to its host, path and query, dropping the scheme and fragment. Null if it has no host."""
    path_and_query = _extract_after_scheme(url, "[^/?#]*/?([^#]*)")
    return let(
        url_host(url),
        lambda host: when(host != "", concat(host, lit("/"), path_and_query)),
    )


def resolve_url(href: Column, base_url: Column) -> Column:
    """Resolve ``href`` to an absolute URL against ``base_url``. Null for schemes without a host, such as mailto."""
    origin = regexp_extract(base_url, "^[^/]*://[^/?#]*", 0)
    base_dir = regexp_extract(url_path(base_url), "(?s)^/(.*/)", 1)
    prefixes = [
        (href.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), ""),
        (href.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None),
        (href.startswith("//"), substring_index(base_url, "//", 1)),
        (href.startswith("/"), origin),
        (href.startswith("?"), concat(origin, url_path(base_url))),
        (href.startswith("#") | (href == ""), substring_index(base_url, "#", 1)),
    ]
    return let(
        concat(first_match(prefixes, concat(origin, lit("/"), base_dir)), href),
        _remove_dot_segments,
    )


def extract_aliases(html: Column | str) -> Column:
    """Extract the unresolved targets of canonical links and meta refresh tags, ignoring comments and scripts."""
    markup = regexp_replace(html, _IGNORED_MARKUP_PATTERN, "")
    tags = regexp_extract_all(markup, lit(r"(?i)<(?:link|meta)\s[^<>]*+>"), 0)

    def extract_target(tag: Column) -> Column:
        is_canonical = _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        refresh_url = regexp_extract(
            _extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*url\s*=\s*["']?([^"']*)""",
            1,
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(btrim(raw_target, lit(" \t\r\n")), lit("&amp;"), lit("&"))

    targets = F.filter(transform(tags, extract_target), lambda target: target != "")
    return when(regexp_like(html, lit("(?i)canonical|refresh")), targets).otherwise(
        array()
    )


def _extract_after_scheme(url: Column | str, pattern: str) -> Column:
    return regexp_extract(coalesce(url, lit("")), f"://{pattern}", 1)


def _extract_attribute(tag: Column, name: str) -> Column:
    return regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)""", 1
    )


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(concat(acc, array(segment)))
        )

    origin, path, suffix = (
        regexp_extract(url, "(?s)^(.*?://[^/?#]*)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    segments = split(regexp_replace(path, r"/\.\.?\z", "$0/"), "/")
    return concat(
        origin,
        array_join(
            aggregate(segments, array().cast("array<string>"), apply_segment), "/"
        ),
        suffix,
    )
