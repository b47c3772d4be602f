"""Column expressions that extract a request's path and classify its client and status."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    substr,
    substring_index,
    transform,
    when,
)

from hitloom.functions.columns import first_match, null_to_false
from hitloom.functions.log_format import MISSING_VALUE
from hitloom.functions.text import ascii_lower, unicode_lower
from hitloom.settings import BROWSER_RULES, INTERNAL_PREFIXES

OTHER_BROWSER = "Other"
INTERNAL = "Internal"
EXTERNAL = "External"

# Status codes below FIRST_REDIRECT_STATUS are successes; those at or above FIRST_ERROR_STATUS are errors.
FIRST_REDIRECT_STATUS = 300
FIRST_ERROR_STATUS = 400


def strip_query(url: Column) -> Column:
    """Remove the query string and fragment, starting at the first ``?`` or ``#``."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def extract_path_after(url: Column, prefix: str) -> Column:
    """Extract the path after ``prefix``, or null if the URL doesn't start with it."""
    return when(url.startswith(prefix), strip_query(substr(url, lit(len(prefix) + 1))))


def url_path(url: Column) -> Column:
    """Extract the undecoded path without its leading slash. Empty if there is no leading slash, null for null input."""
    return coalesce(extract_path_after(url, "/"), when(url.isNotNull(), ""))


def browser_type(
    user_agent: Column, rules: Iterable[tuple[str, str]] = BROWSER_RULES
) -> Column:
    """Classify a user agent by the first matching substring rule (case-sensitive), defaulting to ``Other``."""
    return first_match(
        ((user_agent.contains(substring), browser) for substring, browser in rules),
        OTHER_BROWSER,
    )


def ip_class(
    ip: Column, internal_prefixes: Iterable[str] = INTERNAL_PREFIXES
) -> Column:
    """Return ``Internal`` if the IP string starts with one of the prefixes, otherwise ``External``."""
    return first_match(
        ((ip.startswith(prefix), INTERNAL) for prefix in internal_prefixes), EXTERNAL
    )


def is_error(status: Column) -> Column:
    """Return whether the status is 400 or above; false for null."""
    return null_to_false(status >= FIRST_ERROR_STATUS)


def is_success(status: Column) -> Column:
    """Return whether the status is below 300; false for null. Redirects are neither successes nor errors."""
    return null_to_false(status < FIRST_REDIRECT_STATUS)


def status_class(status: Column) -> Column:
    """Classify a status as ``1xx`` to ``5xx``, or ``other`` if it is null or outside the HTTP range."""
    return first_match(
        ((status.between(n * 100, n * 100 + 99), f"{n}xx") for n in range(1, 6)),
        "other",
    )


def is_direct(referrer: Column) -> Column:
    """Return whether the request has no referrer."""
    return referrer.isNull() | referrer.isin("", MISSING_VALUE)


def referrer_host(referrer: Column) -> Column:
    """Return the lowercase referrer host, ``(direct)`` if there is no referrer, or ``(invalid)`` if unparseable."""
    host = ascii_lower(regexp_extract(referrer, r"\A[A-Za-z]+://([^/?#:]*)", 1))
    host_or_invalid = coalesce(nullif(host, lit("")), lit("(invalid)"))
    return when(is_direct(referrer), "(direct)").otherwise(host_or_invalid)


def path_terms(path: Column) -> Column:
    """Tokenize a path into distinct lowercase terms: runs of letters, combining marks and digits."""
    tokens = regexp_extract_all(path, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    return array_distinct(transform(tokens, unicode_lower))
