"""String expressions with well-defined Unicode behaviour."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    collate,
    lit,
    lower,
    make_valid_utf8,
    regexp_replace,
    split,
    translate,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace (``trim`` removes only spaces)."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unicode_lower(text: Column) -> Column:
    """Lowercase text using Unicode's default case mapping; plain ``lower`` depends on the JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def decode_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subpart with U+FFFD instead of raising an error."""
    return make_valid_utf8(payload.cast("string"))


def rewrite_start(text: Column, pattern: str, template: str) -> Column:
    """Match ``pattern`` at the start of the text and return ``template`` with the capture groups substituted.

    In the pattern, ``\\s`` matches Unicode whitespace and the dot matches anything except a line feed.
    Unmatched groups are empty, as are all groups when the text doesn't match.
    """
    return regexp_replace(text, rf"(?Ud)\A(?:{pattern})?(?s:.*)", template)


def capture_groups(text: Column, pattern: str) -> Column:
    """Extract all capture groups of ``pattern`` as an array, matching as in :func:`rewrite_start`.

    ``regexp_extract`` would rerun the regex for each group. This matches once, joins the groups
    with line feeds and splits the result, so no group may be able to match a line feed.
    """
    template = "\n".join(f"${index + 1}" for index in range(re.compile(pattern).groups))
    return split(rewrite_start(text, pattern, template), "\n")
