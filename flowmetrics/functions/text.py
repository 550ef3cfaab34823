"""Text rules of the stored tables, as native Column expressions.

Stored text follows the loader's conventions: a missing value is the text
``'None'``, outer whitespace is stripped and every comma is escaped with a
backslash.  Comparisons follow the store's collation: case and trailing
spaces are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of Unicode whitespace or the information
# separators U+001C..U+001F: the characters Python's str.strip() removes.
_OUTER_WHITESPACE = r"(?U)\A[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Comparison key that ignores case and trailing spaces."""
    return F.lower(F.rtrim(_col(c)))


def text_is(c: Column | str, value: str) -> Column:
    """``c`` equals ``value`` when case and trailing spaces are ignored."""
    return text_key(c) == F.lit(value.rstrip(" ").lower())


def text_in(c: Column | str, values: Iterable[str]) -> Column:
    """``c`` equals one of ``values`` when case and trailing spaces are ignored."""
    return text_key(c).isin([v.rstrip(" ").lower() for v in values])


def is_blank(c: Column | str) -> Column:
    """NULL, empty or whitespace only."""
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, r"(?U)\s", "") == F.lit(""))


def or_none(c: Column | str) -> Column:
    """A missing value becomes the text ``'None'``."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def strip_outer_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace and U+001C..U+001F."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def escape_commas(c: Column | str) -> Column:
    """Put a backslash before every comma (not idempotent, by design)."""
    return F.replace(_col(c), F.lit(","), F.lit("\\,"))


def clean(c: Column | str) -> Column:
    """The loader's text rule: 'None' for NULL, strip, then escape commas."""
    return escape_commas(strip_outer_whitespace(or_none(c)))


def cut(c: Column | str, n: int) -> Column:
    """First ``n`` characters (Unicode code points)."""
    return F.substring(_col(c), 1, n)
