"""Column expressions for text clean-up shared by several jobs.

Spark's ``trim`` strips only the space character and Java's ``\\s`` misses
the non-breaking space unless the pattern is Unicode-aware, so every pattern
here that means "white space" carries the ``(?U)`` flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII information separators, which Python's
# str.split() and str.strip() also treat as white space.
WS = r"[\s\x1c-\x1f]"
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind.

    Trimming looks at the ends only, where a pattern would be tried at every character.
    """
    return F.btrim(col, F.lit(WS_CHARS))


def collapse_ws(col: Column) -> Column:
    """Collapse every white-space run to one space and strip the ends."""
    return strip_ws(F.regexp_replace(col, rf"(?U){WS}+", " "))


def lines(col: Column) -> Column:
    """Split text into lines on any line break."""
    return F.split(col, r"\r\n|\r|\n")


def clean_lines(col: Column) -> Column:
    """Lines stripped of surrounding white space, blank ones dropped, order kept."""
    return F.filter(F.transform(lines(col), lambda s: strip_ws(s)), lambda s: s != "")


def first_nonblank_line(col: Column) -> Column:
    """First non-blank line, stripped; null when there is none."""
    return F.get(clean_lines(col), 0)


def extract_or_empty(col: Column, pattern: str, group: int = 1) -> Column:
    """First match of a capture group, stripped; '' when absent."""
    return strip_ws(F.regexp_extract(col, pattern, group))


def null_if_blank(col: Column) -> Column:
    return F.when(strip_ws(col) == "", F.lit(None)).otherwise(col)


NUMBER_RE = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def plain_number(col: Column) -> Column:
    """Text as a decimal number, white space around it ignored; null if it is none."""
    text = strip_ws(col)
    return F.when(text.rlike(NUMBER_RE), text.try_cast("double"))


def iso_date(col: Column) -> Column:
    """Text of the form yyyy-MM-dd as a date; null if it is none."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"), col.try_cast("date"))


def pinned(col: Column) -> Column:
    """``col`` computed once per row, never copied into a later expression.

    Catalyst inlines a projected column that is referenced only once into
    the expression that uses it.  When that use sits inside the lambda of a
    higher-order function (``transform``, ``filter``, ``exists``), the whole
    array expression is then re-evaluated for every element, turning a
    linear per-row step into a quadratic one.  A guard on the partition id,
    which is always true but not deterministic (and, unlike a comparison
    with ``rand``, not folded away by the optimizer), keeps the projection
    where it is.
    """
    return F.when(F.spark_partition_id() >= 0, col)
