"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; a NULL part becomes '' and the space stays."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def percent_label(share: Column) -> Column:
    """A percentage as text: rounded to one decimal half away from zero, no trailing '.0', then '%'.

    81.14 gives '81.1%', 8.0 gives '8%'. NULL stays NULL. The value goes through a
    decimal so large shares never print in scientific notation.
    """
    text = F.round(share, 1).cast("decimal(38,1)").cast("string")
    return F.when(share.isNotNull(), F.concat(F.regexp_replace(text, r"\.0$", ""), F.lit("%")))


def fold_key(text: Column | str) -> Column:
    """Comparison key that ignores letter case and trailing spaces.

    Trailing U+0020 spaces are removed, then each letter becomes its own lower-case
    letter, whatever stands around it; leading spaces and every other character stay. NULL stays NULL.
    """
    # Lower-casing a whole text would turn a sigma at a word's end, and a dotted capital I, into other letters.
    return F.lower(F.translate(F.rtrim(_col(text)), "\u03a3\u0130", "\u03c3i"))
