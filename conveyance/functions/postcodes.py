"""Postcode column builders: canonical form and format classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from conveyance.functions.dates import as_col

# Written form of a valid postcode: outward code (one or two letters, a digit,
# an optional letter or digit), one space, inward code (a digit, two letters).
POSTCODE_PATTERN = r"^[A-Z]{1,2}[0-9][A-Z0-9]? [0-9][A-Z]{2}$"


def canonical_postcode(c) -> Column:
    """Upper-case, drop all white space, put one space before the last three characters.

    Text of fewer than three characters (after removing white space) keeps its
    squeezed form.  Null stays null.
    """
    squeezed = F.regexp_replace(F.upper(as_col(c)), r"\s+", "")
    n = F.length(squeezed)
    return (F.when(n >= 3, F.concat(F.left(squeezed, n - 3), F.lit(" "), F.right(squeezed, F.lit(3))))
            .otherwise(squeezed))


def matches_pattern(c) -> Column:
    return as_col(c).rlike(POSTCODE_PATTERN)


def postcode_class(c) -> Column:
    """missing / valid / fixable / invalid, judged on the written text."""
    text = as_col(c)
    canon = canonical_postcode(text)
    return (F.when(text.isNull(), F.lit("missing"))
            .when((text == canon) & matches_pattern(canon), F.lit("valid"))
            .when(matches_pattern(canon), F.lit("fixable"))
            .otherwise(F.lit("invalid")))


def postcode_breaches(c) -> Column:
    """The format rules a postcode text breaks, as an array (empty when valid).

    ``missing``: null.  ``blank``: only white space.  ``lower_case``: has
    lower-case letters.  ``spacing``: white space other than one space before
    the inward code.  ``pattern``: its canonical form is not a postcode.
    """
    text = as_col(c)
    canon = canonical_postcode(text)
    blank = canon == ""
    rules = [
        F.when(text.isNull(), F.lit("missing")),
        F.when(blank, F.lit("blank")),
        F.when(text != F.upper(text), F.lit("lower_case")),
        F.when(~blank & (F.upper(text) != canon), F.lit("spacing")),
        F.when(~blank & ~matches_pattern(canon), F.lit("pattern")),
    ]
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def postcode_area(c) -> Column:
    """Leading letters of a postcode (its area)."""
    return F.regexp_extract(as_col(c), r"^([A-Z]+)", 1)
