"""Address normalisation for matching certificates to sales."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from conveyance.functions.dates import as_col

# Whole-word abbreviations expanded before fuzzy scoring.
ABBREVIATIONS = {"RD": "ROAD", "ST": "STREET"}


def normalise_text(c) -> Column:
    """Upper-case, commas to spaces, runs of white space to one space, trimmed."""
    text = F.upper(as_col(c))
    text = F.regexp_replace(text, ",", " ")
    text = F.regexp_replace(text, r"\s+", " ")
    return F.trim(text)


def address_key(*parts) -> Column:
    """Normalised key of address lines joined by a space (null lines skipped)."""
    return normalise_text(F.concat_ws(" ", *[as_col(p) for p in parts]))


def expand_abbreviations(c) -> Column:
    """Replace whole-word abbreviations (RD, ST) with their full words."""
    out = as_col(c)
    for short, full in ABBREVIATIONS.items():
        out = F.regexp_replace(out, rf"(^|\s){short}(?=\s|$)", rf"$1{full}")
    return out
