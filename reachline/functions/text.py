"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing whitespace (tabs and newlines too, like Python's strip)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_blank(c) -> Column:
    """NULL, empty or whitespace only."""
    return _col(c).isNull() | (strip(c) == "")


def blank_to_null(c) -> Column:
    """Stripped text, NULL when nothing is left."""
    s = strip(c)
    return F.when(s != "", s)


def norm_lower(c) -> Column:
    """Stripped and lower-cased, NULL when blank."""
    return F.lower(blank_to_null(c))


def collapse_spaces(c) -> Column:
    """Strip, then turn each inner whitespace run into a single space."""
    return F.regexp_replace(strip(c), r"\s+", " ")


def title_case(c) -> Column:
    """Title case as Python's ``str.title``: a letter is upper-cased when the
    character before it is not a letter, and lower-cased otherwise, so
    apostrophes and hyphens start new words (O'Neil, Ana-Lucía)."""
    chars = F.split(_col(c), "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(F.lower(ch)),
    )
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))
