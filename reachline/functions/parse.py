"""Parsing of dirty text: booleans, numbers, dates and customer keys."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from reachline.functions.text import _col, strip

# Date layouts tried in order; the first that fits the whole text wins.
# Each entry: (shape the text must have, Spark datetime pattern).
DATE_PATTERNS = [
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "y-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "y/d/M"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "y/M/d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "d/M/y"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/y"),
    (r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$", "y-M-d H:m:s"),
]

TRUE_WORDS = ("true", "1", "yes", "t", "y")
FALSE_WORDS = ("false", "0", "no", "f", "n")


def parse_date_any(c, patterns=DATE_PATTERNS) -> Column:
    """Read stripped text as a date with the first pattern that fits; NULL otherwise."""
    s = strip(c)
    tries = []
    for shape, pattern in patterns:
        if "H" in pattern:
            parsed = F.to_date(F.try_to_timestamp(s, F.lit(pattern)))
        else:
            parsed = F.to_date(F.try_to_timestamp(s, F.lit(pattern)))
        tries.append(F.when(s.rlike(shape), parsed))
    return F.coalesce(*tries)


def parse_bool(c, true_words=TRUE_WORDS, false_words=FALSE_WORDS) -> Column:
    """Lower-cased, stripped text as a boolean; anything else is NULL."""
    s = F.lower(strip(_col(c).cast("string")))
    return F.when(s.isin(*true_words), F.lit(True)).when(s.isin(*false_words), F.lit(False))


def to_double_loose(c, remove: str = r"[,\s]") -> Column:
    """Text to double after removing thousands separators and spaces; NULL if unreadable."""
    return F.regexp_replace(_col(c), remove, "").try_cast("double")


def whole_positive_int(c) -> Column:
    """Stripped text of digits only, with value above 0, as a bigint; else NULL."""
    s = strip(c)
    v = s.try_cast("bigint")
    return F.when(s.rlike(r"^[0-9]+$") & (v > 0), v)


def accepted_key(c) -> Column:
    """Stripped customer key; NULL when missing, empty or '0' (a rejected record)."""
    s = strip(c)
    return F.when(s.isNotNull() & (s != "") & (s != "0"), s)


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC (the session zone is UTC)."""
    return F.to_date(_col(c))


def local_date(c, zone: str) -> Column:
    """Calendar date of a timestamp in a named zone."""
    return F.to_date(F.from_utc_timestamp(_col(c), zone))
