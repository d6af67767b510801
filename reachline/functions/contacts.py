"""Contact keys: normalised email and phone, and the phone delivery form."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from reachline.functions.text import _col, norm_lower


def email_norm(c) -> Column:
    """Join key for email: stripped, lower-cased, NULL when blank."""
    return norm_lower(c)


def phone_digits(c) -> Column:
    """Join key for phone: only the ASCII digits, NULL when there are none."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(d != "", d)


def phone_delivery(c) -> Column:
    """Delivery form: '+' and the digits, with country code 1 added to ten-digit numbers."""
    d = phone_digits(c)
    return F.when(d.isNotNull(),
                  F.when(F.length(d) == 10, F.concat(F.lit("+1"), d)).otherwise(F.concat(F.lit("+"), d)))
