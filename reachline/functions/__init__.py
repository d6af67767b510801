"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from reachline.functions.contacts import email_norm, phone_delivery, phone_digits
from reachline.functions.parse import (
    DATE_PATTERNS, accepted_key, local_date, parse_bool, parse_date_any, to_double_loose, utc_date,
    whole_positive_int,
)
from reachline.functions.text import blank_to_null, collapse_spaces, is_blank, norm_lower, strip, title_case

__all__ = [
    "DATE_PATTERNS", "accepted_key", "blank_to_null", "collapse_spaces", "email_norm", "is_blank", "local_date",
    "norm_lower", "parse_bool", "parse_date_any", "phone_delivery", "phone_digits", "strip", "title_case",
    "to_double_loose", "utc_date", "whole_positive_int",
]
