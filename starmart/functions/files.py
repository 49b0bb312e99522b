"""Landed file names: routing by name and the state token encoded in the name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVIEW_MARKER = "review-"
BUSINESS_MARKER = "meta-"
ROUTED_SUFFIX = ".json.gz"


def file_name(path: Column) -> Column:
    """The text after the last '/', query string included."""
    return F.substring_index(path, "/", -1)


def is_review_file(name: Column) -> Column:
    """Review input: the name ends with '.json.gz' and contains 'review-' (case-sensitive)."""
    return name.endswith(ROUTED_SUFFIX) & name.contains(REVIEW_MARKER)


def is_business_file(name: Column) -> Column:
    """Business metadata input: the name ends with '.json.gz' and contains 'meta-' (case-sensitive)."""
    return name.endswith(ROUTED_SUFFIX) & name.contains(BUSINESS_MARKER)


def state_token(name: Column) -> Column:
    """The name up to its first '.', then after its last '-': 'meta-New-Mexico.json.gz' gives 'Mexico'."""
    return F.substring_index(F.substring_index(name, ".", 1), "-", -1)
