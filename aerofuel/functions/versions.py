"""Ordering of dotted version strings ("1.10.0" is newer than "1.9.0")."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def version_key(version: Column) -> Column:
    """array<bigint> of the dotted parts, compared element by element.

    Arrays compare lexicographically in Spark, so a shorter prefix sorts first
    ("1.2" < "1.2.0").  Non-numeric parts become null and sort lowest.
    """
    return F.transform(F.split(version, r"\."), lambda p: p.try_cast("bigint"))
