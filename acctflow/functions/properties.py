"""Conversions from warehouse values to CRM property values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_to_string(flag: Column | str) -> Column:
    """'true' when the flag is true, else 'false'; NULL gives 'false'."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.when(c, F.lit("true")).otherwise(F.lit("false"))


def as_text(c: Column | str) -> Column:
    """A value as text for reject and audit reports; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")
