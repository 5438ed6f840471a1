"""Expressions on raw tenant keys.

A tenant key is a raw string: a slug, an e-mail address, an e-mail address in
double quotes, or a long name.  Keys are equal only when byte for byte equal;
these helpers never trim or fold case unless their name says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL LIKE pattern of default tenants.  '_' is a wildcard, so the pattern drops
# any key ending in "default" with at least one character before it.
DEFAULT_TENANT_PATTERN = "%_default"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(key: Column | str) -> Column:
    """Remove every double quote from the key."""
    return F.replace(_col(key), F.lit('"'), F.lit(""))


def email_domain(key: Column | str) -> Column:
    """Text after the first '@' up to the next '@' or the end, quotes removed; '' without '@'."""
    return F.split_part(strip_quotes(key), F.lit("@"), F.lit(2))


def is_default_tenant(key: Column | str, pattern: str = DEFAULT_TENANT_PATTERN) -> Column:
    """True when the key matches the (case-sensitive) LIKE pattern of default tenants."""
    return _col(key).like(pattern)


def normal_key(key: Column | str) -> Column:
    """Quotes removed, outer white space stripped, lower-cased: for spotting near misses only."""
    return F.lower(F.regexp_replace(strip_quotes(key), r"^\s+|\s+$", ""))
