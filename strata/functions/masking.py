"""Masks applied to personal fields before anything is written.

Lengths and positions count Unicode code points, as Spark string functions do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement texts: the name suffix, the phone middle and the full redaction.
NAME_SUFFIX = "xx"
PHONE_MIDDLE = "*****"
REDACTED = "******"


def mask_name(name: Column) -> Column:
    """First character then 'xx'; NULL when the name is missing or empty."""
    return F.when(F.length(name) >= 1, F.concat(F.substring(name, 1, 1), F.lit(NAME_SUFFIX)))


def mask_phone(phone: Column) -> Column:
    """Characters 1-3, five stars, characters 8-11; NULL when shorter than 11 characters."""
    return F.when(
        F.length(phone) >= 11,
        F.concat(F.substring(phone, 1, 3), F.lit(PHONE_MIDDLE), F.substring(phone, 8, 4)),
    )


def redact_always() -> Column:
    """Six stars whatever the input (used for passwords, which are never read)."""
    return F.lit(REDACTED)


def redact_present(value: Column) -> Column:
    """Six stars where a value is present; NULL stays NULL."""
    return F.when(value.isNotNull(), F.lit(REDACTED))
