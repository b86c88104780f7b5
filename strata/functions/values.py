"""Small value conversions shared by the layers: channels, money, load days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign-up channel codes and their names; anything else is OTHER_CHANNEL.
REG_SOURCE_NAMES = {"1": "PC", "2": "Mobile", "3": "App", "4": "WeChat"}
OTHER_CHANNEL = "other"

# One payment's amount type, and the type of every total.
AMOUNT_TYPE = "decimal(10,4)"
TOTAL_TYPE = "decimal(20,4)"

# End of the open version in the payment history.
OPEN_END = "9999-12-31"


def reg_source_name(code: Column) -> Column:
    """Decode a sign-up channel code given as text (a JSON number arrives as its text)."""
    out = F.lit(OTHER_CHANNEL)
    for key, name in reversed(list(REG_SOURCE_NAMES.items())):
        out = F.when(code == key, F.lit(name)).otherwise(out)
    return F.coalesce(out, F.lit(OTHER_CHANNEL))


def amount(text: Column, amount_type: str = AMOUNT_TYPE) -> Column:
    """Money text to an exact decimal; malformed text or an overflow gives NULL."""
    return text.try_cast(amount_type)


def total(c: Column) -> Column:
    """Sum of amounts as the total type."""
    return F.sum(c).cast(TOTAL_TYPE)


def day_to_date(day: Column) -> Column:
    """A load day `yyyyMMdd` as `yyyy-MM-dd` text."""
    return F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2))


def day_text_to_date(day: str) -> str:
    """The same conversion for a literal day argument."""
    return f"{day[0:4]}-{day[4:6]}-{day[6:8]}"
