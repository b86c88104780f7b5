"""Column expressions: JSON line parsing, masking and value conversions."""

from strata.functions.json_lines import int_field, parse, trimmed
from strata.functions.masking import mask_name, mask_phone, redact_always, redact_present
from strata.functions.values import (
    AMOUNT_TYPE,
    OPEN_END,
    TOTAL_TYPE,
    amount,
    day_text_to_date,
    day_to_date,
    reg_source_name,
    total,
)

__all__ = [
    "AMOUNT_TYPE",
    "OPEN_END",
    "TOTAL_TYPE",
    "amount",
    "day_text_to_date",
    "day_to_date",
    "int_field",
    "mask_name",
    "mask_phone",
    "parse",
    "redact_always",
    "redact_present",
    "reg_source_name",
    "total",
    "trimmed",
]
