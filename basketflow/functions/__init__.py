"""Column expressions built only from Spark built-ins (no Python UDFs)."""

from basketflow.functions.text import strip_ctl, fold_spaces_lower
from basketflow.functions.ipv4 import (
    buyer_address,
    ipv4_canonical,
    ipv4_kind,
    ipv4_number,
)
from basketflow.functions.dates import day_first_timestamp, dateval_text, dateval_date
from basketflow.functions.money import exact_sum, to_cents

__all__ = [
    "strip_ctl",
    "fold_spaces_lower",
    "buyer_address",
    "ipv4_canonical",
    "ipv4_kind",
    "ipv4_number",
    "day_first_timestamp",
    "dateval_text",
    "dateval_date",
    "exact_sum",
    "to_cents",
]
