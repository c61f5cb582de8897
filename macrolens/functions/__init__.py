"""Column expressions shared by the jobs. All run inside the JVM except
``fold_text``, which uses an Arrow-batched function for Unicode decomposition."""

from macrolens.functions.parsing import (
    parse_day_first_date,
    parse_decimal_comma,
    parse_decimal_point,
    parse_grouped_number,
    period_code_to_date,
    strip_space,
)
from macrolens.functions.text import fold_text, fold_label
from macrolens.functions.time import month_add, utc_date, utc_month

__all__ = [
    "fold_label",
    "fold_text",
    "month_add",
    "parse_day_first_date",
    "parse_decimal_comma",
    "parse_decimal_point",
    "parse_grouped_number",
    "period_code_to_date",
    "strip_space",
    "utc_date",
    "utc_month",
]
