"""Parsing of locale-specific dates, numbers and period codes.

Every parser returns SQL NULL for text it cannot read; none raises under
ANSI mode, because each cast is guarded by a pattern and uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date text: one or two digit day and month, four digit year.
DAY_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
WHITE_SPACE = " \t\n\x0b\f\r"
# Plain number grammar: optional minus, digits, optional point and digits.
PLAIN_NUMBER = r"^-?\d+(\.\d+)?$"
# Tokens the statistics office publishes instead of a figure: not
# available, not applicable, zero by rounding and suppressed.
SUPPRESSED_FIGURE_TOKENS = ["...", "..", "-", "X"]
# Tokens that mark a missing regional output figure.
REGIONAL_MISSING_TOKENS = ["...", "-", "X"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_day_first_date(c) -> Column:
    """``d/M/yyyy`` text to a date; impossible dates and other text give null."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "d/M/yyyy"))


def _plain_number(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def parse_decimal_comma(c) -> Column:
    """Number text that may use a decimal comma (``4,5``) to a double.

    Every comma becomes a point, so grouped text like ``1.234,56`` is null.
    """
    return _plain_number(F.translate(strip_space(c), ",", "."))


def parse_grouped_number(c, tokens=REGIONAL_MISSING_TOKENS) -> Column:
    """Text with thousands points and a decimal comma (``1.234,56``) to a double.

    Whole-cell missing tokens are tested before the points are removed.
    """
    text = strip_space(c)
    cleaned = F.translate(F.regexp_replace(text, r"\.", ""), ",", ".")
    return F.when(~text.isin(list(tokens)), _plain_number(cleaned))


def parse_decimal_point(c, tokens=SUPPRESSED_FIGURE_TOKENS) -> Column:
    """Number text with a decimal point; suppression tokens give null."""
    text = strip_space(c)
    return F.when(~text.isin(list(tokens)), _plain_number(text))


def period_code_to_date(code, frequency) -> Column:
    """Six-digit ``YYYYNN`` code to the first day of its period.

    For a quarterly frequency (``trimestral``) NN is the quarter, otherwise
    the month. Anything else is null.
    """
    text = _col(code)
    frequency = _col(frequency)
    year = F.substring(text, 1, 4)
    nn = F.substring(text, 5, 2).try_cast("int")
    quarterly = frequency == F.lit("trimestral")
    month = F.when(quarterly & nn.between(1, 4), nn * 3 - 2).when(
        ~quarterly & nn.between(1, 12), nn
    )
    return F.when(
        text.rlike(r"^\d{6}$") & month.isNotNull(),
        F.try_to_date(F.concat_ws("-", year, month.cast("string"), F.lit("1")), "yyyy-M-d"),
    )
