"""Calendar and fiscal attributes of a date, as built-in column expressions.

The fiscal year starts on 1 November: November is fiscal month 1 and November and
December belong to the next fiscal year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FISCAL_START_MONTH = 11


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fiscal_year(date, start_month: int = FISCAL_START_MONTH) -> Column:
    d = _c(date)
    return (F.year(d) + F.when(F.month(d) >= start_month, 1).otherwise(0)).cast("int")


def fiscal_month(date, start_month: int = FISCAL_START_MONTH) -> Column:
    return (F.pmod(F.month(_c(date)) - F.lit(start_month), F.lit(12)) + 1).cast("int")


def calendar_columns(date) -> list[Column]:
    """Day of month (number and text), month name, short month, month, year, labels, ISO week."""
    d = _c(date)
    return [
        F.dayofmonth(d).cast("int").alias("day_number"),
        F.dayofmonth(d).cast("string").alias("day"),
        F.date_format(d, "MMMM").alias("month"),
        F.date_format(d, "MMM").alias("short_month"),
        F.month(d).cast("int").alias("calendar_month_number"),
        F.concat(F.lit("CY"), F.year(d).cast("string"), F.lit("-"), F.date_format(d, "MMM")).alias(
            "calendar_month_label"
        ),
        F.year(d).cast("int").alias("calendar_year"),
        F.concat(F.lit("CY"), F.year(d).cast("string")).alias("calendar_year_label"),
    ]


def fiscal_columns(date, start_month: int = FISCAL_START_MONTH) -> list[Column]:
    d = _c(date)
    fy = fiscal_year(d, start_month)
    return [
        fiscal_month(d, start_month).alias("fiscal_month_number"),
        F.concat(F.lit("FY"), fy.cast("string"), F.lit("-"), F.date_format(d, "MMM")).alias("fiscal_month_label"),
        fy.alias("fiscal_year"),
        F.concat(F.lit("FY"), fy.cast("string")).alias("fiscal_year_label"),
    ]


def iso_week(date) -> Column:
    return F.weekofyear(_c(date)).cast("int").alias("iso_week_number")


def month_start(date) -> Column:
    return F.trunc(_c(date), "month")
