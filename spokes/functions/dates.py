"""Calendar helpers: day labels, US week numbers and date text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def us_date(col: Column | str) -> Column:
    """MM/dd/yyyy, zero padded (07/14/2020)."""
    return F.date_format(_c(col), "MM/dd/yyyy")


def compact_date(col: Column | str) -> Column:
    """yyyyMMdd (20200714)."""
    return F.date_format(_c(col), "yyyyMMdd")


def day_suffix(day_of_month: Column) -> Column:
    """Two-digit day with its English ordinal suffix: 01st, 02nd, 11th, 23rd."""
    suffix = (
        F.when(day_of_month.isin(11, 12, 13), F.lit("th"))
        .when(day_of_month % 10 == 1, F.lit("st"))
        .when(day_of_month % 10 == 2, F.lit("nd"))
        .when(day_of_month % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(F.lpad(day_of_month.cast("string"), 2, "0"), suffix)


def us_week_of_year(d: Column) -> Column:
    """Week number with weeks starting on Sunday and 1 January in week 1.

    (day of year + weekday number of 1 January - 2) div 7 + 1, with Sunday = 1.
    """
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return ((F.dayofyear(d) + jan1_weekday - 2) / 7).cast("int") + 1
