"""Calendar dimension: one row per day of each requested year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.dates import day_suffix, us_week_of_year

CALENDAR_COLUMNS = [
    "sk_date", "key_date", "date", "calendar_day", "calendar_month", "calendar_quarter", "calendar_year",
    "day_name_long", "day_name_short", "day_number_of_week", "day_number_of_year", "day_suffix",
    "fiscal_week", "fiscal_period", "fiscal_quarter", "fiscal_year", "fiscal_year_period",
]


def calendar_days(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Explode each year into its days and derive the calendar attributes.

    ``sequence`` generates the days inside each row, so there is no recursion
    and no driver-side loop; the work is spread over the years.
    """
    y = F.col(year_col).cast("int")
    days = years.select(F.explode(F.sequence(F.make_date(y, F.lit(1), F.lit(1)), F.make_date(y, F.lit(12), F.lit(31)))).alias("d"))
    d = F.col("d")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("sk_date"),
        d.alias("key_date"),
        d.alias("date"),
        F.dayofmonth(d).alias("calendar_day"),
        F.month(d).alias("calendar_month"),
        F.quarter(d).alias("calendar_quarter"),
        F.year(d).alias("calendar_year"),
        F.date_format(d, "EEEE").alias("day_name_long"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.dayofweek(d).alias("day_number_of_week"),
        F.dayofyear(d).alias("day_number_of_year"),
        day_suffix(F.dayofmonth(d)).alias("day_suffix"),
        us_week_of_year(d).alias("fiscal_week"),
        F.month(d).alias("fiscal_period"),
        F.quarter(d).alias("fiscal_quarter"),
        F.year(d).alias("fiscal_year"),
        F.date_format(d, "yyyyMM").alias("fiscal_year_period"),
    )


def extend_calendar(target: DataFrame | None, years: DataFrame, year_col: str = "year") -> DataFrame:
    """Rows for the requested years that the target dimension does not hold yet."""
    wanted = years.select(F.col(year_col).cast("int").alias("year")).distinct()
    if target is not None:
        wanted = wanted.join(target.select(F.col("calendar_year").alias("year")).distinct(), "year", "left_anti")
    return calendar_days(wanted)
