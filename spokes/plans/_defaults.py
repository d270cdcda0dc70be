"""Data-derived defaults for name parameters.

Reports that look up a product, city, vendor or subcategory by name accept the
name as a parameter. When it is omitted, the most common value is used, so a
report run without arguments still shows what it does on any data set.
Resolving it runs one small aggregate and returns a single string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.functions.text import loose_key


def most_common(df: DataFrame, col: str, loose: bool = True, weight: str | None = None) -> str | None:
    """The most frequent value of ``col`` (by its loose key when ``loose``); ties go to the smallest.

    With a ``weight`` column, a row counts as often as that says.
    """
    key = loose_key(col) if loose else F.col(col)
    row = (
        df.filter(F.col(col).isNotNull())
        .groupBy(key.alias("k"))
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n"))
        .orderBy(F.col("n").desc(), "k")
        .select("k")
        .first()
    )
    return row[0] if row else None
