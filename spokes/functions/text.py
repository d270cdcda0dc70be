"""Text comparison and rewriting helpers.

The order system's names carry odd case and trailing spaces. Lookups by a name
given by a user compare ``rtrim(lower(x))`` on both sides; grouping keeps the
stored text unless a report says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def loose_key(col: Column | str) -> Column:
    """Lower case without trailing spaces: the key for case-blind name matches."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rtrim(F.lower(c))


def loose_value(value: str) -> str:
    """The Python side of ``loose_key`` for a literal parameter."""
    return value.rstrip(" ").lower()


def loose_equals(col: Column | str, value: str) -> Column:
    return loose_key(col) == F.lit(loose_value(value))


def loose_in(col: Column | str, values: Iterable[str]) -> Column:
    return loose_key(col).isin([loose_value(v) for v in values])


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def capitalize_first(col: Column | str) -> Column:
    """First character upper case, the rest lower case, by characters.

    ``initcap`` would also raise letters after inner spaces and hyphens, which
    the name rules keep lower.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def byte_length(col: Column | str) -> Column:
    """Length in UTF-8 bytes."""
    c = F.col(col) if isinstance(col, str) else col
    return F.octet_length(c)
