"""Column expressions shared by the operators: orderings and UTC time buckets.

Every ordering spells out where nulls go, because Spark and other engines
disagree on the default. Strings compare by their UTF-8 bytes, which is
code-point order: case, spaces and Unicode normal form all matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sightrank import schemas as S

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def survivor_order() -> list[Column]:
    """Which copy of a detection survives: earliest time, then smallest item, null item last."""
    return [F.col(S.TIME).asc(), F.col(S.ITEM).asc_nulls_last()]


def survivor_struct(time: str = S.TIME, item: str = S.ITEM) -> Column:
    """A struct whose natural ascending order is the survivor order.

    Structs compare field by field, so min() over it picks the survivor; the
    null flag puts a null item after every real one at the same time.
    """
    return F.struct(
        F.col(time).alias("t"),
        F.col(item).isNull().alias("n"),
        F.col(item).alias("i"),
    )


def count_order(count: str = S.COUNT, item: str = S.ITEM) -> list[Column]:
    """Ranking order: larger count first, then item ascending, null item last."""
    return [F.col(count).desc(), F.col(item).asc_nulls_last()]


def utc_hour_start(time_ms: str = S.TIME) -> Column:
    """Start of the UTC hour holding an epoch-millisecond time, as a timestamp."""
    ms = F.col(time_ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(MS_PER_HOUR)))


def utc_date(time_ms: str = S.TIME) -> Column:
    """UTC calendar date of an epoch-millisecond time, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(time_ms) / F.lit(MS_PER_DAY)).cast("int"))
