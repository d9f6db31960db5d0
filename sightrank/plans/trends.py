"""How counts develop: weekly rankings, hours with unusually many detections, and a forecast.

All start from deduplicated detections and count them per location id and period before the
names are looked up, so what moves grows with the periods and not with the detections.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.columns import MS_PER_DAY, MS_PER_HOUR
from sightrank.operators.ranking import count_by_name, rank_items, top_items
from sightrank.session import stored_once

HOURS_PER_WEEK = 168
#: Weeks before the forecast that it learns from.
WEEKS = 3


def top_items_per_location_weekly(survivors: DataFrame, names: DataFrame, top_x: int = 5) -> DataFrame:
    """The ``top_x`` items of every location name for each ISO week of detection time, in UTC.

    ``week_start`` is the week's Monday. Weeks that the data covers only in part are ranked too.
    """
    day = F.floor(F.col(S.TIME) / F.lit(MS_PER_DAY))
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))
    counts = count_by_name(survivors, names, (monday.alias("week_start"), S.ITEM))
    ranked = rank_items(counts, group=(S.LOC_NAME, "week_start"))
    return top_items(ranked, top_x).select(S.LOC_NAME, "week_start", S.RANK, S.ITEM, S.COUNT)


def item_surges(
    survivors: DataFrame, names: DataFrame, threshold: float = 3.0, as_of_ms: int | None = None
) -> DataFrame:
    """Hours in which an item turned up at a location far more often than usual at that time of day.

    Usual is the mean over all other days of the period, days without the item included. The
    score is the excess over it, divided by the root of one more than it. Detections timed 0
    or below, or after ``as_of_ms`` (default: now), have broken clocks and are ignored. A
    period of one day has nothing to compare with and gives no rows.
    """
    as_of_ms = int(time.time() * 1000) if as_of_ms is None else int(as_of_ms)
    hour = F.floor(F.col(S.TIME) / F.lit(MS_PER_HOUR)).alias("hour")
    timed = survivors.where((F.col(S.TIME) > 0) & (F.col(S.TIME) <= as_of_ms))
    counts = stored_once(count_by_name(timed, names, (hour, S.ITEM)), "hourly-counts")
    first, last = counts.agg(F.min("hour"), F.max("hour")).first()
    other_days = (last or 0) // 24 - (first or 0) // 24
    same_time = Window.partitionBy(S.LOC_NAME, S.ITEM, F.pmod("hour", F.lit(24)))
    return (
        counts.withColumn("usual_count", F.try_divide(F.sum(S.COUNT).over(same_time) - F.col(S.COUNT), F.lit(other_days)))
        .withColumn("score", (F.col(S.COUNT) - F.col("usual_count")) / F.sqrt(F.col("usual_count") + 1))
        .where(F.col("score") >= float(threshold))
        .select(
            S.LOC_NAME,
            S.ITEM,
            F.timestamp_millis(F.col("hour") * MS_PER_HOUR).alias("window_start"),
            S.COUNT,
            "usual_count",
            "score",
        )
    )


def forecast_hourly_detections(survivors: DataFrame, names: DataFrame, start_ms: int) -> DataFrame:
    """Forecast each location's detections for every hour of the week from ``start_ms``, next to what happened.

    The forecast is the location's mean for that hour of the day over the three weeks before,
    times a factor for the day of the week. Three weeks tell little about weekdays, so the
    factor counts only as far as weekdays differ more from each other than the same weekday
    does from week to week. Later detections never influence it. ``start_ms`` must be the
    start of an hour. Locations without a detection in the three weeks have no rows.
    """
    hours = F.floor((F.col(S.TIME) - F.lit(int(start_ms))) / F.lit(MS_PER_HOUR))
    near = survivors.where(
        (F.col(S.TIME) >= int(start_ms) - WEEKS * 7 * MS_PER_DAY) & (F.col(S.TIME) < int(start_ms) + 7 * MS_PER_DAY)
    )
    counts = stored_once(count_by_name(near, names, (hours.alias("hour"),), "n"), "hours-of-locations")
    slot = F.pmod("hour", F.lit(HOURS_PER_WEEK)).cast("int").alias("slot")
    week = F.floor(F.col("hour") / HOURS_PER_WEEK).cast("int").alias("week")
    every_hour = counts.select(S.LOC_NAME).distinct().select(
        S.LOC_NAME, F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("slot"), F.lit(0).alias("week"), F.lit(0).alias("n")
    )
    past = [f"week_{i}" for i in range(1, WEEKS + 1)]

    def counted(which: int):
        return F.sum(F.when(F.col("week") == which, F.col("n")).otherwise(0))

    # A location has 168 rows from here on, so one shuffle by name serves all windows.
    grid = (
        counts.select(S.LOC_NAME, slot, week, "n")
        .unionByName(every_hour)
        .repartition(S.LOC_NAME)
        .groupBy(S.LOC_NAME, "slot")
        .agg(counted(0).alias("actual_count"), *(counted(-i).alias(name) for i, name in enumerate(past, 1)))
        .withColumn("day", F.floor(F.col("slot") / 24))
    )
    of_name, of_day = Window.partitionBy(S.LOC_NAME), Window.partitionBy(S.LOC_NAME, "day")
    of_time = Window.partitionBy(S.LOC_NAME, F.pmod("slot", F.lit(24)))
    for name in past:
        grid = grid.withColumn(f"day_{name}", F.sum(name).over(of_day).cast("double"))
    days = [F.col(f"day_{name}") for name in past]
    grid = grid.withColumn("weekday", sum(days, F.lit(0.0))).withColumn("usual", F.sum(sum(map(F.col, past), F.lit(0))).over(of_time) / (7 * WEEKS))
    # Sums over the 168 hours hold every day 24 times.
    total = F.sum("weekday").over(of_name) / 24
    squares = F.sum(sum((d * d for d in days), F.lit(0.0))).over(of_name) / 24
    weekdays = F.sum(F.col("weekday") * F.col("weekday")).over(of_name) / 24 / WEEKS
    grid = grid.select("*", total.alias("total"), squares.alias("squares"), weekdays.alias("weekdays")).where("total > 0")
    between = (F.col("weekdays") - F.col("total") * F.col("total") / (7 * WEEKS)) / 6
    within = (F.col("squares") - F.col("weekdays")) / (7 * (WEEKS - 1))
    trust = F.when(between > within, 1 - within / between).otherwise(0.0)
    factor = 1 + trust * (7 * F.col("weekday") / F.col("total") - 1)
    return grid.select(
        S.LOC_NAME,
        F.timestamp_millis(F.lit(int(start_ms)) + F.col("slot") * F.lit(MS_PER_HOUR)).alias("window_start"),
        "actual_count",
        F.greatest(F.col("usual") * factor, F.lit(0.0)).alias("predicted_count"),
    )


TOP_ITEMS_PER_LOCATION_WEEKLY_SQL = """per_week AS (
  SELECT geographical_location, CAST(date_trunc('week', make_timestamp(timestamp_detected * 1000)) AS DATE) AS week_start,
         item_name, COUNT(*) AS item_count
  FROM located GROUP BY ALL
)
SELECT * FROM (
  SELECT geographical_location, week_start, CAST(ROW_NUMBER() OVER (
      PARTITION BY geographical_location, week_start ORDER BY item_count DESC, item_name NULLS LAST) AS INTEGER) AS item_rank,
    item_name, item_count FROM per_week)
WHERE item_rank <= {top_x}"""

ITEM_SURGES_SQL = """timed AS (
  SELECT geographical_location AS name, item_name AS item, timestamp_detected // 3600000 AS hour
  FROM located WHERE timestamp_detected > 0 AND timestamp_detected <= epoch_ms(now())
), hours AS (SELECT name, item, hour, COUNT(*) AS n FROM timed GROUP BY ALL),
days AS (SELECT MAX(hour // 24) - MIN(hour // 24) AS others FROM timed),
usual AS (
  SELECT a.name, a.item, a.hour, a.n, (
      SELECT COALESCE(SUM(b.n), 0) FROM hours b WHERE a.name IS NOT DISTINCT FROM b.name
        AND a.item IS NOT DISTINCT FROM b.item AND a.hour % 24 = b.hour % 24 AND a.hour <> b.hour
    )::DOUBLE / NULLIF(others, 0) AS usual
  FROM hours a, days
)
SELECT name AS geographical_location, item AS item_name, make_timestamp(hour * 3600000000) AS window_start,
       n AS item_count, usual AS usual_count, (n - usual) / SQRT(usual + 1) AS score
FROM usual WHERE (n - usual) / SQRT(usual + 1) >= {threshold}"""
