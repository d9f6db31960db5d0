"""What cameras did over time: sightings of one item, and hours in which nothing was detected.

Before detections of a busy camera meet in one group, they are reduced to cells of time inside
every task, so the rows of that group grow with the time it ran and not with how much it saw.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.columns import MS_PER_HOUR
from sightrank.operators.dedup import each_part

#: Detections of an item further apart than this, in milliseconds, are different sightings.
SIGHTING_GAP_MS = 30 * 60_000
CAMERA = (S.LOC_ID, S.CAMERA_ID)


def item_sightings(survivors: DataFrame | Sequence[DataFrame], gap_ms: int = SIGHTING_GAP_MS) -> DataFrame:
    """Join each camera's detections of one item into sightings with start, end and count.

    A detection at most ``gap_ms`` after the one before belongs to the same sighting, which
    may thus last far longer. Takes deduplicated detections, also in parts that have no camera
    in common; a null item is an ordinary one.
    """
    in_order = Window.partitionBy(*CAMERA, S.ITEM).orderBy("first")

    def joined(runs: DataFrame) -> DataFrame:
        """Sightings of runs of detections; each is told by its last run, all in one sort."""
        begins = F.coalesce(F.col("first") - F.lag("last").over(in_order) > int(gap_ms), F.lit(True))
        ends = F.coalesce(F.lead("first").over(in_order) - F.col("last") > int(gap_ms), F.lit(True))
        last_runs = (
            runs.withColumn("begin", F.when(begins, F.col("first")))
            .withColumn("ends", ends)
            .withColumn("first_detected", F.max("begin").over(in_order))
            .withColumn("counted", F.sum("detections").over(in_order))
            .where("ends")
        )
        before = F.coalesce(F.lag("counted").over(in_order), F.lit(0))
        return last_runs.select(
            *CAMERA, S.ITEM, "first_detected", F.col("last").alias("last_detected"), (F.col("counted") - before).alias("detection_count")
        )

    def by_cell(part: DataFrame) -> DataFrame:
        # Detections within one cell lie at most the gap apart, so a cell never spans two sightings.
        cell = F.floor(F.col(S.TIME) / F.lit(int(gap_ms) + 1))
        return joined(
            part.groupBy(*CAMERA, S.ITEM, cell.alias("cell"))
            .agg(F.min(S.TIME).alias("first"), F.max(S.TIME).alias("last"), F.count(F.lit(1)).alias("detections"))
            .drop("cell")
        )

    def one_by_one(part: DataFrame) -> DataFrame:
        time = F.col(S.TIME)
        return joined(part.select(*CAMERA, S.ITEM, time.alias("first"), time.alias("last"), F.lit(1).alias("detections")))

    return each_part(survivors, by_cell, one_by_one)


def camera_activity_gaps(detections: DataFrame, as_of_ms: int | None = None) -> DataFrame:
    """Runs of UTC hours without a detection between a camera's first and last one.

    Takes conformed detections, copies included. Those timed 0 or below, or after
    ``as_of_ms`` (default: now), have broken clocks and are ignored. Of the other copies of
    a detection the earliest counts. Cameras that never paused have no row.
    """
    as_of_ms = int(time.time() * 1000) if as_of_ms is None else int(as_of_ms)
    hours = (
        detections.where((F.col(S.TIME) > 0) & (F.col(S.TIME) <= as_of_ms))
        .groupBy(*S.DETECTION_KEY)
        .agg(F.floor(F.min(S.TIME) / F.lit(MS_PER_HOUR)).alias("hour"))
        .select(*CAMERA, "hour")
        .distinct()
    )
    before = F.lag("hour").over(Window.partitionBy(*CAMERA).orderBy("hour"))
    return (
        hours.withColumn("before", before)
        .where("hour - before > 1")
        .select(
            *CAMERA,
            F.timestamp_millis((F.col("before") + 1) * MS_PER_HOUR).alias("gap_start"),
            F.timestamp_millis(F.col("hour") * MS_PER_HOUR).alias("gap_end"),
            (F.col("hour") - F.col("before") - 1).alias("dark_hours"),
        )
    )


ITEM_SIGHTINGS_SQL = """steps AS (
  SELECT *, timestamp_detected - LAG(timestamp_detected) OVER (
      PARTITION BY geographical_location_oid, video_camera_oid, item_name ORDER BY timestamp_detected) AS step
  FROM survivors
), numbered_steps AS (
  SELECT *, SUM(CASE WHEN step <= {gap_ms} THEN 0 ELSE 1 END) OVER (
      PARTITION BY geographical_location_oid, video_camera_oid, item_name
      ORDER BY timestamp_detected ROWS UNBOUNDED PRECEDING) AS sighting
  FROM steps
)
SELECT geographical_location_oid, video_camera_oid, item_name, MIN(timestamp_detected) AS first_detected,
       MAX(timestamp_detected) AS last_detected, COUNT(*) AS detection_count
FROM numbered_steps GROUP BY geographical_location_oid, video_camera_oid, item_name, sighting"""

CAMERA_ACTIVITY_GAPS_SQL = """hours AS (
  SELECT DISTINCT geographical_location_oid, video_camera_oid, hour FROM (
    SELECT detection_oid, geographical_location_oid, video_camera_oid, MIN(timestamp_detected) // 3600000 AS hour
    FROM conformed WHERE timestamp_detected > 0 AND timestamp_detected <= epoch_ms(now()) GROUP BY ALL)
), pairs AS (
  SELECT *, LAG(hour) OVER (PARTITION BY geographical_location_oid, video_camera_oid ORDER BY hour) AS before
  FROM hours
)
SELECT geographical_location_oid, video_camera_oid, make_timestamp((before + 1) * 3600000000) AS gap_start,
       make_timestamp(hour * 3600000000) AS gap_end, hour - before - 1 AS dark_hours
FROM pairs WHERE hour - before > 1"""
