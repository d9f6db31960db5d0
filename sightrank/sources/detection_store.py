"""A clean store of detections divided by UTC day, beside the rows that didn't make it.

Both tables lie in one folder that is replaced as a whole, so readers see either the earlier
load or the new one. Loading the same delivery again gives the same store.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.columns import utc_date
from sightrank.operators.dedup import dedup_detections
from sightrank.operators.lookup import drop_unknown_locations, join_spreading_hot_keys, location_ids
from sightrank.sources.publish import publish_folder, stored_path

#: Equal rows that one task writes out at a time, so that a row sent very often spreads over tasks.
COPIES_PER_PART = 1_000_000
STORED, DUPLICATE, UNKNOWN = "stored", "duplicate", "unknown location"


def _day(as_of_ms: int) -> Column:
    believable = (F.col(S.TIME) > 0) & (F.col(S.TIME) <= as_of_ms)
    return F.when(believable, utc_date()).alias("day")


def set_aside(
    detections: DataFrame, survivors: DataFrame, locations: DataFrame, copies_per_part: int | None = None
) -> DataFrame:
    """The rows of ``detections`` that are left after taking each survivor out once, with the reason.

    Equal rows are counted instead of moved, and written out again at the end, so neither a
    detection nor a row that was sent very often gathers in one task.
    """
    size = copies_per_part or COPIES_PER_PART
    left = (
        detections.select(*S.DETECTION_COLUMNS, F.lit(1).alias("n"))
        .unionByName(survivors.select(*S.DETECTION_COLUMNS, F.lit(-1).alias("n")))
        .groupBy(*S.DETECTION_COLUMNS)
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
    )
    known = location_ids(locations).withColumn("known", F.lit(True))
    reasoned = join_spreading_hot_keys(left, known, S.LOC_ID, "left", counted=detections)
    first_of_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(size).cast("long")))
    return (
        reasoned.withColumn("first", first_of_part)
        .repartition(*S.DETECTION_COLUMNS, "first")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("n") - F.col("first"), F.lit(size)))))
        .select(*S.DETECTION_COLUMNS, F.when(F.col("known"), DUPLICATE).otherwise(UNKNOWN).alias("outcome"))
    )


def load(detections: DataFrame, locations: DataFrame, path: str, as_of_ms: int | None = None) -> None:
    """Sort conformed detections into the store at ``path``, replacing what an earlier load left there.

    ``stored`` holds one row per detection of a known location, ``set_aside`` every other
    row with its outcome: a further copy, or an unknown location. Days are null where the clock is
    broken: at times of 0 or below, and after ``as_of_ms`` (default: now).
    """
    day = _day(int(time.time() * 1000) if as_of_ms is None else int(as_of_ms))
    spark = detections.sparkSession

    def write(folder: str) -> None:
        kept = drop_unknown_locations(dedup_detections(detections), locations, counted=detections)
        # Rebalancing gives each day as many files as it needs, a busy one several.
        kept.select(*S.DETECTION_COLUMNS, day).hint("rebalance", "day").write.partitionBy("day").parquet(f"{folder}/stored")
        kept = spark.read.schema(S.DETECTIONS).parquet(f"{folder}/stored")
        set_aside(detections, kept, locations).withColumn("day", day).write.parquet(f"{folder}/set_aside")

    publish_folder(spark, path, write)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The clean detections with their day; a filter on ``day`` reads only the folders of those days."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.DETECTIONS.fields)
    return spark.read.schema(f"{columns}, day date").parquet(f"{stored_path(spark, path) or path}/stored")


def read_set_aside(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the load kept out of the store, with their day and outcome."""
    return spark.read.parquet(f"{stored_path(spark, path) or path}/set_aside").select(*S.DETECTION_COLUMNS, "day", "outcome")


LOAD_DETECTION_STORE_SQL = """copies AS (
  SELECT *, geographical_location_oid IN (SELECT geographical_location_oid FROM locs) AS known,
         ROW_NUMBER() OVER (PARTITION BY detection_oid, video_camera_oid, geographical_location_oid
                            ORDER BY timestamp_detected, item_name NULLS LAST) AS copy_no
  FROM conformed
)
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
       CASE WHEN timestamp_detected > 0 AND timestamp_detected <= epoch_ms(now())
            THEN CAST(make_timestamp(timestamp_detected * 1000) AS DATE) END AS day,
       CASE WHEN NOT known THEN 'unknown location' WHEN copy_no = 1 THEN 'stored' ELSE 'duplicate' END AS outcome
FROM copies"""
