"""Synthetic detections and locations, generated in parallel from ``spark.range``.

The layout is that of the classic volume test of the ranking job: location
``n`` (1..N) has id ``100000 + n`` and name ``Location_<n>``; its detection
``i`` (1..M) comes from camera ``id * 1000 + i % cameras``, has detection id
``id * 1000000 + i``, item ``Item_<i % items + 1>`` and time ``base + i``
seconds. Every row is computed from its position, so each task generates
its own slice and nothing passes through the driver. The data has no
duplicates and every item ties, so it measures volume, not dedup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank import schemas as S

# Constants of the classic volume layout.
LOCATION_ID_BASE = 100_000
CAMERA_ID_FACTOR = 1_000
DETECTION_ID_FACTOR = 1_000_000


def generate_locations(spark: SparkSession, locations: int, partitions: int | None = None) -> DataFrame:
    """``locations`` rows: id ``100000 + n`` and name ``Location_<n>`` for n in 1..locations."""
    n = F.col("id")
    return spark.range(1, locations + 1, numPartitions=partitions).select(
        (F.lit(LOCATION_ID_BASE) + n).cast("bigint").alias(S.LOC_ID),
        F.concat(F.lit("Location_"), n.cast("string")).alias(S.LOC_NAME),
    )


def generate_detections(
    spark: SparkSession,
    locations: int,
    per_location: int = 500,
    cameras: int = 200,
    items: int = 20,
    base_time_ms: int = 1_717_000_000_000,
    partitions: int | None = None,
) -> DataFrame:
    """``locations * per_location`` detections in the classic volume layout."""
    row = F.col("id")
    n = F.expr(f"id div {int(per_location)}") + 1
    i = F.pmod(row, F.lit(per_location)) + 1
    loc = (F.lit(LOCATION_ID_BASE) + n).cast("bigint")
    return spark.range(0, locations * per_location, numPartitions=partitions).select(
        loc.alias(S.LOC_ID),
        (loc * CAMERA_ID_FACTOR + F.pmod(i, F.lit(cameras))).cast("bigint").alias(S.CAMERA_ID),
        (loc * DETECTION_ID_FACTOR + i).cast("bigint").alias(S.DETECTION_ID),
        F.concat(F.lit("Item_"), (F.pmod(i, F.lit(items)) + 1).cast("string")).alias(S.ITEM),
        (F.lit(base_time_ms) + i * 1000).cast("bigint").alias(S.TIME),
    )
