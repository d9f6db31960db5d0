"""Rankings and counts cut along other axes: overall, per camera, per day, per hour.

Each report starts from the deduplicated detections and, where it needs the
location name, counts per location id before the lookup (see
``operators.ranking.count_by_name``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.columns import count_order, utc_date, utc_hour_start
from sightrank.operators.lookup import location_ids
from sightrank.operators.ranking import count_by_name, count_rows, rank_items, top_items


def top_items_overall(survivors: DataFrame, locations: DataFrame, top_x: int = 10) -> DataFrame:
    """The ``top_x`` items over all known locations together, with rank and count.

    Counts per (location id, item) first, keeps ids present in the location
    table, then sums per item. The global cut is a top-k (each partition
    keeps ``top_x`` rows), so only ``top_x`` rows per partition reach the
    single task that numbers them.
    """
    per_id = count_rows(survivors, (S.LOC_ID, S.ITEM))
    known = per_id.join(location_ids(locations), S.LOC_ID, "left_semi")
    per_item = known.groupBy(S.ITEM).agg(F.sum(S.COUNT).cast("bigint").alias(S.COUNT))
    top = per_item.orderBy(*count_order()).limit(max(int(top_x), 0))
    w = Window.orderBy(*count_order())
    return top.select(
        F.row_number().over(w).alias(S.RANK), F.col(S.ITEM), F.col(S.COUNT)
    )


def top_items_per_camera(survivors: DataFrame, top_x: int = 5) -> DataFrame:
    """The ``top_x`` items of every camera, a camera being (location id, camera id)."""
    camera = (S.LOC_ID, S.CAMERA_ID)
    ranked = rank_items(count_rows(survivors, (*camera, S.ITEM)), group=camera)
    return top_items(ranked, top_x).select(*camera, S.RANK, S.ITEM, S.COUNT)


def top_items_per_location_daily(
    survivors: DataFrame, names: DataFrame, top_x: int = 5
) -> DataFrame:
    """The ``top_x`` items of every location name for each UTC day of detection time."""
    day = utc_date().alias("detection_date")
    counts = count_by_name(survivors, names, (day, S.ITEM))
    ranked = rank_items(counts, group=(S.LOC_NAME, "detection_date"))
    return top_items(ranked, top_x).select(
        S.LOC_NAME, "detection_date", S.RANK, S.ITEM, S.COUNT
    )


def hourly_item_counts(survivors: DataFrame, names: DataFrame) -> DataFrame:
    """Detections per location name, UTC hour (window_start) and item."""
    hour = utc_hour_start().alias("window_start")
    return count_by_name(survivors, names, (hour, S.ITEM)).select(
        S.LOC_NAME, "window_start", S.ITEM, S.COUNT
    )


def detection_counts_per_location(survivors: DataFrame, names: DataFrame) -> DataFrame:
    """Per location name: deduplicated detections, distinct cameras and distinct items.

    A camera is a (location id, camera id) pair; a null item counts as one kind.
    """
    per_id = count_rows(survivors, (S.LOC_ID, S.CAMERA_ID, S.ITEM))
    named = per_id.join(names, S.LOC_ID, "inner")
    return named.groupBy(S.LOC_NAME).agg(
        F.sum(S.COUNT).cast("bigint").alias("detection_count"),
        F.count_distinct(S.LOC_ID, S.CAMERA_ID).alias("camera_count"),
        (
            F.count_distinct(S.ITEM) + F.max(F.col(S.ITEM).isNull().cast("bigint"))
        ).alias("item_kinds"),
    )
