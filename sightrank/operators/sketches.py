"""Approximate counts with mergeable sketches, for reports that need not be exact.

Distinct counts use the HyperLogLog sketches of ``hll_sketch_agg``, which count
small groups exactly and can be merged per location name. A sketch has a fixed size, so a location with billions of detections costs the same
memory as a small one, and partial sketches merge map-side before any shuffle.

Top items come from frequent-item sketches, which hold the same number of items however many
different labels a location has.

The counts of all items are exact: their error bound is relative to all
detections, every (name, item) pair must be listed, and a map-side partial
count already holds one row per pair per task, so a frequency sketch would
save nothing and add error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.operators.ranking import count_items

# log2 of the number of buckets of a DataSketches HLL sketch; 2^14 buckets give
# a relative standard error of about 0.8 %.
HLL_LG_K = 14

# Labels that a frequent-item sketch tracks at least; its error is at most 3.5 / 1024 of all rows.
TRACKED_ITEMS = 768


def approx_distinct_detections(detections: DataFrame) -> DataFrame:
    """Estimated distinct detections per location id, without deduplicating.

    Takes conformed detections; a detection within one location is a
    distinct (detection_oid, video_camera_oid) pair.
    """
    return detections.groupBy(S.LOC_ID).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(S.DETECTION_ID, S.CAMERA_ID), HLL_LG_K))
        .cast("bigint")
        .alias("approx_detections")
    )


def approx_distinct_cameras_per_location(detections: DataFrame, names: DataFrame) -> DataFrame:
    """Estimated active cameras per location name, ids sharing a name merged.

    Deduplication never changes which (location id, camera) pairs occur, so
    this sketches the conformed rows directly: one sketch per location id,
    joined to the names, then unioned per name.
    """
    camera = F.xxhash64(S.LOC_ID, S.CAMERA_ID)
    per_id = detections.groupBy(S.LOC_ID).agg(
        F.hll_sketch_agg(camera, HLL_LG_K).alias("__sketch")
    )
    per_name = per_id.join(names, S.LOC_ID, "inner").groupBy(S.LOC_NAME).agg(
        F.hll_union_agg("__sketch").alias("__sketch")
    )
    return per_name.select(
        S.LOC_NAME, F.hll_sketch_estimate("__sketch").cast("bigint").alias("approx_camera_count")
    )


def approx_item_counts(survivors: DataFrame, names: DataFrame) -> DataFrame:
    """Detection counts per location name and item, within any fixed share of all detections."""
    return count_items(survivors, names).withColumnRenamed(S.COUNT, "estimated_count")


def approx_top_items_per_location(
    survivors: DataFrame, names: DataFrame, top_x: int = 10
) -> DataFrame:
    """At most ``top_x`` items per location name with estimated counts and rank.

    One sketch per location id, filled in each task and merged per name, so memory doesn't
    grow with the number of labels. Counts are off by at most 0.4 % of the name's detections,
    and exact while a name has no more than ``TRACKED_ITEMS`` labels. A name whose labels are
    all rarer than that gets one of them, with a count of 1.
    """
    tracked = max(TRACKED_ITEMS, int(top_x))
    # The sketches skip nulls, so labels carry a mark that a null one lacks.
    marked = survivors.select(S.LOC_ID, F.coalesce(F.concat(F.lit("="), S.ITEM), F.lit("")).alias("label"))
    per_id = marked.groupBy(S.LOC_ID).agg(
        F.expr(f"approx_top_k_accumulate(label, {tracked})").alias("sketch"), F.min("label").alias("some")
    )
    per_name = per_id.join(names, S.LOC_ID).groupBy(S.LOC_NAME).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.min("some").alias("some")
    )

    def entry(label, count):
        item = F.when(label != "", F.substr(label, F.lit(2)))
        return F.struct((-count).alias("less"), item.isNull().alias("null"), item.alias("item"))

    found = F.transform(
        F.expr(f"approx_top_k_estimate(sketch, {max(int(top_x), 1)})"), lambda x: entry(x["item"], x["count"])
    )
    rare = F.array(entry(F.col("some"), F.lit(1).cast("bigint")))
    top = per_name.select(S.LOC_NAME, found.alias("found"), rare.alias("rare")).select(
        S.LOC_NAME, F.posexplode(F.sort_array(F.when(F.size("found") > 0, F.col("found")).otherwise(F.col("rare"))))
    )
    return top.where(F.lit(int(top_x) > 0)).select(
        S.LOC_NAME,
        (F.col("pos") + 1).alias(S.RANK),
        F.col("col.item").alias(S.ITEM),
        (-F.col("col.less")).alias("estimated_count"),
    )
