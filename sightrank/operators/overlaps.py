"""Cameras of one location that see the same items at the same moments.

Time is cut into cells no longer than the allowed distance, so detections of one cell
always match, and those of the next cells only near the border. Each camera is therefore
described once per cell by how far its own detections reach into it. Cameras meet in a join
on the cell, and what they match is added up in the same task. Most detections have no other
camera near them; those are told apart first, by blocks of cells, and only counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.session import stored_once

#: Detections of two cameras at most this far apart, in milliseconds, may show the same thing.
APART_MS = 2_000
#: Cameras of one cell that a task compares with all others there.
CAMERAS_PER_PART = 2_000
#: Cells of a block. Longer blocks let through more detections that no other camera matches.
BLOCK = 64


def overlapping_cameras(
    survivors: DataFrame, apart_ms: int = APART_MS, cameras_per_part: int | None = None
) -> DataFrame:
    """Per location id and pair of cameras: how many detections of each the other one matches.

    A detection is matched by a camera that saw the same item at most ``apart_ms`` earlier or
    later; it counts once, however many match it. Takes deduplicated detections; those timed 0
    have no known moment and are left out. A null item is an ordinary one. Pairs without a
    match have no row, and camera_a is the smaller id.
    """
    apart = int(apart_ms)
    width = apart + 1
    part_size = cameras_per_part or CAMERAS_PER_PART
    # Grouping by whether the item is null lets the joins below use plain equality.
    place = [S.LOC_ID, "no_item", "item", "cell"]
    moments = (
        survivors.where(F.col(S.TIME) != 0)
        .select(
            S.LOC_ID,
            S.CAMERA_ID,
            F.col(S.ITEM).isNull().alias("no_item"),
            F.coalesce(S.ITEM, F.lit("")).alias("item"),
            F.floor((F.col(S.TIME) - F.pmod(S.TIME, F.lit(width))) / width).alias("cell"),
            F.pmod(S.TIME, F.lit(width)).alias("at"),
        )
        .groupBy(*place, S.CAMERA_ID, "at")
        .agg(F.count("*").alias("n"))
    )
    # Cells at the border of a block also count for the block next to it.
    blocks = F.array_distinct(F.array(*(F.floor((F.col("cell") + step) / BLOCK) for step in (0, -1, 1))))
    of_block = Window.partitionBy(S.LOC_ID, "no_item", "item", "block")
    moments = stored_once(
        moments.withColumn("block", F.explode(blocks))
        .withColumn("met", F.min(S.CAMERA_ID).over(of_block) < F.max(S.CAMERA_ID).over(of_block))
        .where(F.col("block") == F.floor(F.col("cell") / BLOCK))
        .drop("block"),
        "camera-moments",
    )
    # A camera's moments within a cell are at most as many as the cell has milliseconds.
    cells = stored_once(
        moments.where("met").groupBy(*place, S.CAMERA_ID).agg(
            F.collect_list(F.struct("at", "n")).alias("moments"),
            F.sum("n").alias("n"),
            F.min("at").alias("first"),
            F.max("at").alias("last"),
        ),
        "camera-cells",
    )
    # Where a camera's detections reach in its own cell and in both next to it: matched are
    # moments up to `until` and moments from `since` on.
    def reach(step: int, until: int | Column, since: int | Column) -> Column:
        ends = [x if isinstance(x, Column) else F.lit(x) for x in (until, since)]
        return F.struct(F.lit(step).alias("step"), ends[0].cast("long").alias("until"), ends[1].cast("long").alias("since"))

    own, next_one = reach(0, apart, 0), reach(1, F.col("last") - width + apart, width)
    one_before = reach(-1, -1, F.col("first") + width - apart)
    reaching = (
        cells.select(*place, F.col(S.CAMERA_ID).alias("other"), F.explode(F.array(own, next_one, one_before)).alias("r"))
        .withColumn("cell", F.col("cell") + F.col("r.step"))
        .where(f"r.until >= 0 OR r.since < {width}")
        .groupBy(*place, "other")
        .agg(F.max("r.until").alias("until"), F.min("r.since").alias("since"))
    )
    crowded = stored_once(
        cells.groupBy(*place).agg(F.ceil(F.count("*") / part_size).alias("parts")).where("parts > 1"), "crowded-cells"
    )
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    one = cells.join(crowded, place, "left").withColumn("part", F.pmod(F.xxhash64(S.CAMERA_ID), parts)).drop("parts")
    other = (
        reaching.join(crowded, place, "left")
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .drop("parts")
    )
    near = F.filter("moments", lambda m: (m["at"] <= F.col("until")) | (m["at"] >= F.col("since")))
    matched = F.when(F.col("since") == 0, F.col("n")).otherwise(
        F.aggregate(near, F.lit(0).cast("long"), lambda total, m: total + m["n"])
    )
    is_a = F.col(S.CAMERA_ID) < F.col("other")
    pairs = (
        one.join(other, [*place, "part"])
        .where(F.col(S.CAMERA_ID) != F.col("other"))
        .withColumn("matched", matched)
        .groupBy(S.LOC_ID, F.least(S.CAMERA_ID, "other").alias("camera_a"), F.greatest(S.CAMERA_ID, "other").alias("camera_b"))
        .agg(
            F.sum(F.when(is_a, F.col("matched")).otherwise(0)).alias("matched_a"),
            F.sum(F.when(is_a, 0).otherwise(F.col("matched"))).alias("matched_b"),
        )
        .where("matched_a > 0")
    )
    seen = moments.groupBy(S.LOC_ID, S.CAMERA_ID).agg(F.sum("n").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(
            seen.select(S.LOC_ID, F.col(S.CAMERA_ID).alias(f"camera_{side}"), F.col("n").alias(f"detections_{side}")),
            [S.LOC_ID, f"camera_{side}"],
        )
    overlap = (F.col("matched_a") + F.col("matched_b")) / (F.col("detections_a") + F.col("detections_b"))
    return pairs.select(
        S.LOC_ID, "camera_a", "camera_b", "detections_a", "detections_b", "matched_a", "matched_b", overlap.alias("overlap")
    )


OVERLAPPING_CAMERAS_SQL = """timed AS (
  SELECT geographical_location_oid AS loc, video_camera_oid AS camera, detection_oid AS id, item_name AS item,
         timestamp_detected AS at
  FROM survivors WHERE timestamp_detected <> 0
), seen AS (SELECT loc, camera, COUNT(*) AS n FROM timed GROUP BY ALL),
matched AS (
  SELECT loc, camera, other, COUNT(*) AS n FROM (
    SELECT DISTINCT a.loc, a.camera, a.id, b.camera AS other
    FROM timed a JOIN timed b ON a.loc = b.loc AND a.item IS NOT DISTINCT FROM b.item
      AND a.camera <> b.camera AND b.at BETWEEN a.at - {apart_ms} AND a.at + {apart_ms})
  GROUP BY ALL
)
SELECT a.loc AS geographical_location_oid, a.camera AS camera_a, a.other AS camera_b, x.n AS detections_a,
       y.n AS detections_b, a.n AS matched_a, b.n AS matched_b, (a.n + b.n) / (x.n + y.n) AS overlap
FROM matched a JOIN matched b ON a.loc = b.loc AND a.camera = b.other AND a.other = b.camera AND a.camera < a.other
JOIN seen x ON x.loc = a.loc AND x.camera = a.camera JOIN seen y ON y.loc = a.loc AND y.camera = a.other"""
