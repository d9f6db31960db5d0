"""Keep one row per key, choosing the survivor by a total order.

``keep_one`` is ``row_number() == 1`` over a window partitioned by the key.
Catalyst turns that filter into a partial ``WindowGroupLimit`` that runs
before the shuffle, so every map task already reduces each key to one row:
a key delivered millions of times ships at most one copy per task. The
shuffle hashes all key columns together, so a hot location spreads evenly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.columns import survivor_order

_COPY_NO = "__copy_no"
#: Groups of places, for each task of a shuffle, whose detections are counted to find busy places.
GROUPS_PER_TASK = 16


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct ``keys``: the first by ``order``.

    ``order`` must be total over the columns that matter, so the result is the
    same whatever the input order or partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn(_COPY_NO, F.row_number().over(w))
        .where(F.col(_COPY_NO) == 1)
        .drop(_COPY_NO)
    )


def dedup_detections(detections: DataFrame) -> DataFrame:
    """One survivor per (detection_oid, video_camera_oid, geographical_location_oid).

    Takes conformed detections (null ids read as 0). The survivor is the copy
    with the earliest time, then the smallest item name, null item last.
    """
    return keep_one(detections, S.DETECTION_KEY, survivor_order())


def dedup_by_place(detections: DataFrame, place: Sequence[str]) -> list[DataFrame]:
    """The survivors of ``dedup_detections``, in one or two parts that have no place in common.

    ``place`` names some of the key's columns. The first part keeps all detections of a place
    in one task, so grouping them by the place and anything else needs no further shuffle. A
    place with more rows than half a task's share would make that task too large: such places
    are the second part, spread by the whole key. Copies of the first part move before they are
    dropped; a detection with very many copies makes its place busy. Run steps with ``each_part``.
    """
    tasks = int(detections.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Places can be very many, so rows are counted for groups of them.
    group = F.pmod(F.xxhash64(*place), F.lit(GROUPS_PER_TASK * tasks))
    most = detections.count() / tasks / 2
    counts = detections.groupBy(group.alias("group")).agg(F.count("*").alias("rows"))
    busy = [row["group"] for row in counts.where(F.col("rows") > most).collect()]
    together = dedup_detections(detections.where(~group.isin(busy)).repartition(*place))
    return [together, dedup_detections(detections.where(group.isin(busy)))] if busy else [together]


def each_part(
    survivors: DataFrame | Sequence[DataFrame],
    step: Callable[[DataFrame], DataFrame],
    together: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The results of ``step`` over a table of survivors, or over each of its parts, in one table.

    ``together`` takes the place of ``step`` for the part that keeps places in one task: nothing
    there moves any more, so it needs no reduction first.
    """
    if isinstance(survivors, DataFrame):
        return step(survivors)
    first, *others = survivors
    return reduce(DataFrame.union, map(step, others), (together or step)(first))


# The survivors as SQL, built on the ``conformed`` statement of
# functions.conform.
SURVIVORS_CTE = """survivors AS (
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name,
         timestamp_detected
  FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY detection_oid, video_camera_oid, geographical_location_oid
        ORDER BY timestamp_detected, item_name NULLS LAST) AS copy_no
    FROM conformed
  ) WHERE copy_no = 1
)"""
