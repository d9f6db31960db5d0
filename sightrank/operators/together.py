"""Which items share an occasion, an occasion being one location during one UTC hour.

Items get short numbers first, so that counting pairs never moves labels. The pairs of an
occasion are made by a join on it and added up in the same task. An occasion crowded with
different items is divided: each part pairs some of its items with all of them, so no task
makes more than a fixed number of pairs per item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.columns import MS_PER_HOUR
from sightrank.operators.dedup import each_part, keep_one
from sightrank.session import stored_once

#: Different items of one occasion that a task pairs with all others there.
ITEMS_PER_PART = 2_000


def items_seen_together(
    survivors: DataFrame | Sequence[DataFrame], items_per_part: int | None = None
) -> DataFrame:
    """Per pair of items that share an occasion: how many they share, how many each has, and the lift.

    The lift tells how much more often the two meet than if they turned up independently.
    Takes deduplicated detections, also in parts that have no location in common; those timed 0
    have no known hour and are left out. A null item is an ordinary one. item_a is the smaller
    by code point, null last.
    """
    part_size = items_per_part or ITEMS_PER_PART
    occasion = [S.LOC_ID, "hour"]

    def per_occasion(part: DataFrame) -> DataFrame:
        hour = F.floor(F.col(S.TIME) / F.lit(MS_PER_HOUR)).alias("hour")
        items = part.where(F.col(S.TIME) != 0).select(S.LOC_ID, hour, S.ITEM)
        # Sorted by occasion and item once, which serves both the distinct items and their number.
        return keep_one(items, [*occasion, S.ITEM], [F.col(S.ITEM)]).withColumn("size", F.count("*").over(Window.partitionBy(*occasion)))

    seen = stored_once(each_part(survivors, per_occasion), "items-per-occasion")
    items = stored_once(
        seen.groupBy(S.ITEM).agg(F.count("*").alias("occasions")).withColumn("no", F.monotonically_increasing_id()),
        "items",
    )
    # An item alone in its occasion meets no other.
    numbered = stored_once(
        seen.where("size > 1").join(items, seen[S.ITEM].eqNullSafe(items[S.ITEM])).select(*occasion, "size", "no"),
        "numbered-items",
    )
    parts = F.ceil(F.col("size") / part_size)
    one = numbered.select(*occasion, F.col("no").alias("one"), F.pmod("no", parts).alias("part"))
    other = numbered.select(*occasion, F.col("no").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"))
    pairs = (
        one.join(other, [*occasion, "part"])
        .where("one < other")
        .groupBy("one", "other")
        .agg(F.count("*").alias("occasions_together"))
    )
    # An occasion of n items has n rows.
    of_size = seen.groupBy("size").agg((F.count("*") / F.col("size")).alias("occasions"))
    total = int(of_size.agg(F.sum("occasions")).first()[0] or 0)

    def with_item(rows: DataFrame, number: str) -> DataFrame:
        labels = items.select(
            F.col("no").alias(number),
            F.struct(F.col(S.ITEM).isNull(), F.col(S.ITEM).alias("item"), "occasions").alias(f"{number}_item"),
        )
        return rows.join(labels, number)

    named = with_item(with_item(pairs, "one"), "other").select(
        F.least("one_item", "other_item").alias("a"), F.greatest("one_item", "other_item").alias("b"), "occasions_together"
    )
    chance = F.col("a.occasions").cast("double") * F.col("b.occasions")
    return named.select(
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        "occasions_together",
        F.col("a.occasions").alias("occasions_a"),
        F.col("b.occasions").alias("occasions_b"),
        (F.col("occasions_together").cast("double") * total / chance).alias("lift"),
    )


ITEMS_SEEN_TOGETHER_SQL = """seen AS (
  SELECT DISTINCT geographical_location_oid AS loc, FLOOR(timestamp_detected / 3600000) AS hour, item_name AS item
  FROM survivors WHERE timestamp_detected <> 0
), items AS (SELECT item, COUNT(*) AS occasions FROM seen GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, COUNT(*) AS occasions_together,
       ANY_VALUE(x.occasions) AS occasions_a, ANY_VALUE(y.occasions) AS occasions_b,
       COUNT(*)::DOUBLE * (SELECT COUNT(*) FROM (SELECT DISTINCT loc, hour FROM seen))
         / (ANY_VALUE(x.occasions)::DOUBLE * ANY_VALUE(y.occasions)) AS lift
FROM seen a JOIN seen b ON a.loc = b.loc AND a.hour = b.hour
  AND (a.item < b.item OR a.item IS NOT NULL AND b.item IS NULL)
JOIN items x ON a.item IS NOT DISTINCT FROM x.item JOIN items y ON b.item IS NOT DISTINCT FROM y.item
GROUP BY a.item, b.item"""
