"""Items that set a location name apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.session import stored_once


def distinctive_items(counts: DataFrame, top_x: int = 10) -> DataFrame:
    """The ``top_x`` items of each name that turn up there more than the item's share elsewhere suggests.

    ``counts`` has one row per name and item. With c detections of an item at a name, T of the
    name, C of the item and N in all, the score is c ln(c N / (T C)); only positive ones count.
    Equal scores go by item name, a null one last.
    """
    counts = stored_once(counts.select(S.LOC_NAME, S.ITEM, S.COUNT), "item-counts")
    n = counts.agg(F.sum(S.COUNT)).first()[0] or 0
    of_name, of_item = (F.sum(S.COUNT).over(Window.partitionBy(c)).cast("decimal(19,0)") for c in (S.LOC_NAME, S.ITEM))
    joint = F.col(S.COUNT).cast("decimal(19,0)") * F.lit(n).cast("decimal(19,0)")
    scored = (
        counts.withColumn("joint", joint)
        .withColumn("apart", of_name * of_item)
        .where("joint > apart")
        .withColumn("score", F.col(S.COUNT) * F.ln(F.col("joint").cast("double") / F.col("apart").cast("double")))
    )
    order = Window.partitionBy(S.LOC_NAME).orderBy(F.desc("score"), F.col(S.ITEM).asc_nulls_last())
    return (
        scored.withColumn(S.RANK, F.row_number().over(order))
        .where(F.col(S.RANK) <= int(top_x))
        .select(S.LOC_NAME, S.RANK, S.ITEM, S.COUNT, "score")
    )


DISTINCTIVE_ITEMS_SQL = """sums AS (
  SELECT *, SUM(item_count) OVER (PARTITION BY geographical_location) AS t,
         SUM(item_count) OVER (PARTITION BY item_name) AS c, SUM(item_count) OVER () AS n
  FROM counts
), scored AS (
  SELECT geographical_location, item_name, item_count,
         item_count * LN((item_count * n)::DOUBLE / (t * c)::DOUBLE) AS score
  FROM sums WHERE item_count * n > t * c
)
SELECT * FROM (
  SELECT geographical_location, ROW_NUMBER() OVER (
      PARTITION BY geographical_location ORDER BY score DESC, item_name NULLS LAST) AS item_rank,
    item_name, item_count, score FROM scored)
WHERE item_rank <= {top_x}"""
