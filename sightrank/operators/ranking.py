"""Count, gather, sort, number and cut items per group.

All functions take the group and item columns as arguments, so the same code
ranks items per location name, per camera, per day or over everything.

Counting by name first aggregates per location id (a partial, map-side hash
aggregate), then joins the much smaller per-id counts to the names and sums
again. The name lookup therefore never touches individual detections, and a
hot location arrives at the join as a handful of pre-summed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.columns import count_order
from sightrank.operators.lookup import attach_names


def count_rows(df: DataFrame, by: Sequence[str | Column], count: str = S.COUNT) -> DataFrame:
    """Rows per distinct ``by``; null is an ordinary group value."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(count))


def count_by_name(
    survivors: DataFrame,
    names: DataFrame,
    by: Sequence[str | Column] = (S.ITEM,),
    count: str = S.COUNT,
) -> DataFrame:
    """Survivors per location name and ``by``; ids that share a name merge.

    Detections whose id has no name row are left out.
    """
    by_cols = [c if isinstance(c, Column) else F.col(c) for c in by]
    per_id = survivors.groupBy(F.col(S.LOC_ID), *by_cols).agg(F.count(F.lit(1)).alias(count))
    out_cols = [c for c in per_id.columns if c not in (S.LOC_ID, count)]
    named = attach_names(per_id, names)
    return named.groupBy(S.LOC_NAME, *out_cols).agg(F.sum(count).cast("bigint").alias(count))


def count_items(survivors: DataFrame, names: DataFrame) -> DataFrame:
    """Deduplicated, located detections per (geographical_location, item_name)."""
    return count_by_name(survivors, names, (S.ITEM,))


def collect_items(
    counts: DataFrame, group: Sequence[str] = (S.LOC_NAME,), item: str = S.ITEM, count: str = S.COUNT
) -> DataFrame:
    """One row per group with all its (item_name, item_count) pairs, by item ascending, null last."""
    keyed = F.struct(
        F.col(item).isNull().alias("n"), F.col(item).alias("i"), F.col(count).alias("c")
    )
    return counts.groupBy(*group).agg(
        F.transform(
            F.sort_array(F.collect_list(keyed)),
            lambda p: F.struct(p["i"].alias(S.ITEM), p["c"].alias(S.COUNT)),
        ).alias("items")
    )


def sort_items(
    counts: DataFrame, group: Sequence[str] = (S.LOC_NAME,), item: str = S.ITEM, count: str = S.COUNT
) -> DataFrame:
    """One row per group with its pairs by count descending, then item ascending, null last."""
    keyed = F.struct(
        F.negative(F.col(count)).alias("k"),
        F.col(item).isNull().alias("n"),
        F.col(item).alias("i"),
        F.col(count).alias("c"),
    )
    return counts.groupBy(*group).agg(
        F.transform(
            F.sort_array(F.collect_list(keyed)),
            lambda p: F.struct(p["i"].alias(S.ITEM), p["c"].alias(S.COUNT)),
        ).alias("items")
    )


def rank_items(
    counts: DataFrame,
    group: Sequence[str] = (S.LOC_NAME,),
    item: str = S.ITEM,
    count: str = S.COUNT,
    rank: str = S.RANK,
) -> DataFrame:
    """Number the items of each group 1, 2, ... by count descending, then item, null last.

    Equal counts get different numbers (``row_number``), and there are no gaps.
    """
    w = Window.partitionBy(*group).orderBy(*count_order(count, item))
    return counts.withColumn(rank, F.row_number().over(w))


def top_items(ranked: DataFrame, top_x: int, rank: str = S.RANK) -> DataFrame:
    """Rows whose rank is at most ``top_x``; none when ``top_x`` is 0 or less.

    Directly above ``rank_items`` this filter becomes a ``WindowGroupLimit``
    that keeps only ``top_x`` rows per group in every task before the shuffle.
    """
    return ranked.where(F.col(rank) <= F.lit(int(top_x)))


def format_ranking(ranked: DataFrame) -> DataFrame:
    """The stored result shape: name, rank as decimal text, item; the count is dropped."""
    return ranked.select(
        F.col(S.LOC_NAME),
        F.col(S.RANK).cast("string").alias(S.RANK),
        F.col(S.ITEM),
    )


# Counts and ranks as SQL, built on the ``located`` statement of
# operators.lookup.
COUNTS_CTE = """counts AS (
  SELECT geographical_location, item_name, COUNT(*) AS item_count
  FROM located GROUP BY geographical_location, item_name
)"""

RANKED_CTE = """ranked AS (
  SELECT geographical_location, item_name, item_count,
         CAST(ROW_NUMBER() OVER (
             PARTITION BY geographical_location
             ORDER BY item_count DESC, item_name NULLS LAST) AS INTEGER) AS item_rank
  FROM counts
)"""
