"""Rankings that take late deliveries into account.

``top_items_with_late_detections`` ranks detections and late deliveries
together; ``ranking_changes_after_late`` lists which ranking positions a late
delivery moved. ``run_late_ranking_job`` is the path-to-path form that
replaces a stored ranking with the recomputed one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.conform import (
    conform_detections,
    conform_late_detections,
    conform_locations,
)
from sightrank.functions.columns import survivor_struct
from sightrank.operators.lookup import unique_locations
from sightrank.operators.ranking import count_by_name, rank_items, top_items
from sightrank.plans.ranking_job import DEFAULT_TOP_X, top_items_per_location
from sightrank.sources.parquet import (
    read_ranking,
    scan_detections,
    scan_late_detections,
    scan_locations,
    write_ranking,
)


def with_late_detections(detections: DataFrame, late: DataFrame) -> DataFrame:
    """Detections and a late delivery as one conformed detection table; ingest_batch ignored."""
    late_rows = conform_late_detections(late).select(*S.DETECTION_COLUMNS)
    return conform_detections(detections).unionByName(late_rows)


def top_items_with_late_detections(
    detections: DataFrame, late: DataFrame, locations: DataFrame, top_x: int = DEFAULT_TOP_X
) -> DataFrame:
    """The top ``top_x`` items per location name over detections and late deliveries together."""
    return top_items_per_location(with_late_detections(detections, late), locations, top_x)


VERSION = "version"
BEFORE, AFTER = "before", "after"


def survivors_before_and_after(detections: DataFrame, late: DataFrame) -> DataFrame:
    """Each key's survivor without and with the late delivery, in one pass.

    One aggregation per key takes the minimum survivor-ordered copy twice:
    over all rows (after) and over the on-time rows only (before). The
    detections are therefore scanned and shuffled once for both versions,
    and copies collapse in map-side partial aggregates. Returns one row per
    key and version: geographical_location_oid, version, item_name.
    """
    late_rows = conform_late_detections(late).select(*S.DETECTION_COLUMNS)
    tagged = (
        conform_detections(detections)
        .withColumn("__late", F.lit(False))
        .unionByName(late_rows.withColumn("__late", F.lit(True)))
    )
    best = tagged.groupBy(*S.DETECTION_KEY).agg(
        F.min(F.when(~F.col("__late"), survivor_struct())).alias(BEFORE),
        F.min(survivor_struct()).alias(AFTER),
    )
    versions = F.array(
        F.struct(F.lit(BEFORE).alias("v"), F.col(BEFORE).alias("s")),
        F.struct(F.lit(AFTER).alias("v"), F.col(AFTER).alias("s")),
    )
    return (
        best.select(S.LOC_ID, F.explode(versions).alias("__x"))
        .where(F.col("__x.s").isNotNull())
        .select(S.LOC_ID, F.col("__x.v").alias(VERSION), F.col("__x.s.i").alias(S.ITEM))
    )


def ranking_changes_after_late(
    detections: DataFrame, late: DataFrame, locations: DataFrame, top_x: int = DEFAULT_TOP_X
) -> DataFrame:
    """Ranking positions whose item differs once late deliveries are merged.

    ``change`` is ``added`` (position only after), ``removed`` (only before)
    or ``changed`` (a different item). Both rankings come from one pass over
    the detections (see ``survivors_before_and_after``) and are ranked
    together, partitioned by name and version; a final grouping by (name,
    rank) sets the two items side by side, so there is no self-join.
    """
    names = unique_locations(conform_locations(locations))
    counts = count_by_name(survivors_before_and_after(detections, late), names, (VERSION, S.ITEM))
    ranked = top_items(rank_items(counts, group=(S.LOC_NAME, VERSION)), top_x)

    def item_in(version):
        # A struct keeps "no row" (null struct) apart from "a null item".
        return F.max(F.when(F.col(VERSION) == version, F.struct(F.col(S.ITEM).alias("i"))))

    positions = ranked.groupBy(S.LOC_NAME, S.RANK).agg(
        item_in(BEFORE).alias(BEFORE), item_in(AFTER).alias(AFTER)
    )
    present_before = F.col(BEFORE).isNotNull()
    present_after = F.col(AFTER).isNotNull()
    change = (
        F.when(~present_before, F.lit("added"))
        .when(~present_after, F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    return positions.where(
        ~(present_before & present_after) | ~F.col(f"{BEFORE}.i").eqNullSafe(F.col(f"{AFTER}.i"))
    ).select(
        S.LOC_NAME,
        F.col(S.RANK).cast("string").alias(S.RANK),
        change.alias("change"),
        F.col(f"{BEFORE}.i").alias("item_before"),
        F.col(f"{AFTER}.i").alias("item_after"),
    )


def run_late_ranking_job(
    spark: SparkSession,
    detections_path: str,
    late_path: str,
    locations_path: str,
    output_path: str,
    top_x: int = DEFAULT_TOP_X,
) -> DataFrame:
    """Recompute the ranking with late deliveries and replace the stored one.

    Like the plain ranking job, a failure leaves the stored ranking in place.
    """
    ranking = top_items_with_late_detections(
        scan_detections(spark, detections_path),
        scan_late_detections(spark, late_path),
        scan_locations(spark, locations_path),
        int(top_x),
    )
    write_ranking(ranking, output_path)
    return read_ranking(spark, output_path)
