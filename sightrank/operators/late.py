"""Late deliveries: merging them into the deduplicated store, batch by batch.

A detection's survivor is the minimum of its copies in the survivor order,
and a minimum does not depend on the order in which copies arrive. Applying
late batches one by one, all at once, or one of them twice therefore gives
the same store. ``delivery_history`` uses this to replay every delivery in
one Spark job instead of a driver-side loop: per key and delivery it keeps
the best copy (a map-side partial aggregate), then a window over the key,
ordered by delivery, compares each delivery's best with the best before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.columns import survivor_order, survivor_struct
from sightrank.operators.dedup import keep_one

DELIVERY = "delivery"
# The base table sorts before every late batch, whatever numbers the batches carry.
BASE_DELIVERY = -(2**63)

NEW, REPLACED, UNCHANGED = "new", "replaced", "unchanged"


def tag_deliveries(base: DataFrame, late: DataFrame) -> DataFrame:
    """The five detection columns of both tables plus a delivery number.

    ``base`` (conformed detections) is delivery ``BASE_DELIVERY``, below any
    batch number; a late row's delivery is its ingest_batch.
    """
    stored = base.select(F.lit(BASE_DELIVERY).cast("bigint").alias(DELIVERY), *S.DETECTION_COLUMNS)
    later = late.select(F.col(S.BATCH).alias(DELIVERY), *S.DETECTION_COLUMNS)
    return stored.unionByName(later)


def merge_late_detections(base: DataFrame, late: DataFrame) -> DataFrame:
    """The deduplicated store after every late delivery: one survivor per key over both."""
    both = base.select(*S.DETECTION_COLUMNS).unionByName(late.select(*S.DETECTION_COLUMNS))
    return keep_one(both, S.DETECTION_KEY, survivor_order())


def delivery_history(tagged: DataFrame) -> DataFrame:
    """Per (key, delivery): the delivery's best copy, its row count and what it did.

    ``status`` is ``new`` when no earlier delivery held the key, ``replaced``
    when the delivery's best copy beats the survivor before it, and
    ``unchanged`` otherwise.
    """
    best = tagged.groupBy(*S.DETECTION_KEY, DELIVERY).agg(
        F.min(survivor_struct()).alias("__best"), F.count(F.lit(1)).alias("rows")
    )
    earlier = (
        Window.partitionBy(*S.DETECTION_KEY)
        .orderBy(DELIVERY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = best.withColumn("__before", F.min("__best").over(earlier))
    status = (
        F.when(F.col("__before").isNull(), F.lit(NEW))
        .when(F.col("__best") < F.col("__before"), F.lit(REPLACED))
        .otherwise(F.lit(UNCHANGED))
    )
    return history.select(
        *S.DETECTION_KEY,
        DELIVERY,
        "rows",
        F.col("__best")["i"].alias(S.ITEM),
        F.col("__best")["t"].alias(S.TIME),
        status.alias("status"),
    )


def late_batch_summary(base: DataFrame, late: DataFrame) -> DataFrame:
    """Per late batch: its rows, and how many of its keys were new, replaced or unchanged.

    Only the base rows whose key is delivered again matter, so the others go first.
    """
    touched = base.join(late.select(*S.DETECTION_KEY).distinct(), list(S.DETECTION_KEY), "left_semi")
    history = delivery_history(tag_deliveries(touched, late)).where(
        F.col(DELIVERY) != BASE_DELIVERY
    )

    def keys(status):
        return F.sum((F.col("status") == status).cast("bigint")).alias(f"{status}_keys")

    return history.groupBy(F.col(DELIVERY).alias(S.BATCH)).agg(
        F.sum("rows").cast("bigint").alias("batch_rows"),
        keys(NEW),
        keys(REPLACED),
        keys(UNCHANGED),
    )
