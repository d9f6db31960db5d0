"""How long after detection late rows arrive, with exact percentiles.

A percentile is the delay at a certain rank. Ranks are found in two steps over counts: first
the stretch of about half an hour that holds the rank, then the delay within it. No task sorts
all delays of a location; what meets in one group is bounded by the range of delays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.conform import id_or_zero
from sightrank.session import stored_once

#: Delays that agree in all but this many binary digits lie in one stretch.
STRETCH_BITS = 21
PERCENTILES = {"median_delay": 50, "p95_delay": 95, "p99_delay": 99}


def delays_at_percentiles(counts: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group`` and percentile: the smallest delay that at least so many percent don't exceed.

    ``counts`` has delay and n, the number of rows with it, and is read several times.
    """
    stretches = counts.groupBy(*group, F.shiftright("delay", STRETCH_BITS).alias("stretch")).agg(F.sum("n").alias("rows"))
    wanted = stretches.withColumn("percent", F.explode(F.array(*map(F.lit, PERCENTILES.values()))))
    in_order, whole = Window.partitionBy(*group, "percent").orderBy("stretch"), Window.partitionBy(*group, "percent")
    upto = F.sum("rows").over(in_order)
    rank = F.ceil(F.sum("rows").over(whole) * F.col("percent").cast("decimal(3,0)") / 100).cast("long")
    picked = (
        wanted.select(*group, "stretch", "percent", "rows", upto.alias("upto"), rank.alias("rank"))
        .where("rank <= upto AND rank > upto - rows")
        .select(*group, "stretch", "percent", (F.col("rank") - F.col("upto") + F.col("rows")).alias("rank"))
    )
    within = Window.partitionBy(*group, "percent").orderBy("delay")
    return (
        counts.withColumn("stretch", F.shiftright("delay", STRETCH_BITS))
        .join(picked, [*group, "stretch"])
        .withColumn("upto", F.sum("n").over(within))
        .where("upto >= rank")
        .groupBy(*group, "percent")
        .agg(F.min("delay").alias("delay"))
    )


def late_arrival_delays(late: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per location, and with a null id for all together: late rows and how long they took.

    A row arrived when the first receipt of its batch and location says. Rows without a
    receipt, with an unset clock, or detected after they arrived have no delay. Every row
    counts, repeats too. Null location ids and detection times read as 0. An empty
    delivery gives no rows.
    """
    arrivals = stored_once(
        receipts.select(S.BATCH, id_or_zero(S.LOC_ID), S.RECEIVED)
        .groupBy(S.BATCH, S.LOC_ID)
        .agg(F.min(S.RECEIVED).alias("arrived")),
        "arrivals",
    )
    delay = F.col("arrived") - F.col(S.TIME)
    repeats = late.select(S.BATCH, id_or_zero(S.LOC_ID), id_or_zero(S.TIME)).groupBy(S.BATCH, S.LOC_ID, S.TIME)
    per_location = (
        repeats.agg(F.count("*").alias("n"))
        .join(arrivals, [S.BATCH, S.LOC_ID], "left")
        .select(S.LOC_ID, "n", F.when((F.col(S.TIME) > 0) & (delay >= 0), delay).alias("delay"))
    )
    both = per_location.withColumn("together", F.explode(F.array(F.lit(False), F.lit(True))))
    group = ["together", S.LOC_ID]
    location = F.when(~F.col("together"), F.col(S.LOC_ID)).otherwise(0).alias(S.LOC_ID)
    counts = stored_once(
        both.groupBy("together", location, "delay").agg(F.sum("n").alias("n")).select(*group, "delay", "n"), "delay-counts"
    )
    totals = counts.groupBy(*group).agg(
        F.sum("n").alias("late_rows"),
        F.coalesce(F.sum(F.when(F.col("delay").isNotNull(), F.col("n"))), F.lit(0)).alias("measured_rows"),
        F.max("delay").alias("max_delay"),
    )
    found = delays_at_percentiles(counts.where("delay IS NOT NULL"), group)
    wide = found.groupBy(*group).agg(
        *(F.max(F.when(F.col("percent") == p, F.col("delay"))).alias(name) for name, p in PERCENTILES.items())
    )
    return totals.join(wide, group, "left").select(
        F.when(~F.col("together"), F.col(S.LOC_ID)).alias(S.LOC_ID), "late_rows", "measured_rows", *PERCENTILES, "max_delay"
    )


LATE_ARRIVAL_DELAYS_SQL = """WITH arrivals AS (
  SELECT ingest_batch, COALESCE(geographical_location_oid, 0) AS loc, MIN(received_at) AS arrived
  FROM late_receipts GROUP BY ALL
), measured AS (
  SELECT COALESCE(l.geographical_location_oid, 0) AS loc,
         CASE WHEN timestamp_detected > 0 AND arrived >= timestamp_detected THEN arrived - timestamp_detected END AS delay
  FROM late_detections l LEFT JOIN arrivals a
    ON l.ingest_batch = a.ingest_batch AND COALESCE(l.geographical_location_oid, 0) = a.loc
), both_levels AS (SELECT loc, delay FROM measured UNION ALL SELECT NULL, delay FROM measured)
SELECT loc AS geographical_location_oid, COUNT(*) AS late_rows, COUNT(delay) AS measured_rows,
       quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.95) AS p95_delay,
       quantile_disc(delay, 0.99) AS p99_delay, MAX(delay) AS max_delay
FROM both_levels GROUP BY loc"""
