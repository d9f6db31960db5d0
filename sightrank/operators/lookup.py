"""Location names for detections: the unique dimension, lookups and unmatched ids.

The dimension is reduced to one name per id before any join, so a repeated id
never multiplies detections. Joins with the dimension carry no broadcast
hint: Spark broadcasts it only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold``; a larger dimension gets a shuffle
join instead. The one explicit broadcast is the list of hot location ids in
``join_spreading_hot_keys``, whose length is bounded by the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions.columns import survivor_order
from sightrank.operators.dedup import keep_one


def unique_locations(locations: DataFrame) -> DataFrame:
    """One row per location id with its greatest non-null name (null if all are null).

    Takes conformed locations (null id read as 0). Names compare by code
    point, so 'alpha' beats 'Zeta'.
    """
    return locations.groupBy(S.LOC_ID).agg(F.max(S.LOC_NAME).alias(S.LOC_NAME))


def location_ids(locations: DataFrame) -> DataFrame:
    """The distinct location ids of a conformed location table."""
    return locations.select(S.LOC_ID).distinct()


def attach_names(per_id: DataFrame, names: DataFrame) -> DataFrame:
    """Name the rows of a table already aggregated per location id; unknown ids dropped.

    Such a table holds few rows per id, so a plain join is safe from skew.
    """
    return per_id.join(names, S.LOC_ID, "inner")


# A location id with more detections than this is split across several tasks
# in detection-level joins: about this many rows per task.
HOT_KEY_ROWS = 4_000_000


def join_spreading_hot_keys(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot_rows: int | None = None,
    spread_by: tuple[str, ...] = S.DETECTION_KEY,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``dim`` (unique on ``key``) so that no key lands in one task whole.

    Keys with more than ``hot_rows`` fact rows (default ``HOT_KEY_ROWS``, read
    at call time) are hot. There are at most
    (fact rows / ``hot_rows``) of them, which bounds the broadcast of the hot
    list. A hot key's fact rows get a salt from a hash of ``spread_by`` (so a
    retried task salts the same way), its dimension row is repeated once per
    salt, and the join runs on (key, salt): each hot key is spread over
    ceil(rows / ``hot_rows``) tasks. Other keys keep salt 0 and join as usual,
    by broadcast when Spark finds the dimension small enough, else by shuffle.

    ``counted`` may give a cheaper table whose rows per key bound those of
    ``facts`` (for deduplicated detections: the detections before dedup, a
    scan and a map-side count instead of a second dedup).
    """
    hot_rows = HOT_KEY_ROWS if hot_rows is None else int(hot_rows)
    spread = (
        (facts if counted is None else counted)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__rows"))
        .where(F.col("__rows") > F.lit(hot_rows))
        .select(key, F.ceil(F.col("__rows") / F.lit(hot_rows)).cast("int").alias("__spread"))
    )
    hot = F.broadcast(spread)
    spread_of = F.coalesce(F.col("__spread"), F.lit(1)).cast("bigint")
    salted_facts = facts.join(hot, key, "left").select(
        *facts.columns, F.pmod(F.xxhash64(*spread_by), spread_of).alias("__salt")
    )
    salted_dim = dim.join(hot, key, "left").select(
        *dim.columns,
        F.explode(F.sequence(F.lit(0).cast("bigint"), spread_of - 1)).alias("__salt"),
    )
    return salted_facts.join(salted_dim, [key, "__salt"], how).drop("__salt")


def lookup_location(
    survivors: DataFrame,
    names: DataFrame,
    hot_rows: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Attach the location name to each detection whose id has one; drop the rest.

    ``names`` must hold one row per id (see ``unique_locations``). A location
    holding a large share of all detections is spread over several tasks;
    ``counted`` (the detections before dedup) makes finding such locations
    cheaper.
    """
    return join_spreading_hot_keys(
        survivors, names, S.LOC_ID, "inner", hot_rows, counted=counted
    )


def drop_unknown_locations(
    survivors: DataFrame,
    locations: DataFrame,
    hot_rows: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Keep each detection once if its location id appears in the location table."""
    return join_spreading_hot_keys(
        survivors, location_ids(locations), S.LOC_ID, "left_semi", hot_rows, counted=counted
    )


def unmatched_detections(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Per unknown location id: detections, distinct cameras and first/last time.

    These are the deduplicated detections the ranking drops silently because
    their location id is not in the location table. Takes conformed detections:
    those of known ids go first, so only the few others are deduplicated. They are
    then summarised per camera before the final grouping, so a hot unknown id
    costs no more than a quiet one.
    """
    unknown = detections.join(location_ids(locations), S.LOC_ID, "left_anti")
    per_camera = keep_one(unknown, S.DETECTION_KEY, survivor_order()).groupBy(S.LOC_ID, S.CAMERA_ID).agg(
        F.count(F.lit(1)).alias("detection_count"),
        F.min(S.TIME).alias("first_detected"),
        F.max(S.TIME).alias("last_detected"),
    )
    return per_camera.groupBy(S.LOC_ID).agg(
        F.sum("detection_count").cast("bigint").alias("detection_count"),
        F.count(F.lit(1)).alias("camera_count"),
        F.min("first_detected").alias("first_detected"),
        F.max("last_detected").alias("last_detected"),
    )


# The unique dimension as SQL, built on the ``locs`` statement of
# functions.conform.
NAMES_CTE = """names AS (
  SELECT geographical_location_oid, MAX(geographical_location) AS geographical_location
  FROM locs GROUP BY geographical_location_oid
)"""

LOCATED_CTE = """located AS (
  SELECT s.*, n.geographical_location
  FROM survivors s JOIN names n ON s.geographical_location_oid = n.geographical_location_oid
)"""
