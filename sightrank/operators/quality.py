"""Data-quality reports on a detections delivery and its location table.

These explain what the ranking does silently: which keys arrived more than
once, which ids carry several names, which names merge several ids, and a
one-row summary. Every report aggregates per key and item first, then per
key or id, so duplicates collapse in map-side partial aggregates before
they are shuffled, and a key delivered very often costs one row per task.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightrank import schemas as S
from sightrank.functions.columns import survivor_struct
from sightrank.functions.conform import check_schema, id_or_zero
from sightrank.operators.lookup import location_ids, unique_locations


def count_locations(locations: DataFrame) -> DataFrame:
    """One row: location_rows, every stored row counted, repeats and nulls included."""
    return locations.agg(F.count(F.lit(1)).alias("location_rows"))


def duplicate_detection_keys(detections: DataFrame) -> DataFrame:
    """Detection keys delivered two or more times, with how their copies differ.

    Takes conformed detections. ``item_names`` counts distinct labels with
    null as one value; ``kept_item`` is the label of the surviving copy.
    """
    per_item = detections.groupBy(*S.DETECTION_KEY, S.ITEM).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(S.TIME).alias("first_detected"),
        F.max(S.TIME).alias("last_detected"),
    )
    per_key = per_item.groupBy(*S.DETECTION_KEY).agg(
        F.sum("copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("item_names"),
        F.min("first_detected").alias("first_detected"),
        F.max("last_detected").alias("last_detected"),
        F.min(survivor_struct("first_detected", S.ITEM))["i"].alias("kept_item"),
    )
    return per_key.where(F.col("copies") >= 2).select(
        S.LOC_ID,
        S.CAMERA_ID,
        S.DETECTION_ID,
        "copies",
        "item_names",
        "first_detected",
        "last_detected",
        "kept_item",
    )


def location_name_conflicts(locations: DataFrame) -> DataFrame:
    """Location ids with two or more distinct non-null names, and the one the ranking uses.

    Takes conformed locations; ``names`` is ascending by code point and
    ``chosen_name`` is the greatest of them.
    """
    pairs = locations.where(F.col(S.LOC_NAME).isNotNull()).select(S.LOC_ID, S.LOC_NAME).distinct()
    return (
        pairs.groupBy(S.LOC_ID)
        .agg(
            F.sort_array(F.collect_list(S.LOC_NAME)).alias("names"),
            F.max(S.LOC_NAME).alias("chosen_name"),
        )
        .where(F.size("names") >= 2)
    )


def shared_location_names(locations: DataFrame) -> DataFrame:
    """Chosen names held by two or more location ids, with those ids ascending.

    The ranking groups by name, so the detections of these ids merge.
    """
    named = unique_locations(locations).where(F.col(S.LOC_NAME).isNotNull())
    return (
        named.groupBy(S.LOC_NAME)
        .agg(F.sort_array(F.collect_list(S.LOC_ID)).alias("location_ids"))
        .where(F.size("location_ids") >= 2)
    )


_NULL_FLAGS = {
    "null_location_ids": S.LOC_ID,
    "null_camera_ids": S.CAMERA_ID,
    "null_detection_ids": S.DETECTION_ID,
    "null_items": S.ITEM,
    "null_times": S.TIME,
}


def detection_quality_summary(raw_detections: DataFrame, locations: DataFrame) -> DataFrame:
    """One row describing a raw detections delivery against the location table.

    Counts nulls per column on the raw rows, then distinct keys (null ids as
    0), duplicate rows, keys whose copies carry different labels, and keys
    whose location id is not in the location table. Rows are summed per key,
    then per location id, in hash aggregates that combine map-side; labels
    take part as 64-bit hashes, of which two copies of a key differ if the
    smallest isn't the largest. The lookup of known ids sees one row per id.
    """
    check_schema(raw_detections, S.DETECTION_SPEC, "detections")
    flags = [F.col(c).isNull().cast("bigint").alias(name) for name, c in _NULL_FLAGS.items()]
    rows = raw_detections.select(
        id_or_zero(S.LOC_ID),
        id_or_zero(S.CAMERA_ID),
        id_or_zero(S.DETECTION_ID),
        F.xxhash64(F.col(S.ITEM).isNull(), S.ITEM).alias("__label"),
        *flags,
    )
    sums = [F.sum(name).alias(name) for name in _NULL_FLAGS]
    per_key = rows.groupBy(*S.DETECTION_KEY).agg(
        F.count(F.lit(1)).alias("rows"), (F.min("__label") != F.max("__label")).alias("differ"), *sums
    )
    per_loc = per_key.groupBy(S.LOC_ID).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.sum(F.col("differ").cast("bigint")).alias("conflicting"),
        *[F.sum(name).alias(name) for name in _NULL_FLAGS],
    )
    known = location_ids(locations).withColumn("__known", F.lit(True))
    marked = per_loc.join(known, S.LOC_ID, "left")

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return marked.agg(
        total("rows").alias("total_rows"),
        *[total(name).alias(name) for name in _NULL_FLAGS],
        total("keys").alias("distinct_keys"),
        (total("rows") - total("keys")).alias("duplicate_rows"),
        total("conflicting").alias("conflicting_keys"),
        total(F.when(F.col("__known").isNull(), F.col("keys"))).alias("unmatched_keys"),
    )


@F.pandas_udf(T.StringType())
def label_key(labels: pd.Series) -> pd.Series:
    """The form of a label that ignores case, spacing, underscores and Unicode form.

    Composed and decomposed spellings become one (NFC), letters are lower
    case, and every run of spaces, tabs, line breaks or underscores becomes
    one space, trimmed at both ends.
    """
    return labels.map(
        lambda s: None
        if s is None
        else _SEPARATORS.sub(" ", unicodedata.normalize("NFC", s).lower()).strip(" ")
    )


_SEPARATORS = re.compile(r"[ \t\n\r_]+")


def item_label_variants(survivors: DataFrame) -> DataFrame:
    """Labels that the ranking counts apart although they differ only in form.

    Per normalised label with two or more distinct stored spellings:
    label_key, variants (the spellings, ascending by code point) and
    detections (deduplicated detections carrying any of them). Labels are
    counted first, so the Python normaliser runs once per distinct label,
    not once per detection.
    """
    per_label = survivors.where(F.col(S.ITEM).isNotNull()).groupBy(S.ITEM).agg(
        F.count(F.lit(1)).alias("detections")
    )
    keyed = per_label.withColumn("label_key", label_key(F.col(S.ITEM)))
    return (
        keyed.groupBy("label_key")
        .agg(
            F.sort_array(F.collect_list(S.ITEM)).alias("variants"),
            F.sum("detections").cast("bigint").alias("detections"),
        )
        .where(F.size("variants") >= 2)
    )


def silent_locations(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Location ids in the location table without any detection, with their name.

    Repeated deliveries don't matter: deduplication never removes a location's last row.
    """
    active = detections.select(S.LOC_ID).distinct()
    return unique_locations(locations).join(active, S.LOC_ID, "left_anti")
