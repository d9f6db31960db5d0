"""Schema checks and binding raw rows to the fixed detection and location schemas.

The check runs on the schema Spark reads from the Parquet footers, so a bad
input fails before any row is read, with an error that names the column.
Binding is a single projection that Catalyst fuses into the scan stage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightrank import schemas as S

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


class SchemaError(ValueError):
    """An input table lacks a required column or holds it with the wrong type."""


def check_schema(df: DataFrame, spec: Mapping[str, str], table: str) -> None:
    """Raise SchemaError unless ``df`` has every column of ``spec`` with an allowed type.

    Extra columns and any column order are fine; integral columns narrower
    than 64 bits are accepted and widened later.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    for name, kind in spec.items():
        if name not in found:
            raise SchemaError(f"{table}: missing column {name!r}")
        dtype = found[name]
        if kind == "integer" and not isinstance(dtype, _INTEGRAL):
            raise SchemaError(
                f"{table}: column {name!r} must be an integer, found {dtype.simpleString()}"
            )
        if kind == "string" and not isinstance(dtype, T.StringType):
            raise SchemaError(
                f"{table}: column {name!r} must be a string, found {dtype.simpleString()}"
            )


def id_or_zero(name: str) -> Column:
    """The column as a 64-bit integer with null read as 0, so null and a real 0 match."""
    return F.coalesce(F.col(name).cast("bigint"), F.lit(0).cast("bigint")).alias(name)


def select_typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pick the schema's columns by name, in its order, cast to its types; values unchanged."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_detections(df: DataFrame) -> DataFrame:
    """Bind raw detection rows to the five-column schema, reading null ids and times as 0.

    One output row per input row; item_name is kept exactly as stored.
    """
    check_schema(df, S.DETECTION_SPEC, "detections")
    return df.select(
        id_or_zero(S.LOC_ID),
        id_or_zero(S.CAMERA_ID),
        id_or_zero(S.DETECTION_ID),
        F.col(S.ITEM),
        id_or_zero(S.TIME),
    )


def conform_locations(df: DataFrame) -> DataFrame:
    """Bind raw location rows to the two-column schema, reading a null id as 0."""
    check_schema(df, S.LOCATION_SPEC, "geolocations")
    return df.select(id_or_zero(S.LOC_ID), F.col(S.LOC_NAME))


def conform_late_detections(df: DataFrame) -> DataFrame:
    """Bind a late delivery to the detection columns plus its ingest_batch number."""
    check_schema(df, S.LATE_SPEC, "late_detections")
    return df.select(
        F.col(S.BATCH).cast("bigint").alias(S.BATCH),
        id_or_zero(S.LOC_ID),
        id_or_zero(S.CAMERA_ID),
        id_or_zero(S.DETECTION_ID),
        F.col(S.ITEM),
        id_or_zero(S.TIME),
    )


# SQL statements of the same bindings, over tables named detections and
# geolocations; the tests run them in a second engine as an independent check.
CONFORMED_CTE = """conformed AS (
  SELECT COALESCE(geographical_location_oid, 0) AS geographical_location_oid,
         COALESCE(video_camera_oid, 0) AS video_camera_oid,
         COALESCE(detection_oid, 0) AS detection_oid,
         item_name,
         COALESCE(timestamp_detected, 0) AS timestamp_detected
  FROM detections
)"""

LOCS_CTE = """locs AS (
  SELECT COALESCE(geographical_location_oid, 0) AS geographical_location_oid,
         geographical_location
  FROM geolocations
)"""

CONFORM_DETECTIONS_SQL = f"WITH {CONFORMED_CTE} SELECT * FROM conformed"

CONFORM_LOCATIONS_SQL = f"WITH {LOCS_CTE} SELECT * FROM locs"
