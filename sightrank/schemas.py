"""Column names and table schemas of the camera-detection data.

Four input tables and one result:

* ``detections``: what the cameras saw, one row per delivered detection copy.
* ``geolocations``: the name of each location id.
* ``late_detections``: a later delivery of detections, in numbered batches.
* ``late_receipts``: when each location's share of such a batch arrived.
* ``ranking``: the stored result, the top items of each location name.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOC_ID = "geographical_location_oid"
CAMERA_ID = "video_camera_oid"
DETECTION_ID = "detection_oid"
ITEM = "item_name"
TIME = "timestamp_detected"
LOC_NAME = "geographical_location"
BATCH = "ingest_batch"
RECEIVED = "received_at"
RANK = "item_rank"
COUNT = "item_count"

# A detection is identified by these three ids together; detection_oid alone
# recurs on other cameras and locations.
DETECTION_KEY = (DETECTION_ID, CAMERA_ID, LOC_ID)

DETECTION_COLUMNS = (LOC_ID, CAMERA_ID, DETECTION_ID, ITEM, TIME)
LOCATION_COLUMNS = (LOC_ID, LOC_NAME)
RANKING_COLUMNS = (LOC_NAME, RANK, ITEM)

DETECTIONS = T.StructType(
    [
        T.StructField(LOC_ID, T.LongType()),
        T.StructField(CAMERA_ID, T.LongType()),
        T.StructField(DETECTION_ID, T.LongType()),
        T.StructField(ITEM, T.StringType()),
        T.StructField(TIME, T.LongType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField(LOC_ID, T.LongType()),
        T.StructField(LOC_NAME, T.StringType()),
    ]
)

LATE_DETECTIONS = T.StructType(
    [
        T.StructField(BATCH, T.LongType()),
        T.StructField(DETECTION_ID, T.LongType()),
        T.StructField(CAMERA_ID, T.LongType()),
        T.StructField(LOC_ID, T.LongType()),
        T.StructField(ITEM, T.StringType()),
        T.StructField(TIME, T.LongType()),
    ]
)

RECEIPTS = T.StructType([T.StructField(name, T.LongType()) for name in (BATCH, LOC_ID, RECEIVED)])

RANKING = T.StructType(
    [
        T.StructField(LOC_NAME, T.StringType()),
        T.StructField(RANK, T.StringType()),
        T.StructField(ITEM, T.StringType()),
    ]
)

# What each input column must hold: "integer" accepts any integral type and
# widens it to 64 bits; "string" must already be text.
DETECTION_SPEC = {
    LOC_ID: "integer",
    CAMERA_ID: "integer",
    DETECTION_ID: "integer",
    ITEM: "string",
    TIME: "integer",
}
LOCATION_SPEC = {LOC_ID: "integer", LOC_NAME: "string"}
LATE_SPEC = {BATCH: "integer", **DETECTION_SPEC}
RECEIPT_SPEC = {BATCH: "integer", LOC_ID: "integer", RECEIVED: "integer"}
RANKING_SPEC = {LOC_NAME: "string", RANK: "string", ITEM: "string"}
