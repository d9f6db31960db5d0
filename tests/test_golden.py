"""The eleven-detection golden case, end to end and at every intermediate step."""

from __future__ import annotations

from tables import detections_df, locations_df

from sightrank.functions.conform import conform_detections, conform_locations
from sightrank.operators.dedup import dedup_detections
from sightrank.operators.lookup import unique_locations
from sightrank.operators.ranking import count_items
from sightrank.plans.ranking_job import top_items_per_location

# The classic eleven-row example, made up for testing: location, camera, detection, item, time.
GOLDEN_DETECTIONS = [
    (1001, 5001, 9001, "Item_1", 1717000000000),
    (1001, 5001, 9002, "Item_2", 1717000000010),
    (1001, 5002, 9001, "Item_1", 1717000000020),  # same detection id, other camera: kept
    (1001, 5002, 9001, "Item_1", 1717000000020),  # exact copy: dropped
    (1002, 5003, 9003, "Item_3", 1717000000030),
    (1002, 5004, 9004, "Item_3", 1717000000040),
    (1002, 5004, 9005, "Item_4", 1717000000050),
    (1002, 5004, 9004, "Item_3", 1717000000060),  # same key, later time: dropped
    (1002, 5004, 9004, "Item_3", 1717000000070),  # same key, later time: dropped
    (1002, 5004, 9006, "Item_4", 1717000000070),
    (1002, 5004, 9007, "Item_4", 1717000000080),
]
GOLDEN_LOCATIONS = [(1001, "Location_1"), (1002, "Location_2")]


def test_golden_dedup_keeps_eight(spark):
    dets = conform_detections(detections_df(spark, GOLDEN_DETECTIONS))
    survivors = dedup_detections(dets).collect()
    assert len(survivors) == 8
    times = {(r.detection_oid, r.video_camera_oid): r.timestamp_detected for r in survivors}
    assert times[(9004, 5004)] == 1717000000040


def test_golden_counts(spark):
    survivors = dedup_detections(conform_detections(detections_df(spark, GOLDEN_DETECTIONS)))
    names = unique_locations(conform_locations(locations_df(spark, GOLDEN_LOCATIONS)))
    counts = {tuple(r) for r in count_items(survivors, names).collect()}
    assert counts == {
        ("Location_1", "Item_1", 2),
        ("Location_1", "Item_2", 1),
        ("Location_2", "Item_4", 3),
        ("Location_2", "Item_3", 2),
    }


def test_golden_ranking_for_any_x_from_two(spark):
    dets = detections_df(spark, GOLDEN_DETECTIONS)
    locs = locations_df(spark, GOLDEN_LOCATIONS)
    expected = {
        ("Location_1", "1", "Item_1"),
        ("Location_1", "2", "Item_2"),
        ("Location_2", "1", "Item_4"),
        ("Location_2", "2", "Item_3"),
    }
    for x in (2, 3, 10):
        assert {tuple(r) for r in top_items_per_location(dets, locs, x).collect()} == expected


def test_golden_output_schema(spark):
    out = top_items_per_location(
        detections_df(spark, GOLDEN_DETECTIONS), locations_df(spark, GOLDEN_LOCATIONS), 10
    )
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("geographical_location", "string"),
        ("item_rank", "string"),
        ("item_name", "string"),
    ]
