"""Every exact job against its SQL statement, run in DuckDB over the same tables.

The odd tables carry nulls, repeated rows and repeated keys; sf0.001 is the
smallest regular scale.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from tables import table_dir_views

from sightrank import job_statements as Q
from sightrank import jobs

EXACT_JOBS = {
    "scan_detections": (jobs.scan_detections, Q.SCAN_DETECTIONS_SQL),
    "scan_locations": (jobs.scan_locations, Q.SCAN_LOCATIONS_SQL),
    "conform_detections": (jobs.conform_detections, Q.CONFORM_DETECTIONS_SQL),
    "conform_locations": (jobs.conform_locations, Q.CONFORM_LOCATIONS_SQL),
    "write_dataset": (jobs.write_dataset, Q.SCAN_DETECTIONS_SQL),
    "count_locations": (jobs.count_locations, Q.COUNT_LOCATIONS_SQL),
    "dedup_detections": (jobs.dedup_detections, Q.DEDUP_DETECTIONS_SQL),
    "unique_locations": (jobs.unique_locations, Q.UNIQUE_LOCATIONS_SQL),
    "lookup_location": (jobs.lookup_location, Q.LOOKUP_LOCATION_SQL),
    "drop_unknown_locations": (jobs.drop_unknown_locations, Q.DROP_UNKNOWN_LOCATIONS_SQL),
    "unmatched_detections": (jobs.unmatched_detections, Q.UNMATCHED_DETECTIONS_SQL),
    "count_items": (jobs.count_items, Q.COUNT_ITEMS_SQL),
    "collect_items": (jobs.collect_items, Q.COLLECT_ITEMS_SQL),
    "sort_items": (jobs.sort_items, Q.SORT_ITEMS_SQL),
    "rank_items": (jobs.rank_items, Q.RANK_ITEMS_SQL),
    "top_items": (jobs.top_items, Q.TOP_ITEMS_SQL.format(top_x=3)),
    "format_ranking": (jobs.format_ranking, Q.FORMAT_RANKING_SQL),
    "top_items_per_location": (
        jobs.top_items_per_location,
        Q.TOP_ITEMS_PER_LOCATION_SQL.format(top_x=10),
    ),
    "read_ranking": (jobs.read_ranking, Q.TOP_ITEMS_PER_LOCATION_SQL.format(top_x=10)),
    "top_items_overall": (jobs.top_items_overall, Q.TOP_ITEMS_OVERALL_SQL.format(top_x=10)),
    "top_items_per_camera": (
        jobs.top_items_per_camera,
        Q.TOP_ITEMS_PER_CAMERA_SQL.format(top_x=5),
    ),
    "top_items_per_location_daily": (
        jobs.top_items_per_location_daily,
        Q.TOP_ITEMS_PER_LOCATION_DAILY_SQL.format(top_x=5),
    ),
    "hourly_item_counts": (jobs.hourly_item_counts, Q.HOURLY_ITEM_COUNTS_SQL),
    "detection_counts_per_location": (
        jobs.detection_counts_per_location,
        Q.DETECTION_COUNTS_PER_LOCATION_SQL,
    ),
    "duplicate_detection_keys": (jobs.duplicate_detection_keys, Q.DUPLICATE_DETECTION_KEYS_SQL),
    "location_name_conflicts": (jobs.location_name_conflicts, Q.LOCATION_NAME_CONFLICTS_SQL),
    "shared_location_names": (jobs.shared_location_names, Q.SHARED_LOCATION_NAMES_SQL),
    "detection_quality_summary": (
        jobs.detection_quality_summary,
        Q.DETECTION_QUALITY_SUMMARY_SQL,
    ),
    "item_label_variants": (jobs.item_label_variants, Q.ITEM_LABEL_VARIANTS_SQL),
    "silent_locations": (jobs.silent_locations, Q.SILENT_LOCATIONS_SQL),
    "items_seen_together": (jobs.items_seen_together, Q.ITEMS_SEEN_TOGETHER_SQL),
    "distinctive_items_per_location": (
        jobs.distinctive_items_per_location,
        Q.DISTINCTIVE_ITEMS_PER_LOCATION_SQL.format(top_x=10),
    ),
    "item_sightings": (jobs.item_sightings, Q.ITEM_SIGHTINGS_SQL.format(gap_ms=1_800_000)),
    "camera_activity_gaps": (jobs.camera_activity_gaps, Q.CAMERA_ACTIVITY_GAPS_SQL),
    "late_arrival_delays": (jobs.late_arrival_delays, Q.LATE_ARRIVAL_DELAYS_SQL),
    "overlapping_cameras": (jobs.overlapping_cameras, Q.OVERLAPPING_CAMERAS_SQL.format(apart_ms=2000)),
    "top_items_per_location_weekly": (
        jobs.top_items_per_location_weekly,
        Q.TOP_ITEMS_PER_LOCATION_WEEKLY_SQL.format(top_x=5),
    ),
    "item_surges": (jobs.item_surges, Q.ITEM_SURGES_SQL.format(threshold=3)),
    "load_detection_store": (jobs.load_detection_store, Q.LOAD_DETECTION_STORE_SQL),
    "merge_late_detections": (jobs.merge_late_detections, Q.MERGE_LATE_DETECTIONS_SQL),
    "late_batch_summary": (jobs.late_batch_summary, Q.LATE_BATCH_SUMMARY_SQL),
    "top_items_with_late_detections": (
        jobs.top_items_with_late_detections,
        Q.TOP_ITEMS_WITH_LATE_DETECTIONS_SQL.format(top_x=10),
    ),
    "ranking_changes_after_late": (
        jobs.ranking_changes_after_late,
        Q.RANKING_CHANGES_AFTER_LATE_SQL.format(top_x=10),
    ),
    "streaming_dedup_detections": (jobs.streaming_dedup_detections, Q.DEDUP_DETECTIONS_SQL),
    "streaming_item_counts": (jobs.streaming_item_counts, Q.COUNT_ITEMS_SQL),
    "streaming_top_items_per_location": (
        jobs.streaming_top_items_per_location,
        Q.TOP_ITEMS_PER_LOCATION_SQL.format(top_x=10),
    ),
    "streaming_merge_late_detections": (
        jobs.streaming_merge_late_detections,
        Q.MERGE_LATE_DETECTIONS_SQL,
    ),
}


def normalise(value):
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def rows_of_job(spark, job, folder):
    return Counter(normalise(tuple(r)) for r in job(spark, folder).collect())


def rows_of_sql(sql, folder):
    return Counter(normalise(r) for r in table_dir_views(folder).execute(sql).fetchall())


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(EXACT_JOBS))
def test_job_matches_statement(spark, data_root, scale, name):
    job, sql = EXACT_JOBS[name]
    folder = f"{data_root}/{scale}"
    got, expected = rows_of_job(spark, job, folder), rows_of_sql(sql, folder)
    assert got == expected, (list((got - expected).items())[:3], list((expected - got).items())[:3])


def test_job_columns_are_typed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    types = {
        name: [(f.name, f.dataType.simpleString()) for f in job(spark, folder).schema.fields]
        for name, (job, _) in EXACT_JOBS.items()
        if name in ("rank_items", "duplicate_detection_keys", "collect_items", "hourly_item_counts")
    }
    assert types["rank_items"] == [
        ("geographical_location", "string"),
        ("item_name", "string"),
        ("item_count", "bigint"),
        ("item_rank", "int"),
    ]
    assert [t for _, t in types["duplicate_detection_keys"]] == ["bigint"] * 7 + ["string"]
    assert types["collect_items"][1] == (
        "items",
        "array<struct<item_name:string,item_count:bigint>>",
    )
    assert types["hourly_item_counts"][1] == ("window_start", "timestamp")


def test_large_x_without_the_per_task_cut_is_still_exact(spark, data_root):
    folder = f"{data_root}/odd"
    got = rows_of_job(spark, lambda s, d: jobs.top_items(s, d, 1500), folder)
    expected = rows_of_sql(Q.TOP_ITEMS_SQL.format(top_x=1500), folder)
    assert got == expected
