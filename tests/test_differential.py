"""Jobs against their SQL statements on random small tables (differential testing).

Hypothesis builds made-up tables with nulls, zero ids, repeated keys, labels that
differ only in case or spacing, shared and repeated location names and late
batches; each table set is written to Parquet and every job below must return
exactly what its SQL statement returns in DuckDB.
"""

from __future__ import annotations

import tempfile
from collections import Counter

from tables import table_dir_views
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightrank import job_statements as Q
from sightrank import jobs
from sightrank import schemas as S

small_id = st.one_of(st.none(), st.integers(0, 3))
label = st.one_of(st.none(), st.sampled_from(["car", "Car", "car ", "bus", "é", "é"]))
time_ms = st.one_of(st.none(), st.sampled_from([0, 5, 3_600_000, 90_000_000]))
detection = st.tuples(small_id, small_id, small_id, label, time_ms)
location = st.tuples(small_id, st.one_of(st.none(), st.sampled_from(["P", "Q", "p", "P "])))
late_row = st.tuples(st.integers(1, 3), small_id, small_id, small_id, label, time_ms)

JOBS = {
    "dedup_detections": (jobs.dedup_detections, Q.DEDUP_DETECTIONS_SQL),
    "lookup_location": (jobs.lookup_location, Q.LOOKUP_LOCATION_SQL),
    "count_items": (jobs.count_items, Q.COUNT_ITEMS_SQL),
    "rank_items": (jobs.rank_items, Q.RANK_ITEMS_SQL),
    "top_items_per_location": (
        lambda spark, d: jobs.top_items_per_location(spark, d, 2),
        Q.TOP_ITEMS_PER_LOCATION_SQL.format(top_x=2),
    ),
    "unmatched_detections": (jobs.unmatched_detections, Q.UNMATCHED_DETECTIONS_SQL),
    "duplicate_detection_keys": (jobs.duplicate_detection_keys, Q.DUPLICATE_DETECTION_KEYS_SQL),
    "detection_quality_summary": (jobs.detection_quality_summary, Q.DETECTION_QUALITY_SUMMARY_SQL),
    "detection_counts_per_location": (
        jobs.detection_counts_per_location,
        Q.DETECTION_COUNTS_PER_LOCATION_SQL,
    ),
    "late_batch_summary": (jobs.late_batch_summary, Q.LATE_BATCH_SUMMARY_SQL),
    "merge_late_detections": (jobs.merge_late_detections, Q.MERGE_LATE_DETECTIONS_SQL),
    "ranking_changes_after_late": (
        lambda spark, d: jobs.ranking_changes_after_late(spark, d, 2),
        Q.RANKING_CHANGES_AFTER_LATE_SQL.format(top_x=2),
    ),
}


def _write_tables(spark, dets, locs, late) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame(dets, S.DETECTIONS).coalesce(1).write.parquet(
        f"{folder}/detections.parquet"
    )
    spark.createDataFrame(locs, S.LOCATIONS).coalesce(1).write.parquet(
        f"{folder}/geolocations.parquet"
    )
    spark.createDataFrame(late, S.LATE_DETECTIONS).coalesce(1).write.parquet(
        f"{folder}/late_detections.parquet"
    )
    return folder


def _normalise(value):
    if isinstance(value, (list, tuple)):
        return tuple(_normalise(v) for v in value)
    return value


@settings(
    max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)
@given(
    st.lists(detection, min_size=1, max_size=30),
    st.lists(location, max_size=5),
    st.lists(late_row, max_size=12),
)
def test_jobs_match_statements_on_random_tables(spark, dets, locs, late):
    folder = _write_tables(spark, dets, locs, late)
    duck = table_dir_views(folder)
    for name, (job, sql) in JOBS.items():
        got = Counter(_normalise(tuple(r)) for r in job(spark, folder).collect())
        expected = Counter(_normalise(r) for r in duck.execute(sql).fetchall())
        assert got == expected, name
