"""Edge cases of the ranking: keys, ties, names, nulls, limits, types and failures."""

from __future__ import annotations

from collections import Counter

import pytest
from tables import detections_df, locations_df
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightrank import schemas as S
from sightrank.functions.conform import SchemaError, conform_detections
from sightrank.operators.ranking import count_items
from sightrank.operators.dedup import dedup_by_place, dedup_detections, each_part
from sightrank.operators.lookup import unique_locations
from sightrank.functions.conform import conform_locations
from sightrank.plans.ranking_job import run_ranking_job, top_items_per_location
from sightrank.sources.parquet import read_ranking

# Small made-up inputs: (detections, locations, X, expected ranking rows).
CASES = [
    # one detection id on two cameras counts twice
    ([(1, 1, 1, "b", 0), (1, 2, 1, "b", 0), (1, 1, 2, "a", 0)], [(1, "P")], 2,
     {("P", "1", "b"), ("P", "2", "a")}),
    # copies disagree: the earliest wins
    ([(1, 1, 1, "a", 9), (1, 1, 1, "b", 5)], [(1, "P")], 2, {("P", "1", "b")}),
    # copies share a time: the smallest item wins, null last
    ([(1, 1, 1, None, 5), (1, 1, 1, "b", 5), (1, 1, 1, "a", 5)], [(1, "P")], 2,
     {("P", "1", "a")}),
    # two ids share a name: their counts merge
    ([(1, 1, 1, "b", 0), (2, 1, 1, "b", 0), (1, 1, 2, "a", 0)], [(1, "P"), (2, "P")], 2,
     {("P", "1", "b"), ("P", "2", "a")}),
    # one id with two names: the greatest name, no fan-out
    ([(1, 1, 1, "a", 0)], [(1, "Q"), (1, "P")], 2, {("Q", "1", "a")}),
    # unknown id and a location without detections
    ([(1, 1, 1, "a", 0), (9, 1, 2, "b", 0)], [(1, "P"), (2, "Q")], 2, {("P", "1", "a")}),
    # no detections
    ([], [(1, "P")], 2, set()),
    # no locations
    ([(1, 1, 1, "a", 0)], [], 2, set()),
    # tie at the cut: item ascending, null last
    ([(1, 1, 1, "b", 0), (1, 1, 2, None, 0), (1, 1, 3, "a", 0)], [(1, "P")], 2,
     {("P", "1", "a"), ("P", "2", "b")}),
    # X zero and negative
    ([(1, 1, 1, "a", 0)], [(1, "P")], 0, set()),
    ([(1, 1, 1, "a", 0)], [(1, "P")], -1, set()),
    # X large
    ([(1, 1, 1, "a", 0)], [(1, "P")], 5000, {("P", "1", "a")}),
    # null ids read as 0 in both dedup and lookup
    ([(None, None, None, "b", None), (0, None, 0, "b", 0), (0, 0, 0, "b", 0),
      (0, 1, 1, "a", 0), (0, 1, 2, "a", 0)], [(None, "Z")], 2,
     {("Z", "1", "a"), ("Z", "2", "b")}),
    # a null item is an ordinary item
    ([(1, 1, 1, None, 0), (1, 1, 2, None, 0), (1, 1, 3, "a", 0)], [(1, "P")], 2,
     {("P", "1", None), ("P", "2", "a")}),
    # a null location name is an ordinary name
    ([(1, 1, 1, "a", 0)], [(1, None)], 2, {(None, "1", "a")}),
    # text is compared exactly
    ([(1, 1, 1, "a", 0), (1, 1, 2, "a", 0), (1, 1, 3, "A", 0)], [(1, "P")], 2,
     {("P", "1", "a"), ("P", "2", "A")}),
]


@pytest.mark.parametrize("dets,locs,x,expected", CASES)
def test_ranking_edge_case(spark, dets, locs, x, expected):
    out = top_items_per_location(detections_df(spark, dets), locations_df(spark, locs), x)
    assert {tuple(r) for r in out.collect()} == expected


def test_unicode_forms_and_spaces_are_distinct_items(spark):
    composed, decomposed = "café", "café"
    dets = [(1, 1, i, item, 0) for i, item in enumerate([composed, decomposed, "car", "car "])]
    survivors = dedup_detections(conform_detections(detections_df(spark, dets)))
    names = unique_locations(conform_locations(locations_df(spark, [(1, "P")])))
    items = {r.item_name for r in count_items(survivors, names).collect()}
    assert items == {composed, decomposed, "car", "car "}


def test_count_is_bigint_and_rank_is_text(spark):
    survivors = dedup_detections(conform_detections(detections_df(spark, [(1, 1, 1, "a", 0)])))
    names = unique_locations(conform_locations(locations_df(spark, [(1, "P")])))
    assert count_items(survivors, names).schema["item_count"].dataType == T.LongType()
    out = top_items_per_location(
        detections_df(spark, [(1, 1, 1, "a", 0)]), locations_df(spark, [(1, "P")]), 10
    )
    assert out.schema["item_rank"].dataType == T.StringType()


def test_extra_reordered_and_narrow_columns_are_accepted(spark):
    raw = spark.createDataFrame(
        [("x", 1, 1, 1, "a", 0)],
        "extra string, detection_oid int, video_camera_oid int, geographical_location_oid int, "
        "item_name string, timestamp_detected int",
    )
    conformed = conform_detections(raw)
    assert conformed.columns == [
        "geographical_location_oid",
        "video_camera_oid",
        "detection_oid",
        "item_name",
        "timestamp_detected",
    ]
    assert all(conformed.schema[c].dataType == T.LongType() for c in conformed.columns if c != "item_name")


def test_missing_column_is_rejected_by_name(spark):
    raw = detections_df(spark, [(1, 1, 1, "a", 0)]).drop("video_camera_oid")
    with pytest.raises(SchemaError, match="video_camera_oid"):
        conform_detections(raw)


def test_text_id_is_rejected_by_name(spark):
    raw = detections_df(spark, [(1, 1, 1, "a", 0)]).withColumn(
        "detection_oid", F.col("detection_oid").cast("string")
    )
    with pytest.raises(SchemaError, match="detection_oid"):
        conform_detections(raw)


def test_failed_job_leaves_existing_output(spark, tmp_dir):
    dets_path, locs_path, out = f"{tmp_dir}/d", f"{tmp_dir}/l", f"{tmp_dir}/out"
    detections_df(spark, [(1, 1, 1, "a", 0)]).write.parquet(dets_path)
    locations_df(spark, [(1, "P")]).write.parquet(locs_path)
    run_ranking_job(spark, dets_path, locs_path, out, 10)
    before = {tuple(r) for r in read_ranking(spark, out).collect()}
    with pytest.raises(Exception):
        run_ranking_job(spark, f"{tmp_dir}/missing", locs_path, out, 10)
    bad = spark.createDataFrame([("x",)], "geographical_location_oid string")
    bad.write.parquet(f"{tmp_dir}/bad")
    with pytest.raises(SchemaError, match="geographical_location_oid"):
        run_ranking_job(spark, dets_path, f"{tmp_dir}/bad", out, 10)
    assert {tuple(r) for r in read_ranking(spark, out).collect()} == before == {("P", "1", "a")}


def test_failed_write_leaves_existing_output(spark, tmp_dir):
    from sightrank.sources.publish import publish

    path = f"{tmp_dir}/table"
    publish(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        publish(spark.range(9).selectExpr("IF(id = 8, raise_error('made to fail'), id) AS id"), path)
    assert spark.read.parquet(path).count() == 3
    publish(spark.read.parquet(path).where("id > 0"), path)
    assert spark.read.parquet(path).count() == 2


def test_label_variants_and_silent_locations(spark):
    from sightrank.operators.quality import item_label_variants, silent_locations

    composed, decomposed = "caf\u00e9", "cafe\u0301"
    labels = ["car", "Car", " car", "traffic_light", "traffic light", composed, decomposed, "bus", None]
    dets = [(1, 1, i, label, 0) for i, label in enumerate(labels)]
    survivors = dedup_detections(conform_detections(detections_df(spark, dets)))
    got = {r.label_key: (tuple(r.variants), r.detections) for r in item_label_variants(survivors).collect()}
    assert got == {
        "car": ((" car", "Car", "car"), 3),
        "traffic light": (("traffic light", "traffic_light"), 2),
        composed: ((decomposed, composed), 2),
    }
    locs = conform_locations(locations_df(spark, [(1, "P"), (2, "Q"), (2, "R"), (None, "Z")]))
    assert {tuple(r) for r in silent_locations(survivors, locs).collect()} == {(2, "R"), (0, "Z")}


def test_hot_locations_are_spread_without_changing_results(spark, data_root):
    from sightrank import jobs
    from sightrank.operators.lookup import drop_unknown_locations, lookup_location

    folder = f"{data_root}/odd"
    survivors = jobs.dedup_detections(spark, folder)
    names = jobs.unique_locations(spark, folder)
    locations = jobs.conform_locations(spark, folder)
    plain = sorted(map(tuple, survivors.join(names, "geographical_location_oid").collect()), key=str)
    for hot_rows in (10, 1000, 10**9):
        salted = lookup_location(survivors, names, hot_rows=hot_rows).select(*names.columns[:1], *[
            c for c in survivors.columns if c != "geographical_location_oid"], "geographical_location")
        assert sorted(map(tuple, salted.collect()), key=str) == plain
        kept = drop_unknown_locations(survivors, locations, hot_rows=hot_rows)
        assert kept.count() == len(plain)


def test_quality_summary_counts_label_conflicts_with_null_as_a_value(spark):
    from sightrank.operators.quality import detection_quality_summary

    # made up for the test: keys with one label, two labels, a label and null, only nulls
    dets = [
        (1, 1, 1, "a", 0), (1, 1, 1, "a", 1),
        (1, 1, 2, "a", 0), (1, 1, 2, "b", 0),
        (1, 1, 3, "a", 0), (1, 1, 3, None, 0),
        (1, 1, 4, None, 0), (1, 1, 4, None, 0),
        (None, 1, 5, "a", None),
    ]
    locs = conform_locations(locations_df(spark, [(1, "P")]))
    row = detection_quality_summary(detections_df(spark, dets), locs).collect()[0]
    assert (row.total_rows, row.distinct_keys, row.duplicate_rows) == (9, 5, 4)
    assert (row.conflicting_keys, row.unmatched_keys) == (2, 1)
    assert (row.null_location_ids, row.null_items, row.null_times) == (1, 3, 1)


def test_hot_key_threshold_is_read_at_call_time(spark, monkeypatch):
    import sightrank.operators.lookup as lookup

    survivors = dedup_detections(conform_detections(detections_df(
        spark, [(1, 1, i, "a", 0) for i in range(6)] + [(2, 1, 0, "b", 0)]
    )))
    names = unique_locations(conform_locations(locations_df(spark, [(1, "P"), (2, "Q")])))
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 2)
    plan = lookup.lookup_location(survivors, names)._jdf.queryExecution().optimizedPlan().toString()
    assert "> 2)" in plan
    assert lookup.lookup_location(survivors, names).count() == 7


def test_parts_by_place_hold_the_same_survivors(spark):
    rows = [(loc, i % 3, i, "car", i) for loc in range(300) for i in range(10)]
    rows += [(None, None, None, item, at) for item in (None, "b", "a") for at in (None, 5)]
    rows += [(loc, camera, i, None, at) for loc, camera, i, _, at in rows[:900]]
    rows += [(7, 1, 1000 + i % 900, "bus", i) for i in range(2000)]
    detections = conform_detections(detections_df(spark, rows))
    parts = dedup_by_place(detections, [S.LOC_ID])
    together, busy = ({r[0] for r in part.select(S.LOC_ID).distinct().collect()} for part in parts)
    assert 7 in busy and not together & busy and len(together) > 200
    found = each_part(parts, lambda part: part).collect()
    assert Counter(found) == Counter(dedup_detections(detections).collect())
    assert each_part(dedup_by_place(detections.limit(0), [S.LOC_ID]), lambda part: part).count() == 0
