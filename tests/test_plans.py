"""The physical plan of the ranking: what the optimizer must keep doing at scale."""

from __future__ import annotations

from tables import detections_df

from sightrank import jobs
from sightrank.operators import together
from sightrank.plans.ranking_job import top_items_per_location
from sightrank.session import stored_once


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_root):
    folder = f"{data_root}/sf0.001"
    out = top_items_per_location(
        jobs.scan_detections(spark, folder), jobs.scan_locations(spark, folder), 10
    )
    out.collect()
    plan = _plan(out)
    # dedup and top-k are cut inside every task before their shuffles
    assert plan.count("WindowGroupLimit") >= 2
    # the small dimension is broadcast, not shuffled with the detections
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    # counts are partially aggregated before the shuffle
    assert "HashAggregate" in plan
    # nothing runs in Python
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = _plan(jobs.approx_distinct_detections(spark, folder))
    read = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "detection_oid" in read and "video_camera_oid" in read
    assert "item_name" not in read and "timestamp_detected" not in read


def test_shuffle_join_when_dimension_is_too_large_to_broadcast(spark, data_root):
    folder = f"{data_root}/odd"
    with_broadcast = sorted(map(tuple, jobs.count_items(spark, folder).collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.count_items(spark, folder)
        without = sorted(map(tuple, df.collect()), key=str)
        plan = _plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert without == with_broadcast


def test_late_rankings_scan_detections_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    df = jobs.ranking_changes_after_late(spark, folder)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    scans = [line for line in final.split("\n") if "FileScan parquet" in line and "detections" in line]
    assert len(scans) == 2  # detections and late_detections, once each


def test_per_camera_top_x_is_cut_before_the_shuffle(spark, data_root):
    df = jobs.top_items_per_camera(spark, f"{data_root}/sf0.001")
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    assert final.count("WindowGroupLimit") >= 4  # partial and final, for dedup and for top X


def test_approximate_distinct_count_does_not_deduplicate(spark, data_root):
    df = jobs.approx_distinct_detections(spark, f"{data_root}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "Window" not in plan
    assert "hll_sketch_agg" in plan


def many_places(spark, folder: str) -> str:
    """A folder of tables with detections at many locations, each with a pair of items and one that is alone."""
    rows = [(loc, i % 2, i, item, hour * 3_600_000) for loc in range(400) for i, (item, hour) in enumerate([("car", 1), ("bus", 1), ("van", 2)])]
    detections_df(spark, rows).write.parquet(f"{folder}/detections.parquet")
    return folder


def test_items_of_an_occasion_meet_in_one_shuffle(spark, tmp_dir, monkeypatch):
    shuffles, rows = {}, {}

    def watched(df, purpose):
        shuffles[purpose], rows[purpose] = _plan(df).count("Exchange"), df.count()
        return stored_once(df, purpose)

    monkeypatch.setattr(together, "stored_once", watched)
    (pair,) = jobs.items_seen_together(spark, many_places(spark, tmp_dir)).collect()
    assert tuple(pair) == ("bus", "car", 400, 400, 400, 2.0)
    assert shuffles["items-per-occasion"] == 1
    assert (rows["items-per-occasion"], rows["numbered-items"]) == (1200, 800)


def test_sightings_take_one_shuffle(spark, tmp_dir):
    found = jobs.item_sightings(spark, many_places(spark, tmp_dir))
    assert _plan(found).count("Exchange") == 1
    assert found.count() == 1200
