"""Approximate reports stay within their error bounds of the exact values."""

from __future__ import annotations

from sightrank import jobs


def _by(rows, key, value):
    return {key(r): value(r) for r in rows}


def test_approx_distinct_detections_within_five_percent(spark, data_root):
    for scale in ("odd", "sf0.01"):
        folder = f"{data_root}/{scale}"
        exact = _by(
            jobs.dedup_detections(spark, folder).groupBy("geographical_location_oid").count().collect(),
            lambda r: r[0], lambda r: r[1],
        )
        approx = _by(
            jobs.approx_distinct_detections(spark, folder).collect(), lambda r: r[0], lambda r: r[1]
        )
        assert approx.keys() == exact.keys()
        for loc, n in exact.items():
            assert abs(approx[loc] - n) <= 0.05 * n, (loc, approx[loc], n)


def test_approx_cameras_within_five_percent(spark, data_root):
    for scale in ("odd", "sf0.01"):
        folder = f"{data_root}/{scale}"
        exact = _by(
            jobs.detection_counts_per_location(spark, folder).collect(),
            lambda r: r.geographical_location, lambda r: r.camera_count,
        )
        approx = _by(
            jobs.approx_distinct_cameras_per_location(spark, folder).collect(),
            lambda r: r.geographical_location, lambda r: r.approx_camera_count,
        )
        assert approx.keys() == exact.keys()
        for name, n in exact.items():
            assert abs(approx[name] - n) <= 0.05 * n, (name, approx[name], n)


def test_approx_item_counts_within_share_of_all(spark, data_root):
    folder = f"{data_root}/odd"
    exact = _by(jobs.count_items(spark, folder).collect(), lambda r: (r[0], r[1]), lambda r: r[2])
    approx = _by(jobs.approx_item_counts(spark, folder).collect(), lambda r: (r[0], r[1]), lambda r: r[2])
    total = sum(exact.values())
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - c) <= 0.001 * total for k, c in exact.items())


def test_approx_top_items_bounds(spark, data_root):
    folder = f"{data_root}/odd"
    x, e = 10, 0.01
    counts = {}
    for r in jobs.count_items(spark, folder).collect():
        counts.setdefault(r.geographical_location, {})[r.item_name] = r.item_count
    got = {}
    for r in jobs.approx_top_items_per_location(spark, folder, x).collect():
        got.setdefault(r.geographical_location, []).append(r)
    assert got.keys() == counts.keys()
    for name, items in counts.items():
        total = sum(items.values())
        ordered = sorted(items.values(), reverse=True)
        cx = ordered[x - 1] if len(ordered) >= x else 0
        rows = got[name]
        assert len(rows) <= x
        assert sorted(r.item_rank for r in rows) == list(range(1, len(rows) + 1))
        returned = {r.item_name for r in rows}
        for r in rows:
            assert abs(r.estimated_count - items[r.item_name]) <= e * total
            assert items[r.item_name] >= cx - 2 * e * total
        for item, c in items.items():
            if c > cx + 2 * e * total:
                assert item in returned


def test_small_locations_are_within_bounds(spark):
    from sightrank.operators.sketches import approx_distinct_detections

    # 20,000 locations with 10 to 19 detections each, made up for the test
    rows = spark.range(20_000).selectExpr(
        "id AS geographical_location_oid", "explode(sequence(1, 10 + id % 10)) AS detection_oid"
    ).selectExpr("*", "detection_oid % 3 AS video_camera_oid")
    counts = approx_distinct_detections(rows)
    off = "abs(approx_detections - (10 + geographical_location_oid % 10)) > 0.05 * (10 + geographical_location_oid % 10)"
    assert counts.where(off).count() == 0


def test_top_items_among_very_many_labels(spark):
    """A location with 60,000 labels, of which five stand out, and one where none does; both made up."""
    from sightrank.operators.sketches import approx_top_items_per_location

    frequent = spark.range(20_000).selectExpr("IF(id % 5 = 4, NULL, concat('often ', id % 5)) AS item_name")
    rare = spark.range(60_000).selectExpr("concat('rare ', id) AS item_name")
    rows = frequent.union(rare).selectExpr("1L AS geographical_location_oid", "item_name")
    rows = rows.union(rare.selectExpr("2L", "item_name")).repartition(7)
    names = spark.createDataFrame([(1, "busy"), (2, None)], "geographical_location_oid long, geographical_location string")
    found = approx_top_items_per_location(rows, names, 10).collect()
    busy = {r.item_name: r.estimated_count for r in found if r.geographical_location == "busy"}
    assert set(busy) >= {None, "often 0", "often 1", "often 2", "often 3"}
    assert all(abs(n - (1 if item and item.startswith("rare") else 4000)) <= 800 for item, n in busy.items())
    quiet = [r for r in found if r.geographical_location is None]
    assert quiet and all(abs(r.estimated_count - 1) <= 600 for r in quiet)
    assert approx_top_items_per_location(rows, names, 0).isEmpty()
