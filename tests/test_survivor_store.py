"""The divided store of survivors: what deliveries rewrite, versions, and stops on the way."""

from __future__ import annotations

import random

import pytest
from tables import detections_df

from sightrank.operators.dedup import dedup_detections
from sightrank.sources import survivor_store as store
from sightrank.sources.files import Files


def made_up(seed, count):
    rng = random.Random(seed)
    return [(rng.randint(1, 4), 1, rng.randint(1, 400), rng.choice(["car", "bus", None]), rng.randint(1, 99)) for _ in range(count)]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_small_deliveries_rewrite_little(spark, tmp_dir):
    path, everything = f"{tmp_dir}/store", made_up(1, 600)
    store.upsert(detections_df(spark, everything), path, parts=8)
    large = store._version(spark, path)[2]
    for i in range(12):
        rows = made_up(100 + i, 2)
        everything += rows
        store.upsert(detections_df(spark, rows), path)
    number, parts, pieces = store._version(spark, path)
    assert (number, parts) == (12, 8)
    assert all(pieces[part][0] == large[part][0] for part in large)  # the large pieces were never rewritten
    assert max(map(len, pieces.values())) <= 4
    expected = dedup_detections(detections_df(spark, everything))
    assert rows_of(store.read(spark, path)) == rows_of(expected)
    keys = detections_df(spark, everything[-3:])
    some = store.read(spark, path, keys=keys)
    assert rows_of(some) == rows_of(expected.join(keys.select("detection_oid", "video_camera_oid", "geographical_location_oid"),
                                    ["detection_oid", "video_camera_oid", "geographical_location_oid"], "left_semi")
                                    .select(some.columns))
    store.upsert(detections_df(spark, everything), path)
    assert {len(x) for x in store._version(spark, path)[2].values()} == {1}
    unused = store.unused_pieces(spark, path, 13)
    files = Files(spark, path)
    assert len(unused) > 8 and all(files.exists(x) for x in unused)
    assert store.unused_pieces(spark, path, 0) != unused


def test_a_numbered_delivery_replaces_its_own_result(spark, tmp_dir):
    path = f"{tmp_dir}/store"
    store.upsert(detections_df(spark, [(1, 1, 1, "car", 10)]), path, version=0)
    for item in ("bus", "van"):
        store.upsert(detections_df(spark, [(1, 1, 2, item, 10)]), path, version=1)
    assert rows_of(store.read(spark, path)) == [(1, 1, 1, "car", 10), (1, 1, 2, "van", 10)]
    assert rows_of(store.read(spark, path, before_version=1)) == [(1, 1, 1, "car", 10)]
    assert store.read(spark, path, before_version=0).isEmpty()


def test_a_stop_before_the_version_is_whole_changes_nothing(spark, tmp_dir):
    path = f"{tmp_dir}/store"
    store.upsert(detections_df(spark, [(1, 1, 1, "car", 10)]), path)
    with pytest.MonkeyPatch.context() as patch:
        write = Files.write
        patch.setattr(Files, "write", lambda self, file, text: write(self, file, text[: len(text) // 2]))
        store.upsert(detections_df(spark, [(1, 1, 2, "bus", 10)]), path)
    assert rows_of(store.read(spark, path)) == [(1, 1, 1, "car", 10)]
    store.upsert(detections_df(spark, [(1, 1, 3, "van", 10)]), path)
    assert rows_of(store.read(spark, path)) == [(1, 1, 1, "car", 10), (1, 1, 3, "van", 10)]


def test_an_empty_store(spark, tmp_dir):
    path = f"{tmp_dir}/store"
    assert not store.has_version(spark, path) and store.read(spark, path).isEmpty()
    store.upsert(detections_df(spark, []), path)
    assert store.has_version(spark, path) and store.read(spark, path).isEmpty()


def test_several_tasks_write_a_large_part(spark, tmp_dir):
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(40_000).selectExpr("id % 9 AS geographical_location_oid", "id % 7 AS video_camera_oid", "id AS detection_oid", "'car' AS item_name", "id * 7919 AS timestamp_detected")
        delivered = store.upsert(rows, f"{tmp_dir}/store", parts=1)
    finally:
        for name in small:
            spark.conf.unset(name)
    assert delivered.count() == 40_000 and len(delivered.inputFiles()) > 1
