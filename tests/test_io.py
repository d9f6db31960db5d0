"""Parquet scans and writes: schema checks, overwrites, empty results, datasets."""

from __future__ import annotations

import pytest
from tables import detections_df, locations_df
from pyspark.sql import functions as F

from sightrank.functions.conform import SchemaError, conform_detections, conform_locations
from sightrank.operators.dedup import dedup_detections
from sightrank.operators.lookup import unique_locations
from sightrank.operators.ranking import count_items
from sightrank.operators.generate import generate_detections, generate_locations
from sightrank.plans.ranking_job import run_ranking_job
from sightrank.sources.parquet import (
    read_ranking,
    scan_detections,
    scan_locations,
    write_dataset,
    write_ranking,
)


def test_scan_checks_schema_before_rows(spark, tmp_dir):
    detections_df(spark, [(1, 1, 1, "a", 0)]).drop("item_name").write.parquet(f"{tmp_dir}/d")
    with pytest.raises(SchemaError, match="item_name"):
        scan_detections(spark, f"{tmp_dir}/d")
    spark.createDataFrame([(1.5, "x")], "geographical_location_oid double, geographical_location string").write.parquet(
        f"{tmp_dir}/l"
    )
    with pytest.raises(SchemaError, match="geographical_location_oid"):
        scan_locations(spark, f"{tmp_dir}/l")


def test_scan_keeps_values_and_copies(spark, tmp_dir):
    rows = [(None, 1, 1, " Car", None), (None, 1, 1, " Car", None), (0, 0, 0, None, 0)]
    detections_df(spark, rows).withColumn("extra", F.lit(1)).write.parquet(f"{tmp_dir}/d")
    assert sorted(map(tuple, scan_detections(spark, f"{tmp_dir}/d").collect()), key=str) == sorted(
        rows, key=str
    )


def test_write_ranking_replaces_larger_output(spark, tmp_dir):
    path = f"{tmp_dir}/ranking"
    big = spark.createDataFrame(
        [("P", str(i), f"item{i}") for i in range(1, 50)], "geographical_location string, item_rank string, item_name string"
    )
    write_ranking(big, path)
    small = spark.createDataFrame([("Q", "1", "a")], big.schema)
    write_ranking(small, path)
    assert [tuple(r) for r in read_ranking(spark, path).collect()] == [("Q", "1", "a")]


def test_empty_ranking_keeps_schema(spark, tmp_dir):
    dets, locs, out = f"{tmp_dir}/d", f"{tmp_dir}/l", f"{tmp_dir}/out"
    detections_df(spark, [(1, 1, 1, "a", 0)]).write.parquet(dets)
    locations_df(spark, [(1, "P")]).write.parquet(locs)
    result = run_ranking_job(spark, dets, locs, out, 0)
    assert result.count() == 0
    back = spark.read.parquet(out)
    assert [(f.name, f.dataType.simpleString(), f.nullable) for f in back.schema.fields] == [
        ("geographical_location", "string", True),
        ("item_rank", "string", True),
        ("item_name", "string", True),
    ]


def test_write_dataset_round_trip(spark, tmp_dir):
    dets = generate_detections(spark, locations=3, per_location=7)
    locs = generate_locations(spark, 3)
    base = f"{tmp_dir}/data"
    write_dataset(dets, locs, base)
    write_dataset(dets, locs, base)
    assert sorted(map(tuple, scan_detections(spark, f"{base}/detections.parquet").collect())) == sorted(
        map(tuple, dets.collect())
    )
    assert sorted(map(tuple, scan_locations(spark, f"{base}/geolocations.parquet").collect())) == sorted(
        map(tuple, locs.collect())
    )


def test_generated_layout(spark):
    dets = generate_detections(spark, locations=4, per_location=500, partitions=3)
    rows = dets.collect()
    assert len(rows) == 2000
    first = min(rows, key=lambda r: (r.geographical_location_oid, r.detection_oid))
    assert tuple(first) == (100001, 100001001, 100001000001, "Item_2", 1717000001000)
    assert {r.item_name for r in rows} == {f"Item_{k}" for k in range(1, 21)}
    assert len({r.video_camera_oid for r in rows}) == 4 * 200
    locs = generate_locations(spark, 4).collect()
    assert [tuple(r) for r in locs] == [(100000 + n, f"Location_{n}") for n in range(1, 5)]


def test_generated_bulk_ranking_ties(spark):
    dets = generate_detections(spark, locations=5, per_location=500)
    locs = generate_locations(spark, 5)
    counts = count_items(
        dedup_detections(conform_detections(dets)), unique_locations(conform_locations(locs))
    ).collect()
    assert len(counts) == 5 * 20 and {r.item_count for r in counts} == {25}


def test_ranking_job_removes_its_staging_table(spark, tmp_dir):
    import os

    from sightrank.session import checkpoint_root, remove_scratch

    dets, locs, out = f"{tmp_dir}/d", f"{tmp_dir}/l", f"{tmp_dir}/out"
    detections_df(spark, [(1, 1, 1, "a", 0)]).write.parquet(dets)
    locations_df(spark, [(1, "P")]).write.parquet(locs)
    root = checkpoint_root(spark).removeprefix("file:") + "/sightrank"
    before = set(os.listdir(root)) if os.path.isdir(root) else set()
    run_ranking_job(spark, dets, locs, out, 10)
    after = set(os.listdir(root)) if os.path.isdir(root) else set()
    assert not {name for name in after - before if name.startswith("ranking-staging")}
    with pytest.raises(ValueError):
        remove_scratch(spark, out)


def test_volume_layout_ranks_ties_by_item_name(spark, tmp_dir):
    base = f"{tmp_dir}/bulk"
    write_dataset(generate_detections(spark, 3), generate_locations(spark, 3), base)
    out = run_ranking_job(
        spark, f"{base}/detections.parquet", f"{base}/geolocations.parquet", f"{tmp_dir}/out", 10
    )
    rows = out.collect()
    assert len(rows) == 30
    expected = ["Item_1"] + [f"Item_{k}" for k in range(10, 19)]
    for n in (1, 2, 3):
        ranked = sorted((int(r.item_rank), r.item_name) for r in rows if r.geographical_location == f"Location_{n}")
        assert [name for _, name in ranked] == expected


def test_command_line_runs_the_job(spark, tmp_dir):
    from test_golden import GOLDEN_DETECTIONS, GOLDEN_LOCATIONS

    from sightrank.__main__ import main

    detections_df(spark, GOLDEN_DETECTIONS).write.parquet(f"{tmp_dir}/d")
    locations_df(spark, GOLDEN_LOCATIONS).write.parquet(f"{tmp_dir}/l")
    main([f"{tmp_dir}/d", f"{tmp_dir}/l", f"{tmp_dir}/out", "1"])
    assert {tuple(r) for r in read_ranking(spark, f"{tmp_dir}/out").collect()} == {
        ("Location_1", "1", "Item_1"),
        ("Location_2", "1", "Item_4"),
    }
