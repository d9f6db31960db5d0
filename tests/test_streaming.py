"""Streaming jobs: final results equal the batch jobs, across restarts and batch sizes."""

from __future__ import annotations

import os
import random

import pytest

from tables import detections_df, locations_df
from pyspark.sql import functions as F

from sightrank import jobs
from sightrank import schemas as S
from sightrank.functions.conform import conform_detections, conform_locations
from sightrank.operators.dedup import dedup_detections
from sightrank.operators.late import merge_late_detections
from sightrank.operators.lookup import unique_locations
from sightrank.operators.ranking import count_items
from sightrank.functions.conform import conform_late_detections
from sightrank.plans.ranking_job import top_items_per_location
from sightrank.sources.parquet import read_ranking
from sightrank.streaming.counts import start_count_stream
from sightrank.streaming.dedup import start_dedup_stream, start_late_merge_stream
from sightrank.streaming.store import read_store

ITEMS = ["car", "Car", "car ", "bus", None, "person"]


def _made_up_detections(seed: int, n: int = 400):
    """Made up for the test: few keys, many copies, ties, nulls and unknown ids."""
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        rows.append(
            (
                rng.choice([1, 2, 3, None, 0]),
                rng.choice([10, 11, None]),
                rng.randint(0, 40),
                rng.choice(ITEMS),
                rng.choice([1000, 2000, 3000, None, 5_000_000]),
            )
        )
    return rows


# Made up for the test: a shared name, an id with two names and a null id.
LOCATIONS = [(1, "North Gate"), (2, "North Gate"), (3, "Depot"), (3, "depot"), (None, "Zero")]


def _write_files(spark, rows, folder, pieces):
    size = (len(rows) + pieces - 1) // pieces
    for k in range(pieces):
        part = rows[k * size : (k + 1) * size]
        detections_df(spark, part).coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_dedup_stream_restarts_without_loss(spark, tmp_dir):
    rows = _made_up_detections(1)
    source, store, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/store", f"{tmp_dir}/ckpt"
    _write_files(spark, rows[:200], source, 3)
    start_dedup_stream(spark, source, store, ckpt, max_files_per_trigger=1).awaitTermination()
    _write_files(spark, rows[200:], f"{source}/later", 2)
    start_dedup_stream(spark, source, store, ckpt, max_files_per_trigger=1).awaitTermination()
    expected = dedup_detections(conform_detections(detections_df(spark, rows)))
    assert _rows(read_store(spark, store)) == _rows(expected)


@pytest.mark.parametrize("survivors_in", ["store", "state"])
def test_count_and_top_stream_follow_replaced_survivors(spark, tmp_dir, survivors_in):
    rows = _made_up_detections(2)
    # a better copy arriving in the last file moves a count to another item
    rows.append((1, 10, 7, "late-better", -5))
    source = f"{tmp_dir}/src"
    _write_files(spark, rows, source, 4)
    names = unique_locations(conform_locations(locations_df(spark, LOCATIONS)))
    counts_path, ranking_path = f"{tmp_dir}/counts", f"{tmp_dir}/ranking"
    start_count_stream(
        spark, source, names, f"{tmp_dir}/store", f"{tmp_dir}/deltas", counts_path, f"{tmp_dir}/ckpt",
        ranking_path=ranking_path, top_x=3, max_files_per_trigger=1, survivors_in=survivors_in,
    ).awaitTermination()
    survivors = dedup_detections(conform_detections(detections_df(spark, rows)))
    assert _rows(spark.read.parquet(counts_path)) == _rows(count_items(survivors, names))
    expected_top = top_items_per_location(
        detections_df(spark, rows), locations_df(spark, LOCATIONS), 3
    )
    assert _rows(read_ranking(spark, ranking_path)) == _rows(expected_top)


def test_late_merge_stream_equals_batch_merge(spark, tmp_dir):
    base_rows = _made_up_detections(3, 200)
    late_rows = [(1 + i % 3, *_reorder(r)) for i, r in enumerate(_made_up_detections(4, 150))]
    late = spark.createDataFrame(late_rows, S.LATE_DETECTIONS)
    for batch in (1, 2, 3):
        late.where(F.col(S.BATCH) == batch).coalesce(1).write.parquet(f"{tmp_dir}/late/b{batch}")
    base = dedup_detections(conform_detections(detections_df(spark, base_rows)))
    store, ckpt = f"{tmp_dir}/store", f"{tmp_dir}/ckpt"
    start_late_merge_stream(
        spark, base, f"{tmp_dir}/late", store, ckpt, max_files_per_trigger=1
    ).awaitTermination()
    expected = merge_late_detections(
        conform_detections(detections_df(spark, base_rows)), conform_late_detections(late)
    )
    assert _rows(read_store(spark, store)) == _rows(expected)


def _reorder(row):
    loc, cam, det, item, t = row
    return det, cam, loc, item, t


@pytest.mark.parametrize("survivors_in", ["store", "state"])
def test_count_stream_restart_counts_each_detection_once(spark, tmp_dir, survivors_in):
    rows = _made_up_detections(5)
    source = f"{tmp_dir}/src"
    names = unique_locations(conform_locations(locations_df(spark, LOCATIONS)))
    paths = dict(
        store_path=f"{tmp_dir}/store",
        deltas_path=f"{tmp_dir}/deltas",
        counts_path=f"{tmp_dir}/counts",
        checkpoint_path=f"{tmp_dir}/ckpt",
    )
    _write_files(spark, rows[:250], source, 2)
    start_count_stream(
        spark, source, names, max_files_per_trigger=1, survivors_in=survivors_in, **paths
    ).awaitTermination()
    # the same files again under another name: repeated deliveries change nothing
    _write_files(spark, rows[:100] + rows[250:], f"{source}/later", 3)
    start_count_stream(
        spark, source, names, max_files_per_trigger=1, survivors_in=survivors_in, **paths
    ).awaitTermination()
    survivors = dedup_detections(conform_detections(detections_df(spark, rows)))
    assert _rows(spark.read.parquet(paths["counts_path"])) == _rows(count_items(survivors, names))


@pytest.mark.parametrize("seed,pieces", [(11, 1), (12, 3), (13, 7)])
def test_dedup_stream_any_order_and_batch_sizes(spark, tmp_dir, seed, pieces):
    rows = _made_up_detections(seed, 300)
    random.Random(seed).shuffle(rows)
    source = f"{tmp_dir}/src"
    _write_files(spark, rows, source, pieces)
    store, ckpt = f"{tmp_dir}/store", f"{tmp_dir}/ckpt"
    start_dedup_stream(spark, source, store, ckpt, max_files_per_trigger=2).awaitTermination()
    expected = dedup_detections(conform_detections(detections_df(spark, rows)))
    assert _rows(read_store(spark, store)) == _rows(expected)


def test_unknown_survivor_keeper_is_rejected(spark, tmp_dir):
    names = unique_locations(conform_locations(locations_df(spark, [(1, "P")])))
    detections_df(spark, [(1, 1, 1, "a", 0)]).write.parquet(f"{tmp_dir}/src/a")
    with pytest.raises(ValueError, match="survivors_in"):
        start_count_stream(
            spark, f"{tmp_dir}/src", names, f"{tmp_dir}/store", f"{tmp_dir}/deltas",
            f"{tmp_dir}/counts", f"{tmp_dir}/ckpt", survivors_in="memory",
        )


def _deliver(spark, tables_dir, rows, name):
    """Add a file to the made-up detections table."""
    detections_df(spark, rows).coalesce(1).write.parquet(f"{tables_dir}/detections.parquet/{name}")


def test_streaming_jobs_resume_and_publish_one_row_per_key(spark, tmp_dir):
    rows, tables = _made_up_detections(21), f"{tmp_dir}/tables"
    locations_df(spark, LOCATIONS).write.parquet(f"{tables}/geolocations.parquet")
    names = unique_locations(conform_locations(locations_df(spark, LOCATIONS)))
    kept = (f"{tmp_dir}/store", f"{tmp_dir}/ckpt", f"{tmp_dir}/survivors")
    for name, until in (("a", 150), ("b", len(rows))):
        _deliver(spark, tables, rows[:until], name)
        survivors = dedup_detections(conform_detections(detections_df(spark, rows[:until])))
        jobs.streaming_dedup_detections(spark, tables, *kept)
        assert _rows(spark.read.parquet(kept[2])) == _rows(survivors)
        counts = jobs.streaming_item_counts(spark, tables, f"{tmp_dir}/counts")
        assert _rows(counts) == _rows(count_items(survivors, names))


def test_a_ranking_without_new_files_takes_the_counts_of_an_earlier_run(spark, data_root, tmp_dir):
    folder, run = f"{data_root}/sf0.001", f"{tmp_dir}/run"
    jobs.streaming_item_counts(spark, folder, run)
    for top_x in (3, 1):
        found = jobs.streaming_top_items_per_location(spark, folder, top_x, run)
        expected = jobs.write_ranking(spark, folder, top_x=top_x)
        assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("job", [jobs.streaming_dedup_detections, jobs.streaming_item_counts])
def test_streams_over_all_keys_keep_no_state_of_their_own(spark, tmp_dir, job):
    tables, run = f"{tmp_dir}/tables", f"{tmp_dir}/run"
    locations_df(spark, LOCATIONS).write.parquet(f"{tables}/geolocations.parquet")
    _deliver(spark, tables, _made_up_detections(22), "a")
    paths = (f"{run}/store", f"{run}/checkpoint") if job is jobs.streaming_dedup_detections else (run,)
    assert job(spark, tables, *paths).count()
    assert os.path.isdir(f"{run}/checkpoint/commits") and not os.path.exists(f"{run}/checkpoint/state")
