"""Overlapping cameras, surges, forecasts and the daily store on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from tables import detections_df, locations_df

from sightrank import jobs
from sightrank.functions.columns import MS_PER_DAY, MS_PER_HOUR
from sightrank.operators import overlaps
from sightrank.operators.overlaps import overlapping_cameras
from sightrank.plans.trends import forecast_hourly_detections, item_surges
from sightrank.session import stored_once
from sightrank.sources import detection_store

START = 2000 * MS_PER_DAY


@pytest.mark.parametrize(("apart", "cameras_per_part"), [(0, None), (1, 1), (7, 2), (2000, None)])
def test_overlaps_equal_a_plain_loop(spark, apart, cameras_per_part):
    rng = random.Random(4)
    rows = [
        (rng.choice([1, 1, 2]), rng.randint(1, 5), i, rng.choice(["car", "Car", "", None]), rng.randint(-40, 160))
        for i in range(400)
    ]
    timed = [r for r in rows if r[4]]
    seen = Counter((loc, camera) for loc, camera, *_ in timed)
    matched = Counter()
    for loc, camera, _, item, at in timed:
        for other in {r[1] for r in timed if (r[0], r[3]) == (loc, item) and r[1] != camera and abs(r[4] - at) <= apart}:
            matched[loc, camera, other] += 1
    expected = {
        (loc, a, b): (seen[loc, a], seen[loc, b], n, matched[loc, b, a]) for (loc, a, b), n in matched.items() if a < b
    }
    found = overlapping_cameras(detections_df(spark, rows), apart, cameras_per_part).collect()
    assert {tuple(r)[:3]: tuple(r)[3:7] for r in found} == expected
    assert all(r.overlap == (r.matched_a + r.matched_b) / (r.detections_a + r.detections_b) for r in found)


def test_only_detections_near_another_camera_are_compared(spark, monkeypatch):
    compared = {}

    def watched(df, purpose):
        compared[purpose] = df.count()
        return stored_once(df, purpose)

    monkeypatch.setattr(overlaps, "stored_once", watched)
    # Every second is a cell of its own here; cells 63 and 64 lie in different blocks.
    rows = [(1, 1, i, "car", 10_000_000 + i * 200_000) for i in range(50)]
    rows += [(1, 2, 98, "car", 63_999), (1, 3, 99, "car", 64_001)]
    (found,) = overlapping_cameras(detections_df(spark, rows), 999).collect()
    assert tuple(found) == (1, 2, 3, 1, 1, 1, 1, 1.0)
    assert compared["camera-cells"] == 2


def test_a_surge_stands_out_from_the_same_hour_of_other_days(spark):
    times = [day * MS_PER_DAY + 9 * MS_PER_HOUR for day in range(1, 11)] + [5 * MS_PER_DAY + 9 * MS_PER_HOUR + 1] * 8
    rows = [(1, 1, i, "car", at) for i, at in enumerate(times)] + [(1, 1, 99, "car", 0), (1, 1, 98, "car", 900 * MS_PER_DAY)]
    names = locations_df(spark, [(1, "Gate")])
    (surge,) = item_surges(detections_df(spark, rows), names, 3, 100 * MS_PER_DAY).collect()
    assert (surge.item_count, surge.usual_count) == (9, 1.0)
    one_day = detections_df(spark, [r for r in rows if r[4] // MS_PER_DAY == 5])
    assert item_surges(one_day, names, 0, 100 * MS_PER_DAY).count() == 0
    assert item_surges(one_day.limit(0), names, 0).count() == 0


def busy_hours(weekday_matters: bool) -> list[tuple]:
    """Four weeks at two locations, one without a name; the last week lies after the start of the forecast."""
    rng = random.Random(5)
    rows = []
    for loc in (1, 2):
        for hour in range(-504, 168):
            quiet = weekday_matters and hour // 24 % 7 in (2, 3)
            for _ in range(rng.randint(0, 1) if quiet else rng.randint(2, 6) + hour % 24 // 8):
                rows.append((loc, 1, len(rows), "car", START + hour * MS_PER_HOUR + rng.randrange(MS_PER_HOUR)))
    return rows


@pytest.mark.parametrize("weekday_matters", [True, False])
def test_forecast_is_no_worse_than_the_mean_and_ignores_the_future(spark, weekday_matters):
    rows = busy_hours(weekday_matters)
    names = locations_df(spark, [(1, "Gate"), (2, None), (3, "New"), (4, "Silent")])
    later = [(3, 1, 10**6, "car", START + 5)]
    found = forecast_hourly_detections(detections_df(spark, rows + later), names, START).collect()
    assert Counter(r.geographical_location for r in found) == {"Gate": 168, None: 168}
    assert sum(r.actual_count for r in found) == sum(r[4] >= START for r in rows)
    past = defaultdict(int)
    for loc, _, _, _, at in rows:
        if at < START:
            past[{1: "Gate", 2: None}[loc], at // MS_PER_HOUR % 24] += 1
    mean = sum((past[r.geographical_location, r.window_start.hour] / 21 - r.actual_count) ** 2 for r in found)
    error = sum((r.predicted_count - r.actual_count) ** 2 for r in found)
    assert error < (0.6 if weekday_matters else 1.05) * mean
    only_past = detections_df(spark, [r for r in rows if r[4] < START])
    again = forecast_hourly_detections(only_past, names, START).collect()
    predicted = lambda table: {tuple(r)[:2]: r.predicted_count for r in table}
    assert predicted(again) == pytest.approx(predicted(found))


def test_set_aside_rows_are_written_out_in_parts(spark):
    rows = [(1, 1, 1, "car", 5)] * 9 + [(1, 1, 1, None, 5), (8, 1, 1, None, 0), (8, 1, 1, None, 0)]
    left = detection_store.set_aside(
        detections_df(spark, rows), detections_df(spark, rows[:1]), locations_df(spark, [(1, "Gate")]), copies_per_part=3
    )
    assert Counter(tuple(r)[3:] for r in left.collect()) == {
        ("car", 5, "duplicate"): 8,
        (None, 5, "duplicate"): 1,
        (None, 0, "unknown location"): 2,
    }


def test_a_store_survives_failed_loads_and_repeated_ones(spark, data_root, tmp_dir, monkeypatch):
    path, folder = f"{tmp_dir}/store", f"{data_root}/odd"
    first = Counter(map(tuple, jobs.load_detection_store(spark, folder, path).collect()))
    assert Counter(map(tuple, jobs.load_detection_store(spark, folder, path).collect())) == first

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(detection_store, "set_aside", fail)
    with pytest.raises(OSError, match="disk full"):
        jobs.load_detection_store(spark, folder, path)
    stored = detection_store.read_stored(spark, path)
    assert Counter((*r, "stored") for r in stored.collect()) == Counter(
        {row: n for row, n in first.items() if row[-1] == "stored"}
    )
    plan = stored.where("day = DATE'2026-03-05'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
