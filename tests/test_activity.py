"""Reports over time and pairs of items, against plain loops, with hot cameras and crowded hours."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tables import detections_df

from sightrank import schemas as S
from sightrank.operators.activity import CAMERA, camera_activity_gaps, item_sightings
from sightrank.operators.dedup import dedup_by_place
from sightrank.operators.delays import late_arrival_delays
from sightrank.operators.together import items_seen_together

HOUR = 3_600_000


def detections(seed=1, count=600):
    """Distinct detections of which a third come from one camera and show one item."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        hot = i % 3 == 0
        camera = (1, 1) if hot else (rng.randint(1, 3), rng.randint(1, 3))
        item = "car" if hot else rng.choice(["car", "Car", "bus", None, "van"])
        rows.append((*camera, i, item, rng.randint(1, 40) * HOUR + rng.randint(0, HOUR)))
    return rows


def sightings(rows, gap):
    times = defaultdict(list)
    for loc, camera, _, item, at in rows:
        times[loc, camera, item].append(at)
    expected = []
    for key, found in times.items():
        found.sort()
        start = 0
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] - found[i - 1] > gap:
                expected.append((*key, found[start], found[i - 1], i - start))
                start = i
    return expected


@pytest.mark.parametrize("gap", [0, 5 * 60_000, HOUR])
def test_sightings_equal_a_plain_loop(spark, gap):
    rows = detections()
    got = [tuple(r) for r in item_sightings(detections_df(spark, rows), gap).collect()]
    assert Counter(got) == Counter(sightings(rows, gap))
    assert sum(r[-1] for r in got) == len(rows)


@pytest.mark.parametrize("gap", [0, 2])
def test_sightings_of_quiet_and_busy_cameras(spark, gap):
    rng = random.Random(6)
    quiet = [(loc, 1, i, rng.choice(["car", None, ""]), rng.randint(-5, 9)) for loc in range(300) for i in range(12)]
    rows = quiet + [(7, 2, i, "car", rng.choice([0, rng.randint(0, 900)])) for i in range(1500)]
    parts = dedup_by_place(detections_df(spark, rows + rows[:99]), CAMERA)
    assert len(parts) == 2
    assert Counter(map(tuple, item_sightings(parts, gap).collect())) == Counter(sightings(rows, gap))


@pytest.mark.parametrize("items_per_part", [1, 2, 1000])
def test_pairs_equal_a_plain_loop(spark, items_per_part):
    rows = detections(2, 150) + [(9, 9, 1000 + i, f"item {i}", 5 * HOUR) for i in range(12)] + [(1, 1, 5000, "unset", 0)]
    occasions = defaultdict(set)
    for loc, _, _, item, at in rows:
        if at:
            occasions[loc, at // HOUR].add(item)
    single = Counter(item for items in occasions.values() for item in items)
    order = lambda item: (item is None, item or "")
    both = Counter(pair for items in occasions.values() for pair in combinations(sorted(items, key=order), 2))
    got = {(r.item_a, r.item_b): r for r in items_seen_together(detections_df(spark, rows), items_per_part).collect()}
    assert {pair: r.occasions_together for pair, r in got.items()} == both
    for (a, b), r in got.items():
        assert (r.occasions_a, r.occasions_b) == (single[a], single[b])
        assert r.lift == pytest.approx(both[a, b] * len(occasions) / single[a] / single[b])


def test_gaps_ignore_broken_clocks_and_later_copies(spark):
    rows = [(1, 1, 1, "car", 2 * HOUR), (1, 1, 1, "car", 4 * HOUR), (1, 1, 2, "car", 5 * HOUR + 1), (1, 1, 3, "car", 6 * HOUR)]
    broken = [(1, 1, 4, "car", 0), (1, 1, 5, "car", -HOUR), (1, 1, 6, "car", 50 * HOUR), (2, 1, 1, "car", 0)]
    found = camera_activity_gaps(detections_df(spark, rows + broken), 40 * HOUR).collect()
    assert [(r.gap_start.hour, r.gap_end.hour, r.dark_hours) for r in found] == [(3, 5, 2)]


def test_delays_equal_a_plain_sort(spark):
    rng = random.Random(3)
    late = [(rng.randint(1, 3), 1, 1, rng.choice([1, 1, 2, None]), "x", rng.choice([0, None, *range(1, 9 * HOUR, HOUR // 7)])) for _ in range(700)]
    receipts = [(1, 1, 9 * HOUR), (1, 1, 8 * HOUR), (1, 1, None), (2, 1, 5 * HOUR), (2, 2, 10**12), (3, None, 7 * HOUR)]
    arrived = {(1, 1): 8 * HOUR, (2, 1): 5 * HOUR, (2, 2): 10**12, (3, 0): 7 * HOUR}
    delays, counts = defaultdict(list), Counter()
    for batch, _, _, loc, _, at in late:
        delay = arrived.get((batch, loc or 0), -1) - (at or 0)
        for group in (loc or 0, None):
            counts[group] += 1
            if at and delay >= 0:
                delays[group].append(delay)
    found = late_arrival_delays(
        spark.createDataFrame(late, S.LATE_DETECTIONS), spark.createDataFrame(receipts, S.RECEIPTS)
    ).collect()
    assert {r[0]: r.late_rows for r in found} == counts
    for r in found:
        known = sorted(delays[r[0]])
        places = [known[-(-len(known) * p // 100) - 1] for p in (50, 95, 99, 100)] if known else [None] * 4
        assert [r.measured_rows, r.median_delay, r.p95_delay, r.p99_delay, r.max_delay] == [len(known), *places]
