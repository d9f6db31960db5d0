"""Groups of locations, checked against distances worked out in plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from sightrank import jobs
from sightrank.operators import location_groups as module
from sightrank.operators.location_groups import location_groups

COUNTS = "geographical_location string, item_name string, item_count long"


def check(counts: list[tuple], found: list, groups: int) -> dict:
    """Assert what holds for any valid grouping; returns the names' groups."""
    sizes, mixes, members = defaultdict(int), defaultdict(dict), defaultdict(list)
    for name, _, n in counts:
        sizes[name] += n
    for name, item, n in counts:
        mixes[name][item] = n / sizes[name]
    group = {r.geographical_location: r.group_id for r in found}
    assert len(found) == len(group) and group.keys() == mixes.keys()
    for name, k in group.items():
        members[k].append(name)
    different = {frozenset(m.items()) for m in mixes.values()}
    assert set(members) == set(range(1, min(groups, len(different)) + 1))
    assert len({(frozenset(mixes[name].items()), k) for name, k in group.items()}) == len(different)
    centres = {k: defaultdict(float) for k in members}
    for k, names in members.items():
        for name in names:
            for item, share in mixes[name].items():
                centres[k][item] += share / len(names)

    def distance(name, k):
        items = mixes[name].keys() | centres[k].keys()
        return math.sqrt(sum((mixes[name].get(i, 0) - centres[k].get(i, 0)) ** 2 for i in items))

    for r in found:
        assert r.distance == pytest.approx(distance(r.geographical_location, r.group_id), abs=1e-6)
    strays = [r for r in found if min(distance(r.geographical_location, k) for k in centres) < r.distance - 1e-6]
    assert len(strays) * 1000 <= len(found)
    return group


def test_alike_locations_share_a_group(spark):
    rng = random.Random(6)
    kinds = {"road": ["car", "bus", None], "park": ["dog", "person", ""], "dock": ["ship", "crane"]}
    counts = []
    for kind, items in kinds.items():
        for i in range(12):
            n = rng.randint(20, 30)
            counts += [(f"{kind} {i}", item, n + rng.randint(0, 5)) for item in items]
    counts += [(None, "dog", 2), (None, "person", 2), ("twin", "dog", 7), ("twin", "person", 7)]
    group = check(counts, location_groups(spark.createDataFrame(counts, COUNTS), 3).collect(), 3)
    assert len({(name.split()[0], k) for name, k in group.items() if name not in (None, "twin")}) == 3


def test_few_different_mixes_and_no_rows(spark):
    counts = [("a", "car", 1), ("a", None, 2), ("b", "car", 2), ("b", None, 4), ("c", "car", 1)]
    check(counts, location_groups(spark.createDataFrame(counts, COUNTS), 5).collect(), 5)
    assert location_groups(spark.createDataFrame([], COUNTS), 5).collect() == []


def test_steps_shuffle_groups_but_not_shares(spark, monkeypatch):
    monkeypatch.setattr(module, "SHARES_PER_PART", 50)
    shares = [(m, 1, f"item {i}", 0.1) for m in range(40) for i in range(10)]
    points = module._by_mix(spark.createDataFrame(shares, "mix long, weight long, item string, share double")).persist()
    # Tables of many locations are too large to broadcast.
    placed = spark.createDataFrame([(m, m % 2) for m in range(40)], "mix long, group int").hint("merge")
    joined = points.join(placed, "mix").groupBy("mix", "weight").count()
    plan = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
    assert plan.count("Exchange") == 1 and joined.count() == 40
    points.unpersist()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_stored_tables(spark, data_root, scale):
    counts = [tuple(r) for r in jobs.count_items(spark, f"{data_root}/{scale}").collect()]
    check(counts, jobs.location_groups(spark, f"{data_root}/{scale}").collect(), 5)
