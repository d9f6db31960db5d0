"""Connected components against a plain search, with links spread over one task or many."""

from __future__ import annotations

import random

import pytest

from sightrank.llm import components as module


def smallest_reached(links):
    neighbours = {}
    for a, b in links:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(neighbours):
        waiting = [] if start in found else [start]
        while waiting:
            at = waiting.pop()
            if at not in found:
                found[at] = start
                waiting += neighbours[at]
    return {x: least for x, least in found.items() if x != least}


@pytest.mark.parametrize("links_in_file", [10, 1_000_000])
def test_components_equal_a_plain_search(spark, monkeypatch, links_in_file):
    monkeypatch.setattr(module, "LINKS_IN_FILE", links_in_file)
    pick = random.Random(7)
    chain = [(-i, -i - 1) for i in range(40)]
    links = chain + [(5, 5), (900, 901), (901, 900)] + [(pick.randrange(1, 90), pick.randrange(1, 90)) for _ in range(50)]
    found = module.components(spark.createDataFrame(links, "one long, other long")).collect()
    assert len(found) == len({r["id"] for r in found})
    assert {r["id"]: r["component"] for r in found} == smallest_reached(links)


def test_no_links(spark):
    assert module.components(spark.createDataFrame([], "one long, other long")).isEmpty()
