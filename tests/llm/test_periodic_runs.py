"""Runs against a plain search over all starts and periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from sightrank.llm.periodic_runs import _suspects, periodic_runs, run_summary, runs_of


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                stretch = words[start:end]
                if not any(stretch[p:] == stretch[:-p] for p in range(1, period)):
                    found.append((start, end - start, period))
            start = end - period + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_a_plain_search(seed):
    rng = random.Random(seed)
    some = 0
    for _ in range(250):
        words = rng.choices([b"a", b"b", b"c", b"d"][: rng.randint(1, 4)], k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            period = words[: rng.randint(1, 7)] or [b"x"]
            words += period * rng.randint(2, 7) + period[: rng.randint(0, 3)] + rng.choices([b"a", b"e"], k=2)
        assert runs_of(words) == plain_runs(words)
        some += bool(runs_of(words))
    assert some > 100


def test_texts_without_repeats_are_no_suspects():
    assert _suspects(np.random.default_rng(1).integers(0, 3000, 20_000)) == []


def test_documents(spark, documents):
    texts = {
        0: "go on and on and on and on and on then stop",
        1: " a\tb\nc ",
        2: "  x " * 3,
        3: "ha " * 5,
        4: "ha " * 50_000,
        5: None,
        6: "",
        7: "",
    }
    docs = documents(list(texts.items()) + [(None, "ha " * 6)] * 2)
    rows = {r.doc_id: r for r in periodic_runs(docs.withColumn("runs", docs.key)).collect()}
    assert [tuple(r) for r in rows[0].runs] == [(1, 9, 2)]
    assert rows[0].collapsed == "go on and then stop"
    assert (rows[1].collapsed, rows[3].collapsed, rows[4].collapsed) == ("a b c", "ha ha ha ha ha", "ha")
    assert (rows[5].collapsed, rows[5].runs, rows[6].runs) == ("", [], [])
    summary = run_summary(docs).collect()
    assert len(summary) == 10
    found = {r.doc_id: r for r in summary}
    assert (found[4].n_runs, found[4].start, found[4].length, found[4].period) == (1, 0, 50_000, 1)
    assert found[4].exponent_milli == 50_000_000
    assert found[4].runs_sha256 == hashlib.sha256(b"0,50000,1\n").hexdigest()
    assert (found[5].start, found[5].exponent_milli) == (None, None)
    assert found[5].collapsed_sha256 == found[5].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert run_summary(documents([])).isEmpty()
