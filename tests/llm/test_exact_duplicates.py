"""Exact deduplication against a plain grouping, with whole tries and with subtrees given up early."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sightrank.llm import exact_duplicates as module

ODD = [(None, None), (0, ""), (None, "no id"), (None, "no id"), (7, "é日本\x00"), (3, "same"), (3, "same"), (-5, "long " * 40_000)]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (
            (doc_id, max((i for i in groups[text or ""] if i is not None), default=None), len(groups[text or ""]),
             hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text in rows
        ),
        key=str,
    )


@pytest.mark.parametrize("held", [0, 2_000, 64 << 20])
def test_groups_equal_a_plain_grouping(spark, documents, held):
    rng = random.Random(3)
    texts = ["ab" * rng.randint(0, 6) + rng.choice(["", "a", "b", "abc"]) for _ in range(200)]
    rows = [(i, text) for i, text in enumerate(texts)] + ODD
    found = module.exact_duplicates(documents(rows).repartition(5), held).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=str) == expected(rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found}) == len({r.text_sha256 for r in kept})
    assert all(r.doc_id == r.keep_id for r in kept)


def test_an_empty_table(documents):
    assert module.exact_duplicates(documents([])).isEmpty()


def test_a_trie_returns_every_text_once():
    rng = random.Random(4)
    trie, count = module.TextTrie(), defaultdict(int)
    for _ in range(3000):
        text = bytes(rng.choices(b"ab", k=rng.randint(0, 9)))
        trie.group(text).add(1, 1, 1)
        count[text] += 1
    assert {text: g.copies for text, g in trie.give_up(0)} == count
    assert not trie.held and not trie.root.following
