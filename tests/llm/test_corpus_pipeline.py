"""Stages of the corpus pipeline on rows that a doc_id doesn't tell apart. All texts are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline as P


def _text(i: int, words: int = 20) -> str:
    return " ".join(f"word{i}x{k}" for k in range(words))


def test_documents_without_an_id_stay(spark, documents):
    rows = [(None if i % 2 else i, _text(i), None, "a") for i in range(12)]
    kept = P.drop_near_duplicates(spark, documents(rows), "")
    assert {r.text for r in kept.collect()} == {text for _, text, *_ in rows}
    # A single source of which the mix takes one and a half times all words.
    taken = Counter(r.text for r in P.mix_sources(spark, kept, "").collect())
    assert set(taken) == {text for _, text, *_ in rows}
    assert taken.total() == 18


def test_equal_rows_stay_once_and_the_mix_meets_its_target(spark, documents):
    rows = [(i, _text(i), None, "a") for i in range(10, 20)]
    copies = [(5, _text(10), None, "a")] * 6
    kept = P.drop_near_duplicates(spark, documents(rows + copies), "")
    assert sorted(r.doc_id for r in kept.collect()) == [5, *range(11, 20)]
    # Equal rows that reach the mix are taken one by one.
    taken = Counter(r.doc_id for r in P.mix_sources(spark, documents(rows + copies), "").collect())
    assert taken.total() == 24
    assert taken[5] <= 12


def test_documents_stay_when_no_language_is_known(spark, documents):
    rows = [(0, "some words"), (1, "otras palabras"), (2, "12 + 3"), (3, ""), (4, None)]
    assert {(r.doc_id, r.lang) for r in P.keep_identified(spark, documents(rows), "").collect()} == {(0, None), (1, None)}


def test_all_stages_from_documents_to_sequences(spark, documents, tmp_path):
    passage = "A sentence that many texts share. Another one that follows it. And one more to end with. "
    rows = [(i, passage * (i % 4 == 0) + _text(i, 60), "en" if i % 2 else None, "ab"[i % 2]) for i in range(24)]
    rows += [(100 + i, _text(i, 60), "en", "a") for i in range(5)] + [(None, None), (200, ""), (201, "12 + 3")]
    documents(rows).write.parquet(f"{tmp_path}/some/documents.parquet")
    packed = P.run(spark, f"{tmp_path}/some").collect()
    assert {r.doc_id for r in packed} <= set(range(24)) | set(range(100, 105))
    places: dict = {}
    for r in packed:
        assert len(r.ids) == 4 * r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spots in places.values():
        end = 0
        for offset, length in sorted(spots):
            assert offset == end
            end += length
        assert end <= 2048


def test_no_documents(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert P.run(spark, str(tmp_path)).isEmpty()
