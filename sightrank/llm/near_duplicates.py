"""Near-duplicate documents by weighted minwise hashing with darts.

A text is the multiset of its runs of ``SHINGLE`` words. Every occurrence of a run
owns a region as wide as its weight, into which hashed darts fall over time at an even
rate. Each dart hits one of the signature's coordinates, and the earliest dart at a
coordinate is its value. Two texts agree at a coordinate with a probability equal to
their weighted Jaccard similarity, and a text needs about as many darts as it has
coordinates, however long it is. Bands of coordinates then propose pairs, which an
exact comparison confirms.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType

from sightrank.llm.components import components, spanning_links
from sightrank.llm.staging import staged
from sightrank.llm.word_hashes import ODD, mixed, runs_of_words, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Two texts of similarity 0.8 share a band with a probability of 0.9999.
BANDS, BAND_WIDTH = 24, 5
COORDINATES = BANDS * BAND_WIDTH
#: Documents of a bucket that one task compares with as many others.
TILE = 1000
#: Chances that a region gets at most 0, 1, 2, ... darts in a unit of time.
DARTS_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def occurrences(text: str) -> np.ndarray:
    """A hash for every occurrence of every run of words, each once: the third
    occurrence of a run has the same hash in all texts that have three.

    A text with fewer words than a run has counts as one run; one without words has none.
    """
    words = word_hashes(text)
    runs = np.sort(runs_of_words(words, min(SHINGLE, max(len(words), 1))))
    if not len(runs):
        return runs
    new = np.append(True, runs[1:] != runs[:-1])
    places = np.arange(len(runs))
    repeat = places - np.maximum.accumulate(np.where(new, places, 0))
    return mixed(runs + repeat.astype(np.uint64) * np.uint64(ODD[1]))


def _chance(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)) * 2.0**-53


def signature(regions: np.ndarray) -> np.ndarray:
    """The earliest dart at every coordinate, given at least one region of weight 1."""
    # So much time leaves a coordinate without a dart in about every eighth text.
    time = (COORDINATES * math.log(COORDINATES) + 2 * COORDINATES) / len(regions)
    while True:
        units = np.arange(math.ceil(time), dtype=np.uint64)
        cells = mixed(regions + (units * np.uint64(ODD[0]))[:, None]).ravel()
        many = np.searchsorted(DARTS_AT_MOST, _chance(cells))
        cell = np.repeat(np.arange(len(cells)), many)
        turn = np.arange(len(cell)) - np.repeat(np.cumsum(many) - many, many)
        darts = mixed(cells[cell] + (turn.astype(np.uint64) + np.uint64(1)) * np.uint64(ODD[2]))
        arrival = cell // len(regions) + _chance(darts)
        thrown = arrival <= time
        darts, arrival = darts[thrown], arrival[thrown]
        coordinate = (mixed(darts) % np.uint64(COORDINATES)).astype(np.intp)
        order = np.lexsort((arrival, coordinate))
        hit, first = np.unique(coordinate[order], return_index=True)
        if len(hit) == COORDINATES:
            return darts[order][first]
        time *= 2


@F.arrow_udf(ArrayType(LongType()))
def bands(texts: pa.Array) -> pa.Array:
    """A 64-bit key for each band of the text's signature; none for a text without words."""
    offsets = np.arange(BANDS, dtype=np.uint64) * np.uint64(ODD[1])
    keys = []
    for x in texts:
        regions = occurrences(x.as_py() or "")
        if not len(regions):
            keys.append([])
            continue
        total = offsets.copy()
        for column in signature(regions).reshape(BANDS, BAND_WIDTH).T:
            total = mixed(total * np.uint64(ODD[0]) + column)
        keys.append(total.view(np.int64))
    return pa.array(keys, pa.list_(pa.int64()))


@F.arrow_udf(BinaryType())
def packed_occurrences(texts: pa.Array) -> pa.Array:
    """``occurrences`` cut to 32 bits, for exact comparison."""
    found = ((occurrences(x.as_py() or "") >> np.uint64(32)).astype("<u4") for x in texts)
    return pa.array([x.tobytes() for x in found], pa.binary())


@F.arrow_udf(DoubleType())
def jaccard(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two texts' packed occurrences."""

    def of(x: bytes, y: bytes) -> float:
        both = np.concatenate([np.unique(np.frombuffer(x, "<u4")), np.unique(np.frombuffer(y, "<u4"))])
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return shared / max(len(both) - shared, 1)

    return pa.array([of(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.float64())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The group of every document: doc_id, class_id (the group's smallest doc_id) and kept.

    Documents with equal texts, or with a similarity of ``SIMILARITY`` or more, are
    linked, and a group is all that links connect; one document of each is kept. A
    null text reads as empty, and empty texts equal each other. Rows with the same
    doc_id are one document, and those without any are each on their own.

    Groups can be very large, so their pairs are never listed. First, every document of
    a band's bucket is compared with the first one there, which settles most buckets.
    Where several groups remain, the rest of the bucket is compared in full, in tiles of
    a bounded size, and only the links that connect different groups come out.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select("doc_id", F.xxhash64(text).alias("h1"), F.hash(text).alias("h2"), bands(text).alias("bands")),
        "text-bands",
    )
    known = rows.where("doc_id IS NOT NULL")
    texts = staged(
        known.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "bands")).alias("t")).select("h1", "h2", "t.*"),
        "distinct-texts",
    )
    copies = known.join(texts.select("h1", "h2", F.col("doc_id").alias("other")), ["h1", "h2"])
    links = copies.where("doc_id != other").select("doc_id", "other")

    keys = texts.select("doc_id", F.explode("bands").alias("key"))
    shared = staged(
        keys.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most"),
        "shared-bands",
    )
    members = staged(keys.join(shared.select("key"), "key"), "band-members")
    wanted = staged(members.select("doc_id").distinct(), "band-documents")
    compared = staged(
        docs.select("doc_id", text.alias("text"))
        .join(wanted, "doc_id", "left_semi")
        .select("doc_id", packed_occurrences("text").alias("runs")),
        "band-runs",
    )
    found = _confirmed(members.join(shared, "key").select("doc_id", F.col("least").alias("other")), compared)
    links = staged(links.union(found), "links")
    groups = components(links)
    of_member = groups.withColumnRenamed("id", "doc_id")
    rest = staged(
        members.join(shared, "key")
        .where("doc_id != least")
        .join(of_member, "doc_id", "left")
        .select("key", "doc_id", F.coalesce("component", "doc_id").alias("component")),
        "band-rest",
    )
    unsettled = (
        rest.groupBy("key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"))
        .where("low < high")
        .select("key", F.ceil(F.col("n") / TILE).alias("tiles"))
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    crowded = (
        rest.join(staged(unsettled, "unsettled-bands"), "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("key", "doc_id", "component", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )
    crossing = (
        crowded.join(compared, "doc_id").groupBy("key", "one", "two").applyInPandas(_crossing, "doc_id long, other long")
    )
    crossing = staged(crossing.distinct(), "crossing-links")
    if not crossing.isEmpty():
        groups = components(groups.toDF("doc_id", "other").union(crossing))
    class_id = F.coalesce("component", "doc_id")
    return (
        rows.select("doc_id")
        .join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", class_id.alias("class_id"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))
    )


def _crossing(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between different groups among the documents of one tile, enough to connect them."""
    sets = [np.unique(np.frombuffer(x, "<u4")) for x in rows["runs"]]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, run, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = often[run] > 1
    owner, run = owner[common], run[common]
    _, run = np.unique(run, return_inverse=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(run, kind="stable")
    owner, run = owner[order], run[order]
    for first in range(0, int(run[-1]) + 1 if len(run) else 0, 4096):
        part = slice(*np.searchsorted(run, [first, first + 4096]))
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[part], run[part] - first] = 1
        shared += has @ has.T
    group, ids = rows["component"].to_numpy(), rows["doc_id"].to_numpy()
    alike = shared >= SIMILARITY * np.maximum(sizes[:, None] + sizes - shared, 1)
    a, b = np.nonzero(np.triu(alike & (group[:, None] != group)))
    links = spanning_links(ids[a], ids[b])
    return pd.DataFrame({"doc_id": links[:, 0], "other": links[:, 1]})


def _confirmed(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """Those of ``pairs`` (doc_id, other) whose texts are similar enough."""
    pairs = pairs.where("doc_id != other").select(
        F.least("doc_id", "other").alias("doc_id"), F.greatest("doc_id", "other").alias("other")
    )
    return (
        staged(pairs.distinct(), "pairs")
        .join(compared, "doc_id")
        .join(compared.select(F.col("doc_id").alias("other"), F.col("runs").alias("other_runs")), "other")
        .where(jaccard("runs", "other_runs") >= SIMILARITY)
        .select("doc_id", "other")
    )
