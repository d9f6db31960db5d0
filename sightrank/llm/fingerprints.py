"""Document fingerprints by context-triggered piecewise hashing.

A hash of the last ``CONTEXT`` bytes runs over the text. Where it meets a condition,
a chunk ends; each chunk gives one letter. An edit changes only the letters around
it, so texts with a common part have a common stretch in their signatures. A chunk is
about a block size long, and each fingerprint holds a signature for its block size
and one for twice that, so texts up to twice as long can be compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightrank.llm.word_hashes import mixed

#: Bytes that decide whether a chunk ends.
CONTEXT = 7
#: Letters in a signature at most, and those that the smaller block size should give at least.
MOST_LETTERS, FEWEST_LETTERS = 64, 32
SMALLEST_BLOCK = 4
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
#: Documents in a group when the table is cut by ascending doc_id, and groups at most, which bounds
#: the list of cuts that every task gets. Beyond, groups grow, and Spark sorts them on disk.
GROUP_ROWS, MOST_GROUPS = 500, 10_000


def fingerprint_of(text: str) -> str:
    """``block size:signature:signature at twice the block size`` of the whole text."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(data):
        return f"{SMALLEST_BLOCK}::"
    spread = mixed(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)[data]
    rolling = spread.copy()
    for back in range(1, min(CONTEXT, len(data))):
        rolling[back:] += spread[:-back] << np.uint32(back)
    rolling *= np.uint32(0x9E3779B1)
    rolling ^= rolling >> np.uint32(15)
    sums = np.cumsum(rolling * np.uint32(0x85EBCA6B), dtype=np.uint32)

    def signature(block: int, ends: np.ndarray) -> str:
        # Only so many chunks end; the last one takes in the rest of the text.
        ends = ends[(rolling[ends] & (block - 1)) == block - 1][: MOST_LETTERS - 1]
        if not len(ends) or ends[-1] != len(data) - 1:
            ends = np.append(ends, len(data) - 1)
        chunks = mixed(np.diff(sums[ends], prepend=np.uint32(0)).astype(np.uint64))
        return LETTERS[(chunks >> np.uint64(58)).astype(np.intp)].tobytes().decode()

    block = SMALLEST_BLOCK
    while block * MOST_LETTERS < len(data):
        block *= 2
    while True:
        ends = np.flatnonzero((rolling & np.uint32(block - 1)) == block - 1)
        if block == SMALLEST_BLOCK or len(ends) >= FEWEST_LETTERS - 1:
            return f"{block}:{signature(block, ends)}:{signature(2 * block, ends)}"
        block //= 2


def fingerprint(text) -> Column:
    """Column expression: the fingerprint of each whole text; null reads as empty."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(x.as_py() or "") for x in texts], pa.string())

    return of(text)


def likeness(a: str, b: str) -> Column:
    """Column expression: how alike the fingerprints in two columns are, from 0 to 1.

    One less the edit distance of the signatures at a common block size, as a share
    of the longer one; the better of the two if both sizes are common. Fingerprints
    without a common block size score 0, equal ones 1.
    """
    one, other = F.split(a, ":"), F.split(b, ":")
    size, other_size = one[0].cast("long"), other[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y), F.lit(1))
        return 1 - F.levenshtein(x, y) / longer

    return (
        F.when(F.col(a) == F.col(b), 1.0)
        .when(size == other_size, F.greatest(alike(one[1], other[1]), alike(one[2], other[2])))
        .when(size == 2 * other_size, alike(one[1], other[2]))
        .when(other_size == 2 * size, alike(one[2], other[1]))
        .otherwise(0.0)
    )


def with_next(docs: DataFrame, columns: list[str], group_rows: int = GROUP_ROWS) -> DataFrame:
    """``docs`` with next_<column> of the next document by ascending doc_id; the last is followed by the first.

    The table is cut into groups of about ``group_rows`` neighbours, and the first
    document of each group is also sent to the group before, so no task needs more
    than its groups. Rows that share a doc_id follow each other by their values. Rows without one
    come before all others and are next to none of those. A document alone follows itself.
    """
    ids = docs.select("doc_id")
    count = ids.count()
    if not count:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    groups = min(-(-count // group_rows), MOST_GROUPS)
    shares = [i / groups for i in range(groups)]
    found = ids.agg(F.percentile_approx("doc_id", shares, max(10_000, 20 * groups)), F.min("doc_id")).first()
    cuts = np.array(sorted({*(found[0] or []), found[1]} - {None}), np.int64)

    @F.arrow_udf("array<int>")
    def groups_of(doc_ids: pa.Array) -> pa.Array:
        values = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        own = np.maximum(np.searchsorted(cuts, values, side="right") - 1, 0)
        first = cuts[own] == values if len(cuts) else np.zeros(len(own), bool)
        return pa.array([[g, (g - 1) % len(cuts)] if f else [g] for g, f in zip(own.tolist(), first)])

    placed = docs.withColumn("groups", groups_of(F.col("doc_id").cast("long"))).select(
        *docs.columns, F.posexplode("groups").alias("guest", "group")
    )
    order = Window.partitionBy("group").orderBy("guest", "doc_id", *columns)
    return (
        placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
        .where("guest = 0")
        .drop("guest", "group")
    )
