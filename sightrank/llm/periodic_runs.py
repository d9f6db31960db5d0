"""Stretches of a text that repeat a short passage over and over.

A run is a stretch of words in which every word equals the one a period before. Runs are
found in a suffix automaton: words are appended one by one, and each appended word recolours
the path from its state to the root with its own position, as link-cut trees do when they
access a node. A part of the path that had one colour before tells where its words last
occurred; if that lies within their own length, the passage stands there twice in a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and its period fits into it at least so often.
LEAST_WORDS, LEAST_TIMES = 6, 4

Run = tuple[int, int, int]  # first word, words, period


def _rotate(x: int, above: list[int], shorter: list[int], longer: list[int], colour: list[int]) -> None:
    """Put ``x`` in the place of the node above it in its splay tree."""
    y = above[x]
    top = above[y]
    if shorter[y] == x:
        inner = shorter[y] = longer[x]
        longer[x] = y
    else:
        inner = longer[y] = shorter[x]
        shorter[x] = y
    if inner >= 0:
        above[inner] = y
    above[y], above[x] = x, top
    if top >= 0 and shorter[top] == y:
        shorter[top] = x
    elif top >= 0 and longer[top] == y:
        longer[top] = x
    else:
        colour[x] = colour[y]


class LastOccurrences:
    """The suffix automaton of a word sequence, whose states know where their words last ended."""

    def __init__(self, words: list[int]) -> None:
        length, link = [0], [-1]
        following: list[dict[int, int]] = [{}]
        self.states = []  # that of each prefix
        last = 0
        for word in words:
            state, at = len(length), last
            length.append(length[last] + 1)
            link.append(0)
            following.append({})
            while at >= 0 and word not in following[at]:
                following[at][word] = state
                at = link[at]
            if at >= 0:
                target = following[at][word]
                if length[target] != length[at] + 1:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[target])
                    following.append(following[target].copy())
                    link[target] = copy
                    while at >= 0 and following[at].get(word) == target:
                        following[at][word] = copy
                        at = link[at]
                    target = copy
                link[state] = target
            last = state
            self.states.append(state)
        # Each part of a path with one colour is a splay tree ordered by length, with the colour at its root.
        self.length = length
        self.trees = link, [-1] * len(link), [-1] * len(link), [-1] * len(link)

    def append(self, end: int) -> list[tuple[int, int]]:
        """Read the word at ``end``: for each part of its path, the last end before and its longest words."""
        above, shorter, longer, colour = self.trees
        parts = []
        at, below = self.states[end], -1
        while at >= 0:
            while (y := above[at]) >= 0 and (shorter[y] == at or longer[y] == at):
                z = above[y]
                if z >= 0 and (shorter[z] == y or longer[z] == y):
                    _rotate(y if (shorter[y] == at) == (shorter[z] == y) else at, *self.trees)
                _rotate(at, *self.trees)
            parts.append((colour[at], self.length[at]))
            if longer[at] >= 0:
                colour[longer[at]] = colour[at]
            longer[at] = below
            below, at = at, above[at]
        colour[below] = end
        return parts


def _suspects(words: np.ndarray) -> list[tuple[int, int]]:
    """Stretches outside of which no run can lie.

    Every word of a run but those of its first period occurred at most a period before.
    So for each power of two, only words that recur within it, in stretches long enough
    for such a period, can belong to a run.
    """
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]]) + 1
    distance = np.full(len(words), len(words))
    distance[order[again]] = order[again] - order[again - 1]
    found = []
    longest = 1
    while LEAST_TIMES * (longest // 2 + 1) <= len(words):
        period = longest // 2 + 1  # the shortest one that this round looks for
        edges = np.flatnonzero(np.diff(distance <= longest, prepend=False, append=False)).reshape(-1, 2)
        least = max(LEAST_WORDS - longest, (LEAST_TIMES - 1) * period)
        for start, end in edges[edges[:, 1] - edges[:, 0] >= least].tolist():
            found.append((max(start - longest, 0), end))
        longest *= 2
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def runs_of(words: list[bytes]) -> list[Run]:
    """All runs of ``words``, by start and period; the memory grows with the longest suspect stretch."""
    if len(words) < LEAST_WORDS:
        return []
    numbers: dict[bytes, int] = {}
    ids = [numbers.setdefault(word, len(numbers)) for word in words]
    if len(numbers) == len(ids):
        return []
    found = []
    for first, behind in _suspects(np.array(ids)):
        occurrences = LastOccurrences(ids[first:behind])
        for end in range(behind - first):
            for before, length in occurrences.append(end):
                period = end - before
                if before < 0 or length < (LEAST_TIMES - 1) * period or length + period < LEAST_WORDS:
                    continue
                following = first + end + 1
                if following == len(ids) or ids[following] != ids[following - period]:
                    found.append((following - period - length, period + length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _found(texts: pa.Array) -> pa.Array:
    runs, collapsed = [], []
    for text in texts:
        words = (text.as_py() or b"").split()  # at ASCII white space
        runs.append(runs_of(words))
        if runs[-1]:
            kept = np.ones(len(words), bool)
            for start, length, period in runs[-1]:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        collapsed.append(b" ".join(words))
    of_run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.StructArray.from_arrays(
        [pa.array(runs, pa.list_(of_run)), pa.array(collapsed, pa.string())], ["runs", "collapsed"]
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the runs of each text, and with the text after cutting each run to its first period.

    Words are separated by ASCII white space and numbered from 0. A run is as long as it can
    be, has at least LEAST_WORDS words and holds its smallest period LEAST_TIMES times or
    more. runs lists (start, length, period) by start, then period; collapsed has the words
    that no run repeats, joined by one space. A null or blank text has no runs and an empty
    collapsed. Columns of those two names are replaced; rows are otherwise kept as they are.
    """
    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    find = F.arrow_udf(_found, "struct<runs array<struct<start long, length long, period long>>, collapsed string>")
    found = docs.select(*kept, find(F.col("text").cast("binary")).alias("found"))
    return found.select(*kept, "found.runs", "found.collapsed")


def run_summary(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs its text has, the longest one, and checksums.

    The longest run has the most words; of equally long ones the first counts, then the one
    with the smaller period. Its columns are null where a text has no run. exponent_milli
    tells how often the period fits into it, in thousandths. runs_sha256 covers all runs as
    lines ``start,length,period``, collapsed_sha256 the text without repeats.
    """
    ordered = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"], r["period"]))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (
        periodic_runs(docs)
        .select("doc_id", "runs", "collapsed", F.array_min(ordered).alias("top"))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "top.start",
            (-F.col("top.less")).alias("length"),
            "top.period",
            F.floor(-1000 * F.col("top.less") / F.col("top.period")).alias("exponent_milli"),
            F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
