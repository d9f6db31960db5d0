"""Best-fit packing of tokenised documents into sequences of fixed length.

The plan is made over a histogram of piece lengths, which has at most one entry
per possible length however large the corpus is. Pieces then take the planned
slots by their rank among the pieces of equal length.
"""

from __future__ import annotations

import bisect
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sightrank.llm.staging import ROW_ID, numbered, staged, with_row_id

#: Words that a Python worker learns before it forgets those that it hasn't met since the last time.
REMEMBERED_WORDS = 400_000
#: Documents whose new words a task encodes together.
DOCUMENTS_AT_ONCE = 64
#: Characters that, at the end of a word, the tokenizer always splits from the letters before them.
CLOSING = ".,;:!?%&*$#|)]}"
#: How byte-level vocabularies spell bytes: as the Latin-1 character where it prints, else as one from 256 on.
BYTE_LETTERS = dict(
    zip((b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)), range(256, 512))
)


class Slots(NamedTuple):
    """``count`` consecutive ranks of one length: ``per_sequence`` in each sequence from ``sequence`` on."""

    length: int
    first_rank: int
    count: int
    sequence: int
    per_sequence: int
    offset: int


class WordEncoder:
    """Token ids of whole texts, put together from those of their words.

    The tokenizer must drop white space, never join characters across it, read
    letters without regard to case and mark the token that ends a word with
    ``</w>``. The ids of a text are then those of its words in order, so a word is
    encoded once and looked up afterwards.
    """

    def __init__(self, definition: str) -> None:
        whole = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        # Words of lower-case letters pass normalisation unchanged and need the vocabulary's merges alone.
        self.merges = Tokenizer.from_str(json.dumps(whole | {"normalizer": None, "pre_tokenizer": None}))
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {"": b""}
        self.older_words, self.older_stems = self.words, self.stems

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of every text as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split)
        missing = words.difference(self.words)
        if missing:
            if len(self.words) + len(missing) > REMEMBERED_WORDS:
                self.older_words, self.older_stems = self.words, self.stems
                self.words, self.stems, missing = {}, {"": b""}, words
            known = {word: self.older_words[word] for word in missing if word in self.older_words}
            self.words |= known
            self._learn(missing.difference(known))
        return [b"".join(map(self.words.__getitem__, x)) for x in split]

    def _learn(self, words: set[str]) -> None:
        parts = {}
        for word in words:
            stem = word.rstrip(CLOSING)
            stem = stem if stem[-1:].isalnum() else word
            parts[word] = (stem.lower() if stem.isascii() else stem, word[len(stem) :])
        new = {part for pair in parts.values() for part in pair}.difference(self.stems)
        known = {stem: self.older_stems[stem] for stem in new if stem in self.older_stems}
        self.stems |= known
        new.difference_update(known)
        plain = [x for x in new if x.isalpha() and x.islower() and is_normalized("NFC", x)]
        if plain:
            spelt = [x if x.isascii() else x.encode().decode("latin-1").translate(BYTE_LETTERS) for x in plain]
            found = self.merges.encode(spelt, is_pretokenized=True, add_special_tokens=False).ids
            ids = np.asarray(found, "<u4")
            edges = [0, *(4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()]
            joined = ids.tobytes()
            self.stems.update((x, joined[a:b]) for x, a, b in zip(plain, edges[:-1], edges[1:], strict=True))
        other = list(new.difference(plain))
        for x, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.stems[x] = np.asarray(found.ids, "<u4").tobytes()
        self.words.update((word, self.stems[a] + self.stems[b]) for word, (a, b) in parts.items())


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker, which serves many tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    return WordEncoder(definition)


def token_ids(text, tokenizer_file: str, separator: int = 0):
    """Column expression: the text's token ids and a closing ``separator``, as
    little-endian unsigned 32-bit integers in one binary value; null reads as empty.

    See ``WordEncoder`` for what the tokenizer must be like.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = separator.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids = encoder(definition).ids
        for texts in batches:
            for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
                part = [text or "" for text in texts.slice(at, DOCUMENTS_AT_ONCE).to_pylist()]
                yield pa.array([x + end for x in ids(part)], pa.binary())

    return encode(text)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Tokenise every document and cut those longer than ``capacity`` into pieces.

    Returns doc_id, piece (from 0), start (the document's ids before it), length
    and ids (binary, little-endian unsigned 32-bit). Only the last piece of a
    document can be shorter than ``capacity``; a null or empty text gives one
    piece that holds the separator alone.
    """
    width = 4 * capacity
    ids = docs.select("doc_id", token_ids("text", tokenizer_file).alias("all_ids"))
    last = F.floor((F.octet_length("all_ids") - 1) / width).cast("int")
    pieces = ids.select("doc_id", "all_ids", F.explode(F.sequence(F.lit(0), last)).alias("piece"))
    cut = F.substring("all_ids", F.col("piece") * width + 1, F.lit(width))
    return pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length(cut) / 4).cast("long").alias("length"),
        cut.alias("ids"),
    )


def plan_slots(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts: where the pieces of every length go.

    Sequences with the same free space are handled together as ranges, so the
    work depends on the number of different lengths, not on that of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # free space: ranges (first sequence, how many)
    spaces: list[int] = []  # the keys of free, ascending
    opened = 0
    plan: list[Slots] = []

    def leave(space: int, first: int, many: int) -> None:
        if many and space:
            if space not in free:
                bisect.insort(spaces, space)
                free[space] = []
            free[space].append((first, many))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, many = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
            else:
                space, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = min(space // length, left)
            used = min(many, left // each)
            plan.append(Slots(length, rank, used * each, first, each, capacity - space))
            leave(space - each * length, first, used)
            leave(space, first + used, many - used)
            rank, left = rank + used * each, left - used * each
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to every piece, using few sequences.

    ``pieces`` needs a column length between 1 and ``capacity``; other columns
    are kept. The pieces of a sequence follow each other from offset 0 without
    gaps. An empty table gives an empty result.
    """
    rows = staged(with_row_id(pieces), "pieces")
    histogram = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    slots = rows.sparkSession.createDataFrame(
        plan_slots(histogram, capacity),
        "length long, first_rank long, slots long, first_sequence long, per_sequence long, first_offset long",
    )
    rank = F.col("length_rank") - F.col("first_rank")
    # The plan's size depends on the capacity alone, so it is safe to broadcast.
    places = (
        numbered(rows.select(ROW_ID, "length"), ["length"], "length_rank")
        .join(F.broadcast(slots), "length")
        .where((rank >= 0) & (rank < F.col("slots")))
        .select(
            ROW_ID,
            (F.col("first_sequence") + F.floor(rank / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + rank % F.col("per_sequence") * F.col("length")).alias("offset"),
        )
    )
    # Only the narrow places are held in memory; the pieces stream past them without a sort.
    return rows.join(places.hint("shuffle_hash"), ROW_ID).drop(ROW_ID)
