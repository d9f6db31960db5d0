"""Exact deduplication of texts in compressed radix tries.

Every task first groups the texts that it reads itself, so that a text with
millions of copies leaves it once. The texts left then go to partitions by their
length and a hash of their content, where tries hold them in full: two documents
share a group only if every byte is the same. A trie that grows too large gives up
its heaviest subtrees, whose groups go on to the next step at once.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightrank.llm.staging import staged

#: Bytes that the trie of one task may hold before it gives up subtrees.
HELD_BYTES = 64 << 20
#: What a node takes besides its part of the text, about.
NODE_BYTES = 300
#: Bytes of text that leave a task together.
BATCH_BYTES = 8 << 20

_CLAIMS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("row_id", pa.int64()),
        ("claim", pa.int64()),
        ("copies", pa.int64()),
        ("text", pa.binary()),
    ]
)
_OWNERS = pa.schema(
    [
        ("claim", pa.int64()),
        ("keep_id", pa.int64()),
        ("keep_row", pa.int64()),
        ("group_size", pa.int64()),
        ("sha256", pa.binary()),
    ]
)


class Group:
    """Documents with one text: how many, which of them stays, and the claims that stand for them."""

    __slots__ = ("claims", "copies", "owner")

    def __init__(self) -> None:
        self.claims: list[int] = []
        self.copies = 0
        self.owner = (False, 0, -1)

    def add(self, doc_id: int | None, row_id: int, copies: int) -> None:
        """Count ``copies`` more; the largest doc_id owns the group, a null one only without others."""
        self.copies += copies
        self.owner = max(self.owner, (doc_id is not None, doc_id or 0, row_id))

    @property
    def keep_id(self) -> int | None:
        known, doc_id, _ = self.owner
        return doc_id if known else None


class Node:
    """The part of a text between two branching points, and what follows it."""

    __slots__ = ("edge", "following", "group")

    def __init__(self, edge: bytes) -> None:
        self.edge = edge
        self.following: dict[int, Node] = {}
        self.group: Group | None = None


def _shared(edge: bytes, text: bytes, at: int) -> int:
    """How many bytes ``edge`` and ``text`` from ``at`` on have in common."""
    low, high = 0, min(len(edge), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(edge[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """Groups of equal texts in a compressed radix trie over their bytes."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.held: Counter[int] = Counter()  # bytes under each first byte

    def group(self, text: bytes) -> Group:
        """The group of this text, a new one if it wasn't there."""
        node, at = self.root, 0
        while at < len(text):
            child = node.following.get(text[at])
            if child is None:
                child = node.following[text[at]] = Node(text[at:])
                self.held[text[0]] += len(text) - at + NODE_BYTES
            elif not text.startswith(child.edge, at):
                length = _shared(child.edge, text, at)
                upper = node.following[text[at]] = Node(child.edge[:length])
                child.edge = child.edge[length:]
                upper.following[child.edge[0]] = child
                child = upper
                self.held[text[0]] += NODE_BYTES
            node, at = child, at + len(child.edge)
        if node.group is None:
            node.group = Group()
        return node.group

    def give_up(self, room: int) -> Iterator[tuple[bytes, Group]]:
        """Remove the heaviest subtrees until at most ``room`` bytes are held; all texts if it is 0."""
        if not room and self.root.group:
            yield b"", self.root.group
            self.root.group = None
        held = self.held.total()
        for first, size in self.held.most_common():
            if held <= room:
                return
            held -= size
            del self.held[first]
            waiting = [(self.root.following.pop(first), b"")]
            while waiting:
                node, before = waiting.pop()
                text = before + node.edge
                if node.group:
                    yield text, node.group
                waiting += [(child, text) for child in node.following.values()]


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in record batches of a bounded size; the last value of each row is its large one."""
    taken: list[tuple] = []
    size = 0
    for row in rows:
        taken.append(row)
        size += len(row[-1]) + 100
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*taken), schema)], schema=schema)
            taken, size = [], 0
    if taken:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*taken), schema)], schema=schema)


def _claims(batches: Iterator[pa.RecordBatch], held_bytes: int) -> Iterator[pa.RecordBatch]:
    """Each document with its claim, without a text; and each claim once, with its text and owner."""

    def given_up(room: int) -> Iterator[pa.RecordBatch]:
        texts = ((g.keep_id, g.owner[2], g.claims[0], g.copies, text) for text, g in trie.give_up(room))
        yield from _batches(texts, _CLAIMS)

    trie = TextTrie()
    row_id = TaskContext.get().partitionId() << 33
    for batch in batches:
        first, claims = row_id, []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            group = trie.group(text.as_py())
            if not group.claims:
                group.claims.append(row_id)
            group.add(doc_id, row_id, 1)
            claims.append(group.claims[0])
            row_id += 1
        nothing = pa.nulls(len(batch), pa.int64())
        rows = pa.array(range(first, row_id), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), rows, pa.array(claims, pa.int64()), nothing, pa.nulls(len(batch), pa.binary())],
            schema=_CLAIMS,
        )
        yield from given_up(held_bytes)
    yield from given_up(0)


def _owners(batches: Iterator[pa.RecordBatch], held_bytes: int) -> Iterator[pa.RecordBatch]:
    """The owner of every claim. Equal texts must follow each other by length and hash.

    The trie gives up subtrees only where length or hash change, so their groups are whole.
    """

    def given_up(room: int) -> Iterator[pa.RecordBatch]:
        for text, g in trie.give_up(room):
            digest = hashlib.sha256(text).digest()
            yield from ((claim, g.keep_id, g.owner[2], g.copies, digest) for claim in g.claims)

    trie, before = TextTrie(), None
    for batch in batches:
        *columns, texts = batch.columns
        for length, content, doc_id, row_id, claim, copies, text in zip(*(c.to_pylist() for c in columns), texts):
            if (length, content) != before:
                before = length, content
                if trie.held.total() > held_bytes:
                    yield from _batches(given_up(held_bytes // 2), _OWNERS)
            group = trie.group(text.as_py())
            group.claims.append(claim)
            group.add(doc_id, row_id, copies)
    yield from _batches(given_up(0), _OWNERS)


def exact_duplicates(docs: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """Which documents have the same text, byte for byte, and which of them stays.

    Returns one row per row of ``docs`` (doc_id long, text): doc_id, keep_id,
    group_size, kept and text_sha256. A null text counts as empty. Of equal texts the
    row with the largest doc_id stays; one without a doc_id only if none has one, and
    of repeated rows exactly one. Other columns are ignored; an empty table gives no rows.
    ``held_bytes`` is what the trie of one task may hold.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    claims = staged(
        texts.mapInArrow(
            partial(_claims, held_bytes=held_bytes),
            "doc_id long, row_id long, claim long, copies long, text binary",
        ),
        "text-claims",
    )
    placed = (
        claims.where("text IS NOT NULL")
        .select(F.octet_length("text").alias("length"), F.xxhash64("text").alias("content"), *claims.columns)
        .repartition("length", "content")
        .sortWithinPartitions("length", "content")
    )
    owners = placed.mapInArrow(
        partial(_owners, held_bytes=held_bytes),
        "claim long, keep_id long, keep_row long, group_size long, sha256 binary",
    )
    return (
        claims.where("text IS NULL")
        .select("doc_id", "row_id", "claim")
        .join(owners, "claim")
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("row_id") == F.col("keep_row")).alias("kept"),
            F.lower(F.hex("sha256")).alias("text_sha256"),
        )
    )
