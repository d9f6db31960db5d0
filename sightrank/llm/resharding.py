"""Resharding with the fewest bytes moved: a minimum-cost flow from old to new shards.

Documents belong to blocks, by a hash of their text, so equal texts share a block.
A block lies in one shard and moves whole. Flow that stays in its shard is free,
and every byte that moves costs the same, so the cheapest flow that fills all new
shards to their capacity says how much each old shard hands on to which new one.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightrank.llm.staging import numbered, staged, with_row_id
from sightrank.session import scratch_path

#: Blocks in all, so many that a shard can be filled closely.
BLOCKS = 6144


def cheapest_flow(edges: list[tuple[str, str, float, float]], source: str, sink: str) -> list[float]:
    """Flow over each edge (from, to, capacity, cost) that brings the most to ``sink`` at the least cost.

    Adds one cheapest path after another, found by relaxing all edges until nothing changes.
    """
    flow = [0.0] * len(edges)
    while True:
        cost = defaultdict(lambda: float("inf"), {source: 0.0})
        came: dict[str, tuple[int, int]] = {}  # node: edge into it, and 1 forward or -1 back
        changed = True
        while changed:
            changed = False
            for i, (a, b, capacity, price) in enumerate(edges):
                if flow[i] < capacity and cost[a] + price < cost[b]:
                    cost[b], came[b], changed = cost[a] + price, (i, 1), True
                if flow[i] > 0 and cost[b] - price < cost[a]:
                    cost[a], came[a], changed = cost[b] - price, (i, -1), True
        if sink not in came:
            return flow
        path, node = [], sink
        while node != source:
            i, way = came[node]
            path.append((i, way))
            node = edges[i][0] if way == 1 else edges[i][1]
        most = min(edges[i][2] - flow[i] if way == 1 else flow[i] for i, way in path)
        for i, way in path:
            flow[i] += way * most


def transfers(old: dict[int, int], capacities: dict[int, int]) -> tuple[dict[int, int], dict[int, int]]:
    """Bytes that each old shard hands on, and bytes that each new shard takes in.

    All moves pass one exchange node, which keeps the network as small as the number
    of shards; who gets whose bytes makes no difference to the cost.
    """
    edges = [("start", f"old {i}", size, 0) for i, size in old.items()]
    edges += [(f"new {j}", "end", size, 0) for j, size in capacities.items()]
    stay = [i for i in old if i in capacities]
    edges += [(f"old {i}", f"new {i}", old[i], 0) for i in stay]
    out, into = len(edges), len(edges) + len(old)
    edges += [(f"old {i}", "exchange", size, 1) for i, size in old.items()]
    edges += [("exchange", f"new {j}", size, 0) for j, size in capacities.items()]
    flow = cheapest_flow(edges, "start", "end")
    return dict(zip(old, flow[out:into])), dict(zip(capacities, flow[into:]))


def place_blocks(blocks: dict[int, tuple[int, int]], shards: int) -> dict[int, int]:
    """New shard of each block, given {block: (old shard, bytes)} and equal capacities.

    Blocks leave a shard, the largest first, while they fit into what it hands on, and
    go, again the largest first, to the new shard that lacks the most.
    """
    old: dict[int, int] = defaultdict(int)
    for shard, size in blocks.values():
        old[shard] += size
    total = sum(old.values())
    capacities = {j: total * (j + 1) // shards - total * j // shards for j in range(shards)}
    hands_on, _ = transfers(old, capacities)
    placed: dict[int, int] = {}
    leaving = []
    lacks = dict(capacities)
    for block, (shard, size) in sorted(blocks.items(), key=lambda x: (-x[1][1], x[0])):
        if shard not in capacities or size <= hands_on[shard]:
            hands_on[shard] -= size
            leaving.append((block, size))
        else:
            placed[block] = shard
            lacks[shard] -= size
    for block, size in leaving:
        shard = max(lacks, key=lambda j: (lacks[j], -j))
        placed[block] = shard
        lacks[shard] -= size
    return placed


def planned_blocks(docs: DataFrame, old_shards: int, new_shards: int, blocks: int = BLOCKS) -> DataFrame:
    """Where each block lies and where it goes: block, old_shard and shard, one row per block that isn't empty."""
    found = docs.select(_block(blocks).alias("block"), _size().alias("size")).groupBy("block").agg(F.sum("size").alias("size"))
    sizes = {r["block"]: (r["block"] % old_shards, r["size"]) for r in found.collect()}
    return docs.sparkSession.createDataFrame(
        [(b, sizes[b][0], shard) for b, shard in place_blocks(sizes, new_shards).items()],
        "block int, old_shard int, shard int",
    )


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _size() -> Column:
    return (F.octet_length(_text()) + 8).cast("long")


def _block(blocks: int) -> Column:
    return F.pmod(F.xxhash64(_text()), F.lit(blocks)).cast("int")


def _changing(plan: DataFrame) -> DataFrame:
    """Numbers of the shards that lose a block or get one."""
    moved = plan.where("shard != old_shard")
    return moved.select("shard").union(moved.select("old_shard")).distinct()


def rewrite_shards(docs: DataFrame, plan: DataFrame, path: str, blocks: int = BLOCKS) -> DataFrame:
    """Write the shards whose rows change under ``path``, one folder per shard, and read them back.

    ``plan`` comes from ``planned_blocks``. A shard that loses no block and gets none keeps
    its files, so it isn't written. Rows keep their columns, but for one called shard.
    """
    rows = docs.drop("shard")
    goes = plan.join(_changing(plan), "shard", "left_semi").select(F.col("block").alias("goes_block"), "shard")
    # The plan has one row per block, a fixed number. Rebalancing divides a large shard over several files.
    moved = rows.join(F.broadcast(goes), _block(blocks) == F.col("goes_block")).select(*(rows[c] for c in rows.columns), "shard")
    moved.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(moved.schema).parquet(path)


def reshard(docs: DataFrame, old_shards: int, new_shards: int, blocks: int = BLOCKS, path: str | None = None) -> DataFrame:
    """Spread documents, so far hashed over ``old_shards``, evenly over ``new_shards``.

    Rewrites the shards that change under ``path`` (default: the checkpoint folder) and
    returns what all shards then hold: doc_id, size (UTF-8 bytes of the text and 8 more),
    text_crc32, block, old_shard, shard and slot, the place in the shard, from 0 without
    gaps. Shards come out nearly equal in bytes; equal texts stay together, so a text whose
    copies exceed a shard's share fills one of its own. Null texts count as empty, and rows
    with a null or repeated doc_id are documents of their own.
    """
    plan = planned_blocks(docs, old_shards, new_shards, blocks)
    written = rewrite_shards(docs, plan, path or scratch_path(docs.sparkSession, "shards"), blocks)

    def held(rows: DataFrame, shards: DataFrame) -> DataFrame:
        found = rows.select("doc_id", _size().alias("size"), F.crc32(_text()).alias("text_crc32"), _block(blocks).alias("block"))
        return found.join(F.broadcast(shards), "block")

    unchanged = plan.join(_changing(plan), "shard", "left_anti").select(*plan.columns)
    rows = staged(with_row_id(held(written, plan).unionByName(held(docs, unchanged))), "shard-rows")
    return numbered(rows, ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", "block", "old_shard", "shard", "slot"
    )
