"""Near-duplicate embeddings: an exact similarity join by the pigeonhole principle.

Two unit vectors have a cosine of ``s`` or more if their squared distance is at most
``2 - 2 * s``. After a random rotation, which changes no distance, the vectors are
split into blocks of dimensions. If every block of a pair exceeded its share of that
budget, the pair would exceed the whole, so each close pair is found in at least one
block. Within a block, a grid over its first dimensions brings together what may lie
in range, and the pairs in range are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightrank.llm.components import components, spanning_links
from sightrank.llm.staging import staged

SIMILARITY = 0.95
#: Dimensions of a block, and those of them that the grid spans.
BLOCK, GRID = 16, 2
#: Vectors of a cell that one task compares with as many others.
TILE = 16_384
#: Pairs compared in full at once.
PAIRS = 50_000
#: Slack of the range test against rounding; the comparison in full has none.
SLACK = 1e-4


def rotation(dimensions: int) -> np.ndarray:
    """A random orthogonal matrix, the same in every run."""
    return np.linalg.qr(np.random.default_rng(5).standard_normal((dimensions, dimensions)))[0]


def usable(vector) -> Column:
    """Column expression: whether a vector has a direction: not null, all components finite, one of them not 0."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(packed, dimensions: int) -> np.ndarray:
    vectors = np.frombuffer(b"".join(packed), np.float64).reshape(-1, dimensions)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _grid_rows(dimensions: int, similarity: float, tile: int, cells: dict[tuple[int, int], int] | None):
    """For mapInArrow: each vector's cell in every block, as its home, and the cells in range, as a guest.

    Without ``cells``, only homes come out, without the vectors, to be counted. With the
    number of homes per cell, crowded cells are cut into tiles of hosts by tiles of guests.
    """
    turn = rotation(dimensions)
    blocks = -(-dimensions // BLOCK)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                ids, packed = (x.to_pylist() for x in batch.slice(at, 2048).columns[:2])
                weights = batch.slice(at, 2048).column(2).to_pylist()
                turned = _unit(packed, dimensions) @ turn
                out: list[tuple] = []
                for block in range(blocks):
                    part = turned[:, block * BLOCK : (block + 1) * BLOCK]
                    reach = np.sqrt((2 - 2 * similarity) * part.shape[1] / dimensions) + SLACK
                    width = 2 * reach
                    spots = part[:, :GRID]
                    home = np.floor(spots / width).astype(np.int64)
                    low, high = (np.floor((spots + x) / width).astype(np.int64) for x in (-reach, reach))
                    for i, vec_id in enumerate(ids):
                        ranges = [range(a, b + 1) for a, b in zip(low[i], high[i])]
                        for cell in _product(ranges):
                            hosted = cell == tuple(home[i])
                            number = _cell_number(cell)
                            if cells is None:
                                if hosted:
                                    out.append((block, number))
                                continue
                            # Homes are compared with all guests of the cell, and count as guests themselves.
                            tiles = -(-cells.get((block, number), 0) // tile)
                            own = vec_id % max(tiles, 1)
                            for other in range(tiles):
                                if hosted:
                                    out.append((block, number, own, other, True, vec_id, weights[i], packed[i]))
                                out.append((block, number, other, own, False, vec_id, weights[i], packed[i]))
                names = ["block", "cell"] if cells is None else HOSTED.names
                types = [pa.int32(), pa.int64()] if cells is None else HOSTED.types
                columns = list(zip(*out)) or [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return place


HOSTED = pa.schema(
    [
        ("block", pa.int32()), ("cell", pa.int64()), ("hosts", pa.int32()), ("guests", pa.int32()),
        ("home", pa.bool_()), ("vec_id", pa.int64()), ("copies", pa.int64()), ("vector", pa.binary()),
    ]
)


def _product(ranges: list[range]) -> list[tuple[int, ...]]:
    cells: list[tuple[int, ...]] = [()]
    for values in ranges:
        cells = [(*cell, value) for cell in cells for value in values]
    return cells


def _cell_number(cell: tuple[int, ...]) -> int:
    number = 0
    for value in cell:
        number = number * 100_003 + value + 50_000
    return number


def _compare(dimensions: int, similarity: float):
    """For applyInPandas: links of a cell's homes with its guests, counted per home, and who they connect.

    A pair in range in several blocks counts in the first of them only.
    """
    turn = rotation(dimensions)
    starts = np.arange(0, dimensions, BLOCK)
    shares = np.diff(np.append(starts, dimensions)) / dimensions
    budgets = (2 - 2 * similarity) * shares + SLACK

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        block = int(rows["block"].iloc[0])
        sides = []
        for home in (True, False):
            side = rows[rows["home"] == home]
            ids = side["vec_id"].to_numpy()
            unit = _unit(side["vector"], dimensions) if len(side) else np.empty((0, dimensions))
            sides.append((ids, side["copies"].to_numpy(), unit, unit @ turn))
        (ids, _, unit, turned), (guest_ids, copies, guests, guests_turned) = sides
        links = np.zeros(len(ids), np.int64)
        parts = slice(block * BLOCK, (block + 1) * BLOCK)
        near, far = (x[:, parts].astype(np.float32) for x in (turned, guests_turned))
        lengths, step = (far**2).sum(axis=1), max(1, 4_000_000 // max(len(guest_ids), 1))
        joined: list[np.ndarray] = []
        for at in range(0, len(ids), step):
            some = near[at : at + step]
            apart = (some**2).sum(axis=1)[:, None] + lengths - 2 * (some @ far.T)
            a, b = np.nonzero(apart <= budgets[block] + SLACK)
            for first in range(0, len(a), PAIRS):
                x, y = a[first : first + PAIRS] + at, b[first : first + PAIRS]
                squares = np.add.reduceat((turned[x] - guests_turned[y]) ** 2, starts, axis=1)
                here = np.argmax(squares <= budgets, axis=1) == block
                close = here & ((unit[x] * guests[y]).sum(axis=1) >= similarity) & (ids[x] != guest_ids[y])
                x, y = x[close], y[close]
                np.add.at(links, x, copies[y])
                joined.append(spanning_links(ids[x], guest_ids[y]))
        counted = pd.DataFrame({"vec_id": ids, "other": ids, "links": links})[links > 0]
        pairs = np.concatenate(joined) if joined else np.empty((0, 2), np.int64)
        pairs = spanning_links(pairs[:, 0], pairs[:, 1])
        return pd.concat([counted, pd.DataFrame({"vec_id": pairs[:, 0], "other": pairs[:, 1], "links": 0})])

    return compare


def near_duplicate_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between all vectors with a cosine of ``similarity`` or more, in double precision.

    ``vectors`` has vec_id (a whole number, unique) and embedding (an array of numbers).
    Returns vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id that links reach, itself included) and kept (vec_id = component_id). Vectors
    that are null, zero or hold a null or non-finite component link with nothing, nor do
    vectors of different lengths with each other. Equal vectors are compared once, and
    pairs are counted where they are found, never listed.
    """
    rows = staged(
        vectors.select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.when(usable("embedding"), F.col("embedding").cast("array<double>")).alias("vector"),
        ),
        "vectors",
    )
    distinct = staged(
        rows.where("vector IS NOT NULL AND vec_id IS NOT NULL")
        .groupBy("vector")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    found = None
    for (dimensions,) in distinct.select(F.size("vector")).distinct().collect():
        packed = distinct.where(F.size("vector") == dimensions).select("vec_id", _packed("vector").alias("vector"), "copies")
        homes = packed.mapInArrow(_grid_rows(dimensions, similarity, TILE, None), "block int, cell long")
        # A cell is as wide as a share of the unit sphere, so there is a fixed number of them.
        cells = {(r["block"], r["cell"]): r["count"] for r in homes.groupBy("block", "cell").count().collect()}
        hosted = packed.mapInArrow(
            _grid_rows(dimensions, similarity, TILE, cells),
            "block int, cell long, hosts int, guests int, home boolean, vec_id long, copies long, vector binary",
        )
        links = hosted.groupBy("block", "cell", "hosts", "guests").applyInPandas(
            _compare(dimensions, similarity), "vec_id long, other long, links long"
        )
        found = links if found is None else found.union(links)
    if found is None:
        found = rows.sparkSession.createDataFrame([], "vec_id long, other long, links long")
    found = staged(found, "vector-links")
    groups = components(found.where("links = 0").select("vec_id", "other")).toDF("same", "component")
    counts = found.where("links > 0").groupBy(F.col("vec_id").alias("same")).agg(F.sum("links").alias("links"))
    of_distinct = staged(
        distinct.withColumnRenamed("vec_id", "same")
        .join(counts, "same", "left")
        .join(groups, "same", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "same").alias("component_id"),
        ),
        "vector-groups",
    )
    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(of_distinct, "vector", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _packed(vector: str) -> Column:
    """Column expression: the vector's components as little-endian doubles in one binary value."""

    @F.arrow_udf("binary")
    def pack(vectors: pa.Array) -> pa.Array:
        flat = vectors.flatten().to_numpy(zero_copy_only=False).astype("<f8")
        width = len(flat) // max(len(vectors), 1)
        return pa.array([x.tobytes() for x in flat.reshape(-1, max(width, 1))[: len(vectors)]], pa.binary())

    return pack(vector)
