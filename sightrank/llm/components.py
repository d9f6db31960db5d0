"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightrank.llm.staging import staged

#: Links in a file of the tables between passes, about.
LINKS_IN_FILE = 500_000


def spanning_links(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rows (id, smallest id that it reaches) that connect all that the links a-b of one task connect."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    least = np.arange(len(ids))
    while True:
        lower = least.copy()
        np.minimum.at(lower, x, least[y])
        np.minimum.at(lower, y, least[x])
        lower = lower[lower]
        if (lower == least).all():
            moved = least != np.arange(len(ids))
            return np.column_stack([ids[moved], ids[least[moved]]])
        least = lower


def _joined(tables: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of one task, each id hung on the smallest one that it reaches there."""
    links = pd.concat([pd.DataFrame({"id": [], "component": []}, dtype="int64"), *tables])
    yield pd.DataFrame(spanning_links(*links.to_numpy().T), columns=links.columns)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id hangs on one component, which hangs on nothing itself."""
    ends = edges.select("id", F.lit(1).alias("hangs")).union(edges.select("component", F.lit(0)))
    seen = ends.groupBy("id").agg(F.sum("hangs").alias("times"), F.min("hangs").alias("least"))
    return seen.where("times > 1 OR times = 1 AND least = 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as a table (id, component).

    ``links`` has two columns of long ids. Only ids larger than their component are
    returned. Every task first joins what its own share of the links connects. Then
    each pass hangs the neighbours of every id on its smallest neighbour (large
    star), and does the same with the smaller neighbours only (small star), until
    nothing but stars is left; the number of passes grows with the logarithm of the
    longest chain. The smallest neighbours are written first, so that Spark can
    broadcast them while they are few and split an id with very many links when
    they aren't.
    """
    one, other = links.columns
    edges = staged(
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("id"), F.least(one, other).alias("component"))
        .distinct(),
        "links",
    )
    files = max(-(-edges.count() // LINKS_IN_FILE), 1)
    edges = staged(edges.coalesce(files).mapInPandas(_joined, "id long, component long"), "joined-links")
    while not _are_stars(edges):
        both = edges.union(edges.select("component", "id"))
        lowest = both.groupBy("id").agg(F.least(F.min("component"), "id").alias("low"))
        hung = both.join(staged(lowest.coalesce(files), "lowest"), "id").where("component > id")
        large = staged(hung.select(F.col("component").alias("id"), "low").distinct().coalesce(files), "large-star")
        lowest = staged(large.groupBy("id").agg(F.min("low").alias("lowest")).coalesce(files), "lowest")
        moved = large.join(lowest, "id").where("low != lowest").select("low", "lowest")
        edges = staged(lowest.union(moved).distinct().toDF("id", "component").coalesce(files), "small-star")
    return edges
