"""A store of detection survivors that a small delivery changes only in small places.

Detections are divided into parts by a hash of their key. Each part is a few pieces, from a
large old one to small new ones. A delivery adds a piece to every part that it touches and
takes in those before it that are not much larger, so pieces shrink from one to the next: a
part never has many, and a row is rewritten only a few times however many deliveries follow.

A version file lists the pieces that count. It is written last, so a run that stops leaves
the version before as it was, and older versions can still be read. Data is never moved,
which suits object stores. Pieces that no version needs any more stay for the store's owner
to delete; ``unused_pieces`` lists them. One writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sightrank import schemas as S
from sightrank.functions.columns import survivor_order
from sightrank.operators.dedup import keep_one
from sightrank.sources.files import Files

#: Parts of a new store. Choose more for large ones, so that a part holds a gigabyte or so.
PARTS = 32
#: A new piece takes in those before it with up to so many times its rows.
TAKEN_IN = 2

_STORED = T.StructType([*S.DETECTIONS.fields, T.StructField("run", T.StringType()), T.StructField("part", T.IntegerType())])

#: part: its pieces as (run that wrote it, rows), the oldest first
Pieces = dict[int, list[tuple[str, int]]]


def _version(spark: SparkSession, path: str, below: int | None = None) -> tuple[int, int, Pieces] | None:
    """The latest whole version, or the latest before ``below``: its number, count of parts and pieces."""
    files = Files(spark, path)
    numbers = sorted((int(x.split(".")[0]) for x in files.names(f"{path}/versions") if x.endswith(".json")), reverse=True)
    for number in numbers:
        if below is None or number < below:
            try:
                found = json.loads(files.read(f"{path}/versions/{number}.json"))
            except ValueError:  # cut off while being written
                continue
            return number, found["parts"], {int(k): [tuple(p) for p in v] for k, v in found["pieces"].items()}
    return None


def _read_pieces(spark: SparkSession, path: str, pieces: Pieces) -> DataFrame:
    paths = [f"{path}/data/run={run}/part={part}" for part, found in pieces.items() for run, _ in found]
    if not paths:
        # Known to be empty when a query is planned, so joins with it move nothing.
        return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in _STORED))
    return spark.read.schema(_STORED).option("basePath", f"{path}/data").parquet(*paths)


def _write_pieces(rows: DataFrame, path: str) -> tuple[str, dict[int, int]]:
    """Write rows with a column part; returns the run's name and how many rows each part got."""
    run = uuid.uuid4().hex
    rows.hint("rebalance", "part").write.partitionBy("part").parquet(f"{path}/data/run={run}")
    written = T.StructType([_STORED["part"]])
    counts = rows.sparkSession.read.schema(written).parquet(f"{path}/data/run={run}").groupBy("part").count()
    return run, {r["part"]: r["count"] for r in counts.collect()}


def _part(parts: int):
    return F.pmod(F.xxhash64(*S.DETECTION_KEY), F.lit(parts)).cast("int").alias("part")


def _survivors(rows: DataFrame) -> DataFrame:
    return keep_one(rows, S.DETECTION_KEY, survivor_order())


def upsert(rows: DataFrame, path: str, version: int | None = None, parts: int = PARTS) -> DataFrame:
    """Merge conformed detections into the store at ``path``, or start it with ``parts`` parts.

    Returns the survivors among ``rows`` alone, as the store now holds them.

    A survivor is a minimum, so rows may come in any order and more than once. ``version``
    numbers the result and builds on the one before, so a numbered delivery that runs
    again replaces its own result; without it the next number is taken.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    before = _version(spark, path, version)
    number, parts, pieces = before or (-1, parts, {})
    run, counts = _write_pieces(_survivors(rows.select(*S.DETECTION_COLUMNS)).select("*", _part(parts)), path)
    delivered = _read_pieces(spark, path, {part: [(run, size)] for part, size in counts.items()})
    together: Pieces = {}
    for part, size in counts.items():
        found = pieces.setdefault(part, [])
        taken = [(run, size)]
        while found and found[-1][1] <= TAKEN_IN * size:
            taken.append(found.pop())
            size += taken[-1][1]
        if len(taken) > 1:
            together[part] = taken
        else:
            found += taken
    if together:
        merged = _survivors(_read_pieces(spark, path, together)).select(*S.DETECTION_COLUMNS, "part")
        run, counts = _write_pieces(merged, path)
        for part, size in counts.items():
            pieces[part].append((run, size))
    files = Files(spark, path)
    number = number + 1 if version is None else version
    files.write(f"{path}/versions/{number}.json", json.dumps({"parts": parts, "pieces": pieces}))
    return delivered.select(*S.DETECTION_COLUMNS)


def has_version(spark: SparkSession, path: str) -> bool:
    """Whether a store was started at ``path``."""
    return _version(spark, path.rstrip("/")) is not None


def read(
    spark: SparkSession, path: str, before_version: int | None = None, keys: DataFrame | None = None
) -> DataFrame:
    """One row per detection key, of the latest version or of the last one before ``before_version``.

    Parts of a single piece are read without a shuffle. With ``keys`` only those detections are
    returned, and only the parts that they lie in are read.
    """
    path = path.rstrip("/")
    found = _version(spark, path, before_version)
    if found is None:
        return spark.createDataFrame([], S.DETECTIONS)
    _, parts, pieces = found
    if keys is not None and pieces:
        touched = {r["part"] for r in keys.select(_part(parts)).distinct().collect()}
        pieces = {part: x for part, x in pieces.items() if part in touched}

    def rows(chosen: Pieces) -> DataFrame:
        whole = _read_pieces(spark, path, chosen)
        if keys is None:
            return whole
        return whole.join(keys.select(*S.DETECTION_KEY), list(S.DETECTION_KEY), "left_semi")

    several = {part: x for part, x in pieces.items() if len(x) > 1}
    single = rows({part: x for part, x in pieces.items() if len(x) == 1}).select(*S.DETECTION_COLUMNS)
    return single.unionByName(_survivors(rows(several)).select(*S.DETECTION_COLUMNS)) if several else single


def unused_pieces(spark: SparkSession, path: str, since_version: int) -> list[str]:
    """Folders that no version from ``since_version`` on needs, for the store's owner to delete."""
    path, files = path.rstrip("/"), Files(spark, path)
    used, number = set(), None
    while (found := _version(spark, path, number)) and (number := found[0]) >= since_version:
        used |= {f"run={run}/part={part}" for part, pieces in found[2].items() for run, _ in pieces}
    stored = (f"{run}/{part}" for run in files.names(f"{path}/data") for part in files.names(f"{path}/data/{run}"))
    return sorted(f"{path}/data/{x}" for x in stored if "/part=" in x and x not in used)
