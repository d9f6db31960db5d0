"""Running item counts and top items per location name over a detection stream.

A count must follow a detection when a better copy arrives later and
replaces its survivor: the old item loses one, the new item gains one.

The survivor of each key is kept in the survivor store (as in ``streaming.dedup``), which
has a version for every micro-batch. ``foreachBatch``

1. reduces the micro-batch to the best copy of each key and merges those into the store;
2. looks up the previous survivor of just those keys in the version before;
3. turns the keys whose survivor changed into count moves (+1 new item, -1 replaced item),
   summed per (location id, item) into a delta table for the micro-batch;
4. republishes counts per location name, and optionally the top-X ranking,
   from the small delta table.

Every write replaces only what the same micro-batch wrote and the published tables, and
the lookup reads only earlier versions, so a micro-batch that runs again after
a restart produces the same rows: nothing is lost or counted twice.

That lookup scans the parts of the store that the micro-batch touches, which suits
backfills and large, infrequent micro-batches. For a long-running stream of
small micro-batches, ``survivors_in="state"`` keeps each key's survivor in
per-key state instead (``applyInPandasWithState``, RocksDB-backed on a
cluster): the work per micro-batch is then proportional to the keys it
touches, at the price of a Python call per touched key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sightrank import schemas as S
from sightrank.functions.columns import survivor_struct
from sightrank.functions.conform import conform_detections
from sightrank.operators.lookup import attach_names
from sightrank.operators.ranking import format_ranking, rank_items, top_items
from sightrank.sources.parquet import write_ranking
from sightrank.sources.publish import publish
from sightrank.streaming.source import detection_stream
from sightrank.streaming.store import epoch_path, init_store, read_store, write_epoch

DELTA = "delta"
OLD_ITEM = "replaced_item"
REPLACED = "replaced"
MOVES = T.StructType(
    [
        T.StructField(S.LOC_ID, T.LongType()),
        T.StructField(S.ITEM, T.StringType()),
        T.StructField(DELTA, T.LongType()),
    ]
)


def survivor_changes(updates: DataFrame, previous: DataFrame) -> DataFrame:
    """Keys whose best copy beats their previous survivor (or that are new).

    Returns the five detection columns of the new survivor, the item it
    replaced and whether there was one.
    """
    old = previous.select(
        *S.DETECTION_KEY, F.col(S.ITEM).alias("__old_item"), F.col(S.TIME).alias("__old_time")
    )
    joined = updates.join(old, list(S.DETECTION_KEY), "left")
    better = F.col("__old_time").isNull() | (
        survivor_struct() < survivor_struct("__old_time", "__old_item")
    )
    return joined.where(better).select(
        *S.DETECTION_COLUMNS,
        F.col("__old_item").alias(OLD_ITEM),
        F.col("__old_time").isNotNull().alias(REPLACED),
    )


def count_moves(changes: DataFrame) -> DataFrame:
    """Count moves per (location id, item): +1 for new survivors, -1 for replaced ones."""
    alike = changes.groupBy(S.LOC_ID, S.ITEM, OLD_ITEM, REPLACED).agg(F.count("*").alias("n"))
    gained = F.struct(F.col(S.ITEM).alias(S.ITEM), F.col("n").alias(DELTA))
    lost = F.struct(F.col(OLD_ITEM).alias(S.ITEM), F.negative("n").alias(DELTA))
    moves = F.when(F.col(REPLACED), F.array(gained, lost)).otherwise(F.array(gained))
    return (
        alike.select(S.LOC_ID, F.inline(moves))
        .groupBy(S.LOC_ID, S.ITEM)
        .agg(F.sum(DELTA).cast("bigint").alias(DELTA))
        .where(F.col(DELTA) != 0)
    )


SURVIVOR_STATE = T.StructType(
    [
        T.StructField("t", T.LongType()),
        T.StructField("n", T.BooleanType()),
        T.StructField("i", T.StringType()),
    ]
)
_LOC_POSITION = S.DETECTION_KEY.index(S.LOC_ID)


def _best_copy(pdf: pd.DataFrame) -> tuple[int, bool, str | None]:
    """The survivor-order minimum of one batch of copies: (time, item is null, item)."""
    times = pdf[S.TIME].to_numpy()
    earliest = times.min()
    items = [i for i in pdf[S.ITEM].to_numpy()[times == earliest] if isinstance(i, str)]
    if items:
        return int(earliest), False, min(items)
    return int(earliest), True, None


def _order(copy: tuple[int, bool, str | None]) -> tuple[int, bool, str]:
    t, n, i = copy
    return t, n, "" if i is None else i


def advance_survivor(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Fold a key's new copies into its stored survivor; emit count moves if it changes.

    The copies arrive one Arrow batch at a time, so a key delivered very often
    is held in bounded memory.
    """
    best = None
    for pdf in batches:
        if len(pdf):
            candidate = _best_copy(pdf)
            if best is None or _order(candidate) < _order(best):
                best = candidate
    if best is None:
        return
    old = tuple(state.get) if state.exists else None
    if old is not None and not _order(best) < _order(old):
        return
    state.update(best)
    location = int(key[_LOC_POSITION])
    items, deltas = [best[2]], [1]
    if old is not None:
        items.append(old[2])
        deltas.append(-1)
    yield pd.DataFrame({S.LOC_ID: [location] * len(items), S.ITEM: items, DELTA: deltas})


def count_moves_with_state(conformed: DataFrame) -> DataFrame:
    """Count moves from a conformed detection stream, survivors kept in per-key state."""
    return conformed.groupBy(*S.DETECTION_KEY).applyInPandasWithState(
        advance_survivor,
        outputStructType=MOVES,
        stateStructType=SURVIVOR_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def read_counts(spark: SparkSession, deltas_path: str, names: DataFrame) -> DataFrame:
    """Current counts per (location name, item) from the delta table."""
    schema = T.StructType([*MOVES.fields, T.StructField("epoch", T.LongType())])
    deltas = spark.read.schema(schema).parquet(deltas_path)
    per_id = (
        deltas.groupBy(S.LOC_ID, S.ITEM)
        .agg(F.sum(DELTA).alias(S.COUNT))
        .where(F.col(S.COUNT) > 0)
    )
    return (
        attach_names(per_id, names)
        .groupBy(S.LOC_NAME, S.ITEM)
        .agg(F.sum(S.COUNT).cast("bigint").alias(S.COUNT))
    )


def start_count_stream(
    spark: SparkSession,
    detections_path: str,
    names: DataFrame,
    store_path: str,
    deltas_path: str,
    counts_path: str,
    checkpoint_path: str,
    ranking_path: str | None = None,
    top_x: int = 10,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    survivors_in: str = "store",
) -> StreamingQuery:
    """Keep counts per location name and item (and optionally the top X) current.

    ``names`` is the unique location dimension; it is read again for every
    micro-batch, so renamed locations take effect on the next batch.
    ``survivors_in`` is ``"store"`` (the survivor store and a lookup in it) or
    ``"state"`` (per-key state); ``store_path`` is used only by the former.
    """
    spark.createDataFrame([], MOVES).write.mode("overwrite").parquet(epoch_path(deltas_path, -1))

    def publish_counts(session: SparkSession) -> None:
        publish(read_counts(session, deltas_path, names), counts_path)
        if ranking_path is not None:
            counts = session.read.parquet(counts_path)
            write_ranking(format_ranking(top_items(rank_items(counts), top_x)), ranking_path)

    stream = conform_detections(detection_stream(spark, detections_path, max_files_per_trigger))
    if survivors_in == "state":

        def publish_moves(moves: DataFrame, epoch: int) -> None:
            summed = moves.groupBy(S.LOC_ID, S.ITEM).agg(F.sum(DELTA).cast("bigint").alias(DELTA))
            summed.write.mode("overwrite").parquet(epoch_path(deltas_path, epoch))
            publish_counts(moves.sparkSession)

        writer = (
            count_moves_with_state(stream)
            .writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(publish_moves)
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
    if survivors_in != "store":
        raise ValueError(f"survivors_in must be 'store' or 'state', not {survivors_in!r}")
    init_store(spark, store_path)

    def publish_changes(rows: DataFrame, epoch: int) -> None:
        session = rows.sparkSession
        updates = write_epoch(rows, store_path, epoch)
        previous = read_store(session, store_path, before_epoch=epoch, keys=updates)
        moves = count_moves(survivor_changes(updates, previous))
        moves.write.mode("overwrite").parquet(epoch_path(deltas_path, epoch))
        publish_counts(session)

    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(publish_changes)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
