"""Continuous deduplication of detections, and late deliveries merged as they arrive.

The survivor of each key is kept in the survivor store (see ``store``), which has a version
for every micro-batch. ``foreachBatch`` reduces a micro-batch to its best copies, with a key
delivered many times shipping one row per task, and merges them into the store. The stream
itself keeps no state, so the keys seen so far need no memory; its checkpoint holds which
files were read. Checkpoints of streams that kept survivors in Spark's state can't be resumed:
start those with a new checkpoint and a new store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sightrank import schemas as S
from sightrank.functions.conform import conform_detections, conform_late_detections
from sightrank.streaming.source import detection_stream, late_detection_stream
from sightrank.streaming.store import init_store, write_epoch


def _start(
    detections: DataFrame, store_path: str, checkpoint_path: str, available_now: bool
) -> StreamingQuery:
    writer = (
        detections.writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda rows, epoch: write_epoch(rows, store_path, epoch))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_dedup_stream(
    spark: SparkSession,
    detections_path: str,
    store_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep ``store_path`` holding one survivor per detection key as files arrive.

    Restarting with the same checkpoint resumes where the last committed
    micro-batch ended; a batch that ran partly is run again and rewrites
    its own epoch of the store.
    """
    init_store(spark, store_path)
    stream = detection_stream(spark, detections_path, max_files_per_trigger)
    return _start(conform_detections(stream), store_path, checkpoint_path, available_now)


def start_late_merge_stream(
    spark: SparkSession,
    base_survivors: DataFrame,
    late_path: str,
    store_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert late deliveries into a store that starts as ``base_survivors``.

    Late files are read in arrival order (``max_files_per_trigger=1`` applies
    one delivery file per micro-batch); since a survivor is a minimum over
    copies, repeated rows and repeated deliveries change nothing.
    """
    init_store(spark, store_path, base_survivors)
    stream = conform_late_detections(
        late_detection_stream(spark, late_path, max_files_per_trigger)
    ).select(*S.DETECTION_COLUMNS)
    return _start(stream, store_path, checkpoint_path, available_now)
