"""The survivors that streaming jobs keep, one version of the store per micro-batch.

A batch that runs again after a restart builds on the version before it and replaces its own,
so it is never applied twice and never lost. See ``sources.survivor_store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightrank import schemas as S
from sightrank.sources import survivor_store

EPOCH = "epoch"


def epoch_path(table_path: str, epoch: int) -> str:
    """Where a table that is divided by micro-batch holds those of one."""
    return f"{table_path.rstrip('/')}/{EPOCH}={int(epoch)}"


def write_epoch(rows: DataFrame, store_path: str, epoch: int) -> DataFrame:
    """Merge one micro-batch into the store; returns the batch's own survivors."""
    return survivor_store.upsert(rows, store_path, version=int(epoch) + 1)


def init_store(spark: SparkSession, store_path: str, base: DataFrame | None = None) -> None:
    """Start the store with ``base`` survivors or empty; one that is there already is left as it is."""
    if not survivor_store.has_version(spark, store_path):
        rows = base if base is not None else spark.createDataFrame([], S.DETECTIONS)
        survivor_store.upsert(rows, store_path, version=0)


def read_store(
    spark: SparkSession,
    store_path: str,
    before_epoch: int | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """The current survivors, one row per detection key.

    ``before_epoch`` reads the store as it was before that micro-batch; ``keys`` restricts it
    to those detections and reads only the parts of the store that hold them.
    """
    before = None if before_epoch is None else int(before_epoch) + 1
    return survivor_store.read(spark, store_path, before, keys)
