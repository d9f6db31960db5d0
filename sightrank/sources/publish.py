"""Replacing a stored table so that a stop at any moment leaves the old or the new one to be found.

The new table is written beside the old one. A record beside both then names it, and only
after that do two renames swap them. A run that stops in between leaves the record, from
which readers find the table and the next writer ends the swap. This needs a file system
whose folder renames are atomic, such as HDFS, and one writer per path at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sightrank.sources.files import Files

#: Tables that this process has published, so it may delete them once it replaces them.
_own: set[str] = set()


def _record_path(path: str) -> str:
    return f"{path}.publishing"


def _unfinished(files: Files, path: str) -> dict[str, str] | None:
    """What the record says if the new table still waits beside ``path``, else None.

    A record that was cut off while being written counts as none: nothing had moved by then.
    """
    if not files.exists(_record_path(path)):
        return None
    try:
        record = json.loads(files.read(_record_path(path)))
    except ValueError:
        return None
    return record if files.exists(record["fresh"]) else None


def stored_path(spark: SparkSession, path: str) -> str | None:
    """Where the table of ``path`` can be read now, or None if there is none.

    That is ``path`` itself, unless a run stopped while swapping tables.
    """
    path = path.rstrip("/")
    files = Files(spark, path)
    if files.exists(path):
        return path
    record = _unfinished(files, path)
    return record["fresh"] if record else None


def finish_publishing(spark: SparkSession, path: str) -> None:
    """End the swap that an earlier run began at ``path``, if it stopped on the way."""
    path = path.rstrip("/")
    files = Files(spark, path)
    record = _unfinished(files, path)
    if record:
        if files.exists(path):
            files.move(path, record["replaced"])
        files.move(record["fresh"], path)
        spark.catalog.refreshByPath(path)


def publish(table: DataFrame, path: str) -> None:
    """Write ``table`` beside ``path`` and swap it in once it is complete.

    A failed write never touches the stored table, and a failed swap puts it back.
    ``table`` may read from ``path``; call ``finish_publishing`` before reading it then.
    The table that was stored before stays beside the new one, as ``<path>.replaced-<id>``,
    for its owner to delete; one that this process published itself is deleted.
    """
    publish_folder(table.sparkSession, path, table.write.parquet)


def publish_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """``publish`` for whatever ``write`` stores under the folder that it is given, such as several tables."""
    run = uuid.uuid4().hex
    path = path.rstrip("/")
    fresh, replaced = f"{path}.new-{run}", f"{path}.replaced-{run}"
    finish_publishing(spark, path)
    write(fresh)
    files = Files(spark, path)
    files.write(_record_path(path), json.dumps({"fresh": fresh, "replaced": replaced}))
    had_one = files.exists(path)
    if had_one:
        files.move(path, replaced)
    try:
        files.move(fresh, path)
    except Exception:
        if had_one:
            files.move(replaced, path)
        files.delete(_record_path(path))
        raise
    files.delete(_record_path(path))
    if had_one and path in _own:
        files.delete(replaced)
    _own.add(path)
    spark.catalog.refreshByPath(path)
