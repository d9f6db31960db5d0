"""Stored tables survive a stop at any moment, and faulty files are named before rows are read."""

from __future__ import annotations

import pytest
from sightrank.sources import publish as P
from sightrank.sources.parquet import scan_detections


class Stop(BaseException):
    """The process ends here: nothing after it runs, no clean-up either."""


def stopping_at(monkeypatch, step: int):
    """Let the process end right before its ``step``-th file operation that changes something."""
    left = [step]

    def ending(name):
        operation = getattr(P.Files, name)

        def run(self, *args):
            left[0] -= 1
            if left[0] == 0:
                raise Stop
            return operation(self, *args)

        monkeypatch.setattr(P.Files, name, run)

    for name in ("write", "move", "delete"):
        ending(name)


def add(spark, path, numbers):
    """Publish what is stored at ``path`` together with ``numbers``."""
    P.finish_publishing(spark, path)
    rows = spark.createDataFrame([(i,) for i in numbers], "id long")
    P.publish(rows.union(spark.read.parquet(path)).distinct() if P.stored_path(spark, path) else rows, path)


def stored(spark, path):
    return {r.id for r in spark.read.parquet(P.stored_path(spark, path)).collect()}


@pytest.mark.parametrize("step", range(1, 6))
def test_a_stop_at_any_step_loses_no_row(spark, tmp_dir, step):
    path = f"{tmp_dir}/table"
    add(spark, path, {1})
    with pytest.MonkeyPatch.context() as patch:
        stopping_at(patch, step)
        with pytest.raises(Stop):
            add(spark, path, {2})
    found = stored(spark, path)
    assert found in ({1}, {1, 2})
    add(spark, path, {3})
    assert {r.id for r in spark.read.parquet(path).collect()} >= found | {3}
    add(spark, path, {2})
    assert stored(spark, path) == {1, 2, 3}


def test_a_record_cut_off_while_written_is_ignored(spark, tmp_dir):
    store = f"{tmp_dir}/store"
    P.publish(spark.range(3), store)
    P.Files(spark, store).write(f"{store}.publishing", '{"fresh": "')
    P.publish(spark.range(5), store)
    assert P.stored_path(spark, store) == store and spark.read.parquet(store).count() == 5
