"""Intermediate tables and distributed numbering shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank.session import scratch_path

ROW_ID = "row_id"


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    Later steps then neither repeat the work behind ``df`` nor depend on an
    executor's local disk, and a row keeps the values it was written with.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id``; stage the result before relying on it."""
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number the rows of every group from 0 without gaps, as column ``name``.

    ``rows`` must be staged with a ``row_id``. A group is numbered in runs, one
    per task that wrote the rows, and each run starts where the earlier ones
    end, so a group that holds most of the table still spreads over many tasks.
    """
    runs = rows.withColumn("run", F.shiftright(ROW_ID, 33))
    before = Window.partitionBy(*keys).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        runs.groupBy(*keys, "run")
        .agg(F.count("*").alias("n"))
        .select(*keys, "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("run_start"))
    )
    within = F.row_number().over(Window.partitionBy(*keys, "run").orderBy(ROW_ID)) - 1
    return (
        runs.withColumn("in_run", within)
        .join(starts, [*keys, "run"])
        .withColumn(name, F.col("run_start") + F.col("in_run"))
        .drop("run", "in_run", "run_start")
    )
