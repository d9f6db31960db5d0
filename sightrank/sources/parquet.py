"""Parquet scans and overwriting writes for detections, locations and rankings.

A path may be a single Parquet file or a folder of them. Every scan checks the
schema in the footer of each file before any row is read; only the needed columns
are selected, so the scan's ReadSchema stays narrow and any
later filter is pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightrank import schemas as S
from sightrank.functions.conform import check_schema, select_typed
from sightrank.sources.footers import read_checked
from sightrank.sources.publish import publish, stored_path


def scan_detections(spark: SparkSession, path: str) -> DataFrame:
    """Every stored detection row, values unchanged, with the five detection columns."""
    return read_checked(spark, path, S.DETECTIONS, S.DETECTION_SPEC, "detections")


def scan_locations(spark: SparkSession, path: str) -> DataFrame:
    """Every stored location row, values unchanged, repeated ids kept."""
    return read_checked(spark, path, S.LOCATIONS, S.LOCATION_SPEC, "geolocations")


def scan_late_detections(spark: SparkSession, path: str) -> DataFrame:
    """Every row of a late delivery: ingest_batch plus the five detection columns."""
    return read_checked(spark, path, S.LATE_DETECTIONS, S.LATE_SPEC, "late_detections")


def scan_late_receipts(spark: SparkSession, path: str) -> DataFrame:
    """Every logged arrival of a location's share of a late batch."""
    return read_checked(spark, path, S.RECEIPTS, S.RECEIPT_SPEC, "late_receipts")


def write_ranking(ranking: DataFrame, path: str) -> None:
    """Store a ranking as Parquet at ``path``, replacing what is there once it is complete.

    The output is unpartitioned, unordered and keeps its three nullable string
    columns even when there are no rows.
    """
    check_schema(ranking, S.RANKING_SPEC, "ranking")
    publish(select_typed(ranking, S.RANKING), path)


def read_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Every stored ranking row, unchanged, with no limit and no order."""
    return read_checked(spark, stored_path(spark, path) or path, S.RANKING, S.RANKING_SPEC, "ranking")


def write_dataset(detections: DataFrame, locations: DataFrame, base_path: str) -> None:
    """Store a detections and locations pair as two Parquet tables under ``base_path``.

    Writes ``detections.parquet`` and ``geolocations.parquet``, replacing only
    those two; anything else under the base path is left alone.
    """
    check_schema(detections, S.DETECTION_SPEC, "detections")
    check_schema(locations, S.LOCATION_SPEC, "geolocations")
    base = base_path.rstrip("/")
    select_typed(detections, S.DETECTIONS).write.mode("overwrite").parquet(
        f"{base}/detections.parquet"
    )
    select_typed(locations, S.LOCATIONS).write.mode("overwrite").parquet(
        f"{base}/geolocations.parquet"
    )
