"""Small tables for the tests, and DuckDB views over stored ones."""

from __future__ import annotations

import os

import duckdb

from sightrank import schemas as S


def detections_df(spark, rows):
    return spark.createDataFrame(rows, S.DETECTIONS)


def locations_df(spark, rows):
    return spark.createDataFrame(rows, S.LOCATIONS)


def duck_over(tables: dict[str, str]):
    """A DuckDB connection with a view per table name over Parquet paths."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def table_dir_views(folder: str):
    """A DuckDB connection with a view for each table of camera detections that the folder holds."""
    return duck_over(
        {
            t: f"{folder}/{t}.parquet"
            for t in ("detections", "geolocations", "late_detections", "late_receipts")
            if os.path.exists(f"{folder}/{t}.parquet")
        }
    )
