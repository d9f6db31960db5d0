"""The ranking job: the X most detected items of every location name.

``top_items_per_location`` is one lazy plan over DataFrames:

    conform -> dedup by detection key -> count per (location id, item)
    -> name lookup -> count per (name, item) -> number by count -> cut at X
    -> stored shape

``run_ranking_job`` is the path-to-path form: it checks both input schemas,
computes the ranking into a staging table under the checkpoint folder, and
only then replaces the output, so a failing run leaves the previous output
in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightrank.functions.conform import conform_detections, conform_locations
from sightrank.operators.dedup import dedup_detections
from sightrank.operators.lookup import unique_locations
from sightrank.operators.ranking import count_items, format_ranking, rank_items, top_items
from sightrank.sources.parquet import read_ranking, scan_detections, scan_locations, write_ranking

DEFAULT_TOP_X = 10


def ranked_items(detections: DataFrame, locations: DataFrame) -> DataFrame:
    """Every item of every location name with its count and rank, before any cut."""
    survivors = dedup_detections(conform_detections(detections))
    names = unique_locations(conform_locations(locations))
    return rank_items(count_items(survivors, names))


def top_items_per_location(
    detections: DataFrame, locations: DataFrame, top_x: int = DEFAULT_TOP_X
) -> DataFrame:
    """The top ``top_x`` items of each location name, as (name, rank text, item)."""
    return format_ranking(top_items(ranked_items(detections, locations), top_x))


def run_ranking_job(
    spark: SparkSession,
    detections_path: str,
    locations_path: str,
    output_path: str,
    top_x: int = DEFAULT_TOP_X,
) -> DataFrame:
    """Read both tables, rank, replace the Parquet output, and return it read back.

    Schema problems raise before anything is written. The ranking replaces the
    old output only once it is complete, so an error on the way reaches the
    caller and leaves the old output in place.
    """
    detections = scan_detections(spark, detections_path)
    locations = scan_locations(spark, locations_path)
    ranking = top_items_per_location(detections, locations, int(top_x))
    write_ranking(ranking, output_path)
    return read_ranking(spark, output_path)

