"""Run the ranking job from the command line.

    python -m sightrank DETECTIONS_PATH LOCATIONS_PATH OUTPUT_PATH TOP_X
    spark-submit --py-files sightrank.zip sightrank/__main__.py \\
        DETECTIONS_PATH LOCATIONS_PATH OUTPUT_PATH TOP_X

Reads both Parquet inputs, writes the top TOP_X items of every location name
to OUTPUT_PATH (replacing it) and prints a few rows of the result. Errors
propagate, so the process exits non-zero and the old output stays in place.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sightrank.plans.ranking_job import run_ranking_job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sightrank", description=__doc__.splitlines()[0])
    parser.add_argument("detections_path")
    parser.add_argument("locations_path")
    parser.add_argument("output_path")
    parser.add_argument("top_x", type=int)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("sightrank-ranking").getOrCreate()
    result = run_ranking_job(
        spark, args.detections_path, args.locations_path, args.output_path, args.top_x
    )
    result.show(20, truncate=False)


if __name__ == "__main__":
    main()
