"""Checking the schema of every file of a Parquet table before any row is read.

Spark takes a folder's schema from one of its files and fills a column that another
lacks with nulls. Here the driver reads all footers, many at once, and judges each
different schema once, so a faulty file is named instead of read as nulls.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sightrank.functions.conform import check_schema

#: Footers read at the same time. Each takes milliseconds of waiting and hardly any work.
FOOTERS_AT_ONCE = 64


def file_schemas(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """Each different schema in the footers of ``files`` (as URIs), with the first file that has it."""
    jvm = spark.sparkContext._jvm
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    parquet = jvm.org.apache.parquet.hadoop

    def schema(file: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(path, settings))
        try:
            return reader.getFileMetaData().getSchema().toString(), path.toString()
        finally:
            reader.close()

    found: dict[str, str] = {}
    with ThreadPoolExecutor(min(FOOTERS_AT_ONCE, len(files) or 1)) as pool:
        for text, file in pool.map(schema, files):
            found.setdefault(text, file)
    return found


def check_files(rows: DataFrame, spec: Mapping[str, str], table: str) -> None:
    """Raise SchemaError, naming file and column, unless every Parquet file behind ``rows`` has the columns of ``spec``."""
    spark = rows.sparkSession
    for file in file_schemas(spark, rows.inputFiles()).values():
        check_schema(spark.read.parquet(file), spec, f"{table}, file {file}")


def read_checked(
    spark: SparkSession, path: str, schema: T.StructType, spec: Mapping[str, str], table: str
) -> DataFrame:
    """The columns of ``schema`` from the Parquet file or folder at ``path``.

    Every file is checked against ``spec`` first. Files may differ in the order and width
    of their columns and in those beyond ``spec``.
    """
    rows = spark.read.schema(schema).parquet(path)
    check_files(rows, spec, table)
    return rows
