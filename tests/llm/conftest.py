from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row_id string, key string"


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session


@pytest.fixture
def documents(spark):
    """Build documents from (doc_id, text) or (doc_id, text, lang, source), with two extra columns
    whose names the operators use themselves."""

    def build(rows):
        full = [(*row, *(None,) * (4 - len(row)), None, "x", "y") for row in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
