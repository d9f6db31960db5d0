"""Training samples drawn from labelled texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drawn_texts(labelled: DataFrame, share: Column) -> DataFrame:
    """About ``share`` of the distinct rows of ``labelled`` (text and a label), the same in every run.

    Copies of a text count once for each label, so a text that fills much of the table
    neither swells the sample nor outweighs the rest of it.
    """
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 30)) < share * (1 << 30)
    return labelled.where(drawn).distinct()
