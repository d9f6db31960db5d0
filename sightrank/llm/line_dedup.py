"""Removing repeated passages: windows of three consecutive lines that occurred before.

A line here ends at a line break or at the end of a sentence, so that a passage is also
found inside longer lines of text and where its copy is broken differently.
Every document is read as its overlapping windows of ``WINDOW`` such lines. Of all
windows with the same lines, wherever they stand, the first one stays: the one in
the document with the smallest doc_id, and there the topmost. Lines that any later
window covers go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightrank.llm.staging import staged

WINDOW = 3
#: Windows with less text, in bytes of UTF-8, are no passages: headings, one-word answers and the like.
LEAST_BYTES = 40
#: Where a line begins: after a line break, unless the next line is blank and so belongs to the one
#: before, or after the end of a sentence and the blanks behind it.
#: The first condition is the cheap one that rules out most places.
LINE_START = (
    r"(?<=[\s。！？])(?:(?<=\n)(?=[ \t\r]*+\S)"
    r"|(?<=[.!?…][\"'”’»)\]]{0,2}[ \t]{1,2})(?=\S)"
    r"|(?<=[。！？])(?=[^\s。！？”’」』）]))"
)


def with_value(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once per row although ``use`` repeats it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _lines(text: Column) -> Column:
    """The text's lines, each with the line break or blanks that end it."""
    return F.split(text, LINE_START, -1)


def _windows(text: Column, least_bytes: int) -> Column:
    """An array with each window's first line number and two hashes of its trimmed lines.

    The hashes hold 96 bits together, enough for trillions of windows. Windows with a
    blank line, which only the first line can be, or with little text are left out.
    """

    def over(lines: Column) -> Column:
        later = [F.slice(lines, i + 1, F.greatest(F.size(lines) - i, F.lit(0))) for i in range(1, WINDOW)]
        zipped = F.arrays_zip(lines.alias("l0"), *(x.alias(f"l{i}") for i, x in enumerate(later, 1)))
        return F.slice(zipped, 1, F.greatest(F.size(lines) - WINDOW + 1, F.lit(0)))

    def hashed(window: Column, at: Column) -> Column:
        lines = [window[f"l{i}"] for i in range(WINDOW)]
        return F.struct(
            at.alias("line"),
            F.xxhash64(*lines).alias("h1"),
            F.hash(*lines).alias("h2"),
            ((lines[0] != "") & (F.octet_length(F.concat(*lines)) >= least_bytes)).alias("filled"),
        )

    lines = F.transform(_lines(text), lambda line: F.btrim(line, F.lit(" \t\r\n")))
    return F.filter(F.transform(with_value(lines, over), hashed), lambda w: w["filled"])


def repeated_lines(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """The lines that go: doc_id, text_hash and removed, their numbers from 0, ascending."""
    spots = staged(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(_windows(F.col("text"), least_bytes)).alias("w"))
        .select("doc_id", "text_hash", "w.line", "w.h1", "w.h2"),
        "line-windows",
    )
    spot = F.struct("doc_id", "text_hash", "line")
    # Written first, so that the join below has plain shuffles on both sides and Spark can
    # split a window that a large part of all documents share.
    repeated = staged(
        spots.groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.min(spot).alias("first"))
        .where("n > 1")
        .drop("n"),
        "repeated-windows",
    )
    same_document = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (
        F.col("text_hash") == F.col("first.text_hash")
    )
    # A window that overlaps the first one of its kind leaves that one's lines alone.
    start = F.when(same_document, F.greatest("line", F.col("first.line") + WINDOW)).otherwise(F.col("line"))
    covered = F.array_distinct(F.flatten(F.collect_list(F.sequence("start", F.col("line") + WINDOW - 1))))
    return (
        spots.join(repeated, ["h1", "h2"])
        .where(~(same_document & (F.col("line") == F.col("first.line"))))
        .withColumn("start", start)
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(covered).alias("removed"))
    )


def _without_removed(row: Column) -> Column:
    """The text of ``row.lines`` without those numbered in ``row.removed``.

    Where lines are cut out, a line break stays if there was one before or behind them.
    """
    lines, removed = row["lines"], row["removed"]
    # The removed lines form gaps; kept stretch i lies between gap i - 1 and gap i.
    starts = F.filter(removed, lambda x, i: F.coalesce(F.get(removed, i - 1) != x - 1, F.lit(True)))
    ends = F.filter(removed, lambda x, i: F.coalesce(F.get(removed, i + 1) != x + 1, F.lit(True)))

    def joined(gaps: Column) -> Column:
        def stretch(i: Column) -> Column:
            start = F.coalesce(F.get(gaps["ends"], i - 1) + 1, F.lit(0))
            end = F.coalesce(F.get(gaps["starts"], i), F.size(lines))
            gap_end = F.get(gaps["ends"], i)

            def closed(text: Column) -> Column:
                broken = F.get(lines, gap_end).endswith("\n") & (text != "") & ~text.endswith("\n")
                return (
                    F.when(gap_end == F.size(lines) - 1, F.regexp_replace(text, r"(\n|[ \t]+)\z", ""))
                    .when(broken, F.concat(F.rtrim(text), F.lit("\n")))
                    .otherwise(text)
                )

            return with_value(F.array_join(F.slice(lines, start + 1, end - start), ""), closed)

        return F.array_join(F.transform(F.sequence(F.lit(0), F.size(gaps["starts"])), stretch), "")

    return with_value(F.struct(starts.alias("starts"), ends.alias("ends")), joined)


def drop_repeated_lines(docs: DataFrame, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """``docs`` with repeated passages cut out of text, and lines_removed, their number of lines.

    Needs doc_id and text; other columns are kept, except one named lines_removed,
    which is replaced. A document of fewer than ``WINDOW`` lines keeps them all, as
    does a null or empty text. Three lines with less than ``least_bytes`` of text together
    are no passage. Rows with the same doc_id and the same text count as
    one document and stay alike.
    """
    gone = repeated_lines(docs, least_bytes).select(F.struct("doc_id", "text_hash").alias("document_key"), "removed")

    kept = with_value(F.struct(_lines(F.col("text")).alias("lines"), "removed"), _without_removed)
    columns = [c for c in docs.columns if c != "lines_removed"]
    keyed = docs.select(*columns, F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document_key"))
    return keyed.join(gone, "document_key", "left").select(
        *(F.when(F.col("removed").isNull(), F.col(c)).otherwise(kept).alias(c) if c == "text" else F.col(c) for c in columns),
        F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"),
    )
