"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should take it. Of all
rates that meet each source's target, entropy balancing picks those closest to
the documents' prior rates; they have the form ``prior * exp(dual of the source)``,
cut at ``MOST_COPIES``. Newton steps find the duals from sums over the sources,
and the rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank.llm.staging import ROW_ID, staged, with_row_id

#: No document is taken more often than this.
MOST_COPIES = 2
#: Newton steps at most, and the largest deviation from a target, as a share of it, that ends them.
NEWTON_STEPS, TOLERANCE = 30, 1e-6
#: Runs of the random order in which a source's documents get their last copy.
RUNS = 4096


def word_count(text):
    """Column expression: runs of characters other than ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float) -> DataFrame:
    """Targets per source: ``share`` of all sizes, dealt by weight.

    ``sizes`` has source and source_size. Sources take the weights in turn, by
    code point, null last. A target stops at ``MOST_COPIES`` times its source's
    size; the excess goes to the others by weight until none is above. The table
    has one row per source, which is what the global windows below sort.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int"))
    ).withColumn("most", F.col("source_size") * float(MOST_COPIES))
    # Sources fill up in the order of most / weight. The level is what a unit of weight gets
    # once all sources before have stopped at their most; the first source that it doesn't
    # fill sets it for all later ones.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = (
        F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(onward)
    levelled = weighed.withColumn("level", level)
    holds = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("most") / F.col("weight"))
    final = F.min_by("level", holds).over(everything)
    return levelled.withColumn("final", final).select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("final") * F.col("weight"), F.col("most"))).alias("target"),
    )


def balance(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """The dual of every source: source_key, source, source_size, target, dual.

    ``documents`` has source, size and prior. Only sums per source and prior enter
    the Newton steps; each step is one aggregation over them.
    """
    key = F.struct("source").alias("source_key")  # a struct, so that null joins with null
    cells = staged(documents.groupBy(key, "prior").agg(F.sum("size").alias("size")), "mixing-cells")
    mass = F.sum(F.col("size") * F.col("prior"))
    sources = targets.withColumn("source_key", F.struct("source"))
    duals = sources.join(cells.groupBy("source_key").agg(mass.alias("mass")), "source_key").select(
        *sources.columns, F.coalesce(F.log(F.col("target") / F.col("mass")), F.lit(0.0)).alias("dual")
    )
    for _ in range(NEWTON_STEPS):
        duals = staged(duals, "mixing-duals")
        tilted = F.col("prior") * F.exp("dual")
        taken = cells.join(duals.select("source_key", "dual"), "source_key").groupBy("source_key").agg(
            F.sum(F.col("size") * F.least(tilted, F.lit(float(MOST_COPIES)))).alias("taken"),
            F.sum(F.when(tilted < MOST_COPIES, F.col("size") * tilted).otherwise(0.0)).alias("slope"),
        )
        gap = F.col("target") - F.col("taken")
        at = duals.join(taken, "source_key")
        open_sources = at.where((F.abs(gap) > TOLERANCE * F.col("target")) & (F.col("slope") > 0))
        if open_sources.isEmpty():
            break
        step = F.when(F.col("slope") > 0, gap / F.col("slope")).otherwise(0.0)
        duals = at.select(
            *sources.columns,
            (F.col("dual") + F.greatest(F.lit(-2.0), F.least(F.lit(2.0), step))).alias("dual"),
        )
    return duals


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, carried: tuple[str, ...] = ()
) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target (of the source) and
    copies (0 to ``MOST_COPIES``). A column ``prior`` with positive numbers, if
    there is one, says how welcome a document is; null and absent read as 1. The
    copies of a source add up to its target as closely as one exchange of a
    single document allows. Repeated rows count as documents of their own; null
    sources form one source, and null or blank texts have size 0 and no effect.
    Columns named in ``carried`` are returned too, such as one that tells equal rows apart.
    """
    prior = F.coalesce(F.col("prior").cast("double"), F.lit(1.0)) if "prior" in docs.columns else F.lit(1.0)
    # Random, but the same in every run. Documents without a doc_id are told apart by their text.
    draw = F.when(F.col("doc_id").isNull(), F.xxhash64(F.lit("mix"), "text")).otherwise(
        F.xxhash64(F.lit("mix"), "doc_id")
    )
    size = word_count("text").alias("size")
    rows = staged(
        with_row_id(docs.select("doc_id", "source", size, prior.alias("prior"), draw.alias("draw"), *carried)),
        "mixing-sizes",
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    duals = balance(rows, source_targets(sizes, weights, share)).drop("source")
    rate = F.least(F.col("prior") * F.exp("dual"), F.lit(float(MOST_COPIES)))
    # A rate just below a whole number, left by the last Newton step, means that number.
    whole = F.floor(rate + 1e-5)
    chance = F.greatest(rate - whole, F.lit(0.0))
    # How far down its source's list a document stands.
    place = (F.pmod("draw", F.lit(1 << 40)) / float(1 << 40)) / chance
    rated = (
        rows.withColumn("source_key", F.struct("source"))
        .join(duals, "source_key")
        .withColumn("whole", whole.cast("long"))
        .withColumn("chance", chance)
        .withColumn("place", F.when((chance > 0) & (F.col("size") > 0), place))
        .withColumn("run", F.least(F.floor(F.col("place") * (RUNS // 4)), F.lit(RUNS - 1)).cast("int"))
    )
    return _rounded(rated, carried)


def _rounded(rated: DataFrame, carried: tuple[str, ...]) -> DataFrame:
    """Give the last copy to the documents that stand first, until the source has its target.

    Sums of short runs find the run in which the target falls; only that run's
    documents are added up one by one.
    """
    wanted = rated.groupBy("source_key").agg(F.sum(F.col("size") * F.col("chance")).alias("wanted"))
    before = Window.partitionBy("source_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        rated.where(F.col("run").isNotNull())
        .groupBy("source_key", "run")
        .agg(F.sum("size").alias("run_size"))
        .withColumn("size_before", F.coalesce(F.sum("run_size").over(before), F.lit(0)))
    )
    ends = staged(
        runs.join(wanted, "source_key")
        .where(F.col("size_before") + F.col("run_size") >= F.col("wanted"))
        .groupBy("source_key")
        .agg(F.min(F.struct("run", "size_before", "wanted")).alias("end")),
        "mixing-ends",
    )
    in_end = F.coalesce(F.col("run") == F.col("end.run"), F.lit(False))
    # Each row outside the last run stands for itself, so no window holds a whole source.
    order = Window.partitionBy("source_key", F.when(~in_end, F.col(ROW_ID))).orderBy("place", "doc_id", ROW_ID)
    middle = F.col("end.size_before") + F.sum("size").over(order) - F.col("size") / 2
    extra = F.when(in_end, middle < F.col("end.wanted")).otherwise(F.col("run") < F.col("end.run"))
    chosen = staged(
        rated.join(ends, "source_key", "left").select(
            "doc_id",
            "source_key",
            "size",
            "source_size",
            "target",
            "whole",
            F.coalesce(extra, F.lit(False)).cast("int").alias("extra"),
            F.col("run").isNotNull().alias("open"),
            ROW_ID,
            *carried,
        ),
        "mixing-copies",
    )
    # What is still missing, or too much, goes to the document whose size comes nearest to it.
    taken = F.sum(F.col("size") * (F.col("whole") + F.col("extra")))
    # One row per source each. Written first, so that Spark knows how small these two tables are.
    short = staged(chosen.groupBy("source_key").agg((F.max("target") - taken).alias("short")), "mixing-short")
    after = F.abs(F.col("short") - F.col("size") * (1 - 2 * F.col("extra")))
    change = staged(
        chosen.where("open")
        .join(short, "source_key")
        .where(after < F.abs("short"))
        .groupBy("source_key")
        .agg(F.min(F.struct(after.alias("after"), "doc_id", ROW_ID)).alias("change"))
        .select("source_key", F.col(f"change.{ROW_ID}").alias("changed")),
        "mixing-change",
    )
    extra = F.when(F.col(ROW_ID) == F.col("changed"), 1 - F.col("extra")).otherwise(F.col("extra"))
    return chosen.join(change, "source_key", "left").select(
        "doc_id",
        F.col("source_key.source").alias("source"),
        "size",
        "source_size",
        "target",
        (F.col("whole") + extra).cast("int").alias("copies"),
        *carried,
    )
