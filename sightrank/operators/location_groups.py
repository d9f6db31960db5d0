"""Groups of locations at which cameras see alike.

A location's mix is the share that each item has in its detections. Mixes are grouped by
k-means, with mixes and centres kept as rows of (item, share), so neither a vocabulary of many
labels nor many locations has to fit into one task. Equal mixes are one point with a weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.session import stored_once

#: Distances closer than this count as equal.
CLOSE = 1e-7
#: One location in so many may end up nearer to another group's centre.
SETTLED = 1000
#: Shares of mixes that a task takes in each step.
SHARES_PER_PART = 500_000


def location_groups(counts: DataFrame, groups: int = 5) -> DataFrame:
    """Divide location names into ``groups`` by what is seen there: name, group_id from 1, and distance.

    ``counts`` has one row per name and item. The distance is that of the name's mix to the
    plain mean of its group's mixes. Names with equal mixes share a group, and with fewer
    different mixes than groups each mix is a group. Null names and items are ordinary ones.
    """
    share = F.col(S.COUNT) / F.sum(S.COUNT).over(Window.partitionBy(S.LOC_NAME))
    shares = stored_once(
        counts.select(S.LOC_NAME, F.coalesce(F.concat(F.lit("="), S.ITEM), F.lit("")).alias("item"), share.alias("share")),
        "item-shares",
    )
    prints = [F.sum(F.xxhash64("item", "share", F.lit(i)).cast("decimal(38,0)")).alias(f"print_{i}") for i in (1, 2)]
    names = stored_once(shares.groupBy(S.LOC_NAME).agg(*prints), "mix-prints")
    mixes = stored_once(
        names.groupBy("print_1", "print_2")
        .agg(F.min(F.struct(F.col(S.LOC_NAME).isNull(), S.LOC_NAME)).alias("model"), F.count("*").alias("weight"))
        .withColumn("mix", F.monotonically_increasing_id()),
        "mixes",
    )
    models = mixes.select(F.col(f"model.{S.LOC_NAME}").alias("model"), "mix", "weight")
    points = stored_once(
        shares.join(models, F.col(S.LOC_NAME).eqNullSafe(F.col("model"))).select("mix", "weight", "item", "share"), "mix-shares"
    )
    if mixes.count() <= groups:
        number = F.row_number().over(Window.orderBy("mix"))  # at most one row per group
        found = mixes.select("mix", number.alias("group_id"), F.lit(0.0).alias("distance"))
    else:
        points = _by_mix(points).persist()
        found = _settled(points, int(groups)).select("mix", (F.col("group") + 1).alias("group_id"), F.col("own").alias("distance"))
        points.unpersist()
    of_print = mixes.select("print_1", "print_2", "mix").join(found, "mix")
    return names.join(of_print, ["print_1", "print_2"]).select(S.LOC_NAME, "group_id", "distance")


def _by_mix(points: DataFrame) -> DataFrame:
    """The shares with those of a mix together and in order.

    Later steps then shuffle them only if the centres are too large to broadcast.
    """
    parts = 1 + points.count() // SHARES_PER_PART
    return points.repartition(parts, "mix").sortWithinPartitions("mix")


def _settled(points: DataFrame, groups: int) -> DataFrame:
    """Move mixes to the nearest centre until hardly any moves: mix, group and own, the distance to its centre."""
    placed = _filled(_nearest(points, _seeds(points, groups), groups), groups)
    while True:
        nearest = _nearest(points, placed, groups)
        moving = F.sum(F.when(F.col("own") > F.col("distance") + CLOSE, F.col("weight")).otherwise(0))
        moved, total = nearest.agg(moving, F.sum("weight")).first()
        if moved * SETTLED <= total:
            return nearest.select("mix", F.col("group_before").alias("group"), "own")
        placed = _filled(nearest, groups)


def _nearest(points: DataFrame, placed: DataFrame, groups: int) -> DataFrame:
    """Each mix's nearest centre, given the mixes (mix, group) that make up the groups.

    Returns mix, weight, group, distance, and the group before with the distance to its centre.
    """
    members = points.join(placed.select("mix", "group"), "mix")
    of_group = [F.col("group") == k for k in range(groups)]
    sums = [F.sum(F.when(g, F.col("weight") * F.col("share")).otherwise(0.0)) for g in of_group]
    sizes = points.select("mix", "weight").distinct().join(placed.select("mix", "group"), "mix")
    size = sizes.agg(*(F.coalesce(F.sum(F.when(g, F.col("weight"))), F.lit(0)) for g in of_group)).first()
    centres = stored_once(
        members.groupBy("item").agg(F.array(*(s / max(n, 1) for s, n in zip(sums, size))).alias("centre")), "centres"
    )
    at = [F.coalesce(F.col("centre")[k], F.lit(0.0)) for k in range(groups)]
    norms = centres.agg(*(F.sum(a * a) for a in at)).first()
    # Items that a mix lacks add the centre's square, which the norm holds already.
    apart = [F.sum((F.col("share") - a) * (F.col("share") - a) - a * a) for a in at]
    distances = F.array(*(F.sqrt(F.greatest(d + norm, F.lit(0.0))) for d, norm in zip(apart, norms)))
    filled = [k for k, n in enumerate(size) if n]
    best = F.array_min(F.array(*(F.struct(F.col("distances")[k].alias("d"), F.lit(k).alias("k")) for k in filled)))
    before = placed.select("mix", F.col("group").alias("group_before"))
    return stored_once(
        points.join(centres, "item", "left")
        .groupBy("mix", "weight")
        .agg(distances.alias("distances"))
        .join(before, "mix", "left")
        .withColumn("best", best)
        .select(
            "mix",
            "weight",
            F.col("best.k").alias("group"),
            F.col("best.d").alias("distance"),
            "group_before",
            F.try_element_at("distances", F.col("group_before") + 1).alias("own"),
        ),
        "nearest-centres",
    )


def _seeds(points: DataFrame, groups: int) -> DataFrame:
    """One mix per group to start from, far ones likelier: a draw by squared distance, the same in every run."""
    spark = points.sparkSession
    chosen: list[int] = []
    drawn = -F.ln((F.pmod(F.xxhash64("print"), F.lit(1 << 30)) + 1) / float((1 << 30) + 1))
    prints = points.groupBy("mix", "weight").agg(F.sum(F.xxhash64("item", "share").cast("decimal(38,0)")).alias("print"))
    prints = stored_once(prints, "mix-draws")
    while len(chosen) < groups:
        far = prints.withColumn("distance", F.lit(1.0))
        if chosen:
            far = prints.join(_nearest(points, _numbered(spark, chosen), groups).select("mix", "distance"), "mix")
            far = far.where(~F.col("mix").isin(chosen))
        chance = F.col("weight") * F.greatest(F.col("distance") * F.col("distance"), F.lit(1e-30))
        chosen.append(far.orderBy(drawn / chance, "print").first()["mix"])
    return _numbered(spark, chosen)


def _numbered(spark, mixes: Sequence[int]) -> DataFrame:
    return spark.createDataFrame([(m, k) for k, m in enumerate(mixes)], "mix long, group int")


def _filled(nearest: DataFrame, groups: int) -> DataFrame:
    """``nearest`` with the mixes farthest from their centres moved into groups that lost all of theirs."""
    empty = sorted(set(range(groups)) - {r["group"] for r in nearest.select("group").distinct().collect()})
    group = F.col("group")
    for k, far in zip(empty, nearest.orderBy(F.desc("distance"), "mix").limit(len(empty)).collect()):
        group = F.when(F.col("mix") == far["mix"], k).otherwise(group)
    return nearest.select("mix", group.alias("group"))
