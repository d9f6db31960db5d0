"""Properties of the ranking that hold for any input.

Repeating, reordering or repartitioning rows changes nothing; ranks run from
1 without gaps; the top X is a prefix of the top X + 1; counts add up to the
located survivors.
"""

from __future__ import annotations

from collections import Counter

from tables import detections_df, locations_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sightrank.functions.conform import conform_detections, conform_locations
from sightrank.operators.dedup import dedup_detections
from sightrank.operators.lookup import lookup_location, unique_locations
from sightrank.operators.ranking import count_items, rank_items, top_items
from sightrank.plans.ranking_job import top_items_per_location

small_id = st.one_of(st.none(), st.integers(0, 3))
detection = st.tuples(
    small_id,
    small_id,
    small_id,
    st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "b", "é", "é"])),
    st.one_of(st.none(), st.integers(0, 3)),
)
location = st.tuples(small_id, st.one_of(st.none(), st.sampled_from(["P", "Q", "p"])))

SETTINGS = settings(
    max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _ranked(spark, dets, locs):
    survivors = dedup_detections(conform_detections(detections_df(spark, dets)))
    names = unique_locations(conform_locations(locations_df(spark, locs)))
    return survivors, names, rank_items(count_items(survivors, names))


@SETTINGS
@given(st.lists(detection, max_size=25), st.lists(location, max_size=4), st.randoms())
def test_repeats_order_and_partitioning_change_nothing(spark, dets, locs, rnd):
    expected = Counter(map(tuple, top_items_per_location(
        detections_df(spark, dets), locations_df(spark, locs), 3).collect()))
    shuffled = dets + dets[: len(dets) // 2]
    rnd.shuffle(shuffled)
    again = top_items_per_location(
        detections_df(spark, shuffled).repartition(3), locations_df(spark, locs + locs), 3
    )
    assert Counter(map(tuple, again.collect())) == expected


@SETTINGS
@given(st.lists(detection, max_size=25), st.lists(location, max_size=4))
def test_ranks_prefixes_and_totals(spark, dets, locs):
    survivors, names, ranked = _ranked(spark, dets, locs)
    rows = ranked.collect()
    by_name = {}
    for r in rows:
        by_name.setdefault(r.geographical_location, []).append(r.item_rank)
    for ranks in by_name.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
    assert sum(r.item_count for r in rows) == lookup_location(survivors, names).count()
    for x in range(0, 4):
        low = {tuple(r) for r in top_items(ranked, x).collect()}
        high = {tuple(r) for r in top_items(ranked, x + 1).collect()}
        assert low <= high


late_row = st.tuples(st.integers(1, 3), small_id, small_id, small_id,
                     st.one_of(st.none(), st.sampled_from(["a", "b", "B"])),
                     st.one_of(st.none(), st.integers(0, 3)))


@SETTINGS
@given(st.lists(detection, max_size=15), st.lists(late_row, max_size=15), st.randoms())
def test_late_batches_in_any_order_give_the_same_store(spark, dets, late, rnd):
    from pyspark.sql import functions as F

    from sightrank import schemas as S
    from sightrank.functions.conform import conform_late_detections
    from sightrank.operators.late import late_batch_summary, merge_late_detections

    base = conform_detections(detections_df(spark, dets))
    late_df = conform_late_detections(spark.createDataFrame(late, S.LATE_DETECTIONS))
    all_at_once = sorted(map(tuple, merge_late_detections(base, late_df).collect()), key=str)
    order = [1, 2, 3]
    rnd.shuffle(order)
    store = dedup_detections(base)
    for batch in order:
        store = merge_late_detections(store, late_df.where(F.col(S.BATCH) == batch))
    assert sorted(map(tuple, store.collect()), key=str) == all_at_once
    summary = late_batch_summary(base, late_df).collect()
    for row in summary:
        keys = {(r[1], r[2], r[3]) for r in late if r[0] == row.ingest_batch}
        assert row.new_keys + row.replaced_keys + row.unchanged_keys == len(
            {tuple(0 if v is None else v for v in k) for k in keys}
        )
        assert row.batch_rows == sum(1 for r in late if r[0] == row.ingest_batch)
