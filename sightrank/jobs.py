"""Ready-to-run jobs over a folder of tables.

Each job takes a SparkSession and a folder holding ``detections.parquet``,
``geolocations.parquet`` and ``late_detections.parquet`` (files or folders
of Parquet files), and returns a DataFrame. Jobs that write take an output
path; without one they write under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightrank import schemas as S
from sightrank.functions import conform as C
from sightrank.operators import activity as A
from sightrank.operators import dedup as D
from sightrank.operators import late as L
from sightrank.operators import lookup as K
from sightrank.operators import quality as Q
from sightrank.operators import ranking as R
from sightrank.operators import sketches as X
from sightrank.operators.delays import late_arrival_delays as delays_of
from sightrank.operators.distinctive import distinctive_items
from sightrank.operators.location_groups import location_groups as groups_of
from sightrank.operators.overlaps import APART_MS
from sightrank.operators.overlaps import overlapping_cameras as overlaps_of
from sightrank.operators.together import items_seen_together as pairs_of
from sightrank.plans import late_ranking as LR
from sightrank.plans import ranking_job as J
from sightrank.plans import reports as P
from sightrank.plans import trends as T
from sightrank.session import scratch_path
from sightrank.sources import detection_store
from sightrank.sources import parquet as io
from sightrank.sources import survivor_store
from sightrank.sources.publish import publish
from sightrank.streaming import counts as SC
from sightrank.streaming import dedup as SD
from sightrank.streaming import store as SS
from sightrank.streaming import windowed as SW

#: Start of the forecast week: 2026-03-22 00:00 UTC.
FORECAST_START_MS = 1_774_137_600_000
#: Files that one micro-batch of the streaming jobs takes at most, so that a backfill runs in bounded steps.
FILES_AT_ONCE = 1000


def detections_path(tables_dir: str) -> str:
    """Where the detections table lives in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/detections.parquet"


def locations_path(tables_dir: str) -> str:
    """Where the location table lives in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/geolocations.parquet"


def late_path(tables_dir: str) -> str:
    """Where the late deliveries live in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/late_detections.parquet"


def receipts_path(tables_dir: str) -> str:
    """Where the arrivals of late deliveries live in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/late_receipts.parquet"


def _detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.conform_detections(io.scan_detections(spark, detections_path(tables_dir)))


def _locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.conform_locations(io.scan_locations(spark, locations_path(tables_dir)))


def _late(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.conform_late_detections(io.scan_late_detections(spark, late_path(tables_dir)))


def _survivors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.dedup_detections(_detections(spark, tables_dir))


def _survivors_by_place(spark: SparkSession, tables_dir: str, *place: str) -> list[DataFrame]:
    return D.dedup_by_place(_detections(spark, tables_dir), place)


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.unique_locations(_locations(spark, tables_dir))


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.count_items(_survivors(spark, tables_dir), _names(spark, tables_dir))


# Sources and sinks


def scan_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw detections, every stored row with its five columns."""
    return io.scan_detections(spark, detections_path(tables_dir))


def scan_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw location table, every stored row with its two columns."""
    return io.scan_locations(spark, locations_path(tables_dir))


def write_ranking(
    spark: SparkSession, tables_dir: str, output_path: str | None = None, top_x: int = 10
) -> DataFrame:
    """Write the top-``top_x`` ranking over whatever is at ``output_path`` and read it back."""
    path = output_path or scratch_path(spark, "ranking")
    ranking = J.top_items_per_location(
        scan_detections(spark, tables_dir), scan_locations(spark, tables_dir), top_x
    )
    io.write_ranking(ranking, path)
    return io.read_ranking(spark, path)


def read_ranking(
    spark: SparkSession, tables_dir: str, ranking_path: str | None = None, top_x: int = 10
) -> DataFrame:
    """Read a stored ranking back; without a path, the ranking is written first."""
    if ranking_path is None:
        ranking_path = scratch_path(spark, "ranking")
        write_ranking(spark, tables_dir, ranking_path, top_x)
    return io.read_ranking(spark, ranking_path)


def write_dataset(spark: SparkSession, tables_dir: str, base_path: str | None = None) -> DataFrame:
    """Store detections and locations under one base path; return detections read back."""
    base = base_path or scratch_path(spark, "dataset")
    io.write_dataset(scan_detections(spark, tables_dir), scan_locations(spark, tables_dir), base)
    return io.scan_detections(spark, f"{base}/detections.parquet")


def load_detection_store(
    spark: SparkSession, tables_dir: str, store_path: str | None = None, as_of_ms: int | None = None
) -> DataFrame:
    """Sort detections into a store divided by day and a table of set-aside rows; return both with the outcome."""
    path = store_path or scratch_path(spark, "daily-store")
    detection_store.load(_detections(spark, tables_dir), _locations(spark, tables_dir), path, as_of_ms)
    stored = detection_store.read_stored(spark, path).withColumn("outcome", F.lit(detection_store.STORED))
    return stored.unionByName(detection_store.read_set_aside(spark, path))


# Conforming, dedup and lookup


def conform_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections bound to the five-column schema, null ids and times read as 0."""
    return _detections(spark, tables_dir)


def conform_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations bound to the two-column schema, a null id read as 0."""
    return _locations(spark, tables_dir)


def count_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of stored location rows."""
    return Q.count_locations(scan_locations(spark, tables_dir))


def dedup_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One surviving copy per detection key."""
    return _survivors(spark, tables_dir)


def unique_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per location id."""
    return _names(spark, tables_dir)


def lookup_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving detections with their location name; unknown ids dropped."""
    detections = _detections(spark, tables_dir)
    return K.lookup_location(
        D.dedup_detections(detections), _names(spark, tables_dir), counted=detections
    )


def drop_unknown_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving detections whose location id is in the location table."""
    detections = _detections(spark, tables_dir)
    return K.drop_unknown_locations(
        D.dedup_detections(detections), _locations(spark, tables_dir), counted=detections
    )


def unmatched_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unknown location id: what the ranking drops."""
    return K.unmatched_detections(_detections(spark, tables_dir), _locations(spark, tables_dir))


# Counting and ranking


def count_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving, located detections per location name and item."""
    return _counts(spark, tables_dir)


def collect_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's (item, count) pairs in one list, by item."""
    return R.collect_items(_counts(spark, tables_dir))


def sort_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's (item, count) pairs in one list, by falling count."""
    return R.sort_items(_counts(spark, tables_dir))


def rank_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item of every name, numbered by count, before any cut."""
    return R.rank_items(_counts(spark, tables_dir))


def top_items(spark: SparkSession, tables_dir: str, top_x: int = 3) -> DataFrame:
    """At most ``top_x`` ranked items per name, with counts."""
    return R.top_items(R.rank_items(_counts(spark, tables_dir)), top_x)


def format_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ranked item in the stored shape: name, rank as text, item."""
    return R.format_ranking(R.rank_items(_counts(spark, tables_dir)))


def top_items_per_location(
    spark: SparkSession, tables_dir: str, top_x: int = 10, output_path: str | None = None
) -> DataFrame:
    """The whole ranking job, written as Parquet and read back."""
    return J.run_ranking_job(
        spark,
        detections_path(tables_dir),
        locations_path(tables_dir),
        output_path or scratch_path(spark, "ranking"),
        top_x,
    )


# Reports


def top_items_overall(spark: SparkSession, tables_dir: str, top_x: int = 10) -> DataFrame:
    """The most detected items over all known locations together."""
    return P.top_items_overall(_survivors(spark, tables_dir), _locations(spark, tables_dir), top_x)


def top_items_per_camera(spark: SparkSession, tables_dir: str, top_x: int = 5) -> DataFrame:
    """The most detected items of every camera."""
    return P.top_items_per_camera(_survivors(spark, tables_dir), top_x)


def top_items_per_location_daily(
    spark: SparkSession, tables_dir: str, top_x: int = 5
) -> DataFrame:
    """The most detected items of every location name per UTC day."""
    return P.top_items_per_location_daily(
        _survivors(spark, tables_dir), _names(spark, tables_dir), top_x
    )


def top_items_per_location_weekly(
    spark: SparkSession, tables_dir: str, top_x: int = 5
) -> DataFrame:
    """The most detected items of every location name per ISO week."""
    return T.top_items_per_location_weekly(
        _survivors(spark, tables_dir), _names(spark, tables_dir), top_x
    )


def hourly_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections per location name, UTC hour and item."""
    return P.hourly_item_counts(_survivors(spark, tables_dir), _names(spark, tables_dir))


def detection_counts_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detections, cameras and item kinds per location name."""
    return P.detection_counts_per_location(_survivors(spark, tables_dir), _names(spark, tables_dir))


def items_seen_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of items that turn up at the same location in the same hour, and how telling that is."""
    return pairs_of(_survivors_by_place(spark, tables_dir, S.LOC_ID))


def distinctive_items_per_location(
    spark: SparkSession, tables_dir: str, top_x: int = 10
) -> DataFrame:
    """The items that set each location name apart from the others."""
    return distinctive_items(_counts(spark, tables_dir), top_x)


def location_groups(spark: SparkSession, tables_dir: str, groups: int = 5) -> DataFrame:
    """Location names grouped by the mix of items seen there."""
    return groups_of(_counts(spark, tables_dir), groups)


def item_surges(
    spark: SparkSession, tables_dir: str, threshold: float = 3.0, as_of_ms: int | None = None
) -> DataFrame:
    """Hours in which an item turned up at a location far more often than usual at that time of day."""
    return T.item_surges(
        _survivors(spark, tables_dir), _names(spark, tables_dir), threshold, as_of_ms
    )


def forecast_hourly_detections(
    spark: SparkSession, tables_dir: str, start_ms: int = FORECAST_START_MS
) -> DataFrame:
    """Every location's detections forecast for each hour of a week, next to what happened."""
    return T.forecast_hourly_detections(
        _survivors(spark, tables_dir), _names(spark, tables_dir), start_ms
    )


# Cameras over time


def overlapping_cameras(
    spark: SparkSession, tables_dir: str, apart_ms: int = APART_MS
) -> DataFrame:
    """Pairs of cameras at one location that see the same items at the same moments."""
    return overlaps_of(_survivors(spark, tables_dir), apart_ms)


def item_sightings(
    spark: SparkSession, tables_dir: str, gap_ms: int = A.SIGHTING_GAP_MS
) -> DataFrame:
    """Each camera's detections of one item joined into sightings."""
    return A.item_sightings(_survivors_by_place(spark, tables_dir, *A.CAMERA), gap_ms)


def camera_activity_gaps(
    spark: SparkSession, tables_dir: str, as_of_ms: int | None = None
) -> DataFrame:
    """Hours in which a camera saw nothing although it was active before and after."""
    return A.camera_activity_gaps(_detections(spark, tables_dir), as_of_ms)


# Data quality


def duplicate_detection_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once and how their copies differ."""
    return Q.duplicate_detection_keys(_detections(spark, tables_dir))


def location_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location ids with several names, and the chosen one."""
    return Q.location_name_conflicts(_locations(spark, tables_dir))


def shared_location_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names chosen by several location ids."""
    return Q.shared_location_names(_locations(spark, tables_dir))


def detection_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row quality summary of the detections against the locations."""
    return Q.detection_quality_summary(
        scan_detections(spark, tables_dir), _locations(spark, tables_dir)
    )


def item_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels counted apart that differ only in case, spacing or Unicode form."""
    return Q.item_label_variants(_survivors(spark, tables_dir))


def silent_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations without any deduplicated detection."""
    return Q.silent_locations(_detections(spark, tables_dir), _locations(spark, tables_dir))


# Approximate reports


def approx_distinct_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct detections per location id, without deduplicating."""
    return X.approx_distinct_detections(_detections(spark, tables_dir))


def approx_distinct_cameras_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active cameras per location name."""
    return X.approx_distinct_cameras_per_location(
        _detections(spark, tables_dir), _names(spark, tables_dir)
    )


def approx_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item counts per location name within a fixed share of all detections."""
    return X.approx_item_counts(_survivors(spark, tables_dir), _names(spark, tables_dir))


def approx_top_items_per_location(
    spark: SparkSession, tables_dir: str, top_x: int = 10
) -> DataFrame:
    """The top items per location name with bounded memory per location."""
    return X.approx_top_items_per_location(
        _survivors(spark, tables_dir), _names(spark, tables_dir), top_x
    )


# Late deliveries


def merge_late_detections(
    spark: SparkSession, tables_dir: str, store_path: str | None = None
) -> DataFrame:
    """Upsert all detections and late batches into a store of survivors and read it back."""
    path = store_path or scratch_path(spark, "detection-store")
    late = _late(spark, tables_dir).select(*S.DETECTION_COLUMNS)
    survivor_store.upsert(_detections(spark, tables_dir).unionByName(late), path)
    return survivor_store.read(spark, path)


def late_batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per late batch: rows, and keys that were new, replaced or unchanged."""
    return L.late_batch_summary(_detections(spark, tables_dir), _late(spark, tables_dir))


def late_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after detection late rows arrive, per location and overall."""
    late = io.scan_late_detections(spark, late_path(tables_dir))
    return delays_of(late, io.scan_late_receipts(spark, receipts_path(tables_dir)))


def top_items_with_late_detections(
    spark: SparkSession, tables_dir: str, top_x: int = 10, output_path: str | None = None
) -> DataFrame:
    """Recompute the ranking with late deliveries, replace the stored one, read it back."""
    return LR.run_late_ranking_job(
        spark,
        detections_path(tables_dir),
        late_path(tables_dir),
        locations_path(tables_dir),
        output_path or scratch_path(spark, "late-ranking"),
        top_x,
    )


def ranking_changes_after_late(spark: SparkSession, tables_dir: str, top_x: int = 10) -> DataFrame:
    """Ranking positions that late deliveries change."""
    return LR.ranking_changes_after_late(
        scan_detections(spark, tables_dir),
        io.scan_late_detections(spark, late_path(tables_dir)),
        scan_locations(spark, tables_dir),
        top_x,
    )


# Streaming: each job runs its stream over every file present now
# (Trigger.AvailableNow), waits for it, and returns what it published.


def _published(spark: SparkSession, store: str, table_path: str | None) -> DataFrame:
    """The store's current survivors, one row per key; written as a plain table if a path is given."""
    if table_path is None:
        return SS.read_store(spark, store)
    publish(SS.read_store(spark, store), table_path)
    return spark.read.schema(S.DETECTIONS).parquet(table_path)


def streaming_dedup_detections(
    spark: SparkSession,
    tables_dir: str,
    store_path: str | None = None,
    checkpoint_path: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Deduplicate the detection stream and publish the survivors, one row per key.

    With the paths of an earlier run, only files that came since then are read.
    """
    store = store_path or scratch_path(spark, "survivor-store")
    checkpoint = checkpoint_path or scratch_path(spark, "survivor-checkpoint")
    SD.start_dedup_stream(
        spark, detections_path(tables_dir), store, checkpoint, max_files_per_trigger=FILES_AT_ONCE
    ).awaitTermination()
    return _published(spark, store, table_path)


def streaming_merge_late_detections(
    spark: SparkSession,
    tables_dir: str,
    store_path: str | None = None,
    checkpoint_path: str | None = None,
    table_path: str | None = None,
) -> DataFrame:
    """Stream late deliveries onto the deduplicated detections and publish one row per key."""
    store = store_path or scratch_path(spark, "late-store")
    checkpoint = checkpoint_path or scratch_path(spark, "late-checkpoint")
    SD.start_late_merge_stream(
        spark,
        _survivors(spark, tables_dir),
        late_path(tables_dir),
        store,
        checkpoint,
        max_files_per_trigger=FILES_AT_ONCE,
    ).awaitTermination()
    return _published(spark, store, table_path)


def _run_counts(spark: SparkSession, tables_dir: str, run_path: str | None, top_x: int | None) -> str:
    """Run the count stream with all that it keeps under one folder; returns the folder."""
    base = (run_path or scratch_path(spark, "stream-counts")).rstrip("/")
    stream = SC.start_count_stream(
        spark,
        detections_path(tables_dir),
        _names(spark, tables_dir),
        f"{base}/survivors",
        f"{base}/deltas",
        f"{base}/counts",
        f"{base}/checkpoint",
        ranking_path=f"{base}/ranking" if top_x is not None else None,
        top_x=top_x or 0,
        max_files_per_trigger=FILES_AT_ONCE,
    )
    stream.awaitTermination()
    if top_x is not None and not any(p["numInputRows"] for p in stream.recentProgress):
        # Without new files no micro-batch ranked the counts, which an earlier run left.
        ranked = R.rank_items(spark.read.parquet(f"{base}/counts"))
        io.write_ranking(R.format_ranking(R.top_items(ranked, top_x)), f"{base}/ranking")
    return base


def streaming_item_counts(
    spark: SparkSession, tables_dir: str, run_path: str | None = None
) -> DataFrame:
    """Running counts per location name and item over the detection stream.

    With the ``run_path`` of an earlier run, the counts go on from there.
    """
    return spark.read.parquet(f"{_run_counts(spark, tables_dir, run_path, None)}/counts")


def streaming_top_items_per_location(
    spark: SparkSession, tables_dir: str, top_x: int = 10, run_path: str | None = None
) -> DataFrame:
    """The top items per location name, republished after every micro-batch.

    With the ``run_path`` of an earlier run, the ranking goes on from there.
    """
    return io.read_ranking(spark, f"{_run_counts(spark, tables_dir, run_path, top_x)}/ranking")


def streaming_windowed_item_counts(
    spark: SparkSession, tables_dir: str, delay: str = "1 hour"
) -> DataFrame:
    """Closed hourly counts per location name and item from the detection stream.

    Rows whose clock is unset or more than a day ahead are kept apart, not counted.
    """
    output, checked = scratch_path(spark, "stream-hourly"), scratch_path(spark, "stream-clocks")
    SW.start_clock_stream(
        spark, detections_path(tables_dir), checked, scratch_path(spark, "stream-clocks-checkpoint")
    ).awaitTermination()
    SW.start_hourly_stream(
        spark,
        checked,
        _names(spark, tables_dir),
        output,
        scratch_path(spark, "stream-hourly-checkpoint"),
        delay=delay,
    ).awaitTermination()
    return SW.read_hourly(spark, output)
