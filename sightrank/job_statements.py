"""What each job in ``sightrank.jobs`` returns, stated as plain SQL.

Every statement reads tables named ``detections``, ``geolocations`` and
``late_detections`` and is written for an engine other than Spark (the tests
run them in DuckDB), so it is an independent statement of the result, not a
second copy of the plan. Null order is always spelled out. Jobs whose output
is approximate have no statement here; their tests check error bounds.
"""

from __future__ import annotations

from sightrank.functions.conform import CONFORMED_CTE, LOCS_CTE
from sightrank.operators import activity, delays, distinctive, overlaps, together
from sightrank.operators.dedup import SURVIVORS_CTE
from sightrank.operators.lookup import LOCATED_CTE, NAMES_CTE
from sightrank.operators.ranking import COUNTS_CTE, RANKED_CTE
from sightrank.plans import trends
from sightrank.sources.detection_store import LOAD_DETECTION_STORE_SQL as STORE_SQL

_DETECTION_COLS = (
    "geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected"
)

_BASE = f"WITH {CONFORMED_CTE},\n{SURVIVORS_CTE},\n{LOCS_CTE},\n{NAMES_CTE},\n{LOCATED_CTE}"
_RANKING = f"{_BASE},\n{COUNTS_CTE},\n{RANKED_CTE}"

# Detections and late deliveries as one table: the late rows' five columns
# under the same conformed name, so the survivor and ranking statements apply.
_CONFORMED_WITH_LATE_CTE = f"""conformed AS (
  SELECT {_DETECTION_COLS} FROM conformed_detections
  UNION ALL
  SELECT COALESCE(geographical_location_oid, 0), COALESCE(video_camera_oid, 0),
         COALESCE(detection_oid, 0), item_name, COALESCE(timestamp_detected, 0)
  FROM late_detections
)"""
_RANKING_WITH_LATE = (
    "WITH "
    + CONFORMED_CTE.replace("conformed AS", "conformed_detections AS", 1)
    + f",\n{_CONFORMED_WITH_LATE_CTE},\n{SURVIVORS_CTE},\n{LOCS_CTE},\n{NAMES_CTE},"
    + f"\n{LOCATED_CTE},\n{COUNTS_CTE},\n{RANKED_CTE}"
)

SCAN_DETECTIONS_SQL = f"SELECT {_DETECTION_COLS} FROM detections"

SCAN_LOCATIONS_SQL = "SELECT geographical_location_oid, geographical_location FROM geolocations"

CONFORM_DETECTIONS_SQL = f"WITH {CONFORMED_CTE} SELECT {_DETECTION_COLS} FROM conformed"

CONFORM_LOCATIONS_SQL = f"WITH {LOCS_CTE} SELECT * FROM locs"

COUNT_LOCATIONS_SQL = "SELECT COUNT(*) AS location_rows FROM geolocations"

DEDUP_DETECTIONS_SQL = f"WITH {CONFORMED_CTE},\n{SURVIVORS_CTE} SELECT * FROM survivors"

UNIQUE_LOCATIONS_SQL = f"WITH {LOCS_CTE},\n{NAMES_CTE} SELECT * FROM names"

LOOKUP_LOCATION_SQL = f"{_BASE} SELECT * FROM located"

DROP_UNKNOWN_LOCATIONS_SQL = f"""{_BASE}
SELECT * FROM survivors
WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locs)"""

UNMATCHED_DETECTIONS_SQL = f"""{_BASE}
SELECT geographical_location_oid, COUNT(*) AS detection_count,
       COUNT(DISTINCT video_camera_oid) AS camera_count,
       MIN(timestamp_detected) AS first_detected, MAX(timestamp_detected) AS last_detected
FROM survivors
WHERE geographical_location_oid NOT IN (SELECT geographical_location_oid FROM locs)
GROUP BY geographical_location_oid"""

COUNT_ITEMS_SQL = f"{_BASE},\n{COUNTS_CTE} SELECT * FROM counts"

COLLECT_ITEMS_SQL = f"""{_BASE},\n{COUNTS_CTE}
SELECT geographical_location,
       list({{'item_name': item_name, 'item_count': item_count}}
            ORDER BY item_name ASC NULLS LAST) AS items
FROM counts GROUP BY geographical_location"""

SORT_ITEMS_SQL = f"""{_BASE},\n{COUNTS_CTE}
SELECT geographical_location,
       list({{'item_name': item_name, 'item_count': item_count}}
            ORDER BY item_count DESC, item_name ASC NULLS LAST) AS items
FROM counts GROUP BY geographical_location"""

RANK_ITEMS_SQL = f"""{_RANKING}
SELECT geographical_location, item_name, item_count, item_rank FROM ranked"""

TOP_ITEMS_SQL = f"""{_RANKING}
SELECT geographical_location, item_name, item_count, item_rank FROM ranked
WHERE item_rank <= {{top_x}}"""

FORMAT_RANKING_SQL = f"""{_RANKING}
SELECT geographical_location, CAST(item_rank AS VARCHAR) AS item_rank, item_name FROM ranked"""

TOP_ITEMS_PER_LOCATION_SQL = f"""{_RANKING}
SELECT geographical_location, CAST(item_rank AS VARCHAR) AS item_rank, item_name FROM ranked
WHERE item_rank <= {{top_x}}"""

TOP_ITEMS_OVERALL_SQL = f"""{_BASE},
per_item AS (
  SELECT item_name, COUNT(*) AS item_count FROM survivors
  WHERE geographical_location_oid IN (SELECT geographical_location_oid FROM locs)
  GROUP BY item_name
), ranked_items AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY item_count DESC, item_name ASC NULLS LAST) AS INTEGER)
           AS item_rank, item_name, item_count
  FROM per_item
)
SELECT * FROM ranked_items WHERE item_rank <= {{top_x}}"""

TOP_ITEMS_PER_CAMERA_SQL = f"""WITH {CONFORMED_CTE},\n{SURVIVORS_CTE},
per_camera AS (
  SELECT geographical_location_oid, video_camera_oid, item_name, COUNT(*) AS item_count
  FROM survivors GROUP BY geographical_location_oid, video_camera_oid, item_name
), ranked_camera AS (
  SELECT *, CAST(ROW_NUMBER() OVER (
      PARTITION BY geographical_location_oid, video_camera_oid
      ORDER BY item_count DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank
  FROM per_camera
)
SELECT geographical_location_oid, video_camera_oid, item_rank, item_name, item_count
FROM ranked_camera WHERE item_rank <= {{top_x}}"""

TOP_ITEMS_PER_LOCATION_DAILY_SQL = f"""{_BASE},
per_day AS (
  SELECT geographical_location, CAST(epoch_ms(timestamp_detected) AS DATE) AS detection_date,
         item_name, COUNT(*) AS item_count
  FROM located GROUP BY ALL
), ranked_day AS (
  SELECT *, CAST(ROW_NUMBER() OVER (
      PARTITION BY geographical_location, detection_date
      ORDER BY item_count DESC, item_name ASC NULLS LAST) AS INTEGER) AS item_rank
  FROM per_day
)
SELECT geographical_location, detection_date, item_rank, item_name, item_count
FROM ranked_day WHERE item_rank <= {{top_x}}"""

HOURLY_ITEM_COUNTS_SQL = f"""{_BASE}
SELECT geographical_location, date_trunc('hour', epoch_ms(timestamp_detected)) AS window_start,
       item_name, COUNT(*) AS item_count
FROM located GROUP BY ALL"""

DETECTION_COUNTS_PER_LOCATION_SQL = f"""{_BASE}
SELECT geographical_location, COUNT(*) AS detection_count,
       COUNT(DISTINCT (geographical_location_oid, video_camera_oid)) AS camera_count,
       COUNT(DISTINCT item_name) + MAX(CASE WHEN item_name IS NULL THEN 1 ELSE 0 END) AS item_kinds
FROM located GROUP BY geographical_location"""

DUPLICATE_DETECTION_KEYS_SQL = f"""WITH {CONFORMED_CTE},\n{SURVIVORS_CTE},
repeated AS (
  SELECT detection_oid, video_camera_oid, geographical_location_oid, COUNT(*) AS copies,
         COUNT(DISTINCT item_name) + MAX(CASE WHEN item_name IS NULL THEN 1 ELSE 0 END)
           AS item_names,
         MIN(timestamp_detected) AS first_detected, MAX(timestamp_detected) AS last_detected
  FROM conformed GROUP BY detection_oid, video_camera_oid, geographical_location_oid
  HAVING COUNT(*) >= 2
)
SELECT r.geographical_location_oid, r.video_camera_oid, r.detection_oid, r.copies,
       r.item_names, r.first_detected, r.last_detected, s.item_name AS kept_item
FROM repeated r JOIN survivors s
  ON r.detection_oid = s.detection_oid AND r.video_camera_oid = s.video_camera_oid
 AND r.geographical_location_oid = s.geographical_location_oid"""

LOCATION_NAME_CONFLICTS_SQL = f"""WITH {LOCS_CTE}
SELECT geographical_location_oid,
       list(DISTINCT geographical_location ORDER BY geographical_location) AS names,
       MAX(geographical_location) AS chosen_name
FROM locs WHERE geographical_location IS NOT NULL
GROUP BY geographical_location_oid
HAVING COUNT(DISTINCT geographical_location) >= 2"""

SHARED_LOCATION_NAMES_SQL = f"""WITH {LOCS_CTE},\n{NAMES_CTE}
SELECT geographical_location,
       list(geographical_location_oid ORDER BY geographical_location_oid) AS location_ids
FROM names WHERE geographical_location IS NOT NULL
GROUP BY geographical_location HAVING COUNT(*) >= 2"""

DETECTION_QUALITY_SUMMARY_SQL = f"""WITH {CONFORMED_CTE},\n{LOCS_CTE},
keys AS (
  SELECT detection_oid, video_camera_oid, geographical_location_oid,
         COUNT(DISTINCT item_name) + MAX(CASE WHEN item_name IS NULL THEN 1 ELSE 0 END)
           AS labels
  FROM conformed GROUP BY detection_oid, video_camera_oid, geographical_location_oid
)
SELECT
  (SELECT COUNT(*) FROM detections) AS total_rows,
  (SELECT COUNT(*) FROM detections WHERE geographical_location_oid IS NULL) AS null_location_ids,
  (SELECT COUNT(*) FROM detections WHERE video_camera_oid IS NULL) AS null_camera_ids,
  (SELECT COUNT(*) FROM detections WHERE detection_oid IS NULL) AS null_detection_ids,
  (SELECT COUNT(*) FROM detections WHERE item_name IS NULL) AS null_items,
  (SELECT COUNT(*) FROM detections WHERE timestamp_detected IS NULL) AS null_times,
  (SELECT COUNT(*) FROM keys) AS distinct_keys,
  (SELECT COUNT(*) FROM detections) - (SELECT COUNT(*) FROM keys) AS duplicate_rows,
  (SELECT COUNT(*) FROM keys WHERE labels >= 2) AS conflicting_keys,
  (SELECT COUNT(*) FROM keys
   WHERE geographical_location_oid NOT IN (SELECT geographical_location_oid FROM locs))
    AS unmatched_keys"""

MERGE_LATE_DETECTIONS_SQL = (
    "WITH "
    + CONFORMED_CTE.replace("conformed AS", "conformed_detections AS", 1)
    + f",\n{_CONFORMED_WITH_LATE_CTE},\n{SURVIVORS_CTE} SELECT * FROM survivors"
)

TOP_ITEMS_WITH_LATE_DETECTIONS_SQL = f"""{_RANKING_WITH_LATE}
SELECT geographical_location, CAST(item_rank AS VARCHAR) AS item_rank, item_name FROM ranked
WHERE item_rank <= {{top_x}}"""

RANKING_CHANGES_AFTER_LATE_SQL = f"""WITH
before_ranking AS (
  {TOP_ITEMS_PER_LOCATION_SQL}
), after_ranking AS (
  {TOP_ITEMS_WITH_LATE_DETECTIONS_SQL}
)
SELECT COALESCE(b.geographical_location, a.geographical_location) AS geographical_location,
       COALESCE(b.item_rank, a.item_rank) AS item_rank,
       CASE WHEN b.item_rank IS NULL THEN 'added'
            WHEN a.item_rank IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       b.item_name AS item_before, a.item_name AS item_after
FROM before_ranking b FULL OUTER JOIN after_ranking a
  ON b.geographical_location IS NOT DISTINCT FROM a.geographical_location
 AND b.item_rank = a.item_rank
WHERE b.item_rank IS NULL OR a.item_rank IS NULL
   OR b.item_name IS DISTINCT FROM a.item_name"""

LATE_BATCH_SUMMARY_SQL = f"""WITH {CONFORMED_CTE},
tagged AS (
  SELECT CAST(-9223372036854775808 AS BIGINT) AS delivery, {_DETECTION_COLS}
  FROM conformed
  UNION ALL
  SELECT ingest_batch, COALESCE(geographical_location_oid, 0), COALESCE(video_camera_oid, 0),
         COALESCE(detection_oid, 0), item_name, COALESCE(timestamp_detected, 0)
  FROM late_detections
), per_delivery AS (
  SELECT *, COUNT(*) OVER (PARTITION BY detection_oid, video_camera_oid,
                                        geographical_location_oid, delivery) AS delivery_rows,
         ROW_NUMBER() OVER (PARTITION BY detection_oid, video_camera_oid,
                                         geographical_location_oid, delivery
                            ORDER BY timestamp_detected, item_name NULLS LAST) AS copy_no
  FROM tagged
), best AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY detection_oid, video_camera_oid,
                                            geographical_location_oid
                               ORDER BY timestamp_detected, item_name NULLS LAST) AS quality
  FROM per_delivery WHERE copy_no = 1
), history AS (
  SELECT *, MIN(quality) OVER (PARTITION BY detection_oid, video_camera_oid,
                                            geographical_location_oid
                               ORDER BY delivery
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS quality_before
  FROM best
)
SELECT delivery AS ingest_batch, CAST(SUM(delivery_rows) AS BIGINT) AS batch_rows,
       CAST(SUM(CASE WHEN quality_before IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS new_keys,
       CAST(SUM(CASE WHEN quality < quality_before THEN 1 ELSE 0 END) AS BIGINT) AS replaced_keys,
       CAST(SUM(CASE WHEN quality >= quality_before THEN 1 ELSE 0 END) AS BIGINT) AS unchanged_keys
FROM history WHERE delivery <> CAST(-9223372036854775808 AS BIGINT)
GROUP BY delivery"""

ITEM_LABEL_VARIANTS_SQL = f"""WITH {CONFORMED_CTE},\n{SURVIVORS_CTE},
per_label AS (
  SELECT item_name, COUNT(*) AS detections FROM survivors
  WHERE item_name IS NOT NULL GROUP BY item_name
), keyed AS (
  SELECT *, trim(regexp_replace(lower(nfc_normalize(item_name)), '[ \t\n\r_]+', ' ', 'g'), ' ')
           AS label_key
  FROM per_label
)
SELECT label_key, list(item_name ORDER BY item_name) AS variants,
       CAST(SUM(detections) AS BIGINT) AS detections
FROM keyed GROUP BY label_key HAVING COUNT(*) >= 2"""

SILENT_LOCATIONS_SQL = f"""{_BASE}
SELECT n.geographical_location_oid, n.geographical_location FROM names n
WHERE n.geographical_location_oid NOT IN (SELECT geographical_location_oid FROM survivors)"""

_SURVIVORS = f"WITH {CONFORMED_CTE},\n{SURVIVORS_CTE}"

ITEMS_SEEN_TOGETHER_SQL = f"{_SURVIVORS},\n{together.ITEMS_SEEN_TOGETHER_SQL}"

ITEM_SIGHTINGS_SQL = f"{_SURVIVORS},\n{activity.ITEM_SIGHTINGS_SQL}"

CAMERA_ACTIVITY_GAPS_SQL = f"WITH {CONFORMED_CTE},\n{activity.CAMERA_ACTIVITY_GAPS_SQL}"

DISTINCTIVE_ITEMS_PER_LOCATION_SQL = f"{_BASE},\n{COUNTS_CTE},\n{distinctive.DISTINCTIVE_ITEMS_SQL}"

LATE_ARRIVAL_DELAYS_SQL = delays.LATE_ARRIVAL_DELAYS_SQL

OVERLAPPING_CAMERAS_SQL = f"{_SURVIVORS},\n{overlaps.OVERLAPPING_CAMERAS_SQL}"

TOP_ITEMS_PER_LOCATION_WEEKLY_SQL = f"{_BASE},\n{trends.TOP_ITEMS_PER_LOCATION_WEEKLY_SQL}"

ITEM_SURGES_SQL = f"{_BASE},\n{trends.ITEM_SURGES_SQL}"

LOAD_DETECTION_STORE_SQL = f"WITH {CONFORMED_CTE},\n{LOCS_CTE},\n{STORE_SQL}"
