"""DuckDB reference queries for the plans in ``table``."""

from meterline.plans import common_sql as sql

_METERED = "vendor_id, pickup_ts, dropoff_ts, distance, pickup_location_id, dropoff_location_id"
_TRIP_KEY = "pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id"

APPEND_TRIP_TABLE = f"""
SELECT pickup_ts::DATE AS pickup_date, count(*) FILTER (stored) AS rows_before, count(*) AS rows_after,
    sum(trip_minutes)::BIGINT AS total_minutes
FROM (
    SELECT pickup_ts, trip_minutes, true AS stored FROM ({sql.STORED_TRIPS})
    UNION ALL SELECT pickup_ts, trip_minutes, false FROM ({sql.MESSAGE_TRIPS}))
GROUP BY pickup_date"""

BACKFILL_MISSING_TRIPS = f"""
WITH streamed AS (SELECT {_METERED} FROM ({sql.MESSAGE_TRIPS}))
SELECT *, 'stream' AS loaded_by FROM streamed
UNION ALL
SELECT *, 'backfill' FROM (SELECT {_METERED} FROM ({sql.FILE_TRIPS}) EXCEPT SELECT * FROM streamed)"""

RELOAD_TRIP_DATES = f"""
WITH both_sides AS (
    SELECT *, bool_or(from_files) OVER (PARTITION BY pickup_date) AS reloaded
    FROM (
        SELECT pickup_ts::DATE AS pickup_date, trip_minutes, false AS from_files FROM ({sql.MESSAGE_TRIPS})
        UNION ALL SELECT pickup_ts::DATE, trip_minutes, true FROM ({sql.FILE_TRIPS})))
SELECT pickup_date, reloaded, count(*) FILTER (NOT from_files) AS rows_before,
    count(*) FILTER (from_files = reloaded) AS rows_after,
    (sum(trip_minutes) FILTER (from_files = reloaded))::BIGINT AS total_minutes
FROM both_sides GROUP BY pickup_date, reloaded"""

DEDUPE_STORED_TRIPS = f"""
SELECT {sql.MEASURED_COLUMNS}, min(ingest_ts) AS ingest_ts, count(*) AS copies
FROM ({sql.STORED_TRIPS}) GROUP BY {sql.MEASURED_COLUMNS}"""

# Expected output of ``export_compressed_trips``, excluding the export sizes.
TOTALS_BY_CODEC_AND_VENDOR = f"""
SELECT unnest(['snappy', 'lzo']) AS codec, vendor_id, count(*) AS trips, sum(trip_minutes)::BIGINT AS total_minutes,
    min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup
FROM ({sql.STORED_TRIPS}) GROUP BY vendor_id"""

ENCODE_TRIP_CSV = f"SELECT {sql.OUTPUT_RECORD} AS msg_value FROM ({sql.STORED_TRIPS})"

AUDIT_STORED_MEASURES = f"""
SELECT *, {sql.minutes("pickup_ts", "dropoff_ts")} AS expected_minutes,
    {sql.speed("distance", "expected_minutes")} AS expected_speed,
    coalesce(trip_minutes <> expected_minutes, true) AS minutes_wrong,
    coalesce(avg_speed <> expected_speed, true) AS speed_wrong
FROM ({sql.STORED_TRIPS})
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND isfinite(distance) AND (minutes_wrong OR speed_wrong)"""

INGEST_DELAY_REPORT = f"""
SELECT make_timestamp(ingest_ts * 1000000)::DATE AS ingest_date, vendor_id, count(*) AS trips,
    list(delay ORDER BY delay)[(trips + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(99 * trips + 99) // 100] AS p99_delay,
    max(delay) AS max_delay, count(*) FILTER (delay > 3600) AS late_trips, count(*) FILTER (delay < 0) AS future_trips
FROM (SELECT *, ingest_ts - {sql.epoch_seconds("dropoff_ts")} AS delay FROM stored_trips WHERE dropoff_ts IS NOT NULL)
GROUP BY ingest_date, vendor_id"""

RECONCILE_SINKS = f"""
WITH per_trip AS (
    SELECT pickup_ts, count(*) FILTER (sink = 'table') AS in_table, count(*) FILTER (sink = 'topic') AS in_topic,
        count(*) FILTER (sink = 'index') AS in_index
    FROM (
        SELECT {_TRIP_KEY}, 'table' AS sink FROM ({sql.STORED_TRIPS})
        UNION ALL SELECT {_TRIP_KEY}, 'topic' FROM ({sql.DECODED_RECORDS})
        UNION ALL SELECT {_TRIP_KEY}, 'index' FROM ({sql.DOCUMENT_TRIP_KEYS}))
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY {_TRIP_KEY})
SELECT pickup_ts::DATE AS pickup_date, sum(in_table)::BIGINT AS table_rows, sum(in_topic)::BIGINT AS topic_rows,
    sum(in_index)::BIGINT AS index_rows, count(*) AS trip_keys, count(*) FILTER (in_table = 0) AS missing_in_table,
    count(*) FILTER (in_topic = 0) AS missing_in_topic, count(*) FILTER (in_index = 0) AS missing_in_index
FROM per_trip GROUP BY pickup_date"""
