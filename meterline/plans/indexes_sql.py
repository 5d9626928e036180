"""DuckDB reference queries for the plans in ``indexes``."""

from meterline.plans import common_sql as sql

_TRIP_KEY = "pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id"

# Expected output of ``trip_index_documents`` after decoding the documents.
INDEXED_TRIPS = f"""
SELECT partition_id, msg_offset, {sql.daily_index_name(sql.utc("arrived_at"))} AS index_name,
    vendor_id, pickup_ts, dropoff_ts, trip_minutes, distance, if(isfinite(avg_speed), avg_speed, NULL) AS avg_speed,
    pickup_location_id, dropoff_location_id, {sql.epoch_seconds("arrived_at")} AS ingest_ts
FROM ({sql.MESSAGE_TRIPS})"""

# Expected output of ``encode_trip_json`` after decoding the documents.
DOCUMENTED_STORED_TRIPS = f"""
SELECT {sql.daily_index_name("make_timestamp(ingest_ts * 1000000)")} AS index_name, * REPLACE (
    date_trunc('second', pickup_ts) AS pickup_ts, date_trunc('second', dropoff_ts) AS dropoff_ts,
    if(isfinite(distance), distance, NULL) AS distance, if(isfinite(avg_speed), avg_speed, NULL) AS avg_speed)
FROM ({sql.STORED_TRIPS})"""

DECODE_TRIP_DOCUMENTS = f"""
SELECT index_name, doc_id, {sql.json_scalar("vendorID")} AS vendor_id, pickup_ts, dropoff_ts,
    {sql.integer(sql.json_scalar("diffDT"), "INTEGER")} AS trip_minutes,
    {sql.number(sql.json_scalar("distance"))} AS distance,
    {sql.number(sql.json_scalar("avgSpeed"))} AS avg_speed,
    {sql.json_scalar("puLID")} AS pickup_location_id, {sql.json_scalar("doLID")} AS dropoff_location_id,
    {sql.integer(sql.json_scalar("ts"))} AS ingest_ts
FROM ({sql.DOCUMENT_TRIP_KEYS})"""

# Expected output of ``bulk_index_requests``, excluding the request count, which depends on the number of tasks.
DOCUMENTS_BY_INDEX = f"""
SELECT {sql.daily_index_name("make_timestamp(ingest_ts * 1000000)")} AS index_name, count(*) AS documents,
    sum(trip_minutes)::BIGINT AS total_minutes, min(ingest_ts) AS first_ts, max(ingest_ts) AS last_ts
FROM stored_trips GROUP BY index_name"""

UPSERT_DOCUMENTS = f"""
SELECT index_name, doc_id, if(outcome = 'kept', old_version, new_version) AS doc_version,
    if(outcome = 'kept', old_doc, new_doc) AS doc, outcome
FROM (
    SELECT index_name, doc_id, s.doc_version AS old_version, s.doc AS old_doc, u.doc_version AS new_version,
        u.doc AS new_doc,
        CASE WHEN s.doc_version IS NULL THEN 'inserted' WHEN u.doc_version > s.doc_version THEN 'replaced'
            ELSE 'kept' END AS outcome
    FROM index_documents s FULL JOIN ({sql.LATEST_UPDATES}) u USING (index_name, doc_id))"""

REPAIR_INDEX = f"""
WITH stored AS (
    SELECT {_TRIP_KEY}, min(ingest_ts) AS first_ingest
    FROM (
        SELECT date_trunc('second', pickup_ts) AS pickup_ts, date_trunc('second', dropoff_ts) AS dropoff_ts,
            pickup_location_id, dropoff_location_id, ingest_ts
        FROM ({sql.STORED_TRIPS}))
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY {_TRIP_KEY})
SELECT {_TRIP_KEY}, {sql.daily_index_name("make_timestamp(first_ingest * 1000000)")} AS index_name,
    first_ingest AS ingest_ts
FROM stored ANTI JOIN ({sql.DOCUMENT_TRIP_KEYS}) USING ({_TRIP_KEY})
WHERE index_name IN (SELECT index_name FROM index_documents)"""

REINDEX_BY_PICKUP_DATE = f"""
SELECT coalesce({sql.daily_index_name("pickup_ts")}, index_name) AS target_index, doc_id, index_name AS source_index,
    doc_version, doc
FROM ({sql.DOCUMENT_TRIP_KEYS})
QUALIFY row_number() OVER (PARTITION BY target_index, doc_id ORDER BY doc_version DESC, index_name DESC) = 1"""

EXPIRE_DAILY_INDEXES = f"""
SELECT index_name, doc_id, doc_version, doc,
    if({sql.exact_time("index_name", "trip_info_%Y%m%d")} < DATE '2024-03-01', 'cold', 'index') AS held_in
FROM index_documents"""
