"""DuckDB SQL equivalents of the plans in ``topics``."""

from meterline.plans import common_sql as sql
from meterline.plans.trips_sql import ENRICH_TRIPS

TRIP_ETL_STREAM = ENRICH_TRIPS

APPEND_BY_POSITION = f"""
FROM ({sql.STORED_TRIPS} UNION ALL SELECT {sql.MEASURED_COLUMNS}, ingest_ts FROM ({ENRICH_TRIPS}))
    AS own_table(vendorID, puDT, doDT, diffDT, distance, avgSpeed, puLID, doLID, ts)"""

READ_TOPIC_FROM_LATEST = f"""
SELECT partition_id, msg_offset, msg_value FROM trip_messages
QUALIFY coalesce(
    msg_offset > max(msg_offset) FILTER ({sql.utc("arrived_at")} < TIMESTAMP '2024-03-11')
        OVER (PARTITION BY partition_id),
    true)"""

TRIP_OUTPUT_MESSAGES = f"""
SELECT partition_id, msg_offset, NULL::VARCHAR AS out_key, {sql.OUTPUT_RECORD} AS out_value
FROM ({sql.MESSAGE_TRIPS})"""

# Matches ``publish_keyed_trips`` except for the output partition, which depends on the hash function.
KEYED_TRIP_SEQUENCE = f"""
SELECT partition_id, msg_offset, pickup_location_id AS out_key, msg_value AS out_value,
    row_number() OVER (PARTITION BY pickup_location_id ORDER BY arrived_at, partition_id, msg_offset) AS key_sequence
FROM ({sql.MESSAGE_TRIPS})"""

ARCHIVE_OUTPUT_TOPIC = (
    f"SELECT msg_value AS archive_line FROM output_messages WHERE {sql.ARCHIVABLE}"
)

ARCHIVE_BACKLOG = f"""
SELECT partition_id, next_offset AS committed_offset, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(msg_offset) FILTER (coalesce(msg_offset >= next_offset, true)) AS backlog,
    min({sql.utc("arrived_at")}) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_waiting,
    coalesce(next_offset < first_offset, false) AS expired
FROM output_messages FULL JOIN ({sql.COMMITTED_POSITIONS}) USING (partition_id)
GROUP BY partition_id, next_offset"""

ARCHIVE_COMMIT_LOG = f"""
WITH positions AS (
    SELECT partition_id, TRY_CAST(max(msg_offset)::HUGEINT + 1 AS BIGINT) AS final_offset,
        TRY_CAST(max(msg_offset) FILTER ({sql.utc("arrived_at")} < TIMESTAMP '2024-03-01')::HUGEINT + 1 AS BIGINT)
            AS stop_offset
    FROM output_messages GROUP BY partition_id)
SELECT partition_id, stop_offset, final_offset,
    count(*) FILTER (coalesce(msg_offset >= stop_offset, true)) AS stop_backlog,
    count(*) FILTER (coalesce(msg_offset >= final_offset, true)) AS final_backlog,
    (SELECT count(*) FROM ({ARCHIVE_OUTPUT_TOPIC})) AS archive_records
FROM output_messages JOIN positions USING (partition_id)
GROUP BY partition_id, stop_offset, final_offset"""

_TRIP_KEY = "pickup_ts, dropoff_ts, pickup_location_id, dropoff_location_id"

REPAIR_OUTPUT_TOPIC = f"""
WITH firsts AS (
    SELECT {_TRIP_KEY}, ingest_ts, {sql.OUTPUT_RECORD} AS out_value
    FROM (
        SELECT * REPLACE (date_trunc('second', pickup_ts) AS pickup_ts, date_trunc('second', dropoff_ts) AS dropoff_ts)
        FROM ({sql.STORED_TRIPS}))
    WHERE COLUMNS('^(pickup|dropoff)_') IS NOT NULL
        AND NOT contains(concat(vendor_id, pickup_location_id, dropoff_location_id), ',')
    QUALIFY row_number() OVER (PARTITION BY {_TRIP_KEY} ORDER BY ingest_ts, out_value) = 1)
SELECT * FROM firsts ANTI JOIN ({sql.DECODED_RECORDS}) USING ({_TRIP_KEY}) WHERE ingest_ts >= 1708905600"""
