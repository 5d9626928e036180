"""DuckDB reference queries for the plans in ``live``."""

from meterline.plans import common_sql as sql

STREAMED_HOURLY_VOLUMES = f"""
SELECT pickup_location_id, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS volume
FROM ({sql.MESSAGE_TRIPS}) GROUP BY ALL"""

STREAM_CLOSED_HOURS = f"""
SELECT hour_start, count(*) FILTER (NOT late) AS volume, count(*) FILTER (late) AS late_trips
FROM (
    SELECT date_trunc('hour', pickup_ts) AS hour_start, {sql.utc("arrived_at")} >= hour_start + INTERVAL 3 HOUR AS late
    FROM ({sql.MESSAGE_TRIPS}))
GROUP BY hour_start"""

STREAM_VOLUME_ALERTS = f"""
WITH history AS (
    SELECT pickup_location_id, {sql.LEAST_SQUARES}
    FROM (
        SELECT pickup_location_id, date_trunc('hour', pickup_ts) AS hour_start, hour(hour_start) AS x, count(*) AS y
        FROM ({sql.STORED_TRIPS}) WHERE pickup_ts IS NOT NULL GROUP BY pickup_location_id, hour_start)
    GROUP BY pickup_location_id)
SELECT pickup_location_id, hour_start, volume, intercept + slope * hour(hour_start) AS expected,
    coalesce(volume - 2 * expected > 0.001, false) AS surge
FROM ({STREAMED_HOURLY_VOLUMES}) LEFT JOIN history USING (pickup_location_id)"""

STREAM_SLIDING_SPEED = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, dropoff_ts) - to_minutes(back) AS window_start, count(*) AS trips,
    60 * sum(distance::DOUBLE) / sum(trip_minutes) AS overall_speed
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM ({sql.MESSAGE_TRIPS}) WHERE {sql.PLAUSIBLE})
GROUP BY window_start"""

STREAM_FEED_SESSIONS = f"""
WITH arrivals AS (SELECT partition_id, {sql.utc("arrived_at")} AS arrival FROM trip_messages),
breaks AS (
    SELECT *, coalesce(arrival > lag(arrival) OVER feed + INTERVAL 30 MINUTE, true)::INTEGER AS opens
    FROM arrivals WINDOW feed AS (PARTITION BY partition_id ORDER BY arrival)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY partition_id ORDER BY arrival) AS stretch FROM breaks)
SELECT partition_id, min(arrival) AS first_arrival, max(arrival) AS last_arrival, count(*) AS messages
FROM numbered GROUP BY partition_id, stretch"""

STREAM_BATCH_LEDGER = f"""
SELECT time_bucket(INTERVAL 3 SECOND, {sql.utc("arrived_at")}) AS interval_start, count(*) AS messages,
    count(*) FILTER (verdict = 'header') AS headers, count(*) FILTER (verdict NOT IN ('trip', 'header')) AS rejects,
    count(*) FILTER (verdict = 'trip') AS trips, trips = 0 AS skipped
FROM ({sql.MESSAGE_LINES}) GROUP BY interval_start"""

TREND_MODEL_REFRESH = f"""
WITH pickups AS (
    SELECT pickup_location_id, pickup_ts, false AS is_new FROM ({sql.STORED_TRIPS})
    WHERE pickup_ts IS NOT NULL AND pickup_location_id IS NOT NULL
    UNION ALL SELECT pickup_location_id, pickup_ts, true FROM ({sql.MESSAGE_TRIPS}))
SELECT pickup_location_id, sum(added)::BIGINT AS new_trips, {sql.LEAST_SQUARES}
FROM (
    SELECT pickup_location_id, date_trunc('hour', pickup_ts) AS hour_start, hour(hour_start) AS x, count(*) AS y,
        count(*) FILTER (is_new) AS added
    FROM pickups GROUP BY pickup_location_id, hour_start)
GROUP BY pickup_location_id"""
