"""DuckDB SQL equivalents of the plans in ``trips``."""

from meterline.plans import common_sql as sql

PROJECT_TRIP_FIELDS = f"""
SELECT partition_id, msg_offset, vendor_id, pickup_text, dropoff_text, distance_text, pickup_location_id,
    dropoff_location_id
FROM ({sql.MESSAGE_LINES})"""

DROP_HEADERS = f"SELECT partition_id, msg_offset, msg_value FROM ({sql.MESSAGE_LINES}) WHERE verdict <> 'header'"

ENRICH_TRIPS = f"""
SELECT partition_id, msg_offset, {sql.MEASURED_COLUMNS}, {sql.epoch_seconds("arrived_at")} AS ingest_ts
FROM ({sql.MESSAGE_TRIPS})"""


def _local_time_to_instant(local_time: str) -> str:
    """Build SQL to convert local time to UTC, also trying an hour earlier since DuckDB picks the later instant in a DST overlap."""
    instant = f"timezone('America/New_York', {local_time})"
    earlier_instant = f"to_timestamp(epoch({instant}) - 3600)"
    return sql.utc(
        f"if(timezone('America/New_York', {earlier_instant}) = {local_time}, {earlier_instant}, {instant})"
    )


ENRICH_LOCAL_TIME = f"""
SELECT partition_id, msg_offset, pickup AS pickup_ts, dropoff AS dropoff_ts,
    {sql.minutes("pickup", "dropoff")} AS trip_minutes, {sql.speed("distance", "trip_minutes")} AS avg_speed
FROM (
    SELECT partition_id, msg_offset, distance,
        {_local_time_to_instant("pickup_ts")} AS pickup, {_local_time_to_instant("dropoff_ts")} AS dropoff
    FROM ({sql.MESSAGE_TRIPS}))"""

TRIP_REJECTS = f"""
SELECT partition_id, msg_offset, msg_value, verdict AS reason
FROM ({sql.MESSAGE_LINES}) WHERE verdict NOT IN ('trip', 'header')"""

DAILY_REJECT_RATES = f"""
SELECT {sql.utc("arrived_at")}::DATE AS arrival_date, verdict AS reason, count(*) AS rejects,
    count(*) / sum(count(*)) OVER (PARTITION BY arrival_date) AS share
FROM ({sql.MESSAGE_LINES}) GROUP BY arrival_date, verdict QUALIFY verdict NOT IN ('trip', 'header')"""


def _parse_lenient_time(text: str) -> str:
    pattern = r"^(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)(\D|$)"
    year, month, day, hour, minute, second = (
        f"TRY_CAST(regexp_extract({text}, '{pattern}', {group}) AS INTEGER)"
        for group in range(1, 7)
    )
    return f"""make_date(nullif({year}, 0), 1, 1) + to_months({month} - 1) + to_days({day} - 1)
        + to_hours({hour}) + to_minutes({minute}) + to_seconds({second})"""


RECOVER_LENIENT_TIMES = f"""
SELECT partition_id, msg_offset, pickup AS pickup_ts, dropoff AS dropoff_ts,
    {sql.minutes("pickup", "dropoff")} AS trip_minutes
FROM (
    SELECT *, {_parse_lenient_time("pickup_text")} AS pickup, {_parse_lenient_time("dropoff_text")} AS dropoff
    FROM ({sql.MESSAGE_LINES}))
WHERE verdict NOT IN ('trip', 'header') AND distance IS NOT NULL AND dropoff_location_id <> ''
    AND year(pickup) BETWEEN 1 AND 9999 AND year(dropoff) BETWEEN 1 AND 9999"""

RAW_FIELD_PROFILE = f"""
WITH cells AS (
    SELECT field_position, f[field_position + 1] AS value, {sql.number("value", "DOUBLE")} AS number, true AS taken
    FROM (
        SELECT string_split(line_text, ',') AS f, unnest(range(18)) AS field_position
        FROM trip_file_lines WHERE NOT contains(line_text, 'VendorID')))
SELECT field_position::INTEGER AS field_position,
    count(*) FILTER (taken AND value IS NULL) AS missing_values,
    count(*) FILTER (value = '') AS empty_values,
    count(number) AS number_values,
    count(*) FILTER (value <> '' AND number IS NULL) AS other_values,
    min(number) AS min_number, max(number) AS max_number, max(length(value))::INTEGER AS max_length
FROM range(18) positions(field_position) LEFT JOIN cells USING (field_position)
GROUP BY field_position"""

LOAD_FILES_STRICT = f"""
SELECT object_key, count(*) AS line_count,
    count(*) FILTER (verdict = 'header') AS headers,
    count(*) FILTER (verdict = 'trip') AS trips,
    line_count - headers - trips AS bad_lines,
    min(line_no) FILTER (verdict NOT IN ('trip', 'header')) AS first_bad_line,
    if(bad_lines = 0, trips, 0) AS loaded_trips
FROM ({sql.FILE_LINES}) GROUP BY object_key"""
