"""Shared DuckDB SQL fragments for trips, points, records, documents and lines.

Times are handled as naive UTC timestamps, so no statement depends on the connection's time zone.
"""


def utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def epoch_seconds(timestamp: str) -> str:
    return f"(epoch_us(date_trunc('second', {utc(timestamp)})) // 1000000)"


def number(text: str, data_type: str = "FLOAT") -> str:
    value = f"TRY_CAST(trim({text}, ' ') AS {data_type})"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def integer(text: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text} AS {data_type}) END"


def exact_time(text: str, pattern: str) -> str:
    """Build SQL that parses a timestamp strictly, returning NULL unless it round-trips to the input text."""
    value = f"try_strptime({text}, '{pattern}')"
    return f"CASE WHEN year({value}) >= 1 AND strftime({value}, '{pattern}') = {text} THEN {value} END"


def minutes(pickup: str, dropoff: str) -> str:
    elapsed = f"(epoch_us({dropoff}) - epoch_us({pickup})) // 60000000"
    return f"((({elapsed} + {2**31}) & {2**32 - 1}) - {2**31})::INTEGER"


def speed(distance: str, trip_minutes: str) -> str:
    return f"CASE WHEN {trip_minutes} = 0 THEN 0::FLOAT ELSE {distance} / {trip_minutes}::FLOAT * 60::FLOAT END"


def float_text(value: str) -> str:
    """Build SQL for a 32-bit float's shortest round-trip string, in E notation below 0.001 and from 10,000,000."""
    perturbed = f"{value}::DOUBLE * (1 + d % 2 / {2**26})"
    candidates = f"list_transform(range(2, 18), lambda d: printf('%.' || d // 2 || 'e', {perturbed}))"
    shortest = f"list_filter({candidates}, lambda s: TRY_CAST(s AS FLOAT) = {value})[1]"
    return rf"""CASE
        WHEN isnan({value}) THEN 'NaN'
        WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
        WHEN {value} = 0 OR (abs({value}) >= 0.001::FLOAT AND abs({value}) < 1e7) THEN {shortest}::DOUBLE::VARCHAR
        ELSE regexp_replace({shortest}, 'e\+?(-?)0?', 'E\1') END"""


def classified_lines(table: str, line_col: str) -> str:
    return f"""
    SELECT * EXCLUDE (f), f[1] AS vendor_id, f[8] AS pickup_location_id, f[9] AS dropoff_location_id,
        f[2] AS pickup_text, f[3] AS dropoff_text, f[5] AS distance_text,
        {exact_time("f[2]", "%Y-%m-%d %H:%M:%S")} AS pickup_ts,
        {exact_time("f[3]", "%Y-%m-%d %H:%M:%S")} AS dropoff_ts,
        {number("f[5]")} AS distance,
        CASE WHEN coalesce(len(f), 0) < 9 THEN 'short_line'
            WHEN contains(concat_ws(',', f[1], f[2], f[3], f[5], f[8], f[9]), 'VendorID') THEN 'header'
            WHEN pickup_ts IS NULL THEN 'bad_pickup'
            WHEN dropoff_ts IS NULL THEN 'bad_dropoff'
            WHEN distance IS NULL THEN 'bad_distance'
            WHEN f[9] = '' THEN 'no_dropoff_location'
            ELSE 'trip' END AS verdict
    FROM (SELECT *, string_split({line_col}, ',') AS f FROM {table})"""


def accepted_trips(classified_sql: str) -> str:
    return f"""
    SELECT *, {minutes("pickup_ts", "dropoff_ts")} AS trip_minutes, {speed("distance", "trip_minutes")} AS avg_speed
    FROM ({classified_sql}) WHERE verdict = 'trip'"""


def daily_index_name(day: str) -> str:
    return f"'trip_info_' || strftime({day}, '%Y%m%d')"


def json_scalar(key: str, type_predicate: str = "NOT IN ('OBJECT', 'ARRAY')") -> str:
    return f"CASE WHEN json_type(object, '$.{key}') {type_predicate} THEN object ->> '$.{key}' END"


MESSAGE_LINES = classified_lines("trip_messages", "msg_value")
FILE_LINES = classified_lines("trip_file_lines", "line_text")
MESSAGE_TRIPS = accepted_trips(MESSAGE_LINES)
FILE_TRIPS = accepted_trips(FILE_LINES)

STORED_TRIPS = f"""
    SELECT * REPLACE ({utc("pickup_ts")} AS pickup_ts, {utc("dropoff_ts")} AS dropoff_ts) FROM stored_trips"""

MEASURED_COLUMNS = "vendor_id, pickup_ts, dropoff_ts, trip_minutes, distance, avg_speed, pickup_location_id, dropoff_location_id"
PLAUSIBLE = "trip_minutes BETWEEN 1 AND 180 AND distance > 0 AND distance <= 100"

OUTPUT_RECORD = f"""concat(
    vendor_id, ',', strftime(pickup_ts, '%a %b %d %H:%M:%S UTC %Y'), ',',
    strftime(dropoff_ts, '%a %b %d %H:%M:%S UTC %Y'), ',', trip_minutes, ',', {float_text("distance")}, ',',
    {float_text("avg_speed")}, ',', pickup_location_id, ',', dropoff_location_id)"""

ARCHIVABLE = """msg_value <> '' AND NOT contains(msg_value, chr(10)) AND NOT contains(msg_value, chr(13))
    AND msg_value <> 'vendorID,pickup_datetime,dropoff_datetime,trip_time,distance,average_speed,'
        || 'PULocationID,DOLocationID'"""

DECODED_RECORDS = f"""
    SELECT msg_value, f[1] AS vendor_id,
        {exact_time("pickup_text", "%b %d %H:%M:%S UTC %Y")} AS pickup_ts,
        {exact_time("dropoff_text", "%b %d %H:%M:%S UTC %Y")} AS dropoff_ts,
        {integer("f[4]", "INTEGER")} AS trip_minutes, {number("f[5]")} AS distance, {number("f[6]")} AS avg_speed,
        f[7] AS pickup_location_id, f[8] AS dropoff_location_id
    FROM (
        SELECT msg_value, string_split(msg_value, ',') AS f,
            regexp_extract(f[2], '(?s)^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (.*)', 2) AS pickup_text,
            regexp_extract(f[3], '(?s)^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (.*)', 2) AS dropoff_text
        FROM output_messages)
    WHERE len(f) = 8"""

DOCUMENT_OBJECTS = """
    SELECT *, CASE WHEN json_valid(doc) THEN CASE WHEN json_type(doc) = 'OBJECT' THEN doc END END AS object
    FROM index_documents"""

DOCUMENT_TRIP_KEYS = f"""
    SELECT *, {exact_time(json_scalar("puDT"), "%Y-%m-%dT%H:%M:%SZ")} AS pickup_ts,
        {exact_time(json_scalar("doDT"), "%Y-%m-%dT%H:%M:%SZ")} AS dropoff_ts,
        {json_scalar("puLID", "= 'VARCHAR'")} AS pickup_location_id,
        {json_scalar("doLID", "= 'VARCHAR'")} AS dropoff_location_id
    FROM ({DOCUMENT_OBJECTS})"""

LATEST_UPDATES = """
    SELECT index_name, doc_id, doc_version, doc FROM document_updates
    WHERE doc_id IS NOT NULL AND doc_version IS NOT NULL AND doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY doc_version DESC, doc DESC) = 1"""

COMMITTED_POSITIONS = """
    SELECT partition_id, next_offset FROM committed_offsets
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY committed_at DESC, next_offset DESC) = 1"""

TYPED_CELLS = f"""
    SELECT series_id, hourly, trading_volume,
        CASE WHEN regexp_full_match(hourly, '[0-9]{{4}}/[0-9][0-9]?/[0-9][0-9]? [0-9][0-9]?:[0-9][0-9]?')
            AND hourly NOT LIKE '0000%' THEN try_strptime(hourly, '%Y/%m/%d %H:%M') END AS observed_at,
        hour(observed_at)::INTEGER AS hour_of_day,
        {integer("replace(trading_volume, ',', '')")} AS volume
    FROM hourly_volumes"""

POINTS = f"""
    SELECT series_id, observed_at, hour_of_day AS x, volume AS y FROM ({TYPED_CELLS})
    WHERE observed_at IS NOT NULL AND volume IS NOT NULL"""

# Least-squares regression aggregates over columns x and y.
LEAST_SQUARES = """count(*) AS points,
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept"""
FORECAST = "intercept + 13 * slope AS forecast"
