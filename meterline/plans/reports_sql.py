"""DuckDB reference queries for the plans in ``reports``."""

from meterline.plans import common_sql as sql

HOURLY_VOLUME = f"""
SELECT pickup_location_id, date_trunc('hour', pickup_ts) AS hour_start, count(*) AS volume
FROM ({sql.STORED_TRIPS}) WHERE pickup_ts IS NOT NULL GROUP BY ALL"""

EXPORT_HOURLY_CSV = f"""
SELECT date_trunc('hour', pickup_ts) AS hour_start,
    strftime(hour_start, '%Y/%-m/%-d %-H:00,') || format(if(count(*) < 1000, '{{}}', '"{{:,}}"'), count(*)) AS csv_line
FROM ({sql.STORED_TRIPS}) WHERE pickup_ts IS NOT NULL GROUP BY hour_start"""

BUSIEST_PICKUP_LOCATIONS = f"""
WITH daily AS (
    SELECT pickup_ts::DATE AS pickup_date, pickup_location_id, count(*) AS trips
    FROM ({sql.STORED_TRIPS}) WHERE pickup_ts IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY ALL)
SELECT d.pickup_date,
    (row_number() OVER (PARTITION BY d.pickup_date ORDER BY d.trips DESC, d.pickup_location_id))::INTEGER AS day_rank,
    d.pickup_location_id, d.trips, d.trips / sum(d.trips) OVER (PARTITION BY d.pickup_date) AS day_share,
    coalesce(w.trips, 0) AS trips_week_before
FROM daily d LEFT JOIN daily w ON w.pickup_location_id = d.pickup_location_id AND w.pickup_date = d.pickup_date - 7
QUALIFY day_rank <= 10"""

LOCATION_NET_FLOW = f"""
WITH trips AS ({sql.STORED_TRIPS}),
hours AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start, count(*) FILTER (is_pickup) AS pickups,
        count(*) FILTER (NOT is_pickup) AS dropoffs
    FROM (
        SELECT pickup_location_id AS location_id, pickup_ts AS moment, true AS is_pickup FROM trips
        UNION ALL SELECT dropoff_location_id, dropoff_ts, false FROM trips)
    WHERE location_id IS NOT NULL AND moment IS NOT NULL GROUP BY ALL)
SELECT *, (sum(dropoffs - pickups) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start))::BIGINT
    AS day_balance
FROM hours"""

PEAK_TRIPS_IN_PROGRESS = f"""
WITH trips AS (SELECT * FROM ({sql.STORED_TRIPS}) WHERE dropoff_ts > pickup_ts),
levels AS (
    SELECT moment, change, sum(change) OVER (ORDER BY moment) AS in_progress
    FROM (SELECT pickup_ts AS moment, 1 AS change FROM trips UNION ALL SELECT dropoff_ts, -1 FROM trips))
SELECT date_trunc('hour', moment) AS hour_start, count(*) AS pickups, max(in_progress)::BIGINT AS peak_trips,
    first(moment ORDER BY in_progress DESC, moment) AS peak_at
FROM levels WHERE change = 1 GROUP BY hour_start"""

SPEED_BY_HOUR_OF_WEEK = f"""
SELECT isodow(pickup_ts)::INTEGER AS day_of_week, hour(pickup_ts)::INTEGER AS hour_of_day, count(*) AS trips,
    avg(trip_minutes) AS mean_minutes, avg(avg_speed::DOUBLE) FILTER (isfinite(avg_speed)) AS mean_speed,
    60 * sum(distance::DOUBLE) / sum(trip_minutes) AS overall_speed
FROM ({sql.STORED_TRIPS}) WHERE pickup_ts IS NOT NULL AND {sql.PLAUSIBLE} GROUP BY day_of_week, hour_of_day"""

VENDOR_DAILY_TOTALS = f"""
SELECT ['date_vendor', 'date', 'vendor', 'total'][grouping(pickup_date, vendor_id) + 1] AS grain,
    pickup_date, vendor_id, count(*) AS trips, coalesce(sum(trip_minutes), 0)::BIGINT AS total_minutes,
    coalesce(sum(distance::DOUBLE) FILTER (isfinite(distance)), 0) AS total_miles,
    count(*) FILTER (trip_minutes = 0) AS zero_minute_trips, count(*) FILTER (trip_minutes < 0) AS negative_trips,
    count(*) FILTER (isfinite(avg_speed) AND avg_speed > 100) AS too_fast_trips
FROM (SELECT *, pickup_ts::DATE AS pickup_date FROM ({sql.STORED_TRIPS}))
GROUP BY CUBE (pickup_date, vendor_id)"""

ROUTE_TRAVEL_TIMES = f"""
SELECT pickup_location_id, dropoff_location_id, count(*) AS trips,
    list(trip_minutes ORDER BY trip_minutes)[(trips + 1) // 2] AS median_minutes,
    list(trip_minutes ORDER BY trip_minutes)[(9 * trips + 9) // 10] AS p90_minutes,
    avg(distance::DOUBLE) AS mean_distance
FROM stored_trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL AND {sql.PLAUSIBLE}
GROUP BY pickup_location_id, dropoff_location_id"""

APPROX_FREQUENT_ROUTES = """
SELECT pickup_location_id, dropoff_location_id, count(*) AS estimated_trips,
    (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM stored_trips WHERE pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
GROUP BY pickup_location_id, dropoff_location_id
QUALIFY estimated_trips * 1000 >= total_trips"""

FASTEST_ROUTE_MINUTES = f"""
WITH RECURSIVE direct AS (
    SELECT pickup_location_id AS origin, dropoff_location_id AS target, median_minutes AS minutes
    FROM ({ROUTE_TRAVEL_TIMES}) WHERE trips >= 3 AND pickup_location_id <> dropoff_location_id),
best(origin, target, minutes, links) USING KEY (origin, target) AS (
    SELECT origin, target, minutes::BIGINT, 1::BIGINT FROM direct
    UNION ALL
    SELECT origin, target, offer[1], offer[2]
    FROM (
        SELECT b.origin, d.target, min([b.minutes + d.minutes, b.links + 1]) AS offer
        FROM best b JOIN direct d ON d.origin = b.target AND d.target <> b.origin GROUP BY ALL)
    LEFT JOIN recurring.best known USING (origin, target)
    WHERE known.minutes IS NULL OR offer < [known.minutes, known.links])
SELECT origin AS from_location_id, target AS to_location_id, best.minutes AS fastest_minutes,
    links::INTEGER AS links, direct.minutes AS direct_minutes
FROM best LEFT JOIN direct USING (origin, target)"""

# The exact values that ``approx_speed_percentiles`` and ``approx_distinct_routes`` estimate.
SORTED_SPEEDS = """
SELECT pickup_location_id, list(avg_speed::DOUBLE ORDER BY avg_speed) FROM stored_trips
WHERE pickup_location_id IS NOT NULL AND trip_minutes > 0 AND isfinite(avg_speed) GROUP BY ALL"""

EXACT_ROUTE_COUNTS = f"""
SELECT grain, period_start, count(*), count(DISTINCT [pickup_location_id, dropoff_location_id])
FROM (
    SELECT *, unnest(['day', 'week', 'all']) AS grain,
        unnest([pickup_ts::DATE, date_trunc('week', pickup_ts)::DATE, NULL]) AS period_start
    FROM ({sql.STORED_TRIPS})
    WHERE pickup_ts IS NOT NULL AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL)
GROUP BY ALL ORDER BY ALL"""
