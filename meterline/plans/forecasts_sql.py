"""DuckDB reference queries for the plans in ``forecasts``."""

from meterline.plans import common_sql as sql

TRIPS_TO_FORECAST = f"""
SELECT coalesce(sum(y), 0)::BIGINT AS trips, {sql.LEAST_SQUARES}, {sql.FORECAST}
FROM (
    SELECT date_trunc('hour', pickup_ts) AS hour_start, hour(hour_start) AS x, count(*) AS y
    FROM ({sql.MESSAGE_TRIPS}) GROUP BY hour_start)"""

HOURLY_SERIES = sql.TYPED_CELLS

SERIES_EXTENT = f"""
SELECT series_id, count(*) AS points, min(x) AS min_hour, max(x) AS max_hour, min(y) AS min_volume,
    max(y) AS max_volume
FROM ({sql.POINTS}) GROUP BY series_id"""

TREND_BY_SERIES = f"SELECT series_id, {sql.LEAST_SQUARES}, {sql.FORECAST} FROM ({sql.POINTS}) GROUP BY series_id"

FITTED_VALUES = f"""
SELECT series_id, observed_at, x AS hour_of_day, y AS volume, intercept + slope * x AS fitted
FROM ({sql.POINTS}) JOIN ({TREND_BY_SERIES}) USING (series_id)"""

FORECAST_VOLUME = f"""
SELECT series_id, target_hour, intercept + slope * target_hour AS forecast
FROM (SELECT *, unnest([13, 14, 15, 16, 17]) AS target_hour FROM ({TREND_BY_SERIES}))"""

FORECAST_REQUESTED_HOURS = f"""
SELECT request_id, series_id, target_hour, intercept + slope * target_hour AS forecast
FROM forecast_requests LEFT JOIN ({TREND_BY_SERIES}) USING (series_id)"""

TREND_FIT_QUALITY = f"""
SELECT series_id, n AS points, 1 - sse / nullif(syy, 0) AS r_squared, sqrt(sse / (n - 2)) AS residual_se,
    residual_se / sqrt(sxx) AS slope_se, residual_se * sqrt(1 + 1 / n + (13 - mean_x) ** 2 / sxx) AS forecast_se
FROM (
    SELECT series_id, count(*) AS n, sum((volume - fitted) ** 2) AS sse, n * var_pop(hour_of_day) AS sxx,
        n * var_pop(volume) AS syy, avg(hour_of_day) AS mean_x
    FROM ({FITTED_VALUES}) WHERE fitted IS NOT NULL GROUP BY series_id HAVING n >= 3)"""

DAILY_LOCATION_TREND = f"""
WITH counted AS (
    SELECT pickup_location_id, pickup_ts::DATE AS pickup_date, hour(pickup_ts) AS x, count(*) AS pickups
    FROM ({sql.STORED_TRIPS}) WHERE pickup_ts IS NOT NULL AND pickup_location_id IS NOT NULL GROUP BY ALL),
filled AS (
    SELECT pickup_location_id, pickup_date, x, coalesce(pickups, 0) AS y
    FROM (SELECT *, unnest(range(24)) AS x FROM (SELECT DISTINCT pickup_location_id, pickup_date FROM counted))
    LEFT JOIN counted USING (pickup_location_id, pickup_date, x))
SELECT pickup_location_id, pickup_date, sum(y)::BIGINT AS trips, regr_slope(y, x) AS slope,
    regr_intercept(y, x) AS intercept, {sql.FORECAST}
FROM filled GROUP BY pickup_location_id, pickup_date"""

MIDDAY_FORECAST_BACKTEST = f"""
WITH dated AS (SELECT *, observed_at::DATE AS volume_date FROM ({sql.POINTS})),
mornings AS (
    SELECT series_id, volume_date, {sql.LEAST_SQUARES}, {sql.FORECAST}
    FROM dated WHERE x BETWEEN 8 AND 12 GROUP BY series_id, volume_date),
outcomes AS (SELECT series_id, volume_date, avg(y) AS actual FROM dated WHERE x = 13 GROUP BY ALL)
SELECT series_id, volume_date, points, forecast, actual, abs(forecast - actual) AS abs_error
FROM mornings LEFT JOIN outcomes USING (series_id, volume_date) WHERE slope IS NOT NULL"""

ROLLING_TREND_FORECAST = f"""
WITH hours AS (
    SELECT series_id, date_trunc('hour', observed_at) AS hour_start, avg(y) AS volume FROM ({sql.POINTS}) GROUP BY ALL),
wanted AS (SELECT *, unnest(range(-5, 0)) AS x FROM hours)
SELECT w.series_id, w.hour_start, any_value(w.volume) AS volume, count(h.volume)::INTEGER AS window_hours,
    CASE WHEN window_hours >= 2 THEN regr_intercept(h.volume, x) END AS forecast
FROM wanted w LEFT JOIN hours h ON h.series_id = w.series_id AND h.hour_start = w.hour_start + to_hours(x)
GROUP BY w.series_id, w.hour_start"""

FORECAST_ERROR_BY_HOUR = f"""
SELECT hour(hour_start)::INTEGER AS hour_of_day, count(*) AS forecasts, avg(forecast - volume) AS bias,
    avg(abs(forecast - volume)) AS mean_abs_error, mean_abs_error / nullif(avg(abs(volume)), 0) AS relative_error
FROM ({ROLLING_TREND_FORECAST}) WHERE forecast IS NOT NULL GROUP BY hour_of_day"""

# Expected output of ``volume_seasonal_model``, excluding the seasonal model's prediction.
HELD_OUT_LINE_FORECASTS = f"""
WITH split AS (
    SELECT *, observed_at::DATE = max(observed_at::DATE) OVER series AS held_out FROM ({sql.POINTS})
    WINDOW series AS (PARTITION BY series_id) QUALIFY count(DISTINCT observed_at::DATE) OVER series >= 3),
trained AS (SELECT series_id, {sql.LEAST_SQUARES}, avg(y) AS mean FROM split WHERE NOT held_out GROUP BY series_id)
SELECT series_id, observed_at, y AS volume, coalesce(intercept + slope * x, mean) AS line_forecast
FROM split JOIN trained USING (series_id) WHERE held_out"""

# Expected output of ``trip_minutes_model``, excluding the model's prediction.
SCORED_TRIPS = f"""
SELECT pickup_ts, pickup_location_id, dropoff_location_id, distance, trip_minutes
FROM ({sql.STORED_TRIPS}) WHERE pickup_ts >= TIMESTAMP '2024-02-26' AND {sql.PLAUSIBLE}"""

# Input rows for the demand profiles in ``location_demand_clusters``.
PICKUP_HOURS = (
    f"SELECT pickup_location_id, hour(pickup_ts) AS hour FROM ({sql.STORED_TRIPS})"
)
