r'''DuckDB SQL stating what the reports return, used to test them.

The input tables are views under their own names. Fact trips (export rows,
repeats kept, with company and all five payment-profile values present,
times parsed, missing areas read as 0) and distinct trips (one row per
trip_id) are common table expressions shared by the statements.

Engine differences are spelled out: weekday numbers add 1 (DuckDB counts
Sunday as 0), division guards zero explicitly, nearest-rank percentiles are
computed with row numbers, and integer results are cast to BIGINT.
'''

# Time text in either accepted shape -> TIMESTAMP, else NULL.
_PARSE = r"""CASE
  WHEN regexp_full_match({c}, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}:\d{{2}} [AP]M')
    THEN try_strptime({c}, '%m/%d/%Y %I:%M:%S %p')
  WHEN regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,6}})?')
    THEN coalesce(try_strptime({c}, '%Y-%m-%dT%H:%M:%S.%f'), try_strptime({c}, '%Y-%m-%dT%H:%M:%S'))
END"""


def _parse(col: str) -> str:
    return _PARSE.format(c=col)


PARSED_TRIPS_CTE = f"""parsed AS (
  SELECT * REPLACE (
    {_parse('trip_start_timestamp')} AS trip_start_timestamp,
    {_parse('trip_end_timestamp')} AS trip_end_timestamp)
  FROM taxi_trips
)"""

FACT_CTE = f"""{PARSED_TRIPS_CTE},
fact AS (
  SELECT * REPLACE (
    coalesce(pickup_community_area, 0) AS pickup_community_area,
    coalesce(dropoff_community_area, 0) AS dropoff_community_area)
  FROM parsed
  WHERE company IS NOT NULL AND fare IS NOT NULL AND tips IS NOT NULL AND tolls IS NOT NULL
    AND extras IS NOT NULL AND payment_type IS NOT NULL
)"""

DISTINCT_CTE = f"""{PARSED_TRIPS_CTE},
trips AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id) AS _copy FROM parsed
  ) WHERE _copy = 1
)"""


def _with(cte: str, body: str) -> str:
    return f"WITH {cte}\n{body}"


TRIP_COUNT_SQL = _with(FACT_CTE, "SELECT CAST(count(*) AS BIGINT) AS trip_count FROM fact")

AVG_FARE_BY_PAYMENT_SQL = """
SELECT payment_type, avg(fare) AS price
FROM (SELECT DISTINCT fare, tips, tolls, extras, payment_type FROM taxi_trips)
GROUP BY payment_type ORDER BY payment_type NULLS FIRST"""

AVG_FARE_BY_PAYMENT_PER_TRIP_SQL = _with(FACT_CTE, """
SELECT payment_type, avg(fare) AS price, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY payment_type ORDER BY payment_type""")

TRIP_STATS_SQL = _with(FACT_CTE, """
SELECT min(fare) AS min_fare, max(fare) AS max_fare, avg(fare) AS avg_fare,
       min(trip_miles) AS min_distance, max(trip_miles) AS max_distance, avg(trip_miles) AS avg_distance,
       min(trip_seconds) AS min_duration, max(trip_seconds) AS max_duration, avg(trip_seconds) AS avg_duration
FROM fact""")

NULL_PROFILE_SQL = _with(FACT_CTE, """
SELECT CAST(count(*) FILTER (WHERE trip_start_timestamp IS NULL) AS BIGINT) AS null_trip_start,
       CAST(count(*) FILTER (WHERE trip_end_timestamp IS NULL) AS BIGINT) AS null_trip_end,
       CAST(count(*) FILTER (WHERE fare IS NULL) AS BIGINT) AS null_fare,
       CAST(count(*) FILTER (WHERE trip_miles IS NULL) AS BIGINT) AS null_distance
FROM fact""")

_FARE_BAND = """CASE WHEN fare < 5 THEN '<$5'
     WHEN fare >= 5 AND fare <= 10 THEN '$5-$10'
     WHEN fare > 10 AND fare <= 20 THEN '$10-$20'
     WHEN fare > 20 AND fare <= 50 THEN '$20-$50'
     ELSE '>$50' END"""

FARE_HISTOGRAM_SQL = f"""
SELECT {_FARE_BAND} AS fare_range, CAST(count(*) AS BIGINT) AS trip_count
FROM (SELECT DISTINCT fare, tips, tolls, extras, payment_type FROM taxi_trips)
GROUP BY 1 ORDER BY 1"""

FARE_HISTOGRAM_PER_TRIP_SQL = _with(FACT_CTE, f"""
SELECT {_FARE_BAND} AS fare_range, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY 1""")

DISTANCE_HISTOGRAM_SQL = _with(FACT_CTE, """
SELECT CASE WHEN trip_miles < 1 THEN '<1 mile'
            WHEN trip_miles >= 1 AND trip_miles <= 5 THEN '1-5 miles'
            WHEN trip_miles > 5 AND trip_miles <= 10 THEN '5-10 miles'
            ELSE '>10 miles' END AS distance_range,
       CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY 1""")

_ANOMALY_COLS = """trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
       pickup_community_area, dropoff_community_area, company, fare, payment_type"""

TOO_FAST_TRIPS_SQL = _with(FACT_CTE, f"""
SELECT {_ANOMALY_COLS} FROM fact WHERE trip_seconds < 60 AND trip_miles > 10""")

TOO_SLOW_TRIPS_SQL = _with(FACT_CTE, f"""
SELECT {_ANOMALY_COLS} FROM fact WHERE trip_seconds > 3600 AND trip_miles < 1""")

OUTLIER_SHARE_SQL = _with(FACT_CTE, """
SELECT too_fast, too_slow, too_fast + too_slow AS outliers, trip_count,
       CASE WHEN trip_count > 0 THEN (too_fast + too_slow) / trip_count END AS outlier_share
FROM (SELECT CAST(count(*) FILTER (WHERE trip_seconds < 60 AND trip_miles > 10) AS BIGINT) AS too_fast,
             CAST(count(*) FILTER (WHERE trip_seconds > 3600 AND trip_miles < 1) AS BIGINT) AS too_slow,
             CAST(count(*) AS BIGINT) AS trip_count FROM fact)""")

COMPANY_ANOMALY_RATES_SQL = _with(FACT_CTE, """
SELECT company, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE trip_seconds < 60 AND trip_miles > 10) AS BIGINT) AS too_fast,
       CAST(count(*) FILTER (WHERE trip_seconds > 3600 AND trip_miles < 1) AS BIGINT) AS too_slow,
       (count(*) FILTER (WHERE trip_seconds < 60 AND trip_miles > 10)
        + count(*) FILTER (WHERE trip_seconds > 3600 AND trip_miles < 1)) / count(*) AS anomaly_share
FROM fact GROUP BY company""")

DAILY_TRIPS_SQL = _with(FACT_CTE, """
SELECT CAST(trip_start_timestamp AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS num_trips
FROM fact
WHERE trip_start_timestamp >= TIMESTAMP '2024-01-01' AND trip_start_timestamp < TIMESTAMP '2024-04-12'
GROUP BY 1 ORDER BY 1""")

DAILY_MOVING_AVERAGE_SQL = _with(FACT_CTE, """
SELECT trip_date, avg(num_trips) OVER (ORDER BY trip_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS avg_num_trips
FROM (SELECT CAST(trip_start_timestamp AS DATE) AS trip_date, count(*) AS num_trips FROM fact
      WHERE trip_start_timestamp >= TIMESTAMP '2024-01-01' AND trip_start_timestamp < TIMESTAMP '2024-04-12'
      GROUP BY 1)
ORDER BY trip_date""")

DEMAND_SPIKE_DAYS_SQL = _with(FACT_CTE, """
SELECT trip_date, num_trips, avg_num_trips, num_trips / avg_num_trips AS ratio
FROM (
  SELECT trip_date, num_trips,
         avg(num_trips) OVER (ORDER BY trip_date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS avg_num_trips
  FROM (SELECT CAST(trip_start_timestamp AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS num_trips FROM fact
        WHERE trip_start_timestamp >= TIMESTAMP '2024-01-01' AND trip_start_timestamp < TIMESTAMP '2025-01-01'
        GROUP BY 1))
WHERE num_trips > 1.2 * avg_num_trips ORDER BY trip_date""")

TRIPS_BY_HOUR_SQL = _with(FACT_CTE, """
SELECT CAST(hour(trip_start_timestamp) AS INTEGER) AS trip_hour, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY 1 NULLS FIRST""")

TRIPS_BY_WEEKDAY_SQL = _with(FACT_CTE, """
SELECT CAST(dayofweek(trip_start_timestamp) + 1 AS INTEGER) AS day_of_week, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY 1 NULLS FIRST""")

WEEKDAY_HOUR_DEMAND_SQL = _with(FACT_CTE, """
SELECT c.day_of_week, c.trip_hour, c.trip_count, c.trip_count / d.days AS avg_per_day
FROM (SELECT CAST(dayofweek(trip_start_timestamp) + 1 AS INTEGER) AS day_of_week,
             CAST(hour(trip_start_timestamp) AS INTEGER) AS trip_hour, CAST(count(*) AS BIGINT) AS trip_count
      FROM fact GROUP BY 1, 2) c
LEFT JOIN (SELECT CAST(dayofweek(trip_start_timestamp) + 1 AS INTEGER) AS day_of_week,
                  count(DISTINCT CAST(trip_start_timestamp AS DATE)) AS days
           FROM fact WHERE trip_start_timestamp IS NOT NULL GROUP BY 1) d
  ON c.day_of_week = d.day_of_week""")

TOP_PICKUP_AREAS_SQL = _with(FACT_CTE, """
SELECT pickup_community_area, CAST(count(*) AS BIGINT) AS trip_count FROM fact
GROUP BY 1 ORDER BY trip_count DESC, pickup_community_area LIMIT 10""")

TOP_DROPOFF_AREAS_SQL = _with(FACT_CTE, """
SELECT dropoff_community_area, CAST(count(*) AS BIGINT) AS trip_count FROM fact
GROUP BY 1 ORDER BY trip_count DESC, dropoff_community_area LIMIT 10""")

PEAK_HOURS_SQL = _with(FACT_CTE, """
SELECT CAST(hour(trip_start_timestamp) AS INTEGER) AS trip_hour, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY trip_count DESC, trip_hour NULLS FIRST LIMIT 10""")

DURATION_BY_HOUR_SQL = _with(FACT_CTE, """
SELECT CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day, avg(trip_seconds) AS avg_duration_seconds,
       avg(trip_seconds) / 60 AS avg_duration_minutes
FROM fact GROUP BY 1 ORDER BY avg_duration_seconds DESC NULLS LAST""")

PEAK_HOTSPOTS_SQL = _with(FACT_CTE, """
SELECT pickup_community_area, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS total_trips
FROM fact WHERE hour(trip_start_timestamp) BETWEEN 12 AND 20
GROUP BY 1, 2 ORDER BY total_trips DESC, pickup_community_area, hour_of_day LIMIT 10""")

DEMAND_BY_AREA_HOUR_SQL = _with(FACT_CTE, """
SELECT CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day, pickup_community_area,
       CAST(count(*) AS BIGINT) AS total_trips
FROM fact GROUP BY 1, 2""")

FLEET_RECOMMENDATION_SQL = _with(FACT_CTE, """,
cells AS (
  SELECT CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day, pickup_community_area,
         CAST(count(*) AS BIGINT) AS total_trips FROM fact GROUP BY 1, 2)
SELECT pickup_community_area, hour_of_day, total_trips,
       CASE WHEN total_trips > (SELECT avg(total_trips) FROM cells) THEN 'Increase fleet'
            WHEN total_trips < 0.8 * (SELECT avg(total_trips) FROM cells) THEN 'Decrease fleet'
            ELSE 'Maintain fleet' END AS fleet_recommendation
FROM cells ORDER BY total_trips DESC""")

FLEET_RECOMMENDATION_BY_WEEKDAY_SQL = _with(FACT_CTE, """,
cells AS (
  SELECT pickup_community_area, CAST(dayofweek(trip_start_timestamp) + 1 AS INTEGER) AS day_of_week,
         CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS total_trips
  FROM fact WHERE trip_start_timestamp IS NOT NULL GROUP BY 1, 2, 3)
SELECT pickup_community_area, day_of_week, hour_of_day, total_trips,
       CASE WHEN total_trips > (SELECT avg(total_trips) FROM cells) THEN 'Increase fleet'
            WHEN total_trips < 0.8 * (SELECT avg(total_trips) FROM cells) THEN 'Decrease fleet'
            ELSE 'Maintain fleet' END AS fleet_recommendation
FROM cells""")

AREA_NET_FLOW_BY_HOUR_SQL = _with(FACT_CTE, """,
sides AS (
  SELECT pickup_community_area AS community_area, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day,
         1 AS dep, 0 AS arr FROM fact WHERE trip_start_timestamp IS NOT NULL
  UNION ALL
  SELECT dropoff_community_area, CAST(hour(trip_end_timestamp) AS INTEGER), 0, 1
  FROM fact WHERE trip_end_timestamp IS NOT NULL)
SELECT community_area, hour_of_day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM sides GROUP BY 1, 2""")

HOLIDAY_DEMAND_UPLIFT_SQL = _with(FACT_CTE, """,
daily AS (
  SELECT CAST(trip_start_timestamp AS DATE) AS d, count(*) AS n FROM fact
  WHERE trip_start_timestamp >= TIMESTAMP '2024-01-01' AND trip_start_timestamp < TIMESTAMP '2025-01-01'
  GROUP BY 1),
cal AS (SELECT CAST(range AS DATE) AS d FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
base AS (
  SELECT dayofweek(cal.d) AS dow, avg(coalesce(daily.n, 0)) AS baseline
  FROM cal LEFT JOIN daily ON cal.d = daily.d
  WHERE cal.d NOT IN (SELECT holiday_date FROM holidays) GROUP BY 1)
SELECT h.holiday_date, h.holiday_name, h.long_weekend, CAST(coalesce(daily.n, 0) AS BIGINT) AS num_trips,
       base.baseline, CASE WHEN base.baseline <> 0 THEN coalesce(daily.n, 0) / base.baseline END AS uplift
FROM holidays h LEFT JOIN daily ON h.holiday_date = daily.d
LEFT JOIN base ON dayofweek(h.holiday_date) = base.dow
ORDER BY h.holiday_date""")

NAMED_PICKUP_AREAS_SQL = _with(FACT_CTE, """
SELECT a.area_id, a.area_name, a.side, CAST(coalesce(c.n, 0) AS BIGINT) AS trip_count,
       coalesce(c.n, 0) / (SELECT count(*) FROM fact) AS pickup_share
FROM community_areas a
LEFT JOIN (SELECT pickup_community_area, count(*) AS n FROM fact GROUP BY 1) c ON a.area_id = c.pickup_community_area
ORDER BY a.area_id""")

AIRPORT_TRIPS_BY_HOUR_SQL = _with(FACT_CTE, """,
ap AS (SELECT area_id FROM community_areas WHERE is_airport)
SELECT CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS all_trips,
       CAST(count(*) FILTER (WHERE pickup_community_area IN (SELECT area_id FROM ap)) AS BIGINT) AS from_airport,
       CAST(count(*) FILTER (WHERE dropoff_community_area IN (SELECT area_id FROM ap)) AS BIGINT) AS to_airport,
       count(*) FILTER (WHERE pickup_community_area IN (SELECT area_id FROM ap)
                           OR dropoff_community_area IN (SELECT area_id FROM ap)) / count(*) AS airport_share
FROM fact GROUP BY 1 ORDER BY 1 NULLS FIRST""")

SPEED_BY_HOUR_SQL = _with(FACT_CTE, """
SELECT CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trip_count,
       avg(trip_miles / (trip_seconds / 3600.0)) AS avg_mph
FROM fact WHERE trip_miles > 0 AND trip_seconds > 0 AND trip_start_timestamp IS NOT NULL
GROUP BY 1 ORDER BY 1""")

OD_MATRIX_SQL = _with(FACT_CTE, """
SELECT pickup_community_area, dropoff_community_area, CAST(count(*) AS BIGINT) AS trips,
       count(*) / (SELECT count(*) FROM fact) AS trip_share
FROM fact GROUP BY 1, 2""")

TOP_ROUTES_BY_VOLUME_SQL = _with(FACT_CTE, """
SELECT pickup_community_area, dropoff_community_area, CAST(count(*) AS BIGINT) AS trips
FROM fact WHERE pickup_community_area <> dropoff_community_area
GROUP BY 1, 2 ORDER BY trips DESC, pickup_community_area, dropoff_community_area LIMIT 10""")

AREA_HOUR_DEMAND_ANOMALIES_SQL = _with(FACT_CTE, """,
obs AS (
  SELECT pickup_community_area, CAST(trip_start_timestamp AS DATE) AS trip_date,
         CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day, count(*) AS trips
  FROM fact
  WHERE pickup_community_area BETWEEN 1 AND 77
    AND trip_start_timestamp >= TIMESTAMP '2024-01-01' AND trip_start_timestamp < TIMESTAMP '2025-01-01'
  GROUP BY 1, 2, 3),
cal AS (SELECT CAST(range AS DATE) AS trip_date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
grid AS (
  SELECT a.a AS pickup_community_area, cal.trip_date, h.h AS hour_of_day, coalesce(obs.trips, 0) AS trips
  FROM range(1, 78) a(a) CROSS JOIN cal CROSS JOIN range(0, 24) h(h)
  LEFT JOIN obs ON obs.pickup_community_area = a.a AND obs.trip_date = cal.trip_date AND obs.hour_of_day = h.h),
stats AS (
  SELECT pickup_community_area, hour_of_day, avg(trips) AS mean_trips, stddev_pop(trips) AS std_trips
  FROM grid GROUP BY 1, 2)
SELECT o.pickup_community_area, o.trip_date, o.hour_of_day, CAST(o.trips AS BIGINT) AS trips,
       s.mean_trips, s.std_trips, (o.trips - s.mean_trips) / s.std_trips AS z_score
FROM obs o JOIN stats s USING (pickup_community_area, hour_of_day)
WHERE s.std_trips > 0 AND (o.trips - s.mean_trips) / s.std_trips > 3""")

_SPM = "CASE WHEN trip_miles <> 0 THEN trip_seconds / trip_miles END"

ROUTE_CONGESTION_SQL = _with(FACT_CTE, f"""
SELECT pickup_community_area, dropoff_community_area, avg({_SPM}) AS avg_duration_per_mile
FROM fact WHERE pickup_community_area <> dropoff_community_area
GROUP BY 1, 2 HAVING count(*) > 1000
ORDER BY avg_duration_per_mile DESC NULLS LAST""")

TOP_CONGESTED_ROUTES_SQL = _with(FACT_CTE, f"""
SELECT pickup_community_area, dropoff_community_area, avg({_SPM}) AS avg_duration_per_mile
FROM fact WHERE pickup_community_area <> dropoff_community_area
GROUP BY 1, 2 HAVING count(*) > 1000
ORDER BY avg_duration_per_mile DESC NULLS LAST, pickup_community_area, dropoff_community_area LIMIT 10""")

SLOW_ROUTES_FROM_ORIGIN_SQL = _with(FACT_CTE, f"""
SELECT * FROM (
  SELECT pickup_community_area, dropoff_community_area, avg({_SPM}) AS avg_duration_per_mile
  FROM fact WHERE pickup_community_area <> dropoff_community_area
  GROUP BY 1, 2 HAVING count(*) > 1000)
WHERE pickup_community_area = 76 AND avg_duration_per_mile > 300
ORDER BY avg_duration_per_mile DESC""")

ROUTE_CONGESTION_PEAK_OFFPEAK_SQL = _with(FACT_CTE, f"""
SELECT pickup_community_area, dropoff_community_area, peak_sec_per_mile, offpeak_sec_per_mile,
       CASE WHEN offpeak_sec_per_mile <> 0 THEN peak_sec_per_mile / offpeak_sec_per_mile END AS peak_ratio
FROM (
  SELECT pickup_community_area, dropoff_community_area,
         avg({_SPM}) FILTER (WHERE hour(trip_start_timestamp) BETWEEN 12 AND 20) AS peak_sec_per_mile,
         avg({_SPM}) FILTER (WHERE hour(trip_start_timestamp) NOT BETWEEN 12 AND 20) AS offpeak_sec_per_mile
  FROM fact WHERE pickup_community_area <> dropoff_community_area
  GROUP BY 1, 2 HAVING count(*) > 1000)""")

ROUTE_DURATION_PERCENTILES_SQL = _with(FACT_CTE, """,
routes AS (
  SELECT pickup_community_area, dropoff_community_area, count(*) AS trips FROM fact
  GROUP BY 1, 2 HAVING count(*) > 1000),
ranked AS (
  SELECT pickup_community_area, dropoff_community_area, trip_seconds,
         row_number() OVER (PARTITION BY pickup_community_area, dropoff_community_area ORDER BY trip_seconds) AS rk,
         count(*) OVER (PARTITION BY pickup_community_area, dropoff_community_area) AS n
  FROM fact WHERE trip_seconds IS NOT NULL)
SELECT r.pickup_community_area, r.dropoff_community_area, CAST(r.trips AS BIGINT) AS trips,
       CAST(max(k.trip_seconds) FILTER (WHERE k.rk = ceil(0.5 * k.n)) AS INTEGER) AS p50_seconds,
       CAST(max(k.trip_seconds) FILTER (WHERE k.rk = ceil(0.9 * k.n)) AS INTEGER) AS p90_seconds
FROM routes r LEFT JOIN ranked k USING (pickup_community_area, dropoff_community_area)
GROUP BY 1, 2, 3""")

AREA_CONGESTION_INDEX_SQL = _with(FACT_CTE, """,
r AS (
  SELECT pickup_community_area, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day,
         trip_seconds / trip_miles AS ratio
  FROM fact WHERE trip_seconds IS NOT NULL AND trip_miles > 0 AND trip_start_timestamp IS NOT NULL)
SELECT c.pickup_community_area, c.hour_of_day, c.m AS avg_duration_per_mile, c.m / a.m AS congestion_index
FROM (SELECT pickup_community_area, hour_of_day, avg(ratio) AS m FROM r GROUP BY 1, 2) c
JOIN (SELECT pickup_community_area, avg(ratio) AS m FROM r GROUP BY 1) a USING (pickup_community_area)""")

TRACT_DEMAND_BY_HOUR_SQL = _with(DISTINCT_CTE, """
SELECT pickup_census_tract, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trips
FROM trips WHERE pickup_census_tract IS NOT NULL AND trip_start_timestamp IS NOT NULL GROUP BY 1, 2""")

GRID_CELL_DEMAND_SQL = _with(DISTINCT_CTE, """
SELECT CAST(floor(pickup_centroid_latitude * 100) AS BIGINT) AS cell_lat,
       CAST(floor(pickup_centroid_longitude * 100) AS BIGINT) AS cell_lon,
       CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trips
FROM trips
WHERE pickup_centroid_latitude IS NOT NULL AND pickup_centroid_longitude IS NOT NULL AND trip_start_timestamp IS NOT NULL
GROUP BY 1, 2, 3""")

DAILY_REVENUE_SQL = _with(DISTINCT_CTE, """
SELECT CAST(trip_start_timestamp AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trips,
       sum(fare) AS fare_sum, sum(tips) AS tips_sum, sum(trip_total) AS total_sum
FROM trips WHERE trip_start_timestamp IS NOT NULL GROUP BY 1""")

TAXI_DAILY_UTILIZATION_SQL = _with(DISTINCT_CTE, """
SELECT taxi_id, CAST(trip_start_timestamp AS DATE) AS trip_date, CAST(count(*) AS BIGINT) AS trips,
       CAST(coalesce(sum(trip_seconds), 0) AS BIGINT) AS busy_seconds,
       coalesce(sum(trip_miles), 0.0) AS miles, coalesce(sum(trip_total), 0.0) AS revenue
FROM trips WHERE taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL GROUP BY 1, 2""")

ACTIVE_TAXIS_BY_HOUR_SQL = _with(DISTINCT_CTE, """
SELECT CAST(trip_start_timestamp AS DATE) AS trip_date, CAST(hour(trip_start_timestamp) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS trips, CAST(count(DISTINCT taxi_id) AS BIGINT) AS active_taxis
FROM trips WHERE trip_start_timestamp IS NOT NULL GROUP BY 1, 2""")

TAXI_SHIFTS_SQL = _with(DISTINCT_CTE, """,
seq AS (
  SELECT taxi_id, trip_id, trip_start_timestamp AS s, trip_total,
         trip_start_timestamp + to_seconds(coalesce(trip_seconds, 0)) AS f
  FROM trips WHERE taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL),
flagged AS (
  SELECT *, CASE WHEN lag(f) OVER w IS NULL OR s > lag(f) OVER w + INTERVAL 4 HOUR THEN 1 ELSE 0 END AS opens
  FROM seq WINDOW w AS (PARTITION BY taxi_id ORDER BY s, trip_id)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY taxi_id ORDER BY s, trip_id ROWS UNBOUNDED PRECEDING) AS shift_no
  FROM flagged)
SELECT taxi_id, min(s) AS shift_start, max(f) AS shift_end, CAST(count(*) AS BIGINT) AS trips,
       coalesce(sum(trip_total), 0.0) AS revenue
FROM numbered GROUP BY taxi_id, shift_no""")

DEADHEAD_FLOWS_SQL = _with(DISTINCT_CTE, """,
seq AS (
  SELECT taxi_id, trip_id, trip_start_timestamp AS s, pickup_community_area AS pu,
         lag(dropoff_community_area) OVER w AS prev_do,
         lag(trip_start_timestamp + to_seconds(coalesce(trip_seconds, 0))) OVER w AS prev_f
  FROM trips WHERE taxi_id IS NOT NULL AND trip_start_timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY taxi_id ORDER BY trip_start_timestamp, trip_id)),
moves AS (
  SELECT prev_do AS from_area, pu AS to_area, epoch(s) - epoch(prev_f) AS gap FROM seq
  WHERE prev_do IS NOT NULL AND pu IS NOT NULL AND epoch(s) - epoch(prev_f) BETWEEN 0 AND 7200)
SELECT from_area, to_area, CAST(count(*) AS BIGINT) AS moves, avg(gap) / 60.0 AS avg_gap_minutes
FROM moves GROUP BY 1, 2""")

DEDUPE_RAW_TRIPS_SQL = """
SELECT * EXCLUDE (_copy) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id) AS _copy,
         CAST(count(*) OVER (PARTITION BY trip_id) AS BIGINT) AS copies
  FROM taxi_trips) WHERE _copy = 1"""

CLEAN_RAW_TRIPS_SQL = _with(PARSED_TRIPS_CTE, """
SELECT trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, pickup_community_area,
       dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company,
       pickup_centroid_latitude, pickup_centroid_longitude, pickup_centroid_location,
       dropoff_centroid_latitude, dropoff_centroid_longitude, dropoff_centroid_location
FROM parsed""")

FORMAT_TRIP_TIMESTAMPS_SQL = _with(FACT_CTE, """
SELECT trip_start_timestamp, trip_end_timestamp,
       strftime(trip_start_timestamp, '%m/%d/%Y %I:%M:%S %p') AS formatted_timestamp,
       strftime(trip_end_timestamp, '%m/%d/%Y %I:%M:%S %p') AS formatted_end_timestamp
FROM fact""")

TRIP_DETAILS_SQL = _with(FACT_CTE, """
SELECT trip_start_timestamp, trip_end_timestamp, trip_miles, company, fare, tips, tolls, extras, payment_type
FROM fact""")

BUILD_TRIP_WAREHOUSE_SQL = _with(FACT_CTE, """
SELECT trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, company, fare, tips, tolls, extras,
       payment_type, pickup_community_area, dropoff_community_area, pickup_centroid_latitude,
       pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude
FROM fact""")

WRITE_TRIPS_BY_MONTH_SQL = _with(FACT_CTE, """
SELECT strftime(trip_start_timestamp, '%Y-%m') AS trip_month, CAST(count(*) AS BIGINT) AS trip_count
FROM fact GROUP BY 1 ORDER BY 1 NULLS FIRST""")


HEAVY_ROUTE_SPEED_BY_HOUR_SQL = _with(FACT_CTE, """,
routes AS (
  SELECT pickup_community_area, dropoff_community_area, CAST(count(*) AS BIGINT) AS route_trips
  FROM fact WHERE pickup_community_area <> dropoff_community_area
  GROUP BY 1, 2 HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact))
SELECT f.pickup_community_area, f.dropoff_community_area, CAST(hour(f.trip_start_timestamp) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS trips, avg(f.trip_miles / (f.trip_seconds / 3600.0)) AS avg_mph, r.route_trips
FROM fact f JOIN routes r USING (pickup_community_area, dropoff_community_area)
WHERE f.trip_miles > 0 AND f.trip_seconds > 0 AND f.trip_start_timestamp IS NOT NULL
GROUP BY f.pickup_community_area, f.dropoff_community_area, 3, r.route_trips""")

WEEKLY_DEMAND_TREND_SQL = _with(FACT_CTE, """
SELECT week_start, trips, fare_sum, trips / lag(trips) OVER (ORDER BY week_start) - 1 AS trip_growth
FROM (SELECT CAST(date_trunc('week', trip_start_timestamp) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS trips,
             sum(fare) AS fare_sum
      FROM fact WHERE trip_start_timestamp IS NOT NULL GROUP BY 1)
ORDER BY week_start""")

PAYMENT_MIX_BY_AREA_SQL = _with(FACT_CTE, """
SELECT pickup_community_area, payment_key, trips,
       trips / sum(trips) OVER (PARTITION BY pickup_community_area) AS area_share
FROM (SELECT pickup_community_area, lower(trim(payment_type)) AS payment_key, CAST(count(*) AS BIGINT) AS trips
      FROM fact GROUP BY 1, 2)""")

# --- API feed -------------------------------------------------------------------

_J = "CASE WHEN json_valid(body) THEN json_extract_string(body, '$.{k}') END"


def _jfield(name: str, sql_type: str | None) -> str:
    value = _J.format(k=name)
    if name in ("trip_start_timestamp", "trip_end_timestamp"):
        return f"{_parse(value)} AS {name}"
    if sql_type is None:
        return f"{value} AS {name}"
    return f"TRY_CAST({value} AS {sql_type}) AS {name}"


_API_FIELDS = [
    ("trip_id", None), ("taxi_id", None), ("trip_start_timestamp", None), ("trip_end_timestamp", None),
    ("trip_seconds", "INTEGER"), ("trip_miles", "DOUBLE"), ("pickup_census_tract", "BIGINT"),
    ("dropoff_census_tract", "BIGINT"), ("pickup_community_area", "INTEGER"), ("dropoff_community_area", "INTEGER"),
    ("fare", "DOUBLE"), ("tips", "DOUBLE"), ("tolls", "DOUBLE"), ("extras", "DOUBLE"), ("trip_total", "DOUBLE"),
    ("payment_type", None), ("company", None), ("pickup_centroid_latitude", "DOUBLE"),
    ("pickup_centroid_longitude", "DOUBLE"), ("dropoff_centroid_latitude", "DOUBLE"), ("dropoff_centroid_longitude", "DOUBLE"),
]

_VALID_BODY = "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"

TYPED_FEED_CTE = f"""typed AS (
  SELECT feed_seq, CAST(fetched_at AS TIMESTAMP) AS fetched_at,
         {", ".join(_jfield(n, t) for n, t in _API_FIELDS)}
  FROM trip_feed WHERE {_VALID_BODY}
)"""

INGEST_API_TRIPS_SQL = _with(TYPED_FEED_CTE, "SELECT * FROM typed")

API_RECORD_REJECTS_SQL = f"""
SELECT feed_seq, page_offset, body FROM trip_feed WHERE NOT {_VALID_BODY}"""

_STREAM_COLS = """feed_seq, fetched_at, trip_id, taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds,
       trip_miles, pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total,
       payment_type, company"""

STREAM_FEED_INGEST_SQL = _with(TYPED_FEED_CTE, f"SELECT {_STREAM_COLS} FROM typed")

STREAM_LATE_RECORDS_SQL = _with(TYPED_FEED_CTE, """
SELECT feed_seq, trip_id, trip_start_timestamp, fetched_at,
       (epoch_us(fetched_at) - epoch_us(trip_start_timestamp)) / 3600000000.0 AS lateness_hours
FROM typed
WHERE trip_start_timestamp IS NOT NULL
  AND epoch_us(fetched_at) - epoch_us(trip_start_timestamp) > CAST(604800000000 AS BIGINT)""")

STREAM_FEED_LATEST_SQL = _with(TYPED_FEED_CTE, """
SELECT trip_id, feed_seq, fetched_at, versions, trip_start_timestamp, pickup_community_area,
       dropoff_community_area, fare, tips, trip_total, payment_type, company
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY fetched_at DESC, feed_seq DESC) AS rk,
         count(*) OVER (PARTITION BY trip_id) AS versions
  FROM typed)
WHERE rk = 1""")

STREAM_HOURLY_AREA_PICKUPS_SQL = _with(TYPED_FEED_CTE, """
SELECT date_trunc('hour', trip_start_timestamp) AS window_start, pickup_community_area,
       CAST(count(*) AS BIGINT) AS trips
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY feed_seq) AS rk FROM typed
  WHERE trip_start_timestamp IS NOT NULL
    AND epoch_us(fetched_at) - epoch_us(trip_start_timestamp) <= CAST(604800000000 AS BIGINT))
WHERE rk = 1
GROUP BY 1, 2""")

_LATEST_FEED = """latest AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY fetched_at DESC, feed_seq DESC) AS rk FROM typed)
  WHERE rk = 1)"""

_STORE_COLS = """taxi_id, trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles,
       pickup_community_area, dropoff_community_area, fare, tips, tolls, extras, trip_total, payment_type, company"""

MERGE_FEED_CORRECTIONS_SQL = _with(f"{DISTINCT_CTE},\n{TYPED_FEED_CTE},\n{_LATEST_FEED}", f"""
SELECT trip_id, 'feed' AS source, feed_seq, {_STORE_COLS} FROM latest
UNION ALL
SELECT trip_id, 'export' AS source, CAST(NULL AS BIGINT) AS feed_seq, {_STORE_COLS}
FROM trips WHERE trip_id NOT IN (SELECT trip_id FROM latest)""")

BUILD_WAREHOUSE_FROM_API_SQL = _with(f"{TYPED_FEED_CTE},\n{_LATEST_FEED}", """
SELECT trip_start_timestamp, trip_end_timestamp, trip_seconds, trip_miles, company, fare, tips, tolls, extras,
       payment_type, coalesce(pickup_community_area, 0) AS pickup_community_area,
       coalesce(dropoff_community_area, 0) AS dropoff_community_area, pickup_centroid_latitude,
       pickup_centroid_longitude, dropoff_centroid_latitude, dropoff_centroid_longitude
FROM latest
WHERE company IS NOT NULL AND fare IS NOT NULL AND tips IS NOT NULL AND tolls IS NOT NULL
  AND extras IS NOT NULL AND payment_type IS NOT NULL""")

# --- quality ----------------------------------------------------------------------

_RULES_CTE = f"""{PARSED_TRIPS_CTE.replace("parsed AS", "parsed_raw AS")},
raw_trips AS (
  SELECT r.* , p.trip_start_timestamp AS s, p.trip_end_timestamp AS e
  FROM (SELECT DISTINCT * FROM taxi_trips) r
  JOIN (SELECT DISTINCT trip_id, trip_start_timestamp, trip_end_timestamp FROM parsed_raw) p USING (trip_id)),
checks AS (
  SELECT t.trip_id, rule FROM raw_trips t,
  LATERAL (SELECT unnest([
    CASE WHEN t.trip_start_timestamp IS NULL THEN 'start_missing' END,
    CASE WHEN t.trip_start_timestamp IS NOT NULL AND t.s IS NULL THEN 'start_unparseable' END,
    CASE WHEN t.trip_end_timestamp IS NOT NULL AND t.e IS NULL THEN 'end_unparseable' END,
    CASE WHEN t.e < t.s THEN 'end_before_start' END,
    CASE WHEN abs(epoch(t.e) - epoch(t.s) - t.trip_seconds) > 900 THEN 'duration_mismatch' END,
    CASE WHEN t.fare < 0 OR t.tips < 0 OR t.tolls < 0 OR t.extras < 0 THEN 'negative_money' END,
    CASE WHEN abs(t.trip_total - t.fare - t.tips - t.tolls - t.extras) > 0.01 THEN 'total_mismatch' END,
    CASE WHEN (t.pickup_community_area IS NOT NULL AND t.pickup_community_area NOT IN (SELECT area_id FROM community_areas))
           OR (t.dropoff_community_area IS NOT NULL AND t.dropoff_community_area NOT IN (SELECT area_id FROM community_areas))
         THEN 'area_unknown' END,
    CASE WHEN (t.pickup_census_tract IS NOT NULL AND (t.pickup_community_area IS NULL
               OR coalesce((SELECT c.area_id FROM census_tracts c WHERE c.tract_id = t.pickup_census_tract), -1) <> t.pickup_community_area))
           OR (t.dropoff_census_tract IS NOT NULL AND (t.dropoff_community_area IS NULL
               OR coalesce((SELECT c.area_id FROM census_tracts c WHERE c.tract_id = t.dropoff_census_tract), -1) <> t.dropoff_community_area))
         THEN 'tract_area_mismatch' END]) AS rule)
  WHERE rule IS NOT NULL)"""

VALIDATE_RAW_TRIPS_SQL = _with(_RULES_CTE, "SELECT trip_id, rule FROM checks")

QUALITY_RULE_SUMMARY_SQL = _with(_RULES_CTE, """
SELECT rule, CAST(count(DISTINCT trip_id) AS BIGINT) AS violations,
       count(DISTINCT trip_id) / (SELECT count(DISTINCT trip_id) FROM taxi_trips) AS share
FROM checks GROUP BY rule ORDER BY rule""")

FARE_PER_MILE_OUTLIERS_SQL = _with(DISTINCT_CTE, """,
elig AS (
  SELECT trip_id, fare, trip_miles, fare / trip_miles AS fare_per_mile, company, payment_type
  FROM trips WHERE fare IS NOT NULL AND trip_miles >= 0.5),
ranked AS (SELECT fare_per_mile, row_number() OVER (ORDER BY fare_per_mile) AS rk, count(*) OVER () AS n FROM elig),
q AS (
  SELECT max(fare_per_mile) FILTER (WHERE rk = ceil(0.25 * n)) AS q1,
         max(fare_per_mile) FILTER (WHERE rk = ceil(0.75 * n)) AS q3 FROM ranked)
SELECT e.trip_id, e.fare, e.trip_miles, e.fare_per_mile, e.company, e.payment_type
FROM elig e, q
WHERE e.fare_per_mile < q.q1 - 3 * (q.q3 - q.q1) OR e.fare_per_mile > q.q3 + 3 * (q.q3 - q.q1)""")

TIP_RATE_BY_PAYMENT_SQL = _with(DISTINCT_CTE, """
SELECT lower(trim(payment_type)) AS payment_key, CAST(count(*) AS BIGINT) AS trips,
       avg(CASE WHEN tips > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share, avg(tips / fare) AS avg_tip_rate
FROM trips WHERE payment_type IS NOT NULL AND fare > 0 AND tips IS NOT NULL GROUP BY 1""")

_RAW_NAMES = (
    "trip_id taxi_id trip_start_timestamp trip_end_timestamp trip_seconds trip_miles pickup_census_tract "
    "dropoff_census_tract pickup_community_area dropoff_community_area fare tips tolls extras trip_total "
    "payment_type company pickup_centroid_latitude pickup_centroid_longitude pickup_centroid_location "
    "dropoff_centroid_latitude dropoff_centroid_longitude dropoff_centroid_location"
).split()

COLUMN_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_count "
    f"FROM taxi_trips"
    for c in _RAW_NAMES
)

REFERENCE_SQL = {
    name[: -len("_SQL")].lower(): sql
    for name, sql in list(globals().items())
    if name.endswith("_SQL") and isinstance(sql, str)
}
