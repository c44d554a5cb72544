"""Reference SQL for the jobs in ``plans.jobs``, written for DuckDB.

Each constant states in plain SQL what a job returns, over the input tables registered
as views under their own names (``yellow_trips``, ``green_trips``, ``fhv_trips``,
``load_requests``, ``remote_files``, ``run_log``). The tests run both and compare the
rows. Gold is spelled out once, as a window over the filtered, cut rows.
"""

from __future__ import annotations

# Raw rows of the two taxi fleets under common names, with their batch from the path.
_TAXI_RAW = """
taxi_raw AS (
  SELECT 'yellow' AS fleet, VendorID, passenger_count, total_amount,
         tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d, source_file
  FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, passenger_count, total_amount,
         lpep_pickup_datetime, lpep_dropoff_datetime, source_file
  FROM green_trips
),
taxi_cut AS (
  SELECT fleet, source_file,
         CAST(regexp_extract(source_file, '^[^/]+/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER) AS batch_year,
         CAST(regexp_extract(source_file, '^[^/]+/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER) AS batch_month,
         CAST(VendorID AS BIGINT) AS vendor_id,
         CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(total_amount AS DOUBLE) AS total_amount,
         date_trunc('second', p) AS pickup_datetime,
         date_trunc('second', d) AS dropoff_datetime
  FROM taxi_raw
)"""

# Gold of the default load: batches 2023-01..05, pickups in [2023-01-01, 2023-06-01),
# one row per key from the latest batch, then the highest amount, then most passengers.
GOLD_CTE = (
    "WITH"
    + _TAXI_RAW
    + """,
gold_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY fleet, vendor_id, pickup_datetime, dropoff_datetime
    ORDER BY batch_year DESC, batch_month DESC,
             total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn
  FROM taxi_cut
  WHERE batch_year = 2023 AND batch_month BETWEEN 1 AND 5
    AND pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-06-01'
),
gold AS (
  SELECT fleet, vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
         '2023-07-01 06:00:00' AS dt_update_table_utc
  FROM gold_ranked WHERE rn = 1
)
"""
)


def _mean_cents(x: str) -> str:
    """Mean over exact cents, rounded half away from zero, as SQL text."""
    return f"ROUND(SUM(CAST(ROUND({x} * 100) AS BIGINT)) / NULLIF(COUNT({x}), 0)) / 100"


MONTHLY_AVG_AMOUNT = (
    GOLD_CTE
    + f"""
SELECT CAST(month(pickup_datetime) AS BIGINT) AS pickup_month,
       CAST({_mean_cents('total_amount')} AS DOUBLE) AS avg_total_amount
FROM gold WHERE fleet = 'yellow'
GROUP BY 1 ORDER BY 1
"""
)

HOURLY_AVG_PASSENGERS = (
    GOLD_CTE
    + f"""
SELECT CAST(hour(pickup_datetime) AS BIGINT) AS pickup_hour,
       CAST({_mean_cents('passenger_count')} AS DOUBLE) AS avg_passengers
FROM gold WHERE fleet IN ('yellow', 'green') AND month(pickup_datetime) = 5
GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1
"""
)

MONTHLY_TRIP_VOLUME = (
    GOLD_CTE
    + """
SELECT CAST(year(pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(COUNT(*) AS BIGINT) AS trip_count
FROM gold WHERE fleet = 'yellow' GROUP BY 1, 2 ORDER BY 1, 2
"""
)

TOP_TRIPS_BY_AMOUNT = (
    GOLD_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, pickup_datetime NULLS LAST,
            dropoff_datetime NULLS LAST, passenger_count NULLS LAST) AS INTEGER) AS position,
       pickup_datetime, dropoff_datetime, passenger_count, total_amount
FROM gold WHERE fleet = 'yellow'
ORDER BY position LIMIT 10
"""
)

ORDER_BY_CALENDAR = (
    "WITH monthly AS ("
    + MONTHLY_TRIP_VOLUME.replace("ORDER BY 1, 2", "")
    + """)
SELECT CAST(row_number() OVER (ORDER BY pickup_year, pickup_month) AS INTEGER) AS position,
       pickup_year, pickup_month, trip_count
FROM monthly
"""
)

ORDER_BY_METRIC = (
    "WITH hourly AS ("
    + HOURLY_AVG_PASSENGERS.replace("ORDER BY 2 DESC NULLS LAST, 1", "")
    + """)
SELECT CAST(row_number() OVER (ORDER BY avg_passengers DESC NULLS LAST, pickup_hour) AS INTEGER) AS position,
       pickup_hour, avg_passengers
FROM hourly
"""
)

PEAK_PASSENGER_HOUR = (
    "WITH ranked AS ("
    + ORDER_BY_METRIC
    + """)
SELECT pickup_hour, avg_passengers,
       lpad(CAST(pickup_hour AS VARCHAR), 2, '0') || ':00-' ||
       lpad(CAST((pickup_hour + 1) % 24 AS VARCHAR), 2, '0') || ':00' AS hour_label
FROM ranked WHERE position = 1
"""
)

MONTHLY_AVG_AMOUNT_BY_FLEET = (
    GOLD_CTE
    + f"""
SELECT fleet, CAST(year(pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(COUNT(total_amount) AS BIGINT) AS amount_count,
       CAST({_mean_cents('total_amount')} AS DOUBLE) AS avg_total_amount
FROM gold GROUP BY 1, 2, 3
"""
)

HOURLY_TRIP_VOLUME = (
    GOLD_CTE
    + """
SELECT fleet, CAST(pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(pickup_datetime) AS BIGINT) AS pickup_hour,
       CAST(COUNT(*) AS BIGINT) AS trip_count,
       CAST(COUNT(passenger_count) AS BIGINT) AS passenger_trips,
       CAST(COALESCE(SUM(passenger_count), 0) AS DOUBLE) AS passengers
FROM gold GROUP BY 1, 2, 3
"""
)

TOP_TRIPS_PER_MONTH = (
    GOLD_CTE
    + """,
ranked AS (
  SELECT fleet, CAST(year(pickup_datetime) AS BIGINT) AS pickup_year,
         CAST(month(pickup_datetime) AS BIGINT) AS pickup_month,
         CAST(row_number() OVER (
           PARTITION BY fleet, year(pickup_datetime), month(pickup_datetime)
           ORDER BY total_amount DESC NULLS LAST, pickup_datetime NULLS LAST, dropoff_datetime NULLS LAST,
                    passenger_count NULLS LAST, vendor_id NULLS LAST) AS INTEGER) AS position,
         vendor_id, pickup_datetime, dropoff_datetime, passenger_count, total_amount
  FROM gold
)
SELECT * FROM ranked WHERE position <= 10
"""
)

UNION_FLEETS = GOLD_CTE + "SELECT * FROM gold WHERE fleet IN ('yellow', 'green')\n"

FILTER_MONTH_OF_YEAR = GOLD_CTE + "SELECT * FROM gold WHERE fleet IN ('yellow', 'green') AND month(pickup_datetime) = 5\n"

CHECK_NOT_NULL = (
    GOLD_CTE
    + """
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       (column_name = 'passenger_count' OR null_count = 0) AS passed
FROM (
  SELECT 'pickup_datetime' AS column_name, COUNT(*) FILTER (WHERE pickup_datetime IS NULL) AS null_count FROM gold
  UNION ALL SELECT 'dropoff_datetime', COUNT(*) FILTER (WHERE dropoff_datetime IS NULL) FROM gold
  UNION ALL SELECT 'total_amount', COUNT(*) FILTER (WHERE total_amount IS NULL) FROM gold
  UNION ALL SELECT 'passenger_count', COUNT(*) FILTER (WHERE passenger_count IS NULL) FROM gold
) t
"""
)

GOLD_KEY_AUDIT = (
    GOLD_CTE
    + """
SELECT fleet, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime)) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) - COUNT(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime)) AS BIGINT) AS repeated_keys,
       CAST(COUNT(*) FILTER (WHERE vendor_id IS NULL OR dropoff_datetime IS NULL) AS BIGINT) AS null_key_rows,
       COUNT(*) = COUNT(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime)) AS passed
FROM gold GROUP BY fleet
"""
)

PROJECT_GOLD = """
SELECT CAST(VendorID AS BIGINT) AS vendor_id, passenger_count, total_amount,
       date_trunc('second', tpep_pickup_datetime) AS pickup_datetime,
       date_trunc('second', tpep_dropoff_datetime) AS dropoff_datetime
FROM yellow_trips
"""

STAMP_UPDATE = f"SELECT *, '2023-07-02 03:04:05' AS dt_update_table_utc FROM ({PROJECT_GOLD}) t\n"

STAMP_INGESTION = "SELECT *, '2023-07-01 12:34:56' AS dt_ingestion_utc FROM green_trips\n"

FILTER_PICKUP_RANGE = (
    f"SELECT * FROM ({PROJECT_GOLD}) t\n"
    "WHERE pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-06-01'\n"
)

FORMAT_TIMESTAMP = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_text,
       strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_text
FROM yellow_trips
"""

DATE_PARTS = """
SELECT CAST(year(tpep_pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(hour(tpep_pickup_datetime) AS BIGINT) AS pickup_hour
FROM yellow_trips
"""

ROUND_HALF_UP = """
SELECT total_amount,
       CAST(ROUND(CAST(total_amount * 0.5 AS DECIMAL(18, 3)), 2) AS DOUBLE) AS rounded
FROM yellow_trips
"""

DEDUP_TRIPS = (
    "WITH"
    + _TAXI_RAW
    + """
SELECT vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime, batch_year, batch_month
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime
    ORDER BY batch_year DESC, batch_month DESC,
             total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn
  FROM taxi_cut WHERE fleet = 'yellow'
) t WHERE rn = 1
"""
)

QUARANTINE_OUT_OF_RANGE = (
    "WITH"
    + _TAXI_RAW
    + """
SELECT fleet, source_file, vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
       CASE WHEN pickup_datetime IS NULL THEN 'null_pickup'
            WHEN pickup_datetime < TIMESTAMP '2023-01-01' THEN 'before_range'
            ELSE 'after_range' END AS reason
FROM taxi_cut
WHERE batch_year = 2023 AND batch_month BETWEEN 1 AND 5
  AND NOT COALESCE(pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-06-01', FALSE)
"""
)

LATE_ROWS_BY_BATCH = (
    "WITH"
    + _TAXI_RAW
    + """
SELECT fleet, source_file, CAST(year(pickup_datetime) AS BIGINT) AS pickup_year,
       CAST(month(pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(COUNT(*) AS BIGINT) AS late_rows,
       (year(pickup_datetime) * 100 + month(pickup_datetime)) BETWEEN 202301 AND 202305 AS in_gold_range
FROM taxi_cut
WHERE pickup_datetime IS NOT NULL
  AND (year(pickup_datetime) <> batch_year OR month(pickup_datetime) <> batch_month)
GROUP BY 1, 2, 3, 4, 6
"""
)

BATCH_QUALITY_PROFILE = """
WITH raw AS (
  SELECT 'yellow' AS fleet, source_file, tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d,
         total_amount, passenger_count FROM yellow_trips
  UNION ALL
  SELECT 'green', source_file, lpep_pickup_datetime, lpep_dropoff_datetime,
         total_amount, passenger_count FROM green_trips
),
distinct_rows AS (
  SELECT 'yellow' AS fleet, source_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM yellow_trips) GROUP BY 2
  UNION ALL
  SELECT 'green', source_file, COUNT(*) FROM (SELECT DISTINCT * FROM green_trips) GROUP BY 2
),
counts AS (
  SELECT fleet, source_file, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE p IS NULL) AS null_pickup,
    COUNT(*) FILTER (WHERE d IS NULL) AS null_dropoff,
    COUNT(*) FILTER (WHERE total_amount IS NULL) AS null_amount,
    COUNT(*) FILTER (WHERE passenger_count IS NULL) AS null_passengers,
    COUNT(*) FILTER (WHERE total_amount < 0) AS negative_amount,
    COUNT(*) FILTER (WHERE passenger_count = 0) AS zero_passengers,
    COUNT(*) FILTER (WHERE p IS NOT NULL AND strftime(p, '%Y/%m') <> substr(source_file, length(fleet) + 2, 7)) AS out_of_month,
    COUNT(*) FILTER (WHERE p IS NOT NULL AND d IS NOT NULL AND d < p) AS reversed
  FROM raw GROUP BY 1, 2
)
SELECT c.fleet, c.source_file, CAST(rows AS BIGINT) AS rows, CAST(null_pickup AS BIGINT) AS null_pickup,
       CAST(null_dropoff AS BIGINT) AS null_dropoff, CAST(null_amount AS BIGINT) AS null_amount,
       CAST(null_passengers AS BIGINT) AS null_passengers, CAST(negative_amount AS BIGINT) AS negative_amount,
       CAST(zero_passengers AS BIGINT) AS zero_passengers, CAST(out_of_month AS BIGINT) AS out_of_month,
       CAST(reversed AS BIGINT) AS reversed, CAST(rows - n AS BIGINT) AS repeated
FROM counts c JOIN distinct_rows r ON c.fleet = r.fleet AND c.source_file = r.source_file
"""

TRIP_KEY_CONFLICTS = (
    "WITH"
    + _TAXI_RAW
    + """,
rows AS (
  SELECT * FROM taxi_cut
  WHERE batch_year = 2023 AND batch_month BETWEEN 1 AND 5
    AND pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-06-01'
)
SELECT fleet, vendor_id, pickup_datetime, dropoff_datetime,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT (passenger_count, total_amount)) AS BIGINT) AS versions,
       CAST(COUNT(DISTINCT source_file) AS BIGINT) AS batches,
       MIN(total_amount) AS min_amount, MAX(total_amount) AS max_amount
FROM rows GROUP BY 1, 2, 3, 4
HAVING COUNT(DISTINCT (passenger_count, total_amount)) > 1
"""
)

CROSS_BATCH_RESENDS = (
    "WITH"
    + _TAXI_RAW
    + """,
keyed AS (
  SELECT DISTINCT fleet, vendor_id, pickup_datetime, dropoff_datetime,
         printf('%04d-%02d', batch_year, batch_month) AS batch, passenger_count, total_amount
  FROM taxi_cut
),
sets AS (
  SELECT fleet, vendor_id, pickup_datetime, dropoff_datetime, batch,
         list_sort(list((passenger_count, total_amount))) AS versions
  FROM keyed GROUP BY ALL
)
SELECT a.fleet, a.batch AS earlier_batch, b.batch AS later_batch,
       CAST(COUNT(*) AS BIGINT) AS shared_keys,
       CAST(COUNT(*) FILTER (WHERE a.versions <> b.versions) AS BIGINT) AS changed_keys
FROM sets a JOIN sets b
  ON a.fleet = b.fleet AND a.vendor_id IS NOT DISTINCT FROM b.vendor_id
 AND a.pickup_datetime IS NOT DISTINCT FROM b.pickup_datetime
 AND a.dropoff_datetime IS NOT DISTINCT FROM b.dropoff_datetime
 AND a.batch < b.batch
GROUP BY 1, 2, 3
"""
)

# Request lists: split on commas, trim, drop empty items, keep first occurrences.
_CLEAN = "list_filter(list_transform(string_split(COALESCE({c}, ''), ','), lambda x: trim(x)), lambda x: x <> '')"

VALIDATE_RUN_PARAMETERS = f"""
WITH parsed AS (
  SELECT request_id, stage, base_url,
         {_CLEAN.format(c='types_text')} AS f,
         {_CLEAN.format(c='years_text')} AS y,
         {_CLEAN.format(c='months_text')} AS m
  FROM load_requests
),
checked AS (
  SELECT *,
    len(f) > 0 AND len(y) > 0 AND len(m) > 0
    AND list_bool_and(list_transform(y, lambda x: regexp_full_match(x, '[0-9]{{4}}')))
    AND list_bool_and(list_transform(m, lambda x: regexp_full_match(x, '[0-9]+')
                                      AND COALESCE(TRY_CAST(x AS INTEGER) BETWEEN 1 AND 12, FALSE))) AS valid
  FROM parsed
)
SELECT request_id, stage, valid,
  CASE WHEN valid THEN list_filter(f, lambda x, i: list_position(f, x) = i) END AS fleets,
  CASE WHEN valid THEN list_filter(list_transform(y, lambda x: CAST(x AS INTEGER)),
                                   lambda x, i: list_position(list_transform(y, lambda x: CAST(x AS INTEGER)), x) = i) END AS years,
  CASE WHEN valid THEN list_filter(list_transform(m, lambda x: CAST(x AS INTEGER)),
                                   lambda x, i: list_position(list_transform(m, lambda x: CAST(x AS INTEGER)), x) = i) END AS months,
  CASE WHEN base_url IS NULL OR trim(base_url) = '' THEN 'https://trip-files.example.org/trip-data/'
       ELSE base_url END AS base_url
FROM checked
"""

SOURCE_MANIFEST = f"""
WITH v AS ({VALIDATE_RUN_PARAMETERS}),
f AS (SELECT request_id, base_url, years, months, fleets,
             unnest(generate_series(1, len(fleets))) AS fi FROM v WHERE valid),
y AS (SELECT *, unnest(generate_series(1, len(years))) AS yi FROM f),
m AS (SELECT *, unnest(generate_series(1, len(months))) AS mi FROM y),
b AS (
  SELECT request_id, base_url,
         CAST(((fi - 1) * len(years) + (yi - 1)) * len(months) + mi AS INTEGER) AS batch_seq,
         fleets[fi] AS fleet, CAST(years[yi] AS INTEGER) AS batch_year, CAST(months[mi] AS INTEGER) AS batch_month
  FROM m
)
SELECT request_id, batch_seq, fleet, batch_year, batch_month,
       fleet || '_tripdata_' || batch_year || '-' || lpad(CAST(batch_month AS VARCHAR), 2, '0') || '.parquet' AS file_name,
       base_url || fleet || '_tripdata_' || batch_year || '-' || lpad(CAST(batch_month AS VARCHAR), 2, '0') || '.parquet' AS url,
       fleet || '/' || batch_year || '/' || lpad(CAST(batch_month AS VARCHAR), 2, '0') || '/' ||
       fleet || '_tripdata_' || batch_year || '-' || lpad(CAST(batch_month AS VARCHAR), 2, '0') || '.parquet' AS raw_path
FROM b
"""

SOURCE_PROBE = f"""
WITH mf AS ({SOURCE_MANIFEST})
SELECT mf.request_id, mf.batch_seq, mf.url,
       r.url IS NOT NULL AS available,
       r.url IS NOT NULL AND r.redirect_url IS NULL AS available_no_redirect,
       CASE WHEN r.url IS NOT NULL THEN COALESCE(r.redirect_url, r.url) END AS fetch_url,
       r.size_bytes
FROM mf LEFT JOIN remote_files r ON mf.url = r.url
"""

RESUME_AFTER_STOP = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY stage, fleet, batch_year, batch_month
                               ORDER BY started_at DESC, attempt_id DESC) AS rn,
         COUNT(*) OVER (PARTITION BY stage, fleet, batch_year, batch_month) AS attempts
  FROM run_log
)
SELECT stage, fleet, batch_year, batch_month, status AS last_status, attempt_id AS last_attempt_id,
       request_id AS last_request_id, CAST(attempts AS BIGINT) AS attempts
FROM ranked WHERE rn = 1 AND status <> 'success'
"""

SCAN_RAW_BATCH = "SELECT * FROM yellow_trips WHERE source_file = 'yellow/2023/01/yellow_tripdata_2023-01.parquet'\n"

LOAD_SILVER = """
SELECT *, '2023-07-01 06:00:00' AS dt_ingestion_utc FROM yellow_trips
WHERE source_file IN ('yellow/2023/01/yellow_tripdata_2023-01.parquet', 'yellow/2023/02/yellow_tripdata_2023-02.parquet',
                      'yellow/2023/03/yellow_tripdata_2023-03.parquet', 'yellow/2023/04/yellow_tripdata_2023-04.parquet',
                      'yellow/2023/05/yellow_tripdata_2023-05.parquet')
"""

SCAN_SILVER_BATCH = """
WITH raw AS (
  SELECT 'yellow' AS fleet, VendorID, passenger_count, total_amount,
         tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime, source_file
  FROM yellow_trips
  UNION ALL
  SELECT 'green', VendorID, passenger_count, total_amount, lpep_pickup_datetime, lpep_dropoff_datetime, source_file
  FROM green_trips
), tagged AS (
  SELECT *, CAST(regexp_extract(source_file, '^[^/]+/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER) AS batch_year,
            CAST(regexp_extract(source_file, '^[^/]+/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER) AS batch_month
  FROM raw
)
SELECT fleet, CAST(VendorID AS BIGINT) AS vendor_id, CAST(passenger_count AS DOUBLE) AS passenger_count,
       CAST(total_amount AS DOUBLE) AS total_amount, pickup_datetime, dropoff_datetime, batch_year, batch_month
FROM tagged WHERE batch_year = 2023 AND batch_month BETWEEN 1 AND 5
"""

LOAD_GOLD = GOLD_CTE + "SELECT * FROM gold\n"

BOOTSTRAP_GOLD = GOLD_CTE + "SELECT * REPLACE ('2023-07-02 06:00:00' AS dt_update_table_utc) FROM gold\n"

GOLD_SQL_VIEW = UNION_FLEETS

# Yellow 2023-01..05 and green 2023-01..04; keys that batch yellow 2023-05 brings carry the
# second run's stamp.
RELOAD_ONE_MONTH = (
    GOLD_CTE.replace(
        "WHERE batch_year = 2023 AND batch_month BETWEEN 1 AND 5",
        "WHERE batch_year = 2023 AND batch_month BETWEEN 1 AND 5 AND NOT (fleet = 'green' AND batch_month = 5)",
    )
    + """,
reloaded AS (
  SELECT DISTINCT fleet, vendor_id, pickup_datetime, dropoff_datetime FROM taxi_cut
  WHERE fleet = 'yellow' AND batch_year = 2023 AND batch_month = 5
    AND pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-06-01'
)
SELECT g.fleet, g.vendor_id, g.passenger_count, g.total_amount, g.pickup_datetime, g.dropoff_datetime,
       CASE WHEN r.fleet IS NULL THEN '2023-07-01 06:00:00' ELSE '2023-07-02 06:00:00' END AS dt_update_table_utc
FROM gold g LEFT JOIN reloaded r
  ON g.fleet = r.fleet AND g.vendor_id IS NOT DISTINCT FROM r.vendor_id
 AND g.pickup_datetime = r.pickup_datetime AND g.dropoff_datetime IS NOT DISTINCT FROM r.dropoff_datetime
"""
)

# Each batch deduplicated alone; a key with a NULL part stays once per batch holding it,
# any other key once, from the latest batch.
GOLD_REPLAY_BATCH_BY_BATCH = (
    "WITH"
    + _TAXI_RAW
    + """,
per_batch AS (
  SELECT *, row_number() OVER (
    PARTITION BY fleet, batch_year, batch_month, vendor_id, pickup_datetime, dropoff_datetime
    ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) AS rn
  FROM taxi_cut
  WHERE batch_year = 2023 AND batch_month BETWEEN 1 AND 5
    AND pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-06-01'
),
deduped AS (SELECT * FROM per_batch WHERE rn = 1),
latest AS (
  SELECT *, row_number() OVER (
    PARTITION BY fleet, vendor_id, pickup_datetime, dropoff_datetime
    ORDER BY batch_year DESC, batch_month DESC) AS pos
  FROM deduped WHERE vendor_id IS NOT NULL AND dropoff_datetime IS NOT NULL
)
SELECT fleet, vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime FROM latest WHERE pos = 1
UNION ALL
SELECT fleet, vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime
FROM deduped WHERE vendor_id IS NULL OR dropoff_datetime IS NULL
"""
)

LOAD_REPORT = (
    "WITH"
    + _TAXI_RAW
    + """,
wanted AS (
  SELECT f.fleet, 2023 AS batch_year, m.batch_month, s.stage
  FROM (VALUES ('yellow'), ('green'), ('fhv')) f(fleet),
       (VALUES (1), (2), (3), (4), (5)) m(batch_month),
       (VALUES ('silver'), ('gold')) s(stage)
),
raw_counts AS (
  SELECT fleet, batch_year, batch_month, COUNT(*) AS n FROM taxi_cut GROUP BY 1, 2, 3
  UNION ALL
  SELECT 'fhv', CAST(regexp_extract(source_file, '^[^/]+/([0-9]{4})/([0-9]{2})/', 1) AS INTEGER),
         CAST(regexp_extract(source_file, '^[^/]+/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER), COUNT(*)
  FROM fhv_trips GROUP BY 1, 2, 3
),
in_range AS (
  SELECT fleet, batch_year, batch_month, COUNT(*) AS n FROM taxi_cut
  WHERE pickup_datetime >= TIMESTAMP '2023-01-01' AND pickup_datetime < TIMESTAMP '2023-06-01'
  GROUP BY 1, 2, 3
)
SELECT w.fleet, CAST(w.batch_year AS INTEGER) AS batch_year, CAST(w.batch_month AS INTEGER) AS batch_month, w.stage,
  CASE WHEN r.n IS NULL THEN 'missing'
       WHEN w.stage = 'gold' AND w.fleet = 'fhv' THEN 'failed'
       ELSE 'loaded' END AS status,
  CAST(CASE WHEN r.n IS NULL THEN 0
            WHEN w.stage = 'silver' THEN r.n
            WHEN w.fleet = 'fhv' THEN NULL
            ELSE COALESCE(i.n, 0) END AS BIGINT) AS row_count
FROM wanted w
LEFT JOIN raw_counts r ON w.fleet = r.fleet AND w.batch_year = r.batch_year AND w.batch_month = r.batch_month
LEFT JOIN in_range i ON w.fleet = i.fleet AND w.batch_year = i.batch_year AND w.batch_month = i.batch_month
"""
)


ZONE_PAIR_FARES = (
    GOLD_CTE.replace(
        "CAST(total_amount AS DOUBLE) AS total_amount,",
        "CAST(total_amount AS DOUBLE) AS total_amount, PULocationID, DOLocationID,",
    )
    .replace("UNION ALL\n  SELECT 'green', VendorID, passenger_count, total_amount,",
             "UNION ALL\n  SELECT 'green', VendorID, passenger_count, total_amount, PULocationID, DOLocationID,")
    .replace("SELECT 'yellow' AS fleet, VendorID, passenger_count, total_amount,",
             "SELECT 'yellow' AS fleet, VendorID, passenger_count, total_amount, PULocationID, DOLocationID,")
    .replace("SELECT fleet, vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime,\n",
             "SELECT fleet, vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,\n")
    + f"""
SELECT fleet, CAST(year(pickup_datetime) AS BIGINT) AS pickup_year, CAST(month(pickup_datetime) AS BIGINT) AS pickup_month,
       CAST(PULocationID AS BIGINT) AS pu_zone, CAST(DOLocationID AS BIGINT) AS do_zone,
       CAST(COUNT(*) AS BIGINT) AS trip_count, CAST(COUNT(total_amount) AS BIGINT) AS amount_count,
       CAST({_mean_cents('total_amount')} AS DOUBLE) AS avg_total_amount
FROM gold GROUP BY 1, 2, 3, 4, 5
"""
)


# Columns of the three raw tables, from the catalog, with the fleet each belongs to.
_RAW_COLUMNS = """
raw_columns AS (
  SELECT CASE table_name WHEN 'yellow_trips' THEN 'yellow' WHEN 'green_trips' THEN 'green' ELSE 'fhv' END AS fleet,
         column_index, column_name, data_type
  FROM duckdb_columns() WHERE table_name IN ('yellow_trips', 'green_trips', 'fhv_trips')
)"""

# Required columns per fleet: vendor, the fleet's pickup and dropoff, passengers, amount.
CHECK_REQUIRED_COLUMNS = (
    "WITH"
    + _RAW_COLUMNS
    + """,
required AS (
  SELECT * FROM (VALUES
    ('yellow', 'VendorID'), ('yellow', 'tpep_pickup_datetime'), ('yellow', 'tpep_dropoff_datetime'),
    ('yellow', 'passenger_count'), ('yellow', 'total_amount'),
    ('green', 'VendorID'), ('green', 'lpep_pickup_datetime'), ('green', 'lpep_dropoff_datetime'),
    ('green', 'passenger_count'), ('green', 'total_amount'),
    ('fhv', 'VendorID'), ('fhv', 'pickup_datetime'), ('fhv', 'dropoff_datetime'),
    ('fhv', 'passenger_count'), ('fhv', 'total_amount')) r(fleet, column_name)
),
checked AS (
  SELECT r.fleet, r.column_name,
         EXISTS (SELECT 1 FROM raw_columns c WHERE c.fleet = r.fleet AND lower(c.column_name) = lower(r.column_name)) AS present
  FROM required r
)
SELECT fleet, column_name, present, bool_and(present) OVER (PARTITION BY fleet) AS passed_fleet FROM checked
"""
)

CONFORM_FLEET_COLUMNS = (
    "WITH"
    + _RAW_COLUMNS
    + """
SELECT fleet, CAST(column_index AS INTEGER) AS position,
       CASE WHEN lower(column_name) IN ('tpep_pickup_datetime', 'lpep_pickup_datetime', 'pickup_datetime')
                 AND lower(column_name) = CASE fleet WHEN 'yellow' THEN 'tpep_pickup_datetime'
                                                     WHEN 'green' THEN 'lpep_pickup_datetime' ELSE 'pickup_datetime' END
            THEN 'pickup_datetime'
            WHEN lower(column_name) IN ('tpep_dropoff_datetime', 'lpep_dropoff_datetime', 'dropoff_datetime')
                 AND lower(column_name) = CASE fleet WHEN 'yellow' THEN 'tpep_dropoff_datetime'
                                                     WHEN 'green' THEN 'lpep_dropoff_datetime' ELSE 'dropoff_datetime' END
            THEN 'dropoff_datetime'
            ELSE column_name END AS column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type
FROM raw_columns
"""
)


# Query name -> reference SQL.
BY_QUERY = {
    "validate_run_parameters": VALIDATE_RUN_PARAMETERS,
    "source_manifest": SOURCE_MANIFEST,
    "source_probe": SOURCE_PROBE,
    "resume_after_stop": RESUME_AFTER_STOP,
    "stamp_ingestion": STAMP_INGESTION,
    "project_gold": PROJECT_GOLD,
    "stamp_update": STAMP_UPDATE,
    "filter_pickup_range": FILTER_PICKUP_RANGE,
    "filter_month_of_year": FILTER_MONTH_OF_YEAR,
    "format_timestamp": FORMAT_TIMESTAMP,
    "date_parts": DATE_PARTS,
    "round_half_up": ROUND_HALF_UP,
    "union_fleets": UNION_FLEETS,
    "dedup_trips": DEDUP_TRIPS,
    "monthly_avg_amount": MONTHLY_AVG_AMOUNT,
    "hourly_avg_passengers": HOURLY_AVG_PASSENGERS,
    "monthly_trip_volume": MONTHLY_TRIP_VOLUME,
    "top_trips_by_amount": TOP_TRIPS_BY_AMOUNT,
    "order_by_calendar": ORDER_BY_CALENDAR,
    "order_by_metric": ORDER_BY_METRIC,
    "peak_passenger_hour": PEAK_PASSENGER_HOUR,
    "monthly_avg_amount_by_fleet": MONTHLY_AVG_AMOUNT_BY_FLEET,
    "hourly_trip_volume": HOURLY_TRIP_VOLUME,
    "top_trips_per_month": TOP_TRIPS_PER_MONTH,
    "check_not_null": CHECK_NOT_NULL,
    "batch_quality_profile": BATCH_QUALITY_PROFILE,
    "quarantine_out_of_range": QUARANTINE_OUT_OF_RANGE,
    "late_rows_by_batch": LATE_ROWS_BY_BATCH,
    "gold_key_audit": GOLD_KEY_AUDIT,
    "trip_key_conflicts": TRIP_KEY_CONFLICTS,
    "cross_batch_resends": CROSS_BATCH_RESENDS,
    "scan_raw_batch": SCAN_RAW_BATCH,
    "load_silver": LOAD_SILVER,
    "scan_silver_batch": SCAN_SILVER_BATCH,
    "load_gold": LOAD_GOLD,
    "load_report": LOAD_REPORT,
    "bootstrap_gold": BOOTSTRAP_GOLD,
    "gold_sql_view": GOLD_SQL_VIEW,
    "reload_one_month": RELOAD_ONE_MONTH,
    "gold_replay_batch_by_batch": GOLD_REPLAY_BATCH_BY_BATCH,
    "zone_pair_fares": ZONE_PAIR_FARES,
    "check_required_columns": CHECK_REQUIRED_COLUMNS,
    "conform_fleet_columns": CONFORM_FLEET_COLUMNS,
}
