"""Reference SQL (DuckDB dialect) for the audit queries over stored tables.

Each constant states, over views named after the tables, what the query of
the same name in `ridepulse.plans.audit` or `ridepulse.plans.runs` returns
with its default parameters.  Tests run both and compare.
"""

# Window start of a timestamp column for 3600-second windows aligned to the epoch.
_HOUR = "to_timestamp((epoch_us({col}) - ((epoch_us({col}) % 3600000000) + 3600000000) % 3600000000) / 1000000.0)"


def _hour(col: str) -> str:
    return _HOUR.format(col=col)


AUDIT_PASSENGER_TOTAL_SQL = """
SELECT CAST(SUM(passenger_count) AS BIGINT) AS total_passengers
FROM filtered_records
WHERE ride_status = 'pickup'
  AND "timestamp" > TIMESTAMPTZ '2026-02-24 07:00:00+00'
  AND "timestamp" <= TIMESTAMPTZ '2026-02-24 08:00:00+00'
"""

AUDIT_DUPLICATES_SQL = """
SELECT COUNT(DISTINCT ride_id) AS distinct_recno, COUNT(ride_id) AS all_recno
FROM filtered_records
WHERE ride_status = 'dropoff' AND processed < now()
"""

LATEST_PASSENGER_COUNTS_SQL = """
SELECT sum_passengers, window_start, window_end FROM passenger_counts
ORDER BY window_end DESC, window_start DESC, sum_passengers DESC NULLS LAST
LIMIT 100
"""

LATEST_STATUS_COUNTS_SQL = """
SELECT ride_status, "count", window_start, window_end FROM status_counts
ORDER BY window_end DESC, window_start DESC, ride_status ASC, "count" DESC
LIMIT 100
"""

LATEST_FILTERED_RECORDS_SQL = """
SELECT ride_id, "timestamp", ride_status, passenger_count, processed FROM filtered_records
ORDER BY processed DESC, "timestamp" DESC NULLS LAST, ride_id ASC NULLS LAST, ride_status ASC,
         passenger_count DESC NULLS LAST
LIMIT 100
"""

AUDIT_RECONCILE_SQL = f"""
WITH stored AS (
  SELECT window_start, window_end, ride_status, COUNT(*) AS stored_rows,
         MIN("count") AS stored_min, MAX("count") AS stored_max
  FROM status_counts GROUP BY ALL),
archived AS (
  SELECT ride_id, "timestamp", ride_status FROM filtered_records WHERE "timestamp" IS NOT NULL),
in_stored AS (
  SELECT k.window_start, k.window_end, k.ride_status, COUNT(*) AS archive_raw,
         COUNT(DISTINCT a.ride_id) + MAX(CASE WHEN a.ride_id IS NULL THEN 1 ELSE 0 END) AS archive_distinct
  FROM stored k JOIN archived a
    ON a.ride_status = k.ride_status AND a."timestamp" >= k.window_start AND a."timestamp" < k.window_end
  GROUP BY ALL),
hourly AS (
  SELECT {_hour('"timestamp"')} AS window_start, ride_status, ride_id FROM archived),
unstored AS (
  SELECT window_start, window_start + INTERVAL 3600 SECOND AS window_end, ride_status,
         COUNT(*) AS archive_raw,
         COUNT(DISTINCT ride_id) + MAX(CASE WHEN ride_id IS NULL THEN 1 ELSE 0 END) AS archive_distinct
  FROM hourly GROUP BY ALL),
joined AS (
  SELECT s.window_start, s.window_end, s.ride_status, s.stored_rows, s.stored_min, s.stored_max,
         COALESCE(i.archive_raw, 0) AS archive_raw, COALESCE(i.archive_distinct, 0) AS archive_distinct
  FROM stored s LEFT JOIN in_stored i
    ON s.window_start = i.window_start AND s.window_end = i.window_end AND s.ride_status = i.ride_status
  UNION ALL
  SELECT u.window_start, u.window_end, u.ride_status, 0, NULL, NULL, u.archive_raw, u.archive_distinct
  FROM unstored u
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.window_start = u.window_start
                    AND s.window_end = u.window_end AND s.ride_status = u.ride_status))
SELECT window_start, window_end, ride_status, CAST(stored_rows AS BIGINT) AS stored_rows, stored_min, stored_max,
       CAST(archive_raw AS BIGINT) AS archive_raw, CAST(archive_distinct AS BIGINT) AS archive_distinct,
       CASE WHEN stored_rows = 0 THEN 'missing_stored'
            WHEN archive_raw = 0 THEN 'missing_archive'
            WHEN stored_rows > 1 THEN 'repeated'
            WHEN stored_min = archive_raw OR stored_min = archive_distinct THEN 'match'
            ELSE 'mismatch' END AS verdict
FROM joined
"""

AUDIT_LAG_SQL = f"""
WITH lags AS (
  SELECT {_hour('processed')} AS window_start,
         (epoch_us(processed) - epoch_us("timestamp")) / 1000000.0 AS lag_s
  FROM filtered_records WHERE "timestamp" IS NOT NULL)
SELECT window_start, COUNT(*) AS n, MIN(lag_s) AS min_lag_s, MAX(lag_s) AS max_lag_s,
       quantile_cont(lag_s, 0.5) AS median_lag_s, quantile_cont(lag_s, 0.99) AS p99_lag_s
FROM lags GROUP BY window_start
"""

ARCHIVE_WINDOW_COUNTS_SQL = f"""
WITH rows AS (
  SELECT {_hour('"timestamp"')} AS window_start, ride_status, passenger_count
  FROM filtered_records WHERE "timestamp" IS NOT NULL)
SELECT window_start, window_start + INTERVAL 3600 SECOND AS window_end, ride_status,
       COUNT(*) AS "count",
       CAST(SUM(CASE WHEN ride_status = 'pickup' THEN passenger_count END) AS BIGINT) AS sum_passengers
FROM rows GROUP BY window_start, ride_status
"""

ARCHIVE_DUPLICATE_RIDES_SQL = """
WITH exact AS (
  SELECT ride_id, "timestamp", ride_status, passenger_count, processed, COUNT(*) AS n
  FROM filtered_records WHERE ride_id IS NOT NULL GROUP BY ALL)
SELECT ride_id, ride_status, CAST(SUM(n) AS BIGINT) AS "rows", MIN(processed) AS first_processed,
       MAX(processed) AS last_processed, COUNT(DISTINCT passenger_count) AS passenger_values,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS exact_repeats
FROM exact GROUP BY ride_id, ride_status HAVING SUM(n) > 1
"""

STORED_WINDOW_DUPLICATES_SQL = """
SELECT 'status_counts' AS source, window_start, window_end, ride_status, COUNT(*) AS stored_rows,
       COUNT(DISTINCT "count") + MAX(CASE WHEN "count" IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       COUNT(DISTINCT "count") + MAX(CASE WHEN "count" IS NULL THEN 1 ELSE 0 END) = 1 AS identical
FROM status_counts GROUP BY window_start, window_end, ride_status HAVING COUNT(*) > 1
UNION ALL
SELECT 'passenger_counts', window_start, window_end, NULL, COUNT(*),
       COUNT(DISTINCT sum_passengers) + MAX(CASE WHEN sum_passengers IS NULL THEN 1 ELSE 0 END),
       COUNT(DISTINCT sum_passengers) + MAX(CASE WHEN sum_passengers IS NULL THEN 1 ELSE 0 END) = 1
FROM passenger_counts GROUP BY window_start, window_end HAVING COUNT(*) > 1
"""

OVERLAPPING_RUNS_SQL = """
SELECT a.run_id AS run_a, b.run_id AS run_b, a.subscription,
       GREATEST(a.started_at, b.started_at) AS overlap_start,
       CASE WHEN a.stopped_at IS NULL THEN b.stopped_at
            WHEN b.stopped_at IS NULL THEN a.stopped_at
            ELSE LEAST(a.stopped_at, b.stopped_at) END AS overlap_end
FROM job_runs a JOIN job_runs b ON a.subscription = b.subscription AND a.run_id < b.run_id
WHERE GREATEST(a.started_at, b.started_at) <
      COALESCE(CASE WHEN a.stopped_at IS NULL THEN b.stopped_at
                    WHEN b.stopped_at IS NULL THEN a.stopped_at
                    ELSE LEAST(a.stopped_at, b.stopped_at) END, TIMESTAMPTZ '9999-12-31 00:00:00+00')
"""

STORED_WINDOW_GAPS_SQL = """
WITH horizon AS (SELECT MAX(window_end) AS h FROM status_counts),
runs AS (
  SELECT run_id, window_seconds * 1000000 AS w, epoch_us(started_at) AS s, epoch_us(stopped_at) AS e
  FROM job_runs, horizon WHERE stopped_at IS NOT NULL AND started_at < h),
expected AS (
  SELECT run_id, w, UNNEST(generate_series(s + ((w - s % w) % w), e - (e % w) - w, w)) AS start_us
  FROM runs WHERE s + ((w - s % w) % w) <= e - (e % w) - w),
windows AS (
  SELECT run_id, to_timestamp(start_us / 1000000.0) AS window_start,
         to_timestamp((start_us + w) / 1000000.0) AS window_end FROM expected)
SELECT run_id, window_start, window_end FROM windows w
WHERE NOT EXISTS (SELECT 1 FROM status_counts s
                  WHERE s.window_start = w.window_start AND s.window_end = w.window_end)
"""

ARCHIVE_GAPS_SQL = f"""
WITH last AS (SELECT MAX(processed) AS p FROM filtered_records),
runs AS (
  SELECT run_id, epoch_us(started_at) AS s, epoch_us(COALESCE(stopped_at, p)) AS e, 3600000000 AS w
  FROM job_runs, last WHERE raw_messages),
expected AS (
  SELECT run_id, w, UNNEST(generate_series(s + ((w - s % w) % w), e - (e % w) - w, w)) AS start_us
  FROM runs WHERE s + ((w - s % w) % w) <= e - (e % w) - w),
written AS (SELECT DISTINCT {_hour('processed')} AS window_start FROM filtered_records)
SELECT run_id, to_timestamp(start_us / 1000000.0) AS window_start,
       to_timestamp((start_us + w) / 1000000.0) AS window_end
FROM expected
WHERE to_timestamp(start_us / 1000000.0) NOT IN (SELECT window_start FROM written)
"""
