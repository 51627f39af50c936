"""SQL fragments shared by the expected-result SQL of the queries.

The expected-result SQL states, in DuckDB over the input tables registered as views
under their names, what each query returns; tests compare the Spark result
with it.  ``CLEAN_EVENTS`` defines ``ev``: one row per event id (earliest
``received_at``, then smallest ``queue_file``) with the parsed time ``ts``; copies
that tie are ordered by type, time text, trip id and payload MD5, NULLs last.
"""

EVENT_TIME = "CAST(replace(timestamp, ' ', 'T') AS TIMESTAMP)"

CLEAN_EVENTS = f"""
WITH ev AS (
  SELECT event_id, trip_id, event_type, timestamp, payload, received_at, queue_file,
         {EVENT_TIME} AS ts
  FROM (SELECT *, row_number() OVER (
                 PARTITION BY event_id
                 ORDER BY received_at, queue_file, event_type, timestamp, trip_id, md5(payload)) AS rn
        FROM ride_events)
  WHERE rn = 1)"""

AMOUNT = "CAST(json_extract_string(payload, '$.total_amount') AS DECIMAL(18,2))"

DAILY_SELECT = f"""
  SELECT CAST(ts AS DATE) AS event_date,
         CAST(count(*) FILTER (WHERE event_type = 'TRIP_COMPLETED') AS BIGINT) AS total_trips,
         CAST(coalesce(sum(CASE WHEN event_type = 'PAYMENT_COMPLETED' THEN {AMOUNT} END), 0) AS DOUBLE)
           AS total_revenue
  FROM ev GROUP BY 1"""

FACTS_SELECT = """
  SELECT trip_id,
         max(CASE WHEN event_type = 'TRIP_REQUESTED' THEN ts END) AS request_time,
         max(CASE WHEN event_type = 'TRIP_STARTED' THEN ts END) AS start_time,
         CAST(hour(max(CASE WHEN event_type = 'TRIP_STARTED' THEN ts END)) AS BIGINT) AS start_hour,
         max(CASE WHEN event_type = 'TRIP_STARTED'
                  THEN CAST(json_extract_string(payload, '$.pickup_location_id') AS INTEGER) END)
           AS pickup_location_id,
         max(CASE WHEN event_type = 'TRIP_COMPLETED'
                  THEN CAST(json_extract_string(payload, '$.dropoff_location_id') AS INTEGER) END)
           AS dropoff_location_id,
         max(CASE WHEN event_type = 'TRIP_COMPLETED'
                  THEN CAST(json_extract_string(payload, '$.trip_distance') AS DOUBLE) END) AS trip_distance,
         max(CASE WHEN event_type = 'PAYMENT_COMPLETED'
                  THEN CAST(json_extract_string(payload, '$.total_amount') AS DOUBLE) END) AS total_amount
  FROM ev
  WHERE event_type IN ('TRIP_REQUESTED', 'TRIP_STARTED', 'TRIP_COMPLETED', 'PAYMENT_COMPLETED')
  GROUP BY trip_id"""


def hash60_sql(key: str, seed: int) -> str:
    """DuckDB form of hash60: first 15 hex digits of md5('<seed>:<key>')."""
    return f"CAST('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 15) AS BIGINT)"


TRIPS_2024 = """
  SELECT * FROM trip_records
  WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
    AND tpep_pickup_datetime < TIMESTAMP '2025-01-01 00:00:00'"""


def ratio_half_away_sql(num: str, den: str) -> str:
    """num / den rounded half away from zero to 2 places, on whole numbers."""
    n, d = f"abs(CAST({num} AS HUGEINT))", f"abs(CAST({den} AS HUGEINT))"
    return (f"CASE WHEN CAST({den} AS HUGEINT) = 0 THEN NULL ELSE "
            f"CAST(sign(CAST({num} AS HUGEINT)) * sign(CAST({den} AS HUGEINT)) * "
            f"((2 * {n} * 100 + {d}) // (2 * {d})) AS DOUBLE) / 100 END")


def lateness_sql(event_time: str, ingest_time: str, source: str) -> str:
    """Lateness histogram over ``source`` (one row per event)."""
    h = (f"(date_diff('day', CAST({event_time} AS DATE), CAST({ingest_time} AS DATE)) * 24 "
         f"+ hour({ingest_time}) - hour({event_time}))")
    return f"""
  , lb AS (
    SELECT CASE WHEN {h} = 0 THEN '0. Instant (< 1 hr)'
                WHEN {h} BETWEEN 1 AND 6 THEN '1. Late (1-6 hrs)'
                WHEN {h} BETWEEN 12 AND 48 THEN '2. Very Late (12-48 hrs)'
                ELSE '3. Unexpected Delay' END AS delay_bucket
    FROM {source}),
  lg AS (SELECT delay_bucket, count(*) AS n FROM lb GROUP BY 1)
  SELECT delay_bucket, CAST(n AS BIGINT) AS event_count,
         {ratio_half_away_sql('n * 100', 'sum(n) OVER ()')} AS percentage
  FROM lg ORDER BY delay_bucket"""
