"""Dashboard queries over the delivered events and the zone lookup.

Each builds the trip facts or daily metrics straight from the queue (one
dedup shuffle of narrow rows, then map-side-combined aggregates) and ends in
a small report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latelake.functions import exact_sum, parse_event_time, payload_number
from latelake.operators import dedup, metrics, reports, waits
from latelake.operators.facts import fact_inputs, fact_trips as pivot_facts
from latelake.plans.events import daily_metrics_of_deliveries
from latelake.plans.gold import read_gold
from latelake.plans.layers import Lake
from latelake.session import work_dir
from latelake.sources.tables import ride_events, taxi_zones
from latelake.plans.expected_sql import AMOUNT, CLEAN_EVENTS, DAILY_SELECT, FACTS_SELECT, ratio_half_away_sql


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: completed trips and paid revenue, each event once."""
    return daily_metrics_of_deliveries(ride_events(spark, tables_dir))


def fact_events(deliveries: DataFrame) -> DataFrame:
    """Deduplicated events of a delivery log, each with the time it was received; payload
    values are typed and narrowed to those of the trip facts before the dedup shuffle."""
    narrow = fact_inputs(dedup.with_payload_digest(deliveries.select(
        "event_id", "received_at", "queue_file", "trip_id", "event_type", "timestamp", "payload")))
    kept = dedup.earliest_deliveries(narrow).drop("queue_file")
    return kept.withColumn("timestamp", parse_event_time(F.col("timestamp")))


def facts_of_deliveries(deliveries: DataFrame) -> DataFrame:
    """Trip facts of a delivery log, pivoted per trip."""
    return pivot_facts(fact_events(deliveries))


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip from its request, start, completion and payment."""
    return facts_of_deliveries(ride_events(spark, tables_dir))


def wait_time_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and 90th-percentile wait per pickup zone and start hour."""
    return reports.wait_times(facts_of_deliveries(ride_events(spark, tables_dir)), taxi_zones(spark, tables_dir))


def wait_percentile_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile waits per borough, day and month, from stored daily summaries."""
    path = work_dir(spark, "daily-waits")
    waits.daily_waits(facts_of_deliveries(ride_events(spark, tables_dir)), taxi_zones(spark, tables_dir)).write.parquet(path)
    return waits.wait_percentiles(spark.read.parquet(path))


def payment_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips paid twice, paid without completing, or refunded."""
    narrow = ride_events(spark, tables_dir).select(
        "event_id", "received_at", "queue_file", "event_type", "timestamp", "trip_id",
        F.md5(F.col("payload")).alias(dedup.PAYLOAD_DIGEST),
        F.when(F.col("event_type") == metrics.PAID,
               payload_number(F.col("payload"), "total_amount")).alias("paid_amount"))
    return metrics.payment_anomalies(dedup.earliest_deliveries(narrow))


def event_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(silver_trips, silver_revenue) over all events, each counted once."""
    narrow = ride_events(spark, tables_dir).select(
        "event_id", "received_at", "queue_file", "event_type", "timestamp", "trip_id",
        F.md5(F.col("payload")).alias(dedup.PAYLOAD_DIGEST),
        F.when(F.col("event_type") == metrics.PAID,
               payload_number(F.col("payload"), "total_amount")).alias("paid_amount"))
    return metrics.event_totals(dedup.earliest_deliveries(narrow))


def daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily series in ascending date order."""
    return metrics.daily_trend(daily_metrics(spark, tables_dir))


def headline_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand totals of revenue and trips from the daily metrics."""
    return metrics.headline_totals(daily_metrics(spark, tables_dir))


def top_pickup_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest pickup zone names."""
    return reports.top_zones(fact_trips(spark, tables_dir), taxi_zones(spark, tables_dir), "pickup", k)


def top_dropoff_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten busiest dropoff zone names."""
    return reports.top_zones(fact_trips(spark, tables_dir), taxi_zones(spark, tables_dir), "dropoff", k)


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per start hour, in hour order."""
    return reports.peak_hours(fact_trips(spark, tables_dir))


def revenue_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per pickup borough, largest first."""
    return reports.revenue_by_borough(fact_trips(spark, tables_dir), taxi_zones(spark, tables_dir))


def revenue_share_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pickup borough's revenue and percent of the total."""
    return reports.revenue_share_by_borough(fact_trips(spark, tables_dir), taxi_zones(spark, tables_dir))


def operational_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wait in minutes and mean distance over the trip facts."""
    return reports.operational_kpis(fact_trips(spark, tables_dir))


def zone_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip facts with pickup and dropoff zone and borough names."""
    return reports.zone_enrichment(fact_trips(spark, tables_dir), taxi_zones(spark, tables_dir))


DASHBOARD_COLUMNS = ["report", "position", "label", "measure", "value"]


def _ranked(df: DataFrame, report: str, label, measures: dict[str, str], order) -> DataFrame:
    """Flatten a small report into (report, position, label, measure, value)."""
    position = F.row_number().over(Window.orderBy(*order)).cast("long")
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(c).cast("double").alias("value"))
                       for name, c in measures.items()])
    return df.select(F.lit(report).alias("report"), position.alias("position"),
                     label.cast("string").alias("label"), values.alias("_values")
                     ).select("report", "position", "label", F.inline("_values"))


def dashboard(daily: DataFrame, facts: DataFrame, zones: DataFrame) -> DataFrame:
    """Every dashboard result as one long table, computed in one job:
    daily trend, top pickup and dropoff zones, peak hours, borough revenue
    and share, KPIs and headline totals.  Each report is aggregated before
    it is numbered, so the ordering windows see only report rows."""
    trend = metrics.daily_trend(daily)
    parts = [
        _ranked(trend, "daily_trend", F.col("event_date"),
                {"total_trips": "total_trips", "total_revenue": "total_revenue"}, [F.col("event_date")]),
        _ranked(reports.top_zones(facts, zones, "pickup"), "top_pickup_zones", F.col("pickup_zone"),
                {"total_trips": "total_trips"}, [F.col("total_trips").desc(), F.col("pickup_zone")]),
        _ranked(reports.top_zones(facts, zones, "dropoff"), "top_dropoff_zones", F.col("dropoff_zone"),
                {"total_trips": "total_trips"}, [F.col("total_trips").desc(), F.col("dropoff_zone")]),
        _ranked(reports.peak_hours(facts), "peak_hours", F.col("start_hour"),
                {"total_trips": "total_trips"}, [F.col("start_hour").asc_nulls_last()]),
        _ranked(reports.revenue_share_by_borough(facts, zones), "revenue_by_borough", F.col("Borough"),
                {"revenue": "revenue", "percentage": "percentage"},
                [F.col("revenue").desc_nulls_last(), F.col("Borough").asc_nulls_last()]),
        _ranked(reports.operational_kpis(facts), "operational_kpis", F.lit(None),
                {"avg_wait_minutes": "avg_wait_minutes", "avg_distance": "avg_distance"}, [F.lit(1)]),
        _ranked(metrics.headline_totals(daily), "headline_totals", F.lit(None),
                {"total_revenue": "total_revenue", "total_trips": "total_trips"}, [F.lit(1)]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*DASHBOARD_COLUMNS)


# Expected results stated as SQL (DuckDB, input tables as views under their names).

DAILY_METRICS_SQL = CLEAN_EVENTS + DAILY_SELECT

FACT_TRIPS_SQL = CLEAN_EVENTS + FACTS_SELECT

_FACTS = CLEAN_EVENTS + ", f AS (" + FACTS_SELECT + ")"

EVENT_TOTALS_SQL = CLEAN_EVENTS + f"""
SELECT CAST(count(*) FILTER (WHERE event_type = 'TRIP_COMPLETED') AS BIGINT) AS silver_trips,
       CAST(coalesce(sum(CASE WHEN event_type = 'PAYMENT_COMPLETED' THEN {AMOUNT} END), 0) AS DOUBLE)
         AS silver_revenue
FROM ev"""

DAILY_TREND_SQL = CLEAN_EVENTS + ", d AS (" + DAILY_SELECT + ")\nSELECT * FROM d ORDER BY event_date"

HEADLINE_TOTALS_SQL = CLEAN_EVENTS + ", d AS (" + DAILY_SELECT + """)
SELECT CAST(coalesce(sum(CAST(total_revenue AS DECIMAL(18,2))), 0) AS DOUBLE) AS total_revenue,
       CAST(coalesce(sum(total_trips), 0) AS BIGINT) AS total_trips
FROM d"""


def _top_zones_sql(role: str) -> str:
    return _FACTS + f"""
SELECT z.Zone AS {role}_zone, CAST(count(*) AS BIGINT) AS total_trips
FROM f JOIN taxi_zones z ON f.{role}_location_id = z.LocationID
GROUP BY z.Zone ORDER BY total_trips DESC, {role}_zone LIMIT 10"""


TOP_PICKUP_ZONES_SQL = _top_zones_sql("pickup")
TOP_DROPOFF_ZONES_SQL = _top_zones_sql("dropoff")

PEAK_HOURS_SQL = _FACTS + """
SELECT start_hour, CAST(count(*) AS BIGINT) AS total_trips FROM f
GROUP BY start_hour ORDER BY start_hour NULLS LAST"""

_BOROUGH_CENTS = _FACTS + """
, g AS (SELECT z.Borough, sum(CAST(f.total_amount AS DECIMAL(18,2))) AS cents
        FROM f JOIN taxi_zones z ON f.pickup_location_id = z.LocationID GROUP BY z.Borough)"""

REVENUE_BY_BOROUGH_SQL = _BOROUGH_CENTS + """
SELECT Borough, CAST(cents AS DOUBLE) AS revenue FROM g ORDER BY revenue DESC NULLS LAST, Borough"""

REVENUE_SHARE_BY_BOROUGH_SQL = _BOROUGH_CENTS + f"""
SELECT Borough, CAST(cents AS DOUBLE) AS revenue,
       {ratio_half_away_sql('cents * 100 * 100', 'sum(cents * 100) OVER ()')} AS percentage
FROM g ORDER BY revenue DESC NULLS LAST, Borough"""

OPERATIONAL_KPIS_SQL = _FACTS + """
SELECT avg(CASE WHEN request_time IS NOT NULL AND start_time IS NOT NULL
                THEN epoch(start_time - request_time) END) / 60 AS avg_wait_minutes,
       avg(trip_distance) AS avg_distance
FROM f"""

ZONE_ENRICHMENT_SQL = _FACTS + """
SELECT f.trip_id, f.pickup_location_id, p.Zone AS pickup_zone, p.Borough AS pickup_borough,
       f.dropoff_location_id, d.Zone AS dropoff_zone, d.Borough AS dropoff_borough
FROM f JOIN taxi_zones p ON f.pickup_location_id = p.LocationID
       JOIN taxi_zones d ON f.dropoff_location_id = d.LocationID"""


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Gold from the queue, then every dashboard result from Gold in
    one job, as (report, position, label, measure, value)."""
    run = Lake(spark, "dashboard").land(ride_events(spark, tables_dir)).refile().model()
    daily, facts = read_gold(spark, run.gold)
    return dashboard(daily, facts, taxi_zones(spark, tables_dir))


def zone_pair_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per (month of start, pickup zone name, dropoff zone
    name): the origin-destination matrix behind the zone reports.  Facts
    whose start, pickup or dropoff zone is missing drop out."""
    facts = fact_trips(spark, tables_dir).where(F.col("start_time").isNotNull())
    zones = taxi_zones(spark, tables_dir)
    both = reports.join_zones(
        reports.join_zones(facts, zones, "pickup_location_id", "pickup_zone", "_pb"),
        zones, "dropoff_location_id", "dropoff_zone", "_db")
    return (both.groupBy(F.trunc(F.to_date("start_time"), "month").alias("month"), "pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).cast("long").alias("total_trips"),
                 exact_sum(F.col("total_amount")).cast("double").alias("revenue")))


def hourly_revenue_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup borough and start hour: the peak-hours
    report split by borough (NULL borough and NULL hour are groups)."""
    joined = reports.join_zones(fact_trips(spark, tables_dir), taxi_zones(spark, tables_dir),
                                "pickup_location_id", zone_name="_zone")
    return (joined.groupBy("Borough", "start_hour")
            .agg(F.count(F.lit(1)).cast("long").alias("total_trips"),
                 exact_sum(F.col("total_amount")).cast("double").alias("revenue")))


ZONE_PAIR_FLOWS_SQL = _FACTS + """
SELECT CAST(date_trunc('month', CAST(f.start_time AS DATE)) AS DATE) AS month, p.Zone AS pickup_zone,
       d.Zone AS dropoff_zone, CAST(count(*) AS BIGINT) AS total_trips,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM f JOIN taxi_zones p ON f.pickup_location_id = p.LocationID
       JOIN taxi_zones d ON f.dropoff_location_id = d.LocationID
WHERE f.start_time IS NOT NULL
GROUP BY 1, 2, 3"""

HOURLY_REVENUE_BY_BOROUGH_SQL = _FACTS + """
SELECT z.Borough, f.start_hour, CAST(count(*) AS BIGINT) AS total_trips,
       CAST(sum(CAST(f.total_amount AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM f JOIN taxi_zones z ON f.pickup_location_id = z.LocationID
GROUP BY 1, 2"""
