"""Silver stored so that filters on pickup zone, on date or on both skip most files.

Rows are ordered along a Z-order curve: the bits of a row's rank among all zones and of
its rank among all dates take turns. A stretch of the curve covers a few
zones and a few dates, so each data file holds a narrow range of both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latelake.operators.facts import fact_trips
from latelake.plans.layers import Lake
from latelake.schemas import SILVER_COLUMNS
from latelake.session import work_dir
from latelake.sources.files import list_data_files
from latelake.sources.footers import column_ranges
from latelake.sources.tables import ride_events

ZONE, DATE = "pickup_location_id", "event_date"
#: Bits of each rank on the curve: 256 equal shares of the rows by zone, and 256 by date.
RANK_BITS = 8
LEAST_FILES, ROWS_PER_FILE = 16, 5_000_000


def with_pickup_zone(silver: DataFrame) -> DataFrame:
    """Silver rows with the pickup zone of their trip; NULL where the trip has none."""
    zones = fact_trips(silver).where("trip_id IS NOT NULL").select("trip_id", ZONE).where(F.col(ZONE).isNotNull())
    return silver.join(zones, "trip_id", "left").select(*SILVER_COLUMNS, ZONE)


def _rank(value: Column, cuts: list[int]) -> Column:
    """How many of the sorted ``cuts`` lie at or below ``value``; 0 for NULL."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.coalesce(value, F.lit(cuts[0] - 1)))) if cuts else F.lit(0)


def _curve(first: Column, second: Column) -> Column:
    """The bits of two ranks in turn, the highest first."""
    bits = [F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), 2 * bit + place)
            for bit in range(RANK_BITS) for rank, place in ((first, 1), (second, 0))]
    return reduce(Column.bitwiseOR, bits)


def write_by_zone_and_date(events: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``events`` (with ``pickup_location_id`` and ``event_date``) along the curve.

    The files hold similar numbers of rows, about ``rows_per_file`` each, but there are
    16 at least. Ranks come from quantiles, so a busy zone or date is spread over more of
    the curve; rows at the same point are parted by a hash of their id.
    """
    shares = [i / (1 << RANK_BITS) for i in range(1, 1 << RANK_BITS)]
    day = F.datediff(DATE, F.lit("1970-01-01"))
    rows, zones, days = events.agg(F.count(F.lit(1)), F.percentile_approx(ZONE, shares), F.percentile_approx(day, shares)).first()
    curve = _curve(_rank(F.col(ZONE), zones or []), _rank(day, days or []))
    files = max(LEAST_FILES, -(-rows // rows_per_file))
    (events.repartitionByRange(files, curve, F.xxhash64("event_id"))
     .sortWithinPartitions(DATE, ZONE, "timestamp", "event_id").write.option("compression", "zstd").parquet(root))


def files_by_filter(spark: SparkSession, root: str) -> DataFrame:
    """For every zone and every date of the table at ``root``: its rows and the data files that a filter on it reads.

    Returns filter (``zone`` or ``date``), value, rows, files_read and
    files_total. A file is read if the stored minimum and maximum of its column admit the
    value. They are read from the footers and summed up along the values, so that no value
    is held against every file.
    """
    table = spark.read.parquet(root)
    ranges = column_ranges(spark, root, [ZONE, DATE])
    day = F.datediff(DATE, F.lit("1970-01-01")).cast("long")
    values = (table.groupBy(F.col(ZONE).cast("long").alias("number")).count().withColumn("column", F.lit(ZONE))
              .union(table.groupBy(day.alias("number")).count().withColumn("column", F.lit(DATE)))
              .where("number IS NOT NULL").select("column", "number", F.col("count").alias("rows"), F.lit(0).cast("long").alias("change")))
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    bounds = ranges.where("least IS NOT NULL").select("column", F.explode(F.array(
        F.struct(F.col("least").alias("number"), one.alias("change")),
        F.struct((F.col("most") + 1).alias("number"), (-one).alias("change")))).alias("bound"))
    steps = values.union(bounds.select("column", "bound.number", none, "bound.change")).groupBy("column", "number").agg(
        F.sum("rows").alias("rows"), F.sum("change").alias("change"))
    read = F.sum("change").over(Window.partitionBy("column").orderBy("number"))
    is_zone = F.col("column") == ZONE
    text = F.when(is_zone, F.col("number").cast("string")).otherwise(F.date_add(F.lit("1970-01-01").cast("date"), F.col("number").cast("int")).cast("string"))
    return steps.withColumn("files_read", read).where("rows > 0").select(
        F.when(is_zone, "zone").otherwise("date").alias("filter"), text.alias("value"), "rows", "files_read",
        F.lit(list_data_files(spark, root).count()).cast("long").alias("files_total"))


def silver_by_zone_and_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stored by pickup zone and date, with the files that each filter reads."""
    silver = Lake(spark, "unordered").land(ride_events(spark, tables_dir)).refile().silver_table()
    path = work_dir(spark, "by-zone-and-date")
    with_pickup_zone(silver).write.option("compression", "zstd").parquet(f"{path}/joined")
    write_by_zone_and_date(spark.read.parquet(f"{path}/joined"), f"{path}/ordered")
    return files_by_filter(spark, f"{path}/ordered")
