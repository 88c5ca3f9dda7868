"""Droughts tracked through space and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid.functions.timefn import month_index
from hydrogrid.operators.spatial import component_labels
from hydrogrid.plans.analytics import coarse_grid_aggregate
from hydrogrid.plans.water_balance import over_water_balance
from hydrogrid.sources.sinks import stored


def _block_month(mi: Column, lon: Column, lat: Column) -> Column:
    """One number per block and month; they order by month, longitude, latitude."""
    return F.shiftleft(mi.cast("long"), 32) + F.shiftleft((lon + 32768).cast("long"), 16) + (lat + 32768)


def _first_day(mi: Column) -> Column:
    return F.make_date(F.floor((mi - 1) / 12).cast("int"), (F.pmod(mi - 1, F.lit(12)) + 1).cast("int"), F.lit(1))


def track_droughts(blocks: DataFrame) -> DataFrame:
    """One row per drought: begin, end, extent and depth.

    ``blocks`` has ``block_lon, block_lat, year, month, availability_mean``,
    one row per 1-degree block and month. A block is in drought while its mean
    availability is below zero. Droughts of a block in consecutive months, and
    of blocks side by side in one month, are one event, and so is all that
    such steps connect; an event may split, merge and move. It is named by its
    first month and the smallest block there. Null and NaN means are no
    drought.

    A block-month has at most three links to later or larger neighbours, so
    the graph grows with the table, whatever the size of an event.
    """
    mi, lon, lat = F.col("mi"), F.col("block_lon"), F.col("block_lat")
    dry = stored(
        blocks.where("availability_mean < 0")
        .withColumn("mi", month_index(F.col("year"), F.col("month")))
        .select(_block_month(mi, lon, lat).alias("u"), "mi", "block_lon", "block_lat", "availability_mean"),
        "dry-blocks",
    )
    after = F.array(_block_month(mi + 1, lon, lat), _block_month(mi, lon + 1, lat), _block_month(mi, lon, lat + 1))
    links = dry.select("u", F.explode(after).alias("v")).join(dry.select(F.col("u").alias("v")), "v", "left_semi")
    monthly = (
        dry.join(component_labels(links.select("u", "v")), "u", "left")
        .groupBy(F.coalesce("label", "u").alias("event"), "mi")
        .agg(F.count(F.lit(1)).alias("n"), F.min("availability_mean").alias("lowest"))
    )
    events = monthly.groupBy("event").agg(
        F.max("mi").alias("last"), F.sum("n").alias("block_months"), F.max("n").alias("max_blocks"), F.min("lowest").alias("min_availability")
    )
    return events.select(
        _first_day(F.shiftright("event", 32)).alias("start_month"),
        (F.shiftright("event", 16).bitwiseAND(0xFFFF) - 32768).cast("int").alias("block_lon"),
        (F.col("event").bitwiseAND(0xFFFF) - 32768).cast("int").alias("block_lat"),
        _first_day(F.col("last")).alias("end_month"),
        "block_months",
        "max_blocks",
        "min_availability",
    )


def drought_events(spark: SparkSession, base_dir: str, wb: DataFrame | None = None) -> DataFrame:
    """Where and when each drought began, how long it lasted, how far it spread and how deep it went."""
    return track_droughts(coarse_grid_aggregate(spark, base_dir, wb))


DROUGHT_EVENTS_SQL = over_water_balance("""
, d AS (
  SELECT CAST(floor(lon) AS INT) AS x, CAST(floor(lat) AS INT) AS y, year * 12 + month AS t,
         avg(disponibilidade_hidrica) AS a
  FROM wb GROUP BY 1, 2, 3 HAVING avg(disponibilidade_hidrica) < 0
),
n AS (SELECT *, row_number() OVER (ORDER BY t, x, y) AS id FROM d),
e AS (
  SELECT a.id AS u, b.id AS v FROM n a JOIN n b ON abs(a.t - b.t) + abs(a.x - b.x) + abs(a.y - b.y) = 1
),
reach AS (SELECT id, id AS root FROM n UNION SELECT e.v, r.root FROM reach r JOIN e ON e.u = r.id AND r.root < e.v),
label AS (SELECT id, min(root) AS root FROM reach GROUP BY id),
m AS (SELECT root, t, count(*) AS c, min(a) AS a FROM n JOIN label USING (id) GROUP BY ALL),
g AS (SELECT root, max(t) AS last, CAST(sum(c) AS BIGINT) AS block_months, max(c) AS max_blocks, min(a) AS a FROM m GROUP BY root)
SELECT make_date((n.t - 1) // 12, (n.t - 1) % 12 + 1, 1) AS start_month, n.x AS block_lon, n.y AS block_lat,
       make_date((g.last - 1) // 12, (g.last - 1) % 12 + 1, 1) AS end_month,
       g.block_months, g.max_blocks, g.a AS min_availability
FROM g JOIN n ON n.id = g.root
""")
