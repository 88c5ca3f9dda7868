"""Streaming and incremental forms of the jobs.

Each function runs its stream over the tables in ``base_dir`` until every
file available now is processed (the same code runs continuously with a
processing-time trigger), keeping state and progress under a fresh folder in
the shared checkpoint location, and returns the table the stream maintains.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrogrid import schemas, session
from hydrogrid.plans.catalog_jobs import CATALOG_LATEST_VERSION_SQL
from hydrogrid.plans.ingest import _flatten_sql
from hydrogrid.plans.precip_jobs import QUARANTINE_INVALID_EXTRACT_SQL
from hydrogrid.plans.water_balance import PRECIP_BEST_CTE, WATER_BALANCE_SQL
from hydrogrid.sources.tables import read_table
from hydrogrid.streaming.availability import AvailabilityStream
from hydrogrid.streaming.checks import ExtractChecksStream
from hydrogrid.streaming.common import read_or_empty, table_location
from hydrogrid.streaming.granules import GranuleIngestStream
from hydrogrid.streaming.manifest import CatalogManifestStream
from hydrogrid.streaming.precip_totals import PrecipTotalsStream
from hydrogrid.streaming.water_balance import WaterBalanceStream


FILES = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("run", T.IntegerType()),
        T.StructField("file", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified", T.TimestampType()),
    ]
)


def _table_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Files of tables, with the size and time that tell whether one was rewritten."""
    found = [spark.read.parquet(p).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct() for p in paths]
    return reduce(DataFrame.unionByName, found).toDF("file", "size", "modified")


def refresh_water_balance(spark: SparkSession, land_path: str, precip_path: str, root: str) -> DataFrame:
    """Bring the water-balance table under ``root`` up to date with all rows
    that the two tables hold now.

    New files are merged in, and only cells with new input are recomputed.
    When a file that was read before has been rewritten or removed, its old
    rows can't be told from others any more, so the table is built anew beside
    the old one. Safe to rerun and to resume after a stop: the files are noted
    before any of their rows are stored, so the next run knows what a stopped
    one may have read. Files must not be rewritten while a refresh runs.
    """
    session.prepare(spark)
    now = _table_files(spark, land_path, precip_path)
    noted = read_or_empty(spark, f"{root}/files", FILES)
    version, run = noted.agg(F.coalesce(F.max("version"), F.lit(0)), F.coalesce(F.max("run"), F.lit(0))).first()
    if noted.where(F.col("run") == run).join(now, ["file", "size", "modified"], "left_anti").limit(1).count():
        version += 1
    job = WaterBalanceStream(f"{root}/version-{version}")
    now.select(F.lit(version).alias("version"), F.lit(run + 1).alias("run"), "file", "size", "modified").write.mode("append").parquet(f"{root}/files")
    patterns = [p.removesuffix("t") + "[t]" if p.endswith(".parquet") else p for p in (land_path, precip_path)]
    job.run_available(spark, *patterns)
    return job.table(spark)


def water_balance_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """An incremental refresh of the water-balance table from the tables in
    ``base_dir`` into fresh state."""
    root = session.scratch_dir(spark, "water_balance_incremental")
    return refresh_water_balance(spark, f"{base_dir}/land_surface.parquet", f"{base_dir}/precip_monthly.parquet", root)


def stream_water_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """The water-balance table maintained from streams of land and
    precipitation rows."""
    session.prepare(spark)
    job = WaterBalanceStream(session.scratch_dir(spark, "stream_water_balance"))
    job.run_available(spark, table_location(base_dir, "land_surface"), table_location(base_dir, "precip_monthly"))
    return job.table(spark)


def stream_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Water availability per cell and month, continued from each cell's stored state."""
    session.prepare(spark)
    job = AvailabilityStream(session.scratch_dir(spark, "stream_availability"))
    job.run_available(spark, table_location(base_dir, "land_surface"), table_location(base_dir, "precip_monthly"))
    return job.table(spark)


STREAM_AVAILABILITY_SQL = f"""
SELECT lon, lat, year, month, CAST(precipitation AS DOUBLE) AS precipitation, CAST(evapotranspiracao AS DOUBLE) AS evapotranspiracao,
       CAST(balanco_hidrico AS DOUBLE) AS balanco_hidrico, disponibilidade_hidrica
FROM ({WATER_BALANCE_SQL})
"""

WATER_BALANCE_INCREMENTAL_SQL = WATER_BALANCE_SQL
STREAM_WATER_BALANCE_SQL = WATER_BALANCE_SQL


def stream_precip_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly precipitation totals over the study box, maintained from a stream."""
    session.prepare(spark)
    job = PrecipTotalsStream(session.scratch_dir(spark, "stream_precip_monthly_totals"))
    job.run_available(spark, table_location(base_dir, "precip_monthly"))
    return job.table(spark)


STREAM_PRECIP_MONTHLY_TOTALS_SQL = f"""
WITH {PRECIP_BEST_CTE}
SELECT year, month, count(*) AS cells, avg(CAST(precipitation AS DOUBLE)) AS precip_mean,
       max(CAST(precipitation AS DOUBLE)) AS precip_max
FROM precip_best GROUP BY year, month
"""


def stream_catalog_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest-version manifest maintained from a stream of catalog entries."""
    session.prepare(spark)
    job = CatalogManifestStream(session.scratch_dir(spark, "stream_catalog_upsert"))
    job.run_available(spark, table_location(base_dir, "granule_catalog"))
    return job.table(spark)


STREAM_CATALOG_UPSERT_SQL = CATALOG_LATEST_VERSION_SQL


def stream_extract_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table of extracted rows, maintained from a stream."""
    session.prepare(spark)
    job = ExtractChecksStream(session.scratch_dir(spark, "stream_extract_quarantine"))
    units = read_table(spark, base_dir, "variable_units")
    job.run_available(spark, table_location(base_dir, "precip_extract"), units)
    return job.quarantine_table(spark)


STREAM_EXTRACT_QUARANTINE_SQL = QUARANTINE_INVALID_EXTRACT_SQL


def stream_granule_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long rows of every staged granule, maintained from a stream."""
    session.prepare(spark)
    job = GranuleIngestStream(session.scratch_dir(spark, "stream_granule_ingest"))
    job.run_available(spark, table_location(base_dir, "dense_granules"))
    return job.table(spark)


STREAM_GRANULE_INGEST_SQL = _flatten_sql(
    f"short_name IN ('{schemas.PRECIP_PRODUCT}', '{schemas.LAND_PRODUCT}')", ("precipitation", "Evap_tavg")
).replace("SELECT granule_id, to_timestamp", "SELECT granule_id, short_name, to_timestamp") + """
SELECT granule_id, short_name, time, round_even(lon, 2) AS lon, round_even(lat, 2) AS lat,
       CASE WHEN short_name = 'PRECIP_M_V7' THEN precipitation ELSE Evap_tavg END AS value,
       CAST(year(time AT TIME ZONE 'UTC') AS INT) AS year, CAST(month(time AT TIME ZONE 'UTC') AS INT) AS month
FROM flat
"""
