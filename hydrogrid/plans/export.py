"""Exports and SQL access.

* Slim exports: a table narrowed to a few columns, written as Parquet and as
  CSV in one job (the narrow projection reaches the Parquet scan, so only the
  kept columns are read).
* SQL views: the raw and processed tables registered under stable names so
  analysis queries and dashboards can use Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hydrogrid import schemas, session
from hydrogrid.plans.water_balance import water_balance
from hydrogrid.sources import sinks
from hydrogrid.sources.tables import read_table

LAND_SLIM = ("time", "lon", "lat", "Evap_tavg", "Tair_f_tavg")
PRECIP_SLIM = ("time_bnds", "latitude", "longitude", "precipitation")


def narrow(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly ``columns`` in that order; a missing column is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns: {', '.join(missing)}")
    return df.select(*columns)


def slim_export_land(spark: SparkSession, base_dir: str) -> DataFrame:
    """The land table narrowed to time, coordinates, evapotranspiration and
    air temperature, every row kept."""
    session.prepare(spark)
    return narrow(read_table(spark, base_dir, "land_surface"), LAND_SLIM)


SLIM_EXPORT_LAND_SQL = "SELECT time, lon, lat, Evap_tavg, Tair_f_tavg FROM land_surface"


def slim_export_precip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extracted precipitation table narrowed to time bound, coordinates
    and precipitation, values unchanged (fill values and NaN kept)."""
    session.prepare(spark)
    return narrow(read_table(spark, base_dir, "precip_extract"), PRECIP_SLIM)


SLIM_EXPORT_PRECIP_SQL = "SELECT time_bnds, latitude, longitude, precipitation FROM precip_extract"


def write_slim(df: DataFrame, parquet_path: str, csv_path: str) -> None:
    """Write a narrowed table as Parquet and as CSV with a header line.

    The narrowed rows are written to Parquet first; the CSV is produced from
    that Parquet output, so the source is scanned once.
    """
    sinks.write_parquet(df, parquet_path)
    written = df.sparkSession.read.schema(df.schema).parquet(parquet_path)
    sinks.write_csv(written, csv_path)


def register_views(spark: SparkSession, base_dir: str, prefix: str = "", balance_path: str | None = None) -> list[str]:
    """Register the raw tables and the processed water-balance table as
    temporary views; returns the view names.

    ``balance_path`` names a stored water-balance table. Without it, every
    query on that view computes the balance again.
    """
    session.prepare(spark)
    names = []
    for name in ("land_surface", "precip_monthly", "precip_extract", "granule_catalog", "clip_boxes"):
        read_table(spark, base_dir, name).createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    if balance_path:
        balance = spark.read.schema(schemas.WATER_BALANCE).parquet(balance_path).select(*schemas.WATER_BALANCE.names)
    else:
        balance = water_balance(read_table(spark, base_dir, "land_surface"), read_table(spark, base_dir, "precip_monthly"))
    balance.createOrReplaceTempView(prefix + "water_balance")
    names.append(prefix + "water_balance")
    return names


# Dashboard series over the registered views (Spark SQL).
DASHBOARD_SQL = """
SELECT year, month, count(*) AS cells,
       avg(precipitation) AS precip_mean,
       avg(evapotranspiracao) AS evap_mean,
       avg(balanco_hidrico) AS balance_mean,
       avg(disponibilidade_hidrica) AS availability_mean,
       count_if(coalesce(disponibilidade_hidrica < 0, false)) AS cells_in_deficit
FROM water_balance
GROUP BY year, month
"""


def sql_views(spark: SparkSession, base_dir: str, balance_path: str | None = None) -> DataFrame:
    """Register the views and run the dashboard's monthly series through SQL."""
    register_views(spark, base_dir, balance_path=balance_path)
    return spark.sql(DASHBOARD_SQL)
