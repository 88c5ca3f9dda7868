"""The water-balance job and its variants.

For each 0.1-degree cell inside the study box and each month, the job keeps
one land-surface delivery and one precipitation value, joins them, converts
units and accumulates precipitation minus evapotranspiration into a running
water availability capped at 100 (overflow is lost, there is no floor).

Physical plan: both products are projected and filtered at the scan (the
box reaches the Parquet reader) and unioned. Keeping one delivery per
cell-month and aligning the two products is a single aggregation keyed by
integer cell and month, aggregated partially before its shuffle, so repeated
deliveries of a cell-month collapse on the map side however many there are.
The aligned rows (one per cell-month) are then shuffled once more, by cell,
and each cell's months are folded in order into the running availability.
No other shuffle and no Python run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid import schemas, session
from hydrogrid.functions import units
from hydrogrid.functions.coords import STUDY_BOX, Box
from hydrogrid.functions.timefn import unix_seconds_utc
from hydrogrid.operators.cells import (
    CELL,
    CELL_MONTH,
    usable_land,
    usable_precip,
    with_cell_keys,
    with_coordinates,
)
from hydrogrid.operators.series import capped_running_sum
from hydrogrid.sources.tables import read_table

# Land columns the processed table needs from the winning delivery.
LAND_FIELDS = (
    "time",
    "Evap_tavg",
    *schemas.PASS_THROUGH_VARIABLES,
    *(k for k, _ in schemas.SOIL_TEMPERATURES),
)

_PRECIP_ORDER = "struct<g:bigint,v:float>"
_LAND_ORDER = "struct<g:bigint,e:float>"


def align_cell_months(
    land_rows: DataFrame, precip_rows: DataFrame, land_fields=LAND_FIELDS
) -> DataFrame:
    """Join one land delivery and one precipitation value per cell-month.

    ``land_rows``: usable land rows with ``cx, cy, year, month, granule_id``
    and ``land_fields``. ``precip_rows``: ``cx, cy, year, month, value,
    granule_id``. Each side keeps its largest granule_id, then its smallest
    value (evapotranspiration for land). Only cell-months present on both
    sides are returned, as ``cx, cy, year, month, land (struct), value``.
    The aggregation runs partially before its shuffle, so copies of a
    cell-month never gather in one task.
    """
    land_part = land_rows.select(
        *CELL_MONTH,
        F.struct(*land_fields).alias("land"),
        F.struct(
            (-F.col("granule_id")).alias("g"), F.col("Evap_tavg").alias("e")
        ).alias("land_order"),
        F.lit(None).cast("float").alias("value"),
        F.lit(None).cast(_PRECIP_ORDER).alias("value_order"),
    )
    land_type = land_part.schema["land"].dataType
    precip_part = precip_rows.select(
        *CELL_MONTH,
        F.lit(None).cast(land_type).alias("land"),
        F.lit(None).cast(_LAND_ORDER).alias("land_order"),
        F.col("value").cast("float").alias("value"),
        F.struct(
            (-F.col("granule_id")).alias("g"), F.col("value").cast("float").alias("v")
        ).alias("value_order"),
    )
    return (
        land_part.unionByName(precip_part)
        .groupBy(*CELL_MONTH)
        .agg(
            F.min_by("land", "land_order").alias("land"),
            F.min_by("value", "value_order").alias("value"),
        )
        .where(F.col("land").isNotNull() & F.col("value").isNotNull())
    )


def _land_rows(land: DataFrame, box: Box, fields=LAND_FIELDS) -> DataFrame:
    """Usable land rows inside the box with integer cell keys."""
    cols = ["lon", "lat", "year", "month", "granule_id", *dict.fromkeys(fields)]
    return with_cell_keys(usable_land(land, box).select(*cols))


def water_balance(
    land: DataFrame,
    precip: DataFrame,
    box: Box = STUDY_BOX,
    cap: float = units.AVAILABILITY_CAP,
    precipitation_factor=units.PRECIPITATION_FACTOR,
    evapotranspiration_factor=units.EVAPOTRANSPIRATION_FACTOR,
    keep_cell_keys: bool = False,
    variables: Sequence[str] | None = None,
    availability: bool = True,
    opening: DataFrame | None = None,
) -> DataFrame:
    """The 36-column processed table from the long land and precipitation tables.

    precipitation = rate x ``precipitation_factor`` (default 1000);
    evapotranspiracao = Evap_tavg x ``evapotranspiration_factor`` (default the
    seconds of 30 days); balanco_hidrico = their difference; soil temperatures
    in Celsius; date = Unix seconds of the land time. Arithmetic is in double
    and narrowed to the output types once, after the running availability.
    Factors may be Columns over ``year``/``month`` for calendar-exact units.

    ``variables`` limits the land variables that are passed through (default:
    all), and without ``availability`` the running balance is left out. The
    fold of the running balance packs a cell's rows together, which hides
    unused columns from Spark, so readers of a few columns should name them.
    ``opening`` (cx, cy, opening) holds the availability that cells continue
    from, where the tables begin later than the series; others start at 0.
    """
    passed, soil = _passed_on(variables)
    fields = ("time", "Evap_tavg", *passed, *(k for k, _ in soil))
    aligned = align_cell_months(_land_rows(land, box, fields), usable_precip(precip, box), fields)
    return balance_of_aligned(aligned, cap, precipitation_factor, evapotranspiration_factor, keep_cell_keys, variables, availability, opening)


def balance_of_aligned(
    aligned: DataFrame,
    cap: float = units.AVAILABILITY_CAP,
    precipitation_factor=units.PRECIPITATION_FACTOR,
    evapotranspiration_factor=units.EVAPOTRANSPIRATION_FACTOR,
    keep_cell_keys: bool = False,
    variables: Sequence[str] | None = None,
    availability: bool = True,
    opening: DataFrame | None = None,
) -> DataFrame:
    """:func:`water_balance` of products that are already aligned, as by :func:`align_cell_months`."""
    passed, soil = _passed_on(variables)
    staged = aligned.select(
        *CELL_MONTH,
        "land",
        units.scale("value", precipitation_factor).alias("_precip"),
        units.scale("land.Evap_tavg", evapotranspiration_factor).alias("_evap"),
    ).withColumn("_balance", F.col("_precip") - F.col("_evap"))
    series = staged
    if availability:
        if opening is not None:
            staged = staged.join(opening, list(CELL), "left").withColumn("opening", F.coalesce("opening", F.lit(0.0)))
        series = capped_running_sum(
            staged, "_balance", CELL, ["year", "month"], cap=cap, out="disponibilidade_hidrica",
            opening=None if opening is None else "opening",
        )
    out = with_coordinates(series).select(
        *(["cx", "cy"] if keep_cell_keys else []),
        "lon",
        "lat",
        "year",
        "month",
        F.col("_precip").cast("float").alias("precipitation"),
        *(F.col(f"land.{v}").alias(v) for v in passed),
        *(
            units.kelvin_to_celsius(f"land.{k}").cast("float").alias(c)
            for k, c in soil
        ),
        unix_seconds_utc("land.time").alias("date"),
        F.col("_evap").cast("float").alias("evapotranspiracao"),
        F.col("_balance").cast("float").alias("balanco_hidrico"),
        *(["disponibilidade_hidrica"] if availability else []),
    )
    return out


def _passed_on(variables: Sequence[str] | None) -> tuple[list[str], list[tuple[str, str]]]:
    """Land variables of the output, and soil temperatures with their output names."""
    passed = [v for v in schemas.PASS_THROUGH_VARIABLES if variables is None or v in variables]
    return passed, [(k, c) for k, c in schemas.SOIL_TEMPERATURES if variables is None or c in variables]


def read_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    session.prepare(spark)
    return read_table(spark, base_dir, "land_surface"), read_table(spark, base_dir, "precip_monthly")


def water_balance_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The processed water-balance table over the tables in ``base_dir``."""
    land, precip = read_inputs(spark, base_dir)
    return water_balance(land, precip)


def write_water_balance(df: DataFrame, path: str) -> None:
    """Replace the whole output, laid out as ``year=/month=`` partitions.

    Rows are rebalanced by month before writing so each month is written by a
    few tasks rather than by every task (bounded file count per month); the
    adaptive planner splits oversized months.
    """
    (
        df.hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(path)
    )


def analysis_input(
    spark: SparkSession, base_dir: str, variables: Sequence[str] = (), availability: bool = False
) -> DataFrame:
    """Water-balance rows with float columns widened to double, as the
    analysis queries read them, with only the land variables and, if asked
    for, the running availability that an analysis needs. Keeps the integer cell keys ``cx``/``cy``,
    by which the rows are already hash-partitioned."""
    land, precip = read_inputs(spark, base_dir)
    wb = water_balance(land, precip, keep_cell_keys=True, variables=variables, availability=availability)
    return wb.select(
        *(
            F.col(f.name).cast("double").alias(f.name)
            if f.dataType.simpleString() == "float"
            else F.col(f.name)
            for f in wb.schema.fields
        )
    )


def processed_input(spark: SparkSession, path: str) -> DataFrame:
    """A stored water-balance table (as written by :func:`write_water_balance`)
    in the shape the analyses read: floats widened to double and integer cell
    keys added. Lets many analyses run on one computed table; filters on
    year and month prune its partitions."""
    session.prepare(spark)
    stored = spark.read.schema(schemas.WATER_BALANCE).parquet(path)
    widened = stored.select(
        *(
            F.col(f.name).cast("double").alias(f.name)
            if f.dataType.simpleString() == "float"
            else F.col(f.name)
            for f in schemas.WATER_BALANCE.fields
        )
    )
    return with_cell_keys(widened).select("cx", "cy", *schemas.WATER_BALANCE.names)


def _water_balance_doubles(aligned: DataFrame, precip_factor, evap_factor, cap: float) -> DataFrame:
    staged = aligned.select(
        *CELL_MONTH,
        units.scale("value", precip_factor).alias("precipitation"),
        units.scale("land.Evap_tavg", evap_factor).alias("evapotranspiracao"),
    ).withColumn("balanco_hidrico", F.col("precipitation") - F.col("evapotranspiracao"))
    series = capped_running_sum(
        staged, "balanco_hidrico", CELL, ["year", "month"], cap=cap, out="disponibilidade_hidrica"
    )
    return with_coordinates(series).select(
        "lon",
        "lat",
        "year",
        "month",
        "precipitation",
        "evapotranspiracao",
        "balanco_hidrico",
        "disponibilidade_hidrica",
    )


def water_balance_calendar_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Water balance with calendar-exact units, all in double.

    precipitation = rate (mm/h) x 24 x days of the month; evapotranspiracao =
    Evap_tavg (mm/s) x 86400 x days of the month.
    """
    land, precip = read_inputs(spark, base_dir)
    aligned = align_cell_months(
        _land_rows(land, STUDY_BOX, ("Evap_tavg",)), usable_precip(precip), ("Evap_tavg",)
    )
    return _water_balance_doubles(
        aligned,
        units.hours_in_month("year", "month"),
        units.seconds_in_month("year", "month"),
        units.AVAILABILITY_CAP,
    )


def extract_precip_rows(extract: DataFrame, box: Box | None = STUDY_BOX, extra: Sequence[str] = ()) -> DataFrame:
    """Usable extracted precipitation (fill values masked), clipped on the raw
    coordinates, snapped, with year and month from the time bound."""
    with_month = extract.withColumns(
        {"year": F.year("time_bnds"), "month": F.month("time_bnds")}
    )
    return usable_precip(
        with_month, box, value="precipitation", lon="longitude", lat="latitude", fill=-9999.9, extra=extra
    )


def water_balance_from_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Water balance from the locally extracted precipitation table, in double."""
    session.prepare(spark)
    land = read_table(spark, base_dir, "land_surface")
    extract = read_table(spark, base_dir, "precip_extract")
    aligned = align_cell_months(
        _land_rows(land, STUDY_BOX, ("Evap_tavg",)), extract_precip_rows(extract), ("Evap_tavg",)
    )
    return _water_balance_doubles(
        aligned, units.PRECIPITATION_FACTOR, units.EVAPOTRANSPIRATION_FACTOR, units.AVAILABILITY_CAP
    )


# Reference SQL (DuckDB dialect) over the raw tables. The availability is a
# recursive fold, independent of the window closed form used above. NaN is
# tested through its text form: DuckDB folds isnan() on a Parquet column to
# false from column statistics that leave NaN out.
def _wb_select_list() -> str:
    passthrough = ", ".join(f"j.{v}" for v in schemas.PASS_THROUGH_VARIABLES)
    temps = ", ".join(
        f"CAST(CAST(j.{k} AS DOUBLE) - 273.15 AS FLOAT) AS {c}" for k, c in schemas.SOIL_TEMPERATURES
    )
    return (
        "j.lon, j.lat, j.year, j.month, CAST(j.p_d AS FLOAT) AS precipitation, "
        f"{passthrough}, {temps}, "
        "date_diff('second', TIMESTAMP '1970-01-01 00:00:00', j.time) AS date, "
        "CAST(j.e_d AS FLOAT) AS evapotranspiracao, CAST(j.b_d AS FLOAT) AS balanco_hidrico, "
        "r.s AS disponibilidade_hidrica"
    )


# The precipitation side of the water balance as a DuckDB CTE.
PRECIP_BEST_CTE = """precip_best AS (
  SELECT lon, lat, year, month, precipitation FROM (
    SELECT round(CAST(lon AS DOUBLE), 2) AS lon, round(CAST(lat AS DOUBLE), 2) AS lat,
           year, month, precipitation,
           row_number() OVER (PARTITION BY round(CAST(lon AS DOUBLE), 2), round(CAST(lat AS DOUBLE), 2),
                                           year, month
                              ORDER BY granule_id DESC, precipitation ASC) AS rn
    FROM precip_monthly
    WHERE precipitation IS NOT NULL AND CAST(precipitation AS VARCHAR) <> 'nan'
      AND CAST(lon AS DOUBLE) BETWEEN -73.99 AND -34.79
      AND CAST(lat AS DOUBLE) BETWEEN -33.75 AND 5.27
  ) WHERE rn = 1
)
"""

# The extracted precipitation side, fill values masked, as a DuckDB CTE.
EXTRACT_BEST_CTE = """precip_best AS (
  SELECT lon, lat, year, month, precipitation FROM (
    SELECT round(CAST(longitude AS DOUBLE), 2) AS lon, round(CAST(latitude AS DOUBLE), 2) AS lat,
           CAST(year(time_bnds) AS INT) AS year, CAST(month(time_bnds) AS INT) AS month, precipitation,
           row_number() OVER (PARTITION BY round(CAST(longitude AS DOUBLE), 2),
                                           round(CAST(latitude AS DOUBLE), 2),
                                           year(time_bnds), month(time_bnds)
                              ORDER BY granule_id DESC, precipitation ASC) AS rn
    FROM precip_extract
    WHERE precipitation IS NOT NULL AND CAST(precipitation AS VARCHAR) <> 'nan'
      AND precipitation <> CAST(-9999.9 AS FLOAT)
      AND CAST(longitude AS DOUBLE) BETWEEN -73.99 AND -34.79
      AND CAST(latitude AS DOUBLE) BETWEEN -33.75 AND 5.27
  ) WHERE rn = 1
)
"""

# The land side of the water balance as a DuckDB CTE.
LAND_BEST_CTE = """land_best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY lon, lat, year, month
                                 ORDER BY granule_id DESC, Evap_tavg ASC) AS rn
    FROM land_surface
    WHERE Evap_tavg IS NOT NULL AND CAST(Evap_tavg AS VARCHAR) <> 'nan'
      AND lon BETWEEN -73.99 AND -34.79 AND lat BETWEEN -33.75 AND 5.27
  ) WHERE rn = 1
)
"""

WATER_BALANCE_CTES = f"""
{LAND_BEST_CTE},
{PRECIP_BEST_CTE},
wb_joined AS (
  SELECT l.*, CAST(p.precipitation AS DOUBLE) * 1000 AS p_d,
         CAST(l.Evap_tavg AS DOUBLE) * 2592000 AS e_d,
         CAST(p.precipitation AS DOUBLE) * 1000 - CAST(l.Evap_tavg AS DOUBLE) * 2592000 AS b_d,
         row_number() OVER (PARTITION BY l.lon, l.lat ORDER BY l.year, l.month) AS n
  FROM land_best l JOIN precip_best p
    ON l.lon = p.lon AND l.lat = p.lat AND l.year = p.year AND l.month = p.month
),
wb_rec AS (
  SELECT lon, lat, n, least(b_d, 100.0) AS s FROM wb_joined WHERE n = 1
  UNION ALL
  SELECT j.lon, j.lat, j.n, least(r.s + j.b_d, 100.0)
  FROM wb_rec r JOIN wb_joined j ON j.lon = r.lon AND j.lat = r.lat AND j.n = r.n + 1
),
water_balance AS (
  SELECT {_wb_select_list()}
  FROM wb_joined j JOIN wb_rec r ON j.lon = r.lon AND j.lat = r.lat AND j.n = r.n
),
wb AS (
  SELECT lon, lat, year, month,
         CAST(precipitation AS DOUBLE) AS precipitation,
         CAST(evapotranspiracao AS DOUBLE) AS evapotranspiracao,
         CAST(balanco_hidrico AS DOUBLE) AS balanco_hidrico,
         disponibilidade_hidrica,
         CAST(Rainf_f_tavg AS DOUBLE) AS Rainf_f_tavg
  FROM water_balance
)
"""

WATER_BALANCE_SQL = f"WITH RECURSIVE {WATER_BALANCE_CTES} SELECT * FROM water_balance"


def over_water_balance(sql_body: str) -> str:
    """Reference SQL of an analysis over the water-balance rows (view ``wb``,
    floats widened to double). ``sql_body`` may start with more CTEs as
    ``, name AS (...)`` followed by its final SELECT."""
    return f"WITH RECURSIVE {WATER_BALANCE_CTES} {sql_body}"


def _doubles_sql(precip_source_cte: str, precip_factor: str, evap_factor: str) -> str:
    return f"""WITH RECURSIVE {LAND_BEST_CTE},
{precip_source_cte},
j0 AS (
  SELECT l.lon, l.lat, l.year, l.month,
         CAST(p.precipitation AS DOUBLE) * {precip_factor} AS precipitation,
         CAST(l.Evap_tavg AS DOUBLE) * {evap_factor} AS evapotranspiracao
  FROM land_best l JOIN precip_best p
    ON l.lon = p.lon AND l.lat = p.lat AND l.year = p.year AND l.month = p.month
),
j AS (
  SELECT *, precipitation - evapotranspiracao AS b,
         row_number() OVER (PARTITION BY lon, lat ORDER BY year, month) AS n
  FROM j0
),
r AS (
  SELECT lon, lat, n, least(b, 100.0) AS s FROM j WHERE n = 1
  UNION ALL
  SELECT j.lon, j.lat, j.n, least(r.s + j.b, 100.0)
  FROM r JOIN j ON j.lon = r.lon AND j.lat = r.lat AND j.n = r.n + 1
)
SELECT j.lon, j.lat, j.year, j.month, j.precipitation, j.evapotranspiracao,
       j.b AS balanco_hidrico, r.s AS disponibilidade_hidrica
FROM j JOIN r ON j.lon = r.lon AND j.lat = r.lat AND j.n = r.n
"""


WATER_BALANCE_CALENDAR_UNITS_SQL = _doubles_sql(
    PRECIP_BEST_CTE,
    "24 * day(last_day(make_date(l.year, l.month, 1)))",
    "86400 * day(last_day(make_date(l.year, l.month, 1)))",
)

WATER_BALANCE_FROM_EXTRACT_SQL = _doubles_sql(
    EXTRACT_BEST_CTE,
    "1000",
    "2592000",
)
