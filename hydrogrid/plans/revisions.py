"""What republished granules changed in the water balance."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid.functions import units
from hydrogrid.operators.cells import CELL, best_of_both, usable_land, usable_precip, with_cell_keys, with_coordinates
from hydrogrid.operators.series import capped_running_sum
from hydrogrid.plans.water_balance import WATER_BALANCE_CTES, read_inputs
from hydrogrid.sources.tables import read_table


def republished_granules(catalog: DataFrame) -> DataFrame:
    """Ids of all entries but the first published one (then the smallest id) of each title."""
    first = catalog.groupBy("title").agg(F.min(F.struct("updated", "granule_id"))["granule_id"].alias("granule_id"))
    return catalog.select("granule_id").join(first, "granule_id", "left_anti")


def compare_with_originals(land: DataFrame, precip: DataFrame, republished: DataFrame) -> DataFrame:
    """Balance and availability of each cell-month without and with republished rows.

    Both versions come from one aggregation of the tables and one shuffle by
    cell. A month that one version lacks is null there and passes its
    availability on unchanged. Rows of granules that ``republished`` (one
    column, ``granule_id``, without repeats) doesn't list count in both.
    """
    marks = republished.withColumn("again", F.lit(True))
    original = F.col("again").isNull()
    evap = F.struct((-F.col("granule_id")).alias("g"), F.col("Evap_tavg").alias("v"))
    rain = F.struct((-F.col("granule_id")).alias("g"), F.col("value").cast("float").alias("v"))
    months = best_of_both(
        with_cell_keys(usable_land(land)).join(marks, "granule_id", "left"),
        usable_precip(precip).join(marks, "granule_id", "left"),
        {"evap_after": evap, "evap_before": F.when(original, evap)},
        {"rain_after": rain, "rain_before": F.when(original, rain)},
    )
    out = months
    for side in ("before", "after"):
        value = units.scale(f"rain_{side}.v", units.PRECIPITATION_FACTOR) - units.scale(f"evap_{side}.v", units.EVAPOTRANSPIRATION_FACTOR)
        out = out.withColumn(f"exact_{side}", value)
    out = out.where("exact_before IS NOT NULL OR exact_after IS NOT NULL").select(*CELL, "year", "month", "exact_before", "exact_after")
    for side in ("before", "after"):
        # Adding zero leaves a capped sum as it is, so months that a side lacks don't count.
        out = out.withColumn("step", F.coalesce(f"exact_{side}", F.lit(0.0)))
        out = capped_running_sum(out, "step", CELL, ["year", "month"], cap=units.AVAILABILITY_CAP, out=f"sum_{side}").drop("step")
    return with_coordinates(out).select(
        "lon", "lat", "year", "month",
        *(F.col(f"exact_{side}").cast("float").cast("double").alias(f"balance_{side}") for side in ("before", "after")),
        *(F.when(F.col(f"exact_{side}").isNotNull(), F.col(f"sum_{side}")).alias(f"availability_{side}") for side in ("before", "after")),
    )


def reprocessing_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """How republished granules changed the balance and the availability, later months included."""
    land, precip = read_inputs(spark, base_dir)
    return compare_with_originals(land, precip, republished_granules(read_table(spark, base_dir, "granule_catalog")))


def _over_originals(ctes: str) -> str:
    """The reference SQL of the water balance over the rows of original granules."""
    ctes = re.sub(r"\b(land_best|precip_best|wb_joined|wb_rec|water_balance|wb)\b", r"\1_before", ctes)
    return re.sub(r"\b(land_surface|precip_monthly)\b", r"original_\1", ctes)


REPROCESSING_IMPACT_SQL = f"""WITH RECURSIVE again AS (
  SELECT granule_id FROM (
    SELECT granule_id, row_number() OVER (PARTITION BY title ORDER BY updated, granule_id) AS n FROM granule_catalog
  ) WHERE n > 1
),
original_land_surface AS (SELECT * FROM land_surface WHERE granule_id NOT IN (SELECT granule_id FROM again)),
original_precip_monthly AS (SELECT * FROM precip_monthly WHERE granule_id NOT IN (SELECT granule_id FROM again)),
{_over_originals(WATER_BALANCE_CTES)},
{WATER_BALANCE_CTES}
SELECT lon, lat, year, month, b.balanco_hidrico AS balance_before, a.balanco_hidrico AS balance_after,
       b.disponibilidade_hidrica AS availability_before, a.disponibilidade_hidrica AS availability_after
FROM wb_before b FULL JOIN wb a USING (lon, lat, year, month)
"""
