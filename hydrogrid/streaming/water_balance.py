"""Keeping the water-balance table current as land and precipitation rows
arrive, late months and republished granules included.

State (under ``root``):

* ``state/land`` and ``state/precip``: the best delivery seen so far per
  cell-month (the same choice the batch job makes), stored with the raw
  table columns by year and month.
* ``output``: the 36-column water-balance table, partitioned by year and
  month.

Per micro-batch: merge the batch into the state of the months it holds; continue
the series of every touched cell from its stored availability before the
earliest month of the batch; replace the output from that month onwards,
keeping the rows of untouched cells. A
change to one month can change every later month of a cell, but no earlier
one, so a new month leaves the files of all earlier months as they are.

Progress is recorded by Structured Streaming's checkpoint: a stopped run
resumes at the first unfinished batch, which is replayed idempotently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid import schemas
from hydrogrid.functions.coords import STUDY_BOX, hundredths, snap
from hydrogrid.operators.cells import one_per_key, usable_land
from hydrogrid.plans.water_balance import water_balance
from hydrogrid.streaming.common import (
    MONTH,
    launch,
    distinct_values,
    partition_filter,
    read_or_empty,
    replace_partitions,
    table_stream,
)

def _land_cells(df: DataFrame):
    return hundredths("lon"), hundredths("lat")


def _precip_cells(df: DataFrame):
    return hundredths(snap("lon")), hundredths(snap("lat"))


@dataclass
class WaterBalanceStream:
    """State and output locations of one continuously maintained table."""

    root: str

    @property
    def land_state(self) -> str:
        return f"{self.root}/state/land"

    @property
    def precip_state(self) -> str:
        return f"{self.root}/state/precip"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    # -- state ---------------------------------------------------------------

    def _merge(self, spark, path, schema, incoming: DataFrame, cells, order, batch_id: int) -> list[tuple]:
        """Merge ``incoming`` into the state at ``path``; returns its months."""
        months = distinct_values(incoming, MONTH)
        if months:
            old = read_or_empty(spark, path, schema).where(partition_filter(MONTH, months))
            both = old.unionByName(incoming.select(*old.columns))
            cx, cy = cells(both)
            keyed = both.withColumns({"_kx": cx, "_ky": cy})
            best = one_per_key(keyed, ["_kx", "_ky", *MONTH], order).drop("_kx", "_ky")
            replace_partitions(best, path, MONTH, batch_id)
        return months

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of tagged land and precipitation rows."""
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            # Rows without a month match nothing, so they are not kept.
            dated = F.col("year").isNotNull() & F.col("month").isNotNull()
            land = batch.where(F.col("_kind") == "land").select("land.*").where(dated)
            precip = batch.where(F.col("_kind") == "precip").select("precip.*").where(dated)
            land_new = usable_land(land, STUDY_BOX)
            precip_new = precip.where(
                F.col("precipitation").isNotNull() & ~F.isnan("precipitation")
            ).where(
                (F.col("lon").cast("double").between(STUDY_BOX.lon_min, STUDY_BOX.lon_max))
                & (F.col("lat").cast("double").between(STUDY_BOX.lat_min, STUDY_BOX.lat_max))
            )
            lx, ly = _land_cells(land_new)
            px, py = _precip_cells(precip_new)
            touched_cells = (
                land_new.select(lx.alias("cx"), ly.alias("cy"))
                .unionByName(precip_new.select(px.alias("cx"), py.alias("cy")))
                .distinct()
            )
            months = self._merge(
                spark, self.land_state, schemas.LAND_SURFACE, land_new, _land_cells,
                [F.col("granule_id").desc(), F.col("Evap_tavg").asc()], batch_id,
            ) + self._merge(
                spark, self.precip_state, schemas.PRECIP_MONTHLY, precip_new, _precip_cells,
                [F.col("granule_id").desc(), F.col("precipitation").asc()], batch_id,
            )
            if months:
                self._rebuild(spark, touched_cells, min(months), batch_id)
        finally:
            batch.unpersist()

    def _rebuild(self, spark: SparkSession, cells: DataFrame, since: tuple, batch_id: int) -> None:
        """Replace the output of ``cells`` from the month ``since`` (year, month) onwards.

        Earlier months are not folded again: each cell continues from its last
        stored availability before ``since``.
        """
        year, month = since
        later = (F.col("year") > year) | ((F.col("year") == year) & (F.col("month") >= month))
        land = read_or_empty(spark, self.land_state, schemas.LAND_SURFACE).where(later)
        precip = read_or_empty(spark, self.precip_state, schemas.PRECIP_MONTHLY).where(later)
        land = land.withColumns({"cx": hundredths("lon"), "cy": hundredths("lat")}).join(
            cells, ["cx", "cy"], "left_semi"
        ).drop("cx", "cy")
        precip = precip.withColumns(
            {"cx": hundredths(snap("lon")), "cy": hundredths(snap("lat"))}
        ).join(cells, ["cx", "cy"], "left_semi").drop("cx", "cy")
        before = read_or_empty(spark, self.output, schemas.WATER_BALANCE).where(~later)
        before = before.select(hundredths("lon").alias("cx"), hundredths("lat").alias("cy"), *MONTH, "disponibilidade_hidrica")
        opening = before.join(cells, ["cx", "cy"], "left_semi").groupBy("cx", "cy").agg(
            F.max_by("disponibilidade_hidrica", F.struct(*MONTH)).alias("opening")
        )
        fresh = water_balance(land, precip, keep_cell_keys=True, opening=opening).persist()
        months = distinct_values(fresh, MONTH)
        if months:
            old = read_or_empty(spark, self.output, schemas.WATER_BALANCE).where(partition_filter(MONTH, months))
            kept = old.withColumns({"cx": hundredths("lon"), "cy": hundredths("lat")}).join(
                cells, ["cx", "cy"], "left_anti"
            )
            cols = schemas.WATER_BALANCE.names
            replace_partitions(kept.select(*cols).unionByName(fresh.select(*cols)), self.output, MONTH, batch_id)
        fresh.unpersist()

    # -- running -------------------------------------------------------------

    def tagged_stream(
        self, spark: SparkSession, land: DataFrame, precip: DataFrame
    ) -> DataFrame:
        """Union the two input streams as ``_kind`` plus one struct per source."""
        land_t = land.select(
            F.lit("land").alias("_kind"),
            F.struct(*land.columns).alias("land"),
            F.lit(None).cast(schemas.PRECIP_MONTHLY).alias("precip"),
        )
        precip_t = precip.select(
            F.lit("precip").alias("_kind"),
            F.lit(None).cast(schemas.LAND_SURFACE).alias("land"),
            F.struct(*precip.columns).alias("precip"),
        )
        return land_t.unionByName(precip_t)

    def run_available(
        self,
        spark: SparkSession,
        land_location: str,
        precip_location: str,
        land_glob: str | None = None,
        precip_glob: str | None = None,
        max_files_per_trigger: int | None = None,
        trigger: dict | None = None,
    ):
        """Process every file available now, then stop (resumable); with a
        ``trigger`` keep running and return the query."""
        land = table_stream(spark, land_location, schemas.LAND_SURFACE, land_glob, max_files_per_trigger)
        precip = table_stream(
            spark, precip_location, schemas.PRECIP_MONTHLY, precip_glob, max_files_per_trigger
        )
        writer = (
            self.tagged_stream(spark, land, precip)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
        )
        return launch([writer], trigger)

    def table(self, spark: SparkSession) -> DataFrame:
        """The stored water-balance table, columns in their declared order."""
        cols = [f.name for f in schemas.WATER_BALANCE.fields]
        return read_or_empty(spark, self.output, schemas.WATER_BALANCE).select(*cols)
