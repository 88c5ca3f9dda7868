"""Water availability of every cell, continued from Spark's state store.

The state of a cell is its last month with the availability reached there,
and one small entry per month with the values chosen so far. A new last month
reads the last availability and nothing older. A late or republished month is
entered where it belongs, and all later months of its cell are summed again.

The results are kept as a table partitioned by year and month. State and
progress lie under the stream's checkpoint, so a stopped run goes on at the
first unfinished batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from hydrogrid import schemas, session
from hydrogrid.functions.coords import STUDY_BOX, Box
from hydrogrid.functions.units import AVAILABILITY_CAP, EVAPOTRANSPIRATION_FACTOR, PRECIPITATION_FACTOR
from hydrogrid.operators.cells import usable_land, usable_precip, with_cell_keys, with_coordinates
from hydrogrid.sources import sinks
from hydrogrid.sources.tables import read_or_empty
from hydrogrid.streaming.common import MONTH, distinct_values, launch, partition_filter, replace_partitions, table_stream



def _columns(kinds: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])


_INT, _LONG, _DOUBLE = T.IntegerType(), T.LongType(), T.DoubleType()
TABLE = _columns(dict.fromkeys(("cx", "cy", "year", "month"), _INT) | dict.fromkeys(("precipitation", "evapotranspiracao", "balanco_hidrico", "disponibilidade_hidrica"), _DOUBLE))
#: A cell's last month, and what is chosen for each month. The granule that a value came from decides which delivery wins.
LAST = _columns({"month": _INT, "availability": _DOUBLE})
MONTH_KEY = _columns({"month": _INT})
CHOSEN = _columns({"land_granule": _LONG, "evaporation": _DOUBLE, "precip_granule": _LONG, "precipitation": _DOUBLE, "availability": _DOUBLE})
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class CellAvailability(StatefulProcessor):
    """One cell's running availability: ``min(before + precipitation - evapotranspiration, cap)`` month by month."""

    def __init__(self, cap: float = AVAILABILITY_CAP) -> None:
        self.cap = cap

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.last = handle.getValueState("last", LAST)
        self.months = handle.getMapState("months", MONTH_KEY, CHOSEN)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        changed = {}
        for part in rows:
            for month, is_land, granule, value in zip(part["at"], part["is_land"], part["granule_id"], part["value"]):
                month, at = int(month), 0 if is_land else 2
                if month not in changed:
                    known = self.months.getValue((month,))
                    changed[month] = [list(known or (None,) * 5), False]
                entry = changed[month][0]
                if entry[at] is None or (-granule, value) < (-entry[at], entry[at + 1]):
                    entry[at : at + 2] = int(granule), float(value)
                    changed[month][1] = True
        new = {month: entry for month, (entry, differs) in changed.items() if differs}
        complete = sorted(month for month, entry in new.items() if entry[0] is not None and entry[2] is not None)
        if complete:
            yield self._continue(key, new, complete[0])
        for month, entry in new.items():
            self.months.updateValue((month,), tuple(entry))

    def _continue(self, key, new: dict[int, list], since: int) -> pd.DataFrame:
        """Sum the complete months from ``since`` on, and return them."""
        last = self.last.get() if self.last.exists() else None
        before = last[1] if last else 0.0
        if last and last[0] >= since:
            # A month in the middle: all later ones change, and the one before tells where to start.
            for (month,), entry in self.months.iterator():
                new.setdefault(month, list(entry))
            summed = {m: e for m, e in new.items() if m < since and e[4] is not None}
            before = summed[max(summed)][4] if summed else 0.0
        out = []
        for month in sorted(m for m in new if m >= since):
            _, evaporation, _, precipitation, _ = entry = new[month]
            if evaporation is None or precipitation is None:
                continue
            rain, lost = precipitation * PRECIPITATION_FACTOR, evaporation * EVAPOTRANSPIRATION_FACTOR
            before = entry[4] = min(before + (rain - lost), self.cap)
            out.append((key[0], key[1], month // 12, month % 12 + 1, rain, lost, rain - lost, before))
        self.last.update((month if not last else max(month, last[0]), before))
        return pd.DataFrame(out, columns=TABLE.names)

    def close(self) -> None:
        pass


def _values(land: DataFrame, precip: DataFrame, box: Box) -> DataFrame:
    """Usable values of both products: cell, month counted from year 0, product, granule and value."""
    land = with_cell_keys(usable_land(land, box)).withColumn("value", F.col("Evap_tavg"))
    both = [
        rows.select("cx", "cy", (F.col("year") * 12 + F.col("month") - 1).alias("at"), F.lit(is_land).alias("is_land"), "granule_id", F.col("value").cast("double").alias("value"))
        for rows, is_land in ((land, True), (usable_precip(precip, box), False))
    ]
    return both[0].unionByName(both[1]).where("at is not null and granule_id is not null")


@dataclass
class AvailabilityStream:
    """State and output of one continuously maintained availability table."""

    root: str
    box: Box = STUDY_BOX
    cap: float = AVAILABILITY_CAP

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def store(self, updates: DataFrame, batch_id: int) -> None:
        """Replace the cell-months of one batch in the output."""
        spark = updates.sparkSession
        # Kept, so that the state is advanced once for the reads below.
        updates = updates.persist()
        try:
            months = distinct_values(updates, MONTH)
            if months:
                old = read_or_empty(spark, self.output, TABLE).where(partition_filter(MONTH, months))
                kept = old.join(updates, ["cx", "cy", *MONTH], "left_anti")
                replace_partitions(kept.select(*TABLE.names).unionByName(updates), self.output, MONTH, batch_id)
        finally:
            updates.unpersist()

    def run_available(self, spark: SparkSession, land_location: str, precip_location: str, max_files_per_trigger: int | None = None, trigger: dict | None = None):
        """Process every file available now, then stop (resumable); with a
        ``trigger`` keep running and return the query."""
        session.prepare(spark)
        land = table_stream(spark, land_location, schemas.LAND_SURFACE, max_files_per_trigger=max_files_per_trigger)
        precip = table_stream(spark, precip_location, schemas.PRECIP_MONTHLY, max_files_per_trigger=max_files_per_trigger)
        updates = _values(land, precip, self.box).groupBy("cx", "cy").transformWithStateInPandas(CellAvailability(self.cap), TABLE, "Update", "None")
        with sinks.setting(spark, STATE_STORE, ROCKS_DB):
            return launch([updates.writeStream.outputMode("update").foreachBatch(self.store).option("checkpointLocation", f"{self.root}/checkpoint")], trigger)

    def table(self, spark: SparkSession) -> DataFrame:
        """The stored availability, one row per cell and month."""
        return with_coordinates(read_or_empty(spark, self.output, TABLE)).select("lon", "lat", *TABLE.names[2:])
