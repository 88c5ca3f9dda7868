"""Forecasts, climate zones and mosaics hold what they promise."""

from pyspark.sql import functions as F

from hydrogrid.plans import forecasts, ingest, models
from hydrogrid.plans.water_balance import analysis_input
from hydrogrid.sources.tables import read_table


def test_forecast_beats_the_monthly_mean_and_ignores_later_years(spark, sf001):
    wb = analysis_input(spark, sf001).select("lon", "lat", "year", "month", "balanco_hidrico")
    key = ["lon", "lat", "month"]
    got = forecasts.forecast_balance(wb, 2023).toPandas()
    rows = wb.toPandas()
    early = rows[rows.year < 2023]
    assert len(got) == 12 * len(early[["lon", "lat"]].drop_duplicates()) and got.predicted.notna().all()
    mean = early.groupby(key, as_index=False).balanco_hidrico.mean().rename(columns={"balanco_hidrico": "mean"})
    both = got.merge(rows[rows.year == 2023], on=key).merge(mean, on=key)
    assert ((both.predicted - both.balanco_hidrico) ** 2).mean() <= ((both["mean"] - both.balanco_hidrico) ** 2).mean()
    again = forecasts.forecast_balance(wb.where("year < 2023"), 2023).toPandas()
    assert (got.merge(again, on=key).eval("predicted_x - predicted_y").abs() < 1e-9).all()


def test_zones_cover_every_row_of_complete_cells(spark, sf001):
    wb = analysis_input(spark, sf001, availability=True)
    got = models.water_balance_by_zone(spark, sf001).groupBy("year", "month").agg(F.sum("cells").alias("cells"), (F.sum(F.col("balance_mean") * F.col("cells")) / F.sum("cells")).alias("mean"))
    complete = wb.groupBy("lon", "lat").agg(F.count_distinct("month").alias("months")).where("months = 12")
    expected = wb.join(complete, ["lon", "lat"]).groupBy("year", "month").agg(F.count("*").alias("n"), F.avg("balanco_hidrico").alias("plain"))
    both = got.join(expected, ["year", "month"], "full").toPandas()
    assert len(both) and (both.cells == both.n).all() and ((both["mean"] - both.plain).abs() < 1e-6).all()


def test_mosaic_of_split_sources(spark, sf001, sf0001, tmp_path):
    dense = read_table(spark, sf001, "dense_granules")
    whole = ingest.mosaic(dense)
    split = ingest.mosaic(*(dense.where(F.col("granule_id") % 2 == k) for k in (0, 1)))
    assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0
    ingest.run_granule_mosaic(spark, [sf001, sf0001], f"{tmp_path}/mosaic", f"{tmp_path}/rejected")
    assert spark.read.parquet(f"{tmp_path}/mosaic").count() >= whole.count()
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert rejected.where("status = 'ok'").count() == 0 and rejected.count() >= ingest.rejected_granules(dense).count()
