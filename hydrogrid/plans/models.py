"""Learned models over the gridded tables, with Spark ML.

* ``kmeans_climate_zones``: cells clustered by their seasonal cycle of
  precipitation and evapotranspiration.
* ``evap_regression``: evapotranspiration learned from the other land
  variables and predicted for held-out recent years.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrogrid import schemas, session
from hydrogrid.operators.cells import latest_land
from hydrogrid.plans.water_balance import analysis_input
from hydrogrid.sources.sinks import stored
from hydrogrid.sources.tables import read_table

MONTHS = list(range(1, 13))


def seasonal_profiles(wb: DataFrame) -> DataFrame:
    """Per cell: mean precipitation and evapotranspiration of each calendar
    month (24 columns ``p_1..p_12``, ``e_1..e_12``; null where a month was
    never observed)."""
    return (
        wb.groupBy("cx", "cy", "lon", "lat")
        .pivot("month", MONTHS)
        .agg(F.avg("precipitation").alias("p"), F.avg("evapotranspiracao").alias("e"))
        .select(
            "cx",
            "cy",
            "lon",
            "lat",
            *(F.col(f"{m}_p").alias(f"p_{m}") for m in MONTHS),
            *(F.col(f"{m}_e").alias(f"e_{m}") for m in MONTHS),
        )
    )


def kmeans_climate_zones(
    spark: SparkSession,
    base_dir: str,
    k: int = 6,
    seed: int = 7,
    wb: DataFrame | None = None,
) -> DataFrame:
    """Climate zone of every cell that has all twelve calendar months.

    The 24 seasonal features are standardised, and k-means (k-means|| start,
    fixed seed) assigns each cell a zone. The profiles, one row per cell, are
    stored first, since fitting reads them many times. Also returns the cell's annual
    mean precipitation and evapotranspiration for reading the zones. ``wb``
    may be a stored water-balance table read with
    :func:`hydrogrid.plans.water_balance.processed_input`.
    """
    rows = wb if wb is not None else analysis_input(spark, base_dir)
    feats = [f"p_{m}" for m in MONTHS] + [f"e_{m}" for m in MONTHS]
    profiles = stored(seasonal_profiles(rows).dropna(subset=feats).sortWithinPartitions("cx", "cy"), "seasonal_profiles")
    # There cannot be more zones than different profiles, and fitting needs two.
    k = min(k, profiles.select(*feats).distinct().limit(k).count())
    if k < 2:
        scored = profiles.withColumn("zone", F.lit(0))
    else:
        pipeline = Pipeline(
            stages=[
                VectorAssembler(inputCols=feats, outputCol="_raw"),
                StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
                KMeans(featuresCol="_x", predictionCol="zone", k=k, seed=seed),
            ]
        )
        scored = pipeline.fit(profiles).transform(profiles)
    p_mean = sum((F.col(f"p_{m}") for m in MONTHS), F.lit(0.0)) / 12.0
    e_mean = sum((F.col(f"e_{m}") for m in MONTHS), F.lit(0.0)) / 12.0
    return scored.select(
        "lon",
        "lat",
        F.col("zone").cast("int").alias("zone"),
        p_mean.alias("precip_mean"),
        e_mean.alias("evap_mean"),
    )


def balance_by_zone(wb: DataFrame, zones: DataFrame) -> DataFrame:
    """Mean balance and availability of each zone and month; cells without a zone are left out."""
    return wb.join(zones.select("lon", "lat", "zone"), ["lon", "lat"]).groupBy("zone", "year", "month").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("balanco_hidrico").alias("balance_mean"),
        F.avg("disponibilidade_hidrica").alias("availability_mean"),
    )


def water_balance_by_zone(spark: SparkSession, base_dir: str, zones_path: str | None = None) -> DataFrame:
    """Monthly water balance and availability per climate zone. The zones used
    are stored, one row per cell, at ``zones_path`` or in the shared scratch folder."""
    wb = stored(analysis_input(spark, base_dir, availability=True), "zone_balance")
    zones = stored(kmeans_climate_zones(spark, base_dir, wb=wb), "climate_zones", zones_path)
    return balance_by_zone(wb, zones)


# Features for evapotranspiration: land variables other than the target and
# the latent heat flux (which is evapotranspiration in energy units), plus
# position and season.
EVAP_FEATURES = tuple(
    v for v in schemas.LAND_VARIABLES if v not in ("Evap_tavg", "Qle_tavg")
) + ("lon", "lat", "month")


def evap_training_rows(land: DataFrame) -> DataFrame:
    """One delivery per cell-month with a usable evapotranspiration (no clip)."""
    rows = latest_land(land, box=None)
    return rows.select(
        "lon",
        "lat",
        "year",
        "month",
        F.col("Evap_tavg").cast("double").alias("label"),
        *(F.col(c).cast("double").alias(f"f_{c}") for c in EVAP_FEATURES),
    )


def fit_evap_model(train: DataFrame, seed: int = 11):
    feats = [f"f_{c}" for c in EVAP_FEATURES]
    filled = [f"{c}_i" for c in feats]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=feats, outputCols=filled, strategy="median"),
            VectorAssembler(inputCols=filled, outputCol="_x"),
            GBTRegressor(featuresCol="_x", labelCol="label", predictionCol="predicted",
                         maxIter=60, maxDepth=5, stepSize=0.1, seed=seed),
        ]
    )
    return pipeline.fit(train)


def evap_regression(spark: SparkSession, base_dir: str, last_train_year: int = 2022) -> DataFrame:
    """Evapotranspiration predicted for every held-out row (years after
    ``last_train_year``) by gradient-boosted trees trained on earlier years."""
    session.prepare(spark)
    rows = stored(evap_training_rows(read_table(spark, base_dir, "land_surface")), "evap_rows")
    train = rows.where(F.col("year") <= last_train_year)
    test = rows.where(F.col("year") > last_train_year)
    model = fit_evap_model(train)
    return model.transform(test).select("lon", "lat", "year", "month", "predicted")


def evap_regression_scores(spark: SparkSession, base_dir: str, last_train_year: int = 2022) -> dict:
    """Test root mean square error of the model and of predicting the
    training mean, for judging the model."""
    session.prepare(spark)
    rows = stored(evap_training_rows(read_table(spark, base_dir, "land_surface")), "evap_rows")
    train = rows.where(F.col("year") <= last_train_year)
    test = rows.where(F.col("year") > last_train_year)
    model = fit_evap_model(train)
    mean = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test)
    out = scored.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("label")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("baseline"),
    ).first()
    return {"model_rmse": out["model"], "baseline_rmse": out["baseline"]}
