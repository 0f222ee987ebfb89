"""How well prices learnt from the past hold for new listings, month by month."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from darna.functions.numeric import quantile
from darna.functions.text import first_int
from darna.operators import cleaning as C
from darna.operators import evaluate as EV
from darna.operators import features as FE
from darna.plans.inputs import raw
from darna.plans.market import city_key
from darna.schema import FLAGS, UNKNOWN
from darna.session import materialize

COUNTS = ["chambres", "salles_bain"]
CATEGORIES = ["ville", "type_bien"]


def listings_by_month(landed: DataFrame) -> DataFrame:
    """Each url's last valid listing of each month, described without its price.

    ``nouveau`` marks those of the first month that has the url.
    """
    valid = FE.filter_training_price(C.filter_valid_listings(landed)).withColumn("mois", F.trunc("date_scraping", "month"))
    last = Window.partitionBy("url", "mois").orderBy(F.desc("row_id"))
    once = valid.where("mois is not null").withColumn("_n", F.row_number().over(last)).where("_n = 1")
    cities = once.select("ville").distinct().withColumn("_city", city_key(F.col("ville")))

    def named(category):  # an encoder's categories need a name
        return F.when(category != "", category).otherwise(UNKNOWN)

    return once.withColumn("nouveau", F.col("mois") == F.min("mois").over(Window.partitionBy("url"))).join(cities, "ville").select(
        "mois", "nouveau", "prix", "surface_m2", named(F.col("_city")).alias("ville"), named(F.lower("type_bien")).alias("type_bien"),
        *[F.coalesce(F.col(f), F.lit(0)).alias(f) for f in FLAGS],
        *[F.least(F.coalesce(first_int(F.col(f"nb_{c}")), F.lit(0)), F.lit(20)).alias(c) for c in COUNTS])


def price_model() -> Pipeline:
    """The price as a product: a power of the surface, times a factor for the city, the type and each amenity."""
    codes = [f"{c}_code" for c in CATEGORIES]
    vectors = [f"{c}_vector" for c in CATEGORIES]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORIES, outputCols=codes, handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=["log_surface", "no_surface", *FLAGS, *COUNTS, *vectors], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_prix", predictionCol="log_estimate", regParam=1e-4)])


def backtest_price_model(landed: DataFrame) -> DataFrame:
    """For each month, a model of all earlier months against the prices of urls that are new in it.

    ``mae_reference`` is the error of always answering the earlier months'
    median price, which a useful model must stay well below.
    """
    spark = landed.sparkSession
    rows = materialize(listings_by_month(landed), "listings-by-month")
    months = [r["mois"] for r in rows.where("nouveau").select("mois").distinct().orderBy("mois").collect()]  # one for each calendar month
    results = None
    for month in months:
        train, test = rows.where(F.col("mois") < month), rows.where((F.col("mois") == month) & F.col("nouveau"))
        known = train.agg(F.count(F.lit(1)).alias("n"), quantile(F.col("prix"), 0.5).alias("prix"), quantile(F.col("surface_m2"), 0.5).alias("surface")).first()
        if not known["n"]:
            continue
        described = {"log_surface": F.log(F.coalesce("surface_m2", F.lit(known["surface"] or 1.0))),
                     "no_surface": F.col("surface_m2").isNull().cast("int"), "log_prix": F.log("prix")}
        model = price_model().fit(train.withColumns(described))
        scored = model.transform(test.withColumns(described)).select(
            "mois", F.lit(known["n"]).alias("n_train"), F.col("prix").alias("prix_reel"), F.exp("log_estimate").alias("prix_predit"),
            F.abs(F.col("prix") - F.lit(known["prix"])).alias("off"))
        reference = scored.groupBy("mois").agg(F.avg("off").alias("mae_reference"))
        month_result = EV.regression_metrics(scored, keys=("mois", "n_train")).join(reference, "mois")
        results = month_result if results is None else results.unionByName(month_result)
    if results is None:
        return spark.createDataFrame([], "mois date, n_train bigint, n_test bigint, r2 double, mae double, mae_reference double")
    return results.select("mois", F.col("n_train").cast("long"), F.col("n").cast("long").alias("n_test"), "r2", "mae", "mae_reference")


def backtest_price_model_job(spark: SparkSession, base: str) -> DataFrame:
    return backtest_price_model(raw(spark, base))
